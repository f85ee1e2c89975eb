import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from frostline.llm import __main__ as command
from frostline.llm import presets, queries
from frostline.llm.tables import read_table
from frostline.sources.storage import materialize
from tests.llm.plain_pii import is_valid_match
from tests.llm.support import EDGE_CASE_TEXTS, by_id, numbered, table
from tests.support import to_sorted_tuples


def test_each_stage_transforms_previous_stage_output(spark, corpus_dir):
    stage_dfs = [read_table(spark, corpus_dir, "documents")]
    for _, stage in corpus_pipeline.STAGES:
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], corpus_dir)))
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])
    raw, filtered, deduplicated, redacted = map(by_id, stage_dfs[:4])

    verdicts = by_id(queries.quality_verdicts(spark, corpus_dir))
    assert filtered == {
        doc_id: doc for doc_id, doc in raw.items() if verdicts[doc_id]["kept"]
    }

    component_ids = {
        row["component_id"]
        for row in by_id(presets.NEAR_DEDUP_SIMHASH.groups(stage_dfs[1])).values()
    }
    assert deduplicated == {doc_id: filtered[doc_id] for doc_id in component_ids}
    assert len(deduplicated) < len(filtered) < len(raw)

    def contains_pii(text):
        card_checks = (
            is_valid_match("card", number)
            for number in re.findall(r"\b[0-9]{16}\b", text)
        )
        return any(card_checks) or re.search(
            r'@|\+1 \(|[0-9]+(\.[0-9]+){3}|"[0-9a-f]{40}"', text
        )

    assert redacted.keys() == deduplicated.keys() and redacted != deduplicated
    for doc_id, doc in redacted.items():
        assert not contains_pii(doc["text"])
        assert doc["n_chars"] == (deduplicated[doc_id]["n_chars"] and len(doc["text"]))
        assert doc == deduplicated[doc_id] or contains_pii(deduplicated[doc_id]["text"])

    mixed = stage_dfs[4].toArrow().to_pylist()
    sample_counts = Counter(doc["doc_id"] for doc in mixed)
    assert all(doc == redacted[doc["doc_id"]] for doc in mixed)
    assert {sample_counts[doc_id] for doc_id in redacted} == {0, 1, 2}

    encode = presets.load_training_vocabulary().encoder()
    expected = sorted((doc["doc_id"], encode(doc["text"])) for doc in mixed)
    assert (
        to_sorted_tuples(corpus_pipeline.run(spark, corpus_dir), "doc_id", "token_ids")
        == expected
    )


@pytest.mark.parametrize("stage", [stage for _, stage in corpus_pipeline.STAGES])
def test_stage_handles_edge_cases_and_preserves_extra_columns(
    spark, corpus, corpus_dir, stage
):
    extra_columns = [
        "kept",
        "reason",
        "fingerprint",
        "component_id",
        "key",
        "spans",
        "domain",
        "epoch",
        "draw",
        "id",
    ]
    docs = table(
        spark,
        "documents",
        (corpus[:5] + numbered(EDGE_CASE_TEXTS) + [{}, {"text": corpus[0]["text"]}])
        * 2,
    )
    result_df = stage(
        spark,
        docs.withColumns({name: F.lit(name) for name in extra_columns}),
        corpus_dir,
    )
    assert {
        tuple(row[name] for name in extra_columns) for row in result_df.collect()
    } == {tuple(extra_columns)}


@pytest.mark.parametrize("query", [corpus_pipeline.run, *command.QUERIES.values()])
def test_query_returns_no_rows_for_empty_tables(spark, no_corpus_dir, query):
    assert query(spark, no_corpus_dir).collect() == []


def test_cli_writes_query_result(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(command, "build_session", lambda: spark)
    command.main(
        [
            "formatted_conversations",
            "--tables",
            sample_dir,
            "--output",
            str(tmp_path / "out"),
        ]
    )
    output_df = spark.read.parquet(str(tmp_path / "out")).where(
        "startswith(formatted, '<turn>')"
    )
    assert to_sorted_tuples(output_df, "conv_id") == sorted(
        set(to_sorted_tuples(read_table(spark, sample_dir, "conversations"), "conv_id"))
    )
