import base64
import math
import random
import re
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from frostline.llm import presets
from frostline.llm.quality_rules import QualityThresholds
from frostline.llm.queries import quality_verdicts
from tests.llm.support import by_id, documents, read_rows, table
from tests.support import plan_of, to_sorted_tuples

# Synthetic prose and deliberately low-quality samples.
ENGLISH_TEXT = (
    "The ferry left the harbour before dawn, carrying two lorries and a handful of sleepy passengers. By the time it "
    "reached the island, the wind had dropped and the baker was already waiting on the pier with yesterday's papers."
)
RUSSIAN_TEXT = "Паром вышел из гавани до рассвета, и к полудню все пассажиры уже гуляли по маленькому северному острову."
HINDI_TEXT = "नाव सुबह होने से पहले बंदरगाह से निकली और दोपहर तक सभी यात्री छोटे द्वीप पर टहल रहे थे।"
BASE64_TEXT = " ".join(
    base64.b64encode(random.Random(seed).randbytes(24)).decode() for seed in range(30)
)
GARBLED_TEXT = " ".join(
    f"{word}" if i % 9 == 0 else word for i, word in enumerate(ENGLISH_TEXT.split())
)
REPEATED_WORDS_TEXT = " ".join(
    f"{word} {word} {word} {word}" for word in ENGLISH_TEXT.split()
)


@pytest.fixture(scope="module")
def verdicts(spark, corpus_dir):
    return by_id(quality_verdicts(spark, corpus_dir))


def compute_reference_counts(text):
    word_pattern = r"[^\x20\x09-\x0D]+"
    words = re.findall(word_pattern, text)
    lines = text.split("\n")
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text)),
        "n_dup_lines": sum(
            line in lines[:i] and bool(re.search(word_pattern, line))
            for i, line in enumerate(lines)
        ),
        "n_repeat_words": len(repeated_positions),
        "base_failed": len(words) < 10
        or 100 * len(repeated_positions) > 20 * len(words),
    }


def test_counts_match_reference(verdicts, corpus):
    assert len(verdicts) == len(corpus)
    for doc in corpus:
        row = verdicts[doc["doc_id"]]
        assert row.items() >= compute_reference_counts(doc["text"] or "").items()
        assert not (row["base_failed"] and row["kept"])


def test_fertility_metrics_match_full_text_tokenization(verdicts, corpus):
    rules = presets.quality_rules()
    encode = rules.ranks.encoder()
    encode_pieces = rules.pieces.encoder()
    is_fallback = rules.pieces.fallback_mask()
    for doc in (doc for doc in corpus if doc["text"]):
        row, tokens = verdicts[doc["doc_id"]], encode(doc["text"])
        assert row["chars_per_token"] == pytest.approx(len(doc["text"]) / len(tokens))
        assert row["fallback_share"] == pytest.approx(
            is_fallback[encode_pieces(doc["text"])].mean()
        )
        if 1 < len(tokens) <= 128:
            entropy = -sum(
                n / len(tokens) * math.log2(n / len(tokens))
                for n in Counter(tokens).values()
            )
            assert row["token_entropy"] == pytest.approx(
                entropy / math.log2(len(tokens))
            )


def test_verdicts_agree_with_quality_labels(verdicts, corpus_dir):
    labeled_rows = [
        (label["quality"], verdicts[label["doc_id"]])
        for label in read_rows(corpus_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row["kept"])
        for quality, row in labeled_rows
        if not row["base_failed"]
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.15 * confusion_matrix[0, False]


def test_each_metric_rejects_low_quality_text_using_per_script_thresholds(spark):
    docs = documents(
        spark,
        [
            ENGLISH_TEXT,
            RUSSIAN_TEXT,
            HINDI_TEXT,
            BASE64_TEXT,
            GARBLED_TEXT,
            REPEATED_WORDS_TEXT,
        ],
    ).withColumn("lang", F.lit("en"))
    assert [
        row[1:]
        for row in to_sorted_tuples(
            presets.quality_rules().assess(docs), "doc_id", "script", "reason"
        )
    ] == [
        ("Latin", None),
        ("Cyrillic", None),
        ("Devanagari", None),
        ("Latin", "short_tokens"),
        ("Latin", "byte_fallback"),
        ("Latin", "low_entropy"),
    ]


def test_language_thresholds_override_script_thresholds(spark):
    rules = replace(
        presets.quality_rules(),
        language_bands={("xx", "Latin"): QualityThresholds(1, 2, 1, 0)},
    )
    docs = table(
        spark,
        "documents",
        [{"text": ENGLISH_TEXT, "lang": lang} for lang in (None, "en", "xx")],
    )
    assert to_sorted_tuples(rules.assess(docs), "lang", "reason") == [
        (None, None),
        ("en", None),
        ("xx", "long_tokens"),
    ]


def test_fits_thresholds_to_trusted_texts(spark):
    docs = documents(spark, [BASE64_TEXT, BASE64_TEXT[:400], ENGLISH_TEXT]).withColumn(
        "lang", F.lit("base64")
    )
    rules = presets.quality_rules().fitted_to(docs.where("doc_id < 2"), ["base64"])
    assert to_sorted_tuples(rules.assess(docs), "doc_id", "reason") == [
        (0, None),
        (1, None),
        (2, "long_tokens"),
    ]


def test_filter_preserves_duplicates_and_columns_and_evaluates_udf_once(spark):
    docs = table(
        spark,
        "documents",
        [
            {"text": text}
            for text in (ENGLISH_TEXT, ENGLISH_TEXT, None, REPEATED_WORDS_TEXT)
        ],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("kept", "Measures", "n_words")}
    )
    filtered_df = presets.quality_rules().keep(docs)
    assert filtered_df.columns == docs.columns
    assert (
        to_sorted_tuples(filtered_df, "text", "kept", "Measures")
        == [(ENGLISH_TEXT, "mine", "mine")] * 2
    )
    assert (
        "Exchange" not in plan_of(filtered_df)
        and plan_of(filtered_df).count(") ArrowEvalPython") == 1
    )
