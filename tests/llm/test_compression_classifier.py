import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm.compression_classifier import fit_classifier
from frostline.llm.logistic import fit_logistic, sigmoid
from frostline.llm.queries import quality_scores
from frostline.llm.tables import read_table
from tests.llm.support import by_id, documents, read_rows, table, write_corpus
from tests.support import to_sorted_tuples


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5 == 0


@pytest.fixture(scope="module")
def scores(spark, corpus_dir):
    return by_id(quality_scores(spark, corpus_dir))


@pytest.fixture(scope="module")
def classifier(spark, corpus_dir):
    return fit_classifier(
        read_table(spark, corpus_dir, "documents"),
        read_table(spark, corpus_dir, "labels"),
    )


def test_every_document_has_score_and_prediction(scores, corpus):
    assert scores.keys() == {doc["doc_id"] for doc in corpus}
    for doc_id, row in scores.items():
        assert 0 <= row["score"] <= 1
        assert (row["held_out"], row["predicted"]) == (
            is_held_out(doc_id),
            int(row["score"] >= 0.3),
        )


def test_held_out_scores_are_accurate_and_calibrated(spark, large_sample_dir):
    labels = read_table(spark, large_sample_dir, "labels")
    held_out = (
        quality_scores(spark, large_sample_dir)
        .where("held_out")
        .join(labels, "doc_id")
        .toPandas()
    )
    recall = (held_out.predicted == held_out.quality).groupby(held_out.quality).mean()
    assert recall[1] > 0.98 and recall[0] > 0.9
    assert abs(held_out.score.mean() - held_out.quality.mean()) < 0.02
    assert (
        (held_out.score - held_out.quality) ** 2
    ).mean() < 0.25 * held_out.quality.var()


def test_held_out_labels_language_and_source_do_not_leak_into_scores(
    spark, scores, corpus, corpus_dir, tmp_path
):
    labels = [
        (
            label | {"quality": 1 - label["quality"]}
            if is_held_out(label["doc_id"])
            else label
        )
        for label in read_rows(corpus_dir, "labels")
    ]
    docs = [doc | {"lang": "xx", "source": None} for doc in reversed(corpus)]
    assert (
        by_id(
            quality_scores(spark, write_corpus(tmp_path, documents=docs, labels=labels))
        )
        == scores
    )


def test_end_of_long_text_affects_prediction(spark, classifier, scores, corpus):
    ranked = sorted(
        (doc for doc in corpus if doc["doc_id"] >= 0),
        key=lambda doc: scores[doc["doc_id"]]["score"],
    )
    bad_text, good_text = (
        "\n".join(doc["text"] for doc in subset)
        for subset in (ranked[:60], ranked[500:520])
    )
    predicted = to_sorted_tuples(
        classifier.classify(documents(spark, [good_text, good_text + bad_text * 3])),
        "doc_id",
        "predicted",
    )
    assert predicted == [(0, 1), (1, 0)]


def test_classify_preserves_duplicates_null_ids_and_extra_columns(spark, classifier):
    docs = table(spark, "documents", [{"text": None}] * 2).withColumns(
        {"score": F.lit("old"), "quality": F.lit(7)}
    )
    assert (
        to_sorted_tuples(classifier.classify(docs), "doc_id", "quality", "margin")
        == [(None, 7, 0.0)] * 2
    )


def test_training_sample_respects_byte_limit(spark, corpus_dir):
    docs, labels = (
        read_table(spark, corpus_dir, name) for name in ("documents", "labels")
    )
    model = fit_classifier(
        docs.union(docs).withColumn("quality", F.lit(0)),
        labels.union(labels),
        training_bytes=9000,
    )
    assert 0 < len(model.good) <= 9000 and 0 < len(model.bad) <= 9000


@pytest.mark.parametrize("quality, expected", [(None, 0.5), (1, 21 / 22)])
def test_missing_classes_produce_constant_score(spark, quality, expected):
    docs = documents(spark, [f"text number {number}" for number in range(20)])
    labels = table(
        spark,
        "labels",
        [{"doc_id": doc_id, "quality": quality} for doc_id in [*range(30), None]],
    )
    scored = to_sorted_tuples(fit_classifier(docs, labels).classify(docs), "score")
    assert [score for (score,) in scored] == pytest.approx([expected] * 20, abs=0.005)


def test_logistic_regression_recovers_known_weights():
    features = np.column_stack([np.ones(50), np.linspace(-2, 2, 50)])
    weights = fit_logistic(
        features, sigmoid(features @ [0.5, -3]), np.ones(50), penalty=1e-9
    )
    assert weights == pytest.approx([0.5, -3], abs=1e-5)
