"""Compression-based text quality classifier.

One zstandard dictionary is trained on high-quality text and another on low-quality text. A text compresses better
with the dictionary it resembles. The margin is the difference between the two compressed sizes per input byte, and a
logistic regression fitted on held-out texts converts it to a probability. The margin is near zero both for texts too
short to compress and for texts repetitive enough to compress without a dictionary, so the mean compression ratio is
used as a second feature to distinguish them.
"""

import json
import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from frostline.llm.expressions import sanitize_text
from frostline.llm.logistic import fit_logistic
from frostline.llm.workers import build_arrow_udf
from frostline.sources.storage import cached

GOOD, BAD = 1, 0
DICTIONARY_BYTES = 64 << 10
COMPRESSION_LEVEL = 3
NUM_FOLDS = 4

# Compress in blocks. Otherwise, back-references within a long text would outweigh the effect of the dictionary.
BLOCK_BYTES = 512

# Each feature is bounded with tanh at this scale so that a few outliers cannot flatten the calibration curve.
_FEATURE_SCALES = {"margin": 0.05, "ratio": 0.5}


@dataclass(frozen=True)
class CompressionClassifier:
    """Per-class compression dictionaries and calibration coefficients (intercept, margin weight, ratio weight)."""

    good: bytes = field(repr=False)
    bad: bytes = field(repr=False)
    calibration: tuple[float, ...] = (0.0, 0.0, 0.0)

    def classify(self, docs: DataFrame, threshold: float = 0.3) -> DataFrame:
        """Add the ``measure`` columns, ``score`` (probability of high quality) and ``predicted`` (1 or 0).

        Reads only ``text``, without truncation. Null or empty text has a margin and ratio of 0, and a score equal to
        ``threshold`` predicts 1. Duplicate rows are preserved and get the same score, and empty input returns no rows.
        Existing columns with the output names are overwritten; all others pass through.
        """
        intercept, *weights = self.calibration
        scaled_features = (
            F.tanh(F.col(name) / scale) for name, scale in _FEATURE_SCALES.items()
        )
        log_odds = intercept + sum(
            weight * value for weight, value in zip(weights, scaled_features)
        )
        scored_df = self.measure(docs).withColumn("score", 1 / (1 + F.exp(-log_odds)))
        return scored_df.withColumn(
            "predicted", (F.col("score") >= threshold).cast("int")
        )

    def measure(self, docs: DataFrame) -> DataFrame:
        """Add ``margin`` (bytes saved by the good dictionary) and ``ratio`` (mean compressed size), per input byte."""

        def build_batch_fn() -> Callable[[pa.Array], pa.Array]:
            compute_features = self.measurer()
            return lambda texts: pa.array(
                map(compute_features, texts.to_pylist()), pa.list_(pa.float64())
            )

        features = build_arrow_udf(docs.sparkSession, build_batch_fn, "array<double>")(
            sanitize_text().cast("binary")
        )
        return docs.withColumn("margin", features).withColumns(
            {"margin": F.col("margin")[0], "ratio": F.col("margin")[1]}
        )

    def measurer(self) -> Callable[[bytes], tuple[float, float]]:
        """Return a function that computes the margin and ratio of a single text."""
        compressors = _build_compressor(self.good), _build_compressor(self.bad)

        def compute_features(text: bytes) -> tuple[float, float]:
            blocks = _split_into_blocks(text)
            good_ratio, bad_ratio = (
                sum(map(len, map(compress, blocks))) / max(len(text), 1)
                for compress in compressors
            )
            return bad_ratio - good_ratio, (good_ratio + bad_ratio) / 2

        return compute_features


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 8000,
    training_bytes: int = 4 << 20,
    seed: int = 0,
) -> CompressionClassifier:
    """Fit a classifier on ``labels`` (``doc_id``, ``quality``: 1 good, 0 bad) and the matching documents' ``text``.

    Samples at most ``sample_rows`` labeled documents by ID hash, then collects up to ``training_bytes`` of complete
    texts per class to train the dictionaries. All sampled texts are used for calibration, with out-of-fold features
    for the training texts. Duplicate texts are assigned to the same fold.

    Null labels and labels with no matching document are ignored. Duplicate IDs are deduplicated per class, keeping
    the text that sorts first. A class with no text gets an empty dictionary, and with no labels every score is 0.5.
    """
    sampled_labels_df = (
        labels.where(F.col("quality").isin(GOOD, BAD) & F.col("doc_id").isNotNull())
        .select("doc_id", "quality")
        .distinct()
        .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "quality")
        .limit(sample_rows)
    )
    labeled_df = docs.select("doc_id", sanitize_text().alias("text")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    sample_df = labeled_df.groupBy("doc_id", "quality").agg(F.min("text").alias("text"))
    with cached(
        sample_df.withColumn("draw", F.xxhash64(F.lit(seed), "text"))
    ) as sample_df:
        # Use a single JSON literal because ``isin`` makes one JVM call per value.
        training_hashes = F.from_json(
            F.lit(json.dumps(_sample_within_budget(sample_df, training_bytes))),
            "array<bigint>",
        )
        is_training = F.array_contains(training_hashes, F.col("draw"))
        training_rows = sorted(
            sample_df.where(is_training)
            .select("draw", "quality", "text")
            .distinct()
            .collect()
        )
        model = _fit_uncalibrated(training_rows)
        calibration_rows = sorted(
            model.measure(sample_df.where(~is_training))
            .select(*_FEATURE_SCALES, "quality")
            .collect()
        )
    for fold in range(NUM_FOLDS):
        compute_features = _fit_uncalibrated(
            [row for row in training_rows if row.draw % NUM_FOLDS != fold]
        ).measurer()
        calibration_rows += [
            (*compute_features(row.text.encode()), row.quality)
            for row in training_rows
            if row.draw % NUM_FOLDS == fold
        ]
    return replace(model, calibration=_calibrate(calibration_rows))


def _sample_within_budget(sample_df: DataFrame, budget_bytes: int) -> list[int]:
    """Select distinct texts in hash order that fit the remaining budget of all their classes; return their hashes."""
    sizes_df = sample_df.groupBy("draw", F.octet_length("text")).agg(
        F.collect_set("quality")
    )
    remaining_bytes, selected_hashes = dict.fromkeys((GOOD, BAD), budget_bytes), []
    for text_hash, size, classes in sorted(sizes_df.collect()):
        if all(size <= remaining_bytes[label] for label in classes):
            remaining_bytes |= {
                label: remaining_bytes[label] - size for label in classes
            }
            selected_hashes.append(text_hash)
    return selected_hashes


def _fit_uncalibrated(rows: Sequence[Row]) -> CompressionClassifier:
    return CompressionClassifier(
        *(
            _train_dictionary([row.text for row in rows if row.quality == label])
            for label in (GOOD, BAD)
        )
    )


def _split_into_blocks(text: bytes) -> list[bytes]:
    """Split the text into evenly sized blocks of at most ``BLOCK_BYTES``."""
    num_blocks = math.ceil(len(text) / BLOCK_BYTES)
    return [
        text[len(text) * i // num_blocks : len(text) * (i + 1) // num_blocks]
        for i in range(num_blocks)
    ]


def _train_dictionary(texts: Sequence[str]) -> bytes:
    """Train a zstandard dictionary, or return the concatenated texts if they fit within ``DICTIONARY_BYTES``."""
    blocks = [block for text in texts for block in _split_into_blocks(text.encode())]
    if sum(map(len, blocks)) <= DICTIONARY_BYTES:
        return b"".join(blocks)
    return zstandard.train_dictionary(
        DICTIONARY_BYTES, blocks, k=200, d=6, level=COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> Callable[[bytes], bytes]:
    compression_dict = zstandard.ZstdCompressionDict(dictionary)
    return zstandard.ZstdCompressor(
        COMPRESSION_LEVEL, dict_data=compression_dict, write_dict_id=False
    ).compress


def _calibrate(rows: Sequence[tuple[float, float, int]]) -> tuple[float, ...]:
    """Fit Platt scaling coefficients. Smoothed targets keep them finite when the classes are perfectly separable."""
    *raw_features, labels = (
        np.array(rows, float).reshape(-1, len(_FEATURE_SCALES) + 1).T
    )
    num_good = labels.sum()
    num_bad = (1 - labels).sum()
    ones = np.ones_like(labels)
    targets = np.where(
        labels == GOOD, (num_good + 1) / (num_good + 2), 1 / (num_bad + 2)
    )
    features = np.column_stack(
        [
            ones,
            *(
                np.tanh(values / scale)
                for values, scale in zip(raw_features, _FEATURE_SCALES.values())
            ),
        ]
    )
    return tuple(fit_logistic(features, targets, ones, penalty=1e-4).tolist())
