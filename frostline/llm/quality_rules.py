"""Rule-based text quality filtering using word counts, repetition and metrics from public tokenizers.

Tokenizers are trained on ordinary prose, so their *fertility* on a text shows how typical it is. Symbol-heavy text
and encoded data have few characters per token, mojibake triggers byte fallback, and lists, separators and repeated
words have low token entropy. Normal ranges depend on the language and even more on the script.
"""

import math
from collections import Counter
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from frostline.llm.expressions import unique_column_name, sanitize_text
from frostline.llm.vocabularies import PieceModel, RankFile
from frostline.llm.word_cache import WORD_CACHE_SIZE, CachedEncoder, WordBatch
from frostline.llm.workers import build_arrow_udf

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW_WORDS = 5
SYMBOLS = b"#*$%&|<>"

# Entropy is computed over windows of this many tokens, so that it does not grow with text length.
ENTROPY_WINDOW_TOKENS = 128


@dataclass(frozen=True)
class QualityThresholds:
    """Accepted ranges for the tokenizer metrics. Entropy is normalized by the maximum possible for a window."""

    min_chars_per_token: float
    max_chars_per_token: float
    max_fallback_share: float
    min_entropy: float


# Scripts with poorer vocabulary coverage get looser thresholds. Texts in an unlisted script, or with no letters,
# fall back to "other".
SCRIPT_THRESHOLDS = {
    "Latin": QualityThresholds(1.6, 7.0, 0.20, 0.76),
    "Cyrillic": QualityThresholds(1.3, 6.0, 0.15, 0.72),
    "Greek": QualityThresholds(1.0, 5.0, 0.30, 0.66),
    "Arabic": QualityThresholds(0.9, 5.0, 0.30, 0.62),
    "Hebrew": QualityThresholds(0.9, 5.0, 0.30, 0.62),
    "Devanagari": QualityThresholds(0.5, 4.0, 0.50, 0.50),
    "Thai": QualityThresholds(0.5, 4.0, 0.50, 0.50),
    "Hangul": QualityThresholds(0.6, 4.0, 0.65, 0.66),
    "Han": QualityThresholds(0.4, 3.0, 0.65, 0.66),
    "other": QualityThresholds(0.25, 7.0, 1.00, 0.35),
}

# Well-covered languages get tighter thresholds, applied only when the detected script matches the language.
LANGUAGE_THRESHOLDS = {
    ("en", "Latin"): QualityThresholds(2.1, 7.0, 0.05, 0.79),
    ("de", "Latin"): QualityThresholds(2.0, 6.0, 0.05, 0.79),
    ("fr", "Latin"): QualityThresholds(2.0, 6.0, 0.05, 0.79),
    ("es", "Latin"): QualityThresholds(2.0, 6.0, 0.05, 0.78),
}

_SCRIPT_PATTERNS = {
    name: rf"\p{{Script={name}}}" for name in SCRIPT_THRESHOLDS if name != "other"
} | {"Han": r"[\p{Script=Han}\p{Script=Hiragana}\p{Script=Katakana}]"}

_METRICS_TYPE = pa.struct(
    [
        *(
            (name, pa.int64())
            for name in (
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            )
        ),
        ("script", pa.string()),
        ("n_tokens", pa.int64()),
        *(
            (name, pa.float64())
            for name in ("chars_per_token", "fallback_share", "token_entropy")
        ),
    ]
)


@dataclass(frozen=True)
class QualityRules:
    """Evaluates each document independently, in a single pass without a shuffle.

    ``ranks`` is used for characters per token and entropy, and ``pieces`` for the byte fallback rate.
    ``language_bands`` and ``script_bands`` extend or override the default thresholds.
    """

    ranks: RankFile
    pieces: PieceModel
    language_bands: Mapping[tuple[str, str], QualityThresholds] | None = None
    script_bands: Mapping[str, QualityThresholds] | None = None

    def assess(self, docs: DataFrame) -> DataFrame:
        """Add quality metrics for ``text``, plus ``base_failed``, ``kept`` and ``reason`` (the first failed rule).

        Null or empty texts have no words and are rejected; long texts are not truncated. Thresholds are inclusive. A
        null or unknown ``lang`` falls back to the script's thresholds. Duplicate rows are preserved, and empty input
        returns no rows. Other columns pass through, but are overwritten if they share a name with an output column.
        """
        metrics_col = unique_column_name(docs, "measures")
        metrics = F.col(metrics_col)
        reason = self._reason(metrics)
        status = {
            "base_failed": _base_rejection_reason(metrics).isNotNull(),
            "kept": reason.isNull(),
            "reason": reason,
        }
        columns = {field.name: metrics[field.name] for field in _METRICS_TYPE}
        return (
            self._measured(docs, metrics_col)
            .withColumns(columns | status)
            .drop(metrics_col)
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to the rows that pass ``assess``, leaving the input columns unchanged and adding none."""
        metrics_col = unique_column_name(docs, "measures")
        return (
            self._measured(docs, metrics_col)
            .where(self._reason(F.col(metrics_col)).isNull())
            .drop(metrics_col)
        )

    def fitted_to(
        self, trusted_docs: DataFrame, languages: Sequence[str], tail: float = 0.001
    ) -> "QualityRules":
        """Return a copy with each threshold for ``languages`` fitted to reject only a ``tail`` of trusted documents.

        Use this to recalibrate for other vocabularies or text domains. Metrics are rounded outwards to two decimals,
        so that exact percentiles over all documents need little memory.
        """

        def upper_bound(metric: str) -> Column:
            return (
                F.expr(
                    f"percentile_disc({1 - tail}) WITHIN GROUP (ORDER BY ceil(100 * {metric}))"
                )
                / 100
            )

        limits = (
            -upper_bound("-chars_per_token"),
            upper_bound("chars_per_token"),
            upper_bound("fallback_share"),
            -upper_bound("-token_entropy"),
        )
        metrics_df = self.assess(
            trusted_docs.where(F.col("lang").isin(*languages))
        ).where("NOT base_failed")
        rows = metrics_df.groupBy("lang", "script").agg(*limits).collect()
        thresholds = {
            (language, script): QualityThresholds(*values)
            for language, script, *values in rows
        }
        return replace(
            self, language_bands={**(self.language_bands or {}), **thresholds}
        )

    def _measured(self, docs: DataFrame, metrics_col: str) -> DataFrame:
        schema = from_arrow_type(_METRICS_TYPE).simpleString()
        metrics_udf = build_arrow_udf(
            docs.sparkSession,
            lambda: TextMetricsCalculator(self.ranks, self.pieces),
            schema,
        )
        return docs.withColumn(metrics_col, metrics_udf(sanitize_text()))

    def _reason(self, metrics: Column) -> Column:
        thresholds = self._band(metrics["script"])
        # Mean token length is noisy for short texts, so allow a tolerance of one standard error.
        tolerance = 1 / F.sqrt(F.greatest(metrics["n_tokens"], F.lit(1)))
        return F.coalesce(
            _base_rejection_reason(metrics),
            F.when(
                metrics["chars_per_token"]
                < thresholds["min_chars_per_token"] - tolerance,
                "short_tokens",
            ),
            F.when(
                metrics["chars_per_token"]
                > thresholds["max_chars_per_token"] + tolerance,
                "long_tokens",
            ),
            F.when(
                metrics["fallback_share"] > thresholds["max_fallback_share"],
                "byte_fallback",
            ),
            F.when(metrics["token_entropy"] < thresholds["min_entropy"], "low_entropy"),
        )

    def _band(self, script: Column) -> Column:
        def to_struct(limits: QualityThresholds) -> Column:
            return F.struct(
                *(
                    F.lit(float(limit)).alias(name)
                    for name, limit in vars(limits).items()
                )
            )

        by_language = [
            F.when(
                (F.col("lang") == language) & (script == expected_script),
                to_struct(limits),
            )
            for (language, expected_script), limits in {
                **LANGUAGE_THRESHOLDS,
                **(self.language_bands or {}),
            }.items()
        ]
        by_script = {**SCRIPT_THRESHOLDS, **(self.script_bands or {})}
        return F.coalesce(
            *by_language,
            *(
                F.when(script == name, to_struct(limits))
                for name, limits in by_script.items()
            ),
        )


class TextMetricsCalculator:
    """Computes all quality metrics for a batch of texts."""

    def __init__(self, ranks: RankFile, pieces: PieceModel):
        self._encoders = [
            CachedEncoder(vocabulary.encoder(), WORD_CACHE_SIZE // 2)
            for vocabulary in (ranks, pieces)
        ]
        self._is_fallback = pieces.fallback_mask()
        self._script_names = ["other", *_SCRIPT_PATTERNS]
        self._script_of = _build_script_table()

    def __call__(self, texts: pa.Array) -> pa.StructArray:
        words = WordBatch(texts)
        encodings = (
            _split_ids_by_text(encoder.encode(words)) for encoder in self._encoders
        )
        return pa.array(
            list(map(self._measure, texts.to_pylist(), *encodings)), _METRICS_TYPE
        )

    def _measure(
        self, text: str, token_ids: np.ndarray, piece_ids: np.ndarray
    ) -> tuple:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        script_counts = np.bincount(
            self._script_of.take(code_points, mode="clip"), minlength=2
        )[1:]
        return (
            *_compute_text_counts(text),
            self._script_names[script_counts.argmax()],
            len(token_ids),
            len(text) / max(len(token_ids), 1),
            np.count_nonzero(self._is_fallback.take(piece_ids))
            / max(len(piece_ids), 1),
            _normalized_entropy(token_ids),
        )


def _base_rejection_reason(metrics: Column) -> Column:
    too_repetitive = (
        100 * metrics["n_repeat_words"] > MAX_REPEAT_PERCENT * metrics["n_words"]
    )
    return F.when(metrics["n_words"] < MIN_WORDS, "too_short").when(
        too_repetitive, "repetitive"
    )


def _compute_text_counts(text: str) -> tuple[int, int, int, int, int]:
    """Count words (split on ASCII whitespace), word code points, symbols, duplicate lines and repeated n-gram words."""
    data = text.encode()
    words = data.split()
    num_whitespace = len(data) - sum(map(len, words))
    num_symbols = len(data) - len(data.translate(None, SYMBOLS))
    lines = [line for line in data.split(b"\n") if line.strip()]
    return (
        len(words),
        len(text) - num_whitespace,
        num_symbols,
        len(lines) - len(set(lines)),
        _count_repeated_words(words),
    )


def _count_repeated_words(words: list[bytes]) -> int:
    ngrams = list(zip(*(words[start:] for start in range(REPEAT_WINDOW_WORDS))))
    if len(set(ngrams)) == len(ngrams):
        return 0
    ngram_counts = Counter(ngrams)
    starts = [start for start, ngram in enumerate(ngrams) if ngram_counts[ngram] > 1]
    return REPEAT_WINDOW_WORDS + sum(
        min(curr - prev, REPEAT_WINDOW_WORDS) for prev, curr in pairwise(starts)
    )


def _normalized_entropy(token_ids: np.ndarray) -> float:
    """Return token entropy over equal-sized windows of the full text, normalized by the maximum possible."""
    if len(token_ids) < 2:
        return 0.0
    window_ids = (
        np.arange(len(token_ids))
        * math.ceil(len(token_ids) / ENTROPY_WINDOW_TOKENS)
        // len(token_ids)
    )
    token_counts = np.unique_counts(window_ids << 32 | token_ids).counts
    window_sizes = np.bincount(window_ids)
    return 1 - (token_counts @ np.log2(token_counts)) / (
        window_sizes @ np.log2(window_sizes)
    )


def _split_ids_by_text(id_lists: pa.ListArray) -> list[np.ndarray]:
    return np.split(id_lists.values.to_numpy(), id_lists.offsets.to_numpy()[1:-1])


def _build_script_table() -> np.ndarray:
    """Map code points to script ids: 0 for non-letters, 1 for unlisted scripts, and 2 and up for listed scripts."""
    characters = "".join(map(chr, range(0x30000)))
    table = np.zeros(len(characters), np.uint8)
    for script_id, pattern in enumerate([r"\p{L}", *_SCRIPT_PATTERNS.values()], 1):
        for match in regex.finditer(rf"(?:(?=\p{{L}}){pattern})+", characters):
            table[match.start() : match.end()] = script_id
    return table
