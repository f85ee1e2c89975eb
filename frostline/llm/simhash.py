"""Near-duplicate detection with 64-bit SimHash fingerprints, using a covering code to generate join keys (anchors).

Anchors are the codewords of a Hamming code with covering radius 1: every bit string is indexed under an anchor at
most one bit away. If two bit strings differ in at most t bits, each is within 1 + t bits of the other's anchor. Each
fingerprint therefore probes every anchor within the covering radius plus the threshold, and is compared with the
fingerprints indexed there. There are no false negatives.

Over all 64 bits with a threshold of 3, that would be about 10,600 probes per fingerprint. Instead, the code is applied
to each half, since one half must be within half the threshold. Each half probes 33 anchors, out of 2^28 in total.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations, repeat
from operator import xor

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.components import connected_components
from frostline.llm.expressions import unique_column_name, sanitize_text
from frostline.llm.workers import build_arrow_udf
from frostline.sources.storage import materialize

HASH_SEED = 42
COVERING_RADIUS = 1
MAX_FLIP_PATTERNS = 1_000_000
_HASH_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHash:
    """Groups near-duplicate documents into connected components of matching fingerprints.

    ``max_distance`` is the maximum Hamming distance for a match, and ``parts`` is the number of equal segments the
    code is applied to. However skewed an anchor is, each task compares at most about ``block_size`` by
    ``block_size`` fingerprints for it.
    """

    shingle_words: int = 3
    max_distance: int = 3
    parts: int = 2
    block_size: int = 1024

    def __post_init__(self):
        if (
            self.parts not in (1, 2, 4, 8)
            or min(self.shingle_words, self.block_size) < 1
            or self.max_distance < 0
        ):
            raise ValueError(f"invalid settings: {self}")

    def groups(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the group's minimum id) for each row of ``docs``.

        Texts are not truncated; null and blank texts have fingerprint 0 and are matched as usual. Duplicate rows are
        preserved, and empty input returns no rows. Rows with a null id are matched too, but ``component_id`` is null
        only if every id in the group is null. Other columns are ignored.
        """
        members = self._members(docs, F.col("doc_id"))
        component_ids = materialize(
            members.groupBy("root").agg(F.min("key").alias("component_id"))
        )
        return members.join(component_ids, "root").select(
            F.col("key").alias("doc_id"), "fingerprint", "component_id"
        )

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest ``doc_id`` (nulls last) in each group, preserving all columns.

        Rows that share an id are distinguished by content, and exact duplicates are reduced to one row.
        """
        row_key = F.concat_ws(":", "doc_id", F.xxhash64("text"))
        sort_key = F.struct(
            F.isnull("doc_id").alias("unnamed"), "doc_id", row_key.alias("row")
        )
        canonical_keys = (
            self._members(docs, sort_key)
            .groupBy("root")
            .agg(F.min("key")["row"].alias("key"))
        )
        key_col = unique_column_name(docs, "key")
        rank_col = unique_column_name(docs, "place")
        rank = F.row_number().over(Window.partitionBy(key_col).orderBy(rank_col))
        tiebreaker = F.to_json(F.struct("*").dropFields("text"))
        # An inner join reuses the window's shuffle. A semi-join would be pushed below it and shuffle all texts again.
        return (
            docs.withColumns({key_col: row_key, rank_col: tiebreaker})
            .withColumn(rank_col, rank)
            .where(F.col(rank_col) == 1)
            .join(canonical_keys.select(F.col("key").alias(key_col)), key_col)
            .drop(key_col, rank_col)
        )

    def fingerprint(self, spark: SparkSession, text: Column | str = "text") -> Column:
        """Compute the SimHash as a signed long: the bitwise strict majority of the shingles' XXH64 hashes.

        Text is ASCII-lowercased and split on ASCII whitespace. A text with too few words forms a single shingle.
        """
        shingle_words = self.shingle_words

        def hash_batch(texts: pa.Array) -> pa.Array:
            return pa.array(
                (
                    _compute_fingerprint(text, shingle_words)
                    for text in texts.to_pylist()
                ),
                pa.int64(),
            )

        return build_arrow_udf(spark, lambda: hash_batch, "bigint")(
            sanitize_text(text).cast("binary")
        )

    def neighbours(self, fingerprints: DataFrame) -> DataFrame:
        """Return all edges between distinct fingerprints as adjacency lists: ``node`` and smaller ``neighbours``."""
        code = HammingCover(64 // self.parts)
        segments = (
            fingerprints.select("fingerprint")
            .distinct()
            .select(
                "fingerprint",
                F.posexplode(code.words(F.col("fingerprint"))).alias("part", "word"),
            )
            .withColumn("syndrome", code.syndrome(F.col("word")))
        )
        index_df = segments.select(
            "fingerprint",
            "part",
            code.home(F.col("word"), F.col("syndrome")).alias("anchor"),
        )
        flip_masks = code.flips(
            fingerprints.sparkSession, COVERING_RADIUS + self.max_distance // self.parts
        )
        probe_df = segments.join(F.broadcast(flip_masks), "syndrome").select(
            "fingerprint",
            "part",
            F.col("word").bitwiseXOR(F.col("flip")).alias("anchor"),
        )

        def is_match(candidate: Column) -> Column:
            probe = F.col("fingerprint")
            return (candidate < probe) & (
                F.bit_count(candidate.bitwiseXOR(probe)) <= self.max_distance
            )

        candidates = self._meet(probe_df, index_df)
        return candidates.where(F.exists("residents", is_match)).select(
            F.col("fingerprint").alias("node"),
            F.filter("residents", is_match).alias("neighbours"),
        )

    def _meet(self, probe_df: DataFrame, index_df: DataFrame) -> DataFrame:
        """Join each probe to the fingerprints indexed under its anchor, in ``residents`` arrays of bounded size.

        Skewed anchors are salted into an n by n grid: each of the n index blocks is replicated across n ``lane``
        values, and each probe is hashed to one lane and joined to every block in it.
        """
        join_keys = ["part", "anchor"]
        skewed_keys = materialize(
            index_df.groupBy(*join_keys)
            .agg(F.ceil(F.count("*") / self.block_size).alias("cuts"))
            .where("cuts > 1")
        )
        num_salts = F.coalesce("cuts", F.lit(1)).cast("int")
        salt = F.pmod(F.hash("fingerprint"), num_salts)
        all_salts = F.explode(F.sequence(F.lit(0), num_salts - 1))
        blocks = materialize(
            index_df.join(skewed_keys, join_keys, "left")
            .select(
                *join_keys, "fingerprint", salt.alias("block"), all_salts.alias("lane")
            )
            .groupBy(*join_keys, "block", "lane")
            .agg(F.collect_list("fingerprint").alias("residents"))
        )
        return (
            probe_df.join(skewed_keys, join_keys, "left")
            .select(
                *join_keys, "fingerprint", salt.alias("lane"), all_salts.alias("block")
            )
            .join(blocks, [*join_keys, "block", "lane"])
        )

    def _members(self, docs: DataFrame, key: Column) -> DataFrame:
        """Return each row's ``key``, ``fingerprint`` and ``root``, the minimum fingerprint in its group."""
        hashed_df = materialize(
            docs.select(
                key.alias("key"),
                self.fingerprint(docs.sparkSession).alias("fingerprint"),
            )
        )
        roots = connected_components(self.neighbours(hashed_df)).withColumnRenamed(
            "node", "fingerprint"
        )
        return hashed_df.join(roots, "fingerprint", "left").withColumn(
            "root", F.coalesce("root", "fingerprint")
        )


@dataclass(frozen=True)
class HammingCover:
    """A Hamming code plus one free bit: the ``width``-bit words whose set bit positions XOR to 0."""

    width: int

    def words(self, fingerprint: Column) -> Column:
        """Split a fingerprint into ``width``-bit words."""
        offsets = range(0, 64, self.width)
        return F.array(
            *(
                F.shiftrightunsigned(F.shiftleft(fingerprint, offset), 64 - self.width)
                for offset in offsets
            )
        )

    def syndrome(self, word: Column) -> Column:
        """Compute the XOR of a word's set bit positions, using one parity check per syndrome bit."""

        def parity(bit: int) -> Column:
            mask = sum(
                1 << position for position in range(self.width) if position >> bit & 1
            )
            return (
                F.bit_count(word.bitwiseAND(F.lit(_to_signed_int64(mask)).cast("long")))
                % 2
            )

        return sum(
            F.shiftleft(parity(bit), bit) for bit in range(self.width.bit_length() - 1)
        )

    def home(self, word: Column, syndrome: Column) -> Column:
        """Decode a word to its anchor by flipping the bit at position ``syndrome``, which zeroes the syndrome."""
        return word.bitwiseXOR(
            F.call_function("shiftleft", F.lit(1).cast("long"), syndrome)
        )

    def flips(self, spark: SparkSession, radius: int) -> DataFrame:
        """Return every ``flip`` mask of at most ``radius`` bits, with the ``syndrome`` of words it maps to anchors."""
        if (
            sum(math.comb(self.width, weight) for weight in range(radius + 1))
            > MAX_FLIP_PATTERNS
        ):
            raise ValueError(
                "too many anchors per fingerprint at this distance; use more parts"
            )
        patterns = [
            pattern
            for weight in range(radius + 1)
            for pattern in combinations(range(self.width), weight)
        ]
        table = {
            "syndrome": pa.array(
                (reduce(xor, pattern, 0) for pattern in patterns), pa.int32()
            ),
            "flip": pa.array(
                (
                    _to_signed_int64(sum(1 << bit for bit in pattern))
                    for pattern in patterns
                ),
                pa.int64(),
            ),
        }
        return spark.createDataFrame(pa.table(table))


def _to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[start:] for start in range(min(shingle_words, len(words))))),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )
