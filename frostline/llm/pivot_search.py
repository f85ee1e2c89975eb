"""Exact top-k maximum inner product search, with candidates pruned by precomputed distances to pivots.

The inner product is not a metric, so vectors are lifted onto a unit sphere with one extra dimension, where a higher
product means a shorter distance. By the triangle inequality, |d(query, p) - d(candidate, p)| is a lower bound on the
query-candidate distance for every pivot p. Candidates are scored in ascending order of their tightest lower bound,
and the search stops once that bound exceeds the distance of the k-th best result.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.workers import build_arrow_udf
from frostline.sources.storage import materialize

# Distances on the unit sphere are at most 2, and are quantized to 15 bits.
_DISTANCE_STEP = 2 / 32_000
_INITIAL_CHUNK_SIZE = 256
_HITS_SCHEMA = "query_id long, vec_id long, score long"


def quantize(vector: Column | str, scale: int) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null, non-finite or overflows 32 bits."""

    def quantize_component(x: Column) -> Column:
        scaled = x.cast("double") * scale
        return F.when(F.abs(scaled) < 2.0**31 - 1, F.floor(scaled).cast("int"))

    return F.transform(vector, quantize_component)


@dataclass(frozen=True)
class PivotSpace:
    """The unit-sphere transform and its pivots. ``radius`` is the maximum norm of the indexed vectors."""

    dimensions: int
    radius: float
    pivots: np.ndarray | None = None

    def matrix(self, vectors: pa.ListArray) -> np.ndarray:
        """Convert vectors to a zero-padded matrix. Dimensions beyond the index cannot affect scores and are dropped."""
        lengths = vectors.value_lengths().to_numpy()
        padded = np.zeros(
            (len(lengths), lengths.max(initial=self.dimensions)), np.int64
        )
        padded[np.arange(padded.shape[1]) < lengths[:, None]] = (
            vectors.flatten().to_numpy()
        )
        return padded[:, : self.dimensions]

    def lift(self, candidates: np.ndarray) -> np.ndarray:
        scaled = candidates / self.radius
        return np.column_stack(
            [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
        )

    def pivot_steps(self, points: np.ndarray) -> np.ndarray:
        """Return the distance from each point on the sphere to each pivot, floored to whole quantization steps."""
        return (_chord_distance(points @ self.pivots.T) / _DISTANCE_STEP).astype(
            np.int16
        )

    def with_pivots(self, sample: np.ndarray, num_pivots: int) -> "PivotSpace":
        """Return a copy with pivots selected from the sample by farthest-first traversal."""
        points = self.lift(sample)
        pivot_indices = [0]
        max_similarity = points @ points[0]
        while len(pivot_indices) < min(num_pivots, len(points)):
            pivot_indices.append(max_similarity.argmin())
            max_similarity = np.maximum(
                max_similarity, points @ points[pivot_indices[-1]]
            )
        return PivotSpace(self.dimensions, self.radius, points[pivot_indices])


@dataclass(frozen=True)
class PivotIndex:
    """A materialized table of vectors and their pivot distances, split into ``blocks`` of bounded size."""

    table: DataFrame
    space: PivotSpace
    blocks: int

    def search(
        self,
        queries: DataFrame,
        k: int,
        exclude_self: bool = True,
        block_queries: int = 1024,
    ) -> DataFrame:
        """Return up to ``k`` top matches per query by inner product: ``query_id``, ``rank``, ``vec_id``, ``score``.

        ``queries`` has ``vec_id`` and ``vector``; invalid rows are dropped as in ``build_index``, and duplicate ids
        keep their minimum vector. Ties go to the smaller ``vec_id``. ``exclude_self`` skips the query's own id.

        Every index block is cogrouped with every query batch, and each pair emits its local top ``k`` per query.
        """
        if k < 1:
            raise ValueError("k must be positive")
        queries = materialize(
            _filter_valid_vectors(queries)
            .groupBy("vec_id")
            .agg(F.min("vector").alias("vector"))
        )
        batches = max(1, math.ceil(queries.count() / block_queries))
        query_df = queries.withColumns(
            {
                "batch": F.pmod(F.hash("vec_id"), batches),
                "block": _explode_range(self.blocks),
            }
        )
        index_df = self.table.withColumn("batch", _explode_range(batches))
        space = self.space

        def search_block(query_batch: pa.Table, block: pa.Table) -> pa.Table:
            return BlockSearch(space, block).top(query_batch, k, exclude_self)

        cogrouped = query_df.groupBy("block", "batch").cogroup(
            index_df.groupBy("block", "batch")
        )
        rank = F.row_number().over(
            Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
        )
        hits = cogrouped.applyInArrow(search_block, _HITS_SCHEMA).withColumn(
            "rank", rank
        )
        return hits.where(F.col("rank") <= k).select(
            "query_id", "rank", "vec_id", "score"
        )


def build_index(
    vectors: DataFrame,
    pivots: int = 32,
    sample_rows: int = 2048,
    block_rows: int = 8192,
) -> PivotIndex:
    """Build a pivot index from ``vec_id`` and ``vector``, an array of integers. Other columns are ignored.

    Pivots are selected from at most ``sample_rows`` rows; they affect search speed, never results. Rows with a null
    id, vector or component are dropped, as are vectors whose inner products could overflow 64 bits. Vectors with
    fewer dimensions are zero-padded. Duplicate rows remain separate candidates, and empty input produces an index
    that returns no matches.
    """
    vectors = _filter_valid_vectors(vectors)
    num_rows, dimensions, max_sq_norm = vectors.agg(
        F.count("*"), F.max(F.size("vector")), F.max(_squared_norm())
    ).first()
    space = PivotSpace(dimensions or 0, math.sqrt(max_sq_norm or 1))
    # Downsample first; otherwise every task would send a full sample to the driver.
    sampled_df = vectors.where(
        F.pmod(F.xxhash64("vec_id"), max(num_rows // sample_rows, 1)) == 0
    )
    sample = [
        row.vector
        for row in sampled_df.orderBy(F.xxhash64("vec_id"), "vector")
        .limit(sample_rows)
        .collect()
    ]
    space = space.with_pivots(
        space.matrix(pa.array(sample or [[]], pa.list_(pa.int64()))), pivots
    )

    def compute_distances(batch: pa.ListArray) -> pa.ListArray:
        steps = space.pivot_steps(space.lift(space.matrix(batch)))
        return pa.FixedSizeListArray.from_arrays(steps.ravel(), steps.shape[1]).cast(
            pa.list_(pa.int16())
        )

    distances_udf = build_arrow_udf(
        vectors.sparkSession, lambda: compute_distances, "array<smallint>"
    )
    num_blocks = max(1, math.ceil(num_rows / block_rows))
    block = F.pmod(F.hash(F.monotonically_increasing_id()), num_blocks)
    index_df = vectors.withColumns(
        {"distances": distances_udf(F.col("vector")), "block": block}
    )
    return PivotIndex(materialize(index_df), space, num_blocks)


class BlockSearch:
    """Searches one index block. ``scored`` counts the inner products computed after pruning."""

    def __init__(self, space: PivotSpace, block: pa.Table):
        self._space = space
        self._ids = block["vec_id"].to_numpy()
        self._vectors = space.matrix(block["vector"].combine_chunks())
        steps = block["distances"].combine_chunks().flatten().to_numpy()
        self._steps = np.ascontiguousarray(steps.reshape(-1, len(space.pivots)).T)
        self.scored = 0

    def top(self, queries: pa.Table, k: int, exclude_self: bool) -> pa.Table:
        vectors = self._space.matrix(queries["vector"].combine_chunks())
        norms = np.maximum(np.linalg.norm(vectors, axis=1), 1)
        steps = self._space.pivot_steps(
            np.column_stack([vectors / norms[:, None], np.zeros(len(vectors))])
        )
        # float32 is much faster than integer arithmetic, and exact as long as every sum stays below 2^24.
        dtype = (
            np.float32
            if norms.max(initial=1) * self._space.radius < 2**24
            else np.int64
        )
        candidates = self._vectors.astype(dtype)

        hits = [np.empty((3, 0), np.int64)]
        for query_id, vector, norm, query_steps in zip(
            queries["vec_id"].to_numpy(), vectors, norms, steps
        ):
            bounds = np.abs(self._steps - query_steps[:, None]).max(axis=0)
            order = np.argsort(bounds, kind="stable")
            if exclude_self:
                order = order[self._ids[order] != query_id]
            ids, scores = self._walk(
                candidates, vector.astype(dtype), norm, order, bounds[order], k
            )
            hits.append(np.stack([np.full(len(ids), query_id), ids, scores]))
        return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])

    def _walk(
        self,
        candidates: np.ndarray,
        query: np.ndarray,
        norm: float,
        order: np.ndarray,
        bounds: np.ndarray,
        k: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Score candidates by ascending lower bound, in growing chunks, until none of the rest can enter the top k."""
        ids = scores = np.empty(0, np.int64)
        num_scored, stop = 0, len(order)
        while num_scored < stop:
            chunk = order[num_scored : min(stop, 3 * num_scored + _INITIAL_CHUNK_SIZE)]
            num_scored += len(chunk)
            ids = np.concatenate([ids, self._ids[chunk]])
            scores = np.concatenate(
                [scores, (candidates.take(chunk, axis=0) @ query).astype(np.int64)]
            )
            if len(scores) >= k:
                kth_score = np.partition(scores, -k)[-k]
                eligible = np.flatnonzero(scores >= kth_score)
                top_k = eligible[np.lexsort((ids[eligible], -scores[eligible]))[:k]]
                ids, scores = ids[top_k], scores[top_k]
                # Allow two steps for rounding error in the two distances, so ties with the k-th hit are still scored.
                max_bound = (
                    int(
                        _chord_distance(kth_score / (norm * self._space.radius))
                        / _DISTANCE_STEP
                    )
                    + 2
                )
                stop = np.searchsorted(bounds, np.int16(max_bound), side="right")
        self.scored += num_scored
        return ids, scores


def _chord_distance(cosine: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosine, 0))


def _squared_norm() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    df = vectors.select(F.col("vec_id").cast("long"), "vector")
    return df.where(F.col("vec_id").isNotNull() & (_squared_norm() < 2.0**62))


def _explode_range(count: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
