"""Mitigate data skew by splitting the ordered rows of hot keys into blocks that separate tasks can process.

Salting distributes a key's rows randomly, which breaks order-dependent operations. Instead, each hot key is
range-partitioned at sampled boundaries, so every block is a contiguous range of its rows. Operators process
the blocks in parallel and then propagate a small summary from each block to the following ones.

Sampling only determines the boundaries. No rows are dropped, and results do not depend on the boundaries.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.session import HOT_KEY_ROWS
from frostline.sources.storage import materialize

BLOCK = "_block"

# Block size grows to keep the block count within this limit. This bounds the boundary arrays and every table with
# one row per block regardless of data volume, so such tables are safe to broadcast.
MAX_BLOCKS = 1 << 18

# Number of blocks for a key just above the hot key threshold.
_MIN_BLOCKS = 8
_SAMPLES_PER_BLOCK = 16


@dataclass(frozen=True)
class Blocks:
    """Rows with a ``BLOCK`` column: 0 for unsplit keys, and 1, 2, ... in sort order for hot keys."""

    rows: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    has_hot_keys: bool

    @property
    def group(self) -> list[str]:
        """The columns to partition by."""
        return [*self.keys, BLOCK] if self.has_hot_keys else list(self.keys)

    @property
    def hot_rows(self) -> DataFrame:
        return self.rows.where(F.col(BLOCK) > 0)


def split_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    census: DataFrame | None = None,
    most_rows: int | None = None,
) -> Blocks:
    """Assign block numbers to the rows of every key that is too large for a single shuffle partition.

    Hot rows are materialized with their block numbers, so later passes and task retries see the same assignment.

    Args:
        rows: Input rows. Keys must not be null.
        keys: The columns that identify one ordered sequence of rows.
        order_cols: The sort columns. Tied rows must be interchangeable. Ties are broken randomly, so even a large
            number of exact duplicates is spread across blocks.
        census: A cheaper DataFrame to count with a similar key distribution, such as ``rows`` before a costly filter.
        most_rows: Upper bound on rows per key, if known. Size estimation is skipped if this rules out hot keys.
    """
    unsplit = Blocks(
        rows.withColumn(BLOCK, F.lit(0)),
        tuple(keys),
        tuple(order_cols),
        has_hot_keys=False,
    )
    threshold = HOT_KEY_ROWS.of(rows.sparkSession)
    if most_rows is not None and most_rows <= threshold:
        return unsplit
    hot_key_sizes = _estimate_hot_key_sizes(
        rows if census is None else census.dropna(subset=list(keys)), keys, threshold
    )
    if not hot_key_sizes:
        return unsplit

    is_hot = _key(keys).isin(*hot_key_sizes)
    block_rows = max(
        threshold / _MIN_BLOCKS, sum(hot_key_sizes.values()) / MAX_BLOCKS, 1
    )
    boundaries = _compute_block_boundaries(
        rows.where(is_hot), keys, order_cols, block_rows
    )
    hot_rows = (
        rows.where(is_hot)
        .select("*", _key(keys), _position(order_cols))
        .join(F.broadcast(boundaries), "_key", "left")
    )
    hot_rows = _assign_blocks(
        hot_rows, most_blocks=int(2 * max(hot_key_sizes.values()) / block_rows)
    ).select(*unsplit.rows.columns)
    return Blocks(
        unsplit.rows.where(~is_hot).union(materialize(hot_rows)),
        unsplit.keys,
        unsplit.order,
        has_hot_keys=True,
    )


def _key(keys: Sequence[str]) -> Column:
    """Hash key columns of any type to one number. Collisions are harmless: the colliding key is also split."""
    return F.xxhash64(*keys).alias("_key")


def _position(order_cols: Sequence[str]) -> Column:
    return F.struct(*order_cols, F.rand().alias("_tie")).alias("_position")


def _estimate_hot_key_sizes(
    rows: DataFrame, keys: Sequence[str], threshold: int
) -> dict[int, float]:
    """Estimate the row count of each key that exceeds both ``threshold`` and the average partition size."""
    spark = rows.sparkSession
    num_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    fraction = min(1.0, _MIN_BLOCKS * _SAMPLES_PER_BLOCK / threshold)
    counts = rows.select(_key(keys)).sample(fraction).rollup("_key").count()
    sizes = {
        key: count / fraction
        for key, count in counts.orderBy(F.desc("count")).take(num_partitions + 1)
    }
    total_rows = sizes.pop(None, 0)
    return {
        key: size
        for key, size in sizes.items()
        if size > max(threshold, total_rows / num_partitions)
    }


def _compute_block_boundaries(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str], block_rows: float
) -> DataFrame:
    """Return each key with ``_cuts``, a sorted array of boundary positions about ``block_rows`` rows apart."""
    samples_per_block = min(_SAMPLES_PER_BLOCK, int(block_rows))
    return (
        rows.sample(samples_per_block / block_rows)
        .select(_key(keys), _position(order_cols))
        .withColumn(
            "_rank",
            F.row_number().over(Window.partitionBy("_key").orderBy("_position")),
        )
        .where(F.col("_rank") % samples_per_block == 0)
        .groupBy("_key")
        .agg(F.sort_array(F.collect_list("_position")).alias("_cuts"))
    )


def _assign_blocks(rows: DataFrame, most_blocks: int) -> DataFrame:
    """Assign blocks by binary search for ``_position`` in ``_cuts``, unrolled so that it runs as generated code."""
    rows = rows.withColumn(BLOCK, F.lit(1))
    for power in reversed(range(most_blocks.bit_length())):
        step = 1 << power
        boundary_reached = f"try_element_at(_cuts, {BLOCK} + {step - 1}) <= _position"
        rows = rows.withColumn(
            BLOCK, F.expr(f"{BLOCK} + if({boundary_reached}, {step}, 0)")
        )
    return rows
