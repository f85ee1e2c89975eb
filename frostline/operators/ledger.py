"""The stock ledger: each warehouse's running balance after every movement.

Stock starts at 0. Additions always apply. A draw is skipped if the stock is exactly 0 and applies in full
otherwise, even if the balance goes negative. Because of the skips, the balance is not a cumulative sum and cannot be
computed with a window function. Spark sorts the movements, and numpy sums them between stockouts in Arrow batches.
A warehouse that is a hot key is split into blocks that are processed in parallel, each from its exact opening stock.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.times import EPOCH, timestamp_ntz_literal, seconds_between
from frostline.operators.hot_keys import BLOCK, split_hot_keys
from frostline.operators.ledger_blocks import (
    CHANGE,
    EVENTS,
    GUARDED,
    compute_block_opening_balances,
    with_effects,
)
from frostline.operators.movements import filter_valid_movements

# Sort orders for applying movements: by event time and by broker arrival time.
EVENT_ORDER = ("ts", "kind", "quantity", "message_id", "slot")
ARRIVAL_ORDER = ("received_at", "kind", "message_id", "slot")

LEDGER_RESULT_SCHEMA = "seq BIGINT, stock BIGINT, applied BOOLEAN"


def compute_ledger(
    movements: DataFrame,
    order_cols: Sequence[str] = EVENT_ORDER,
    *,
    keep: Sequence[str] = (),
    keys: Sequence[str] = ("warehouse_id",),
    balances: DataFrame | None = None,
    most_rows: int | None = None,
) -> DataFrame:
    """Apply movements in order, adding ``seq`` (1-based per ledger), ``stock`` (the new balance) and ``applied``.

    Args:
        movements: Output of ``build_stock_movements``. Rows rejected by ``filter_valid_movements`` are dropped.
        order_cols: The sort columns. The first must be a timestamp.
        keep: Columns to pass through besides the keys, the sort columns, ``kind`` and ``quantity``. Include ``BLOCK``
            to reuse the ledger's blocks downstream.
        keys: The integer or boolean columns that identify one ledger.
        balances: Opening ``seq`` and ``stock`` for any of the ledgers, as returned by ``get_closing_balances``.
        most_rows: Upper bound on the number of movements, if known.
    """
    output_cols = list(dict.fromkeys([*keys, *order_cols, "kind", "quantity", *keep]))
    input_cols = [name for name in output_cols if name != BLOCK]
    entries = filter_valid_movements(movements, order_cols[0]).selectExpr(
        *input_cols, "bigint(NULL) AS seq", "bigint(NULL) AS stock"
    )
    if balances is not None:
        entries = _add_opening_balances(entries, balances)
    blocks = split_hot_keys(entries, keys, order_cols, movements, most_rows)
    entries = (
        _add_opening_balances(blocks.rows, compute_block_opening_balances(blocks))
        if blocks.has_hot_keys
        else blocks.rows
    )

    # Each result depends on the preceding rows. Marking the UDF nondeterministic stops Catalyst from removing the sort
    # or pushing filters below the UDF. Unlike with ``mapInArrow``, the other columns never leave the JVM.
    ledger_udf = F.arrow_udf(_book, LEDGER_RESULT_SCHEMA).asNondeterministic()
    return (
        entries.repartition(*blocks.group)
        .withColumn("_prefix", _pack_sort_prefix(blocks.group, order_cols[0]))
        .sortWithinPartitions("_prefix", *blocks.group, *order_cols)
        .transform(with_effects)
        .select(
            *output_cols,
            ledger_udf(CHANGE, GUARDED, EVENTS, *blocks.group).alias("booking"),
        )
        .where("kind IS NOT NULL")
        .select(*output_cols, "booking.*")
    )


def get_closing_balances(ledger: DataFrame) -> DataFrame:
    """Return the latest ``seq`` and ``stock`` for each warehouse."""
    return ledger.groupBy("warehouse_id").agg(
        F.max("seq").alias("seq"), F.max_by("stock", "seq").alias("stock")
    )


def _add_opening_balances(entries: DataFrame, balances: DataFrame) -> DataFrame:
    """Add each balance as one entry that summarizes all earlier ones. Its null timestamp makes it sort first."""
    return entries.unionByName(balances, allowMissingColumns=True)


def _pack_sort_prefix(group_cols: Sequence[str], time_col: str) -> Column:
    """Pack the group key and epoch seconds into one long, or return -1 if the group's values do not fit.

    Spark compares the first sort column in memory and fetches whole rows on a tie, so that column should rarely tie.
    """
    radix = 2 ** (31 // len(group_cols))
    prefix = F.lit(0)
    for value in (F.col(name).cast("long") for name in group_cols):
        prefix = prefix * radix + F.when(value.between(0, radix - 1), value)
    epoch_seconds = F.least(
        F.greatest(seconds_between(timestamp_ntz_literal(EPOCH), time_col), F.lit(0)),
        F.lit(2**32 - 1),
    )
    return F.coalesce(prefix * 2**32 + epoch_seconds, F.lit(-1))


def _book(batches: Iterator[tuple[pa.Array, ...]]) -> Iterator[pa.Array]:
    """Compute running balances per group in a sorted partition, holding only one batch in memory at a time."""
    last_group, seq, stock = None, 0, 0
    for batch in batches:
        changes, guarded, event_counts, *key_arrays = (
            column.to_numpy(zero_copy_only=False) for column in batch
        )
        groups = np.stack(key_arrays)
        is_group_start = np.append(
            groups[:, 0].tolist() != last_group,
            (groups[:, 1:] != groups[:, :-1]).any(axis=0),
        )

        applied = _compute_applied_mask(stock, is_group_start, changes, guarded)
        balances = _compute_running_sums(stock, is_group_start, changes * applied)
        seqs = _compute_running_sums(seq, is_group_start, event_counts)

        last_group = groups[:, -1].tolist()
        seq = int(seqs[-1])
        stock = int(balances[-1])
        yield pa.StructArray.from_arrays(
            [seqs, balances, applied], ["seq", "stock", "applied"]
        )


def _compute_running_sums(
    initial_value: int, is_group_start: np.ndarray, values: np.ndarray
) -> np.ndarray:
    """Return the cumulative sum, continuing from ``initial_value`` and resetting to 0 before each new group."""
    sums = values.cumsum()
    return (
        sums
        - np.append(-initial_value, (sums - values)[is_group_start])[
            is_group_start.cumsum()
        ]
    )


def _compute_applied_mask(
    opening_stock: int,
    is_group_start: np.ndarray,
    changes: np.ndarray,
    guarded: np.ndarray,
) -> np.ndarray:
    """Flag the entries that apply. Stock is a cumulative sum between stockouts, so Python loops once per stockout."""
    prefix_sums = (
        _compute_running_sums(opening_stock, is_group_start, changes) - changes
    )
    group_ids = is_group_start.cumsum()
    applied = np.ones(len(changes), bool)
    group_ends, run_ends = (
        np.append(np.flatnonzero(mask), len(changes))
        for mask in (is_group_start, is_group_start | ~guarded)
    )
    stockout_candidates = np.flatnonzero(guarded & (prefix_sums == 0))
    for index in stockout_candidates[
        np.unique(group_ids[stockout_candidates], return_index=True)[1]
    ]:
        group_end = group_ends[group_ids[index]]
        while index < group_end:
            # Stock stays at 0 for the whole run of draws. The next stockout is a draw at the run's final prefix sum.
            run_end = run_ends[run_ends.searchsorted(index, "right")]
            applied[index:run_end] = False
            stockout_offsets = np.flatnonzero(
                guarded[run_end:group_end]
                & (
                    prefix_sums[run_end:group_end]
                    == prefix_sums[run_end - 1] + changes[run_end - 1]
                )
            )
            index = (
                run_end + stockout_offsets[0] if len(stockout_offsets) else group_end
            )
    return applied
