"""Supply reports: factory deliveries, restock timing and batch traceability."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.columns import total, filter_not_null
from frostline.functions.times import seconds_between, truncate_to_week
from frostline.operators.hot_keys import BLOCK, Blocks
from frostline.operators.movements import (
    ADDITION,
    DRAW,
    filter_valid_movements,
    is_addition,
    is_draw,
)
from frostline.operators.timeline import Timeline
from frostline.session import HOT_KEY_ROWS
from frostline.sources.storage import materialize

# Maximum expected increment of a factory's batch counter between consecutive messages.
MAX_BATCH_STEP = 5

# Columns the ledger must retain for ``trace_batches``.
TRACE_COLUMNS = ("hospital_id", "factory_id", "batch_id", BLOCK)


def compute_cumulative_supply(slots: DataFrame) -> DataFrame:
    """Compute each warehouse's running stock total from additions only."""
    order_by = ["ts", "quantity", "message_id"]
    return (
        Timeline.of(
            filter_valid_movements(slots).select("warehouse_id", *order_by),
            ["warehouse_id"],
            order_by,
            census=slots,
        )
        .running_sum(seq=F.lit(1), stock=F.col("quantity"))
        .rows.select("warehouse_id", "seq", *order_by, "stock")
    )


def compute_weekly_supply_demand(movements: DataFrame) -> DataFrame:
    """Compare units supplied with units ordered, per vaccine and week."""
    cumulative_window = (
        Window.partitionBy("vaccine_id")
        .orderBy("week_start")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        filter_valid_movements(movements)
        .groupBy("vaccine_id", truncate_to_week("ts").alias("week_start"))
        .agg(
            total("quantity", is_addition()).alias("supplied"),
            total("quantity", is_draw()).alias("ordered"),
        )
        .withColumn("balance", F.expr("supplied - ordered"))
        .withColumn("running_balance", F.sum("balance").over(cumulative_window))
    )


def find_batch_counter_anomalies(
    slots: DataFrame, max_step: int = MAX_BATCH_STEP
) -> DataFrame:
    """Find ``gap``, ``restart`` and ``reused`` anomalies in each factory slot's batch counter.

    A row with the same timestamp and batch ID as the previous one is a duplicate message and is not reported.
    """
    keys = ["factory_id", "slot"]
    order_by = ["ts", "batch_id"]
    step = F.col("batch_id").cast("decimal(20)") - F.col("previous_batch_id")
    anomaly_type = (
        F.when(step > max_step, "gap")
        .when(step < 0, "restart")
        .when((step == 0) & (F.col("ts") != F.col("previous_ts")), "reused")
    )
    return (
        Timeline.of(
            filter_not_null(slots, "ts").select(*keys, *order_by).dropna(),
            keys,
            order_by,
            census=slots,
        )
        .previous(previous_ts=F.col("ts"), previous_batch_id=F.col("batch_id"))
        .rows.select(
            *keys, *order_by, "previous_batch_id", anomaly_type.alias("finding")
        )
        .where("finding IS NOT NULL")
    )


def restock_wait(orders: DataFrame, slots: DataFrame) -> DataFrame:
    """Match each order to the last restock at or before it and the next restock after it.

    This is a backward and forward as-of join, implemented by sorting orders and restocks into one timeline.
    """
    restocks = (
        filter_valid_movements(slots)
        .where("quantity > 0")
        .groupBy("vaccine_id", "ts")
        .agg(F.sum("quantity").alias("units"), F.lit(False).alias("is_order"))
    )
    order_events = filter_not_null(orders, "ts").select(
        "message_id", "vaccine_id", "ts", F.lit(True).alias("is_order")
    )
    events = order_events.where("vaccine_id IS NOT NULL").unionByName(
        restocks, allowMissingColumns=True
    )
    vaccine_keys = orders.select("vaccine_id").union(slots.select("vaccine_id"))
    is_restock = ~F.col("is_order")
    return (
        Timeline.of(events, ["vaccine_id"], ["ts", "is_order"], vaccine_keys)
        .fill_forward(last_restock_at=F.when(is_restock, F.col("ts")))
        .fill_backward(
            next_restock_at=F.when(is_restock, F.col("ts")), next_units=F.col("units")
        )
        .rows.where("is_order")
        .withColumn("wait_seconds", seconds_between("ts", "next_restock_at"))
        .select(
            "message_id",
            "vaccine_id",
            "ts",
            "last_restock_at",
            "next_restock_at",
            "wait_seconds",
            "next_units",
        )
    )


def trace_batches(ledger: DataFrame) -> DataFrame:
    """Allocate units from additions to draws in FIFO order.

    A warehouse's k-th unit drawn is matched to its k-th unit added, even if that was added later. The cumulative
    totals of draws and additions split the unit numbers into intervals, each belonging to the first draw and the
    first addition whose totals reach its end. Matching therefore needs a sort but no join. Units drawn in excess
    of total supply have a null addition.
    """
    applied_movements = materialize(
        ledger.where("applied AND quantity > 0").select(
            "warehouse_id", "seq", "kind", "quantity", *TRACE_COLUMNS
        )
    )
    regular_movements = applied_movements.where(F.col(BLOCK) == 0)
    hot_key_movements = applied_movements.where(F.col(BLOCK) > 0)

    # For warehouses that the ledger did not split into blocks, both sorts share a single shuffle.
    allocations = _allocate_units(
        _with_cumulative_units(regular_movements.repartition("warehouse_id")),
        ["warehouse_id"],
    )
    if hot_key_movements.isEmpty():
        return allocations

    # Hot keys are allocated per unit range, with each movement clipped to the ranges it overlaps. There are only a
    # few ranges per block, so they are safe to broadcast.
    clipped_movements = (
        _with_cumulative_units(hot_key_movements, in_blocks=True)
        .join(
            F.broadcast(_split_unit_ranges(hot_key_movements)),
            ["warehouse_id", "kind", BLOCK],
        )
        .where("last_unit > stretch_start AND last_unit - quantity < stretch_end")
        .withColumn(
            "last_unit", F.expr("least(last_unit, stretch_end) - stretch_start")
        )
    )
    return allocations.union(
        _allocate_units(clipped_movements, ["warehouse_id", "stretch_start"])
    )


def _with_cumulative_units(movements: DataFrame, in_blocks: bool = False) -> DataFrame:
    """Add ``last_unit``: the running total of ``quantity`` per warehouse and movement kind."""
    blocks = Blocks(movements, ("warehouse_id", "kind"), ("seq",), in_blocks)
    return Timeline(blocks).running_sum(last_unit=F.col("quantity")).blocks.rows


def _build_unit_timeline(boundaries: DataFrame, keys: Sequence[str]) -> Timeline:
    """Build a timeline ordered by ``last_unit``. The ledger already split hot keys, so skew detection is skipped."""
    return Timeline.of(
        boundaries,
        keys,
        ["last_unit", "kind"],
        most_rows=HOT_KEY_ROWS.of(boundaries.sparkSession),
    )


def _split_unit_ranges(hot_key_movements: DataFrame) -> DataFrame:
    """Split the unit numbers into ranges at each ledger block's cumulative draw and addition totals.

    No allocation crosses a range boundary. Each range lies within the draws of one block and the additions of
    one block, and has one row per movement kind.
    """
    block_totals = hot_key_movements.groupBy("warehouse_id", "kind", BLOCK).agg(
        F.sum("quantity").alias("quantity")
    )
    boundaries = _with_cumulative_units(
        block_totals.withColumnRenamed(BLOCK, "seq").repartition("warehouse_id")
    )
    return (
        _build_unit_timeline(boundaries, ["warehouse_id"])
        .fill_backward(
            draws=F.when(is_draw(), F.col("seq")),
            additions=F.when(is_addition(), F.col("seq")),
        )
        .previous(previous_end=F.col("last_unit"))
        .rows.selectExpr(
            "warehouse_id",
            "coalesce(previous_end, 0) AS stretch_start",
            "last_unit AS stretch_end",
            f"stack(2, {DRAW}, draws, {ADDITION}, additions) AS (kind, {BLOCK})",
        )
        .where("stretch_start < stretch_end")
    )


def _allocate_units(boundaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Assign the units between consecutive ``last_unit`` boundaries to the draw and addition that contain them."""
    return (
        _build_unit_timeline(boundaries, keys)
        .previous(previous_end=F.col("last_unit"))
        .fill_backward(
            draw=F.when(is_draw(), F.struct("seq", "hospital_id")),
            addition=F.when(is_addition(), F.struct("seq", "factory_id", "batch_id")),
        )
        .rows.selectExpr(
            "warehouse_id",
            "draw.seq AS draw_seq",
            "addition.seq AS addition_seq",
            "draw.hospital_id",
            "addition.factory_id",
            "addition.batch_id",
            "last_unit - coalesce(previous_end, 0) AS units",
        )
        .where("draw_seq IS NOT NULL AND units > 0")
    )


def summarize_batch_distribution(slots: DataFrame, allocations: DataFrame) -> DataFrame:
    """Summarize supplied, delivered and remaining units and the hospital count per factory, batch and vaccine.

    ``allocations`` is the output of ``trace_batches``. Batch counters can restart, and deliveries that share a
    batch ID have identical labels, so they are recalled together.
    """
    batch_keys = ["factory_id", "batch_id", F.col("warehouse_id").alias("vaccine_id")]
    supplied = (
        filter_valid_movements(slots)
        .where("quantity > 0")
        .select(*batch_keys, "quantity")
    )
    delivered = allocations.where("addition_seq IS NOT NULL").select(
        *batch_keys, "hospital_id", "units"
    )
    return (
        supplied.unionByName(delivered, allowMissingColumns=True)
        .groupBy("factory_id", "batch_id", "vaccine_id")
        .agg(
            total("quantity").alias("supplied_units"),
            total("units").alias("delivered_units"),
            (total("quantity") - total("units")).alias("remaining_units"),
            F.count_distinct("hospital_id").alias("hospitals"),
        )
    )
