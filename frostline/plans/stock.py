"""Queries on warehouse stock, derived from archived factory updates and hospital orders."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.times import timestamp_ntz_literal
from frostline.operators import panels, stock, supply
from frostline.operators.ledger import compute_ledger
from frostline.operators.ledger_archive import LedgerArchive, compare_daily_revisions
from frostline.operators.movements import (
    read_archived_movements,
    unpivot_factory_slots,
    filter_by_warehouses,
)
from frostline.plans.moments import ARCHIVE_END, BACKFILL_START
from frostline.sources.storage import create_scratch_dir
from frostline.sources.tables import Tables

LEDGER_COLUMNS = ("ts", "kind", "quantity", "message_id", "stock", "applied")


def factory_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot the two slots of each factory update into one row per slot."""
    columns = (
        "message_id",
        "slot",
        "factory_id",
        "warehouse_id",
        "vaccine_id",
        "quantity",
        "batch_id",
        "ts",
    )
    return _slots(spark, data_dir).select(*columns)


def stock_additions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running total of stock additions per warehouse, excluding withdrawals."""
    return supply.compute_cumulative_supply(_slots(spark, data_dir))


def stock_guarded(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full ledger of movements in time order, skipping withdrawals when stock is exactly zero."""
    ledger = compute_ledger(_movements(spark, data_dir))
    return ledger.selectExpr(
        "warehouse_id", "seq", "warehouse_id AS vaccine_id", *LEDGER_COLUMNS
    )


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest stock level for each warehouse."""
    return stock.get_latest_stock(compute_ledger(_movements(spark, data_dir)))


def daily_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute closing stock and demand per vaccine and day, filling in missing dates."""
    return stock.daily_stock(compute_ledger(_movements(spark, data_dir)))


def inventory_levels(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_END
) -> DataFrame:
    """Return each warehouse's peak stock over the last twenty seconds, for the inventory panel."""
    movements = _movements(spark, data_dir)
    active_warehouse_movements = filter_by_warehouses(
        movements, panels.recent(movements, as_of, panels.INVENTORY_WINDOW)
    )
    return panels.inventory_levels(compute_ledger(active_warehouse_movements), as_of)


def inventory_level_summary(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_END
) -> DataFrame:
    """Return the min, max and mean of the inventory panel's stock levels, for its legend."""
    return panels.summarize_inventory_levels(inventory_levels(spark, data_dir, as_of))


def stockout_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a warehouse had zero or negative stock."""
    return stock.stockout_periods(compute_ledger(_movements(spark, data_dir)))


def order_fulfilment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each hospital's orders by fulfilment status: covered, overdrawn or skipped."""
    return stock.summarize_fulfilment(
        compute_ledger(_movements(spark, data_dir), keep=["hospital_id"])
    )


def supply_demand_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare factory supply with hospital demand per vaccine and week."""
    return supply.compute_weekly_supply_demand(_movements(spark, data_dir))


def days_of_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days of stock cover per vaccine and day, based on trailing seven-day average demand."""
    return stock.compute_days_of_cover(daily_stock(spark, data_dir))


def batch_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace factory batches to the hospital orders they supplied, to support recalls."""
    return supply.trace_batches(
        compute_ledger(_movements(spark, data_dir), keep=supply.TRACE_COLUMNS)
    )


def batch_recall(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each factory batch's recall impact: hospitals supplied and units remaining in the warehouse."""
    return supply.summarize_batch_distribution(
        _slots(spark, data_dir), batch_trace(spark, data_dir)
    )


def factory_batch_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find anomalies in factory batch counters that indicate lost messages or restarts."""
    return supply.find_batch_counter_anomalies(_slots(spark, data_dir))


def restock_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each order to its warehouse's previous and next restock."""
    return supply.restock_wait(
        Tables(spark, data_dir).orders(), _slots(spark, data_dir)
    )


def stock_ledger_backfill(
    spark: SparkSession,
    data_dir: str,
    keep_in: str | None = None,
    start: datetime = BACKFILL_START,
) -> DataFrame:
    """Persist the ledger for movements received before ``start``, backfill the rest and compare the revisions."""
    movements = _movements(spark, data_dir)
    archive = LedgerArchive(spark, keep_in or create_scratch_dir(spark, "ledger"))
    archive.extend(movements.where(F.col("received_at") < timestamp_ntz_literal(start)))
    archive.extend(movements)
    return compare_daily_revisions(
        archive.days(), archive.days(archive.revision_before(start))
    )


def stock_late_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile streaming stock levels, which exclude late-arriving movements, against the full ledger."""
    return stock.reconcile_late_movements(_movements(spark, data_dir))


def _slots(spark: SparkSession, data_dir: str) -> DataFrame:
    return unpivot_factory_slots(Tables(spark, data_dir).factory_updates())


def _movements(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_archived_movements(Tables(spark, data_dir))
