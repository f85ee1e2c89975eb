"""Jobs that maintain warehouse stock tables."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.arrival import ALLOWED_LATENESS
from frostline.functions.times import floor_time
from frostline.operators.panels import INVENTORY_WINDOW
from frostline.sources.store import Draft, Table
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job
from frostline.streaming.ledger import EventTimeLedger, StreamingLedger

_PARTIAL_WINDOWS = Table(
    "windows",
    "warehouse_id INT, window_start TIMESTAMP_NTZ, event_count BIGINT, peak_stock BIGINT, seq BIGINT, stock BIGINT",
)


def event_time_stock(
    deployment: Deployment,
    movements: DataFrame | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> Job:
    """Maintain the ledger in event-time order, quarantining and counting events that exceed the allowed lateness."""
    ledger = EventTimeLedger(deployment, "event_time_stock", movements, lateness)
    return deployment.job("event_time_stock", [ledger.flow()], ledger.journal)


def inventory_levels(deployment: Deployment) -> Job:
    """Track each warehouse's peak and closing stock in 20-second tumbling windows of arrival time.

    A window that spans two micro-batches is written as two partial aggregates, which are merged on read.
    """
    ledger = StreamingLedger(deployment, "inventory_levels")

    def write_windows(ledger_entries: DataFrame, draft: Draft) -> None:
        start = floor_time("received_at", INVENTORY_WINDOW.seconds)
        events = ledger_entries.withColumns(
            {
                "window_start": start,
                "event_count": F.lit(1),
                "peak_stock": F.col("stock"),
            }
        )
        draft.write(_PARTIAL_WINDOWS, _merge_partial_windows(events))

    def read_windows() -> DataFrame:
        merged = _merge_partial_windows(ledger.store.read_all(_PARTIAL_WINDOWS))
        return merged.drop("seq").withColumnRenamed("stock", "closing_stock")

    return deployment.job(
        "inventory_levels", [ledger.flow(write_windows)], read_windows
    )


def _merge_partial_windows(partial_windows: DataFrame) -> DataFrame:
    return partial_windows.groupBy("warehouse_id", "window_start").agg(
        F.sum("event_count").alias("event_count"),
        F.max("peak_stock").alias("peak_stock"),
        F.max("seq").alias("seq"),
        F.max_by("stock", "seq").alias("stock"),
    )
