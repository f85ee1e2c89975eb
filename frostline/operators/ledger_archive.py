"""A persisted ledger that ingests new and late-arriving movements by rewriting only the affected date partitions."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.times import to_date, timestamp_ntz_literal
from frostline.operators.ledger import (
    LEDGER_RESULT_SCHEMA,
    get_closing_balances,
    compute_ledger,
)
from frostline.operators.movements import filter_valid_movements
from frostline.operators.unions import union_all
from frostline.sources.storage import scratch_scope
from frostline.sources.store import VersionedStore, Table

_MOVEMENT_SCHEMA = "warehouse_id BIGINT, ts TIMESTAMP_NTZ, kind INT, quantity INT, message_id BIGINT, slot INT"
_LEDGER = Table(
    "ledger",
    f"{_MOVEMENT_SCHEMA}, {LEDGER_RESULT_SCHEMA}, event_date DATE",
    partition_by=("event_date",),
)
_LAST_ARRIVALS = Table(
    "last_arrivals", f"{_MOVEMENT_SCHEMA}, received_at TIMESTAMP_NTZ"
)
_DAILY_SUMMARY = Table(
    "days",
    "warehouse_id BIGINT, event_date DATE, event_count BIGINT, seq BIGINT, stock BIGINT",
)


class LedgerArchive:
    """The event-time ledger stored as a date-partitioned table, with a daily summary per warehouse.

    Each revision rewrites the partitions from the date of its earliest new movement onward. Earlier partitions stay
    in the revisions that wrote them, and the ``owners`` metadata entry maps the start of each date range to its
    revision. Old revisions remain readable, so corrections can be audited.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.store = VersionedStore(spark, path)

    def extend(self, movements: DataFrame) -> int:
        """Ingest the movements that are not yet stored and return the revision number.

        ``movements`` must include everything received at or after the watermark (the latest stored arrival time) and
        may include older rows. New rows, even exact duplicates, can arrive at the watermark itself, so they are found
        by multiset difference with the stored rows. This method is idempotent.
        """
        metadata = self.store.notes()
        last_arrivals = self.store.read(_LAST_ARRIVALS)
        movements = filter_valid_movements(movements).select(*last_arrivals.columns)
        if metadata:
            received_at = F.col("received_at")
            watermark = timestamp_ntz_literal(self._received_through())
            movements = movements.where(received_at > watermark).union(
                movements.where(received_at == watermark).exceptAll(last_arrivals)
            )
        start_date, new_watermark = movements.agg(
            to_date(F.min("ts")), F.max("received_at")
        ).first()
        if start_date is None:
            return self.store.version

        with scratch_scope(), self.store.commit() as txn:
            ledger = (
                self._rebook(movements, start_date)
                if metadata
                else compute_ledger(movements)
            )
            txn.write(
                _LEDGER,
                ledger.withColumn("event_date", to_date("ts")).hint(
                    "rebalance", "event_date"
                ),
            )
            txn.write(_DAILY_SUMMARY, _summarize_by_day(txn.read(_LEDGER)))
            txn.write(
                _LAST_ARRIVALS,
                last_arrivals.union(movements).where(
                    F.col("received_at") == timestamp_ntz_literal(new_watermark)
                ),
            )
            retained_revisions = {
                day: version
                for day, version in metadata.get("owners", {}).items()
                if day < str(start_date)
            }
            txn.notes["owners"] = {**retained_revisions, str(start_date): txn.version}
            txn.notes["received_through"] = new_watermark.isoformat()
        return txn.version

    def revision_before(self, cutoff: datetime) -> int:
        """Return the latest revision with only movements received before ``cutoff``, or 0 (the empty ledger)."""
        newest_first = range(self.store.version, 0, -1)
        return next(
            (
                revision
                for revision in newest_first
                if self._received_through(revision) < cutoff
            ),
            0,
        )

    def read(self, revision: int | None = None) -> DataFrame:
        """Return the ledger as of a revision, defaulting to the latest."""
        return self._assemble(_LEDGER, revision)

    def days(self, revision: int | None = None) -> DataFrame:
        """Return ``event_count`` and the closing ``seq`` and ``stock`` per warehouse and day as of a revision."""
        return self._assemble(_DAILY_SUMMARY, revision)

    def _rebook(self, new_movements: DataFrame, start_date: date) -> DataFrame:
        """Recompute the ledger from ``start_date`` with new and stored movements, without reading earlier ones."""
        is_affected = F.col("event_date") >= start_date
        movements = new_movements.unionByName(
            self.read().where(is_affected), allowMissingColumns=True
        )
        return compute_ledger(
            movements, balances=get_closing_balances(self.days().where(~is_affected))
        )

    def _received_through(self, revision: int | None = None) -> datetime:
        return datetime.fromisoformat(self.store.notes(revision)["received_through"])

    def _assemble(self, table: Table, revision: int | None) -> DataFrame:
        range_versions = sorted(self.store.notes(revision).get("owners", {}).items())
        end_dates = [date.fromisoformat(day) for day, _ in range_versions[1:]]
        segments = [self.store.read(table, version) for _, version in range_versions]
        bounded_segments = [
            segment.where(F.col("event_date") < end_date)
            for segment, end_date in zip(segments, end_dates)
        ]
        return (
            union_all([*bounded_segments, segments[-1]])
            if segments
            else self.store.read(table, 0)
        )


def compare_daily_revisions(
    current_summary: DataFrame, previous_summary: DataFrame
) -> DataFrame:
    """Label each daily warehouse summary ``new``, ``unchanged`` or ``revised`` relative to an earlier revision."""
    join_keys = ["warehouse_id", "event_date"]
    previous = previous_summary.selectExpr(
        *join_keys, "event_count AS old_event_count", "stock AS old_stock"
    )
    status = (
        F.when(F.isnull("old_event_count"), "new")
        .when(
            F.expr("event_count = old_event_count AND stock = old_stock"), "unchanged"
        )
        .otherwise("revised")
    )
    return (
        current_summary.drop("seq")
        .join(previous, join_keys, "left")
        .withColumn("status", status)
    )


def _summarize_by_day(ledger: DataFrame) -> DataFrame:
    return ledger.groupBy("warehouse_id", "event_date").agg(
        F.count("*").alias("event_count"),
        F.max("seq").alias("seq"),
        F.max_by("stock", "seq").alias("stock"),
    )
