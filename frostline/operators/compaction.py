"""Message archives with at-least-once ingestion, compacted to remove duplicates and merge small files."""

from collections import defaultdict
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.functions.times import to_date
from frostline.operators.unions import union_all
from frostline.sources.store import VersionedStore, Table

_LANDINGS = Table("landings", "landing STRING, event_date DATE, row_count BIGINT")
_NO_DATE = "none"


class LandedTable:
    """A message table partitioned by ``event_date``, which is null for messages without a valid timestamp.

    Each landing or compaction is committed atomically as one store version. Compaction rewrites only the partitions
    that received new rows, and the ``owners`` metadata entry maps each date to the version that stores it.
    Duplicates of a message are identical, so they always fall in the same partition.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.store = VersionedStore(spark, path)
        self._rows = Table(
            "rows", f"{schema}, event_date DATE", partition_by=("event_date",)
        )

    def land(self, messages: DataFrame, landing_id: str) -> None:
        """Append messages with event time ``ts``. No-op if ``landing_id`` has already been committed."""
        if landing_id in self.store.notes().get("landings", []):
            return
        with self.store.commit() as txn:
            txn.write(self._rows, messages.withColumn("event_date", to_date("ts")))
            txn.write(
                _LANDINGS,
                txn.row_counts(self._rows).withColumn("landing", F.lit(landing_id)),
            )
            txn.notes.setdefault("landings", []).append(landing_id)
            txn.notes.setdefault("pending", []).append(txn.version)

    def compact(self) -> None:
        """Deduplicate each partition with pending rows and merge its files. No-op if nothing is pending."""
        if not self.store.notes().get("pending"):
            return
        with self.store.commit() as txn:
            pending_versions = txn.notes.pop("pending")
            affected_dates = {
                day or _NO_DATE
                for version in pending_versions
                for day in self.store.partitions(self._rows, version)
            }
            deduplicated = _deduplicate_messages(self.read(affected_dates))
            # Rebalancing writes a small partition from one task and splits a large one across as many as needed.
            txn.write(self._rows, deduplicated.hint("rebalance", "event_date"))
            txn.notes.setdefault("owners", {}).update(
                dict.fromkeys(sorted(affected_dates), txn.version)
            )

    def read(self, among: Collection[str] | None = None) -> DataFrame:
        """Return pending and compacted rows. If given, ``among`` limits only the compacted rows to those dates."""
        metadata = self.store.notes()
        dates_by_version = defaultdict(set)
        for day, version in metadata.get("owners", {}).items():
            if among is None or day in among:
                dates_by_version[version].add(None if day == _NO_DATE else day)
        compacted = [
            self.store.read_partitions(self._rows, version, days)
            for version, days in dates_by_version.items()
        ]
        pending = [
            self.store.read(self._rows, version)
            for version in metadata.get("pending", [])
        ]
        return union_all([self.store.read(self._rows, 0), *compacted, *pending])

    def dates(self) -> DataFrame:
        """Return ``row_count``, ``last_received_at``, ``copies_removed`` and the source ``landings`` per date."""
        stored_stats = (
            self.read()
            .groupBy("event_date")
            .agg(F.count("*").alias("stored"), F.max("received_at").alias("last"))
        )
        return (
            union_all([stored_stats, self.store.read_all(_LANDINGS)])
            .groupBy("event_date")
            .agg(
                F.sum("stored").alias("row_count"),
                F.max("last").alias("last_received_at"),
                F.collect_set("landing").alias("landings"),
                (F.sum("row_count") - F.sum("stored")).alias("copies_removed"),
            )
            .where("row_count IS NOT NULL")
        )


def _deduplicate_messages(messages: DataFrame) -> DataFrame:
    """Keep one row per ``message_id``. Spark drops duplicates within each task before the shuffle.

    ``dropDuplicates`` is equivalent but slower: it aggregates every column and shuffles a flag with each.
    """
    message_window = Window.partitionBy("message_id").orderBy("message_id")
    return (
        messages.withColumn("_copy", F.row_number().over(message_window))
        .where("_copy = 1")
        .drop("_copy")
    )
