"""Streaming job that detects vehicles that have stopped sending messages."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.times import floor_time, timestamp_ntz_literal
from frostline.sources.storage import materialize
from frostline.sources.store import Draft, KeyedTable, VersionedStore, Table
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job
from frostline.streaming.ordered import OrderedStream

# A vehicle is considered silent when it sends no message for longer than this.
SILENCE_THRESHOLD = timedelta(seconds=60)

_ENDED_SILENCES = Table(
    "ended_silences",
    "vehicle_id STRING, silent_since TIMESTAMP_NTZ, resumed_at TIMESTAMP_NTZ",
)
_LAST_HEARTBEATS = KeyedTable(
    "last_signs",
    "vehicle_id STRING, last_sign TIMESTAMP_NTZ, reported BOOLEAN",
    ("vehicle_id",),
)


def silent_vehicles(deployment: Deployment, until: datetime | None = None) -> Job:
    """Open a silence interval when stream time passes a vehicle's timeout, and close it when the vehicle resumes.

    A live job also uses wall-clock time, so it detects a fleet-wide outage. An out-of-order message is ignored if a
    later message from the same vehicle has already been processed.
    If ``until`` is set, silences are evaluated up to exactly that time, regardless of where the topic ends.
    """
    store = deployment.store("silent_vehicles")

    def process_batch(heartbeats: DataFrame, draft: Draft, now: datetime) -> None:
        _track_silences(heartbeats, draft, min(now, until or now))

    heartbeats = deployment.stream("sensor_messages", "vehicle_id").select(
        "vehicle_id", "received_at"
    )
    flow = OrderedStream(
        heartbeats,
        store,
        process_batch,
        deployment.patience,
        end=until,
        alarm=SILENCE_THRESHOLD,
    ).flow("silences")
    return deployment.job("silent_vehicles", [flow], lambda: _read_silences(store))


def _read_silences(store: VersionedStore) -> DataFrame:
    """Read all closed and open silence intervals.

    Closed intervals are immutable and open ones are stored in the vehicle's state row, so no history needs merging.
    """
    open_silences = (
        store.current(_LAST_HEARTBEATS)
        .where("reported")
        .selectExpr("vehicle_id", "last_sign AS silent_since")
    )
    return store.read_all(_ENDED_SILENCES).unionByName(
        open_silences, allowMissingColumns=True
    )


def _track_silences(heartbeats: DataFrame, draft: Draft, now: datetime) -> None:
    """Append closed silence intervals and upsert each vehicle's latest heartbeat.

    Heartbeats are pre-aggregated into time buckets of ``SILENCE_THRESHOLD``. No silence fits inside a bucket, so
    even the busiest vehicle needs only one row per bucket.
    """
    buckets = (
        heartbeats.where("vehicle_id IS NOT NULL")
        .groupBy(
            "vehicle_id",
            floor_time("received_at", SILENCE_THRESHOLD.seconds).alias("span"),
        )
        .agg(
            F.min("received_at").alias("first_sign"),
            F.max("received_at").alias("last_sign"),
        )
        .unionByName(draft.store.current(_LAST_HEARTBEATS), allowMissingColumns=True)
    )
    vehicle_window = Window.partitionBy("vehicle_id").orderBy("last_sign", "reported")
    is_stale = F.count("reported").over(vehicle_window) < F.count("reported").over(
        Window.partitionBy("vehicle_id")
    )
    changes = materialize(
        buckets.withColumn("overtaken", is_stale)
        .where("NOT overtaken")
        .withColumn(
            "resumed_at",
            F.lead(F.coalesce("first_sign", "last_sign")).over(vehicle_window),
        )
        .withColumn(
            "silent",
            F.coalesce("resumed_at", timestamp_ntz_literal(now)) - F.col("last_sign")
            > SILENCE_THRESHOLD,
        )
        .where("if(resumed_at IS NULL, silent IS DISTINCT FROM reported, silent)")
        .select("vehicle_id", "last_sign", "resumed_at", "silent")
    )
    draft.write(
        _ENDED_SILENCES,
        changes.where("resumed_at IS NOT NULL").withColumnRenamed(
            "last_sign", "silent_since"
        ),
    )
    draft.upsert(
        _LAST_HEARTBEATS,
        changes.where("resumed_at IS NULL").withColumnRenamed("silent", "reported"),
    )
