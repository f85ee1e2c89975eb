"""Jobs that monitor the fleet's cold-chain status from the sensor topic."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.arrival import ALLOWED_LATENESS, is_late_arrival
from frostline.functions.limits import MEASURES, violation_status
from frostline.functions.times import (
    add_seconds,
    format_interval,
    seconds_between,
    to_instant,
    to_timestamp_ntz,
)
from frostline.operators.sensors import filter_attributable_readings, flag_violations
from frostline.operators.timeline import Timeline
from frostline.sources.storage import materialize
from frostline.sources.store import Draft, KeyedTable, Table
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job, create_store_flow, create_upsert_flow
from frostline.streaming.ordered import OrderedStream, get_step_row_bound

_PARTIAL_WINDOWS = KeyedTable(
    "windows",
    """vehicle_id STRING, window_start TIMESTAMP_NTZ, clock_lead BIGINT, readings BIGINT, violations BIGINT,
       min_temperature DOUBLE, max_temperature DOUBLE""",
    ("vehicle_id", "window_start", "clock_lead"),
    rewrite_every=None,
)
_ALERTS = Table(
    "alerts", "message_id BIGINT, vehicle_id STRING, ts TIMESTAMP_NTZ, status STRING"
)
_LAST_FLAGS = KeyedTable(
    "last_flags",
    "vehicle_id STRING, ts TIMESTAMP_NTZ, violation_flag BOOLEAN",
    ("vehicle_id",),
)
_VEHICLES = KeyedTable(
    "vehicles",
    """vehicle_id STRING, ts TIMESTAMP_NTZ, live BOOLEAN, message_id BIGINT, temperature DOUBLE, humidity DOUBLE,
       radiation DOUBLE, status STRING""",
    ("vehicle_id",),
)


def violation_windows(deployment: Deployment) -> Job:
    """Maintain each vehicle's violation count and temperature range over 60-second windows sliding every 30 seconds.

    Lateness depends only on a reading's own arrival time. A logger with a fast clock must not advance the watermark
    and make other readings late, so forward clock skew is subtracted, in steps that keep the windows aligned, and
    added back after aggregation. A window whose readings have different skews is stored as partial aggregates.
    """
    store = deployment.store("violation_windows")
    step_seconds = ALLOWED_LATENESS.seconds
    clock_skew = (
        F.floor(
            F.greatest(seconds_between("received_at", "ts"), F.lit(0)) / step_seconds
        )
        * step_seconds
    )
    # The skew-adjusted event time is within one step of arrival in either direction, and is truncated to seconds.
    watermark_delay = (
        timedelta(seconds=2 * step_seconds + 1) + deployment.patience.disorder
    )
    partial_windows = (
        filter_attributable_readings(_read_flagged_stream(deployment))
        .where(~is_late_arrival())
        .withColumn("clock_lead", clock_skew)
        .withColumn("clock", to_instant(add_seconds("ts", -F.col("clock_lead"))))
        .withWatermark("clock", format_interval(watermark_delay))
        .groupBy(
            "vehicle_id", "clock_lead", F.window("clock", "60 seconds", "30 seconds")
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if("violation_flag").alias("violations"),
            F.min("temperature").alias("min_temperature"),
            F.max("temperature").alias("max_temperature"),
        )
        .withColumn(
            "window_start",
            add_seconds(to_timestamp_ntz("window.start"), F.col("clock_lead")),
        )
        .drop("window")
    )
    flow = create_upsert_flow("windows", partial_windows, store, _PARTIAL_WINDOWS)
    return deployment.job(
        "violation_windows",
        [flow],
        lambda: _merge_partial_windows(store.current(_PARTIAL_WINDOWS)),
    )


def violation_alerts(deployment: Deployment) -> Job:
    """Append an alert whenever a vehicle's status changes to ``RED`` or back to ``GREEN``.

    Vehicles start as ``GREEN``. A reading counts only if it is newer than all the vehicle's earlier arrivals, so
    duplicate and out-of-order readings trigger no alerts.
    """
    store = deployment.store("violation_alerts")
    readings = _read_flagged_stream(deployment).select(
        "vehicle_id", "received_at", "message_id", "ts", "violation_flag"
    )
    flow = OrderedStream(readings, store, _raise_alerts, deployment.patience).flow(
        "alerts"
    )
    return deployment.job("violation_alerts", [flow], partial(store.read_all, _ALERTS))


def vehicle_states(deployment: Deployment) -> Job:
    """Maintain a table of each vehicle's latest reading and status, bootstrapped from the archive."""
    store = deployment.store("vehicle_states")
    if store.version == 0:
        with store.commit() as draft:
            archived = flag_violations(deployment.tables.readings(), deployment.limits)
            draft.upsert(
                _VEHICLES, _get_latest_states(_to_vehicle_states(archived, live=False))
            )

    def merge_batch(batch: DataFrame, draft: Draft) -> None:
        updates = materialize(_get_latest_states(batch))
        draft.upsert(
            _VEHICLES,
            _get_latest_states(
                updates.unionByName(store.current(_VEHICLES, among=updates))
            ),
        )

    flow = create_store_flow(
        "states",
        _to_vehicle_states(_read_flagged_stream(deployment), live=True),
        store,
        merge_batch,
    )
    return deployment.job(
        "vehicle_states", [flow], lambda: store.current(_VEHICLES).drop("live")
    )


def _read_flagged_stream(deployment: Deployment) -> DataFrame:
    readings = deployment.stream(
        "sensor_messages", "vehicle_id", *MEASURES, "timestamp"
    )
    return flag_violations(readings, deployment.limits)


def _merge_partial_windows(partial_windows: DataFrame) -> DataFrame:
    return partial_windows.groupBy("vehicle_id", "window_start").agg(
        F.sum("readings").alias("readings"),
        F.sum("violations").alias("violations"),
        F.min("min_temperature").alias("min_temperature"),
        F.max("max_temperature").alias("max_temperature"),
    )


def _raise_alerts(readings: DataFrame, draft: Draft, now: datetime) -> None:
    readings = filter_attributable_readings(readings)
    # A vehicle's last stored reading has a null arrival time, so it sorts first.
    combined = readings.unionByName(
        draft.store.current(_LAST_FLAGS, among=readings), allowMissingColumns=True
    )
    is_status_change = F.expr("violation_flag <> coalesce(was_violating, false)")
    latest_aggs = [
        F.max("ts").alias("ts"),
        F.max_by("violation_flag", "ts").alias("violation_flag"),
    ]
    # One row per status change, plus one per vehicle, with a null message id, for the latest of its other readings.
    changes_and_latest = materialize(
        Timeline.of(
            combined,
            ["vehicle_id"],
            ["received_at", "message_id"],
            most_rows=get_step_row_bound(draft),
        )
        .previous_max(newest_ts=F.col("ts"))
        .where(F.expr("newest_ts IS NULL OR ts > newest_ts"))
        .previous(was_violating=F.col("violation_flag"))
        .rows.where("received_at IS NOT NULL")
        .groupBy(
            "vehicle_id",
            F.when(is_status_change, F.col("message_id")).alias("message_id"),
        )
        .agg(*latest_aggs)
    )
    draft.write(
        _ALERTS,
        changes_and_latest.where("message_id IS NOT NULL").withColumn(
            "status", violation_status("violation_flag")
        ),
    )
    draft.upsert(
        _LAST_FLAGS, changes_and_latest.groupBy("vehicle_id").agg(*latest_aggs)
    )


def _to_vehicle_states(flagged: DataFrame, live: bool) -> DataFrame:
    status = violation_status("violation_flag").alias("status")
    return filter_attributable_readings(flagged).select(
        "vehicle_id", "ts", F.lit(live).alias("live"), "message_id", *MEASURES, status
    )


def _get_latest_states(states: DataFrame) -> DataFrame:
    """Return the latest state per vehicle; ties prefer live over archived rows, then the highest message id."""
    latest_state = F.max(F.struct("ts", "live", "message_id", *MEASURES, "status"))
    return (
        states.groupBy("vehicle_id")
        .agg(latest_state.alias("newest"))
        .select("vehicle_id", "newest.*")
    )
