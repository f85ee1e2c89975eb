"""Reports that link orders to the shipments that carried them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.columns import total, filter_not_null
from frostline.functions.times import (
    EPOCH,
    floor_time,
    timestamp_ntz_literal,
    parse_time,
    seconds_between,
    truncate_to_week,
)
from frostline.operators.orders import with_delivery_estimate
from frostline.operators.sensors import filter_attributable_readings, episodes
from frostline.operators.timeline import Timeline
from frostline.operators.unions import union_all

# Sort order for events in the same second: loading, then sensor events, then unloading.
_LOADING, _REPORT, _UNLOADING = -1, 0, 1


def with_order_details(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Add each shipment's ``hospital_id``, ``vaccine_id`` and ``quantity``, deduplicating redelivered order messages."""
    order_details = orders.selectExpr(
        "message_id AS order_message_id", "hospital_id", "vaccine_id", "quantity"
    ).distinct()
    # Shipments with a null join key bypass the join, which would shuffle them all into one partition.
    has_order = F.isnotnull("order_message_id")
    enriched_shipments = shipments.where(has_order).join(
        order_details, "order_message_id", "left"
    )
    return union_all([enriched_shipments, shipments.where(~has_order)])


def cargo_exposure(
    shipments: DataFrame, flagged_readings: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute each shipment's reading count, violation episode count and exposure duration while in transit.

    Undelivered shipments are treated as in transit until ``as_of``. A vehicle carries many shipments at once, so
    a range join would fan out to shipments times readings. Instead, running totals are computed per vehicle,
    and a shipment's metrics are the difference between the totals at unloading and at loading.
    """
    scans = _compute_running_totals(
        _build_scan_events(shipments, as_of), flagged_readings
    ).where("shipment_id IS NOT NULL")
    sign = F.col("side")
    is_loading = F.col("side") == _LOADING
    open_episodes = F.col("started") - F.col("ended")
    cumulative_exposure = F.col("offset") + open_episodes * _to_epoch_seconds("ts")
    next_exposure_ts = F.when(open_episodes > 0, F.col("ts")).otherwise(
        F.col("next_start")
    )
    exposure_metrics = scans.groupBy("shipment_id").agg(
        F.sum(sign * F.col("readings")).alias("readings"),
        F.sum(F.when(is_loading, -F.col("ended")).otherwise(F.col("started"))).alias(
            "episodes"
        ),
        F.sum(sign * cumulative_exposure).alias("exposed_seconds"),
        F.min(F.when(is_loading, next_exposure_ts)).alias("first_exposed_at"),
    )
    return (
        shipments.join(exposure_metrics, "shipment_id", "left")
        .fillna(0, ["readings", "episodes", "exposed_seconds"])
        .withColumn(
            "first_exposed_at", F.expr("if(episodes > 0, first_exposed_at, NULL)")
        )
        .withColumn(
            "status",
            F.expr(
                "if(episodes > 0, 'exposed', if(readings > 0, 'clear', 'unmonitored'))"
            ),
        )
    )


def summarize_delivery_outcomes(
    orders: DataFrame, shipments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Summarize delivery status and estimation error per warehouse and week, for orders with an estimate.

    An order is delivered when all its shipments are. Orders are pre-aggregated by error, so the exact 90th
    percentile for a high-volume warehouse sorts only its distinct errors rather than all its orders.
    """
    shipment_status = (
        shipments.where("order_message_id IS NOT NULL")
        .groupBy(F.col("order_message_id").alias("message_id"))
        .agg(
            F.every(F.isnotnull("delivered_at")).alias("arrived"),
            floor_time(F.max("delivered_at"), 1).alias("last"),
        )
    )
    order_estimates = (
        with_delivery_estimate(filter_not_null(orders, "ts"), routes)
        .where("travel_hours IS NOT NULL")
        .select(
            "message_id",
            "vaccine_id",
            "ts",
            "estimated_ts",
            parse_time("expected_delivery").alias("due"),
        )
        .dropDuplicates(["message_id"])
    )
    outcome_conditions = {
        "unshipped": "arrived IS NULL",
        "under_way": "NOT arrived",
        "delivered": "arrived",
        "late": "arrived AND last > due",
        "late_unforeseen": "arrived AND last > due AND estimated_ts <= due",
    }
    error_seconds = F.when(F.col("arrived"), seconds_between("estimated_ts", "last"))
    week_window = Window.partitionBy("warehouse_id", "week_start")
    reaches_p90 = 10 * F.sum("delivered").over(
        week_window.orderBy("error")
    ) >= 9 * F.sum("delivered").over(week_window)
    return (
        order_estimates.join(shipment_status, "message_id", "left")
        .groupBy(
            F.col("vaccine_id").alias("warehouse_id"),
            truncate_to_week("ts").alias("week_start"),
            error_seconds.alias("error"),
        )
        .agg(
            *(
                F.count_if(F.expr(condition)).alias(name)
                for name, condition in outcome_conditions.items()
            )
        )
        .withColumn("reaches_p90", reaches_p90)
        .groupBy("warehouse_id", "week_start")
        .agg(
            *(total(name).alias(name) for name in outcome_conditions),
            F.expr(
                "try_divide(sum(double(error) * delivered), sum(delivered)) AS mean_error_seconds"
            ),
            F.expr("min(error) FILTER (WHERE reaches_p90) AS p90_error_seconds"),
        )
    )


def _to_epoch_seconds(time_col: str) -> Column:
    return seconds_between(timestamp_ntz_literal(EPOCH), time_col)


def _build_scan_events(shipments: DataFrame, as_of: datetime) -> DataFrame:
    """Explode each shipment with a vehicle and a valid transit interval into a loading and an unloading event."""
    scan_times = {
        _LOADING: floor_time("loaded_at", 1),
        _UNLOADING: floor_time(
            F.coalesce("delivered_at", timestamp_ntz_literal(as_of)), 1
        ),
    }
    scan_events = F.array(
        *(
            F.struct(ts.alias("ts"), F.lit(scan_type).alias("side"))
            for scan_type, ts in scan_times.items()
        )
    )
    loaded_shipments = shipments.where(
        F.isnotnull("vehicle_id") & (scan_times[_LOADING] <= scan_times[_UNLOADING])
    )
    return loaded_shipments.select("vehicle_id", "shipment_id", F.inline(scan_events))


def _compute_running_totals(scans: DataFrame, flagged_readings: DataFrame) -> DataFrame:
    """Union scans with sensor events and add per-vehicle running counts of readings and started and ended episodes.

    ``offset`` is the running sum of episode end times minus episode start times, in epoch seconds.
    """

    def build_boundary_event(time_col: str, is_start: bool) -> Column:
        flags = F.lit(int(is_start)).alias("start"), F.lit(int(not is_start)).alias(
            "end"
        )
        return F.struct(
            F.col(time_col).alias("ts"),
            *flags,
            (_to_epoch_seconds(time_col) * (-1 if is_start else 1)).alias("shift"),
        )

    episode_boundaries = episodes(flagged_readings).select(
        "vehicle_id",
        F.inline(
            F.array(
                build_boundary_event("started_at", True),
                build_boundary_event("ended_at", False),
            )
        ),
    )
    readings = filter_attributable_readings(flagged_readings).select(
        "vehicle_id", "ts", F.lit(1).alias("reading")
    )
    events = (
        union_all([scans, episode_boundaries, readings])
        .fillna(_REPORT, "side")
        .fillna(0, ["start", "end", "shift", "reading"])
    )
    vehicle_keys = flagged_readings.select("vehicle_id").union(
        scans.select("vehicle_id")
    )
    return (
        Timeline.of(events, ["vehicle_id"], ["ts", "side"], vehicle_keys)
        .running_sum(
            readings=F.col("reading"),
            started=F.col("start"),
            ended=F.col("end"),
            offset=F.col("shift"),
        )
        .where(F.expr("shipment_id IS NOT NULL OR start = 1"))
        .fill_backward(next_start=F.when(F.col("start") == 1, F.col("ts")))
        .rows
    )
