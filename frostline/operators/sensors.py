"""Cold-chain compliance of vehicle readings.

A vehicle's history is its readings with a valid timestamp, ordered by ``ts`` and then ``message_id``.
Unconfigured loggers share one vehicle ID, so every operator here must handle skew on ``vehicle_id``.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import is_finite, last_not_null, total, filter_not_null
from frostline.functions.geo import great_circle_km, has_valid_coordinates
from frostline.functions.limits import COLD_CHAIN, MEASURES, Limits
from frostline.functions.times import to_date, seconds_between, truncate_to_week
from frostline.operators.ranking import get_top_n_per_group
from frostline.operators.timeline import Timeline

HISTORY_ORDER = ("ts", "message_id")


def flag_violations(readings: DataFrame, limits: Limits = COLD_CHAIN) -> DataFrame:
    """Add ``violation_flag``, which the reports below expect."""
    return readings.withColumn("violation_flag", limits.violated())


def filter_attributable_readings(readings: DataFrame) -> DataFrame:
    """Return the readings with a non-null ``vehicle_id`` and ``ts``."""
    return filter_not_null(readings.where("vehicle_id IS NOT NULL"), "ts")


def get_last_non_null_values(readings: DataFrame) -> DataFrame:
    """Return each vehicle's last non-null value of every measure. Values may come from different readings."""
    sort_key = F.struct(*HISTORY_ORDER)
    return (
        filter_attributable_readings(readings)
        .groupBy("vehicle_id")
        .agg(
            F.max("ts").alias("last_seen"),
            F.count("*").alias("readings"),
            *(
                last_not_null(name, sort_key).alias(name)
                for name in (*MEASURES, "speed")
            ),
        )
    )


def count_daily_violation_causes(
    readings: DataFrame, limits: Limits = COLD_CHAIN
) -> DataFrame:
    """Count violations of each limit per vehicle and day. One reading may violate several limits."""
    return (
        filter_attributable_readings(readings)
        .groupBy("vehicle_id", to_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("readings"),
            *(
                F.count_if(condition).alias(cause)
                for cause, condition in limits.causes().items()
            ),
            F.count_if(limits.violated()).alias("violations"),
            F.count_if(F.greatest(*map(F.isnull, MEASURES))).alias("incomplete"),
        )
        .withColumn("violation_rate", F.expr("violations / readings"))
    )


def episodes(flagged_readings: DataFrame, max_gap_seconds: int = 60) -> DataFrame:
    """Group consecutive violating readings into episodes, numbered per vehicle.

    A compliant reading or a gap longer than ``max_gap_seconds`` ends an episode.
    """
    is_violation = F.col("violation_flag")
    continues_episode = F.col("was_violating") & (
        seconds_between("previous_ts", "ts") <= max_gap_seconds
    )
    return (
        _build_vehicle_timeline(flagged_readings, "violation_flag")
        .previous(previous_ts=F.col("ts"), was_violating=is_violation)
        .where(is_violation)
        .running_sum(episode_no=F.when(continues_episode, 0).otherwise(1))
        .rows.groupBy("vehicle_id", "episode_no")
        .agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            seconds_between(F.min("ts"), F.max("ts")).alias("duration_seconds"),
            F.count("*").alias("readings"),
        )
    )


def compute_temperature_exposure(
    readings: DataFrame, limits: Limits = COLD_CHAIN, max_hold_seconds: int = 60
) -> DataFrame:
    """Compute the duration and severity of temperature excursions per vehicle.

    Each temperature is carried forward until the next one, for at most ``max_hold_seconds``.
    """
    held_temperature = F.col("held")
    hold_seconds = F.col("hold")
    degrees_below = limits.min_temperature - held_temperature
    degrees_above = held_temperature - limits.max_temperature
    return (
        _build_vehicle_timeline(readings.where(is_finite("temperature")), "temperature")
        .previous(since=F.col("ts"), held=F.col("temperature"))
        .rows.withColumn(
            "hold",
            F.least(
                seconds_between(F.coalesce("since", "ts"), "ts"),
                F.lit(max_hold_seconds),
            ),
        )
        .groupBy("vehicle_id")
        .agg(
            total(hold_seconds).alias("observed_seconds"),
            total(hold_seconds, degrees_below > 0).alias("cold_seconds"),
            total(hold_seconds, degrees_above > 0).alias("warm_seconds"),
            total(
                hold_seconds / 60 * F.greatest(degrees_below, degrees_above, F.lit(0.0))
            ).alias("degree_minutes"),
        )
    )


def sessionize_trips(
    flagged_readings: DataFrame, max_gap_seconds: int = 600
) -> DataFrame:
    """Split each vehicle's history into trips at gaps longer than ``max_gap_seconds``.

    Distance is summed between consecutive GPS fixes, skipping readings without valid coordinates.
    """
    gps_fix = F.when(has_valid_coordinates(), F.struct("ts", "latitude", "longitude"))
    is_trip_start = F.isnull("previous_ts") | (
        seconds_between("previous_ts", "ts") > max_gap_seconds
    )
    is_same_trip = F.col("previous_fix.ts") >= F.col("started_at")
    return (
        _build_vehicle_timeline(
            flagged_readings, "violation_flag", "latitude", "longitude"
        )
        .previous(previous_ts=F.col("ts"), previous_fix=gps_fix)
        .fill_forward(started_at=F.when(is_trip_start, F.col("ts")))
        .rows.withColumn("fix", gps_fix)
        .groupBy("vehicle_id", "started_at")
        .agg(
            F.max("ts").alias("ended_at"),
            F.count("*").alias("readings"),
            F.count_if("violation_flag").alias("violations"),
            total(
                great_circle_km(F.col("previous_fix"), F.col("fix")), is_same_trip
            ).alias("distance_km"),
        )
    )


def find_violation_hotspots(
    flagged_readings: DataFrame, cells_per_degree: int = 4
) -> DataFrame:
    """Return the grid cells with at least one violation, regardless of timestamp."""
    return (
        flagged_readings.where(has_valid_coordinates())
        .groupBy(
            F.floor(F.col("latitude") * cells_per_degree).cast("int").alias("lat_cell"),
            F.floor(F.col("longitude") * cells_per_degree)
            .cast("int")
            .alias("lon_cell"),
        )
        .agg(
            F.count("*").alias("readings"),
            F.count_if("violation_flag").alias("violations"),
            F.count_distinct(
                F.when(F.col("violation_flag"), F.col("vehicle_id"))
            ).alias("violating_vehicles"),
        )
        .where("violations > 0")
        .withColumn("violation_rate", F.expr("violations / readings"))
    )


def rank_vehicles_by_violations(
    flagged_readings: DataFrame, top_n: int = 10
) -> DataFrame:
    """Return each week's top vehicles by violation count, breaking ties by fewest readings."""
    weekly_violations = (
        filter_attributable_readings(flagged_readings)
        .groupBy(truncate_to_week("ts").alias("week_start"), "vehicle_id")
        .agg(
            F.count("*").alias("readings"),
            F.count_if("violation_flag").alias("violations"),
        )
        .where("violations > 0")
    )
    return get_top_n_per_group(
        weekly_violations,
        "week_start",
        [F.desc("violations"), "readings", "vehicle_id"],
        top_n,
    )


def _build_vehicle_timeline(readings: DataFrame, *columns: str) -> Timeline:
    history = filter_attributable_readings(readings).select(
        "vehicle_id", *HISTORY_ORDER, *columns
    )
    return Timeline.of(history, ["vehicle_id"], HISTORY_ORDER, census=readings)
