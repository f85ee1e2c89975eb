"""Queries on archived vehicle sensor readings."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.limits import MEASURES
from frostline.operators import estimates, panels, sensors
from frostline.plans.moments import ARCHIVE_END
from frostline.sources.tables import Tables


def sensor_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading with a flag indicating whether it violates a cold-chain limit."""
    readings = Tables(spark, data_dir).read("vehicle_readings")
    return sensors.flag_violations(
        readings.select("message_id", "vehicle_id", *MEASURES)
    )


def vehicle_status(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_END
) -> DataFrame:
    """Return the last seven seconds of readings for the vehicle panel, sorted by time, with a red or green status."""
    return panels.vehicle_status(_load_flagged_readings(spark, data_dir), as_of).drop(
        "ts"
    )


def vehicle_status_display(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_END
) -> DataFrame:
    """Format the vehicle panel with user-facing column headers and status labels."""
    return panels.format_for_display(vehicle_status(spark, data_dir, as_of))


def vehicle_last_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last non-null value of each measure per vehicle."""
    return sensors.get_last_non_null_values(_load_flagged_readings(spark, data_dir))


def violation_causes_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count violations of each limit per vehicle and day, for the daily compliance report."""
    return sensors.count_daily_violation_causes(_load_flagged_readings(spark, data_dir))


def violation_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each vehicle's consecutive violating readings into episodes."""
    return sensors.episodes(_load_flagged_readings(spark, data_dir))


def temperature_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the duration and magnitude of low and high temperature excursions per vehicle."""
    return sensors.compute_temperature_exposure(_load_flagged_readings(spark, data_dir))


def vehicle_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each vehicle's readings into trips, with the distance driven and violation count."""
    return sensors.sessionize_trips(_load_flagged_readings(spark, data_dir))


def violation_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate violations on a quarter-degree latitude/longitude grid."""
    return sensors.find_violation_hotspots(
        sensors.flag_violations(Tables(spark, data_dir).read("vehicle_readings"))
    )


def worst_vehicles_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten vehicles by violation count for each week."""
    return sensors.rank_vehicles_by_violations(_load_flagged_readings(spark, data_dir))


def sensor_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily fleet-wide percentiles of each measure, to show how close readings are to the limits."""
    return estimates.estimate_daily_quantiles(_load_flagged_readings(spark, data_dir))


def violating_vehicles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily distinct counts of reporting vehicles and vehicles with violations."""
    return estimates.estimate_daily_vehicle_counts(
        _load_flagged_readings(spark, data_dir)
    )


def _load_flagged_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return sensors.flag_violations(Tables(spark, data_dir).readings())
