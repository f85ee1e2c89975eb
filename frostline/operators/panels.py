"""Dashboard panels computed from flagged readings, confirmed orders, stock levels and predictions.

The current time is always passed in as ``as_of``, so any past state of the dashboard can be reproduced.
"""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.limits import GREEN, MEASURES, RED, violation_status
from frostline.functions.times import timestamp_ntz_literal
from frostline.operators.orders import is_early, is_late, with_slack
from frostline.sources.formats import SENSOR_READING

# Lookback windows for the three live panels.
VEHICLE_WINDOW = timedelta(seconds=7)
INVENTORY_WINDOW = timedelta(seconds=20)
FORECAST_WINDOW = timedelta(seconds=5)

# Minimum score for a stock level to count as an anomaly.
ANOMALY_THRESHOLD = 0.5

# Column headers and status labels shown on the dashboard.
DISPLAY_NAMES = {
    "ts": "Timestamp",
    "vehicle_id": "Vehicle",
    "temperature": "Temperature",
    "humidity": "Humidity",
    "radiation": "Radiation",
    "violation_status": "Status",
    "vaccine_id": "Vaccine ID",
    "total_units": "Total Units Ordered",
    "max_predicted_demand": "Predicted No. of Units",
}
DISPLAY_STATUS = {RED: "WARNING", GREEN: "NORMAL"}


def recent(
    df: DataFrame, as_of: datetime, window: timedelta, time_separator: str = " "
) -> DataFrame:
    """Return rows whose ``ts`` is at most ``window`` before ``as_of``, with no upper bound to allow for clock skew.

    The lower bound is also applied to the serving tables' partition column (partition pruning) or the archives'
    timestamp string (data skipping). Valid timestamp strings with the same separator sort chronologically.
    """
    cutoff = as_of - min(window, as_of - datetime.min)
    if "event_date" in df.columns:
        df = df.where(F.col("event_date") >= cutoff.date())
    elif "event_time" in df.columns:
        df = df.where(
            F.col("event_time") >= cutoff.isoformat(time_separator, "seconds")
        )
    return df.where(F.col("ts") >= timestamp_ntz_literal(cutoff))


def format_for_display(panel: DataFrame) -> DataFrame:
    """Apply the dashboard's column headers and status labels to a panel."""
    if "violation_status" in panel.columns:
        panel = panel.replace(DISPLAY_STATUS, subset="violation_status")
    return panel.withColumnsRenamed(DISPLAY_NAMES)


def vehicle_status(
    flagged_readings: DataFrame, as_of: datetime, window: timedelta = VEHICLE_WINDOW
) -> DataFrame:
    """Return recent readings in timestamp order, each with a red or green violation status."""
    status = violation_status("violation_flag").alias("violation_status")
    recent_readings = recent(
        flagged_readings, as_of, window, SENSOR_READING.time_separator
    )
    return recent_readings.orderBy("ts", "message_id").select(
        "ts", "vehicle_id", *MEASURES, status
    )


def inventory_levels(
    stock_levels: DataFrame, as_of: datetime, window: timedelta = INVENTORY_WINDOW
) -> DataFrame:
    """Return the peak ``stock`` of each warehouse with a stock movement in the window."""
    return (
        recent(stock_levels, as_of, window)
        .groupBy("warehouse_id")
        .agg(F.max("stock").alias("quantity"))
    )


def summarize_inventory_levels(peak_levels: DataFrame) -> DataFrame:
    """Compute the min, max and mean quantity for the ``inventory_levels`` legend."""
    return peak_levels.agg(
        F.min("quantity").alias("min_quantity"),
        F.max("quantity").alias("max_quantity"),
        F.avg("quantity").alias("mean_quantity"),
    )


def predicted_demand(
    predictions: DataFrame, as_of: datetime, window: timedelta = FORECAST_WINDOW
) -> DataFrame:
    """Return the highest recent forecast for each vaccine."""
    max_demand = F.max("predicted_demand").alias("max_predicted_demand")
    return recent(predictions, as_of, window).groupBy("vaccine_id").agg(max_demand)


def inventory_anomalies(
    predictions: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Count stock levels with an anomaly score of at least ``threshold``."""
    return _count_rows(predictions.where(F.col("anomaly_score") >= threshold))


def units_by_vaccine(orders: DataFrame) -> DataFrame:
    """Sum the units ordered per vaccine, sorted by ``vaccine_id`` with nulls first."""
    return (
        orders.groupBy("vaccine_id")
        .agg(F.sum("quantity").alias("total_units"))
        .orderBy("vaccine_id")
    )


def total_orders(orders: DataFrame) -> DataFrame:
    """Count all orders."""
    return _count_rows(orders)


def early_orders(confirmed_orders: DataFrame) -> DataFrame:
    """Count orders estimated to arrive more than ``EARLY_SLACK_SECONDS`` before they are due."""
    return _count_rows(with_slack(confirmed_orders).where(is_early()))


def late_orders(confirmed_orders: DataFrame) -> DataFrame:
    """Count orders estimated to arrive after they are due."""
    return _count_rows(with_slack(confirmed_orders).where(is_late()))


def ongoing_orders(confirmed_orders: DataFrame, as_of: datetime) -> DataFrame:
    """Count orders whose estimated delivery is after ``as_of``."""
    return _count_rows(
        confirmed_orders.where(F.col("estimated_ts") > timestamp_ntz_literal(as_of))
    )


def _count_rows(df: DataFrame) -> DataFrame:
    return df.agg(F.count("*").alias("n"))
