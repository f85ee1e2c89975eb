"""Approximate aggregations using mergeable sketches: each task emits a fixed-size summary regardless of group size."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.columns import ColumnOrName, is_finite, filter_not_null
from frostline.functions.limits import MEASURES
from frostline.functions.times import to_date
from frostline.operators.sensors import filter_attributable_readings

# 2**15 registers give distinct counts a standard error of about 0.6%; small sets are counted almost exactly.
_HLL_LG_CONFIG_K = 15


def estimate_daily_quantiles(readings: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the daily p05, p50 and p95 of each measure's finite values, with rank error ``1 / accuracy``."""

    def summarize_measure(measure: str) -> Column:
        value = F.when(is_finite(measure), F.col(measure))
        quantiles = _estimate_quantiles(
            value, {"p05": 0.05, "p50": 0.5, "p95": 0.95}, accuracy
        )
        return F.struct(
            F.lit(measure).alias("measure"), F.count(value).alias("n"), *quantiles
        )

    return (
        filter_not_null(readings, "ts")
        .groupBy(to_date("ts").alias("event_date"))
        .agg(F.array(*map(summarize_measure, MEASURES)).alias("measures"))
        .select("event_date", F.inline("measures"))
        .where("n > 0")
    )


def estimate_score_quantiles(scored: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate the p50, p90 and p99 of ``delivery_anomaly`` per vaccine, with rank error ``1 / accuracy``."""
    quantiles = _estimate_quantiles(
        "delivery_anomaly", {"p50": 0.5, "p90": 0.9, "p99": 0.99}, accuracy
    )
    return (
        scored.groupBy("vaccine_id")
        .agg(F.count("delivery_anomaly").alias("n"), *quantiles)
        .where("n > 0")
    )


def estimate_daily_vehicle_counts(flagged_readings: DataFrame) -> DataFrame:
    """Estimate daily distinct counts of reporting vehicles and of vehicles with a limit violation."""
    vehicle_hash = F.xxhash64("vehicle_id")
    return (
        filter_attributable_readings(flagged_readings)
        .groupBy(to_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("readings"),
            _estimate_distinct_count(_build_hll_sketch(vehicle_hash)).alias("vehicles"),
            _estimate_distinct_count(
                _build_hll_sketch(F.when(F.col("violation_flag"), vehicle_hash))
            ).alias("violating_vehicles"),
        )
    )


def estimate_rolling_hospital_counts(
    orders: DataFrame, window_days: int = 7
) -> DataFrame:
    """Return the rolling order count and approximate distinct hospital count per vaccine and day with orders."""
    trailing_window = (
        Window.partitionBy("vaccine_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(1 - window_days, 0)
    )
    return (
        filter_not_null(
            orders.where("vaccine_id IS NOT NULL AND hospital_id IS NOT NULL"), "ts"
        )
        .groupBy("vaccine_id", to_date("ts").alias("event_date"))
        .agg(
            F.count("*").alias("orders"),
            _build_hll_sketch("hospital_id").alias("sketch"),
        )
        .select(
            "vaccine_id",
            "event_date",
            F.sum("orders").over(trailing_window).alias("order_count"),
            F.hll_sketch_estimate(
                F.hll_union_agg("sketch").over(trailing_window)
            ).alias("hospitals"),
        )
    )


def find_heavy_hitters(messages: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of a topic's keyed messages, with their counts.

    The counts are exact: aggregating needs one row per key and task, which is cheaper than the second pass a
    frequent-items sketch would need to verify its candidates.
    """
    counts = (
        messages.where("message_key IS NOT NULL")
        .groupBy("message_key")
        .agg(F.count("*").alias("messages"))
    )
    counts = counts.withColumn("topic_messages", counts.agg(F.sum("messages")).scalar())
    return counts.where(F.col("messages") >= F.col("topic_messages") * min_share)


def _build_hll_sketch(value: ColumnOrName) -> Column:
    return F.hll_sketch_agg(value, _HLL_LG_CONFIG_K)


def _estimate_distinct_count(sketch: Column) -> Column:
    """Estimate cardinality after a self-union, since an unmerged sketch's estimate depends on insertion order."""
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))


def _estimate_quantiles(
    value: ColumnOrName, probabilities: Mapping[str, float], accuracy: int
) -> list[Column]:
    estimates = F.percentile_approx(value, list(probabilities.values()), accuracy)
    return [estimates[index].alias(name) for index, name in enumerate(probabilities)]
