"""Measure feature drift between live model inputs and the historical training data."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.sources.storage import materialize


def compute_feature_drift(
    history: DataFrame, live: DataFrame, features: Sequence[str], num_bins: int = 10
) -> DataFrame:
    """Compute historical and live histograms of integer features, with equal-width bins over each historical range.

    Bin -1 is the underflow bin and bin ``num_bins`` is the overflow bin. Both inputs are scanned once and aggregated
    to counts per combination of values, from which the ranges and bins are derived.
    """
    combined = history.select(*features, F.lit(False).alias("live")).union(
        live.select(*features, F.lit(True))
    )
    counts = materialize(
        combined.groupBy(*features)
        .agg(
            F.count_if(~F.col("live")).alias("history"),
            F.count_if("live").alias("live"),
        )
        .unpivot(["history", "live"], list(features), "feature", "value")
        .withColumn("value", F.col("value").cast("long"))
    )
    historical_value = F.when(F.col("history") > 0, F.col("value"))
    feature_stats = counts.groupBy("feature").agg(
        F.min(historical_value).alias("low"),
        F.max(historical_value).alias("high"),
        F.sum("history").alias("all_history"),
        F.sum("live").alias("all_live"),
    )
    bin_number = F.expr(
        f"""CASE WHEN value < low THEN -1 WHEN value > high THEN {num_bins} WHEN value = high THEN {num_bins - 1}
                 ELSE {num_bins} * (value - low) DIV (high - low) END"""
    )
    return (
        counts.join(F.broadcast(feature_stats.where("all_history > 0")), "feature")
        .groupBy("feature", bin_number.cast("int").alias("bin"))
        .agg(
            F.sum("history").alias("history_count"),
            F.sum("live").alias("live_count"),
            F.try_divide(F.sum("history"), F.max("all_history")).alias("history_share"),
            F.try_divide(F.sum("live"), F.max("all_live")).alias("live_share"),
        )
    )
