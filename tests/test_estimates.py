"""Tests that approximate reports match exact results within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from frostline.operators import estimates
from frostline.plans import messages, models, orders, sensors
from frostline.plans.common_sql import (
    ARCHIVED_ORDERS,
    CONFIRMED,
    READINGS,
    build_autoencoder_cte,
)
from frostline.plans.models_sql import FEATURES
from frostline.sources.formats import INCOMING_FORMATS
from tests.support import run_sql, to_sorted_tuples


@pytest.fixture(params=["awkward_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def query_exact_rows(data_dir, query):
    return sorted(tuple(row.values()) for row in run_sql(data_dir, query).to_pylist())


def assert_quantiles(estimated_quantiles, probabilities, sorted_values, rank_error):
    for estimate, probability in zip(estimated_quantiles, probabilities, strict=True):
        min_rank = bisect_left(sorted_values, estimate - 1e-9) + 1
        max_rank = bisect_right(sorted_values, estimate + 1e-9)
        tolerance = rank_error * len(sorted_values) + 1
        assert min_rank <= max_rank
        assert (
            min_rank - tolerance
            <= probability * len(sorted_values)
            <= max_rank + tolerance
        )


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2) if count else 0


def test_daily_sensor_quantiles(spark, data_dir):
    groups = query_exact_rows(
        data_dir,
        f"""WITH {READINGS} SELECT ts::DATE, measure, list(value ORDER BY value)
            FROM readings UNPIVOT (value FOR measure IN (temperature, humidity, radiation))
            WHERE ts IS NOT NULL AND isfinite(value) GROUP BY ALL""",
    )
    for row, (*key, values) in zip(
        to_sorted_tuples(sensors.sensor_quantiles_approx(spark, data_dir)),
        groups,
        strict=True,
    ):
        assert row[:3] == (*key, len(values))
        assert_quantiles(row[3:], [0.05, 0.5, 0.95], values, 0.01)


def test_anomaly_cutoffs(spark, data_dir):
    groups = query_exact_rows(
        data_dir,
        f"""WITH {CONFIRMED}, {build_autoencoder_cte("scores", "delivery", "confirmed", FEATURES, 3)}
            SELECT vaccine_id, list(score ORDER BY score) FROM confirmed NATURAL JOIN scores GROUP BY ALL""",
    )
    for row, (vaccine_id, values) in zip(
        to_sorted_tuples(models.anomaly_cutoffs_approx(spark, data_dir)),
        groups,
        strict=True,
    ):
        assert row[:2] == (vaccine_id, len(values))
        assert_quantiles(row[2:], [0.5, 0.9, 0.99], values, 0.002)


def test_daily_distinct_vehicle_counts(spark, data_dir):
    daily_counts = query_exact_rows(
        data_dir,
        f"""WITH {READINGS}
            SELECT ts::DATE, count(*), count(DISTINCT vehicle_id), count(DISTINCT vehicle_id) FILTER (violation_flag)
            FROM histories GROUP BY ALL""",
    )
    expected = [
        (day, num_readings, approx_count(num_vehicles), approx_count(num_violating))
        for day, num_readings, num_vehicles, num_violating in daily_counts
    ]
    assert (
        to_sorted_tuples(sensors.violating_vehicles_approx(spark, data_dir)) == expected
    )


def test_high_cardinality_estimate_ignores_duplicates_and_row_order(spark):
    vehicles_df = spark.range(0, 50_000, numPartitions=1).selectExpr(
        "string(id) AS vehicle_id",
        "TIMESTAMP_NTZ '2024-03-01 10:00:00' AS ts",
        "false AS violation_flag",
    )
    baseline = to_sorted_tuples(
        estimates.estimate_daily_vehicle_counts(vehicles_df),
        "vehicles",
        "violating_vehicles",
    )
    assert baseline == [(approx_count(50_000), 0)]
    duplicated_df = vehicles_df.union(vehicles_df).repartition(
        7, F.reverse("vehicle_id")
    )
    assert (
        to_sorted_tuples(
            estimates.estimate_daily_vehicle_counts(duplicated_df),
            "vehicles",
            "violating_vehicles",
        )
        == baseline
    )


def test_rolling_distinct_hospital_counts(spark, data_dir):
    rolling_counts = query_exact_rows(
        data_dir,
        f"""WITH {ARCHIVED_ORDERS}
            SELECT DISTINCT vaccine_id, ts::DATE, count(*) OVER week, count(DISTINCT hospital_id) OVER week
            FROM archived_orders WHERE vaccine_id IS NOT NULL AND hospital_id IS NOT NULL AND ts IS NOT NULL
            WINDOW week AS (PARTITION BY vaccine_id ORDER BY ts::DATE RANGE INTERVAL 6 DAY PRECEDING)""",
    )
    expected = [
        (*exact_values, approx_count(num_hospitals))
        for *exact_values, num_hospitals in rolling_counts
    ]
    assert (
        to_sorted_tuples(orders.ordering_hospitals_rolling_approx(spark, data_dir))
        == expected
    )


def test_heavy_senders(spark, data_dir):
    reported_senders = set(
        to_sorted_tuples(messages.heavy_senders_approx(spark, data_dir))
    )
    senders = query_exact_rows(
        data_dir,
        " UNION ALL ".join(
            f"""SELECT '{topic}', message_key, count(*), (sum(count(*)) OVER ())::BIGINT
                FROM {topic} WHERE message_key IS NOT NULL GROUP BY message_key"""
            for topic in INCOMING_FORMATS
        ),
    )

    def get_heavy_senders(min_share):
        return {sender for sender in senders if sender[2] >= min_share * sender[3]}

    assert (
        set() < get_heavy_senders(0.02) <= reported_senders <= get_heavy_senders(0.01)
    )
