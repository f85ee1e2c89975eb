"""Check physical plans for performance regressions that would not show up in run times on small tables."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from frostline.plans.catalog import QUERIES
from tests.support import (
    make_arrow_table,
    timestamp_at,
    plan_of,
    create_isolated_session,
    write_tables,
)


def extract_operators(plan):
    return re.findall(r"^\(\d+\) (\w+)", plan, re.MULTILINE)


@pytest.mark.parametrize(
    "name, shuffles",
    {
        "sensor_decode": 0,
        "confirm_orders": 0,
        "delivery_rescore": 0,
        "factory_long": 0,
        "violation_episodes": 1,
        "vehicle_trips": 1,
        "stock_guarded": 1,
    }.items(),
)
def test_no_unnecessary_shuffles(spark, sample_dir, name, shuffles):
    assert (
        extract_operators(plan_of(QUERIES[name](spark, sample_dir))).count("Exchange")
        == shuffles
    )


@pytest.mark.parametrize(
    "name, tables, times",
    [
        ("violation_causes_daily", 1, 1),
        ("vehicle_trips", 1, 1),
        ("anomaly_cutoffs_approx", 2, 1),
        ("daily_stock", 2, 2),
    ],
)
def test_each_table_is_scanned_once_and_each_timestamp_parsed_once(
    spark, sample_dir, name, tables, times
):
    plan = plan_of(QUERIES[name](spark, sample_dir))
    assert (extract_operators(plan).count("Scan"), plan.count("RLIKE")) == (
        tables,
        times,
    )


@pytest.mark.parametrize(
    "name, bound",
    [
        ("vehicle_status", "2024-03-10T23:59:53"),
        ("ongoing_orders", "2024-03-10 14:00:00"),
    ],
)
def test_trailing_window_predicate_is_pushed_down(spark, sample_dir, name, bound):
    assert f"GreaterThanOrEqual(event_time,{bound})" in plan_of(
        QUERIES[name](spark, sample_dir)
    )


def test_unused_columns_are_pruned(spark, sample_dir):
    assert "struct<vaccine_id:bigint,quantity:int>" in plan_of(
        QUERIES["units_by_vaccine"](spark, sample_dir)
    )


@pytest.mark.parametrize(
    "name",
    ["confirm_orders", "inventory_levels", "inventory_anomaly", "unrouted_orders"],
)
def test_growing_tables_are_not_broadcast_above_threshold(spark, sample_dir, name):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": 1}
    )
    assert "Broadcast" not in plan_of(QUERIES[name](session, sample_dir))


@pytest.mark.parametrize("name", ["worst_vehicles_weekly", "top_hospitals_by_vaccine"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", plan_of(QUERIES[name](spark, sample_dir))
    )


@pytest.mark.parametrize("name", ["confirm_orders", "confirm_orders_stream"])
def test_skewed_route_is_split_across_tasks_when_routes_are_not_broadcast(
    spark, tmp_path, name
):
    orders = [
        {
            "message_id": i,
            "vaccine_id": 1,
            "hospital_id": i if i % 3 else 0,
            "received_at": timestamp_at(0),
        }
        for i in range(120_000)
    ]
    data_dir = write_tables(
        tmp_path, routes=[{"warehouse_id": 1, "hospital_id": 0, "travel_hours": 2}]
    )
    pq.write_table(
        make_arrow_table("hospital_orders", orders),
        tmp_path / "hospital_orders.parquet",
        row_group_size=5000,
    )
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.shuffle.partitions": 64,
        "spark.sql.files.maxPartitionBytes": "200k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
    }
    result_pdf = (
        QUERIES[name](create_isolated_session(spark, conf), data_dir)
        .withColumn("task", F.spark_partition_id())
        .toPandas()
    )
    rows_per_task = result_pdf[result_pdf.travel_hours == 2].task.value_counts()
    assert rows_per_task.sum() == 40_000
    assert rows_per_task.max() <= 10_000
