"""Hospital orders: delivery estimates and the reports built on them."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import evaluate_once, total, filter_not_null
from frostline.functions.times import (
    SECONDS_PER_HOUR,
    add_seconds,
    to_date,
    floor_time,
    format_time,
    parse_time,
    seconds_between,
)
from frostline.operators.ranking import get_top_n_per_group

# An order is early if it is estimated to arrive more than this long before it is due.
EARLY_SLACK_SECONDS = 44 * SECONDS_PER_HOUR

ORDER_FEATURES = ("delivery_time", "distance", "quantity", "order_hour")

_ROUTE_KEYS = ["vaccine_id", "hospital_id"]


def with_delivery_estimate(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Add ``travel_hours`` and the estimated delivery, as time ``estimated_ts`` and text ``estimated_delivery``.

    They are null for an order without a route or a valid time. Routes grow with the network, so there is no
    broadcast hint: Spark broadcasts them while they are small, and beyond that shuffles and splits hot routes.
    """
    return (
        orders.join(
            routes.withColumnRenamed("warehouse_id", "vaccine_id"), _ROUTE_KEYS, "left"
        )
        .withColumn("estimated_ts", add_seconds("ts", _travel_seconds()))
        .withColumn("estimated_delivery", format_time("estimated_ts"))
    )


def get_max_travel_time(routes: DataFrame) -> timedelta:
    """Return the longest route travel time, an upper bound on any order's time in transit."""
    return timedelta(
        hours=routes.agg(F.expr("greatest(max(travel_hours), 0)")).first()[0]
    )


def with_slack(confirmed_orders: DataFrame) -> DataFrame:
    """Add ``slack``: the seconds from the estimated delivery until the order is due."""
    slack = seconds_between("estimated_ts", parse_time("expected_delivery"))
    return confirmed_orders.withColumn("slack", evaluate_once(slack))


def is_early() -> Column:
    return F.col("slack") > EARLY_SLACK_SECONDS


def is_late() -> Column:
    return F.col("slack") < 0


def with_features(confirmed_orders: DataFrame) -> DataFrame:
    """Add the delivery models' ``ORDER_FEATURES``. Routes have no distance, so travel hours are used as a proxy."""
    travel_hours = F.col("travel_hours")
    return confirmed_orders.withColumns(
        {
            "delivery_time": travel_hours,
            "distance": travel_hours,
            "order_hour": F.hour("ts"),
        }
    )


def complete(order_features: DataFrame) -> DataFrame:
    """Return the orders with no null features."""
    return filter_not_null(order_features, "order_hour").where(
        "delivery_time IS NOT NULL AND quantity IS NOT NULL"
    )


def compute_totals_by_vaccine(confirmed_orders: DataFrame) -> DataFrame:
    """Aggregate the order tile metrics per vaccine. Orders with a null ``vaccine_id`` form their own group."""
    return (
        with_slack(confirmed_orders)
        .groupBy("vaccine_id")
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("quantity").alias("total_units"),
            F.count_if(is_early()).alias("early_orders"),
            F.count_if(is_late()).alias("late_orders"),
        )
    )


def daily_demand(orders: DataFrame) -> DataFrame:
    """Count orders and units per vaccine and day, excluding orders with a null vaccine, quantity or timestamp."""
    return (
        filter_not_null(
            orders.where("vaccine_id IS NOT NULL AND quantity IS NOT NULL"), "ts"
        )
        .groupBy(
            F.col("vaccine_id").cast("long").alias("vaccine_id"),
            to_date("ts").alias("event_date"),
        )
        .agg(F.count("*").alias("order_count"), F.sum("quantity").alias("units"))
    )


def count_in_transit_hourly(confirmed_orders: DataFrame) -> DataFrame:
    """Count the orders and units in transit from each warehouse at every hour boundary.

    Orders spanning the same hours are pre-aggregated, which reduces even the busiest warehouse to a few rows
    per hour. Only those aggregates are exploded into hourly rows, after the last shuffle.
    """
    first_hour = floor_time(add_seconds("ts", SECONDS_PER_HOUR - 1), SECONDS_PER_HOUR)
    return (
        filter_not_null(confirmed_orders.where("travel_hours > 0"), "ts")
        .groupBy(
            F.col("vaccine_id").alias("warehouse_id"),
            first_hour.alias("first_hour"),
            "travel_hours",
        )
        .agg(F.count("*").alias("order_count"), total("quantity").alias("units"))
        .repartition("warehouse_id")
        .withColumn("hours_later", F.expr("explode(sequence(0L, travel_hours - 1))"))
        .groupBy(
            "warehouse_id",
            add_seconds("first_hour", F.col("hours_later") * SECONDS_PER_HOUR).alias(
                "at_hour"
            ),
        )
        .agg(F.sum("order_count").alias("order_count"), F.sum("units").alias("units"))
    )


def compute_service_rollup(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Roll up early and late deliveries per route, per warehouse and overall.

    Orders are pre-aggregated by lead time (``notice``), so a busy route contributes only a few rows to the join.
    """
    orders_with_lead_time = orders.withColumn(
        "notice", seconds_between("ts", parse_time("expected_delivery"))
    )
    slack_counts = (
        filter_not_null(orders_with_lead_time, "notice")
        .groupBy(F.col("vaccine_id").alias("warehouse_id"), "hospital_id", "notice")
        .agg(F.count("*").alias("orders"))
        .join(routes, ["warehouse_id", "hospital_id"])
        .withColumn("slack", F.col("notice") - _travel_seconds())
    )
    # A rollup of empty input has no grand total, so add a placeholder row and filter it out of the finer grains.
    placeholder_row = orders.sparkSession.range(1, numPartitions=1).drop("id")
    grain = F.when(F.grouping("warehouse_id") == 1, "all").when(
        F.grouping("hospital_id") == 1, "warehouse"
    )
    return (
        slack_counts.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup("warehouse_id", "hospital_id")
        .agg(
            grain.otherwise("route").alias("grain"),
            total("orders").alias("order_count"),
            total("orders", is_late()).alias("late_count"),
            total("orders", is_early()).alias("early_count"),
            F.min("slack").alias("min_slack_seconds"),
            F.expr("sum(double(slack) * orders) / sum(orders)").alias(
                "mean_slack_seconds"
            ),
        )
        .where("grain = 'all' OR order_count > 0")
        .select(
            *(
                "grain",
                "warehouse_id",
                "hospital_id",
                "order_count",
                "late_count",
                "early_count",
            ),
            *("min_slack_seconds", "mean_slack_seconds"),
        )
    )


def find_unrouted_orders(orders: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the vaccine and hospital pairs that have orders but no matching route, with the reason."""
    routes = routes.withColumnRenamed("warehouse_id", "vaccine_id")
    reason = (
        F.when(F.isnull("vaccine_id") | F.isnull("hospital_id"), "missing_id")
        .when(F.isnull("warehouse_routes"), "unknown_warehouse")
        .when(F.isnull("hospital_routes"), "unknown_hospital")
        .otherwise("no_route")
    )
    return (
        orders.groupBy(*_ROUTE_KEYS)
        .agg(F.count("*").alias("order_count"), total("quantity").alias("units"))
        .join(routes, _ROUTE_KEYS, "left_anti")
        .join(
            routes.groupBy("vaccine_id").agg(F.count("*").alias("warehouse_routes")),
            "vaccine_id",
            "left",
        )
        .join(
            routes.groupBy("hospital_id").agg(F.count("*").alias("hospital_routes")),
            "hospital_id",
            "left",
        )
        .select(*_ROUTE_KEYS, reason.alias("reason"), "order_count", "units")
    )


def rank_top_hospitals(orders: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each vaccine's top hospitals by units ordered, with their share of the vaccine's total."""
    hospital_totals = (
        orders.dropna(subset=[*_ROUTE_KEYS, "quantity"])
        .groupBy(*_ROUTE_KEYS)
        .agg(F.sum("quantity").alias("units"))
    )
    vaccine_totals = hospital_totals.groupBy("vaccine_id").agg(
        F.sum("units").alias("all_units")
    )
    return (
        get_top_n_per_group(
            hospital_totals, "vaccine_id", [F.desc("units"), "hospital_id"], top_n
        )
        .join(vaccine_totals, "vaccine_id")
        .withColumn("unit_share", F.try_divide("units", "all_units"))
        .drop("all_units")
    )


def _travel_seconds() -> Column:
    return F.col("travel_hours").cast("long") * SECONDS_PER_HOUR
