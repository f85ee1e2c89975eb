"""Queries on archived hospital orders and their shipments."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.operators import estimates, orders, panels, shipments
from frostline.operators.sensors import flag_violations
from frostline.plans.moments import ARCHIVE_END
from frostline.sources.tables import Tables

ORDER_COLUMNS = (
    "message_id",
    "hospital_id",
    "vaccine_id",
    "quantity",
    "event_time",
    "expected_delivery",
)


def confirm_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order with its route's travel time and its estimated delivery time."""
    return _load_confirmed_orders(spark, data_dir).select(
        *ORDER_COLUMNS, "travel_hours", "estimated_delivery"
    )


def total_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count all orders. Every order is confirmed, even if it has no matching route."""
    return panels.total_orders(Tables(spark, data_dir).read("hospital_orders"))


def early_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders estimated to arrive more than 44 hours before they are due."""
    return panels.early_orders(_load_confirmed_orders(spark, data_dir))


def late_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders estimated to arrive after they are due."""
    return panels.late_orders(_load_confirmed_orders(spark, data_dir))


def ongoing_orders(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_END
) -> DataFrame:
    """Count orders with an estimated delivery time after ``as_of``."""
    tables = Tables(spark, data_dir)
    candidates = panels.recent(
        tables.orders(), as_of, orders.get_max_travel_time(tables.routes())
    )
    return panels.ongoing_orders(
        orders.with_delivery_estimate(candidates, tables.routes()), as_of
    )


def units_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total units ordered per vaccine, sorted by vaccine ID."""
    return panels.units_by_vaccine(Tables(spark, data_dir).read("hospital_orders"))


def ongoing_orders_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the orders and units in transit from each warehouse at the start of each hour."""
    return orders.count_in_transit_hourly(_load_confirmed_orders(spark, data_dir))


def delivery_service_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up early and late deliveries per route, per warehouse and overall."""
    tables = Tables(spark, data_dir)
    return orders.compute_service_rollup(tables.orders(), tables.routes())


def unrouted_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find vaccine and hospital pairs whose orders have no delivery estimate because no route matches."""
    tables = Tables(spark, data_dir)
    return orders.find_unrouted_orders(tables.read("hospital_orders"), tables.routes())


def top_hospitals_by_vaccine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five hospitals by units ordered for each vaccine."""
    return orders.rank_top_hospitals(Tables(spark, data_dir).read("hospital_orders"))


def ordering_hospitals_rolling_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of hospitals ordering each vaccine over a rolling seven-day window."""
    return estimates.estimate_rolling_hospital_counts(Tables(spark, data_dir).orders())


def cargo_exposure(
    spark: SparkSession, data_dir: str, as_of: datetime = ARCHIVE_END
) -> DataFrame:
    """Summarize the violation episodes that overlap each shipment's time in transit, to flag possible spoilage."""
    tables = Tables(spark, data_dir)
    enriched_shipments = shipments.with_order_details(
        tables.read("shipments"), tables.read("hospital_orders")
    )
    exposure = shipments.cargo_exposure(
        enriched_shipments, flag_violations(tables.readings()), as_of
    )
    return exposure.drop("loaded_at", "delivered_at")


def delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare estimated and actual deliveries per warehouse and week."""
    tables = Tables(spark, data_dir)
    return shipments.summarize_delivery_outcomes(
        tables.orders(), tables.read("shipments"), tables.routes()
    )


def _load_confirmed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    tables = Tables(spark, data_dir)
    return orders.with_delivery_estimate(tables.orders(), tables.routes())
