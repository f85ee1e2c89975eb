"""Eight dashboard panels, computed from the serving tables and persisted for a front end to render."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.columns import total
from frostline.functions.limits import GREEN, RED
from frostline.functions.times import parse_time
from frostline.jobs.serving import register_serving_views
from frostline.operators import panels
from frostline.operators.orders import compute_totals_by_vaccine
from frostline.operators.unions import union_all
from frostline.session import run_concurrently
from frostline.sources.store import VersionedStore, Table

_KPI_TILES = ("total_orders", "early_orders", "ongoing_orders", "inventory_anomalies")
_CHART_SCHEMAS = {
    "inventory_levels": "warehouse_id INT, quantity BIGINT",
    "predicted_demand": "vaccine_id INT, max_predicted_demand DOUBLE",
    "units_by_vaccine": "vaccine_id INT, total_units BIGINT",
}
_SCHEMAS = {
    "vehicle_status": """ts TIMESTAMP_NTZ, vehicle_id STRING, temperature DOUBLE, humidity DOUBLE,
                         radiation DOUBLE, violation_status STRING""",
    **_CHART_SCHEMAS,
    **dict.fromkeys(_KPI_TILES, "n BIGINT"),
}
PANELS = {name: Table(name, schema) for name, schema in _SCHEMAS.items()}

_ORDER_TOTALS = Table(
    "order_totals",
    "vaccine_id INT, total_orders BIGINT, total_units BIGINT, early_orders BIGINT",
)


class Dashboard:
    """Persisted dashboard panels. A refresh replaces them atomically, so they always share the same as-of time."""

    def __init__(self, store: VersionedStore):
        self._store = store

    def refresh(self, serving_folder: str, as_of: datetime) -> None:
        """Recompute every panel at time ``as_of`` from the tables in ``serving_folder``."""
        spark = self._store.spark
        register_serving_views(spark, serving_folder)
        orders = spark.table("confirmed_orders").withColumn(
            "estimated_ts", parse_time("estimated_delivery")
        )
        # The estimate strings sort chronologically, so Parquet predicate pushdown can skip old orders.
        pending_orders = orders.where(
            F.col("estimated_delivery") > as_of.isoformat(" ", "seconds")
        )
        stock_levels = spark.table("inventory_updates").withColumnRenamed(
            "quantity", "stock"
        )
        predictions = spark.table("inventory_predictions")
        panel_dfs = {
            "vehicle_status": panels.vehicle_status(
                spark.table("flagged_sensor_data"), as_of
            ),
            "inventory_levels": panels.inventory_levels(stock_levels, as_of),
            "predicted_demand": panels.predicted_demand(predictions, as_of),
            "ongoing_orders": panels.ongoing_orders(pending_orders, as_of),
            "inventory_anomalies": panels.inventory_anomalies(predictions),
        }
        outputs = {
            _ORDER_TOTALS: compute_totals_by_vaccine(orders),
            **{PANELS[name]: df for name, df in panel_dfs.items()},
        }
        with self._store.commit() as draft:
            draft.notes["as_of"] = as_of.isoformat()
            run_concurrently(
                spark, lambda table: draft.write(table, outputs[table]), outputs
            )
            # Derive the three all-time order panels from the stored totals, so they share a single scan.
            totals = draft.read(_ORDER_TOTALS).coalesce(1)
            tiles = {
                name: totals.agg(total(name).alias("n"))
                for name in ("total_orders", "early_orders")
            }
            derived_panels = {"units_by_vaccine": totals, **tiles}
            run_concurrently(
                spark,
                lambda name: draft.write(PANELS[name], derived_panels[name]),
                derived_panels,
            )

    def panel(self, name: str) -> DataFrame:
        """Read one panel from the latest refresh."""
        df = self._store.read(PANELS[name])
        return df if name in _KPI_TILES else df.orderBy(df.columns[0])

    def summary(self) -> DataFrame:
        """Return all panels as ``panel, item, amount`` rows, aggregating the vehicle panel to a count per status."""
        counts = [
            F.count_if(F.col("violation_status") == status).alias(status)
            for status in (RED, GREEN)
        ]
        panel_dfs = {
            "vehicle_status": self.panel("vehicle_status")
            .agg(*counts)
            .unpivot([], [RED, GREEN], "item", "amount"),
            **{name: self._store.read(PANELS[name]) for name in _CHART_SCHEMAS},
            **{name: self.panel(name).selectExpr("'all'", "n") for name in _KPI_TILES},
        }
        return union_all(
            df.toDF("item", "amount").selectExpr(
                f"'{name}' AS panel", "string(item)", "double(amount)"
            )
            for name, df in panel_dfs.items()
        )
