"""Jobs that maintain order aggregates incrementally."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.operators import orders
from frostline.sources.storage import materialize
from frostline.sources.store import Draft, KeyedTable
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job, create_store_flow

_KPI_TOTALS = KeyedTable(
    "tiles",
    "vaccine_id INT, total_orders BIGINT, total_units BIGINT, early_orders BIGINT, late_orders BIGINT",
    ("vaccine_id",),
)
_DAILY_TOTALS = KeyedTable(
    "days",
    "vaccine_id BIGINT, event_date DATE, order_count BIGINT, units BIGINT, archived_orders BIGINT",
    ("vaccine_id", "event_date"),
    cluster_by="event_date",
)


def order_tiles(deployment: Deployment) -> Job:
    """Maintain per-vaccine totals of orders, units, and early and late orders. Late-arriving data is never dropped."""
    store = deployment.store("order_tiles")

    def merge_batch(batch: DataFrame, draft: Draft) -> None:
        _increment_totals(
            _KPI_TOTALS,
            orders.compute_totals_by_vaccine(
                orders.with_delivery_estimate(batch, deployment.tables.routes())
            ),
            draft,
        )

    flow = create_store_flow(
        "tiles", deployment.stream("order_messages"), store, merge_batch
    )
    return deployment.job("order_tiles", [flow], partial(store.current, _KPI_TOTALS))


def daily_demand(deployment: Deployment) -> Job:
    """Maintain daily demand per vaccine, bootstrapped from the archive; late-arriving orders update past days.

    The result's ``status`` shows how the stream affected each row: ``inserted``, ``updated`` or ``unchanged``.
    """
    store = deployment.store("daily_demand")
    if store.version == 0:
        with store.commit() as draft:
            archived = orders.daily_demand(deployment.tables.orders())
            draft.upsert(
                _DAILY_TOTALS,
                archived.withColumn("archived_orders", F.col("order_count")),
            )

    def merge_batch(batch: DataFrame, draft: Draft) -> None:
        _increment_totals(
            _DAILY_TOTALS,
            orders.daily_demand(batch).withColumn("archived_orders", F.lit(0)),
            draft,
        )

    def read_daily_totals() -> DataFrame:
        status_expr = "CASE archived_orders WHEN 0 THEN 'inserted' WHEN order_count THEN 'unchanged' ELSE 'updated' END"
        return (
            store.current(_DAILY_TOTALS)
            .withColumn("status", F.expr(status_expr))
            .drop("archived_orders")
        )

    flow = create_store_flow(
        "days",
        deployment.stream("order_messages", "vaccine_id", "quantity", "timestamp"),
        store,
        merge_batch,
    )
    return deployment.job("daily_demand", [flow], read_daily_totals)


def _increment_totals(table: KeyedTable, increments: DataFrame, draft: Draft) -> None:
    """Add a micro-batch's aggregates to the stored totals with matching keys and upsert the result."""
    increments = materialize(increments)
    sums = [
        F.sum(name).alias(name) for name in increments.columns if name not in table.key
    ]
    stored_totals = draft.store.current(table, among=increments)
    draft.upsert(
        table, increments.unionByName(stored_totals).groupBy(*table.key).agg(*sums)
    )
