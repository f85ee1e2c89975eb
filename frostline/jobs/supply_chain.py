"""The core jobs: flag sensor readings, confirm orders, and track, score and publish warehouse stock.

Additions and draws update the same stock, so a job that publishes either maintains a ledger over both topics.
``all_streams`` runs everything on a shared ledger; the other jobs run parts of it separately.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.models.delivery import DELIVERY_MODEL
from frostline.models.forecaster import DEMAND_MODEL
from frostline.models.inventory import INVENTORY_MODEL
from frostline.models.rollout import Rollout
from frostline.operators.movements import ORDER_SLOT, is_addition, is_draw
from frostline.operators.orders import with_delivery_estimate, with_features
from frostline.operators.sensors import flag_violations
from frostline.operators.unions import union_all
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Flow, Job, get_output_batch_id
from frostline.streaming.ledger import StreamingLedger, Subscriber

# The version of the anomaly model that scored a message. Omitted for unversioned models.
VERSION_FIELD = {"model_version": "INT"}

# Maps each publishing flow to (source topic, output topic, predicate selecting the flow's rows in the output).
_FLOW_ROUTES = {
    "flagged_sensor_data": ("sensor_messages", "flagged_sensor_data", "true"),
    "confirmed_orders": ("order_messages", "confirmed_orders", "true"),
    "inventory_draws": ("order_messages", "inventory_updates", f"slot = {ORDER_SLOT}"),
    "inventory_additions": (
        "factory_messages",
        "inventory_updates",
        f"slot <> {ORDER_SLOT}",
    ),
    "inventory_predictions": ("factory_messages", "inventory_predictions", "true"),
}


def sensor_violations(deployment: Deployment) -> Job:
    """Publish every sensor reading with a flag indicating whether it violates the cold-chain limits."""
    flows = [_build_flagged_readings_flow(deployment)]
    return deployment.job(
        "sensor_violations", flows, partial(deployment.read, "flagged_sensor_data")
    )


def confirm_orders(deployment: Deployment) -> Job:
    """Publish every order with its estimated delivery and anomaly score, and the stock level after its draw."""
    flows = [
        _build_stock_flow(
            deployment, "confirm_orders", _build_draws_publisher(deployment)
        ),
        _build_confirmed_orders_flow(deployment),
    ]
    return deployment.job(
        "confirm_orders", flows, partial(deployment.read, "confirmed_orders")
    )


def warehouse_inventory(deployment: Deployment) -> Job:
    """Publish the stock level after every factory addition, and again with an anomaly score and a demand forecast."""
    flows = [
        _build_stock_flow(
            deployment,
            "warehouse_inventory",
            _build_additions_publisher(deployment),
            _build_predictions_publisher(deployment),
        )
    ]
    return deployment.job(
        "warehouse_inventory", flows, partial(deployment.read, "inventory_predictions")
    )


def inventory_updates(deployment: Deployment) -> Job:
    """Publish the stock level after every addition and draw, without scoring."""
    flows = [
        _build_stock_flow(
            deployment,
            "inventory_updates",
            _build_additions_publisher(deployment),
            _build_draws_publisher(deployment),
        )
    ]
    return deployment.job(
        "inventory_updates", flows, partial(deployment.read, "inventory_updates")
    )


def live_stock(deployment: Deployment) -> Job:
    """Publish the data for the stock and forecast panels: the stock level after every movement, and predictions."""
    flows = [
        _build_stock_flow(deployment, "live_stock", *build_stock_publishers(deployment))
    ]
    return deployment.job(
        "live_stock", flows, partial(deployment.read, "inventory_predictions")
    )


def all_streams(deployment: Deployment) -> Job:
    """Publish flagged readings, confirmed orders, stock after draws and additions, and predictions in one job."""
    flows = [
        _build_stock_flow(
            deployment, "all_streams", *build_stock_publishers(deployment)
        ),
        _build_flagged_readings_flow(deployment),
        _build_confirmed_orders_flow(deployment),
    ]
    return deployment.job(
        "all_streams", flows, partial(account_for_messages, deployment)
    )


def orders_and_stock(deployment: Deployment) -> Job:
    """Run ``confirm_orders`` and ``warehouse_inventory`` on a shared ledger.

    The job result lists each score with its model version.
    """
    flows = [
        _build_stock_flow(
            deployment, "orders_and_stock", *build_stock_publishers(deployment)
        ),
        _build_confirmed_orders_flow(deployment),
    ]

    def read_scores() -> DataFrame:
        orders = deployment.read("confirmed_orders", **VERSION_FIELD).selectExpr(
            "message_id",
            f"{ORDER_SLOT} AS slot",
            "model_version",
            "delivery_anomaly AS anomaly_score",
        )
        additions = deployment.read("inventory_predictions", **VERSION_FIELD)
        return union_all(
            [
                orders,
                additions.selectExpr(
                    *orders.columns, "quantity AS stock", "predicted_demand"
                ),
            ]
        )

    return deployment.job("orders_and_stock", flows, read_scores)


def account_for_messages(deployment: Deployment) -> DataFrame:
    """Reconcile each flow by counting its input messages, output rows, and messages that produced no output."""
    spark = deployment.spark
    dfs = [
        spark.range(1, numPartitions=1).select(
            F.explode(F.lit(list(_FLOW_ROUTES))).alias("flow")
        )
    ]
    for flow, (source_topic, output_topic, predicate) in _FLOW_ROUTES.items():
        received = deployment.messages(source_topic)
        written = deployment.messages(output_topic)
        dfs.append(received.selectExpr(f"'{flow}' AS flow", "true AS received"))
        dfs.append(
            written.where(predicate).selectExpr(
                f"'{flow}' AS flow", "message_id AS written"
            )
        )
    return (
        union_all(dfs)
        .groupBy("flow")
        .agg(
            F.count("received").alias("messages_in"),
            F.count("written").alias("rows_out"),
            (F.count("received") - F.count_distinct("written")).alias(
                "messages_without_output"
            ),
        )
    )


def confirm_and_score(
    orders: DataFrame, routes: DataFrame, model: Rollout
) -> DataFrame:
    """Orders as they are published: with ``estimated_delivery``, ``delivery_anomaly`` and ``model_version``."""
    scored = model.score(
        with_features(with_delivery_estimate(orders, routes)), "delivery_anomaly"
    )
    return scored.withColumn("model_version", model.version())


def to_inventory_updates(ledger_entries: DataFrame) -> DataFrame:
    """Convert ledger entries to inventory updates, setting ``quantity`` to the stock level after the movement."""
    return ledger_entries.withColumn("quantity", F.col("stock"))


def predict_additions(
    ledger_entries: DataFrame, model: Rollout, forecaster: Rollout
) -> DataFrame:
    """Return the ledger's additions as inventory updates with ``anomaly_score`` and ``predicted_demand``."""
    scored = model.score(
        to_inventory_updates(ledger_entries.where(is_addition())), "anomaly_score"
    )
    return scored.withColumns(
        {
            "predicted_demand": forecaster.given_stock("stock"),
            "model_version": model.version(),
        }
    )


def build_stock_publishers(deployment: Deployment) -> list[Subscriber]:
    """Build publishers for all ledger outputs: stock levels after draws and additions, and predictions."""
    return [
        _build_draws_publisher(deployment),
        _build_additions_publisher(deployment),
        _build_predictions_publisher(deployment),
    ]


def _build_flagged_readings_flow(deployment: Deployment) -> Flow:
    flagged = flag_violations(deployment.stream("sensor_messages"), deployment.limits)
    return deployment.publishing("flagged_sensor_data", flagged)


def _build_confirmed_orders_flow(deployment: Deployment) -> Flow:
    model = deployment.rollout(DELIVERY_MODEL)
    confirmed = confirm_and_score(
        deployment.stream("order_messages"), deployment.tables.routes(), model
    )
    return deployment.publishing("confirmed_orders", confirmed, **VERSION_FIELD)


def _build_stock_flow(
    deployment: Deployment, job_name: str, *subscribers: Subscriber
) -> Flow:
    return StreamingLedger(deployment, job_name, keep=["event_time"]).flow(*subscribers)


def _build_draws_publisher(deployment: Deployment) -> Subscriber:
    publish = deployment.publisher("inventory_updates", "inventory_draws")
    return lambda entries, draft: publish(
        to_inventory_updates(entries.where(is_draw())), get_output_batch_id(draft)
    )


def _build_additions_publisher(deployment: Deployment) -> Subscriber:
    publish = deployment.publisher("inventory_updates", "inventory_additions")
    return lambda entries, draft: publish(
        to_inventory_updates(entries.where(is_addition())), get_output_batch_id(draft)
    )


def _build_predictions_publisher(deployment: Deployment) -> Subscriber:
    model = deployment.rollout(INVENTORY_MODEL)
    forecaster = deployment.rollout(DEMAND_MODEL)
    publish = deployment.publisher(
        "inventory_predictions", "inventory_predictions", **VERSION_FIELD
    )
    return lambda entries, draft: publish(
        predict_additions(entries, model, forecaster), get_output_batch_id(draft)
    )
