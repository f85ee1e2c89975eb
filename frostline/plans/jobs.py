"""The core streaming jobs, replayed over the captured topics. Each reads back and returns the output it wrote."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.times import timestamp_ntz_literal
from frostline.jobs import serving, supply_chain
from frostline.jobs.dashboard import Dashboard
from frostline.jobs.intake import screened_intake
from frostline.models.delivery import DELIVERY_MODEL
from frostline.models.inventory import INVENTORY_MODEL
from frostline.models.rollout import LOADERS, Model, Release
from frostline.models.weights import save_weights
from frostline.operators.compaction import LandedTable
from frostline.operators.ledger import compute_ledger
from frostline.operators.movements import read_archived_movements, is_addition
from frostline.operators.orders import complete, with_delivery_estimate, with_features
from frostline.operators.unions import union_all
from frostline.plans.messages import READING_COLUMNS
from frostline.plans.moments import (
    BACKFILL_START,
    DELIVERY_ROLLOUT,
    INVENTORY_ROLLOUT,
    TOPICS_END,
)
from frostline.plans.orders import ORDER_COLUMNS
from frostline.session import run_concurrently
from frostline.sources.formats import INCOMING_FORMATS
from frostline.sources.storage import create_scratch_dir
from frostline.sources.tables import SCHEMAS, Tables
from frostline.sources.topics import MESSAGE_ID_COLUMNS
from frostline.streaming.deployment import Deployment
from frostline.streaming.replay import StreamReplay

STOCK_TOPICS = ("factory_messages", "order_messages")

_UPDATE_COLUMNS = (
    "message_id",
    "slot",
    "warehouse_id",
    "vaccine_id",
    "quantity",
    "event_time",
)


def sensor_violations_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag violations in the sensor topic and publish the readings as JSON."""
    replay = StreamReplay(Tables(spark, data_dir), ["sensor_messages"], in_order=False)
    flagged_df = replay.run(supply_chain.sensor_violations(replay.deployment))
    return flagged_df.select(
        "message_id", *READING_COLUMNS, "event_time", "violation_flag"
    )


def confirm_orders_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confirm, score and publish each order, and deduct its quantity from stock."""
    replay = StreamReplay(Tables(spark, data_dir), STOCK_TOPICS)
    confirmed_df = replay.run(supply_chain.confirm_orders(replay.deployment))
    return confirmed_df.select(*ORDER_COLUMNS, "estimated_delivery", "delivery_anomaly")


def warehouse_inventory_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add factory output to stock and publish each new level with an anomaly score and a demand forecast."""
    replay = StreamReplay(Tables(spark, data_dir), STOCK_TOPICS)
    predictions_df = replay.run(supply_chain.warehouse_inventory(replay.deployment))
    return predictions_df.select(*_UPDATE_COLUMNS, "anomaly_score", "predicted_demand")


def inventory_updates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each warehouse's stock level after every addition and withdrawal, in arrival order."""
    replay = StreamReplay(Tables(spark, data_dir), STOCK_TOPICS)
    return replay.run(supply_chain.inventory_updates(replay.deployment)).select(
        *_UPDATE_COLUMNS
    )


def all_streams_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all five flows together with a mid-stream restart, and reconcile input and output counts."""
    replay = StreamReplay(Tables(spark, data_dir), list(INCOMING_FORMATS), min_slices=2)
    return replay.run(supply_chain.all_streams(replay.deployment))


def serving_tables_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the four published topics into the serving tables and return control totals per table and date."""
    serving_job = serving.serving_tables(_populate_published_topics(spark, data_dir))
    serving_job.catch_up()
    return serving_job.result()


def dashboard_refresh_job(
    spark: SparkSession, data_dir: str, as_of: datetime = TOPICS_END
) -> DataFrame:
    """Compute and store all eight dashboard panels from the serving tables, and return their metrics."""
    deployment = _populate_published_topics(spark, data_dir)
    serving.serving_tables(deployment).catch_up()
    dashboard = Dashboard(deployment.store("dashboard"))
    dashboard.refresh(serving.serving_folder(deployment), as_of)
    return dashboard.summary()


def prompt_publication_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stock levels and forecasts in the serving tables; the final ones are emitted by timeout alone."""
    replay = StreamReplay(Tables(spark, data_dir), STOCK_TOPICS)
    replay.feed_live(supply_chain.live_stock(replay.deployment))
    serving.serving_tables(replay.deployment).catch_up()
    levels_df, forecasts_df = (
        serving.read_serving_table(
            spark, serving.serving_folder(replay.deployment), name
        )
        for name in ("inventory_updates", "inventory_predictions")
    )
    forecasts_df = forecasts_df.select(
        *MESSAGE_ID_COLUMNS, "anomaly_score", "predicted_demand"
    )
    return levels_df.select(*_UPDATE_COLUMNS).join(
        forecasts_df, MESSAGE_ID_COLUMNS, "left"
    )


def screened_intake_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid messages, deduplicate the rest and run the core jobs; return each message's outcome."""
    replay = StreamReplay(Tables(spark, data_dir), list(INCOMING_FORMATS))
    return replay.run(screened_intake(replay.deployment))


def model_rollout_job(
    spark: SparkSession,
    data_dir: str,
    keep_in: str | None = None,
    delivery_from: datetime = DELIVERY_ROLLOUT,
    inventory_from: datetime = INVENTORY_ROLLOUT,
) -> DataFrame:
    """Refit both anomaly models' scalers on archived data and roll the new versions out to the live jobs in turn."""
    tables = Tables(spark, data_dir)
    models_dir = keep_in or create_scratch_dir(spark, "models")
    refits = {
        DELIVERY_MODEL: (
            complete(
                with_features(with_delivery_estimate(tables.orders(), tables.routes()))
            ),
            delivery_from,
        ),
        INVENTORY_MODEL: (
            compute_ledger(read_archived_movements(tables)).where(is_addition()),
            inventory_from,
        ),
    }

    def save_release(
        name: str, version: int, model: Model, effective_from: datetime = datetime.min
    ) -> Release:
        path = f"{models_dir}/{name}/v{version}"
        save_weights(spark, path, {name: model.tensors()})
        return Release(path, version, effective_from)

    def create_releases(name: str) -> list[Release]:
        base_model = LOADERS[name](tables.model_weights())
        if name not in refits:
            return [save_release(name, 1, base_model)]
        history_df, effective_from = refits[name]
        return [
            save_release(name, 1, base_model),
            save_release(name, 2, base_model.rescaled_to(history_df), effective_from),
        ]

    models = dict(zip(LOADERS, run_concurrently(spark, create_releases, LOADERS)))
    replay = StreamReplay(tables, STOCK_TOPICS)
    return replay.run(
        supply_chain.orders_and_stock(replace(replay.deployment, models=models))
    )


def archive_compaction_job(
    spark: SparkSession,
    data_dir: str,
    keep_in: str | None = None,
    start: datetime = BACKFILL_START,
) -> DataFrame:
    """Load and compact archived rows received before ``start``, then the rest; return each date partition's status."""
    tables = Tables(spark, data_dir)
    archives_dir = keep_in or create_scratch_dir(spark, "archives")
    archives = {
        "vehicle_readings": tables.readings(),
        "hospital_orders": tables.orders(),
        "factory_updates": tables.factory_updates(),
    }
    is_before_start = F.col("received_at") < timestamp_ntz_literal(start)
    status_expr = "CASE landings WHEN array('first') THEN 'untouched' WHEN array('second') THEN 'new' ELSE 'rewritten' END"

    def load_and_compact(name: str) -> DataFrame:
        table = LandedTable(spark, f"{archives_dir}/{name}", SCHEMAS[name])
        for load_id, predicate in (
            ("first", is_before_start),
            ("second", ~is_before_start),
        ):
            table.land(archives[name].where(predicate), load_id)
            table.compact()
        return table.dates().selectExpr(
            f"'{name}' AS table_name", "* EXCEPT (landings)", f"{status_expr} AS status"
        )

    return union_all(run_concurrently(spark, load_and_compact, archives))


def _populate_published_topics(spark: SparkSession, data_dir: str) -> Deployment:
    replay = StreamReplay(Tables(spark, data_dir), list(INCOMING_FORMATS))
    replay.feed(supply_chain.all_streams(replay.deployment))
    return replay.deployment
