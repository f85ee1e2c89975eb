"""Monitoring and scoring streams replayed over stored tables. Each function returns the stream's written output."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from frostline.functions.limits import MEASURES
from frostline.jobs import archives, fleet, order_totals, resends, silences, stock
from frostline.jobs.model_refresh import model_refresh
from frostline.jobs.predictions import fitted_predictions
from frostline.operators.movements import build_stock_movements
from frostline.plans.jobs import STOCK_TOPICS
from frostline.plans.moments import TOPICS_END
from frostline.plans.orders import ORDER_COLUMNS
from frostline.plans.stock import LEDGER_COLUMNS
from frostline.sources.codec import with_event_timestamp
from frostline.sources.formats import FACTORY_UPDATE, HOSPITAL_ORDER
from frostline.sources.tables import Tables
from frostline.streaming.replay import StreamReplay


def sensor_flag_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``sensor_flag`` incrementally, appending rows as files arrive in the archive."""
    replay = StreamReplay(Tables(spark, data_dir))
    flagged_df = replay.run(archives.flagged_archive(replay.deployment))
    return flagged_df.select("message_id", "vehicle_id", *MEASURES, "violation_flag")


def confirm_orders_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``confirm_orders`` incrementally, appending rows as files arrive in the archive."""
    replay = StreamReplay(Tables(spark, data_dir))
    confirmed_df = replay.run(archives.confirmed_archive(replay.deployment))
    return confirmed_df.select(*ORDER_COLUMNS, "travel_hours", "estimated_delivery")


def stock_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay both archives in arrival order and build the ledger in event-time order, dropping late movements."""
    replay = StreamReplay(
        Tables(spark, data_dir), ["factory_updates", "hospital_orders"]
    )
    movements_df = build_stock_movements(
        with_event_timestamp(replay.stream("factory_updates"), FACTORY_UPDATE),
        with_event_timestamp(replay.stream("hospital_orders"), HOSPITAL_ORDER),
    )
    ledger_df = replay.run(stock.event_time_stock(replay.deployment, movements_df))
    return ledger_df.select("warehouse_id", "seq", *LEDGER_COLUMNS)


def inventory_levels_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each warehouse's peak and closing stock per 20-second window."""
    replay = StreamReplay(Tables(spark, data_dir), STOCK_TOPICS)
    return replay.run(stock.inventory_levels(replay.deployment))


def inventory_predictions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score live stock additions with the stock models fitted on the archive."""
    replay = StreamReplay(Tables(spark, data_dir), STOCK_TOPICS)
    return replay.run(fitted_predictions(replay.deployment))


def model_refresh_stream(
    spark: SparkSession, data_dir: str, every_days: int = 7
) -> DataFrame:
    """Return each live score with its model version, retraining the models every ``every_days`` days."""
    replay = StreamReplay(Tables(spark, data_dir), STOCK_TOPICS)
    return replay.run(model_refresh(replay.deployment, every_days))


def order_tiles_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running per-vaccine totals for the order tiles as orders arrive."""
    replay = StreamReplay(Tables(spark, data_dir), ["order_messages"], in_order=False)
    return replay.run(order_totals.order_tiles(replay.deployment))


def daily_demand_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge new and late orders from the topic into the archive's daily demand."""
    replay = StreamReplay(Tables(spark, data_dir), ["order_messages"], in_order=False)
    return replay.run(order_totals.daily_demand(replay.deployment))


def resent_orders_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order messages by dropping resends of earlier messages."""
    replay = StreamReplay(Tables(spark, data_dir), ["order_messages"])
    return replay.run(resends.drop_resent_orders(replay.deployment))


def violation_windows_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vehicle's violation count and temperature range over a one-minute sliding window."""
    replay = StreamReplay(Tables(spark, data_dir), ["sensor_messages"])
    return replay.run(fleet.violation_windows(replay.deployment))


def violation_alerts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the readings that changed a vehicle's status to red or back to green."""
    replay = StreamReplay(Tables(spark, data_dir), ["sensor_messages"])
    return replay.run(fleet.violation_alerts(replay.deployment))


def silent_vehicles_stream(
    spark: SparkSession, data_dir: str, as_of: datetime = TOPICS_END
) -> DataFrame:
    """Detect gaps of more than one minute in each vehicle's messages, up to ``as_of``."""
    replay = StreamReplay(Tables(spark, data_dir), ["sensor_messages"])
    return replay.run(silences.silent_vehicles(replay.deployment, until=as_of))


def vehicle_state_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each vehicle's latest reading and status, first from the archive and then from the topic."""
    replay = StreamReplay(Tables(spark, data_dir), ["sensor_messages"], in_order=False)
    return replay.run(fleet.vehicle_states(replay.deployment))
