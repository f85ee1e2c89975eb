"""Queries on the raw topics: decoding, quarantine and data quality audits."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.arrival import ALLOWED_LATENESS
from frostline.functions.geo import location_map
from frostline.functions.times import parse_time
from frostline.operators import audit, estimates
from frostline.operators.panels import INVENTORY_WINDOW, VEHICLE_WINDOW
from frostline.operators.quarantine import Quarantine, validate_messages
from frostline.operators.sensors import flag_violations
from frostline.operators.unions import union_all
from frostline.session import run_concurrently
from frostline.sources.codec import decode_json, encode_json
from frostline.sources.formats import (
    FACTORY_UPDATE,
    FLAGGED_READING,
    HOSPITAL_ORDER,
    INCOMING_FORMATS,
)
from frostline.sources.storage import create_scratch_dir
from frostline.sources.tables import Tables

READING_COLUMNS = (
    "vehicle_id",
    "temperature",
    "humidity",
    "radiation",
    "speed",
    "latitude",
    "longitude",
)


def sensor_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each sensor message into typed columns."""
    location_entry_count = F.array_size(F.map_keys("location")).alias(
        "location_entries"
    )
    readings_df = Tables(spark, data_dir).decoded("sensor_messages")
    return readings_df.select(
        "message_id", *READING_COLUMNS, location_entry_count, "event_time", "ts"
    )


def order_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each order message into typed columns and parse its event and expected delivery timestamps."""
    expected_ts = parse_time("expected_delivery").alias("expected_ts")
    orders_df = Tables(spark, data_dir).decoded("order_messages")
    return orders_df.select(
        "message_id", *HOSPITAL_ORDER.columns.values(), "ts", expected_ts
    )


def factory_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each factory message into typed columns, with both slots in one row."""
    updates_df = Tables(spark, data_dir).decoded("factory_messages")
    return updates_df.select("message_id", *FACTORY_UPDATE.columns.values(), "ts")


def bad_records(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Split all three topics into valid and quarantined messages under ``keep_in``, and return the quarantined ones."""
    tables = Tables(spark, data_dir)
    quarantine = Quarantine(spark, keep_in or create_scratch_dir(spark, "quarantine"))

    def validate_and_write(topic: str) -> None:
        quarantine.write(
            topic, validate_messages(tables.read(topic), INCOMING_FORMATS[topic])
        )

    run_concurrently(spark, validate_and_write, INCOMING_FORMATS)
    return quarantine.bad_messages()


def json_round_trip(
    spark: SparkSession, data_dir: str, keep_in: str | None = None
) -> DataFrame:
    """Write the archived readings as flagged JSON messages under ``keep_in``, and read them as a consumer would."""
    flagged_df = flag_violations(Tables(spark, data_dir).read("vehicle_readings"))
    messages_df = encode_json(
        flagged_df.withColumn("location", location_map()), FLAGGED_READING
    )
    path = f"{keep_in or create_scratch_dir(spark, 'messages')}/flagged_sensor_data"
    messages_df.write.parquet(path)

    received_df = spark.read.schema(messages_df.schema).parquet(path)
    received_df = received_df.withColumn(
        "field_names", F.array_join(F.json_object_keys("payload"), ",")
    )
    decoded_df = decode_json(received_df, FLAGGED_READING)
    return decoded_df.select(
        "message_id", "field_names", *READING_COLUMNS, "event_time", "violation_flag"
    )


def field_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid values and each type of validation failure per topic and field."""
    tables = Tables(spark, data_dir)
    return _union_topic_reports(
        lambda topic: audit.validate_fields(tables.read(topic), INCOMING_FORMATS[topic])
    )


def unknown_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift: fields that senders have added and that the fixed schemas drop."""
    tables = Tables(spark, data_dir)
    return _union_topic_reports(
        lambda topic: audit.find_unknown_fields(
            tables.read(topic), INCOMING_FORMATS[topic]
        )
    )


def arrival_lag_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report arrival lag per topic and day. A message is stale if its lag exceeds its panel's trailing window."""
    tables = Tables(spark, data_dir)

    def compute_topic_lag(topic: str) -> DataFrame:
        window = VEHICLE_WINDOW if topic == "sensor_messages" else INVENTORY_WINDOW
        timestamps_df = tables.decoded(topic, "timestamp")
        return audit.compute_daily_arrival_lag(
            timestamps_df, stale_after=window, late_after=ALLOWED_LATENESS
        )

    return _union_topic_reports(compute_topic_lag)


def heavy_senders_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the heavy hitters among each topic's senders, such as loggers sharing one vehicle ID."""
    tables = Tables(spark, data_dir)
    return _union_topic_reports(
        lambda topic: estimates.find_heavy_hitters(tables.read(topic))
    )


def _union_topic_reports(build_report: Callable[[str], DataFrame]) -> DataFrame:
    return union_all(
        build_report(topic).selectExpr(f"'{topic}' AS topic", "*")
        for topic in INCOMING_FORMATS
    )
