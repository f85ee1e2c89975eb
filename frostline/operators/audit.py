"""Data quality audits for invalid values, unknown fields and arrival lag that permissive decoding hides."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.times import to_date, floor_time, parse_time, seconds_between
from frostline.sources.codec import parse_payloads
from frostline.sources.formats import TIME_FIELDS, MessageFormat


def validate_fields(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Return one row per schema field with message counts by decoding outcome.

    All fields are aggregated in a single pass, and only the resulting row of totals is unpivoted.
    """
    parsed_count = F.count("fields")

    def build_field_counts(name: str) -> Column:
        value = F.col(f"fields.{name}")
        decoded_count = F.count(value)
        mistyped_count = F.count_if(value.isNull() & F.isnotnull(f"texts.{name}"))
        usable_count = (
            F.count(parse_time(value, message_format.time_separator))
            if name in TIME_FIELDS
            else decoded_count
        )
        return F.struct(
            F.lit(name).alias("field_name"),
            (F.count("*") - parsed_count).alias("unreadable"),
            (parsed_count - decoded_count - mistyped_count).alias("absent"),
            mistyped_count.alias("mistyped"),
            (decoded_count - usable_count).alias("bad_time"),
            usable_count.alias("usable"),
        )

    report = F.array(*map(build_field_counts, message_format.fields))
    return (
        parse_payloads(messages, message_format)
        .agg(report.alias("report"))
        .select(F.inline("report"))
    )


def find_unknown_fields(
    messages: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Return top-level payload fields not in the schema, with message and sender counts and first and last seen times.

    Spark also extracts keys from some malformed JSON, so the few payloads with unknown fields are fully parsed.
    """
    unknown_fields = F.array_except(
        F.json_object_keys(F.col("payload").cast("string")),
        F.lit(list(message_format.fields)),
    )
    return (
        parse_payloads(
            messages.withColumn("field_name", F.explode(unknown_fields)), message_format
        )
        .where("fields IS NOT NULL")
        .groupBy("field_name")
        .agg(
            F.count("*").alias("messages"),
            F.count_distinct("message_key").alias("senders"),
            F.min("received_at").alias("first_seen"),
            F.max("received_at").alias("last_seen"),
        )
    )


def compute_daily_arrival_lag(
    decoded: DataFrame, stale_after: timedelta, late_after: timedelta
) -> DataFrame:
    """Summarize the lag between event time and arrival time per arrival date, in whole seconds.

    The exact median is computed from a histogram, so each day needs one row per distinct lag rather than per message.
    """
    lag, message_count = F.col("lag"), F.col("count")
    day_window = Window.partitionBy("received_date")
    timestamped_count = F.sum(F.when(lag.isNotNull(), message_count))

    def count_messages_where(condition: Column) -> Column:
        return F.sum(F.when(condition, message_count).otherwise(0))

    return (
        decoded.groupBy(
            to_date("received_at").alias("received_date"),
            seconds_between("ts", floor_time("received_at", 1)).alias("lag"),
        )
        .count()
        .withColumn(
            "in_upper_half",
            timestamped_count.over(day_window.orderBy("lag")) * 2
            >= timestamped_count.over(day_window),
        )
        .groupBy("received_date")
        .agg(
            F.sum(message_count).alias("messages"),
            count_messages_where(lag.isNull()).alias("untimed"),
            count_messages_where(lag < 0).alias("ahead"),
            count_messages_where(lag > stale_after.total_seconds()).alias("stale"),
            count_messages_where(lag > late_after.total_seconds()).alias("late"),
            F.min(F.when(F.col("in_upper_half"), lag)).alias("median_lag"),
            F.max(lag).alias("max_lag"),
        )
    )
