"""Message topics backed by a Kafka cluster or a directory.

Both are read as rows of ``message_id, message_key, payload, received_at, slot``. ``slot`` distinguishes the
messages that Frostline publishes for the two line items of a factory update, and is null otherwise.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, time, timedelta
from typing import ClassVar, NamedTuple, Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.times import to_timestamp_ntz, utc_now
from frostline.sources.storage import SharedPath, atomic_folder
from frostline.sources.tables import MESSAGE_SCHEMA

TOPIC_SCHEMA = f"{MESSAGE_SCHEMA}, slot INT"

# Deduplication key for redelivered messages. A message resent by its producer has a new ID.
MESSAGE_ID_COLUMNS = ["message_id", "slot"]

# Number of low bits that hold the offset in a Kafka record's message ID. The higher bits hold the partition.
_OFFSET_BITS = 46


class BatchId(NamedTuple):
    """Identifies a micro-batch. ``stream`` is Spark's checkpointed query ID, so it changes with a new checkpoint."""

    stream: str
    number: int

    def name_in(self, flow: str) -> str:
        return f"{flow}-{self.stream}-{self.number:010d}"


class Topic(Protocol):
    """Topic interface used by the jobs. Republishing a batch writes duplicates unless ``exactly_once`` is true."""

    exactly_once: ClassVar[bool]

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all messages published so far."""

    def read_since(self, spark: SparkSession, start_date: date) -> DataFrame:
        """Read messages published on or after ``start_date`` without scanning earlier ones."""

    def read_stream(self, spark: SparkSession) -> DataFrame:
        """Read all messages as a stream, starting from the earliest."""

    def create(self, spark: SparkSession) -> None:
        """Make the topic readable before its first message is published."""

    def publish(self, messages_df: DataFrame, flow: str, batch_id: BatchId) -> None:
        """Append one micro-batch of a flow."""


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by message files read recursively from a directory.

    Each micro-batch is written under the current date, in a directory named after its flow and batch ID. Writes are
    atomic and idempotent, and unlike with Spark's file sink, multiple flows can share the topic.

    Attributes:
        format: Any file format with named columns, such as ``parquet``, ``orc`` or ``json``.
        options: Reader options, such as ``maxFilesPerTrigger``.
    """

    path: str
    format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    exactly_once: ClassVar[bool] = True

    def read(self, spark: SparkSession) -> DataFrame:
        return self._load(spark, [self.path])

    def read_since(self, spark: SparkSession, start_date: date) -> DataFrame:
        days = (
            start_date + timedelta(days=offset)
            for offset in range((utc_now().date() - start_date).days + 1)
        )
        date_dirs = (f"{self.path}/{day}" for day in days)
        return self._load(
            spark,
            [
                date_dir
                for date_dir in date_dirs
                if SharedPath(spark, date_dir).exists()
            ],
        )

    def read_stream(self, spark: SparkSession, schema: str = TOPIC_SCHEMA) -> DataFrame:
        return spark.readStream.load(
            self.path, self.format, schema, recursiveFileLookup=True, **self.options
        )

    def create(self, spark: SparkSession) -> None:
        SharedPath(spark, self.path).make_folder()

    def publish(self, messages_df: DataFrame, flow: str, batch_id: BatchId) -> None:
        spark = messages_df.sparkSession
        batch_name = batch_id.name_in(flow)
        if not SharedPath(spark, f"{self.path}/*/{batch_name}").last_match():
            with atomic_folder(
                spark, f"{self.path}/{utc_now().date()}/{batch_name}"
            ) as staging_dir:
                messages_df.write.save(staging_dir, self.format)

    def _load(self, spark: SparkSession, paths: list[str]) -> DataFrame:
        return spark.read.load(
            paths, self.format, TOPIC_SCHEMA, recursiveFileLookup=True, **self.options
        )


@dataclass(frozen=True)
class KafkaTopic:
    """A topic accessed through Spark's Kafka connector, which must be on the classpath.

    The connector provides at-least-once delivery. ``message_id`` and ``slot`` are sent as record headers so that
    consumers can deduplicate messages written by retried tasks.

    Attributes:
        options: Connector options, such as ``kafka.bootstrap.servers`` and credentials.
    """

    name: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    exactly_once: ClassVar[bool] = False

    @property
    def read_options(self) -> dict[str, str]:
        return {
            "startingOffsets": "earliest",
            **self.options,
            "subscribe": self.name,
            "includeHeaders": "true",
        }

    @property
    def write_options(self) -> dict[str, str]:
        return {**self.options, "topic": self.name}

    def read(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.read.format("kafka").options(**self.read_options).load()
        )

    def read_since(self, spark: SparkSession, start_date: date) -> DataFrame:
        start_ms = int(datetime.combine(start_date, time.min, UTC).timestamp() * 1000)
        options = {
            **self.options,
            "startingTimestamp": str(start_ms),
            "startingOffsetsByTimestampStrategy": "latest",
        }
        return KafkaTopic(self.name, options).read(spark)

    def read_stream(self, spark: SparkSession) -> DataFrame:
        return from_kafka_records(
            spark.readStream.format("kafka").options(**self.read_options).load()
        )

    def create(self, spark: SparkSession) -> None:
        """No-op: Kafka topics are provisioned by the cluster administrator."""

    def publish(self, messages_df: DataFrame, flow: str, batch_id: BatchId) -> None:
        to_kafka_records(messages_df).write.format("kafka").options(
            **self.write_options
        ).save()


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. Without an ID header, the ID is derived from the partition and offset."""

    def get_header(name: str) -> Column:
        return F.expr(
            f"string(get(filter(headers, header -> header.key = '{name}'), 0).value)"
        )

    fallback_id = F.shiftleft(F.col("partition").cast("long"), _OFFSET_BITS) + F.col(
        "offset"
    )
    return records_df.select(
        F.coalesce(get_header("message_id").try_cast("long"), fallback_id).alias(
            "message_id"
        ),
        F.col("key").cast("string").alias("message_key"),
        F.col("value").cast("string").alias("payload"),
        to_timestamp_ntz("timestamp").alias("received_at"),
        get_header("slot").try_cast("int").alias("slot"),
    )


def to_kafka_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages to records for the Kafka connector."""
    headers = [
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in ("message_id", "slot")
        if name in messages_df.columns
    ]
    return messages_df.select(
        F.col("payload").alias("value"), F.array(*headers).alias("headers")
    )
