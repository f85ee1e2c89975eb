"""Validate messages against their schema and quarantine the invalid ones."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.sources.codec import expand_fields, parse_payloads
from frostline.sources.formats import MessageFormat
from frostline.sources.storage import SharedPath


def with_rejection_reason(
    messages: DataFrame, message_format: MessageFormat
) -> DataFrame:
    """Apply ``parse_payloads`` and add a rejection ``reason`` to invalid messages.

    The reason is ``empty``, ``malformed`` (not a JSON object) or ``mistyped``. Missing fields, unknown fields and
    invalid timestamps do not cause a rejection.
    """
    parse_failure_reason = F.when(
        F.col("payload").cast("string").rlike(r"[^ \t\r\n]"), "malformed"
    ).otherwise("empty")
    reason = F.when(F.isnull("fields"), parse_failure_reason).when(
        F.isnotnull("texts"), "mistyped"
    )
    return parse_payloads(messages, message_format).withColumn("reason", reason)


def validate_messages(messages: DataFrame, message_format: MessageFormat) -> DataFrame:
    """Decode messages, setting ``reason`` and retaining the raw ``payload`` only for invalid ones."""
    rejected_payload = F.when(F.isnotnull("reason"), F.col("payload").cast("string"))
    return expand_fields(
        with_rejection_reason(messages, message_format), message_format
    ).withColumn("payload", rejected_payload)


@dataclass(frozen=True)
class Quarantine:
    """A Parquet store of validation results, partitioned as ``topic=<topic>/verdict=good`` or ``.../verdict=bad``.

    A single write produces both partitions, so each message is parsed once and lands in exactly one of them.
    """

    spark: SparkSession
    folder: str

    def write(self, topic: str, validated_messages: DataFrame) -> None:
        """Append one topic's ``validate_messages`` output, skipping messages written by earlier runs."""
        path = f"{self.folder}/topic={topic}"
        if SharedPath(self.spark, path).exists():
            validated_messages = validated_messages.join(
                self.spark.read.schema("message_id BIGINT").parquet(path),
                "message_id",
                "anti",
            )
        verdict = F.when(F.isnull("reason"), "good").otherwise("bad")
        validated_messages.withColumn("verdict", verdict).write.parquet(
            path, mode="append", partitionBy="verdict"
        )

    def bad_messages(self) -> DataFrame:
        """Read the quarantine table: the invalid messages from all topics."""
        schema = "message_id BIGINT, reason STRING, payload STRING, topic STRING, verdict STRING"
        invalid_messages = (
            self.spark.read.schema(schema).parquet(self.folder).where("verdict = 'bad'")
        )
        return invalid_messages.select("topic", "message_id", "reason", "payload")

    def good_messages(self, topic: str) -> DataFrame:
        """Read a topic's valid, decoded messages. The topic must have at least one stored message."""
        validated_messages = self.spark.read.parquet(f"{self.folder}/topic={topic}")
        return validated_messages.where("verdict = 'good'").drop(
            "verdict", "reason", "payload"
        )
