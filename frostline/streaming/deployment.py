"""Source and sink configuration for the streaming jobs, defined in code or in a TOML file."""

import os
import re
import tomllib
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from frostline.functions.limits import COLD_CHAIN, Limits
from frostline.functions.times import format_interval
from frostline.models.rollout import LOADERS, Release, Rollout, Stage
from frostline.models.weights import read_weights
from frostline.sources.codec import decode_json, encode_json
from frostline.sources.formats import INCOMING_FORMATS, PUBLISHED_FORMATS
from frostline.sources.storage import SharedPath
from frostline.sources.store import VersionedStore
from frostline.sources.tables import Tables
from frostline.sources.topics import (
    MESSAGE_ID_COLUMNS,
    BatchId,
    FolderTopic,
    KafkaTopic,
    Topic,
)
from frostline.streaming.flows import Flow, Job, create_batch_flow
from frostline.streaming.ordered import WaitPolicy

_FORMATS = {**INCOMING_FORMATS, **PUBLISHED_FORMATS}


@dataclass(frozen=True)
class IntakeFilters:
    """Flags for which messages ``screened_intake`` filters out upstream of the core jobs."""

    bad_messages: bool = True
    resends: bool = True


@dataclass(frozen=True)
class Deployment:
    """Sources, sinks and storage paths for the streaming jobs. Each job accesses only the ones it needs.

    Attributes:
        tables: Routes, model weights and archives.
        topics: Topics and their connection options, keyed as in ``INCOMING_FORMATS`` and ``PUBLISHED_FORMATS``.
        checkpoints: Root directory for Spark's streaming checkpoints.
        results: Root directory for job state and result tables. Must stay in sync with the checkpoints.
        patience: How long order-sensitive flows wait for late data.
        limits: Cold-chain thresholds used to flag readings.
        models: Releases for each model with its own path. Other models are loaded from ``tables``.
        screens: The filters that ``screened_intake`` applies.
    """

    tables: Tables
    topics: Mapping[str, Topic]
    checkpoints: str
    results: str
    patience: WaitPolicy = WaitPolicy()
    limits: Limits = COLD_CHAIN
    models: Mapping[str, Sequence[Release]] = field(default_factory=dict)
    screens: IntakeFilters = IntakeFilters()

    @classmethod
    def from_toml(cls, spark: SparkSession, text: str) -> "Deployment":
        """Parse a TOML config (see the README). ``${NAME}`` in a Kafka option expands to an environment variable."""
        config = tomllib.loads(text)
        kafka_options = {
            name: _expand_env_vars(str(value))
            for name, value in config.get("kafka", {}).items()
        }
        if unknown := config["topics"].keys() - _FORMATS.keys():
            raise ValueError(
                f"unknown topics {sorted(unknown)}; the topics are {sorted(_FORMATS)}"
            )
        if unknown := config.get("models", {}).keys() - LOADERS.keys():
            raise ValueError(
                f"unknown models {sorted(unknown)}; the models are {sorted(LOADERS)}"
            )
        return cls(
            Tables(spark, config["tables"]),
            {
                name: _create_topic(entry, kafka_options)
                for name, entry in config["topics"].items()
            },
            config["checkpoints"],
            config["results"],
            WaitPolicy(
                **{
                    name: timedelta(seconds=value)
                    for name, value in config.get("patience", {}).items()
                }
            ),
            Limits(**config.get("limits", {})),
            {
                name: _parse_releases(entry)
                for name, entry in config.get("models", {}).items()
            },
            IntakeFilters(**config.get("screens", {})),
        )

    @property
    def spark(self) -> SparkSession:
        return self.tables.spark

    def stream(self, topic: str, *fields: str) -> DataFrame:
        """Stream a topic as typed columns, optionally limited to ``fields``. Redeliveries are deduplicated."""
        messages_df = self.topics[topic].read_stream(self.spark)
        if self._may_repeat(topic):
            # Expire deduplication state by processing time. An arrival-time watermark could treat a backlog as late.
            messages_df = (
                messages_df.withColumn("read_at", F.current_timestamp())
                .withWatermark("read_at", format_interval(self.patience.redelivery))
                .dropDuplicatesWithinWatermark(MESSAGE_ID_COLUMNS)
                .drop("read_at")
            )
        return decode_json(messages_df, _FORMATS[topic].only(*fields))

    def messages(self, topic: str, since: date | None = None) -> DataFrame:
        """Batch-read raw messages, optionally from publish date ``since`` onward. Redeliveries are deduplicated."""
        source = self.topics[topic]
        messages_df = (
            source.read_since(self.spark, since) if since else source.read(self.spark)
        )
        return (
            messages_df.dropDuplicates(MESSAGE_ID_COLUMNS)
            if self._may_repeat(topic)
            else messages_df
        )

    def read(
        self,
        topic: str,
        since: date | None = None,
        only: Sequence[str] = (),
        **extra_fields: str,
    ) -> DataFrame:
        """Decode a published topic's ``messages`` into typed columns, optionally limited to the fields in ``only``."""
        message_format = PUBLISHED_FORMATS[topic].published_with(**extra_fields)
        return decode_json(self.messages(topic, since), message_format.only(*only))

    def publisher(
        self, topic: str, flow_name: str, **extra_fields: str
    ) -> Callable[[DataFrame, BatchId], None]:
        """Return a function that appends a flow's micro-batches to a topic as JSON.

        For topics without idempotent batch writes, a marker file per batch is written to the results directory.
        Duplicates can then only come from a crash during the write itself or from a task retry.
        """
        sink = self.topics[topic]
        message_format = PUBLISHED_FORMATS[topic].published_with(**extra_fields)
        sink.create(self.spark)

        def publish(rows: DataFrame, batch_id: BatchId) -> None:
            sink.publish(encode_json(rows, message_format), flow_name, batch_id)

        def publish_with_marker(rows: DataFrame, batch_id: BatchId) -> None:
            marker_path = SharedPath(
                self.spark,
                f"{self.results}/receipts/{topic}/{batch_id.name_in(flow_name)}",
            )
            if not marker_path.exists():
                publish(rows, batch_id)
                marker_path.write_text("")

        return publish if sink.exactly_once else publish_with_marker

    def publishing(self, topic: str, rows: DataFrame, **extra_fields: str) -> Flow:
        """Create a flow that appends a stream to a topic as JSON. The flow is named after the topic."""
        columns = [
            "message_id",
            *PUBLISHED_FORMATS[topic].columns.values(),
            *extra_fields,
        ]
        return create_batch_flow(
            topic, rows.select(*columns), self.publisher(topic, topic, **extra_fields)
        )

    def rollout(self, model_name: str) -> Rollout:
        """Load every version of a scoring model from its configured location."""
        if model_name not in self.models:
            return Rollout(
                [
                    Stage(
                        Release.since,
                        None,
                        LOADERS[model_name](self.tables.model_weights()),
                    )
                ]
            )
        stages = []
        for release in sorted(
            self.models[model_name], key=lambda release: release.since
        ):
            weights_df = read_weights(self.spark, release.path)
            if (
                not weights_df.isEmpty()
                and weights_df.where(F.col("model_name") == model_name).isEmpty()
            ):
                raise ValueError(f"{release.path} holds other models than {model_name}")
            stages.append(
                Stage(release.since, release.version, LOADERS[model_name](weights_df))
            )
        return Rollout(stages)

    def store(self, name: str) -> VersionedStore:
        """Return the named store under the results directory."""
        return VersionedStore(self.spark, f"{self.results}/{name}")

    def job(
        self, name: str, flows: Sequence[Flow], read_result: Callable[[], DataFrame]
    ) -> Job:
        """Create a job with its own checkpoint subdirectory."""
        return Job(f"{self.checkpoints}/{name}", flows, read_result)

    def _may_repeat(self, topic: str) -> bool:
        return topic in PUBLISHED_FORMATS and not self.topics[topic].exactly_once


def _parse_releases(entry: str | Sequence[Mapping[str, Any]]) -> list[Release]:
    return (
        [Release(entry)]
        if isinstance(entry, str)
        else [Release(**release) for release in entry]
    )


def _create_topic(entry: Mapping[str, Any], kafka_options: Mapping[str, str]) -> Topic:
    options = {
        name: _expand_env_vars(str(value))
        for name, value in entry.get("options", {}).items()
    }
    if "kafka" in entry:
        return KafkaTopic(entry["kafka"], {**kafka_options, **options})
    return FolderTopic(entry["folder"], entry.get("format", "parquet"), options)


def _expand_env_vars(text: str) -> str:
    return re.sub(r"\$\{(\w+)\}", lambda match: os.environ[match[1]], text)
