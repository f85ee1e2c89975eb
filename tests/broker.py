"""A fake message broker backed by folder topics, and helpers for running streaming jobs in tests."""

import json
import time
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import count
from pathlib import Path
from threading import Event

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from frostline.functions.times import timestamp_ntz_literal, utc_now
from frostline.sources.formats import INCOMING_FORMATS, PUBLISHED_FORMATS
from frostline.sources.topics import BatchId, FolderTopic
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Clock, Job
from tests.support import START_TIME, make_arrow_table, timestamp_at


@dataclass(frozen=True)
class AppendOnlyTopic(FolderTopic):
    """A fake Kafka topic with non-idempotent writes. Each exception in ``faults`` is raised once, after a write."""

    faults: list[Exception] = field(default_factory=list)
    exactly_once = False

    def publish(self, messages: DataFrame, flow: str, batch_id: BatchId) -> None:
        timestamped_df = messages.withColumn(
            "received_at", timestamp_ntz_literal(utc_now())
        )
        super().publish(timestamped_df, f"{flow}-{time.time_ns()}", batch_id)
        if self.faults:
            raise self.faults.pop()


class FakeBroker:
    """Writes test messages to the folder topics of a deployment.

    Times are in seconds since ``START_TIME``. Event time defaults to arrival time unless ``sent`` is given.
    """

    def __init__(self, spark: SparkSession, tables: str, folder: Path):
        self.folder = folder
        self.configuration = folder / "frostline.toml"
        lines = [
            f'tables = "{tables}"',
            *(f'{name} = "{folder / name}"' for name in ("checkpoints", "results")),
        ]
        lines += [
            f'topics.{name}.folder = "{folder / name}"'
            for name in (*INCOMING_FORMATS, *PUBLISHED_FORMATS)
        ]
        self.configuration.write_text("\n".join(lines))
        self.deployment = Deployment.from_toml(spark, self.configuration.read_text())
        self._ids = count(1)
        for name in INCOMING_FORMATS:
            (folder / name).mkdir()

    def now(self) -> float:
        return (utc_now() - START_TIME).total_seconds()

    def reading(
        self,
        arrival_time: float,
        vehicle_id: str,
        temperature: float = 5,
        sent: float | None = None,
    ) -> None:
        self._send(
            "sensor_messages",
            arrival_time,
            sent,
            {"vehicle_id": vehicle_id, "temperature": temperature},
        )

    def order(
        self, arrival_time: float, quantity: int, sent: float | None = None
    ) -> None:
        self._send(
            "order_messages",
            arrival_time,
            sent,
            {"hospital_id": 1, "vaccine_id": 1, "quantity": quantity},
        )

    def delivery(
        self, arrival_time: float, quantity: int, sent: float | None = None
    ) -> None:
        self._send(
            "factory_messages",
            arrival_time,
            sent,
            {"vaccine_id_1": 1, "quantity_id_1": quantity},
        )

    def raw(self, topic: str, arrival_time: float, payload: str) -> None:
        message_id = next(self._ids)
        row = {
            "message_id": message_id,
            "payload": payload,
            "received_at": timestamp_at(arrival_time),
        }
        staging_path = self.folder / topic / "_arriving"
        pq.write_table(make_arrow_table(topic, [row]), staging_path)
        staging_path.rename(staging_path.with_name(f"{message_id}.parquet"))

    def configured(self, *lines: str) -> Deployment:
        """Return a deployment with ``lines`` appended to the base TOML configuration."""
        return Deployment.from_toml(
            self.deployment.spark, "\n".join([self.configuration.read_text(), *lines])
        )

    def lose_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between writing and committing a batch."""
        for commits_dir in (self.folder / "checkpoints").glob("*/*/commits"):
            last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def _send(
        self, topic: str, arrival_time: float, sent: float | None, fields: Mapping
    ) -> None:
        event_time = timestamp_at(arrival_time if sent is None else sent).isoformat(
            INCOMING_FORMATS[topic].time_separator
        )
        self.raw(topic, arrival_time, json.dumps({**fields, "timestamp": event_time}))


def run_until_caught_up(
    build_job: Callable[[Deployment], Job], deployment: Deployment, final: bool = False
) -> DataFrame:
    """Build a new job to simulate a restart, process all available messages and return its result."""
    job = build_job(deployment)
    job.catch_up(final)
    return job.result()


@contextmanager
def running(
    job: Job, clock: Clock = utc_now
) -> Iterator[Callable[[Callable[[], object]], None]]:
    """Run a job in a background thread.

    Yields a function that polls until a condition holds, and fails on timeout or if the job exits first.
    """
    stop_event = Event()

    def wait_until(condition: Callable[[], object]) -> None:
        deadline = time.monotonic() + 120
        while not condition():
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.2)

    with ThreadPoolExecutor() as pool:
        future = pool.submit(job.run, "100 milliseconds", stop_event, clock)
        try:
            yield wait_until
        finally:
            stop_event.set()
            future.result()
