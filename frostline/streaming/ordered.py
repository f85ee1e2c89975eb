"""Order-sensitive stream processing.

Spark's keyed state operators send all rows for a key to one task and buffer pending rows in a single state value.
A hot key, such as a national warehouse or a shared vehicle ID, would bottleneck the whole stream. These flows instead
keep their state in store tables and process each micro-batch with the batch operators, which split hot keys.

A row is due once every topic's watermark has passed it. A topic's watermark advances when a later message arrives
or, in a live job, with the wall clock while the topic is idle.
"""

import time
from collections.abc import Callable, Collection, Iterable
from dataclasses import dataclass, replace
from datetime import datetime, timedelta
from functools import partial
from operator import call
from threading import Lock
from typing import Any

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from frostline.functions.times import timestamp_ntz_literal
from frostline.session import run_concurrently
from frostline.sources.storage import cached, scratch_scope
from frostline.sources.store import Draft, VersionedStore, Table
from frostline.sources.topics import BatchId
from frostline.streaming.flows import Clock, Flow, create_batch_flow, commit_batch

# Callback that receives the due rows, the draft version, and the watermark before which no more rows are expected.
OrderedStep = Callable[[DataFrame, Draft, datetime], None]

_TICK_SECONDS = 0.05


@dataclass(frozen=True)
class WaitPolicy:
    """Controls how long rows are buffered to wait for out-of-order data.

    A row that arrives behind the watermark is never dropped; it is processed immediately, out of order.

    Attributes:
        disorder: Maximum out-of-orderness of ``received_at`` within a topic (e.g. across partitions), and the
            maximum delay between a message's ``received_at`` and when it becomes readable.
        max_topic_lag: How far a topic may lag behind the others before they stop waiting for it. Without a limit
            the result is exact.
        redelivery: Deduplication window that the serving tables use for at-least-once topics.
    """

    disorder: timedelta = timedelta(0)
    max_topic_lag: timedelta | None = None
    redelivery: timedelta = timedelta(days=1)

    def complete_before(
        self, topic_watermarks: Collection[datetime], num_topics: int
    ) -> datetime | None:
        """Return the arrival time before which input is complete, given the watermarks of the topics seen so far."""
        bounds = [min(topic_watermarks)] if len(topic_watermarks) == num_topics else []
        if topic_watermarks and self.max_topic_lag is not None:
            bounds.append(max(topic_watermarks) - self.max_topic_lag)
        return max(bounds) - self.disorder if bounds else None


@dataclass
class OrderedStream:
    """Buffers rows and passes them to ``step`` in batches ordered by ``clock``, regardless of delivery order.

    The store metadata tracks each topic's watermark (``complete``), the buffered row count (``waiting``) and the
    minimum buffered timestamp (``earliest``). Wall-clock watermark advances are committed before they release any
    rows, so the step receives the same rows again after a crash.

    Attributes:
        rows: A stream with a ``received_at`` column.
        topic: The column that identifies the source topic in a union of several topics.
        topics: The values of that column, as strings.
        clock: The timestamp column to order by. Rows where it is null are ignored.
        lateness: Allowed delay between a row's ``clock`` value and its ``received_at``.
        end: The final watermark once the input has ended. Defaults to the time of the latest message.
        alarm: Timeout after the latest message at which the step runs once more, even without rows.
    """

    rows: DataFrame
    store: VersionedStore
    step: OrderedStep
    patience: WaitPolicy
    topic: str | None = None
    topics: Collection[str] = ("all",)
    clock: str = "received_at"
    lateness: timedelta = timedelta(0)
    end: datetime | None = None
    alarm: timedelta | None = None

    def __post_init__(self):
        self._waiting = Table("waiting", self.rows.schema.toDDL())
        self._turn = Lock()
        self._wall_clock: Clock | None = None
        self._last_batch_ended: datetime | None = None

    def flow(self, name: str) -> Flow:
        """Create a flow that runs the step and commits its tables atomically with the buffered rows."""
        flow = create_batch_flow(name, self.rows, self._take)
        return replace(
            flow,
            finish=self._finish,
            keep_time=self._keep_time,
            held_back=self._held_back,
        )

    def _take(self, batch_df: DataFrame, batch_id: BatchId) -> None:
        with self._turn:
            self._settle()
            commit_batch(self.store, self._advance, batch_df, batch_id)
            if self._last_batch_ended:
                # Spark polled for this batch after the previous one ended, so topics absent from it were idle then.
                self._pass_time(
                    set(self.topics) - set(self.store.notes()["heard"]),
                    self._last_batch_ended,
                )
            self._last_batch_ended = self._wall_clock and self._wall_clock()

    def _keep_time(self, query: StreamingQuery, wall_clock: Clock) -> None:
        self._wall_clock = wall_clock
        try:
            while query.isActive:
                poll_time = wall_clock()
                # Call twice: the first call may be satisfied by a poll that started before the clock was read.
                query.processAllAvailable()
                query.processAllAvailable()
                with self._turn:
                    if query.isActive:
                        self._pass_time(self.topics, poll_time)
                time.sleep(_TICK_SECONDS)
        finally:
            self._wall_clock = self._last_batch_ended = None

    def _finish(self) -> None:
        self._settle()
        if self.store.notes().get("input") == "open":
            self._resolve({"input": "ending"})

    def _held_back(self) -> int:
        return self.store.notes().get("waiting", 0)

    def _advance(self, batch_df: DataFrame, draft: Draft) -> None:
        metadata = draft.notes
        with cached(batch_df):
            topic_col = F.col(self.topic).cast("string") if self.topic else F.lit("all")
            topic_stats = (
                batch_df.groupBy(topic_col)
                .agg(F.max("received_at"), F.min(self.clock), F.count("*"))
                .collect()
            )
            metadata |= {"input": "open", "heard": [name for name, *_ in topic_stats]}
            for name, max_received_at, min_timestamp, row_count in topic_stats:
                metadata["complete"] = _advance_watermarks(
                    metadata, [name], max_received_at
                )
                metadata["earliest"] = min(
                    filter(
                        None,
                        [
                            metadata.get("earliest"),
                            min_timestamp and str(min_timestamp),
                        ],
                    ),
                    default=None,
                )
                metadata["waiting"] = metadata.get("waiting", 0) + row_count
                if self.alarm:
                    metadata["alarm"] = max(
                        metadata.get("alarm") or "", str(max_received_at + self.alarm)
                    )
            # Put the buffered rows first so the step runs in the store's session and reuses its Python workers.
            self._release(self._waiting_rows().unionByName(batch_df), draft)

    def _pass_time(self, idle_topics: Iterable[str], watermark: datetime) -> None:
        """Advance idle topics to ``watermark``, but only if that makes a buffered row or timeout due."""
        self._settle()
        metadata = self.store.notes()
        updates = {"complete": _advance_watermarks(metadata, idle_topics, watermark)}
        if self._is_due(metadata | updates):
            self._resolve(updates)

    def _resolve(self, updates: dict[str, Any]) -> None:
        with self.store.commit() as draft:
            draft.notes.update(updates)
        self._settle()

    def _settle(self) -> None:
        """Process anything due according to the committed metadata, including work interrupted by a crash."""
        if self._is_due(self.store.notes()):
            with scratch_scope(), self.store.commit() as draft:
                self._release(self._waiting_rows(), draft)

    def _release(self, pending_df: DataFrame, draft: Draft) -> None:
        """Run the step on any rows that are due and buffer the rest."""
        metadata = draft.notes
        if metadata["input"] == "ending":
            self.step(
                pending_df,
                draft,
                self.end or max(_get_watermarks(metadata), default=datetime.min),
            )
            metadata |= {
                "input": "ended",
                "waiting": 0,
                "earliest": None,
                "alarm": None,
            }
            return
        watermark = self._now(metadata)
        buffer_observation = Observation()
        is_due = F.col(self.clock) < timestamp_ntz_literal(watermark)
        metrics = F.count("*").alias("waiting"), F.min(self.clock).cast("string").alias(
            "earliest"
        )
        tasks = [
            partial(
                draft.write,
                self._waiting,
                pending_df.where(~is_due).observe(buffer_observation, *metrics),
            )
        ]
        if self._is_due(metadata):
            tasks.append(partial(self.step, pending_df.where(is_due), draft, watermark))
        run_concurrently(self.store.spark, call, tasks)
        metadata |= {"waiting": 0, "earliest": None} | buffer_observation.get
        if _is_before(metadata.get("alarm"), watermark):
            metadata["alarm"] = None

    def _is_due(self, metadata: dict[str, Any]) -> bool:
        due_times = metadata.get("earliest"), metadata.get("alarm")
        return metadata.get("input") == "ending" or any(
            _is_before(due_time, self._now(metadata)) for due_time in due_times
        )

    def _now(self, metadata: dict[str, Any]) -> datetime:
        arrival_watermark = self.patience.complete_before(
            _get_watermarks(metadata), len(self.topics)
        )
        return arrival_watermark - self.lateness if arrival_watermark else datetime.min

    def _waiting_rows(self) -> DataFrame:
        return self.store.read(
            self._waiting, self.store.version if self._held_back() else 0
        )


def get_step_row_bound(draft: Draft) -> int:
    """Return an upper bound on the number of rows passed to an ``OrderedStep``, without triggering a Spark job."""
    return draft.notes.get("waiting", 0)


def _advance_watermarks(
    metadata: dict[str, Any], topics: Iterable[str], watermark: datetime
) -> dict[str, str]:
    topic_watermarks = metadata.get("complete", {})
    return topic_watermarks | {
        name: max(topic_watermarks.get(name, ""), str(watermark)) for name in topics
    }


def _get_watermarks(metadata: dict[str, Any]) -> list[datetime]:
    return [
        datetime.fromisoformat(timestamp_str)
        for timestamp_str in metadata.get("complete", {}).values()
    ]


def _is_before(timestamp_str: str | None, watermark: datetime) -> bool:
    return (
        timestamp_str is not None and datetime.fromisoformat(timestamp_str) < watermark
    )
