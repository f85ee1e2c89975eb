"""Flows (streaming query definitions) and jobs (groups of flows that run as a unit)."""

from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from threading import Event

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from frostline.functions.times import utc_now
from frostline.sources.storage import scratch_scope
from frostline.sources.store import Draft, KeyedTable, VersionedStore
from frostline.sources.topics import BatchId

# Returns the current time on the clock used to set each message's ``received_at``.
Clock = Callable[[], datetime]

_POLL_SECONDS = 0.05


@dataclass(frozen=True)
class Flow:
    """A named stream with its sink.

    Attributes:
        finish: Flushes buffered rows at the end of the input.
        keep_time: Runs alongside a live query until it terminates, releasing buffered rows as the clock advances.
        held_back: Returns the number of buffered rows.
    """

    name: str
    writer: DataStreamWriter
    finish: Callable[[], None] = lambda: None
    keep_time: Callable[[StreamingQuery, Clock], None] = lambda query, clock: None
    held_back: Callable[[], int] = lambda: 0


@dataclass(frozen=True)
class Job:
    """A group of flows that start, fail and stop together. Each resumes from its own directory under ``checkpoints``.

    Attributes:
        result: Reads the output the job has written so far.
    """

    checkpoints: str
    flows: Sequence[Flow]
    result: Callable[[], DataFrame]

    def run(
        self,
        trigger_interval: str = "0 seconds",
        stop_event: Event | None = None,
        clock: Clock = utc_now,
    ) -> None:
        """Run all flows live until one fails or ``stop_event`` is set."""
        self.run_until((stop_event or Event()).is_set, trigger_interval, clock)

    def run_until(
        self,
        is_done: Callable[[], bool],
        trigger_interval: str = "0 seconds",
        clock: Clock = utc_now,
    ) -> None:
        """Run all flows live until ``is_done`` returns true. Watermarks of idle topics advance with ``clock``."""
        with ThreadPoolExecutor(len(self.flows)) as pool, self.started(
            processingTime=trigger_interval
        ) as queries:
            timers = [
                pool.submit(flow.keep_time, query, clock)
                for flow, query in zip(self.flows, queries)
            ]
            await_all(
                queries,
                lambda: is_done()
                or any(timer.done() and timer.exception() for timer in timers),
            )
        for timer in timers:
            timer.result()

    def catch_up(self, final: bool = False) -> None:
        """Process all available data and stop. With ``final``, treat the input as complete and flush buffered rows."""
        with self.started(availableNow=True) as queries:
            await_all(queries)
        if final:
            for flow in self.flows:
                flow.finish()

    def held_back(self) -> int:
        """Return the number of rows that have been read but are still buffered."""
        return sum(flow.held_back() for flow in self.flows)

    @contextmanager
    def started(self, **trigger_options: str | bool) -> Iterator[list[StreamingQuery]]:
        """Start all flows, yield their queries, and stop them on exit."""
        with ExitStack() as stack:
            queries = []
            for flow in self.flows:
                writer = flow.writer.option(
                    "checkpointLocation", f"{self.checkpoints}/{flow.name}"
                )
                queries.append(writer.trigger(**trigger_options).start())
                stack.callback(queries[-1].stop)
            yield queries


def await_all(
    queries: Sequence[StreamingQuery], is_done: Callable[[], bool] = lambda: False
) -> None:
    """Block until all queries terminate or ``is_done`` returns true, raising as soon as any query fails.

    Avoids ``awaitAnyTermination``, which would also react to unrelated queries in the same session.
    """
    while queries and not is_done():
        queries = [
            query for query in queries if not query.awaitTermination(_POLL_SECONDS)
        ]


def create_table_flow(
    name: str, stream_df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> Flow:
    """Create a flow that appends a stream to a Parquet table with exactly-once semantics."""
    return Flow(
        name,
        stream_df.writeStream.format("parquet")
        .option("path", path)
        .partitionBy(*partition_by),
    )


def create_batch_flow(
    name: str,
    stream_df: DataFrame,
    handler: Callable[[DataFrame, BatchId], None],
    mode: str = "append",
) -> Flow:
    """Create a flow that calls ``handler`` on each micro-batch. A restart may replay the last one with the same ID."""

    def process_batch(batch: DataFrame, batch_number: int) -> None:
        handler(
            batch,
            BatchId(
                batch.sparkSession.sparkContext.getLocalProperty(
                    "sql.streaming.queryId"
                ),
                batch_number,
            ),
        )

    return Flow(
        name, stream_df.writeStream.outputMode(mode).foreachBatch(process_batch)
    )


def create_store_flow(
    name: str,
    stream_df: DataFrame,
    store: VersionedStore,
    step: Callable[[DataFrame, Draft], None],
    mode: str = "append",
) -> Flow:
    """Create a flow that commits each micro-batch as one store version, skipping replays of committed batches."""
    return create_batch_flow(name, stream_df, partial(commit_batch, store, step), mode)


def commit_batch(
    store: VersionedStore,
    step: Callable[[DataFrame, Draft], None],
    batch: DataFrame,
    batch_id: BatchId,
) -> None:
    """Run ``step`` on a micro-batch to write the next store version, unless the batch is already committed."""
    last_committed_id = BatchId(*store.notes().get("batch_id", (batch_id.stream, -1)))
    if (
        batch_id.stream != last_committed_id.stream
        or batch_id.number - last_committed_id.number not in (0, 1)
    ):
        raise RuntimeError(
            f"{store.path} does not match the checkpoint of its flow; were they separated?"
        )
    if batch_id == last_committed_id:
        # Spark only commits aggregation state if the batch is evaluated, so force it with a no-op write.
        batch.write.format("noop").mode("append").save()
        return
    with scratch_scope(), store.commit() as draft:
        draft.notes["batch_id"] = batch_id
        step(batch, draft)


def get_output_batch_id(draft: Draft) -> BatchId:
    """Return the batch ID for publishing the output of a store version written by ``create_store_flow``."""
    return BatchId(*draft.notes["batch_id"])._replace(number=draft.version)


def create_upsert_flow(
    name: str, aggregates_df: DataFrame, store: VersionedStore, table: KeyedTable
) -> Flow:
    """Create a flow that upserts the updated rows of a streaming aggregation into a stored table."""
    return create_store_flow(
        name,
        aggregates_df,
        store,
        lambda updates_df, draft: draft.upsert(table, updates_df),
        mode="update",
    )
