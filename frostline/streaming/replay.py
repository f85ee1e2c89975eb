"""Replay stored tables through a streaming job to rebuild its results or test it on captured traffic."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from frostline.functions.times import (
    EPOCH,
    timestamp_ntz_literal,
    seconds_between,
    utc_now,
)
from frostline.operators.unions import union_all
from frostline.session import get_micro_batch_bytes, run_concurrently
from frostline.sources.formats import INCOMING_FORMATS, PUBLISHED_FORMATS
from frostline.sources.storage import SharedPath, create_scratch_dir
from frostline.sources.tables import SCHEMAS, Tables
from frostline.sources.topics import FolderTopic
from frostline.streaming.deployment import Deployment
from frostline.streaming.flows import Job

_MIN_FILE_BYTES = 1 << 20


class StreamReplay:
    """Exposes tables as streaming sources, with outputs and checkpoints in a new scratch directory.

    Micro-batches are sized to the cluster. Tables are streamed in place if the job is not order-sensitive or they
    fit in one micro-batch. Otherwise they are copied once into slices, range-partitioned by ``received_at``, and
    delivered one at a time to the running job, which is restarted for the last slice. No rows are added or modified.
    """

    def __init__(
        self,
        tables: Tables,
        names: Sequence[str] = (),
        *,
        in_order: bool = True,
        min_slices: int = 1,
    ):
        spark = tables.spark
        self._tables, self._names = tables, names
        self._folder = create_scratch_dir(spark, "replay")

        batch_bytes = get_micro_batch_bytes(spark)
        self._bytes = {
            name: SharedPath(spark, tables.path(name)).size() for name in names
        }
        self._slices = max(
            min_slices,
            math.ceil(sum(self._bytes.values()) / batch_bytes) if in_order else 1,
        )
        if self._slices > 1:
            self._inputs = {
                name: FolderTopic(f"{self._folder}/topics/{name}") for name in names
            }
            bucketizer = self._slicer()
            run_concurrently(spark, lambda name: self._cut(name, bucketizer), names)
        else:
            options = {} if in_order else {"maxBytesPerTrigger": str(batch_bytes)}
            self._inputs = {
                name: FolderTopic(tables.path(name), options=options) for name in names
            }

        self.deployment = self._deploy()

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream, using the table's schema."""
        return self._inputs[name].read_stream(self._tables.spark, SCHEMAS[name])

    def feed(self, job: Job) -> None:
        """Replay all input through a job and flush its buffered rows."""
        self._deliver_all(job)
        job.catch_up(final=True)

    def feed_live(self, job: Job) -> None:
        """Replay without signaling end of input. A clock running from the last arrival time releases buffered rows."""
        self._deliver_all(job)
        job.catch_up()
        arrivals_df = union_all(
            self._tables.read(name).select("received_at") for name in self._names
        )
        clock_offset = utc_now() - (
            arrivals_df.agg(F.max("received_at")).first()[0] or EPOCH
        )
        job.run_until(
            lambda: not job.held_back(), clock=lambda: utc_now() - clock_offset
        )

    def run(self, job: Job) -> DataFrame:
        """Replay all input through a job and return its result."""
        self.feed(job)
        return job.result()

    def _deploy(self) -> Deployment:
        topics = {
            name: topic
            for name, topic in self._inputs.items()
            if name in INCOMING_FORMATS
        }
        topics |= {
            name: FolderTopic(f"{self._folder}/topics/{name}")
            for name in PUBLISHED_FORMATS
        }
        return Deployment(
            self._tables,
            topics,
            f"{self._folder}/checkpoints",
            f"{self._folder}/results",
        )

    def _with_second(self, name: str) -> DataFrame:
        return self._tables.read(name).withColumn(
            "second", seconds_between(timestamp_ntz_literal(EPOCH), "received_at")
        )

    def _slicer(self) -> Bucketizer:
        """Build a bucketizer that splits arrival times across all tables into slices of roughly equal row count."""
        arrivals_df = union_all(
            self._with_second(name).select("second") for name in self._names
        )
        quantiles = [
            slice_index / self._slices for slice_index in range(1, self._slices)
        ]
        boundaries = arrivals_df.agg(F.percentile_approx("second", quantiles)).first()[
            0
        ] or [0]
        return Bucketizer(
            splits=[-math.inf, *sorted(set(boundaries)), math.inf],
            inputCol="second",
            outputCol="slice",
        )

    def _cut(self, name: str, bucketizer: Bucketizer) -> None:
        """Write a table partitioned by slice, with up to one file per core so each micro-batch uses the whole cluster."""
        spark = self._tables.spark
        files_per_slice = min(
            spark.sparkContext.defaultParallelism,
            1 + self._bytes[name] // (self._slices * _MIN_FILE_BYTES),
        )
        (
            bucketizer.transform(self._with_second(name))
            .withColumn("slice", F.col("slice").cast("int"))
            .withColumn(
                "file",
                F.col("slice") * files_per_slice
                + F.pmod(F.hash(F.monotonically_increasing_id()), files_per_slice),
            )
            .repartitionById(self._slices * files_per_slice, "file")
            .drop("second", "file")
            .write.parquet(f"{self._folder}/slices/{name}", partitionBy="slice")
        )
        self._inputs[name].create(spark)

    def _deliver_all(self, job: Job) -> None:
        """Process all but the last slice in a single job run, then deliver the last slice for the next run."""
        *earlier_slices, last_slice = range(self._slices)
        if earlier_slices:
            with job.started(processingTime="0 seconds") as queries:
                for slice_index in earlier_slices:
                    self._deliver(slice_index)
                    for query in queries:
                        query.processAllAvailable()
        self._deliver(last_slice)

    def _deliver(self, slice_index: int) -> None:
        for name, topic in self._inputs.items():
            staged_path = SharedPath(
                self._tables.spark, f"{self._folder}/slices/{name}/slice={slice_index}"
            )
            if staged_path.exists():
                staged_path.rename_to(
                    SharedPath(self._tables.spark, f"{topic.path}/slice-{slice_index}")
                )
