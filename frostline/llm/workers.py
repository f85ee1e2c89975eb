"""Helpers for processing Arrow batches with bounded memory and reusing expensive state in Python workers."""

import math
from collections.abc import Callable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# Text processing uses many times the input size in memory, so Spark's batches are split into slices of a few MB.
SLICE_BYTES = 2 << 20

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


class WorkerSingleton:
    """An object, such as a tokenizer and its cache, that is built once per Python worker and reused across tasks.

    ``build`` is broadcast with its closure, so it must only capture fixed-size data such as a vocabulary or model.
    """

    def __init__(self, spark: SparkSession, build: Callable[[], Any]):
        self._slot = spark.sparkContext.broadcast({"build": cloudpickle.dumps(build)})

    def get(self) -> Any:
        state = self._slot.value
        if "built" not in state:
            state["built"] = cloudpickle.loads(state["build"])()
        return state["built"]


def slice_batch(
    batch: pa.Array | pa.RecordBatch,
) -> Iterator[pa.Array | pa.RecordBatch]:
    """Split a batch on row boundaries into slices of about ``SLICE_BYTES``."""
    rows_per_slice = max(1, math.ceil(len(batch) * SLICE_BYTES / max(batch.nbytes, 1)))
    return (
        batch.slice(start, rows_per_slice)
        for start in range(0, len(batch), rows_per_slice)
    )


def build_arrow_udf(
    spark: SparkSession,
    build: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that calls ``build`` once per worker and applies the returned function to column slices.

    Each batch is held both off-heap in the JVM and in the Python worker, so the session's batch size is limited to
    a few slices unless it is already configured.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, 4 * SLICE_BYTES)
    worker_fn = WorkerSingleton(spark, build)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(worker_fn.get(), slice_batch(batch))

    # Mark the UDF nondeterministic so Catalyst does not copy it into a filter on its result and evaluate it twice.
    return F.arrow_udf(apply, return_type).asNondeterministic()


def offsets_and_bytes(values: pa.Array) -> tuple[np.ndarray, pa.Buffer]:
    """Return the zero-based offsets, including the end offset, and the data buffer of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return offsets - offsets[0], data[offsets[0] : offsets[-1]]
