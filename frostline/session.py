"""Spark session helpers and the settings that Frostline reads from the Spark configuration."""

from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from dataclasses import dataclass

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """A positive integer setting that can be overridden in the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.key, str(self.default)))
        if value <= 0:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Skew threshold: the history of a key with more rows than this is split across multiple tasks.
HOT_KEY_ROWS = Setting("spark.frostline.hotKeyRows", 1_000_000)

# On-disk bytes per core that one micro-batch reads when tables are replayed as streams.
REPLAY_BYTES_PER_CORE = Setting("spark.frostline.replayBytesPerCore", 64 << 20)

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # Optimize skewed joins even if the downstream aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column costs more than planning a micro-batch.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "frostline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. The library also works with any other session."""
    return (
        SparkSession.builder.appName(name)
        .config(map={**SESSION_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )


def create_aggregate_pushdown_session(spark: SparkSession) -> SparkSession:
    """Clone a session with aggregate pushdown enabled, so counts come from Parquet footers instead of a row scan."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    # Only the V2 Parquet source supports aggregate pushdown, and neither setting is available as a reader option.
    session.conf.set("spark.sql.sources.useV1SourceList", "")
    session.conf.set("spark.sql.parquet.aggregatePushdown", "true")
    return session


def get_micro_batch_bytes(spark: SparkSession) -> int:
    """Return the number of bytes to read from a stored table per micro-batch on this cluster."""
    return REPLAY_BYTES_PER_CORE.of(spark) * spark.sparkContext.defaultParallelism


def run_concurrently[T, R](
    spark: SparkSession, action: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Run a few independent Spark actions concurrently to improve cluster utilization."""
    items = list(items)
    with ThreadPoolExecutor(max_workers=max(len(items), 1)) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]
