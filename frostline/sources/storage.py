"""Storage utilities for any file system that Spark is configured to use."""

import posixpath
import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import ExitStack, closing, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

_SCRATCH_SCOPE: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


class SharedPath:
    """A file or directory accessed through the same Hadoop FileSystem API that Spark's readers and writers use."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def address(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def size(self) -> int:
        """Return the total size in bytes of all files at or below the path."""
        return self._files.getContentSummary(self._path).getLength()

    def last_match(self) -> str | None:
        """Treat the path as a glob pattern and return the lexicographically last matching name, if any."""
        matches = self._files.globStatus(self._path)
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def all_matches(self) -> list[str]:
        """Treat the path as a glob pattern and return all matching names."""
        return [
            match.getPath().getName()
            for match in self._files.globStatus(self._path) or []
        ]

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def make_temporary_folder(self) -> Callable[[], None]:
        """Create a new directory that is deleted on application exit, and return a callback to delete it earlier."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._files.deleteOnExit(self._path)

        def cleanup() -> None:
            self._files.delete(self._path, True)
            self._files.cancelDeleteOnExit(self._path)

        return cleanup

    def rename_to(self, target: "SharedPath") -> None:
        """Rename the path to ``target``, which must not already exist."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, text: str) -> None:
        """Write text to a new file, failing if it already exists."""
        with closing(self._files.create(self._path, False)) as stream:
            stream.write(text.encode())


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty directory shared by all executors, deleted when the application or ``scratch_scope`` exits."""
    path = f"{_get_shared_root(spark)}/frostline-{purpose}-{uuid.uuid4().hex}"
    cleanup = SharedPath(spark, path).make_temporary_folder()
    if scope := _SCRATCH_SCOPE.get():
        scope.callback(cleanup)
    return path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete the block's scratch directories on exit so that they do not accumulate in long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_SCRATCH_SCOPE.reset, _SCRATCH_SCOPE.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so it is computed once and survives executor loss."""
    path = f"{create_scratch_dir(rows.sparkSession, 'table')}/rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def atomic_folder(spark: SparkSession, path: str) -> Iterator[str]:
    """Yield a hidden staging directory and rename it to ``path`` if the block succeeds.

    Readers see all of its files or none. Spark ignores names that start with an underscore, so files left by
    a failed attempt are harmless.
    """
    staging_dir = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    yield staging_dir
    SharedPath(spark, staging_dir).rename_to(SharedPath(spark, path))


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="frostline-"))
    return sc.getCheckpointDir()
