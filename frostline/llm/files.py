"""Task-side file I/O through Arrow file systems, for formats that Spark has no writer for."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from frostline.sources.storage import SharedPath


def create_output_folder(spark: SparkSession, folder: str) -> str:
    """Create an output folder, which must not already exist, and return its fully qualified URI for use in tasks."""
    path = SharedPath(spark, folder)
    if path.exists():
        raise FileExistsError(folder)
    path.make_folder()
    return path.address()


def open_file(address: str) -> pa.NativeFile:
    """Open a file for random-access reads."""
    filesystem, path = _resolve_filesystem(address)
    return filesystem.open_input_file(path)


@contextmanager
def new_file(address: str) -> Iterator[pa.NativeFile]:
    """Write to a hidden temporary file and rename it on success, so failed or retried tasks leave no partial output."""
    filesystem, path = _resolve_filesystem(address)
    temp_path = posixpath.join(posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}")
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def _resolve_filesystem(address: str) -> tuple[fs.FileSystem, str]:
    # Hadoop URIs are not percent-encoded and use the s3a scheme for S3, so normalize them for Arrow.
    return fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", re.sub("^/", "file:/", address)), safe="/:@")
    )
