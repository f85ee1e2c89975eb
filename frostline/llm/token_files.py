"""Binary token files for training: concatenated token IDs with Elias-Fano encoded document boundaries.

A dataset is a folder of shards plus a Parquet ``manifest`` with each shard's global token offset. Shard layout:

    token IDs        unsigned little-endian, 2 or 4 bytes each, stored at offset 0 so they can be memory-mapped
    boundaries       Elias-Fano: 0, followed by each document's end offset in tokens
    document IDs     Elias-Fano: each ID as an offset from the first ID
    footer           first document ID, the three section sizes, bytes per token, and the magic bytes ``FLTOKEF1``
"""

import posixpath
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from frostline.llm.elias_fano import EliasFano
from frostline.llm.expressions import sanitize_text
from frostline.llm.files import create_output_folder, new_file, open_file
from frostline.llm.vocabularies import TokenizerFile
from frostline.llm.workers import SLICE_BYTES, WorkerSingleton, slice_batch
from frostline.sources.storage import SharedPath, materialize

MAGIC_BYTES = b"FLTOKEF1"
_FOOTER_FORMAT = "<qQIIB8s"
_FOOTER_BYTES = struct.calcsize(_FOOTER_FORMAT)
_MANIFEST_SCHEMA = "file string, n_docs long, n_tokens long, index_bytes long"


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer: TokenizerFile,
    end_id: int,
    shard_tokens: int = 1 << 28,
) -> None:
    """Tokenize each ``text``, append ``end_id``, and write the documents to a new folder, sorted by ``doc_id``.

    Null or empty text produces only ``end_id``, and long text is never truncated. Null IDs sort first. Rows with
    duplicate IDs are all written, ordered by text hash. Other columns are ignored, and empty input produces an
    empty manifest.

    The input is range-partitioned once. Each task tokenizes and streams its partition, rolling over to a new shard
    after about ``shard_tokens`` tokens. The manifest is written last, so its presence marks a complete dataset.
    """
    spark = docs_df.sparkSession
    if not 0 <= end_id < 1 << 32:
        raise ValueError("end_id must be an unsigned 32-bit integer")
    folder = create_output_folder(spark, folder)
    bytes_per_token = 2 if max(tokenizer.largest_id(), end_id) < 1 << 16 else 4
    encoder = WorkerSingleton(spark, tokenizer.batch_encoder)

    def encode_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, pa.Array, np.ndarray, np.ndarray]]:
        tokens_written = 0
        for rows in (chunk for batch in batches for chunk in slice_batch(batch)):
            encoded = encoder.get()(rows["text"])
            lengths = encoded.value_lengths().to_numpy()
            tokens = np.insert(
                encoded.flatten().to_numpy().astype(f"<u{bytes_per_token}"),
                lengths.cumsum(),
                end_id,
            )
            yield tokens_written // shard_tokens, rows["doc_id"], lengths + 1, tokens
            tokens_written += len(tokens)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard_index, chunks in groupby(encode_batches(batches), itemgetter(0)):
            path = f"{folder}/shard-{TaskContext.get().partitionId():08d}-{shard_index:08d}.tokens"
            yield pa.RecordBatch.from_pylist(
                [_write_shard(path, (chunk[1:] for chunk in chunks), bytes_per_token)]
            )

    sort_keys = F.col("doc_id"), F.xxhash64("text")
    texts_df = docs_df.select(
        F.col("doc_id").cast("long"), sanitize_text().alias("text")
    )
    shards_df = materialize(
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, _MANIFEST_SCHEMA)
    )
    start = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    shards_df.withColumn("start", start).write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per shard: ``file``, ``n_docs``, ``n_tokens``, ``index_bytes`` and token offset ``start``."""
    return spark.read.schema(f"{_MANIFEST_SCHEMA}, start long").parquet(
        f"{folder}/manifest"
    )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per document: ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``.

    ``ids`` is binary, 4 little-endian bytes per token regardless of the stored width, ready for ``numpy.frombuffer``.
    """
    base_path = SharedPath(spark, folder).address()

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for entry in (entry for batch in batches for entry in batch.to_pylist()):
            with open_file(f"{base_path}/{entry['file']}") as stream:
                shard = TokenShard(stream, entry["start"])
                docs_per_batch = max(1, len(shard) * SLICE_BYTES // entry["n_tokens"])
                for start_index in range(0, len(shard), docs_per_batch):
                    yield shard.documents(
                        start_index, min(start_index + docs_per_batch, len(shard))
                    )

    manifest_df = read_manifest(spark, folder)
    shards_df = manifest_df.repartition(max(manifest_df.count(), 1))
    return shards_df.mapInArrow(
        read_shards, "doc_id long, start long, n_tokens long, ids binary"
    )


class TokenShard:
    """Random-access reader for the documents in an open shard. Only the index is held in memory."""

    def __init__(self, stream: pa.NativeFile, start: int = 0):
        self._stream, self._start = stream, start
        footer = stream.read_at(
            _FOOTER_BYTES, max(stream.size() - _FOOTER_BYTES, 0)
        ).rjust(_FOOTER_BYTES)
        self._first_id, token_bytes, boundary_bytes, id_bytes, self._width, magic = (
            struct.unpack(_FOOTER_FORMAT, footer)
        )
        if (
            magic != MAGIC_BYTES
            or token_bytes + boundary_bytes + id_bytes + _FOOTER_BYTES != stream.size()
        ):
            raise ValueError("not a complete token shard")
        self._boundaries = EliasFano.from_bytes(
            stream.read_at(boundary_bytes, token_bytes)
        )
        self._doc_ids = EliasFano.from_bytes(
            stream.read_at(id_bytes, token_bytes + boundary_bytes)
        )

    def __len__(self) -> int:
        return self._boundaries.count - 1

    def documents(self, start: int, stop: int) -> pa.RecordBatch:
        """Read the documents in the index range ``[start, stop)``, with the same schema as ``read_token_files``."""
        offsets = self._boundaries.select(start, stop + 1).astype(np.int64)
        data = self._stream.read_at(
            (offsets[-1] - offsets[0]) * self._width, offsets[0] * self._width
        )
        tokens = np.frombuffer(data, f"<u{self._width}").astype("<u4")
        buffers = [
            None,
            pa.py_buffer((offsets - offsets[0]) * tokens.itemsize),
            pa.py_buffer(tokens),
        ]

        n_nulls = len(self) - self._doc_ids.count
        doc_ids = (
            self._doc_ids.select(max(start - n_nulls, 0), max(stop - n_nulls, 0)).view(
                np.int64
            )
            + self._first_id
        )
        columns = {
            "doc_id": pa.concat_arrays(
                [pa.nulls(stop - start - len(doc_ids), pa.int64()), pa.array(doc_ids)]
            ),
            "start": self._start + offsets[:-1],
            "n_tokens": np.diff(offsets),
            "ids": pa.Array.from_buffers(pa.large_binary(), stop - start, buffers).cast(
                pa.binary()
            ),
        }
        return pa.record_batch(columns)


def _write_shard(
    path: str,
    chunks: Iterable[tuple[pa.Array, np.ndarray, np.ndarray]],
    bytes_per_token: int,
) -> dict:
    """Write (document IDs, lengths, tokens) chunks to a shard and return its manifest row."""
    doc_ids, lengths = [], [np.zeros(1, np.int64)]
    with new_file(path) as stream:
        for chunk_ids, chunk_lengths, tokens in chunks:
            stream.write(tokens)
            doc_ids.append(chunk_ids.drop_null().to_numpy().copy())
            lengths.append(chunk_lengths)
        offsets = np.concatenate(lengths).cumsum()
        non_null_ids = np.concatenate(doc_ids)
        first_id = non_null_ids[0] if len(non_null_ids) else 0
        index = [
            EliasFano.encode(values).to_bytes()
            for values in (offsets, (non_null_ids - first_id).view(np.uint64))
        ]
        stream.writelines(index)
        stream.write(
            struct.pack(
                _FOOTER_FORMAT,
                first_id,
                offsets[-1] * bytes_per_token,
                *map(len, index),
                bytes_per_token,
                MAGIC_BYTES,
            )
        )
    return {
        "file": posixpath.basename(path),
        "n_docs": len(offsets) - 1,
        "n_tokens": int(offsets[-1]),
        "index_bytes": sum(map(len, index)),
    }
