"""Read and write WARC web archives with payload deduplication.

A record that exceeds the segment size is written as a first segment plus continuation records, which other writers
may spread across files. The reader groups segments by origin ID, sorts them, validates the total length and then
decodes the payload's chunked transfer encoding.
"""

import base64
import hashlib
import io
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from frostline.llm.expressions import unique_column_name
from frostline.llm.files import create_output_folder, new_file, open_file
from frostline.llm.warc_format import (
    encode_chunked,
    extract_http_payload,
    parse_records,
    serialize_record,
)
from frostline.llm.workers import SLICE_BYTES, slice_batch
from frostline.sources.storage import SharedPath, materialize

HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"

# Profile URI defined by the WARC spec for revisit records with an identical payload.
IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)

# Maps each output column to its source WARC header.
_HEADERS_BY_COLUMN = {
    "record_id": "warc-record-id",
    "record_type": "warc-type",
    "url": "warc-target-uri",
    "date": "warc-date",
    "content_type": "content-type",
    "refers_to_record": "warc-refers-to",
    "payload_digest": "warc-payload-digest",
}
_METADATA_FIELDS = [
    *((name, pa.string()) for name in ("file", *_HEADERS_BY_COLUMN)),
    ("page_id", pa.int64()),
]
_RECORD_SCHEMA = pa.schema(
    [*_METADATA_FIELDS, ("payload", pa.binary()), ("error", pa.string())]
)
_SEGMENT_SCHEMA = pa.schema(
    [
        *_METADATA_FIELDS,
        ("origin_id", pa.string()),
        ("number", pa.int64()),
        ("total", pa.int64()),
        ("block", pa.binary()),
    ]
)


@dataclass(frozen=True)
class Framing:
    """Serializes a page as an HTTP response with ``chunk_bytes`` chunks, split into ``segment_bytes`` segments."""

    segment_bytes: int = 8 << 10
    chunk_bytes: int = 4 << 10
    gzip_level: int = 3

    def stored(self, page: dict, date: str) -> Iterator[bytes]:
        return (
            serialize_record(headers, block, self.gzip_level)
            for headers, block in self._records(page, date)
        )

    def _records(self, page: dict, date: str) -> Iterator[tuple[dict, bytes]]:
        digest = _payload_digest(page["payload"])
        record_id = _record_id(page["page_id"], page["url"], digest)
        common_headers = {"WARC-Date": date, "WARC-Target-URI": _quote_uri(page["url"])}
        headers = {
            "WARC-Type": "response",
            "WARC-Record-ID": record_id,
            **common_headers,
            "WARC-Page-ID": page["page_id"],
            "WARC-Payload-Digest": digest,
            "Content-Type": "application/http;msgtype=response",
        }
        original = page["original"]
        if (
            original
            and (
                original_id := _record_id(original["page_id"], original["url"], digest)
            )
            != record_id
        ):
            revisit_headers = {
                "WARC-Type": "revisit",
                "WARC-Profile": IDENTICAL_PAYLOAD_PROFILE,
                "WARC-Refers-To": original_id,
                "WARC-Refers-To-Target-URI": _quote_uri(original["url"]),
                "WARC-Refers-To-Date": date,
            }
            yield headers | revisit_headers, HTTP_HEAD
            return

        block = HTTP_HEAD + encode_chunked(page["payload"], self.chunk_bytes)
        offsets = range(0, len(block), self.segment_bytes)
        yield headers | {"WARC-Segment-Number": 1 if len(offsets) > 1 else None}, block[
            : self.segment_bytes
        ]
        for segment_number, offset in enumerate(offsets[1:], 2):
            continuation_headers = {
                "WARC-Type": "continuation",
                "WARC-Record-ID": _record_id(record_id, segment_number),
                **common_headers,
                "WARC-Segment-Origin-ID": record_id,
                "WARC-Segment-Number": segment_number,
                "WARC-Segment-Total-Length": (
                    len(block) if offset == offsets[-1] else None
                ),
            }
            yield continuation_headers, block[offset : offset + self.segment_bytes]


def write_warc(
    pages_df: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    framing: Framing = Framing(),
    captured_at: datetime | None = None,
) -> None:
    """Write one record per input row (``page_id``, ``url``, ``html``) to a new folder, one gzipped file per task.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the lowest ``page_id`` is written as a
    response record and the rest as revisit records. ``captured_at`` sets the record date and defaults to now.

    Null ``html`` becomes an empty payload, and large payloads span multiple segments. A null ``url`` becomes
    ``about:blank``, and invalid URI characters are percent-encoded. Null IDs sort last, and ties are broken by
    ``url``. Exact duplicate rows produce duplicate records. Other columns are ignored. ``_SUCCESS`` is written last
    and is the only output for empty input.
    """
    folder = create_output_folder(pages_df.sparkSession, folder)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = _rows(batches)
        if first_row := next(rows, None):
            file_name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
            with new_file(f"{folder}/{file_name}") as stream:
                for page in chain([first_row], rows):
                    stream.writelines(framing.stored(page, date))
            yield pa.record_batch({"file": [file_name]})

    files_df = _with_originals(pages_df, min_revisit_bytes).mapInArrow(
        write_partition, "file string"
    )
    files_df.write.format("noop").mode("append").save()
    SharedPath(pages_df.sparkSession, f"{folder}/_SUCCESS").write_text("")


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a folder, returning one row per logical record.

    The columns are ``file``, ``record_id``, ``record_type``, ``url``, ``date``, ``content_type``,
    ``refers_to_record``, ``payload_digest``, ``page_id``, ``payload`` and ``error``. Revisit records have no payload;
    see ``resolve_revisits``. Invalid records are kept: missing segments, a length mismatch, malformed framing or a
    SHA-1 mismatch set ``error`` instead of ``payload``. A corrupt region of a file produces a single error row, and
    reading resumes at the next record.

    The files are scanned twice so that only segmented records are shuffled.
    """
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": True}
    files_df = (
        spark.read.format("binaryFile").options(**options).load(folder).select("path")
    )

    def read_unsegmented(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                _decode_record(record)
                for record in _scan_records(batches)
                if record["number"] is None
            ),
            _RECORD_SCHEMA,
        )

    def read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            (
                record
                for record in _scan_records(batches)
                if record["number"] is not None
            ),
            _SEGMENT_SCHEMA,
        )

    def decode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(map(_decode_record, _rows(batches)), _RECORD_SCHEMA)

    schema = from_arrow_schema(_RECORD_SCHEMA)
    reassembled_df = _reassemble_segments(
        files_df.mapInArrow(read_segments, from_arrow_schema(_SEGMENT_SCHEMA))
    )
    return files_df.mapInArrow(read_unsegmented, schema).unionByName(
        reassembled_df.mapInArrow(decode_records, schema)
    )


def resolve_revisits(records_df: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from the record it references, and add that record's page ID as ``refers_to``.

    Pass ``payload`` to copy the full content, or derive smaller columns from it first to keep the join cheap.
    Revisits whose referenced record is missing get nulls.
    """
    records_df = materialize(records_df)
    join_key = unique_column_name(records_df, "target")
    original_col = unique_column_name(records_df, "original")
    is_revisit = F.col("record_type") == "revisit"
    referenced_ids_df = (
        records_df.where(is_revisit)
        .select(F.col("refers_to_record").alias("record_id"))
        .distinct()
    )
    originals_df = materialize(
        records_df.join(referenced_ids_df, "record_id", "left_semi")
        .groupBy(F.col("record_id").alias(join_key))
        .agg(F.first(F.struct("page_id", *columns)).alias(original_col))
    )
    resolved_cols = {
        name: F.when(is_revisit, F.col(original_col)[name]).otherwise(F.col(name))
        for name in columns
    }
    # Records without a reference join on their own ID to avoid skew, since null keys would all go to one task.
    return (
        records_df.join(
            originals_df,
            F.coalesce("refers_to_record", "record_id") == F.col(join_key),
            "left",
        )
        .withColumns(
            {
                **resolved_cols,
                "refers_to": F.when(is_revisit, F.col(original_col)["page_id"]),
            }
        )
        .drop(join_key, original_col)
    )


def _with_originals(pages_df: DataFrame, min_bytes: int) -> DataFrame:
    """Add an ``original`` column identifying the canonical page for each duplicated payload."""
    payload = F.coalesce("html", F.lit("")).cast("binary")
    hashed_df = pages_df.select(
        F.col("page_id").cast("long"),
        F.make_valid_utf8(F.coalesce("url", F.lit("about:blank"))).alias("url"),
        payload.alias("payload"),
        F.unhex(F.sha2(payload, 256)).alias("content"),
    )
    # Materialize so that Spark has size statistics and can split join partitions skewed by a very common payload.
    originals_df = materialize(
        hashed_df.where(F.length("payload") >= min_bytes)
        .groupBy("content")
        .agg(
            F.count("*").alias("pages"),
            F.min(F.struct(F.isnull("page_id"), "page_id", "url")).alias("first"),
        )
        .where("pages > 1")
        .select("content", F.struct("first.page_id", "first.url").alias("original"))
    )
    return hashed_df.join(originals_df, "content", "left").drop("content")


def _reassemble_segments(segments_df: DataFrame) -> DataFrame:
    """Concatenate each record's segments into ``block``. Each group holds only one record's deduplicated segments."""
    is_first = F.col("number") == 1
    records_df = segments_df.groupBy("origin_id").agg(
        F.min_by(
            F.struct(*(name for name, _ in _METADATA_FIELDS)),
            F.struct("number", "file"),
        ).alias("first"),
        F.array_sort(F.collect_set(F.struct("number", "block"))).alias("segments"),
        F.max("total").alias("total"),
        F.greatest(F.count_if(is_first), F.lit(1)).alias("copies"),
    )
    # Spark strings can hold arbitrary bytes. array_join takes one pass, while repeated binary concat is quadratic.
    block = F.array_join(F.col("segments.block").cast("array<string>"), "").cast(
        "binary"
    )
    is_contiguous = F.col("segments.number") == F.sequence(
        F.lit(1), F.size("segments")
    ).cast("array<long>")
    error = (
        F.when(
            ~is_contiguous | F.col("total").isNull(),
            "segments are missing or contradict each other",
        )
        .when(
            F.length("block") != F.col("total"),
            "segments do not add up to the total length",
        )
        .alias("error")
    )
    reassembled_df = records_df.withColumn("block", block).select(
        "first.*", "block", error, "copies"
    )
    return reassembled_df.withColumn(
        "copies", F.explode(F.sequence(F.lit(1), "copies"))
    ).drop("copies")


def _scan_records(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Stream raw records from the files listed in the ``path`` column."""
    for path in (row["path"] for row in _rows(batches)):
        with open_file(path) as stream:
            for result in parse_records(
                io.BufferedReader(stream, SLICE_BYTES), compressed=path.endswith(".gz")
            ):
                if isinstance(result, Exception):
                    yield {
                        "file": path,
                        "number": None,
                        "error": f"damaged file: {result}",
                    }
                else:
                    yield _build_record_row(path, *result)


def _build_record_row(path: str, headers: dict[str, str], block: bytes) -> dict:
    return {
        column: headers.get(header) for column, header in _HEADERS_BY_COLUMN.items()
    } | {
        "file": path,
        "page_id": _parse_long(headers.get("warc-page-id")),
        "origin_id": headers.get("warc-segment-origin-id")
        or headers.get("warc-record-id"),
        "number": _parse_long(headers.get("warc-segment-number")),
        "total": _parse_long(headers.get("warc-segment-total-length")),
        "block": block,
    }


def _decode_record(record: dict) -> dict:
    """Replace a complete record's block with its validated payload."""
    payload = record.pop("block", None)
    if record.get("error") or record["record_type"] == "revisit":
        return record
    try:
        if (record["content_type"] or "").lower().startswith("application/http"):
            payload = extract_http_payload(payload)
    except ValueError as error:
        return record | {"error": str(error)}
    expected = record["payload_digest"] or ""
    digest = _payload_digest(payload)
    if (
        expected.startswith("sha1:")
        and len(expected) == len(digest)
        and expected.upper() != digest.upper()
    ):
        return record | {"error": "payload does not match its digest"}
    return record | {"payload": payload, "payload_digest": digest}


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    return (
        row
        for batch in batches
        for chunk in slice_batch(batch)
        for row in chunk.to_pylist()
    )


def _to_record_batches(
    records: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    buffer, buffered_bytes = [], 0
    for record in records:
        buffer.append(record)
        buffered_bytes += sum(
            len(value) for value in record.values() if isinstance(value, (bytes, str))
        )
        if buffered_bytes >= SLICE_BYTES:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _payload_digest(payload: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}"


def _record_id(*key_parts: object) -> str:
    """Return a deterministic ID, so it is stable across task retries and a revisit can derive its original's ID."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _quote_uri(url: str) -> str:
    return quote(url, safe="%:/?#[]@!$&'()*+,;=")


def _parse_long(text: str | None) -> int | None:
    is_long = (
        text
        and len(text) <= 20
        and text.removeprefix("-").isdecimal()
        and -(2**63) <= int(text) < 2**63
    )
    return int(text) if is_long else None
