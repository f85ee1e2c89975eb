import base64
import gzip
import hashlib

import pytest
from pyspark.sql import functions as F

from frostline.llm.queries import warc_round_trip
from frostline.llm.warc import Framing, read_warc, resolve_revisits, write_warc
from frostline.llm.warc_format import (
    encode_chunked,
    extract_http_payload,
    parse_records,
)
from tests.llm.support import EDGE_CASE_TEXTS, by_id, read_rows, table, write_corpus
from tests.support import to_sorted_tuples

# All hand-built archives in this file are synthetic, and some are intentionally corrupt.
HTTP_HEADERS = b"HTTP/1.1 200 OK\r\nTransfer-Encoding: Chunked\r\n\r\n"
CHUNKED_RESPONSE = (
    HTTP_HEADERS
    + b"4;note=x\r\n\xff\xc3\r\n\r\nA\r\n0123456789\r\n0\r\nExpires: never\r\n\r\n"
)
PAYLOAD = b"\xff\xc3\r\n0123456789"


def record(block, **headers):
    fields = "".join(
        f"WARC-{name.replace('_', '-')}: {value}\r\n" for name, value in headers.items()
    )
    header_text = f"WARC/1.0\r\n{fields}Content-Type: application/http;\r\n msgtype=response\r\nContent-Length: {len(block)}"
    return header_text.encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def make_segmented_records(record_id, total=len(CHUNKED_RESPONSE)):
    continuation_headers = {"Type": "continuation", "Segment_Origin_ID": record_id}
    return [
        record(
            CHUNKED_RESPONSE[:20],
            Type="response",
            Record_ID=record_id,
            Segment_Number=1,
        ),
        record(
            CHUNKED_RESPONSE[20:59],
            **continuation_headers,
            Record_ID=f"{record_id}-2",
            Segment_Number=2,
        ),
        record(
            CHUNKED_RESPONSE[59:],
            **continuation_headers,
            Record_ID=f"{record_id}-3",
            Segment_Number=3,
            Segment_Total_Length=total,
        ),
    ]


def test_round_trip_preserves_pages_and_writes_duplicates_as_revisits(
    spark, sample_dir, tmp_path
):
    pages = read_rows(sample_dir, "pages")
    extra_html = [
        *EDGE_CASE_TEXTS,
        pages[7]["html"],
        pages[7]["html"],
        "0\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n",
    ]
    pages += [{"page_id": -i, "html": html} for i, html in enumerate(extra_html, 1)]
    expected, first_id_by_payload = [], {}
    for page in sorted(pages, key=lambda page: page["page_id"]):
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_reference = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        expected.append((page["page_id"], len(payload), digest, *type_and_reference))
    assert (
        to_sorted_tuples(warc_round_trip(spark, write_corpus(tmp_path, pages=pages)))
        == expected
    )


def test_written_segments_conform_to_warc_spec(spark, tmp_path):
    pages_df = table(
        spark,
        "pages",
        [{"page_id": 1, "url": "http://example.org/a b\r\nX: é", "html": "é" * 100}],
    )
    write_warc(
        pages_df,
        str(tmp_path / "two words"),
        framing=Framing(segment_bytes=101, chunk_bytes=33),
    )
    (warc_path,) = (tmp_path / "two words").glob("*.warc.gz")
    with gzip.open(warc_path) as stream:
        headers, blocks = zip(*parse_records(stream))
    assert [header["warc-type"] for header in headers] == ["response"] + [
        "continuation"
    ] * 3
    assert [header["warc-segment-number"] for header in headers] == ["1", "2", "3", "4"]
    assert {header["warc-segment-origin-id"] for header in headers[1:]} == {
        headers[0]["warc-record-id"]
    }
    assert [header.get("warc-segment-total-length") for header in headers] == [
        None
    ] * 3 + [str(sum(map(len, blocks)))]
    records_df = read_warc(spark, str(warc_path.parent))
    assert to_sorted_tuples(records_df, "url", "payload") == [
        ("http://example.org/a%20b%0D%0AX:%20%C3%A9", "é".encode() * 100)
    ]


def test_segments_are_reassembled_across_files_and_validated(spark, tmp_path):
    complete = make_segmented_records("whole")
    missing_middle = make_segmented_records("gap")
    wrong_length = make_segmented_records("short", total=9)
    missing_first = make_segmented_records("headless")
    missing_last = make_segmented_records("open")
    (tmp_path / "a.warc").write_bytes(
        b"".join(
            [
                complete[2],
                missing_middle[0],
                *wrong_length,
                complete[1],
                *missing_first[1:],
            ]
        )
    )
    (tmp_path / "b.warc.gz").write_bytes(
        b"".join(
            map(
                gzip.compress,
                [complete[1], missing_middle[2], complete[0], *missing_last[:2]],
            )
        )
    )
    missing_segments_error = "segments are missing or contradict each other"
    assert to_sorted_tuples(
        read_warc(spark, str(tmp_path)), "record_id", "payload", "error"
    ) == [
        ("gap", None, missing_segments_error),
        ("headless-2", None, missing_segments_error),
        ("open", None, missing_segments_error),
        ("short", None, "segments do not add up to the total length"),
        ("whole", PAYLOAD, None),
    ]


def test_corruption_is_reported_without_losing_earlier_records(spark, tmp_path):
    records = [
        record(CHUNKED_RESPONSE, Type="response", Record_ID="good"),
        record(CHUNKED_RESPONSE[:70], Type="response", Record_ID="framing"),
        record(
            CHUNKED_RESPONSE,
            Type="response",
            Record_ID="digest",
            Payload_Digest="sha1:" + "A" * 32,
        ),
        record(HTTP_HEADERS, Type="revisit", Record_ID="orphan", Refers_To="elsewhere"),
        record(CHUNKED_RESPONSE, Type="response", Record_ID="cut"),
    ]
    (tmp_path / "a.warc.gz").write_bytes(b"".join(map(gzip.compress, records))[:-40])
    rows_by_id = by_id(
        resolve_revisits(read_warc(spark, str(tmp_path)), "payload"), "record_id"
    )
    assert rows_by_id.pop(None)["error"].startswith("damaged file")
    assert {
        record_id: (row["payload"], row["error"])
        for record_id, row in rows_by_id.items()
    } == {
        "good": (PAYLOAD, None),
        "framing": (None, "broken chunked framing"),
        "digest": (None, "payload does not match its digest"),
        "orphan": (None, None),
    }


def test_reader_resumes_after_corrupt_data(spark, tmp_path):
    before, middle, after = (
        record(CHUNKED_RESPONSE, Type="response", Record_ID=record_id)
        for record_id in ("before", "middle", "after")
    )
    length_header = b"Length: %d" % len(CHUNKED_RESPONSE)
    corrupt_records = [
        middle.replace(length_header, b"Length: %d" % length)
        for length in (3, len(CHUNKED_RESPONSE) + 30, 10**6, 10**15)
    ]
    corrupt_records += [b"noise WARC/ noise\n" * 5000, middle[:-30]]
    member = gzip.compress(middle)
    corrupt_members = [
        *map(gzip.compress, corrupt_records),
        member[:40],
        b"\xff" + member[1:],
        member[:-8] + bytes(8),
    ]
    for i, corrupt_bytes in enumerate(corrupt_records):
        (tmp_path / f"{i}.warc").write_bytes(before + corrupt_bytes + after)
    for i, corrupt_bytes in enumerate(corrupt_members):
        (tmp_path / f"{i}.warc.gz").write_bytes(
            gzip.compress(before) + corrupt_bytes + gzip.compress(after)
        )

    rows = to_sorted_tuples(
        read_warc(spark, str(tmp_path)), "file", "record_id", "payload"
    )
    expected = [(None, None), ("after", PAYLOAD), ("before", PAYLOAD)]
    assert [row[1:] for row in rows] == expected * (
        len(corrupt_records) + len(corrupt_members)
    )


def test_reads_gzip_members_not_aligned_with_record_boundaries(spark, tmp_path):
    warc_bytes = b"".join(
        record(CHUNKED_RESPONSE, Type="response", Page_ID=page_id)
        for page_id in range(500)
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(warc_bytes))
    chunks = (
        warc_bytes[start : start + 777] for start in range(0, len(warc_bytes), 777)
    )
    (tmp_path / "pieces.warc.gz").write_bytes(b"".join(map(gzip.compress, chunks)))
    rows = to_sorted_tuples(read_warc(spark, str(tmp_path)), "page_id", "payload")
    assert rows == [(i // 2, PAYLOAD) for i in range(1000)]


def test_long_url_with_invalid_utf8_is_not_truncated(spark, tmp_path):
    pages_df = spark.sql(
        "SELECT 1 AS page_id, concat(repeat('a', 1100000), string(X'FF')) AS url, 'text' AS html"
    )
    write_warc(pages_df, str(tmp_path / "out"))
    records_df = read_warc(spark, str(tmp_path / "out"))
    assert to_sorted_tuples(records_df, "url", "payload") == [
        ("a" * 1_100_000 + "%EF%BF%BD", b"text")
    ]


def test_handles_duplicate_rows_null_ids_and_revisit_threshold(spark, tmp_path):
    rows = [
        (1, "long" * 50),
        (1, "long" * 50),
        (None, "long" * 50),
        (2, "ab"),
        (3, "ab"),
    ]
    pages_df = table(
        spark, "pages", [{"page_id": page_id, "html": html} for page_id, html in rows]
    )
    pages_df = pages_df.withColumns(
        {name: F.lit(0) for name in ("payload", "content", "original")}
    )
    write_warc(
        pages_df,
        str(tmp_path / "out"),
        min_revisit_bytes=3,
        framing=Framing(segment_bytes=150),
    )
    records_df = resolve_revisits(
        read_warc(spark, str(tmp_path / "out")).withColumn("original", F.lit(5)),
        "payload",
    )
    assert to_sorted_tuples(
        records_df, "page_id", "record_type", "refers_to", "payload", "original"
    ) == [
        (None, "revisit", 1, b"long" * 50, 5),
        *[(1, "response", None, b"long" * 50, 5)] * 2,
        (2, "response", None, b"ab", 5),
        (3, "response", None, b"ab", 5),
    ]
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(tmp_path / "out"))


def test_chunked_transfer_encoding():
    assert (
        encode_chunked(b"x" * 17, 16)
        == b"10\r\n" + b"x" * 16 + b"\r\n1\r\nx\r\n0\r\n\r\n"
    )
    assert extract_http_payload(HTTP_HEADERS + encode_chunked(b"", 16)) == b""
    assert extract_http_payload(b"HTTP/1.0 200 OK\n\n1\r\nx\r\n") == b"1\r\nx\r\n"
