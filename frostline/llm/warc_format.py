"""Serialization and parsing of WARC 1.1 records and the HTTP responses they contain."""

import gzip
import io
import re
import zlib
from collections.abc import Iterator, Mapping
from typing import BinaryIO

CRLF = b"\r\n"
_MAX_LINE_BYTES = 1 << 20
_READ_BYTES = 1 << 14

# Maximum size of a single value in Spark.
_MAX_VALUE_BYTES = 2**31 - 1

# Magic bytes at the start of a WARC record and a gzip member.
_RECORD_MARK = b"WARC/"
_MEMBER_MARK = b"\x1f\x8b\x08"

_CHUNKED = re.compile(
    rb"^transfer-encoding:[^\r\n]*chunked[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_CHUNK_SIZE = re.compile(rb"([0-9A-Fa-f]+)[ \t]*(?:;[^\r\n]*)?\r?\n")
_LINE_END = re.compile(rb"\r?\n")
_HEAD_END = re.compile(rb"\r?\n\r?\n")


def serialize_record(
    headers: Mapping[str, object], block: bytes, gzip_level: int
) -> bytes:
    """Serialize a record as its own gzip member so readers can seek to any record. Null headers are omitted."""
    fields = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    header_text = f"WARC/1.1\r\n{fields}Content-Length: {len(block)}\r\n\r\n"
    return gzip.compress(
        b"".join([header_text.encode(), block, CRLF, CRLF]), gzip_level, mtime=0
    )


def parse_records(
    stored: BinaryIO, compressed: bool = False
) -> Iterator[tuple[dict[str, str], bytes] | Exception]:
    """Yield ``(headers, block)`` for each record in a seekable file, with header names lowercased.

    A corrupt region yields only its first exception. Parsing resumes at the next record or, if the file is
    ``compressed``, at the next gzip member.
    """
    offset, in_corrupt_region = 0, False
    while offset is not None:
        stored.seek(offset)
        stream = (
            io.BufferedReader(_GzipMemberReader(stored), _READ_BYTES)
            if compressed
            else stored
        )
        try:
            while line := stream.readline(_MAX_LINE_BYTES):
                if not line.isspace():
                    offset = (
                        stream.raw.member_start
                        if compressed
                        else stream.tell() - len(line)
                    )
                    yield _parse_record(line, stream)
                    in_corrupt_region = False
            return
        except (ValueError, zlib.error) as error:
            if not in_corrupt_region:
                yield error
            offset, in_corrupt_region = (
                _find_bytes(
                    stored, _MEMBER_MARK if compressed else _RECORD_MARK, offset + 1
                ),
                True,
            )


def encode_chunked(payload: bytes, chunk_bytes: int) -> bytes:
    """Encode a payload using HTTP chunked transfer encoding."""
    chunks = [
        payload[start : start + chunk_bytes]
        for start in range(0, len(payload), chunk_bytes)
    ]
    return b"".join(b"%x\r\n%b\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""])


def extract_http_payload(message: bytes) -> bytes:
    """Return the HTTP message body, decoding any chunked transfer encoding. Raise ``ValueError`` if malformed."""
    if not (header_end := _HEAD_END.search(message)):
        raise ValueError("HTTP headers do not end")
    position = header_end.end()
    if not _CHUNKED.search(message, 0, position):
        return message[position:]
    chunks = []
    while size_line := _CHUNK_SIZE.match(message, position):
        if not (size := int(size_line[1], 16)):
            return b"".join(chunks)
        end = min(size_line.end() + size, len(message))
        if not (line_end := _LINE_END.match(message, end)):
            break
        chunks.append(message[size_line.end() : end])
        position = line_end.end()
    raise ValueError("broken chunked framing")


class _GzipMemberReader(io.RawIOBase):
    """Decompresses concatenated gzip members. Unlike ``gzip.GzipFile``, it exposes the current member's offset."""

    def __init__(self, stored: BinaryIO):
        self._stored, self._member = stored, None
        self.member_start = stored.tell()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        data = b""
        while not data:
            if self._member and not self._member.eof:
                if not (
                    pending := self._member.unconsumed_tail
                    or self._stored.read(_READ_BYTES)
                ):
                    raise ValueError("gzip member is cut off")
            elif pending := (
                self._member and self._member.unused_data
            ) or self._stored.read(_READ_BYTES):
                self._member = zlib.decompressobj(16 + zlib.MAX_WBITS)
                self.member_start = self._stored.tell() - len(pending)
            else:
                return 0
            data = self._member.decompress(pending, len(buffer))
        buffer[: len(data)] = data
        return len(data)


def _parse_record(first_line: bytes, stream: BinaryIO) -> tuple[dict[str, str], bytes]:
    if not first_line.startswith(_RECORD_MARK):
        raise ValueError("expected the start of a record")
    headers, name = {}, None
    while (field := stream.readline(_MAX_VALUE_BYTES).decode(errors="replace")).strip():
        if field[0] in " \t" and name:
            headers[name] += f" {field.strip()}"
        else:
            name, _, value = field.partition(":")
            headers[name := name.lower()] = value.strip()
    if not headers.get("content-length", "").isdecimal():
        raise ValueError("record without a length")
    if (length := int(headers["content-length"])) > _MAX_VALUE_BYTES:
        raise ValueError("record is too long")
    block = stream.read(length)
    if len(block) < length or stream.readline(_MAX_LINE_BYTES).strip():
        raise ValueError("record does not have its stated length")
    return headers, block


def _find_bytes(stored: BinaryIO, marker: bytes, position: int) -> int | None:
    """Return the file offset of the first ``marker`` at or after ``position``, or ``None`` if not found."""
    stored.seek(position)
    while len(chunk := stored.read(_READ_BYTES)) >= len(marker):
        if marker in chunk:
            return position + chunk.index(marker)
        position = stored.seek(position + len(chunk) - len(marker) + 1)
    return None
