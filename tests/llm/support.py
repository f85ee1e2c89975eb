"""Shared test data and helpers for the text operator tests."""

import hashlib
from collections.abc import Mapping, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from frostline.llm.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "ARRAY<FLOAT>": pa.list_(pa.float32()),
}

# Synthetic texts covering edge cases in whitespace, encodings, control characters and special tokens.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "one",
    "Two WORDS",
    "  leading and   inner\t\ttabs, and trailing  ",
    "it's they're we'll I'd 'tis ''s IT'S.\n\nNext line.\r\nAnother\n \n last\n",
    "no break   thin space 　wide \x85next \x1c\x1f separators  ",
    "İstanbul ÀÉÎ straße ΣΊΣΥΦΟΣ é.",
    "日本語のテキスト、한국어 텍스트, نص عربي 👩‍👩‍👧 𝒳.",
    "nul\x00byte <|endoftext|> \\0 \\1 3.14 1,000,000",
    "a" * 30_000,
    "-" * 701 + " " * 333 + "=" * 130,
    "the same five words again " * 4_000,
    "the same five words again " * 4_000,
]


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the given corpus table's schema, filling missing columns with null."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def write_corpus(folder: Path, **tables: Sequence[Mapping]) -> str:
    """Write every corpus table to ``folder`` as Parquet. Omitted tables are written empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def table(spark: SparkSession, table_name: str, rows: Sequence[Mapping]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows)).coalesce(2)


def numbered(texts: Sequence[str | None], first_id: int = 0) -> list[dict]:
    return [
        {"doc_id": doc_id, "text": text} for doc_id, text in enumerate(texts, first_id)
    ]


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return table(spark, "documents", numbered(texts))


def by_id(rows: DataFrame, key: str = "doc_id") -> dict[int, dict]:
    """Collect rows into a dict indexed by ``key``, asserting that the key is unique."""
    collected = rows.toArrow().to_pylist()
    assert len({row[key] for row in collected}) == len(collected)
    return {row[key]: row for row in collected}


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()
