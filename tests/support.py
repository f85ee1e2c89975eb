"""Helpers shared by the tests."""

import math
from collections.abc import Mapping, Sequence
from contextlib import redirect_stdout
from datetime import datetime, timedelta
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from frostline.sources.tables import SCHEMAS

START_TIME = datetime(2024, 3, 12, 8)

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "DOUBLE": pa.float64(),
    "STRING": pa.string(),
    "TIMESTAMP_NTZ": pa.timestamp("us"),
}


def timestamp_at(seconds: float) -> datetime:
    return START_TIME + timedelta(seconds=seconds)


def make_arrow_table(table_name: str, rows: Sequence[Mapping]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    columns = [column.split() for column in SCHEMAS[table_name].split(",")]
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]),
    )


def write_tables(output_dir: Path, **tables: Sequence[Mapping]) -> str:
    """Write all input tables to a directory as Parquet. Tables not provided are written empty."""
    output_dir.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def copy_as_part_files(data_dir: str, output_dir: Path, num_files: int) -> str:
    """Copy the input tables, splitting each into a directory of Parquet part files."""
    for name in SCHEMAS:
        table = pq.read_table(f"{data_dir}/{name}.parquet")
        rows_per_file = math.ceil(table.num_rows / num_files)
        pq.write_to_dataset(
            table,
            output_dir / f"{name}.parquet",
            max_rows_per_file=rows_per_file,
            row_group_size=rows_per_file,
        )
    return str(output_dir)


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def assert_same_rows(
    actual: pa.Table, expected: pa.Table, tolerance: float = 1e-9
) -> None:
    """Assert that the schemas and rows match, ignoring row order and comparing floats within `tolerance`."""
    assert actual.schema.names == expected.schema.names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows

    float_columns = [
        f'"{field.name}"' for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [
        f'"{field.name}"'
        for field in actual.schema
        if not pa.types.is_floating(field.type)
    ]
    order_by = ", ".join(
        [*exact_columns, *(f"round({name}, 6)" for name in float_columns)]
    )
    mismatch_conditions = [
        f"a.{name} IS DISTINCT FROM e.{name}" for name in exact_columns
    ] + [
        f"""(a.{name} IS DISTINCT FROM e.{name}
            AND (isfinite(e.{name}) AND abs(a.{name} - e.{name}) <= {tolerance} * (1 + abs(e.{name}))) IS NOT TRUE)"""
        for name in float_columns
    ]
    with duckdb.connect() as connection:
        connection.register("actual", actual)
        connection.register("expected", expected)
        mismatched_rows = connection.sql(
            f"""SELECT a, e FROM (FROM actual ORDER BY {order_by}) a POSITIONAL JOIN (FROM expected ORDER BY {order_by}) e
                WHERE {" OR ".join(mismatch_conditions)} LIMIT 3"""
        ).fetchall()
    assert mismatched_rows == []


def to_sorted_tuples(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted ascending with nulls first."""
    rows = rows.select(*columns) if columns else rows
    return sorted(
        map(tuple, rows.collect()),
        key=lambda row: [(value is not None, value) for value in row],
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, object]
) -> SparkSession:
    """Create a session that shares the SparkContext but has its own SQL configuration and temporary views."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def plan_of(rows: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        rows.explain("formatted")
    return output.getvalue()
