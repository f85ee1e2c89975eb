"""Versioned Parquet tables with atomic multi-table commits.

Plain Parquet supports neither transactions nor updates, and the jobs need both: a micro-batch must commit its
state and output atomically. Each commit is therefore written to its own directory,
``<path>/v<number>/<table>``, and made visible with a single rename. Nothing is ever overwritten, so readers
are isolated from writers. A store supports only one writer at a time.
"""

import json
from collections.abc import Collection, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from frostline.session import create_aggregate_pushdown_session
from frostline.sources.storage import SharedPath, atomic_folder

_VERSION_COLUMN = "_version"
_METADATA_FILE = "_notes.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_MAX_PUSHDOWN_VALUES = 100

# Metadata entry that maps each table to the versions needed to read its current rows.
_HELD_BY = "held_by"


@dataclass(frozen=True)
class Table:
    """A table in a store, with its schema as a DDL string."""

    name: str
    schema: str
    partition_by: tuple[str, ...] = ()


@dataclass(frozen=True)
class KeyedTable:
    """A table with one row per key. Each upsert stores only the changed rows in its version.

    Attributes:
        rewrite_every: Compaction interval, in upserts. Compaction writes a full snapshot, which limits how many
            versions a reader must merge. Use ``None`` for results that grow without bound and are rarely read.
        cluster_by: A low-cardinality key column, such as a date. Files are sorted by it so that key lookups
            can skip most of the table.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    rewrite_every: int | None = 16
    cluster_by: str | None = None


class VersionedStore:
    """A directory of versions, each containing data for a subset of the tables plus JSON metadata."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._seen = 0

    @property
    def version(self) -> int:
        """The latest version number, or 0 if the store is empty."""
        version = self._seen or self._listed_version()
        while SharedPath(self.spark, self._folder(version + 1)).exists():
            version += 1
        self._seen = version
        return version

    def notes(self, version: int | None = None) -> dict[str, Any]:
        """Return the metadata of a version (the latest by default)."""
        version = self.version if version is None else version
        return (
            json.loads(
                SharedPath(
                    self.spark, f"{self._folder(version)}/{_METADATA_FILE}"
                ).read_text()
            )
            if version
            else {}
        )

    @contextmanager
    def commit(self) -> Iterator["Draft"]:
        """Yield a draft of the next version that inherits the metadata, and commit it if the block succeeds."""
        version = self.version + 1
        with atomic_folder(self.spark, self._folder(version)) as staging_dir:
            draft = Draft(self, version, staging_dir, self.notes(version - 1))
            yield draft
            SharedPath(self.spark, f"{staging_dir}/{_METADATA_FILE}").write_text(
                json.dumps(draft.notes)
            )

    def read(self, table: Table, version: int | None = None) -> DataFrame:
        """Read the rows last written to a table as of a version (the latest by default)."""
        return self._read(
            table.name, table.schema, map(self._folder, self._held_by(table, version))
        )

    def read_all(self, table: Table, after: int = 0) -> DataFrame:
        """Read all versions as one append-only table. Versions up to and including ``after`` are not listed or read."""
        if not after:
            return self._read(
                table.name,
                table.schema,
                [f"{self.path}/v*"] if self._held_by(table) else [],
            )
        version_dirs = map(self._folder, range(after + 1, self.version + 1))
        dirs_with_table = [
            path
            for path in version_dirs
            if SharedPath(self.spark, f"{path}/{table.name}").exists()
        ]
        return self._read(table.name, table.schema, dirs_with_table)

    def partitions(self, table: Table, version: int) -> dict[str | None, str]:
        """Return a version's partition directories, keyed by the first partition column's path-encoded value."""
        table_dir = f"{self._folder(version)}/{table.name}"
        prefix = f"{table.partition_by[0]}="
        values = (
            name.removeprefix(prefix)
            for name in SharedPath(self.spark, f"{table_dir}/{prefix}*").all_matches()
        )
        return {
            None if value == _NULL_PARTITION else value: f"{table_dir}/{prefix}{value}"
            for value in values
        }

    def read_partitions(
        self, table: Table, version: int, values: Collection[str | None]
    ) -> DataFrame:
        """Read the selected ``partitions`` of a version without listing the files of other partitions."""
        if paths := [
            path
            for value, path in self.partitions(table, version).items()
            if value in values
        ]:
            reader = self.spark.read.schema(table.schema).option(
                "basePath", f"{self._folder(version)}/{table.name}"
            )
            return reader.parquet(*paths)
        return self.read(table, 0)

    def current(self, table: KeyedTable, among: DataFrame | None = None) -> DataFrame:
        """Return the latest row for each key, optionally restricted to the keys in ``among``."""
        versions = self._held_by(table)
        schema = f"{table.schema}, {_VERSION_COLUMN} BIGINT"
        if table.rewrite_every:
            df = self._read(table.name, schema, map(self._folder, versions))
        else:
            df = self.read_all(Table(table.name, schema))
        if among is not None:
            df = _null_safe_join(
                _prune_clusters(df, among, table.cluster_by),
                among,
                table.key,
                "left_semi",
            )
        if len(versions) > 1 or not table.rewrite_every:
            latest_first = Window.partitionBy(*table.key).orderBy(
                F.desc(_VERSION_COLUMN)
            )
            df = (
                df.withColumn("_age", F.row_number().over(latest_first))
                .where("_age = 1")
                .drop("_age")
            )
        return df.drop(_VERSION_COLUMN)

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:010d}"

    def _listed_version(self) -> int:
        name = SharedPath(self.spark, f"{self.path}/v[0-9]*").last_match()
        return int(name.removeprefix("v")) if name else 0

    def _held_by(
        self, table: Table | KeyedTable, version: int | None = None
    ) -> list[int]:
        return self.notes(version).get(_HELD_BY, {}).get(table.name, [])

    def _read(
        self, table_name: str, schema: str, version_dirs: Iterable[str]
    ) -> DataFrame:
        if paths := [f"{version_dir}/{table_name}" for version_dir in version_dirs]:
            return self.spark.read.schema(schema).parquet(*paths)
        return self.spark.createDataFrame([], schema).limit(0)


@dataclass(frozen=True)
class Draft:
    """An uncommitted version. Reads from ``store`` return the previous version until it is committed."""

    store: VersionedStore
    version: int
    folder: str
    notes: dict[str, Any]

    def write(self, table: Table, df: DataFrame) -> None:
        """Write a DataFrame to the table, selecting only the columns in the table's schema."""
        _select_schema_columns(table, df).write.partitionBy(
            *table.partition_by
        ).parquet(f"{self.folder}/{table.name}")
        self._held_by[table.name] = [self.version]

    def read(self, table: Table) -> DataFrame:
        """Read the rows already written to this draft. The result is valid only until the commit."""
        return self.store.spark.read.schema(table.schema).parquet(
            f"{self.folder}/{table.name}"
        )

    def row_counts(self, table: Table) -> DataFrame:
        """Return the ``row_count`` per partition in this draft from Parquet footers. Valid only until the commit."""
        df = (
            create_aggregate_pushdown_session(self.store.spark)
            .read.schema(table.schema)
            .parquet(f"{self.folder}/{table.name}")
        )
        return df.groupBy(*table.partition_by).agg(F.count("*").alias("row_count"))

    def upsert(self, table: KeyedTable, changes_df: DataFrame) -> None:
        """Update existing keys and insert new ones. ``changes_df`` must have at most one row per key."""
        changes_df = _select_schema_columns(table, changes_df)
        previous_versions = (
            self._held_by.get(table.name, []) if table.rewrite_every else []
        )
        if len(previous_versions) == table.rewrite_every:
            changes_df = changes_df.unionByName(
                _null_safe_join(
                    self.store.current(table), changes_df, table.key, "left_anti"
                )
            )
            previous_versions = []
        if table.cluster_by:
            changes_df = changes_df.sortWithinPartitions(table.cluster_by)
        changes_df.withColumn(
            _VERSION_COLUMN, F.lit(self.version).cast("long")
        ).write.parquet(f"{self.folder}/{table.name}")
        self._held_by[table.name] = [*previous_versions, self.version]

    @property
    def _held_by(self) -> dict[str, list[int]]:
        return self.notes.setdefault(_HELD_BY, {})


def _select_schema_columns(table: Table | KeyedTable, df: DataFrame) -> DataFrame:
    return df.select(*StructType.fromDDL(table.schema).names)


def _prune_clusters(
    df: DataFrame, lookup_df: DataFrame, column: str | None
) -> DataFrame:
    """If ``lookup_df`` has few distinct values in ``column``, filter on them using Parquet predicate pushdown."""
    if column is None:
        return df
    values = [
        value
        for (value,) in lookup_df.select(column)
        .distinct()
        .take(_MAX_PUSHDOWN_VALUES + 1)
    ]
    return (
        df.where(F.col(column).isin(values) | F.isnull(column))
        if len(values) <= _MAX_PUSHDOWN_VALUES
        else df
    )


def _null_safe_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: tuple[str, ...], how: str
) -> DataFrame:
    """Semi- or anti-join on ``join_keys`` using null-safe equality."""
    keys_df = right_df.select(
        *(F.col(name).alias(f"_other_{name}") for name in join_keys)
    ).distinct()
    return left_df.join(
        keys_df,
        [F.col(name).eqNullSafe(F.col(f"_other_{name}")) for name in join_keys],
        how,
    )
