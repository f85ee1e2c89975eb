"""Tests that compaction deduplicates rows, merges small files, skips unchanged partitions and is crash-safe."""

import re
from datetime import date, datetime

import pytest

from frostline.operators.compaction import LandedTable
from frostline.sources.storage import SharedPath
from frostline.sources.store import Draft
from tests.support import (
    timestamp_at,
    plan_of,
    create_isolated_session,
    to_sorted_tuples,
)

SCHEMA = "message_id BIGINT, received_at TIMESTAMP_NTZ"
SECONDS_PER_DAY = 86_400


def messages(spark, id_day_pairs):
    rows = [
        (
            message_id,
            timestamp_at(0),
            None if day is None else timestamp_at(day * SECONDS_PER_DAY),
        )
        for message_id, day in id_day_pairs
    ]
    return spark.createDataFrame(rows, f"{SCHEMA}, ts TIMESTAMP_NTZ")


def get_files_by_date(table):
    return dict(
        to_sorted_tuples(
            table.read().selectExpr("event_date", "input_file_name()").distinct()
        )
    )


def test_rewrites_only_changed_partitions_and_loses_no_data_on_crash(
    spark, tmp_path, monkeypatch
):
    def failing_rename(*_):
        raise OSError("stopped")

    table = LandedTable(spark, str(tmp_path), SCHEMA)
    table.land(messages(spark, [(1, 0), (1, 0), (2, 0), (3, 1), (4, None)]), "first")
    table.compact()
    files_before = get_files_by_date(table)

    for _ in range(2):
        table.land(messages(spark, [(3, 1), (5, 1), (6, 2)]), "second")
    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(SharedPath, "rename_to", failing_rename)
        table.compact()
    assert [
        message_id for (message_id,) in to_sorted_tuples(table.read(), "message_id")
    ] == [1, 2, 3, 3, 4, 5, 6]

    table.compact()
    files_after = get_files_by_date(table)
    assert (
        table.read().selectExpr("input_file_name()").distinct().count()
        == len(files_after)
        == 4
    )
    assert [day for day in files_before if files_before[day] != files_after[day]] == [
        timestamp_at(SECONDS_PER_DAY).date()
    ]
    counts = [
        row[1:]
        for row in to_sorted_tuples(
            table.dates(), "event_date", "row_count", "copies_removed"
        )
    ]
    assert counts == [(1, 0), (2, 1), (2, 1), (1, 0)]

    all_paths = set(tmp_path.rglob("*"))
    table.compact()
    assert set(tmp_path.rglob("*")) == all_paths


@pytest.fixture
def written(monkeypatch):
    """Capture the query plan and input files of the latest write to each store table."""
    plans = {}
    input_files = {}
    original_write = Draft.write

    def capture_write(draft, table, rows):
        plans[table.name], input_files[table.name] = plan_of(rows), rows.inputFiles()
        original_write(draft, table, rows)

    monkeypatch.setattr(Draft, "write", capture_write)
    return plans, input_files


def test_deduplicates_before_shuffle_without_aggregation(spark, tmp_path, written):
    plans, _ = written
    table = LandedTable(spark, str(tmp_path), SCHEMA)
    table.land(messages(spark, [(1, 0)] * 500 + [(2, 0)]), "first")
    table.compact()
    assert to_sorted_tuples(table.dates(), "row_count", "copies_removed") == [(2, 499)]
    assert re.search(r"row_number\(\), 1, Partial", plans["rows"])
    assert "Aggregate" not in plans["rows"]


def test_counts_landed_rows_from_parquet_footers_and_prunes_partitions(
    spark, tmp_path, written
):
    plans, input_files = written
    # Use a split size smaller than the file to check that its footer is still counted only once.
    session = create_isolated_session(
        spark, {"spark.sql.files.maxPartitionBytes": "4k"}
    )
    table = LandedTable(session, str(tmp_path), SCHEMA)
    for batch_name, id_day_pairs in {
        "first": [(i, i % 2) for i in range(6000)],
        "second": [(1, 1)],
    }.items():
        table.land(messages(session, id_day_pairs).coalesce(1), batch_name)
        table.compact()

    assert to_sorted_tuples(table.dates(), "row_count", "copies_removed") == [
        (3000, 0),
        (3000, 1),
    ]
    assert "PushedAggregation: [COUNT(*)]" in plans["landings"]
    assert {path.split("/")[-2] for path in input_files["rows"]} == {
        f"event_date={timestamp_at(SECONDS_PER_DAY).date()}"
    }
    assert session.conf.get("spark.sql.parquet.aggregatePushdown") == "false"


def test_keeps_one_row_per_id_with_empty_batches_and_null_or_reused_ids(
    spark, tmp_path
):
    table = LandedTable(spark, str(tmp_path), SCHEMA)
    table.land(messages(spark, []), "empty")
    table.compact()
    assert to_sorted_tuples(table.dates()) == []

    table.land(messages(spark, [(None, None), (1, 0), (1, 1)]), "first")
    table.land(messages(spark, [(None, None), (None, None)]), "second")
    table.compact()
    assert to_sorted_tuples(table.read(), "message_id") == [(None,), (1,)]
    partition_stats_df = table.dates().selectExpr(
        "event_date IS NULL", "row_count", "copies_removed", "sort_array(landings)"
    )
    assert to_sorted_tuples(partition_stats_df) == [
        (False, 1, 0, ["first"]),
        (True, 1, 2, ["first", "second"]),
    ]


def test_compacts_partitions_with_extreme_dates(spark, tmp_path):
    rows = [
        (1, None, datetime(999, 1, 2)),
        (2, timestamp_at(0), datetime(9999, 12, 30)),
    ]
    table = LandedTable(spark, str(tmp_path), SCHEMA)
    for batch_name in ("first", "second"):
        table.land(
            spark.createDataFrame(rows, f"{SCHEMA}, ts TIMESTAMP_NTZ"), batch_name
        )
        table.compact()
    partition_stats = to_sorted_tuples(
        table.dates(), "event_date", "last_received_at", "copies_removed"
    )
    assert partition_stats == [
        (date(999, 1, 2), None, 1),
        (date(9999, 12, 30), timestamp_at(0), 1),
    ]
