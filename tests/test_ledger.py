"""Test that the ledger matches a sequential reference implementation regardless of batching and partitioning."""

from datetime import date
from pathlib import Path
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from frostline.operators.hot_keys import BLOCK
from frostline.operators.ledger import get_closing_balances, compute_ledger
from frostline.operators.ledger_archive import LedgerArchive
from frostline.operators.ledger_blocks import (
    compute_skips_by_opening_stock,
    filter_reachable_skips,
)
from frostline.operators.movements import ADDITION, DRAW
from tests.support import timestamp_at, create_isolated_session, to_sorted_tuples

SCHEMA = """warehouse_id BIGINT, ts TIMESTAMP_NTZ, kind INT, quantity INT, message_id BIGINT, slot INT,
            received_at TIMESTAMP_NTZ"""
LEDGER_COLUMNS = ("warehouse_id", "seq", "message_id", "stock", "applied")
SECONDS_PER_DAY = 86_400


def history(warehouse_id, deltas):
    """Build one movement per second: an addition for a positive delta and a draw for a negative one."""
    return [
        (
            warehouse_id,
            timestamp_at(second),
            ADDITION if delta > 0 else DRAW,
            abs(delta),
            second,
            0,
            timestamp_at(second),
        )
        for second, delta in enumerate(deltas)
    ]


def compute_reference_ledger(movements):
    balances, rows = {}, []
    for warehouse_id, _, kind, quantity, message_id, *_ in sorted(movements):
        seq, stock = balances.get(warehouse_id, (0, 0))
        applied = kind == ADDITION or stock != 0
        if applied:
            stock += quantity if kind == ADDITION else -quantity
        balances[warehouse_id] = seq + 1, stock
        rows.append((warehouse_id, seq + 1, message_id, stock, applied))
    return rows


def test_draw_is_skipped_only_when_stock_is_zero(spark):
    movements = (
        history(1, [5, -3, -2, -7, 4]) + history(2, [10, -30, -5]) + history(3, [-5, 3])
    )
    ledger_rows = to_sorted_tuples(
        compute_ledger(spark.createDataFrame(movements, SCHEMA)), *LEDGER_COLUMNS
    )
    assert [stock for *_, stock, _ in ledger_rows] == [
        5,
        2,
        0,
        0,
        4,
        10,
        -20,
        -25,
        0,
        3,
    ]
    assert [
        (warehouse_id, seq)
        for warehouse_id, seq, *_, applied in ledger_rows
        if not applied
    ] == [(1, 4), (3, 1)]


def test_balances_carry_over_between_arrow_batches(spark):
    rng = Random(1)
    deltas_by_warehouse = [
        rng.choices([10, -5, -5], k=rng.randint(1, 20)) for _ in range(40)
    ]
    movements = [
        row
        for warehouse_id, deltas in enumerate(deltas_by_warehouse)
        for row in history(warehouse_id, deltas)
    ]
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 3}
    )
    assert to_sorted_tuples(
        compute_ledger(session.createDataFrame(movements, SCHEMA)), *LEDGER_COLUMNS
    ) == compute_reference_ledger(movements)


def test_ordering_handles_extreme_ids_and_timestamps(spark):
    rng = Random(2)
    seconds = [-4e9, -3e9, 0, 0.25, 0.5, 4e9, 5e9]
    movements = [
        (
            warehouse_id,
            timestamp_at(second),
            rng.choice([ADDITION, DRAW]),
            5,
            message_id,
            0,
            timestamp_at(0),
        )
        for warehouse_id in (-(2**63), -1, 0, 1, 2**31 - 1, 2**31, 2**63 - 1)
        for message_id, second in enumerate(rng.sample(seconds, len(seconds)))
    ]
    assert to_sorted_tuples(
        compute_ledger(spark.createDataFrame(movements, SCHEMA)), *LEDGER_COLUMNS
    ) == compute_reference_ledger(movements)


def test_downstream_filter_does_not_change_stock(spark):
    ledger_df = compute_ledger(spark.createDataFrame(history(1, [5, -3, 4]), SCHEMA))
    assert to_sorted_tuples(
        ledger_df.where(F.col("kind") == ADDITION), "seq", "stock"
    ) == [(1, 5), (3, 6)]


HIGH_VOLUME_HISTORIES = {
    "empty time and again": history(1, [10, -5, -5, -5, -3] * 60),
    "overdrawn for good": history(1, [-4, 3, *[-5, 2] * 100]) + history(2, [7] * 200),
    "a flood of one draw": history(1, [500])
    + [(1, timestamp_at(5), DRAW, 5, 77, 0, timestamp_at(5))] * 300,
    "negative draws": [
        (
            1,
            timestamp_at(n),
            DRAW if n % 4 else ADDITION,
            n * n % 7 - 3,
            n,
            0,
            timestamp_at(n),
        )
        for n in range(300)
    ],
}


@pytest.mark.parametrize("case", HIGH_VOLUME_HISTORIES)
def test_hot_key_split_into_blocks_matches_reference(skew_spark, case):
    movements = HIGH_VOLUME_HISTORIES[case] + history(9, [-1, 2, -2, -2])
    assert to_sorted_tuples(
        compute_ledger(skew_spark.createDataFrame(movements, SCHEMA)), *LEDGER_COLUMNS
    ) == compute_reference_ledger(movements)


def test_hot_key_resumes_from_closing_balance(skew_spark):
    movements = history(1, [15, *[-5, -5, -5, -5, 15] * 40])
    initial_df = compute_ledger(skew_spark.createDataFrame(movements[:2], SCHEMA))
    resumed_df = compute_ledger(
        skew_spark.createDataFrame(movements[2:], SCHEMA),
        balances=get_closing_balances(initial_df),
    )
    assert to_sorted_tuples(
        initial_df.union(resumed_df), *LEDGER_COLUMNS
    ) == compute_reference_ledger(movements)


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(-3, 3), st.booleans()), max_size=20),
    st.integers(-8, 8),
)
def test_precomputed_skips_give_closing_stock_for_any_opening_stock(
    entries, opening_stock
):
    stock = opening_stock
    for delta, guarded in entries:
        stock += 0 if guarded and stock == 0 else delta
    deltas, guards = np.array(entries, dtype=int).reshape(-1, 2).T
    skips = dict(zip(*compute_skips_by_opening_stock(deltas, guards == 1)))
    assert opening_stock + deltas.sum() + skips.get(opening_stock, 0) == stock


def test_skips_unreachable_from_earlier_blocks_are_pruned(spark):
    units_by_block = {1: 5, 2: -2, 3: 7}
    rows = [
        (1, block, skipped, (skipped + units,))
        for block, units in units_by_block.items()
        for skipped in range(-50, 50)
    ]
    skips_df = spark.createDataFrame(
        rows, f"key INT, {BLOCK} INT, skipped BIGINT, leads_to STRUCT<skipped: BIGINT>"
    )
    bounds_df = (
        filter_reachable_skips(skips_df, ["key"])
        .groupBy(BLOCK)
        .agg(F.min("skipped"), F.max("skipped"))
    )
    assert to_sorted_tuples(bounds_df) == [(1, 0, 0), (2, 0, 5), (3, -2, 5)]


def test_backfill_corrects_later_partitions_without_rewriting_earlier_ones(
    spark, tmp_path
):
    initial_rows = [
        (
            1,
            timestamp_at(day * SECONDS_PER_DAY),
            DRAW,
            5,
            day,
            0,
            timestamp_at(day * SECONDS_PER_DAY),
        )
        for day in range(4)
    ]
    late_row = (
        1,
        timestamp_at(1.5 * SECONDS_PER_DAY),
        ADDITION,
        8,
        99,
        1,
        timestamp_at(9 * SECONDS_PER_DAY),
    )
    archive = LedgerArchive(spark, str(tmp_path))
    first_revision = archive.extend(spark.createDataFrame(initial_rows, SCHEMA))
    second_revision = archive.extend(
        spark.createDataFrame([*initial_rows, late_row], SCHEMA)
    )

    assert to_sorted_tuples(
        archive.read(), *LEDGER_COLUMNS
    ) == compute_reference_ledger([*initial_rows, late_row])
    assert to_sorted_tuples(
        archive.read(first_revision), *LEDGER_COLUMNS
    ) == compute_reference_ledger(initial_rows)
    assert [
        archive.revision_before(timestamp_at(day * SECONDS_PER_DAY))
        for day in (3, 9, 10)
    ] == [0, first_revision, second_revision]
    assert len(list(Path(tmp_path).rglob(f"event_date={date(2024, 3, 12)}"))) == 1

    files_before_rerun = set(Path(tmp_path).rglob("*"))
    assert (
        archive.extend(spark.createDataFrame([*initial_rows, late_row], SCHEMA))
        == second_revision
    )
    assert set(Path(tmp_path).rglob("*")) == files_before_rerun


def test_backfill_includes_late_rows_with_tied_arrival_times_and_exact_duplicates(
    spark, tmp_path
):
    duplicated_row = (1, timestamp_at(0), ADDITION, 8, 1, 1, timestamp_at(5))
    movements = [
        duplicated_row,
        (1, timestamp_at(1), DRAW, 3, 2, 0, timestamp_at(5)),
        duplicated_row,
        (1, timestamp_at(2), DRAW, 1, 3, 0, timestamp_at(6)),
    ]
    archive = LedgerArchive(spark, str(tmp_path))
    for row_count in (1, 2, 4):
        revision = archive.extend(spark.createDataFrame(movements[:row_count], SCHEMA))
        assert to_sorted_tuples(
            archive.read(), *LEDGER_COLUMNS
        ) == compute_reference_ledger(movements[:row_count])
        assert (
            archive.extend(spark.createDataFrame(movements[:row_count], SCHEMA))
            == revision
        )
