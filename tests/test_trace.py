"""Tests that batch tracing allocates draws to additions in FIFO order and splits only hot warehouse keys."""

from collections import Counter
from itertools import chain, repeat
from random import Random

import pytest

from frostline.operators.ledger import compute_ledger
from frostline.operators.movements import ADDITION, DRAW
from frostline.operators.supply import TRACE_COLUMNS, trace_batches
from frostline.session import HOT_KEY_ROWS
from tests.support import (
    timestamp_at,
    plan_of,
    create_isolated_session,
    to_sorted_tuples,
)

SCHEMA = """warehouse_id BIGINT, ts TIMESTAMP_NTZ, kind INT, quantity INT, message_id BIGINT, slot INT,
            hospital_id BIGINT, factory_id BIGINT, batch_id BIGINT"""


def build_ledger(spark, movements):
    return compute_ledger(spark.createDataFrame(movements, SCHEMA), keep=TRACE_COLUMNS)


def compute_reference_allocations(ledger_df):
    rows = ledger_df.where("applied").orderBy("seq").collect()
    allocations = Counter()

    def expand_to_units(warehouse_id, kind, *columns):
        matching_rows = (
            row for row in rows if (row.warehouse_id, row.kind) == (warehouse_id, kind)
        )
        return [
            [row[name] for name in ("seq", *columns)]
            for row in matching_rows
            for _ in range(row.quantity)
        ]

    for warehouse_id in {row.warehouse_id for row in rows}:
        added_units = chain(
            expand_to_units(warehouse_id, ADDITION, "factory_id", "batch_id"),
            repeat([None] * 3),
        )
        for (draw_seq, hospital_id), (addition_seq, factory_id, batch_id) in zip(
            expand_to_units(warehouse_id, DRAW, "hospital_id"), added_units
        ):
            allocations[
                warehouse_id, draw_seq, addition_seq, hospital_id, factory_id, batch_id
            ] += 1
    return [(*key, quantity) for key, quantity in allocations.items()]


@pytest.mark.parametrize("hot_key_rows", [80, 10_000])
def test_hot_and_cold_keys_match_reference_with_nulls_and_duplicates(
    spark, hot_key_rows
):
    random_choice = Random(5).choice
    movements = [
        (
            random_choice([1] * 12 + [2, 3, 4, None]),
            random_choice([timestamp_at(i // 3)] * 9 + [None]),
            random_choice([ADDITION, DRAW, DRAW]),
            random_choice([2, 4, 4, 6, 7, 0, -2, None]),
            i,
            0,
            *(random_choice([i, None]) for _ in range(3)),
        )
        for i in range(400)
    ]
    ledger_df = build_ledger(
        create_isolated_session(spark, {HOT_KEY_ROWS.key: hot_key_rows}),
        movements + movements[::7],
    )
    assert Counter(to_sorted_tuples(trace_batches(ledger_df))) == Counter(
        compute_reference_allocations(ledger_df)
    )


@pytest.mark.parametrize(
    "changes", [[601, *[-3] * 250], [1, -2000, *[3] * 250], [5, -5] * 125]
)
def test_hot_key_is_materialized_once_and_partitioned_without_splitting_allocations(
    skew_spark, changes
):
    movements = [
        (
            1,
            timestamp_at(i),
            ADDITION if change > 0 else DRAW,
            abs(change),
            i,
            0,
            i,
            7,
            i,
        )
        for i, change in enumerate(changes)
    ]
    ledger_df = build_ledger(skew_spark, movements)
    allocations_df = trace_batches(ledger_df)
    assert Counter(to_sorted_tuples(allocations_df)) == Counter(
        compute_reference_allocations(ledger_df)
    )
    assert len({path.rpartition("/")[0] for path in allocations_df.inputFiles()}) == 1


def test_cold_keys_are_shuffled_once(spark):
    allocations_df = trace_batches(
        build_ledger(spark, [(1, timestamp_at(0), ADDITION, 5, 1, 1, None, 7, 1000)])
    )
    assert plan_of(allocations_df).count(") Exchange") == 1
    assert to_sorted_tuples(allocations_df) == []


def test_empty_ledger_has_no_allocations(spark):
    assert to_sorted_tuples(trace_batches(build_ledger(spark, []))) == []
