"""A hot key is cut into even, contiguous blocks, and running values do not notice the cuts."""

from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from frostline.operators import hot_keys
from frostline.operators.hot_keys import BLOCK, split_hot_keys
from frostline.operators.timeline import Timeline
from frostline.session import HOT_KEY_ROWS
from tests.support import plan_of, create_isolated_session, to_sorted_tuples


@pytest.fixture
def skewed(spark):
    """30,000 rows, of which key 0 has a third and the others about twenty each."""
    rows = create_isolated_session(spark, {HOT_KEY_ROWS.key: 2000}).range(30_000)
    return rows.selectExpr(
        "if(id % 3 = 0, 0, 1 + id % 997) AS key", "xxhash64(id) AS position"
    )


def test_blocks_are_small_and_follow_the_order(skewed):
    rows = to_sorted_tuples(split_hot_keys(skewed, ["key"], ["position"]).rows)
    assert [row[:2] for row in rows] == to_sorted_tuples(skewed)
    assert {block for key, _, block in rows if key != 0} == {0}
    hot_blocks = [block for key, _, block in rows if key == 0]
    assert hot_blocks == sorted(hot_blocks)
    assert max(Counter(hot_blocks).values()) < 1000


def test_a_flood_of_copies_is_spread_out(skewed):
    blocks = split_hot_keys(
        skewed.withColumn("position", F.lit(7)), ["key"], ["position"]
    )
    sizes = [size for _, size in blocks.hot_rows.groupBy(BLOCK).count().collect()]
    assert sum(sizes) == 10_000
    assert max(sizes) < 1000


def test_blocks_grow_rather_than_outnumber_their_bound(skewed, monkeypatch):
    monkeypatch.setattr(hot_keys, "MAX_BLOCKS", 5)
    blocks = split_hot_keys(skewed, ["key"], ["position"])
    assert 1 < blocks.hot_rows.select(BLOCK).distinct().count() <= 10


def test_a_hot_key_is_found_however_well_it_compresses(skewed, tmp_path):
    skewed.withColumns({"key": F.lit(0), "position": F.lit(0)}).coalesce(
        1
    ).write.parquet(str(tmp_path / "tiny"))
    assert split_hot_keys(
        skewed.sparkSession.read.parquet(str(tmp_path / "tiny")), ["key"], ["position"]
    ).has_hot_keys


def test_even_keys_stay_whole(skewed):
    assert not split_hot_keys(
        skewed.where("key > 0"), ["key"], ["position"]
    ).has_hot_keys


def test_running_values_equal_a_walk_along_each_key(skew_spark):
    random = Random(3)
    rows = [
        (
            random.choice(["hot"] * 30 + ["", "rare"]),
            position,
            random.choice([None] * 9 + [random.randint(-9, 9)]),
        )
        for position in range(500)
    ]
    timeline = Timeline.of(
        skew_spark.createDataFrame(rows, "key STRING, place INT, value INT"),
        ["key"],
        ["place"],
    )
    assert timeline.blocks.has_hot_keys

    def known(key, first, last):
        return [
            value
            for other, place, value in rows
            if other == key and first <= place <= last and value is not None
        ]

    walks = {
        timeline.running_sum: lambda key, place: (
            sum(known(key, 0, place)) if known(key, 0, place) else None
        ),
        timeline.previous: lambda key, place: [None, *known(key, 0, place - 1)][-1],
        timeline.previous_max: lambda key, place: max(
            known(key, 0, place - 1), default=None
        ),
        timeline.fill_forward: lambda key, place: [None, *known(key, 0, place)][-1],
        timeline.fill_backward: lambda key, place: [
            *known(key, place, len(rows)),
            None,
        ][0],
    }
    for method, walk in walks.items():
        expected = sorted((key, place, walk(key, place)) for key, place, _ in rows)
        assert (
            to_sorted_tuples(
                method(result=F.col("value")).rows, "key", "place", "result"
            )
            == expected
        ), method.__name__


def test_filling_both_ways_takes_one_sort_and_crosses_long_gaps(spark):
    rows = spark.range(12_000).selectExpr(
        "0 AS key", "id AS place", "if(id % 5000 = 0, id, NULL) AS value"
    )
    filled = (
        Timeline.of(rows, ["key"], ["place"])
        .fill_forward(last=F.col("value"))
        .fill_backward(next=F.col("value"))
        .rows
    )
    gaps = filled.groupBy("last", "next").count().where("count > 1")
    assert to_sorted_tuples(gaps) == [
        (0, 5000, 4999),
        (5000, 10_000, 4999),
        (10_000, None, 1999),
    ]
    assert plan_of(filled).count(") Sort") == 1
