import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from frostline.llm.components import connected_components
from frostline.llm.queries import near_duplicate_groups
from frostline.llm.simhash import SimHash
from frostline.llm.tables import read_table
from tests.llm.support import table
from tests.support import plan_of, create_isolated_session, to_sorted_tuples


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def find_connected_components(nodes, edges):
    component_ids = {node: node for node in nodes}
    changed = True
    while changed:
        changed = False
        for src, dst in edges:
            if component_ids[src] != component_ids[dst]:
                component_ids[src] = component_ids[dst] = min(
                    component_ids[src], component_ids[dst]
                )
                changed = True
    return component_ids


def find_near_duplicate_pairs(fingerprints, max_distance):
    values = np.array(fingerprints, np.uint64)
    return np.argwhere(
        np.bitwise_count(values[:, None] ^ values) <= max_distance
    ).tolist()


def test_groups_match_brute_force_comparison(spark, corpus, corpus_dir):
    ids = [doc["doc_id"] for doc in corpus]
    fingerprints = [compute_reference_fingerprint(doc["text"]) for doc in corpus]
    component_ids = find_connected_components(
        ids, [(ids[i], ids[j]) for i, j in find_near_duplicate_pairs(fingerprints, 3)]
    )
    expected = sorted(
        (doc_id, f"{value:016x}", component_ids[doc_id])
        for doc_id, value in zip(ids, fingerprints)
    )
    assert len(set(component_ids.values())) < len(set(fingerprints)) < len(ids)
    assert to_sorted_tuples(near_duplicate_groups(spark, corpus_dir)) == expected


@pytest.mark.parametrize(
    "settings",
    [
        SimHash(),
        SimHash(block_size=4),
        SimHash(parts=1),
        SimHash(max_distance=0),
        SimHash(max_distance=7, parts=4),
    ],
)
def test_neighbours_are_exactly_the_pairs_within_max_distance(spark, settings):
    rng = random.Random(3)
    values = {0, 2**64 - 1, 2**63, rng.getrandbits(64)}
    while len(values) < 250:
        values.add(
            rng.choice(sorted(values))
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    values = sorted(values)
    signed_values = np.array(values, np.uint64).view(np.int64).tolist()
    df = spark.createDataFrame(
        [(value,) for value in signed_values * 2], "fingerprint long"
    )
    actual_pairs = {
        (row.node, neighbour)
        for row in settings.neighbours(df).collect()
        for neighbour in row.neighbours
    }
    reference_pairs = [
        (signed_values[i], signed_values[j])
        for i, j in find_near_duplicate_pairs(values, settings.max_distance)
    ]
    assert actual_pairs == {(high, low) for high, low in reference_pairs if high > low}


def test_skewed_anchor_is_split_into_bounded_blocks(spark):
    skewed_df = spark.range(2000).select(
        F.col("id").alias("fingerprint"),
        F.lit(0).alias("part"),
        F.lit(0).alias("anchor"),
    )
    joined_df = SimHash(block_size=100)._meet(skewed_df, skewed_df)
    sizes_df = joined_df.groupBy("block", "lane").agg(
        F.count("*").alias("visitors"), F.max(F.size("residents")).alias("held")
    )
    sizes = np.array(to_sorted_tuples(sizes_df, "visitors", "held"))
    assert sizes.max() < 150 and sizes.prod(axis=1).sum() == 2000 * 2000


def test_connected_components_merges_chain_and_star_graphs_across_tasks(spark):
    rng = random.Random(5)
    nodes = rng.sample(range(-5000, 5000), 900)
    edges = [
        *zip(nodes[:150], nodes[1:151]),
        *((nodes[200], node) for node in nodes[201:500]),
    ]
    edges += [tuple(rng.choices(nodes[500:], k=2)) for _ in range(250)]
    rng.shuffle(edges)
    session = create_isolated_session(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 5}
    )
    adjacency_df = session.createDataFrame(
        [(src, [dst]) for src, dst in edges], "node long, neighbours array<long>"
    )
    expected = [
        (node, root)
        for node, root in sorted(find_connected_components(nodes, edges).items())
        if node != root
    ]
    assert to_sorted_tuples(connected_components(adjacency_df)) == expected


def test_deduplicate_keeps_one_row_per_group_and_preserves_columns(spark):
    rows = [(5, "a b c d"), (3, "A  b\nc D"), (3, "A  b\nc D"), (None, "a b c d")]
    rows += [(3, "x y"), (None, "z"), (8, None), (9, "")]
    docs_df = table(
        spark, "documents", [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    docs_df = docs_df.withColumns(
        {
            name: F.create_map(F.lit("a"), F.lit(1))
            for name in ("key", "place", "root", "a.b")
        }
    )
    deduplicated_df = SimHash().deduplicate(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_sorted_tuples(deduplicated_df, "doc_id", "text") == [
        (None, "z"),
        (3, "A  b\nc D"),
        (3, "x y"),
        (8, None),
    ]
    groups = to_sorted_tuples(SimHash().groups(docs_df), "doc_id", "component_id")
    assert groups == [
        (None, None),
        (None, 3),
        (3, 3),
        (3, 3),
        (3, 3),
        (5, 3),
        (8, 8),
        (9, 8),
    ]


def test_deduplicate_shuffles_text_column_once(spark, sample_dir):
    session = create_isolated_session(
        spark, {"spark.sql.autoBroadcastJoinThreshold": -1}
    )
    plan = plan_of(SimHash().deduplicate(read_table(session, sample_dir, "documents")))
    assert len(re.findall(r"\) Exchange\nInput .*\btext#", plan)) == 1
