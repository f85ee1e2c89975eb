import math

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from frostline.llm.pivot_search import BlockSearch, build_index
from frostline.llm.queries import nearest_vectors
from frostline.llm.queries_sql import NEAREST_VECTORS
from tests.llm.support import read_rows, write_corpus
from tests.support import assert_same_rows, to_sorted_tuples


def make_vectors_df(spark, rows):
    return spark.createDataFrame(rows, "vec_id long, vector array<long>").coalesce(2)


def brute_force_knn(queries, rows, k):
    hits = []
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(hits)


def test_nearest_vectors_matches_reference_sql(spark, sample_dir, tmp_path):
    rows = read_rows(sample_dir, "embeddings")
    base_vector = rows[0]["embedding"]
    edge_cases = [
        None,
        [None, *base_vector[1:]],
        [math.nan, *base_vector[1:]],
        [*base_vector[1:], -math.inf],
        [0.0] * 64,
        *[base_vector] * 30,
    ]
    rows += [
        {"vec_id": -20 * i, "embedding": embedding}
        for i, embedding in enumerate(edge_cases, 1)
    ]
    folder = write_corpus(tmp_path, embeddings=rows)
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/embeddings.parquet").create_view(
            "embeddings"
        )
        assert_same_rows(
            nearest_vectors(spark, folder).toArrow(),
            connection.sql(NEAREST_VECTORS).to_arrow_table(),
        )


@pytest.mark.parametrize("spread", [3, 1000, 10**9])
def test_search_is_exact_with_multiple_blocks_ties_and_large_values(spark, spread):
    rows = list(
        enumerate(
            np.random.default_rng(spread).integers(-spread, spread, (3000, 3)).tolist()
        )
    )
    index = build_index(
        make_vectors_df(spark, rows), pivots=8, sample_rows=50, block_rows=1000
    )
    hits = index.search(make_vectors_df(spark, rows[::60]), 7, block_queries=20)
    assert to_sorted_tuples(hits) == brute_force_knn(rows[::60], rows, 7)


def test_bounds_prune_most_dot_products_on_clustered_vectors(spark):
    rng = np.random.default_rng(0)
    centroids = rng.normal(size=(40, 32))
    centroids *= 500 / np.linalg.norm(centroids, axis=1, keepdims=True)
    rows = list(
        enumerate(
            (centroids[rng.integers(40, size=4000)] + rng.normal(size=(4000, 32)))
            .astype(int)
            .tolist()
        )
    )
    index = build_index(make_vectors_df(spark, rows))
    search = BlockSearch(index.space, index.table.toArrow())
    hits = search.top(make_vectors_df(spark, rows[:10]).toArrow(), 5, exclude_self=True)
    assert hits["vec_id"].to_pylist() == [
        vec_id for _, _, vec_id, _ in brute_force_knn(rows[:10], rows, 5)
    ]
    assert search.scored < 0.1 * 10 * len(rows)


def test_search_handles_ragged_duplicate_and_invalid_vectors(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (2, [3]), (3, []), (4, [-1, 1, 5])]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, (None, [9]), (5, None), (6, [1, None]), (7, [2**40])]
    )
    vectors_df = vectors_df.withColumns(
        {name: F.lit("mine") for name in ("block", "score", "rank")}
    )
    assert to_sorted_tuples(
        build_index(vectors_df).search(vectors_df, 20)
    ) == brute_force_knn(dict(valid_rows).items(), valid_rows, 20)


def test_external_query_can_reuse_indexed_id_and_have_more_dimensions(spark):
    index = build_index(make_vectors_df(spark, [(1, [2]), (2, [1])]))
    assert to_sorted_tuples(
        index.search(make_vectors_df(spark, [(1, [700, 9])]), 1, exclude_self=False)
    ) == [(1, 1, 1, 1400)]
