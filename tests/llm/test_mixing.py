import random
from collections import defaultdict
from dataclasses import replace
from itertools import count

import pytest
import xxhash
from pyspark.sql import functions as F

from frostline.llm import presets
from frostline.llm.mixing import Mixture
from frostline.llm.queries import source_mixture
from tests.support import to_sorted_tuples

HIERARCHICAL_MIXTURE = Mixture(
    domains={"c": "books"}, domain_weights={"web": 3}, total_tokens=4000, max_epochs=1
)


def make_token_counts_df(spark, rows):
    return spark.createDataFrame(
        rows, "doc_id long, lang string, source string, n_tokens long"
    ).coalesce(2)


def draw(seed, epoch, doc_id):
    """Reproduce Spark's ``xxhash64(seed, epoch, doc_id)``, where each value's hash seeds the next."""
    state = 42
    for value, n_bytes in ((seed, 4), (epoch, 8), (doc_id, 8)):
        state = xxhash.xxh64_intdigest(
            value.to_bytes(n_bytes, "little", signed=True), state
        )
    return state - (state >> 63 << 64)


@pytest.mark.parametrize(
    "mixture, available, budgets",
    [
        pytest.param(
            HIERARCHICAL_MIXTURE,
            [9000, 9000, 9000, 9000],
            [750, 750, 1500, 1000],
            id="weights multiply down the tree",
        ),
        pytest.param(
            HIERARCHICAL_MIXTURE,
            [100, 9000, 9000, 9000],
            [100, 1400, 1500, 1000],
            id="a sibling source steps in first",
        ),
        pytest.param(
            HIERARCHICAL_MIXTURE,
            [100, 200, 9000, 9000],
            [100, 200, 2700, 1000],
            id="then a sibling language",
        ),
        pytest.param(
            HIERARCHICAL_MIXTURE,
            [100, 200, 300, 9000],
            [100, 200, 300, 3400],
            id="then another domain",
        ),
        pytest.param(
            replace(HIERARCHICAL_MIXTURE, max_epochs=2.5),
            [10, 20, 30, 40],
            [25, 50, 75, 100],
            id="all run out",
        ),
        pytest.param(
            replace(HIERARCHICAL_MIXTURE, source_weights={"a": 0, "web/de/a": 2}),
            [9000] * 4,
            [0, 1500, 1500, 1000],
            id="by path",
        ),
    ],
)
def test_plan_allocates_expected_token_budgets(spark, mixture, available, budgets):
    leaves = [("en", "a"), ("en", "b"), ("de", "a"), ("en", "c")]
    docs = make_token_counts_df(
        spark, [(0, *leaf, tokens) for leaf, tokens in zip(leaves, available)]
    )
    expected = sorted(
        (*leaf, budget) for leaf, budget in zip(leaves, budgets) if budget
    )
    assert to_sorted_tuples(mixture.plan(docs), "lang", "source", "budget") == expected


@pytest.mark.parametrize("seed", [0, 7])
def test_samples_each_leaf_in_epoch_and_hash_order_until_budget_is_met(spark, seed):
    rng = random.Random(seed)
    sources = rng.choices("abc", [30, 3, 1], k=60_000)
    rows = [
        (doc_id, rng.choice(["en", "de"]), source, rng.randrange(50))
        for doc_id, source in enumerate(sources)
    ]
    mixture = replace(
        HIERARCHICAL_MIXTURE, total_tokens=600_000, max_epochs=3.5, seed=seed
    )
    docs = make_token_counts_df(spark, rows)
    expected = []
    for lang, source, remaining_tokens in to_sorted_tuples(
        mixture.plan(docs), "lang", "source", "budget"
    ):
        leaf_rows = [row for row in rows if row[1:3] == (lang, source)]
        candidates = (
            (epoch, row)
            for epoch in count()
            for row in sorted(leaf_rows, key=lambda row: draw(seed, epoch, row[0]))
        )
        while remaining_tokens > 0:
            epoch, row = next(candidates)
            expected.append((row[0], epoch))
            remaining_tokens -= row[3]
    assert to_sorted_tuples(
        mixture.mix(docs.repartition(5)), "doc_id", "epoch"
    ) == sorted(expected)


def test_reads_domains_from_column(spark):
    docs = make_token_counts_df(
        spark, [(doc_id, "en", "a", 1) for doc_id in range(200)]
    )
    docs = docs.withColumn("domain", F.when(F.col("doc_id") < 100, "code"))
    mixed_df = Mixture(
        domains="domain", domain_weights={"code": 4}, total_tokens=50
    ).mix(docs)
    assert to_sorted_tuples(mixed_df.groupBy("domain").count()) == [
        ("code", 40),
        ("web", 10),
    ]


def test_resample_handles_nulls_duplicates_and_column_name_collisions(spark):
    docs = make_token_counts_df(
        spark,
        [
            (1, None, None, 10),
            (1, None, None, 10),
            (None, "", "", 10),
            (3, "en", "a", None),
        ],
    )
    docs = docs.withColumns(
        {name: F.lit("mine") for name in ("domain", "epoch", "leaf", "row", "budget")}
    )
    mixed_df = Mixture(total_tokens=60).resample(docs)
    assert mixed_df.columns == docs.columns
    assert (
        to_sorted_tuples(mixed_df, "doc_id", "domain", "epoch")
        == [(None, "mine", "mine")] * 2 + [(1, "mine", "mine")] * 4
    )


def test_source_mixture_token_shares_match_domain_weights(spark, corpus, sample_dir):
    encode = presets.load_training_vocabulary().encoder()
    tokens_by_doc = {
        doc["doc_id"]: len(encode(doc["text"])) for doc in corpus if doc["doc_id"] >= 0
    }
    tokens_by_domain = defaultdict(int)
    for doc_id, domain, n_tokens in to_sorted_tuples(
        source_mixture(spark, sample_dir), "doc_id", "domain", "n_tokens"
    ):
        assert n_tokens == tokens_by_doc[doc_id]
        tokens_by_domain[domain] += n_tokens
    total_tokens = sum(tokens_by_domain.values())
    assert 1 <= total_tokens / sum(tokens_by_doc.values()) < 1.15
    assert {
        name: tokens / total_tokens for name, tokens in tokens_by_domain.items()
    } == pytest.approx(presets.MIXTURE.domain_weights, abs=0.02)
