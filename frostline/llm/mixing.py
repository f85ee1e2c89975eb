"""Resample a corpus to target weights by allocating a token budget over a domain, language and source hierarchy.

Each node splits its budget among its children by weight. A child that cannot fill its allocation within the epoch
limit is capped at its capacity, and the shortfall is redistributed to its siblings. Only the shortfall they cannot
cover goes to the siblings of its ancestors. Each leaf then samples its documents epoch by epoch, with a different
seeded order per epoch, up to and including the document that fills its budget.
"""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from frostline.llm.expressions import lookup, unique_column_name
from frostline.sources.storage import materialize

HIERARCHY_LEVELS = ["domain", "lang", "source"]

# Prefix lengths of the ``draw`` hash, used to narrow down a partial epoch's cutoff before comparing documents.
_PREFIX_BITS = (8, 16)


@dataclass(frozen=True)
class Mixture:
    """Data mixture configuration. Weights are relative among siblings and default to 1; 0 excludes a whole branch.

    Language and source weights are keyed by name, or by a path such as ``web/en/forum`` to target a single branch.
    ``domains`` is either a source-to-domain mapping or the name of a domain column; missing domains fall back to
    ``default_domain``. The budget is ``total_tokens``, which defaults to the corpus token count. Each leaf is sampled
    for at most ``max_epochs`` epochs.
    """

    domains: Mapping[str, str] | str = field(default_factory=dict)
    domain_weights: Mapping[str, float] = field(default_factory=dict)
    language_weights: Mapping[str, float] = field(default_factory=dict)
    source_weights: Mapping[str, float] = field(default_factory=dict)
    default_domain: str = "web"
    total_tokens: int | None = None
    max_epochs: float = 2
    seed: int = 0

    def mix(self, docs: DataFrame, tokens: Column | str = "n_tokens") -> DataFrame:
        """Return one row per sampled copy, adding ``domain``, zero-based ``epoch`` and ``draw`` (in-epoch sort key).

        ``docs`` must have ``doc_id``, ``lang`` and ``source``; ``tokens`` gives each document's token count. Documents
        are never truncated, so a leaf may exceed its budget by less than one document. A null language or source is
        treated as an empty string, and a null or negative token count as 0. Leaves with no tokens are excluded, and
        empty input returns no rows. Rows in a leaf that share an ID, including null, are sampled together. Existing
        columns with the output names are overwritten; all others pass through.

        Planning shuffles only keys and token counts. The number of copies is then computed per document.
        """
        plan_col_name = unique_column_name(docs, "leaf")
        leaf_plan = F.col(plan_col_name)
        plan_df = self.plan(docs, tokens).select(F.struct("*").alias(plan_col_name))
        in_partial_epoch = (
            self._draw(leaf_plan["full_epochs"]) <= leaf_plan["last_draw"]
        )
        num_copies = leaf_plan["full_epochs"] + F.when(in_partial_epoch, 1).otherwise(0)
        return (
            docs.join(
                plan_df,
                [leaf_plan[level] == value for level, value in self._path().items()],
            )
            .where(num_copies > 0)
            .withColumn("domain", leaf_plan["domain"])
            .withColumn("epoch", F.explode(F.sequence(F.lit(0), num_copies - 1)))
            .withColumn("draw", self._draw(F.col("epoch")))
            .drop(plan_col_name)
        )

    def resample(self, docs: DataFrame, tokens: Column | str = "n_tokens") -> DataFrame:
        """Return the rows sampled by ``mix``, preserving the original schema and values of ``docs``."""
        row_col_name = unique_column_name(docs, "row")
        return self.mix(docs.withColumn(row_col_name, F.struct("*")), tokens).select(
            f"{row_col_name}.*"
        )

    def plan(self, docs: DataFrame, tokens: Column | str = "n_tokens") -> DataFrame:
        """Compute each leaf's ``available`` tokens, ``budget``, ``full_epochs`` and partial-epoch ``last_draw``."""
        token_count = F.greatest(tokens, F.lit(0)).cast("long").alias("n_tokens")
        token_counts_df = materialize(
            docs.select(
                *(value.alias(level) for level, value in self._path().items()),
                "doc_id",
                token_count,
            )
        )
        leaves_df = materialize(
            token_counts_df.groupBy(*HIERARCHY_LEVELS).agg(
                F.sum("n_tokens").alias("available")
            )
        )
        budgets_df = materialize(
            self._budgets(leaves_df)
            .select(
                *HIERARCHY_LEVELS,
                "available",
                F.round("budget").cast("long").alias("budget"),
            )
            .withColumn("full_epochs", F.expr("budget div available"))
        )
        return materialize(
            budgets_df.join(
                self._last_draws(token_counts_df, budgets_df), HIERARCHY_LEVELS, "left"
            )
        )

    def _budgets(self, leaves_df: DataFrame) -> DataFrame:
        """Aggregate capacity bottom-up, then allocate the token budget top-down."""
        level_dfs = []
        nodes_df = leaves_df.withColumn(
            "capacity", F.col("available") * float(self.max_epochs)
        )
        for depth in range(len(HIERARCHY_LEVELS), 0, -1):
            nodes_df = nodes_df.withColumn("weight", self._weight(depth)).where(
                "weight > 0 AND capacity > 0"
            )
            level_dfs.append(nodes_df)
            nodes_df = nodes_df.groupBy(*HIERARCHY_LEVELS[: depth - 1]).agg(
                F.sum("capacity").alias("capacity")
            )

        total_budget = (
            leaves_df.agg(F.sum("available")).first()[0]
            if self.total_tokens is None
            else self.total_tokens
        )
        allocated_df = _allocate_budget(
            level_dfs.pop().withColumn("budget", F.lit(float(total_budget or 0))), []
        )
        for depth in range(1, len(HIERARCHY_LEVELS)):
            parent_keys = HIERARCHY_LEVELS[:depth]
            allocated_df = _allocate_budget(
                level_dfs.pop().join(
                    allocated_df.select(*parent_keys, "budget"), parent_keys
                ),
                parent_keys,
            )
        return allocated_df

    def _last_draws(
        self, token_counts_df: DataFrame, budgets_df: DataFrame
    ) -> DataFrame:
        """Find each partial epoch's cutoff by summing tokens over narrowing hash buckets, avoiding a full leaf sort."""
        partial_epochs_df = budgets_df.withColumn(
            "wanted", F.col("budget") % F.col("available")
        ).where("wanted > 0")
        hashed_df = candidates_df = token_counts_df.join(
            partial_epochs_df, HIERARCHY_LEVELS
        ).withColumn("last_draw", self._draw(F.col("full_epochs")))
        for bits in _PREFIX_BITS:
            bucket = F.shiftright("last_draw", 64 - bits)
            cutoff_buckets_df = materialize(
                _find_budget_cutoffs(
                    candidates_df.withColumn("bucket", bucket), "bucket"
                )
            )
            candidates_df = (
                hashed_df.drop("wanted")
                .withColumn("bucket", bucket)
                .join(cutoff_buckets_df, [*HIERARCHY_LEVELS, "bucket"])
            )
        return _find_budget_cutoffs(candidates_df, "last_draw").drop("wanted")

    def _path(self) -> dict[str, Column]:
        lang, source = (F.coalesce(name, F.lit("")) for name in HIERARCHY_LEVELS[1:])
        domain = (
            F.col(self.domains)
            if isinstance(self.domains, str)
            else lookup(self.domains, source)
        )
        return {
            "domain": F.coalesce(domain, F.lit(self.default_domain)),
            "lang": lang,
            "source": source,
        }

    def _weight(self, depth: int) -> Column:
        weights = (self.domain_weights, self.language_weights, self.source_weights)[
            depth - 1
        ]
        keys = F.concat_ws("/", *HIERARCHY_LEVELS[:depth]), F.col(
            HIERARCHY_LEVELS[depth - 1]
        )
        return F.coalesce(*(lookup(weights, key) for key in keys), F.lit(1.0))

    def _draw(self, epoch: Column) -> Column:
        return F.xxhash64(F.lit(self.seed), epoch.cast("long"), "doc_id")


def _allocate_budget(children_df: DataFrame, parent_keys: list[str]) -> DataFrame:
    """Replace the parent's ``budget`` with each child's water-filling allocation, ``min(capacity, rate * weight)``.

    Children saturate in order of capacity per unit weight. Each child's candidate rate assumes that all earlier
    children are saturated. No candidate exceeds the rate that exhausts the budget and one equals it, so the maximum
    candidate is the correct rate.
    """
    sibling_window = Window.partitionBy(*parent_keys)
    asc_window = sibling_window.orderBy(
        F.col("capacity") / F.col("weight"), HIERARCHY_LEVELS[len(parent_keys)]
    )
    desc_window = sibling_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(),
        F.desc(HIERARCHY_LEVELS[len(parent_keys)]),
    )
    preceding_capacity = F.sum("capacity").over(asc_window) - F.col("capacity")
    rates_df = children_df.withColumn(
        "rate",
        (F.col("budget") - preceding_capacity) / F.sum("weight").over(desc_window),
    )
    return rates_df.withColumn(
        "budget",
        F.least("capacity", F.max("rate").over(sibling_window) * F.col("weight")),
    )


def _find_budget_cutoffs(df: DataFrame, key: str) -> DataFrame:
    """Find the ``key`` at which each leaf's cumulative tokens reach ``wanted``, and the tokens needed from that key."""
    totals_df = df.groupBy(*HIERARCHY_LEVELS, "wanted", key).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy(*HIERARCHY_LEVELS).orderBy(key)
    ) - F.col("n_tokens")
    remaining_df = totals_df.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining_df.where("wanted BETWEEN 1 AND n_tokens").select(
        *HIERARCHY_LEVELS, key, "wanted"
    )
