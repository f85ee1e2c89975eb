"""Compute the exact opening stock of each block of a hot key without a sequential scan of its full history.

The actual stock is the prefix sum of all changes plus the units of the draws skipped so far. The prefix sum is an
aggregation, so the only unknown is the number of units skipped before each block:

1. Only a few opening stocks cause a draw in a block to hit zero stock. Each block independently lists these
   candidates with the units it would skip; any other opening stock skips nothing. The upper bound on what the
   preceding blocks can skip prunes nearly all candidates.
2. A *state* is a block paired with the cumulative units skipped by its end. It transitions to the next state at
   the first later block that has the implied opening stock as a candidate. These transitions form chains.
3. The actual history is the chain that starts with zero units skipped. Pointer doubling traverses it in a number
   of joins that is logarithmic in its length.

For example, the blocks (-5, +5) and (-5, -3) both open at a prefix sum of 0. Starting from 0, the first skips 5 units,
so the second actually opens at 5. That is one of its candidates, for which it skips 3 units, giving a total of 8.

No task processes more than one block of movements at a time, or more than one row per block.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, Window, WindowSpec
from pyspark.sql import functions as F

from frostline.functions.columns import total
from frostline.operators.hot_keys import BLOCK, Blocks
from frostline.operators.movements import is_draw, signed_quantity
from frostline.sources.storage import materialize

# Ledger entry columns: signed quantity, whether the entry is skipped at zero stock, and its event count.
CHANGE = "_change"
GUARDED = "_guarded"
EVENTS = "_events"


def with_effects(entries: DataFrame) -> DataFrame:
    """Add ``CHANGE``, ``GUARDED`` and ``EVENTS``. An entry with a non-null ``stock`` is a balance, not a movement."""
    return entries.withColumns(
        {
            CHANGE: F.coalesce("stock", signed_quantity()),
            GUARDED: F.isnull("stock") & is_draw(),
            EVENTS: F.coalesce("seq", F.lit(1)),
        }
    )


def compute_block_opening_balances(blocks: Blocks) -> DataFrame:
    """Return the opening ``seq`` and ``stock`` for each block of the hot keys."""
    keys = list(blocks.keys)
    unguarded_openings = materialize(_compute_unguarded_openings(blocks))
    initial_states = unguarded_openings.select(
        *keys, _build_state_struct(F.lit(0), F.lit(0).cast("long")).alias("state")
    ).distinct()
    transitions = _build_state_transitions(
        filter_reachable_skips(
            materialize(_compute_candidate_skips(blocks, unguarded_openings)), keys
        ),
        initial_states,
        keys,
    )
    reachable_states = _find_reachable_states(transitions, initial_states, keys).select(
        *keys, "state.*"
    )
    skipped = F.coalesce(
        F.last("skipped", ignorenulls=True).over(_preceding_blocks_window(keys)),
        F.lit(0),
    )
    return unguarded_openings.join(reachable_states, [*keys, BLOCK], "left").select(
        *keys, BLOCK, "seq", (F.col("plain_stock") + skipped).alias("stock")
    )


def compute_skips_by_opening_stock(
    changes: np.ndarray, guarded: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the opening stocks for which a sequence of entries skips a draw, and the total units skipped for each.

    Skipping a draw is equivalent to raising the opening stock by its quantity, so the next skipped draw is the first
    later one that hits zero stock from that higher opening. Pointer doubling sums the units along these chains.
    """
    net_outflow_after = -changes.cumsum()[guarded]
    net_outflow_before = net_outflow_after + changes[guarded]
    openings, first_draws, ranks = np.unique(
        net_outflow_before, return_index=True, return_inverse=True
    )

    num_draws = len(ranks)
    draw_indices = np.arange(len(ranks))
    sort_indices = np.argsort(ranks, kind="stable")
    positions = (ranks * num_draws + draw_indices)[sort_indices].searchsorted(
        openings.searchsorted(net_outflow_after) * num_draws + draw_indices, "right"
    )
    candidates = sort_indices[np.minimum(positions, num_draws - 1)]
    successors = np.append(
        np.where(
            (candidates > draw_indices)
            & (net_outflow_before[candidates] == net_outflow_after),
            candidates,
            num_draws,
        ),
        num_draws,
    )

    skipped_units = np.append(-changes[guarded], 0)
    while (successors < num_draws).any():
        skipped_units = skipped_units + skipped_units[successors]
        successors = successors[successors]
    return openings, skipped_units[first_draws]


def filter_reachable_skips(skips: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep rows where ``skipped`` is between the minimum and maximum total that the preceding blocks can skip."""
    skipped_units = F.col("leads_to.skipped") - F.col("skipped")
    preceding_window = _preceding_blocks_window(keys)
    bound_exprs = {
        "fewest": F.least(F.min(skipped_units), F.lit(0)),
        "most": F.greatest(F.max(skipped_units), F.lit(0)),
    }
    # Safe to broadcast: one row per block, so at most about MAX_BLOCKS rows.
    bounds = (
        skips.groupBy(*keys, BLOCK)
        .agg(*(column.alias(name) for name, column in bound_exprs.items()))
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in bound_exprs
            }
        )
    )
    return (
        skips.join(F.broadcast(bounds), [*keys, BLOCK])
        .where("skipped BETWEEN fewest AND most")
        .drop(*bound_exprs)
    )


def _preceding_blocks_window(keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*keys)
        .orderBy(BLOCK)
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _build_state_struct(block: Column, skipped: Column) -> Column:
    return F.struct(block.alias(BLOCK), skipped.alias("skipped"))


def _compute_unguarded_openings(blocks: Blocks) -> DataFrame:
    """Return each block's ``outflow`` and the event count, prefix sum and skipped-unit bounds of preceding blocks."""
    change, guarded = F.col(CHANGE), F.col(GUARDED)
    sum_exprs = {
        "seq": total(EVENTS),
        "plain_stock": total(change),
        "fewest_skipped": total(-change, guarded & (change > 0)),
        "most_skipped": total(-change, guarded & (change < 0)),
    }
    preceding_window = _preceding_blocks_window(blocks.keys)
    return (
        with_effects(blocks.hot_rows)
        .groupBy(*blocks.group)
        .agg(
            total(-change, change < 0).alias("outflow"),
            *(column.alias(name) for name, column in sum_exprs.items()),
        )
        .withColumns(
            {
                name: F.coalesce(F.sum(name).over(preceding_window), F.lit(0))
                for name in sum_exprs
            }
        )
    )


def _compute_candidate_skips(
    blocks: Blocks, unguarded_openings: DataFrame
) -> DataFrame:
    """For each block, return the prior ``skipped`` totals that make it skip a draw, with the resulting states."""
    group_cols = blocks.group
    order_cols = blocks.order

    def compute_block_skips(entries: pa.Table) -> pa.Table:
        entries = entries.sort_by(
            [(name, "ascending") for name in order_cols], null_placement="at_start"
        )
        openings, skipped_units = compute_skips_by_opening_stock(
            entries[CHANGE].to_numpy(), entries[GUARDED].to_numpy()
        )
        key_arrays = {
            name: pa.repeat(entries[name][0], len(skipped_units)) for name in group_cols
        }
        return pa.table({**key_arrays, "opening": openings, "units": skipped_units})

    # Safe to broadcast: ``unguarded_openings`` has one row per block, so at most about MAX_BLOCKS rows.
    stockout_candidates = unguarded_openings.where(
        "plain_stock + fewest_skipped <= outflow"
    )
    skipped = F.col("opening") - F.col("plain_stock")
    return (
        with_effects(blocks.hot_rows)
        .select(*group_cols, *order_cols, CHANGE, GUARDED)
        .join(F.broadcast(stockout_candidates), group_cols, "left_semi")
        .groupBy(*group_cols)
        .applyInArrow(
            compute_block_skips,
            f"{unguarded_openings.select(*group_cols).schema.toDDL()}, opening BIGINT, units BIGINT",
        )
        .join(F.broadcast(unguarded_openings), group_cols)
        .where(skipped.between(F.col("fewest_skipped"), F.col("most_skipped")))
        .select(
            *group_cols,
            skipped.alias("skipped"),
            _build_state_struct(F.col(BLOCK), skipped + F.col("units")).alias(
                "leads_to"
            ),
        )
    )


def _build_state_transitions(
    skips: DataFrame, initial_states: DataFrame, keys: list[str]
) -> DataFrame:
    """Return each non-terminal ``state`` with its ``next_state``."""
    states = (
        skips.select(*keys, "leads_to.*")
        .unionByName(initial_states.select(*keys, "state.*"))
        .distinct()
    )
    following_window = Window.partitionBy(*keys, "skipped").orderBy(F.desc(BLOCK))
    following_window = following_window.rangeBetween(Window.unboundedPreceding, -1)
    return (
        states.unionByName(skips, allowMissingColumns=True)
        .withColumn(
            "next_state", F.last("leads_to", ignorenulls=True).over(following_window)
        )
        .where("leads_to IS NULL AND next_state IS NOT NULL")
        .select(
            *keys,
            _build_state_struct(F.col(BLOCK), F.col("skipped")).alias("state"),
            "next_state",
        )
    )


def _find_reachable_states(
    transitions: DataFrame, initial_states: DataFrame, keys: list[str]
) -> DataFrame:
    """Return all states reachable from ``initial_states``. Each iteration doubles the visited path and the stride."""
    # Store reached states as transitions with a null source, so one join both extends the path and doubles the stride.
    transitions = transitions.unionByName(
        initial_states.withColumnRenamed("state", "next_state"),
        allowMissingColumns=True,
    )
    is_reached = F.isnull("state")
    reached_count = 0
    stride = 0.5
    while True:
        observation = Observation()
        transitions = materialize(
            transitions.observe(observation, F.count_if(is_reached).alias("reached"))
        )
        # An unfinished chain grows by a full stride, so less growth means that all chains have ended.
        if observation.get.get("reached", 0) - reached_count < stride:
            return transitions.where(is_reached).select(
                *keys, F.col("next_state").alias("state")
            )
        reached_count = observation.get["reached"]
        stride = 2 * stride
        first_hop = transitions.withColumnRenamed("next_state", "via")
        second_hop = transitions.withColumnRenamed("state", "via")
        transitions = (
            first_hop.join(second_hop, [*keys, "via"])
            .drop("via")
            .unionByName(transitions.where(is_reached))
        )
