"""Skew-aware running aggregates over the ordered rows of each key, with hot keys split across tasks."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from frostline.functions.columns import first_not_null, last_not_null
from frostline.operators.hot_keys import BLOCK, Blocks, split_hot_keys

_THIS_ROW, _ROW_BEFORE = 0, -1

_RunningAggregate = Callable[[Column, WindowSpec, int], Column]


@dataclass(frozen=True)
class _Aggregator:
    """The three functions needed to compute a running aggregate across blocks.

    Attributes:
        running: The window function over ordered values, given the window spec and the frame's end offset.
        summary: The partial aggregate over a block's unordered values, given each row's sort key.
        merge: Combines the result within a row's block with the aggregate of the preceding blocks.
    """

    running: _RunningAggregate
    summary: Callable[[Column, Column], Column]
    merge: Callable[[Column, Column], Column]


def _make_running_aggregate(agg_func: Callable[[Column], Column]) -> _RunningAggregate:
    return lambda value, window, until: agg_func(value).over(
        window.rowsBetween(Window.unboundedPreceding, until)
    )


def _get_next_non_null(value: Column, window: WindowSpec, until: int) -> Column:
    """Return the next non-null value, using ``lead`` to avoid sorting the rows in reverse."""
    offset = F.lit(1)
    default = F.lit(None)
    ignore_nulls = F.lit(True)
    next_value = F.call_function("lead", value, offset, default, ignore_nulls).over(
        window
    )
    return F.coalesce(value, next_value) if until == _THIS_ROW else next_value


_SUM = _Aggregator(
    _make_running_aggregate(F.sum),
    lambda value, _: F.sum(value),
    lambda current, prior: F.coalesce(current + prior, current, prior),
)
_MAX = _Aggregator(
    _make_running_aggregate(F.max), lambda value, _: F.max(value), F.greatest
)
_LAST = _Aggregator(
    _make_running_aggregate(lambda value: F.last(value, ignorenulls=True)),
    last_not_null,
    F.coalesce,
)
_NEXT = _Aggregator(_get_next_non_null, first_not_null, F.coalesce)


@dataclass(frozen=True)
class Timeline:
    """Window functions over ``PARTITION BY keys ORDER BY order`` that run in parallel within a hot key.

    Each window method adds the columns named by its keyword arguments and returns a new timeline; all ignore nulls.
    Chained calls share one shuffle and one sort. Only hot-key rows are rescanned, to compute per-block aggregates.
    """

    blocks: Blocks

    @classmethod
    def of(
        cls,
        df: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        census: DataFrame | None = None,
        most_rows: int | None = None,
    ) -> "Timeline":
        """Create a timeline from a DataFrame. See ``split_hot_keys`` for the arguments."""
        return cls(split_hot_keys(df, keys, order, census, most_rows))

    @property
    def rows(self) -> DataFrame:
        return self.blocks.rows.drop(BLOCK)

    def where(self, condition: Column) -> "Timeline":
        """Filter the timeline; subsequent calls operate only on the matching rows."""
        return self._with_rows(self.blocks.rows.where(condition))

    def running_sum(self, **columns: Column) -> "Timeline":
        """Add the cumulative sum up to and including each row."""
        return self._accumulate(_SUM, columns, _THIS_ROW)

    def previous(self, **columns: Column) -> "Timeline":
        """Add the last non-null value before each row."""
        return self._accumulate(_LAST, columns, _ROW_BEFORE)

    def previous_max(self, **columns: Column) -> "Timeline":
        """Add the maximum value before each row."""
        return self._accumulate(_MAX, columns, _ROW_BEFORE)

    def fill_forward(self, **columns: Column) -> "Timeline":
        """Add the last non-null value at or before each row."""
        return self._accumulate(_LAST, columns, _THIS_ROW)

    def fill_backward(self, **columns: Column) -> "Timeline":
        """Add the first non-null value at or after each row."""
        return self._accumulate(_NEXT, columns, _THIS_ROW)

    def _with_rows(self, df: DataFrame) -> "Timeline":
        return Timeline(replace(self.blocks, rows=df))

    def _accumulate(
        self, aggregator: _Aggregator, columns: Mapping[str, Column], until: int
    ) -> "Timeline":
        blocks = self.blocks
        block_window = Window.partitionBy(*blocks.group).orderBy(*blocks.order)
        df = blocks.rows.withColumns(
            {
                name: aggregator.running(value, block_window, until)
                for name, value in columns.items()
            }
        )
        if not blocks.has_hot_keys:
            return self._with_rows(df)

        key_window = Window.partitionBy(*blocks.keys).orderBy(BLOCK)
        prior_blocks_df = (
            blocks.hot_rows.groupBy(*blocks.group)
            .agg(
                *(
                    aggregator.summary(value, F.struct(*blocks.order)).alias(name)
                    for name, value in columns.items()
                )
            )
            .withColumns(
                {
                    f"_earlier_{name}": aggregator.running(
                        F.col(name), key_window, _ROW_BEFORE
                    )
                    for name in columns
                }
            )
            .drop(*columns)
        )
        # Safe to broadcast: there is one row per block, so at most about MAX_BLOCKS rows.
        return self._with_rows(
            df.join(F.broadcast(prior_blocks_df), blocks.group, "left")
            .withColumns(
                {
                    name: aggregator.merge(F.col(name), F.col(f"_earlier_{name}"))
                    for name in columns
                }
            )
            .drop(*(f"_earlier_{name}" for name in columns))
        )
