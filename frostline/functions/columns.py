"""General column helpers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    return F.col(column) if isinstance(column, str) else column


def evaluate_once(column: Column) -> Column:
    """Prevent an expensive expression from being inlined into downstream filters and projections.

    Catalyst does not move expressions across a generator, and this one yields exactly one row per input row.
    """
    return F.explode(F.array(column))


def filter_not_null(df: DataFrame, column_name: str) -> DataFrame:
    """Drop rows where an expensive derived column, such as a parsed timestamp, is null, evaluating it only once."""
    return df.withColumn(column_name, evaluate_once(F.col(column_name))).where(
        F.isnotnull(column_name)
    )


def total(column: ColumnOrName, condition: Column | None = None) -> Column:
    """Sum a column, optionally filtered by ``condition``, returning 0 instead of null when there are no values."""
    values = (
        as_column(column) if condition is None else F.when(condition, as_column(column))
    )
    return F.coalesce(F.sum(values), F.lit(0))


def last_not_null(column: ColumnOrName, position: Column) -> Column:
    """Aggregate to the last non-null value, ordered by ``position``."""
    return F.max_by(column, F.when(F.isnotnull(column), position))


def first_not_null(column: ColumnOrName, position: Column) -> Column:
    """Aggregate to the first non-null value, ordered by ``position``."""
    return F.min_by(column, F.when(F.isnotnull(column), position))


def is_finite(column: ColumnOrName) -> Column:
    """Check that a value is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(column) < float("inf")
