"""Top-N ranking for reports."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from frostline.functions.columns import ColumnOrName


def get_top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[ColumnOrName], top_n: int
) -> DataFrame:
    """Return the first ``top_n`` rows of each group, with their 1-based rank in ``place``.

    Spark applies the rank limit before the shuffle, so even a very large group shuffles only a few rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_cols = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("place"), *other_cols).where(
        F.col("place") <= top_n
    )
