"""Top-N ranking. Each task keeps its local top rows, so only those are shuffled."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, row_number


def top_n(df: DataFrame, n: int, *order_by: Column | str) -> DataFrame:
    """Return the top `n` rows, ranked from 1 in a leading `place` column."""
    rank = row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(n).select(rank.alias("place"), "*")


def top_n_per_group(
    df: DataFrame, group_col: str, n: int, *order_by: Column | str
) -> DataFrame:
    """Return the top `n` rows per group, ranked from 1 in a `place` column after `group_col`."""
    rank = row_number().over(Window.partitionBy(group_col).orderBy(*order_by))
    other_columns = [name for name in df.columns if name != group_col]
    return df.select(group_col, rank.alias("place"), *other_columns).filter(
        col("place") <= n
    )
