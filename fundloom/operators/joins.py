"""Joins on skewed keys, planned so that adaptive query execution (AQE) can split the skewed partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_summary(
    df: DataFrame, summary_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``df`` to an aggregate with one row per key, without sending all rows of a skewed key to one task.

    Spark would reuse the aggregate's partitioning for the join, which prevents AQE from splitting skewed partitions.
    Repartitioning the summary removes that restriction. It also gives AQE the summary's actual size, so that a
    small one is broadcast.
    """
    return df.join(summary_df.repartition(F.xxhash64(*keys)), list(keys), how)


def join_without_broadcast(
    df: DataFrame, exploded_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join ``df`` to an exploded DataFrame, such as a gap-filled series.

    The planner cannot estimate the row count after an explode and might broadcast a table that is too large. A
    sort-merge join does not need either side to fit in memory, and AQE splits its skewed partitions.
    """
    return df.join(exploded_df.hint("merge"), list(keys), how)
