"""Grouped aggregations. All of them use map-side partial aggregation, so skewed keys add no extra cost."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicate rows."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def scalar_aggregate(df: DataFrame, agg_expr: Column) -> Column:
    """Return a global aggregate as a scalar subquery, avoiding a join or an unpartitioned window."""
    return df.agg(agg_expr).scalar()


def drop_nulls(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this filter is pushed down to the scan."""
    return reduce(lambda acc, name: acc.filter(F.col(name).isNotNull()), columns, df)


def value_counts(df: DataFrame, columns: Sequence[str], count_col: str) -> DataFrame:
    """Count rows per distinct combination of ``columns``, excluding combinations that contain a null."""
    return drop_nulls(df, columns).groupBy(*columns).agg(F.count("*").alias(count_col))


def value_share(df: DataFrame, column: str, count: str) -> DataFrame:
    """Count rows per non-null value and add ``share_pct``, the percentage of non-null rows to one decimal place."""
    counts = value_counts(df, [column], count)
    return counts.withColumn(
        "share_pct",
        F.round(F.col(count) * 1000 / scalar_aggregate(counts, F.sum(count))) / 10,
    )


def filter_unique_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the rows whose key occurs exactly once."""
    non_key_aggs = [
        F.any_value(name).alias(name) for name in df.columns if name not in keys
    ]
    counts = df.groupBy(*keys).agg(F.count("*").alias("_copies"), *non_key_aggs)
    return counts.filter(F.col("_copies") == 1).select(*df.columns)


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their ``count``."""
    return df.groupBy(*keys).count().filter(F.col("count") > 1)


def latest_per_group(
    df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str]
) -> DataFrame:
    """Return the maximum ``order_col`` and each column's latest non-null value per group. Ties take the largest."""
    latest = [
        F.max(F.when(F.col(name).isNotNull(), F.struct(order_col, name)))[name].alias(
            name
        )
        for name in columns
    ]
    return df.groupBy(*keys).agg(F.max(order_col).alias(order_col), *latest)


def top_k(df: DataFrame, order_col: str, k: int, tiebreak_col: str) -> DataFrame:
    """Return the top ``k`` rows by descending ``order_col``, nulls last, then by ascending ``tiebreak_col``."""
    return df.orderBy(F.desc_nulls_last(order_col), tiebreak_col).limit(k)


def lowest_keys(df: DataFrame, key: str, n: int) -> DataFrame:
    """Return the ``n`` smallest distinct values of ``key``."""
    return df.select(key).distinct().orderBy(key).limit(n)


def top_n_and_rest(
    totals: DataFrame, label_col: str, value_col: str, n: int, rest_label: str
) -> DataFrame:
    """Assign a 1-based ``rank`` to the ``n`` largest totals and sum any others into one row with rank ``n + 1``.

    ``totals`` must have one row per label. A label that happens to equal ``rest_label`` is ranked like any other.
    """
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last(value_col), label_col))
    top_labels = top_k(totals, value_col, n, label_col).select(
        label_col, rank.alias("rank")
    )
    ranked = totals.join(F.broadcast(top_labels), label_col, "left")
    output_label = F.when(F.col("rank").isNull(), rest_label).otherwise(
        F.col(label_col)
    )
    grouped = ranked.groupBy(
        F.coalesce("rank", F.lit(n + 1)).alias("rank"), output_label.alias(label_col)
    )
    return grouped.agg(F.sum(value_col).alias(value_col))


def cross_join_dates(df: DataFrame, dates_df: DataFrame, date_col: str) -> DataFrame:
    """Cross join ``df`` with the distinct dates in ``dates_df``. The date range bounds the collected array's size."""
    with_dates = df.withColumn(
        "_days", scalar_aggregate(dates_df, F.collect_set(date_col))
    )
    return with_dates.withColumn(date_col, F.explode("_days")).drop("_days")


def pivot_by_date(
    df: DataFrame, index_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Pivot to one row per ``index_col`` and one column per date, both ascending. Expects one input row per cell."""
    labelled = df.withColumn(date_col, F.col(date_col).cast("string"))
    dates = labelled.agg(F.sort_array(F.collect_set(date_col))).first()[0]
    return (
        labelled.groupBy(index_col)
        .pivot(date_col, dates)
        .agg(F.max(value_col))
        .orderBy(index_col)
    )
