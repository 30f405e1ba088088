"""Operators for long-format time series, with one row per series and date.

Windows are partitioned by series. This is safe even on skewed raw data, because ``deduplicate_consistent_values``
first aggregates duplicates, starting within each input split, and leaves each series at most one row per calendar day.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from fundloom.functions.dates import month_sequence
from fundloom.functions.numbers import growth_pct
from fundloom.operators.sizing import aggregate_skewed


def aggregate_value_range(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    earlier: DataFrame | None = None,
    partition: Column | None = None,
) -> DataFrame:
    """Return the minimum (``low``) and maximum (``high``) value per key. They are equal if no values conflict.

    ``earlier`` is a previous result to merge in. ``partition`` sets the output partitioning; see ``aggregate_skewed``.
    """
    aggs = (F.min("low").alias("low"), F.max("high").alias("high"))
    inputs = {"low": F.col(value_col), "high": F.col(value_col)}
    return aggregate_skewed(
        df.select(*keys, value_col),
        keys,
        *aggs,
        inputs=inputs,
        earlier=earlier,
        partition=partition
    )


def drop_conflicting_ranges(ranges: DataFrame, value_col: str) -> DataFrame:
    """Keep the ``aggregate_value_range`` rows where ``low`` equals ``high``, returning that value as ``value_col``."""
    return (
        ranges.filter(F.col("low") == F.col("high"))
        .withColumnRenamed("low", value_col)
        .drop("high")
    )


def deduplicate_consistent_values(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Deduplicate to one row per key, dropping keys with conflicting values."""
    return drop_conflicting_ranges(
        aggregate_value_range(df, keys, value_col), value_col
    )


def forward_fill_daily(
    df: DataFrame, key: str, date_col: str, source_date_col: str = "source_date"
) -> DataFrame:
    """Forward-fill the missing calendar days in each series, recording the original date in ``source_date_col``.

    Each gap is filled by exploding the preceding row, which avoids a calendar join and a second sort.
    """
    return explode_gap_days(
        df.withColumn("_gap", count_gap_days([key], date_col)),
        date_col,
        "_gap",
        source_date_col,
    )


def count_gap_days(keys: Sequence[Column | str], date_col: str) -> Column:
    """Count the missing days between each row and the next in its series. The last row gets 0."""
    return F.coalesce(
        F.datediff(
            F.lead(date_col).over(Window.partitionBy(*keys).orderBy(date_col)), date_col
        )
        - 1,
        F.lit(0),
    )


def explode_gap_days(
    df: DataFrame, date_col: str, gap_col: str, source_date_col: str = "source_date"
) -> DataFrame:
    """Repeat each row for the next ``gap_col`` days, with no shuffle. ``source_date_col`` holds the original date."""
    # The explicit step makes a duplicate date raise an error instead of producing a descending sequence.
    days = F.sequence(
        F.unix_date(source_date_col),
        F.unix_date(source_date_col) + F.col(gap_col),
        F.lit(1),
    )
    exploded = df.withColumn(source_date_col, F.col(date_col)).withColumn(
        date_col, F.explode(days)
    )
    return exploded.withColumn(date_col, F.date_from_unix_date(date_col)).drop(gap_col)


def densify_daily(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Add a row of nulls for each missing day between the first and last dates of a series."""
    is_original = F.col(date_col) == F.col("_source")
    columns = [
        (
            name
            if name in (key, date_col)
            else F.when(is_original, F.col(name)).alias(name)
        )
        for name in df.columns
    ]
    return forward_fill_daily(df, key, date_col, "_source").select(*columns)


def densify_monthly(
    df: DataFrame, key: str, month_col: str, value_col: str
) -> DataFrame:
    """Add a zero-valued row for each missing month between the first and last months of a series."""
    next_month = F.lead(month_col).over(Window.partitionBy(key).orderBy(month_col))
    spans = df.withColumn(
        "_until", F.coalesce(F.add_months(next_month, -1), F.col(month_col))
    )
    exploded = spans.withColumn(
        "_month", F.explode(month_sequence(F.col(month_col), F.col("_until")))
    )
    filled_value = F.when(
        F.col("_month") == F.col(month_col), F.col(value_col)
    ).otherwise(0)
    return exploded.select(
        key, F.col("_month").alias(month_col), filled_value.alias(value_col)
    )


def cumulative_frame(window: WindowSpec) -> WindowSpec:
    """Return the frame from the start of the partition to the current row, which Spark evaluates in a single pass."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def unbounded_frame(window: WindowSpec) -> WindowSpec:
    """Return the whole-partition frame. Keeping the ordering lets it share a sort with the window's other frames."""
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def forward_fill(value_col: str, key: str, order_col: str) -> Column:
    """Return the last non-null value at or before each row in its series."""
    return F.last(value_col, ignorenulls=True).over(
        cumulative_frame(Window.partitionBy(key).orderBy(order_col))
    )


def backward_fill(value_col: str, key: str, order_col: str) -> Column:
    """Return the first non-null value at or after each row in its series. A reverse sort avoids a quadratic frame."""
    return F.last(value_col, ignorenulls=True).over(
        cumulative_frame(Window.partitionBy(key).orderBy(F.desc(order_col)))
    )


def pct_change(value_col: str, key: str, order_col: str, periods: int = 1) -> Column:
    """Return the fractional change from ``periods`` rows earlier in the series."""
    return (
        F.try_divide(
            F.col(value_col),
            F.lag(value_col, periods).over(Window.partitionBy(key).orderBy(order_col)),
        )
        - 1
    )


def with_lag_growth(
    df: DataFrame, keys: Sequence[str], order_col: str, value_col: str, periods: int
) -> DataFrame:
    """Add ``previous``, the value lagged by ``periods`` rows, and ``growth_pct`` relative to it."""
    lagged = df.withColumn(
        "previous",
        F.lag(value_col, periods).over(Window.partitionBy(*keys).orderBy(order_col)),
    )
    return lagged.withColumn(
        "growth_pct", growth_pct(F.col(value_col), F.col("previous"))
    )


def with_rolling_range(
    df: DataFrame, key: str, date_col: str, value_col: str, days: int
) -> DataFrame:
    """Add ``rolling_high`` and ``rolling_low`` over the current and previous ``days - 1`` days of a gapless series.

    Spark recomputes a sliding frame for every row. Instead, the series is split into blocks of the frame's length, so
    each frame is a suffix of one block plus a prefix of the next and can be computed from their running extrema
    (van Herk, 1992). The cost is independent of ``days``.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    suffix_frame = cumulative_frame(
        Window.partitionBy(key, "_block").orderBy(F.desc(date_col))
    )
    suffix_cols = {
        "_tail_high": F.max(value_col).over(suffix_frame),
        "_tail_low": F.min(value_col).over(suffix_frame),
    }
    blocked = df.withColumn(
        "_block", F.floor(F.unix_date(date_col) / days)
    ).withColumns(suffix_cols)
    # Putting the block first in the struct resets the running min/max in each block, so prefixes need no extra sort.
    prefix_high = F.max(F.struct("_block", value_col)).over(cumulative_frame(window))[
        value_col
    ]
    prefix_low = F.min(F.struct(-F.col("_block"), F.isnull(value_col), value_col)).over(
        cumulative_frame(window)
    )[value_col]

    def get_suffix_extremum(suffix_col: str, agg_expr: Column) -> Column:
        # Use an expanding window where the frame would start before the series does.
        expanding = F.when(
            F.row_number().over(window) < days, agg_expr.over(cumulative_frame(window))
        )
        return expanding.otherwise(F.lag(suffix_col, days - 1).over(window))

    rolling_cols = {
        "rolling_high": F.greatest(
            prefix_high, get_suffix_extremum("_tail_high", F.max(value_col))
        ),
        "rolling_low": F.least(
            prefix_low, get_suffix_extremum("_tail_low", F.min(value_col))
        ),
    }
    return blocked.withColumns(rolling_cols).drop("_block", *suffix_cols)
