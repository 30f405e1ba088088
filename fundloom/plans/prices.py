"""Daily price series of schemes and indices.

``observed_navs`` has one NAV per scheme and trading day; ``filled_navs`` has one per scheme and calendar day.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import is_positive
from fundloom.operators import series
from fundloom.operators.correlation import correlation_within_groups


def daily_returns(navs: DataFrame) -> DataFrame:
    """Compute each scheme's NAV and return per calendar day. The return is null on the first day and 0 on filled days.

    ``navs`` may be observed or forward-filled. Returns are computed before gap filling, in the same sorted pass.
    """
    with_returns = navs.withColumn(
        "daily_return", series.pct_change("nav", "amfi_code", "date")
    )
    daily_return = F.when(
        F.col("date") == F.col("source_date"), F.col("daily_return")
    ).otherwise(0.0)
    filled_navs = series.forward_fill_daily(with_returns, "amfi_code", "date")
    return filled_navs.select(
        "amfi_code", "date", "nav", daily_return.alias("daily_return")
    )


def series_coverage(observed_navs: DataFrame) -> DataFrame:
    """Summarise each scheme's date range, NAV range and number of days that need filling."""
    gap_days = (
        F.datediff(
            "date", F.lag("date").over(Window.partitionBy("amfi_code").orderBy("date"))
        )
        - 1
    )
    return (
        observed_navs.withColumn("gap", F.coalesce(gap_days, F.lit(0)))
        .groupBy("amfi_code")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.count("*").alias("observed_days"),
            F.sum("gap").alias("filled_days"),
            F.max("gap").alias("longest_gap_days"),
            F.min("nav").alias("min_nav"),
            F.max("nav").alias("max_nav"),
        )
    )


def rolling_stats(filled_navs: DataFrame) -> DataFrame:
    """Compute the 30-day mean NAV, 52-week high and low, and 365-day return per scheme and day."""
    window_30d = (
        Window.partitionBy("amfi_code")
        .orderBy("date")
        .rowsBetween(-29, Window.currentRow)
    )
    return series.with_rolling_range(
        filled_navs, "amfi_code", "date", "nav", 365
    ).select(
        "amfi_code",
        "date",
        F.avg("nav").over(window_30d).alias("avg_nav_30d"),
        F.col("rolling_high").alias("high_365d"),
        F.col("rolling_low").alias("low_365d"),
        (series.pct_change("nav", "amfi_code", "date", 365) * 100).alias(
            "return_365d_pct"
        ),
    )


def observed_closes(indices: DataFrame) -> DataFrame:
    """Deduplicate to one close per index and trading day, dropping days with no positive close or conflicting ones."""
    valid_closes = indices.filter(is_positive(F.col("close_value")))
    return series.deduplicate_consistent_values(
        valid_closes, ["index_name", "date"], "close_value"
    )


def filled_closes(indices: DataFrame) -> DataFrame:
    """Fill each index to every calendar day in its date range, recording the fill method in ``fill_kind``.

    Days without a valid close are forward-filled, or backward-filled at the start of the series.
    """
    cleaned = indices.withColumn(
        "close_value", F.when(is_positive(F.col("close_value")), F.col("close_value"))
    )
    unique_close = F.when(F.col("low") == F.col("high"), F.col("low"))
    ranges = series.aggregate_value_range(
        cleaned, ["index_name", "date"], "close_value"
    )
    daily = series.densify_daily(
        ranges.select("index_name", "date", unique_close.alias("observed")),
        "index_name",
        "date",
    )
    candidates = daily.withColumns(
        {
            "forward": series.forward_fill("observed", "index_name", "date"),
            "backward": series.backward_fill("observed", "index_name", "date"),
        }
    )
    kinds = ("observed", "forward", "backward")
    fill_kind = F.coalesce(
        *[F.when(F.col(kind).isNotNull(), kind) for kind in kinds], F.lit("none")
    )
    return candidates.select(
        "index_name",
        "date",
        F.coalesce(*kinds).alias("close_value"),
        fill_kind.alias("fill_kind"),
    )


def house_return_correlation(navs: DataFrame, funds: DataFrame) -> DataFrame:
    """Correlate daily returns for each pair of schemes in the same fund house with at least two overlapping days."""
    pairs = correlation_within_groups(
        daily_returns(navs), "amfi_code", "date", "daily_return", funds, "fund_house"
    )
    return pairs.withColumnsRenamed({"key_a": "code_a", "key_b": "code_b"})
