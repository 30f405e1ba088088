"""Return and risk metrics derived from prices, for comparison with those supplied by the rating vendor.

``observed_navs`` has one NAV per scheme and trading day. Gaps are not forward-filled, because that would add
zero-return days and understate risk.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import rounded_sum, has_multiple_values
from fundloom.operators import series
from fundloom.operators.joins import join_summary
from fundloom.operators.ranking import with_descending_rank
from fundloom.plans.flows import signed_amount
from fundloom.plans.prices import observed_closes

TRADING_DAYS_PER_YEAR = 252
_ANNUALISATION_FACTOR = math.sqrt(TRADING_DAYS_PER_YEAR)


def _select_benchmarks(funds: DataFrame) -> DataFrame:
    return funds.select("amfi_code", F.col("benchmark").alias("index_name"))


def _lookback_date(years: int) -> Column:
    return F.add_months("as_of", -12 * years)


def _annual_return_pct(end_price_col: str, start_price_col: str, years: int) -> Column:
    return (F.pow(F.col(end_price_col) / F.col(start_price_col), 1 / years) - 1) * 100


def trailing_returns(
    observed_navs: DataFrame, funds: DataFrame, indices: DataFrame
) -> DataFrame:
    """Compute each scheme's one- and three-year CAGR and its benchmark's three-year CAGR, as of its latest NAV date.

    Dates without a price use the most recent earlier price, with no staleness limit.
    """
    with_as_of = observed_navs.withColumn(
        "as_of", F.max("date").over(Window.partitionBy("amfi_code"))
    )
    nav_exprs = [
        F.max_by(
            "nav", F.when(F.col("date") <= _lookback_date(years), F.col("date"))
        ).alias(f"nav_{years}")
        for years in (0, 1, 3)
    ]
    closes = observed_closes(indices)
    schemes = (
        with_as_of.groupBy("amfi_code", "as_of")
        .agg(*nav_exprs)
        .join(_select_benchmarks(funds), "amfi_code")
    )
    index_end_dates = closes.groupBy("index_name").agg(F.max("date").alias("index_end"))
    schemes = join_summary(schemes, index_end_dates, ["index_name"], "left")
    daily_closes = series.forward_fill_daily(closes, "index_name", "date").select(
        "index_name", "date", "close_value"
    )
    for years in (0, 3):
        lookups = schemes.withColumn("day", F.least(_lookback_date(years), "index_end"))
        schemes = lookups.join(
            daily_closes.toDF("index_name", "day", f"close_{years}"),
            ["index_name", "day"],
            "left",
        )
    return schemes.select(
        "amfi_code",
        "as_of",
        _annual_return_pct("nav_0", "nav_1", 1).alias("return_1yr_pct"),
        _annual_return_pct("nav_0", "nav_3", 3).alias("return_3yr_pct"),
        _annual_return_pct("close_0", "close_3", 3).alias("benchmark_3yr_pct"),
    )


def risk_ratios(observed_navs: DataFrame) -> DataFrame:
    """Compute annualised volatility, Sharpe ratio and Sortino ratio per scheme, assuming a zero risk-free rate."""
    daily_return = F.col("change")
    moments = (
        observed_navs.withColumn(
            "change", series.pct_change("nav", "amfi_code", "date")
        )
        .groupBy("amfi_code")
        .agg(
            F.count(daily_return).alias("return_count"),
            F.avg(daily_return).alias("mean"),
            F.when(has_multiple_values(daily_return), F.stddev_samp(daily_return))
            .otherwise(0.0)
            .alias("deviation"),
            F.sqrt(
                F.avg(
                    F.when(daily_return >= 0, 0.0).otherwise(
                        daily_return * daily_return
                    )
                )
            ).alias("downside"),
        )
    )
    scale = F.when(F.col("return_count") >= 2, _ANNUALISATION_FACTOR)
    return moments.select(
        "amfi_code",
        "return_count",
        (scale * F.col("deviation") * 100).alias("std_dev_ann_pct"),
        (scale * F.try_divide("mean", "deviation")).alias("sharpe_ratio"),
        (scale * F.try_divide("mean", "downside")).alias("sortino_ratio"),
    )


def max_drawdown(observed_navs: DataFrame) -> DataFrame:
    """Compute each scheme's maximum drawdown, with its peak, trough and recovery dates."""
    window = Window.partitionBy("amfi_code").orderBy("date")
    nav, nav_date = F.col("nav"), F.col("date")
    drawdowns = (
        observed_navs.withColumn(
            "peak", F.max(nav).over(series.cumulative_frame(window))
        )
        .withColumn("drawdown", (nav / F.col("peak") - 1) * 100)
        .withColumn(
            "worst",
            F.min(F.struct("drawdown", "date", "peak")).over(
                series.unbounded_frame(window)
            ),
        )
    )
    has_drawdown = F.col("worst.drawdown") < 0
    at_peak_level = has_drawdown & (nav >= F.col("worst.peak"))
    return drawdowns.groupBy("amfi_code").agg(
        F.min("drawdown").alias("max_drawdown_pct"),
        F.min(F.when(at_peak_level, nav_date)).alias("peak_date"),
        F.min(F.when(has_drawdown, F.col("worst.date"))).alias("trough_date"),
        F.min(F.when(at_peak_level & (nav_date > F.col("worst.date")), nav_date)).alias(
            "recovery_date"
        ),
    )


def alpha_beta(
    observed_navs: DataFrame, funds: DataFrame, indices: DataFrame, min_returns: int = 3
) -> DataFrame:
    """Compute annualised alpha, beta and tracking error against each scheme's benchmark, on dates both have prices."""
    prices = observed_navs.join(_select_benchmarks(funds), "amfi_code").join(
        observed_closes(indices), ["index_name", "date"]
    )
    nav_return = F.col("own")
    index_return = F.col("market")
    returns = prices.select(
        "amfi_code",
        "index_name",
        series.pct_change("nav", "amfi_code", "date").alias("own"),
        series.pct_change("close_value", "amfi_code", "date").alias("market"),
    )
    regression_stats = returns.groupBy("amfi_code", "index_name").agg(
        F.count(nav_return).alias("return_count"),
        F.when(
            has_multiple_values(index_return),
            F.regr_intercept(nav_return, index_return) * TRADING_DAYS_PER_YEAR * 100,
        ).alias("alpha_pct"),
        F.when(
            has_multiple_values(index_return), F.regr_slope(nav_return, index_return)
        ).alias("beta"),
        (F.stddev_samp(nav_return - index_return) * _ANNUALISATION_FACTOR * 100).alias(
            "tracking_error_pct"
        ),
    )
    return regression_stats.filter(F.col("return_count") >= min_returns)


def scorecard(
    funds: DataFrame,
    navs: DataFrame,
    transactions: DataFrame,
    performance: DataFrame,
    holdings: DataFrame,
) -> DataFrame:
    """Summarise all fact tables into one row per registered scheme, ranked by three-year return within sub-category.

    Each fact table is aggregated to one row per scheme before joining, so schemes with a large share of the
    transactions do not skew the joins.
    """
    scheme_performance = funds.select("amfi_code", "scheme_name", "sub_category").join(
        performance.select("amfi_code", "aum_crore", "return_3yr_pct"),
        "amfi_code",
        "left",
    )
    latest_navs = navs.groupBy("amfi_code").agg(
        F.max_by("nav", "date").alias("latest_nav")
    )
    flows = transactions.groupBy("amfi_code").agg(
        F.count_distinct("investor_id").alias("investor_count"),
        rounded_sum(signed_amount()).alias("net_inflow_inr"),
    )
    snapshots = holdings.groupBy("amfi_code", "portfolio_date").agg(
        F.count_distinct("stock_symbol").alias("stocks")
    )
    stock_counts = snapshots.groupBy("amfi_code").agg(
        F.max_by("stocks", "portfolio_date").alias("stock_count")
    )
    summary = with_descending_rank(
        scheme_performance, ["sub_category"], "return_3yr_pct", "peer_rank"
    )
    for metrics in (latest_navs, flows, stock_counts):
        summary = summary.join(metrics, "amfi_code", "left")
    return summary.fillna(
        {"investor_count": 0, "net_inflow_inr": 0.0, "stock_count": 0}
    ).select(
        "amfi_code",
        "scheme_name",
        "sub_category",
        "latest_nav",
        "investor_count",
        "net_inflow_inr",
        "stock_count",
        "aum_crore",
        "return_3yr_pct",
        F.col("peer_rank").cast("int"),
    )
