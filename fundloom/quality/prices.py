"""Detect price spikes and reconcile vendor metrics against prices."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.generators import explode_named_values
from fundloom.operators.series import unbounded_frame
from fundloom.plans import performance
from fundloom.warehouse.cleaning import parsed_value
from fundloom.warehouse.schema import FACT_PERFORMANCE

# Vendor metrics, all in percent, that can be recomputed from NAVs and index closes.
VENDOR_METRIC_COLUMNS = (
    "return_1yr_pct",
    "return_3yr_pct",
    "benchmark_3yr_pct",
    "std_dev_ann_pct",
    "max_drawdown_pct",
)
SPIKE_FACTOR = 3.0


def find_price_spikes(nav_df: DataFrame, factor: float = SPIKE_FACTOR) -> DataFrame:
    """Return NAVs at least ``factor`` times above or below those of both adjacent trading days.

    A misplaced decimal point gives a valid price that passes cleaning, and one such day dominates a scheme's
    volatility, drawdown and correlations. A permanent level shift, such as a unit split, is not flagged.
    """
    return _with_adjacent_navs(nav_df).filter(_is_spike(factor))


def vendor_figure_gaps(
    raw_performance_df: DataFrame,
    nav_df: DataFrame,
    funds_df: DataFrame,
    indices_df: DataFrame,
    risk_years: int = 3,
) -> DataFrame:
    """Compare each registered scheme's vendor metrics with those recomputed from prices, and report the ``gap``.

    Returns run up to the scheme's latest NAV date, ``as_of``. Volatility and drawdown cover the preceding
    ``risk_years`` and exclude days flagged by ``find_price_spikes``, so price typos are not attributed to the vendor.
    ``spike_days`` counts the days excluded from that period.

    Takes the vendor's raw rows so that an unparseable return appears as null instead of as a reported 0.
    """
    latest_date = F.max("date").over(
        unbounded_frame(Window.partitionBy("amfi_code").orderBy("date"))
    )
    with_cutoff_df = _with_adjacent_navs(nav_df).withColumn(
        "since", F.add_months(latest_date, -12 * risk_years)
    )
    recent_df = with_cutoff_df.filter(F.col("date") >= F.col("since"))
    is_spike = _is_spike(SPIKE_FACTOR)
    valid_nav_df = recent_df.filter(~is_spike).select(*nav_df.columns)
    derived_df = (
        performance.trailing_returns(nav_df, funds_df, indices_df)
        .join(performance.risk_ratios(valid_nav_df), "amfi_code")
        .join(performance.max_drawdown(valid_nav_df), "amfi_code")
        .join(
            recent_df.groupBy("amfi_code").agg(
                F.count_if(is_spike).alias("spike_days")
            ),
            "amfi_code",
        )
    )
    vendor_columns = [
        parsed_value(FACT_PERFORMANCE, name).alias(name)
        for name in VENDOR_METRIC_COLUMNS
    ]
    joined_df = derived_df.join(
        raw_performance_df.select(
            "amfi_code", F.struct(*vendor_columns).alias("vendor")
        ),
        "amfi_code",
    )
    metric_pairs = {
        name: F.array(f"vendor.{name}", name) for name in VENDOR_METRIC_COLUMNS
    }
    unpivoted_df = joined_df.select(
        "amfi_code",
        "as_of",
        "spike_days",
        explode_named_values(metric_pairs, "figure", "pair"),
    )
    reported = F.col("pair")[0]
    derived = F.col("pair")[1]
    return unpivoted_df.withColumns(
        {"reported": reported, "derived": derived, "gap": reported - derived}
    ).drop("pair")


def _with_adjacent_navs(nav_df: DataFrame) -> DataFrame:
    window = Window.partitionBy("amfi_code").orderBy("date")
    return nav_df.withColumns(
        {
            "previous_nav": F.lag("nav").over(window),
            "next_nav": F.lead("nav").over(window),
        }
    )


def _is_spike(factor: float) -> Column:
    nav = F.col("nav")
    previous_nav = F.col("previous_nav")
    next_nav = F.col("next_nav")
    is_outlier = (nav >= F.greatest(previous_nav, next_nav) * factor) | (
        nav * factor <= F.least(previous_nav, next_nav)
    )
    return previous_nav.isNotNull() & next_nav.isNotNull() & is_outlier
