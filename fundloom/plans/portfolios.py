"""Portfolio analyses computed from cleaned holdings. A *snapshot* is one scheme's portfolio on a given date."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import exact_sum
from fundloom.operators.joins import join_summary
from fundloom.operators.similarity import (
    cluster_near_duplicates,
    compute_overlap_within_groups,
)

SNAPSHOT_KEYS = ("amfi_code", "portfolio_date")

# Minimum Jaccard similarity between two portfolios' stock sets for them to count as near-duplicates.
NEAR_DUPLICATE_THRESHOLD = Fraction(7, 10)


def _stock_weights(holdings: DataFrame) -> DataFrame:
    """Sum lot weights into one ``weight`` per snapshot and stock, treating null weights as 0."""
    weight = exact_sum(F.coalesce("weight_pct", F.lit(0.0)))
    return holdings.groupBy(*SNAPSHOT_KEYS, "stock_symbol").agg(weight.alias("weight"))


def _latest_stock_weights(holdings: DataFrame) -> DataFrame:
    """Return stock weights for each scheme's latest snapshot. Lots and duplicates are aggregated before the join."""
    latest_dates = holdings.groupBy("amfi_code").agg(
        F.max("portfolio_date").alias("portfolio_date")
    )
    return join_summary(
        _stock_weights(holdings), latest_dates, SNAPSHOT_KEYS, "left_semi"
    )


def holdings_changes(holdings: DataFrame) -> DataFrame:
    """Compute turnover and entered, exited and retained stock counts between each scheme's consecutive snapshots.

    Only retained stocks need comparing, and a window partitioned by scheme and stock identifies them. The other
    metrics are derived from the two snapshots' totals, so no step joins or sorts all of a scheme's rows.
    """
    weight = F.col("weight")
    prev_weight = F.col("earlier_weight")
    stock_window = Window.partitionBy("amfi_code", "stock_symbol").orderBy(
        "portfolio_date"
    )
    by_last_seen = (
        _stock_weights(holdings)
        .withColumn("last_seen", F.lag("portfolio_date").over(stock_window))
        .withColumn("earlier_weight", F.lag(weight).over(stock_window))
        .groupBy(*SNAPSHOT_KEYS, "last_seen")
        .agg(
            F.count("*").alias("stocks"),
            F.sum(F.abs(weight)).alias("gross"),
            F.sum(
                F.abs(weight) + F.abs(prev_weight) - F.abs(weight - prev_weight)
            ).alias("unmoved"),
        )
    )
    scheme_window = Window.partitionBy("amfi_code").orderBy("portfolio_date")
    snapshots = (
        by_last_seen.groupBy(*SNAPSHOT_KEYS)
        .agg(
            F.sum("stocks").alias("stocks"),
            F.sum("gross").alias("gross"),
            F.max(F.struct("last_seen", "stocks", "unmoved")).alias("most_recent"),
        )
        .withColumn(
            "previous",
            F.lag(F.struct("portfolio_date", "stocks", "gross")).over(scheme_window),
        )
        .filter(F.col("previous").isNotNull())
    )
    has_retained_stocks = F.col("most_recent.last_seen") == F.col(
        "previous.portfolio_date"
    )
    retained_count = F.when(has_retained_stocks, F.col("most_recent.stocks")).otherwise(
        0
    )
    unchanged_weight = F.when(
        has_retained_stocks, F.col("most_recent.unmoved")
    ).otherwise(0.0)
    return snapshots.select(
        *SNAPSHOT_KEYS,
        F.col("previous.portfolio_date").alias("previous_date"),
        (F.col("stocks") - retained_count).alias("entered_count"),
        (F.col("previous.stocks") - retained_count).alias("exited_count"),
        retained_count.alias("kept_count"),
        F.round(
            (F.col("gross") + F.col("previous.gross") - unchanged_weight) / 2, 6
        ).alias("turnover_pct"),
    )


def portfolio_overlap(holdings: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute shared stock count and weight for each pair of overlapping latest portfolios within a fund house."""
    weights = _latest_stock_weights(holdings)
    pairs = compute_overlap_within_groups(
        weights, "amfi_code", "stock_symbol", "weight", funds, "fund_house"
    )
    return pairs.toDF("fund_house", "code_a", "code_b", "common_stocks", "overlap_pct")


def near_duplicate_portfolios(
    holdings: DataFrame, threshold: Fraction = NEAR_DUPLICATE_THRESHOLD
) -> DataFrame:
    """Cluster schemes whose latest portfolios are near-duplicates, directly or transitively, across fund houses.

    Each cluster is identified by its lowest AMFI code. A scheme with no near-duplicates forms a singleton cluster.
    """
    stocks = _latest_stock_weights(holdings).select("amfi_code", "stock_symbol")
    clusters = cluster_near_duplicates(
        stocks, "amfi_code", "stock_symbol", threshold
    ).withColumnRenamed("root", "group_code")
    cluster_sizes = clusters.groupBy("group_code").agg(F.count("*").alias("group_size"))
    return join_summary(clusters, cluster_sizes, ["group_code"]).select(
        "amfi_code", "group_code", "group_size"
    )
