"""The sixteen exploratory analyses. Each returns the data for one chart and excludes rows with null labels."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import period_label
from fundloom.functions.numbers import exact_sum
from fundloom.operators import grouping
from fundloom.operators.correlation import correlation_matrix
from fundloom.operators.ranking import compute_box_plot_stats
from fundloom.plans.flows import filter_sip_transactions
from fundloom.plans.prices import daily_returns

# Market regimes annotated on the NAV chart, with inclusive start and end dates.
MARKET_REGIMES = {
    "2023 Bull Run": (date(2023, 4, 1), date(2023, 12, 31)),
    "2024 Correction": (date(2024, 5, 15), date(2024, 6, 15)),
}
# Months annotated on the folio chart.
FOLIO_MILESTONES = (date(2022, 1, 1), date(2023, 10, 1), date(2025, 12, 1))
# Risk grades shown on the Sharpe ratio chart, in display order.
CHARTED_RISK_GRADES = ("Low", "Moderate", "High")


def aum_latest_by_year(aum: DataFrame) -> DataFrame:
    """Return the latest non-null AUM and scheme count per fund house and year, resolving each column independently."""
    metrics = ["aum_lakh_crore", "aum_crore", "num_schemes"]
    return grouping.latest_per_group(
        aum.withColumn("year", F.year("date")), ["fund_house", "year"], "date", metrics
    )


def sip_inflow_trend(sip_inflows: DataFrame) -> DataFrame:
    """Return industry-wide monthly SIP inflows, flagging every month that equals the all-time high."""
    is_peak = F.col("sip_inflow_crore") == grouping.scalar_aggregate(
        sip_inflows, F.max("sip_inflow_crore")
    )
    flagged = sip_inflows.select(
        "month", "sip_inflow_crore", F.coalesce(is_peak, F.lit(False)).alias("is_peak")
    )
    return flagged.orderBy("month")


def nav_trend(
    navs: DataFrame,
    funds: DataFrame,
    regimes: Mapping[str, tuple[date, date]] = MARKET_REGIMES,
) -> DataFrame:
    """Return the daily NAV of every registered scheme, with the scheme name and the market regime for that date."""
    regime = period_label(F.col("date"), regimes)
    return navs.join(funds, "amfi_code").select(
        "amfi_code", "scheme_name", "date", "nav", regime.alias("regime")
    )


def category_inflow_matrix(inflows: DataFrame) -> DataFrame:
    """Return net inflow for every category and month in long format. Missing or conflicting values become null."""
    min_inflow = F.min("net_inflow_crore")
    max_inflow = F.max("net_inflow_crore")
    monthly_inflows = inflows.groupBy("category", "month").agg(
        F.when(min_inflow == max_inflow, min_inflow).alias("net_inflow_crore"),
        F.count("*").alias("entry_count"),
    )
    grid = grouping.cross_join_dates(
        inflows.select("category").distinct(), inflows, "month"
    )
    return grid.join(monthly_inflows, ["category", "month"], "left").fillna(
        {"entry_count": 0}
    )


def category_inflow_heatmap(matrix: DataFrame) -> DataFrame:
    """Pivot the output of ``category_inflow_matrix`` to one row per category and one column per month."""
    return grouping.pivot_by_date(matrix, "category", "month", "net_inflow_crore")


def age_distribution(transactions: DataFrame) -> DataFrame:
    """Return the count and share of transactions (not investors) per age group."""
    return grouping.value_share(transactions, "age_group", "txn_count").orderBy(
        "age_group"
    )


def sip_ticket_by_age(transactions: DataFrame) -> DataFrame:
    """Compute box plot statistics of SIP instalment amounts per age group."""
    return compute_box_plot_stats(
        filter_sip_transactions(transactions), ["age_group"], "amount_inr", "txn_count"
    ).orderBy("age_group")


def gender_split(transactions: DataFrame) -> DataFrame:
    """Return the count and share of transactions per gender, in descending order."""
    return grouping.value_share(transactions, "gender", "txn_count").orderBy(
        F.desc("txn_count"), "gender"
    )


def age_gender_activity(transactions: DataFrame) -> DataFrame:
    """Count transactions per age group and gender."""
    return grouping.value_counts(transactions, ["age_group", "gender"], "txn_count")


def payment_mode_counts(transactions: DataFrame) -> DataFrame:
    """Count transactions per payment mode, without normalising spelling variants."""
    return grouping.value_counts(transactions, ["payment_mode"], "txn_count")


def sip_amount_by_state(transactions: DataFrame) -> DataFrame:
    """Return the total SIP amount per state, in descending order."""
    sips_with_state = grouping.drop_nulls(
        filter_sip_transactions(transactions), ["state"]
    )
    totals = sips_with_state.groupBy("state").agg(
        exact_sum(F.col("amount_inr")).alias("amount_inr")
    )
    return totals.orderBy(F.desc("amount_inr"), "state")


def city_tier_split(transactions: DataFrame) -> DataFrame:
    """Return the count and share of transactions per city tier, in descending order."""
    return grouping.value_share(transactions, "city_tier", "txn_count").orderBy(
        F.desc("txn_count"), "city_tier"
    )


def folio_growth(
    folios: DataFrame, milestones: Sequence[date] = FOLIO_MILESTONES
) -> DataFrame:
    """Return the industry-wide folio (investor account) count by month, flagging milestone months."""
    flagged = folios.select(
        "month",
        "total_folios_crore",
        F.col("month").isin(*milestones).alias("is_milestone"),
    )
    return flagged.orderBy("month")


def nav_return_correlation(
    navs: DataFrame, funds: DataFrame, schemes: int = 10, label_width: int = 30
) -> DataFrame:
    """Compute the correlation matrix of daily returns for the schemes with the lowest AMFI codes, in long format.

    Truncated names can collide, so codes are returned alongside the labels. Forward-filling ``navs`` is optional.
    """
    selected_codes = F.broadcast(grouping.lowest_keys(navs, "amfi_code", schemes))
    returns = daily_returns(navs.join(selected_codes, "amfi_code", "left_semi"))
    matrix = correlation_matrix(returns, "amfi_code", "date", "daily_return")
    labelled = matrix.withColumnsRenamed({"key_a": "code_a", "key_b": "code_b"})
    label = F.substring("scheme_name", 1, label_width)
    labels = funds.join(selected_codes, "amfi_code", "left_semi").select(
        "amfi_code", label
    )
    for side in ("a", "b"):
        labelled = labelled.join(
            labels.toDF(f"code_{side}", f"label_{side}"), f"code_{side}", "left"
        )
    return labelled.select("code_a", "code_b", "label_a", "label_b", "correlation")


def equity_sector_allocation(
    holdings: DataFrame, funds: DataFrame, sectors: int = 8
) -> DataFrame:
    """Compute the top sectors' shares of portfolio weight across equity schemes, grouping the rest as ``Others``.

    Schemes are equally weighted, regardless of AUM.
    """
    totals = (
        grouping.drop_nulls(holdings, ["sector"])
        .groupBy("amfi_code", "sector")
        .agg(exact_sum(F.coalesce("weight_pct", F.lit(0.0))).alias("weight"))
        .join(funds.filter(F.col("category") == "Equity"), "amfi_code", "left_semi")
        .groupBy("sector")
        .agg(exact_sum(F.col("weight")).alias("weight"))
    )
    share = F.try_divide(
        F.col("weight") * 100,
        grouping.scalar_aggregate(totals, exact_sum(F.col("weight"))),
    )
    ranked = grouping.top_n_and_rest(totals, "sector", "weight", sectors, "Others")
    return ranked.select(
        F.col("rank").alias("sector_rank"), "sector", share.alias("share_pct")
    ).orderBy("sector_rank")


def expense_vs_return(performance: DataFrame) -> DataFrame:
    """Return each rated scheme's expense ratio, three-year return and vendor-assigned category."""
    plottable = grouping.drop_nulls(performance, ["expense_ratio_pct", "category"])
    return plottable.select(
        "amfi_code", "category", "expense_ratio_pct", "return_3yr_pct"
    )


def sharpe_by_risk_grade(
    performance: DataFrame, grades: Sequence[str] = CHARTED_RISK_GRADES
) -> DataFrame:
    """Compute box plot statistics of the Sharpe ratio for each risk grade in ``grades``, in the given order."""
    filtered = performance.filter(F.col("risk_grade").isin(*grades))
    stats = compute_box_plot_stats(
        filtered, ["risk_grade"], "sharpe_ratio", "scheme_count"
    )
    return stats.orderBy(F.array_position(F.lit(list(grades)), F.col("risk_grade")))
