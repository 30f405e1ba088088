"""The ten standard reports on the star schema. As in SQL, null grouping keys form their own group."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.dates import month_label, month_start
from fundloom.functions.numbers import round_half_away, rounded_mean, rounded_sum
from fundloom.operators.grouping import top_k
from fundloom.operators.series import with_lag_growth

INVESTOR_DETAIL_COLUMNS = ("state", "city", "age_group", "gender")


def top_funds_by_aum(performance: DataFrame, funds: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` schemes in ``funds`` by assets under management."""
    names = funds.select("amfi_code", "scheme_name", "fund_house")
    return top_k(
        names.join(performance.select("amfi_code", "aum_crore"), "amfi_code"),
        "aum_crore",
        k,
        "amfi_code",
    )


def monthly_avg_nav(navs: DataFrame, funds: DataFrame) -> DataFrame:
    """Compute the monthly mean NAV of each scheme in ``funds``, over all calendar days of the filled series.

    Scheme names are joined after the aggregation, which reduces the row count about thirtyfold.
    """
    by_month = navs.groupBy("amfi_code", month_start(F.col("date")).alias("month"))
    return (
        by_month.agg(rounded_mean(F.col("nav"), 4).alias("avg_nav"))
        .join(funds, "amfi_code")
        # A global sort samples its input first. This small shuffle avoids computing the averages twice.
        .repartition("amfi_code", "month")
        .select(
            "amfi_code",
            "scheme_name",
            month_label(F.col("month")).alias("nav_month"),
            "avg_nav",
        )
        .orderBy("scheme_name", "nav_month", "amfi_code")
    )


def sip_yoy_growth(sip_inflows: DataFrame) -> DataFrame:
    """Recompute the industry's year-over-year SIP growth alongside the published figure.

    Growth uses a 12-row lag, which reaches back more than a year if a month is missing.
    The table has one row per month, so the unpartitioned window is small at any scale.
    """
    lagged = with_lag_growth(sip_inflows, [], "month", "sip_inflow_crore", 12)
    return lagged.select(
        "month",
        "sip_inflow_crore",
        F.col("previous").alias("prev_year_inflow_crore"),
        round_half_away(F.col("growth_pct")).alias("calculated_yoy_growth_pct"),
        F.col("yoy_growth_pct").alias("source_yoy_growth_pct"),
    ).orderBy("month")


def _summarise_amounts(
    transactions: DataFrame, group_cols: Sequence[str], count_alias: str
) -> DataFrame:
    amount = F.col("amount_inr")
    return transactions.groupBy(*group_cols).agg(
        F.count("*").alias(count_alias),
        rounded_sum(amount).alias("total_amount_inr"),
        rounded_mean(amount).alias("avg_amount_inr"),
    )


def transactions_by_state(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, gross total and mean amount per state, largest total first."""
    return _summarise_amounts(transactions, ["state"], "total_transactions").orderBy(
        F.desc("total_amount_inr"), "state"
    )


def transactions_by_type(transactions: DataFrame) -> DataFrame:
    """Return the count, total and mean amount of SIPs, lump sums and redemptions, largest mean first."""
    summary = _summarise_amounts(
        transactions, ["transaction_type"], "total_transactions"
    )
    return summary.orderBy(F.desc("avg_amount_inr"), "transaction_type")


def transactions_by_demographic(transactions: DataFrame) -> DataFrame:
    """Return the transaction count, gross total and mean amount per age group and gender."""
    return _summarise_amounts(
        transactions, ["age_group", "gender"], "txn_count"
    ).orderBy("age_group", "gender")


def low_expense_funds(funds: DataFrame, below_pct: float = 1.0) -> DataFrame:
    """Return schemes with an expense ratio strictly below ``below_pct``, lowest first."""
    low_expense = funds.filter(F.col("expense_ratio_pct") < below_pct)
    report = low_expense.select(
        "amfi_code", "scheme_name", "fund_house", "expense_ratio_pct"
    )
    return report.orderBy("expense_ratio_pct", "amfi_code")


def top_investors(transactions: DataFrame, k: int = 5) -> DataFrame:
    """Return the top ``k`` investors by gross amount, including redemptions, with their earliest recorded details.

    Totals are ranked first and details are looked up only for the top ``k``. This keeps string aggregates out of the
    large aggregation, where they would force Spark to use a sort-based aggregate.
    """
    totals = transactions.groupBy("investor_id").agg(
        F.count("*").alias("transaction_count"),
        rounded_sum(F.col("amount_inr")).alias("total_invested_inr"),
    )
    top_totals = top_k(totals, "total_invested_inr", k, "investor_id")
    with_details = (
        transactions.join(F.broadcast(top_totals), "investor_id")
        .groupBy(*top_totals.columns)
        .agg(
            F.min(F.struct("transaction_date", *INVESTOR_DETAIL_COLUMNS)).alias(
                "earliest"
            )
        )
        .select(
            *top_totals.columns,
            *[f"earliest.{name}" for name in INVESTOR_DETAIL_COLUMNS],
        )
    )
    return top_k(with_details, "total_invested_inr", k, "investor_id")


def holdings_by_sector(holdings: DataFrame) -> DataFrame:
    """Summarise all snapshots by sector: distinct stocks, rows, mean weight and market value, largest value first."""
    summary = holdings.groupBy("sector").agg(
        F.count_distinct("stock_symbol").alias("unique_stocks_count"),
        F.count("*").alias("total_holdings_entries"),
        rounded_mean(F.col("weight_pct")).alias("avg_weight_pct"),
        rounded_sum(F.col("market_value_cr")).alias("total_market_value_cr"),
    )
    return summary.orderBy(F.desc("total_market_value_cr"), "sector")


def high_alpha_low_beta(
    performance: DataFrame,
    funds: DataFrame,
    alpha_above: float = 1.0,
    beta_below: float = 1.0,
) -> DataFrame:
    """Return schemes in ``funds`` with alpha > ``alpha_above`` and beta < ``beta_below``, highest alpha first."""
    metric_cols = ["alpha", "beta", "sharpe_ratio", "return_3yr_pct", "return_5yr_pct"]
    filtered = performance.filter(
        (F.col("alpha") > alpha_above) & (F.col("beta") < beta_below)
    )
    with_names = funds.select("amfi_code", "scheme_name").join(
        filtered.select("amfi_code", *metric_cols), "amfi_code"
    )
    return with_names.orderBy(F.desc("alpha"), "amfi_code")
