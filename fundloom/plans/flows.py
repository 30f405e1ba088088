"""Scheme inflow and outflow metrics, computed from cleaned transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import month_number, month_start
from fundloom.functions.numbers import exact_sum, rounded_sum
from fundloom.operators.series import densify_monthly, with_lag_growth
from fundloom.operators.sizing import aggregate_skewed
from fundloom.warehouse.schema import LUMPSUM, REDEMPTION, SIP

TICKET_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def amount_for_types(*types: str) -> Column:
    """Return the transaction amount if its type is in ``types``, otherwise 0."""
    return F.when(
        F.col("transaction_type").isin(*types), F.col("amount_inr")
    ).otherwise(0.0)


def signed_amount() -> Column:
    """Return the transaction amount as a scheme cash flow: positive for purchases, negative for redemptions."""
    return F.when(
        F.col("transaction_type") == REDEMPTION, -F.col("amount_inr")
    ).otherwise(F.col("amount_inr"))


def transaction_month() -> Column:
    """Return the transaction date truncated to the start of the month, aliased as ``month``."""
    return month_start(F.col("transaction_date")).alias("month")


def filter_sip_transactions(transactions: DataFrame) -> DataFrame:
    """Return only the SIP transactions."""
    return transactions.filter(F.col("transaction_type") == SIP)


def monthly_sip_inflows(transactions: DataFrame) -> DataFrame:
    """Compute ``sip_inflow_inr`` per scheme and month, omitting months without SIP transactions."""
    by_month = filter_sip_transactions(transactions).groupBy(
        "amfi_code", transaction_month()
    )
    return by_month.agg(rounded_sum(F.col("amount_inr")).alias("sip_inflow_inr"))


def scheme_sip_yoy_growth(transactions: DataFrame) -> DataFrame:
    """Compute each scheme's year-over-year SIP inflow growth for every month from its first instalment to its last."""
    dense_inflows = densify_monthly(
        monthly_sip_inflows(transactions), "amfi_code", "month", "sip_inflow_inr"
    )
    with_growth = with_lag_growth(
        dense_inflows, ["amfi_code"], "month", "sip_inflow_inr", 12
    )
    return with_growth.withColumnsRenamed(
        {"previous": "prev_year_inflow_inr", "growth_pct": "yoy_growth_pct"}
    )


def net_flow_rollup(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Roll up inflow, outflow and exact distinct investor counts by year, month and fund category.

    ``grain`` is the row's aggregation level. Schemes without a category are grouped as ``Unknown``. Transactions
    are pre-aggregated per investor, and each investor's first row per month, per year and overall is flagged. This
    makes the distinct counts additive like the amounts, so only the finest-grained totals go through the rollup.
    """
    levels = {
        "year": F.year("transaction_date"),
        "month": F.month("transaction_date"),
        "category": F.coalesce("category", F.lit("Unknown")),
    }
    amounts = {
        "inflow": amount_for_types(SIP, LUMPSUM),
        "outflow": amount_for_types(REDEMPTION),
    }
    categorised = transactions.join(
        funds.select("amfi_code", "category"), "amfi_code", "left"
    )
    sum_exprs = [exact_sum(F.col(name)).alias(name) for name in amounts]
    by_investor = aggregate_skewed(
        categorised.withColumns(levels | amounts), ["investor_id", *levels], *sum_exprs
    )
    window = Window.partitionBy("investor_id").orderBy("year", "month")
    year_changed, month_changed = (
        ~F.col(name).eqNullSafe(F.lag(name).over(window)) for name in ("year", "month")
    )
    first_row_flags = {
        "in_category": F.lit(True),
        "in_month": year_changed | month_changed,
        "in_year": year_changed,
        "in_total": F.row_number().over(window) == 1,
    }
    totals = (
        by_investor.withColumns(first_row_flags)
        .groupBy(*levels)
        .agg(
            *sum_exprs,
            *[
                F.count(F.when(F.col(name), F.col("investor_id"))).alias(name)
                for name in first_row_flags
            ]
        )
        .rollup(*levels)
        .agg(
            rounded_sum(F.col("inflow")).alias("inflow_inr"),
            rounded_sum(F.col("outflow")).alias("outflow_inr"),
            rounded_sum(F.col("inflow") - F.col("outflow")).alias("net_inflow_inr"),
            F.array(*map(F.sum, first_row_flags))[F.bit_count(F.grouping_id())].alias(
                "investor_count"
            ),
        )
    )
    grain_candidates = [
        F.when(F.col(level).isNotNull(), level) for level in reversed(levels)
    ]
    return totals.select(
        F.coalesce(*grain_candidates, F.lit("total")).alias("grain"), "*"
    )


def approx_ticket_quantiles(
    transactions: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Compute approximate quartiles and the 95th percentile of amounts per scheme and transaction type.

    Each estimate is an observed amount with a relative rank error of at most about ``rank_error``. The quantile
    sketches stay small and are merged map-side, regardless of how many transactions a scheme has.
    """
    estimates = F.percentile_approx(
        "amount_inr", list(TICKET_QUANTILES.values()), round(1 / rank_error)
    )
    summary = transactions.groupBy("amfi_code", "transaction_type").agg(
        F.count("*").alias("txn_count"), estimates.alias("estimates")
    )
    quantiles = {name: F.col("estimates")[i] for i, name in enumerate(TICKET_QUANTILES)}
    return summary.withColumns(quantiles).drop("estimates")


def approx_active_investors(
    transactions: DataFrame, sketch_bits: int = 12
) -> DataFrame:
    """Estimate each scheme's distinct investor count per month and over a trailing 12-month window.

    Both metrics use one theta sketch per scheme and month. It is exact up to ``2 ** sketch_bits`` investors and has
    a relative standard error of ``2 ** (-sketch_bits / 2)`` above that. Unlike a HyperLogLog estimate, it depends
    only on the set of investors, not on row order or duplicates.
    """
    # Hash the ID first because the sketch ignores empty strings.
    sketches = transactions.groupBy("amfi_code", transaction_month()).agg(
        F.count("*").alias("txn_count"),
        F.theta_sketch_agg(F.xxhash64("investor_id"), sketch_bits).alias("investors"),
    )
    window_12m = (
        Window.partitionBy("amfi_code")
        .orderBy(month_number(F.col("month")))
        .rangeBetween(-11, 0)
    )
    return sketches.select(
        "amfi_code",
        "month",
        "txn_count",
        F.theta_sketch_estimate("investors").alias("investors_month"),
        F.theta_sketch_estimate(
            F.theta_union_agg("investors", sketch_bits).over(window_12m)
        ).alias("investors_12m"),
    )
