"""Investor behaviour over time, computed from cleaned transactions.

Pooled accounts can heavily skew the data. Every window function here therefore runs after a daily or monthly
aggregation, which bounds each investor's window partition by the number of days or months.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import month_number
from fundloom.functions.numbers import exact_sum, rounded_sum
from fundloom.operators.baskets import find_frequent_pairs
from fundloom.operators.grouping import scalar_aggregate
from fundloom.operators.joins import join_summary
from fundloom.plans.flows import filter_sip_transactions, transaction_month
from fundloom.sources import scratch
from fundloom.warehouse.schema import REDEMPTION

PROFILE_COLUMNS = ("state", "city", "age_group", "kyc_status")


def sip_streaks(transactions: DataFrame) -> DataFrame:
    """Return one row per streak of consecutive months with SIP payments for each investor and scheme.

    ``is_running`` is true if the streak ends in the latest month with a SIP payment from any investor.
    """
    plan_keys = ["investor_id", "amfi_code"]
    instalments = filter_sip_transactions(transactions).withColumn(
        "month", transaction_month()
    )
    monthly_totals = instalments.groupBy(*plan_keys, "month").agg(
        F.count("*").alias("instalments"),
        exact_sum(F.col("amount_inr")).alias("amount"),
    )
    # Gaps and islands: month number and row number increase together, so their difference changes only after a gap.
    streak_id = month_number(F.col("month")) - F.row_number().over(
        Window.partitionBy(*plan_keys).orderBy("month")
    )
    return (
        monthly_totals.withColumn("streak", streak_id)
        .groupBy(*plan_keys, "streak")
        .agg(
            F.min("month").alias("start_month"),
            F.max("month").alias("end_month"),
            F.count("*").cast("int").alias("month_count"),
            F.sum("instalments").alias("instalment_count"),
            rounded_sum(F.col("amount")).alias("total_amount_inr"),
        )
        .withColumn(
            "is_running",
            F.col("end_month") == scalar_aggregate(monthly_totals, F.max("month")),
        )
        .drop("streak")
    )


def cohort_retention(transactions: DataFrame) -> DataFrame:
    """Compute monthly purchase retention for investor cohorts defined by month of first purchase."""
    purchases = transactions.filter(F.col("transaction_type") != REDEMPTION)
    active_months = purchases.select("investor_id", transaction_month()).distinct()
    months_since = month_number(F.col("month")) - month_number(F.col("cohort_month"))
    counts = (
        active_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("investor_id"))
        )
        .groupBy("cohort_month", months_since.alias("months_since"))
        .agg(F.count("*").alias("active_investors"))
    )
    # Every investor is active in their cohort's first month, so the maximum monthly count equals the cohort size.
    with_size = counts.withColumn(
        "cohort_size",
        F.max("active_investors").over(Window.partitionBy("cohort_month")),
    )
    return with_size.withColumn(
        "retention_pct", F.col("active_investors") * 100 / F.col("cohort_size")
    )


def profile_history(transactions: DataFrame) -> DataFrame:
    """Build an SCD Type 2 investor dimension with one row per period of unchanged location, age group and KYC status.

    Conflicting profiles on the same day resolve to the first in ascending order, nulls last. ``valid_to`` is null
    for the current record.
    """
    sort_keys = [
        expr
        for name in PROFILE_COLUMNS
        for expr in (F.col(name).isNull().alias(f"no_{name}"), F.col(name))
    ]
    by_day = transactions.groupBy(
        "investor_id", F.col("transaction_date").alias("valid_from")
    )
    window = Window.partitionBy("investor_id").orderBy("valid_from")
    changes = (
        by_day.agg(F.min(F.struct(*sort_keys)).alias("profile"))
        .withColumn("previous", F.lag("profile").over(window))
        .filter(~F.col("profile").eqNullSafe(F.col("previous")))
    )
    return changes.select(
        "investor_id",
        "valid_from",
        F.date_sub(F.lead("valid_from").over(window), 1).alias("valid_to"),
        *[f"profile.{name}" for name in PROFILE_COLUMNS],
    )


def co_purchase_pairs(transactions: DataFrame, min_buyers: int = 5) -> DataFrame:
    """Return scheme pairs with at least ``min_buyers`` buyers in common, with their confidence and lift.

    Confidence is the share of one scheme's buyers who also bought the other. Lift is the ratio of observed common
    buyers to those expected under independence. Pooled accounts are included without enumerating all their pairs.
    """
    purchases = transactions.filter(F.col("transaction_type") != REDEMPTION).select(
        "investor_id", "amfi_code"
    )
    basket_items = scratch.checkpoint(purchases.distinct().toDF("basket", "item"))
    investor_count = basket_items.select("basket").distinct().count()
    pairs = find_frequent_pairs(basket_items, min_buyers).toDF(
        "code_a", "code_b", "common_buyers"
    )
    for side in "ab":
        buyer_counts = (
            basket_items.groupBy("item").count().toDF(f"code_{side}", f"buyers_{side}")
        )
        pairs = join_summary(pairs, buyer_counts, [f"code_{side}"])
    confidences = [
        (F.col("common_buyers") / F.col(f"buyers_{side}")).alias(f"confidence_{side}")
        for side in "ab"
    ]
    lift = (confidences[0] * investor_count / F.col("buyers_b")).alias("lift")
    return pairs.select(
        "code_a", "code_b", "common_buyers", "buyers_a", "buyers_b", *confidences, lift
    )
