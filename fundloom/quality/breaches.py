"""Business rule checks for accepted transactions that violate scheme terms or KYC requirements."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.numbers import round_half_away
from fundloom.warehouse.schema import LUMPSUM, PENDING, SIP


def find_rule_breaches(transactions: DataFrame, funds: DataFrame) -> DataFrame:
    """Return one row per cleaned transaction and ``rule`` that it violates.

    ``below_minimum`` populates ``shortfall_inr``, ``before_launch`` populates ``days_early``, and ``kyc_pending``
    populates neither. A rule is skipped if the scheme term it needs is null, e.g. for a scheme missing from ``funds``.
    """
    txn_type = F.col("transaction_type")
    rule = F.col("rule")
    min_amount = F.when(txn_type == SIP, F.col("min_sip_amount")).when(
        txn_type == LUMPSUM, F.col("min_lumpsum_amount")
    )
    shortfall = min_amount - F.col("amount_inr")
    days_early = F.datediff("launch_date", "transaction_date")
    breach_conditions = {
        "below_minimum": shortfall > 0,
        "before_launch": days_early > 0,
        "kyc_pending": F.col("kyc_status") == PENDING,
    }
    breached_rule = F.explode(
        F.array(
            *[F.when(condition, name) for name, condition in breach_conditions.items()]
        )
    )
    breaches = (
        transactions.join(funds, "amfi_code", "left")
        .withColumn("rule", breached_rule)
        .filter(rule.isNotNull())
    )
    return breaches.select(
        "investor_id",
        "transaction_date",
        "amfi_code",
        "transaction_type",
        "amount_inr",
        "rule",
        F.when(rule == "below_minimum", round_half_away(shortfall)).alias(
            "shortfall_inr"
        ),
        F.when(rule == "before_launch", days_early).alias("days_early"),
    )
