"""Audit counts of the rows that cleaning drops, defaults and adds, computed without loading the warehouse.

For each dataset, ``raw`` minus the dropped rows plus ``filled`` equals ``loaded``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.generators import explode_named_values
from fundloom.operators.grouping import union_all
from fundloom.operators.sizing import aggregate_skewed
from fundloom.warehouse.cleaning import parsed_value, recognised_value, reject_reason
from fundloom.warehouse.schema import (
    FACT_NAV,
    FACT_PERFORMANCE,
    FACT_TRANSACTIONS,
    RETURN_COLUMNS,
    Table,
)


def cleaning_audit(
    raw_navs: DataFrame, raw_transactions: DataFrame, raw_performance: DataFrame
) -> DataFrame:
    """Return a ``row_count`` per dataset and rule. A rejected row is counted under the first rule it fails."""
    defaulted_returns = {name: name for name in RETURN_COLUMNS}
    return union_all(
        [
            _audit_navs(raw_navs),
            _audit_rows(
                FACT_TRANSACTIONS, raw_transactions, {"kyc_defaulted": "kyc_status"}
            ),
            # Vendor rows are expected to always have a scheme code, so report bad_key only when its count is non-zero.
            _audit_rows(FACT_PERFORMANCE, raw_performance, defaulted_returns).filter(
                (F.col("rule") != "bad_key") | (F.col("row_count") > 0)
            ),
        ]
    )


def _aggregate_rule_counts(
    table: Table, df: DataFrame, count_exprs: Mapping[str, Column]
) -> DataFrame:
    totals = df.agg(
        *[F.coalesce(expr, F.lit(0)).alias(rule) for rule, expr in count_exprs.items()]
    )
    unpivoted_counts = explode_named_values(
        {rule: F.col(rule) for rule in count_exprs}, "rule", "row_count"
    )
    return totals.select(F.lit(table.source.name).alias("dataset"), unpivoted_counts)


def _audit_rows(
    table: Table, raw_df: DataFrame, defaulted_cols: Mapping[str, str]
) -> DataFrame:
    reason = F.col("reason")
    count_exprs = {"raw": F.count("*"), "loaded": F.count_if(reason.isNull())}
    count_exprs |= {rule: F.count_if(reason == rule) for rule in table.required}
    for rule, col_name in defaulted_cols.items():
        count_exprs[rule] = F.count_if(
            reason.isNull() & recognised_value(table, col_name).isNull()
        )
    return _aggregate_rule_counts(
        table, raw_df.withColumn("reason", reject_reason(table)), count_exprs
    )


def _audit_navs(raw_df: DataFrame) -> DataFrame:
    """Audit NAVs by aggregating to distinct prices, then to schemes. Filled days are counted, not materialised."""
    reason = F.col("reason")
    with_reasons = raw_df.select(
        reject_reason(FACT_NAV).alias("reason"),
        "amfi_code",
        parsed_value(FACT_NAV, "date").alias("date"),
        "nav",
    )
    # Rejected rows are only counted, so null their values: rows without a code then collapse instead of causing skew.
    masked_cols = {
        name: F.when(reason.isNull(), F.col(name)) for name in ("date", "nav")
    }
    row_count = F.sum("rows").alias("rows")
    prices = aggregate_skewed(
        with_reasons.withColumns(masked_cols | {"rows": F.lit(1)}),
        ["amfi_code", "reason", *masked_cols],
        row_count,
    )
    # Detect same-day conflicts by comparing adjacent sorted rows, which uses less memory than a hash aggregate by day.
    day = F.col("date")
    scheme_window = Window.partitionBy("amfi_code").orderBy("date")
    has_conflict = day.eqNullSafe(F.lag(day).over(scheme_window)) | day.eqNullSafe(
        F.lead(day).over(scheme_window)
    )
    with_priced_days = prices.withColumn("priced_day", F.when(~has_conflict, day))
    scheme_counts = with_priced_days.groupBy("reason", "amfi_code").agg(
        row_count,
        F.sum(F.when(reason.isNull(), 1)).alias("prices"),
        F.count("priced_day").alias("priced_days"),
        (F.datediff(F.max("priced_day"), F.min("priced_day")) + 1).alias("span"),
    )
    count_exprs = {
        "raw": F.sum("rows"),
        **{
            rule: F.sum(F.when(reason == rule, F.col("rows")))
            for rule in FACT_NAV.required
        },
        "duplicate": F.sum(F.col("rows") - F.col("prices")),
        "conflict": F.sum(F.col("prices") - F.col("priced_days")),
        "filled": F.sum(F.col("span") - F.col("priced_days")),
        "loaded": F.sum("span"),
    }
    return _aggregate_rule_counts(FACT_NAV, scheme_counts, count_exprs)
