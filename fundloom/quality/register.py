"""Checks on the fund master (scheme register): distinct values, code lengths and NAV history coverage."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.text import column_named
from fundloom.operators.grouping import value_counts, drop_nulls
from fundloom.sources.parquet import literal_table

# Column names vary by supplier. Each role maps to the first column whose lower-cased name matches its pattern.
ROLE_PATTERNS = {
    "fund_houses": r"fund_house|amc",
    "categories": r"^(?!.*sub).*category",
    "sub_categories": r"sub_?category",
    "risk_grades": r"risk",
}


def find_role_columns(
    columns: Sequence[str], patterns: Mapping[str, str] = ROLE_PATTERNS
) -> dict[str, str]:
    """Map each role to its first matching column. Roles with no match are omitted."""
    matches = {
        role: [name for name in columns if re.search(patterns[role], name.lower())]
        for role in patterns
    }
    return {role: names[0] for role, names in matches.items() if names}


def find_code_column(columns: Sequence[str]) -> str | None:
    """Return the first column with ``code`` in its name, which is assumed to hold the scheme code."""
    return find_role_columns(columns, {"code": "code"}).get("code")


def list_distinct_values(
    fund_master_df: DataFrame, patterns: Mapping[str, str] = ROLE_PATTERNS
) -> DataFrame:
    """Return the distinct values of each role's column, without normalisation, and the role's ``distinct_count``."""
    role_structs = [
        F.struct(
            F.lit(role).alias("role"),
            F.lit(name).alias("column_name"),
            column_named(name).cast("string").alias("value"),
        )
        for role, name in find_role_columns(fund_master_df.columns, patterns).items()
    ]
    if not role_structs:
        ddl = "role string, column_name string, value string, distinct_count bigint"
        return literal_table(fund_master_df.sparkSession, [], ddl)
    values_df = drop_nulls(
        fund_master_df.select(F.inline(F.array(*role_structs))), ["value"]
    ).distinct()
    counts_df = values_df.groupBy("role").agg(F.count("*").alias("distinct_count"))
    return values_df.join(F.broadcast(counts_df), "role").orderBy("role", "value")


def count_code_lengths(
    fund_master_df: DataFrame, code_column: str = "amfi_code"
) -> DataFrame:
    """Count ``schemes`` by the string ``length`` of their code."""
    return value_counts(
        fund_master_df.select(
            F.length(F.col(code_column).cast("string")).alias("length")
        ),
        ["length"],
        "schemes",
    )


def code_presence(
    fund_master_df: DataFrame, history_df: DataFrame, code_column: str = "amfi_code"
) -> DataFrame:
    """Return every non-null code in either table, with its ``register_rows`` and ``history_rows`` counts."""
    combined_df = fund_master_df.select(
        code_column, F.lit(True).alias("registered")
    ).union(history_df.select(code_column, F.lit(False)))
    return (
        drop_nulls(combined_df, [code_column])
        .groupBy(code_column)
        .agg(
            F.count_if("registered").alias("register_rows"),
            F.count_if(~F.col("registered")).alias("history_rows"),
        )
    )


def code_coverage(
    fund_master_df: DataFrame, history_df: DataFrame, code_column: str = "amfi_code"
) -> DataFrame:
    """Return the scheme codes that appear only in the fund master or only in the NAV history."""
    is_missing = F.col("history_rows") == 0
    is_extra = F.col("register_rows") == 0
    finding = F.when(is_missing, "missing_in_history").when(
        is_extra, "extra_in_history"
    )
    findings_df = code_presence(fund_master_df, history_df, code_column).select(
        code_column, finding.alias("finding"), "history_rows"
    )
    return drop_nulls(findings_df, ["finding"])
