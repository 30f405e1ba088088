"""Warehouse constraint checks: raw row validation before a load, and referential integrity after it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.operators.grouping import union_all
from fundloom.sources.parquet import literal_table
from fundloom.warehouse.cleaning import parsed_value, recognised_value
from fundloom.warehouse.schema import TABLES, Table
from fundloom.warehouse.zones import Zone


def constraint_violations(raw_dfs: Mapping[Table, DataFrame]) -> DataFrame:
    """Count the raw rows that violate each not-null, allowed-value and primary-key constraint, independently.

    Unparseable dates and numbers count as null. Each row after the first for a primary key is one violation. Every
    dataset is scanned once.
    """
    return union_all(
        _count_table_violations(table, df) for table, df in raw_dfs.items()
    )


def _count_table_violations(table: Table, raw_df: DataFrame) -> DataFrame:
    violations = {
        ("not_null", name): parsed_value(table, name).isNull()
        for name in table.required_columns
    }
    for name in table.allowed:
        violations["allowed_values", name] = (
            F.col(name).isNotNull() & recognised_value(table, name).isNull()
        )
    key_columns = [parsed_value(table, name).alias(name) for name in table.primary_key]
    count_exprs = [
        F.count_if(condition).alias(" ".join(rule))
        for rule, condition in violations.items()
    ]
    key_counts_df = raw_df.groupBy(*key_columns).agg(
        F.count("*").alias("rows"), *count_exprs
    )

    totals = {rule: F.sum(" ".join(rule)) for rule in violations}
    if key_columns:
        null_key_count = sum(
            F.col(name).isNull().cast("int") for name in table.primary_key
        )
        totals["primary_key", ",".join(table.primary_key)] = F.sum(
            F.when(null_key_count == 0, F.col("rows") - 1)
        )

    def build_finding(rule: str, column: str, total: Column) -> Column:
        labels = F.lit(rule).alias("rule"), F.lit(column).alias("column_name")
        return F.struct(*labels, F.coalesce(total, F.lit(0)).alias("violations"))

    findings = F.array(*[build_finding(*rule, total) for rule, total in totals.items()])
    return key_counts_df.agg(findings.alias("all")).select(
        F.lit(table.source.name).alias("dataset"), F.inline("all")
    )


def foreign_key_orphans(zone: Zone) -> DataFrame:
    """For each foreign key, count the rows and distinct values with no match in the referenced dimension.

    Each fact table is scanned once and aggregated to its distinct key values before the join to the dimensions.
    """
    facts = [table for table in TABLES if table.foreign_keys]
    dimensions = dict.fromkeys(
        dimension for table in facts for dimension in table.foreign_keys.values()
    )
    dimension_keys_df = union_all(
        zone.read(dimension).select(
            F.lit(dimension.name).alias("dimension"),
            F.col(dimension.primary_key[0]).cast("string").alias("value"),
            F.lit(True).alias("known"),
        )
        for dimension in dimensions
    )
    fact_keys_df = union_all(
        _count_foreign_key_values(table, zone.read(table)) for table in facts
    ).join(dimension_keys_df, ["dimension", "value"], "left")
    # Zero-count placeholder rows keep the foreign keys of empty tables in the result.
    placeholders_df = literal_table(
        dimension_keys_df.sparkSession,
        [(table.name, name, 0, True) for table in facts for name in table.foreign_keys],
        "table_name string, column_name string, count bigint, known boolean",
    )
    is_orphan = F.col("known").isNull()
    return (
        placeholders_df.union(fact_keys_df.select(*placeholders_df.columns))
        .groupBy("table_name", "column_name")
        .agg(
            F.sum("count").alias("checked_rows"),
            F.sum(F.when(is_orphan, F.col("count")).otherwise(0)).alias("orphan_rows"),
            F.count_if(is_orphan).alias("orphan_keys"),
        )
    )


def _count_foreign_key_values(table: Table, df: DataFrame) -> DataFrame:
    """Count rows per foreign key column and value. Foreign keys are required columns, so they are never null."""
    key_names = list(table.foreign_keys)
    key_structs = [
        F.when(
            F.col(name).isNotNull(),
            F.struct(
                F.lit(name).alias("column_name"),
                F.lit(dimension.name).alias("dimension"),
                F.col(name).cast("string").alias("value"),
            ),
        )
        for name, dimension in table.foreign_keys.items()
    ]
    counts_df = (
        df.groupingSets([[name] for name in key_names], *key_names)
        .count()
        .withColumn("use", F.coalesce(*key_structs))
    )
    return counts_df.select(F.lit(table.name).alias("table_name"), "use.*", "count")
