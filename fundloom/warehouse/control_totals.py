"""Control totals for reconciling the warehouse with a supplier's data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.functions.numbers import exact_sum
from fundloom.operators.grouping import union_all
from fundloom.warehouse import schema
from fundloom.warehouse.zones import Warehouse

# The column to sum for each dated table. NAVs have the most decimal places.
CONTROL_COLUMNS = {
    schema.FACT_NAV: "nav",
    schema.FACT_TRANSACTIONS: "amount_inr",
    schema.FACT_AUM: "aum_crore",
    schema.PORTFOLIO_HOLDINGS: "market_value_cr",
    schema.BENCHMARK_INDICES: "close_value",
}
CONTROL_DECIMALS = 4


def table_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count, latest date, maximum surrogate key and control total of each dated table, even if empty."""
    agg_exprs = [
        F.count("*").alias("row_count"),
        F.max("date").alias("last_date"),
        F.max("id").alias("max_id"),
        exact_sum(F.col("value"), CONTROL_DECIMALS).alias("control_total"),
    ]
    return union_all(
        _read_control_columns(warehouse, table).agg(
            F.lit(table.name).alias("table_name"), *agg_exprs
        )
        for table in CONTROL_COLUMNS
    )


def daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the row count and control total per dated table and date."""
    combined_df = union_all(
        _read_control_columns(warehouse, table).withColumn(
            "table_name", F.lit(table.name)
        )
        for table in CONTROL_COLUMNS
    )
    return combined_df.groupBy("table_name", "date").agg(
        F.count("*").alias("row_count"),
        exact_sum(F.col("value"), CONTROL_DECIMALS).alias("control_total"),
    )


def _read_control_columns(warehouse: Warehouse, table: schema.Table) -> DataFrame:
    row_id = table.surrogate_key or F.lit(None).cast("bigint")
    return (
        warehouse.read(table)
        .select(row_id, table.day, CONTROL_COLUMNS[table])
        .toDF("id", "date", "value")
    )
