"""Trial loads: each loads part of a delivery into a scratch warehouse in the shared folder and returns the result.

They preview what a delivery would load without modifying the real warehouse.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.functions.dates import ISO_LAYOUT
from fundloom.functions.generators import explode_named_values
from fundloom.functions.numbers import rounded_sum
from fundloom.operators.grouping import union_all
from fundloom.operators.sizing import repartition_by_keys
from fundloom.sources import scratch
from fundloom.sources.delivery import DateLayouts
from fundloom.warehouse import control_totals, schema
from fundloom.warehouse.append import append_batch, append_batches
from fundloom.warehouse.calendar import with_daily_activity
from fundloom.warehouse.load import load_tables
from fundloom.warehouse.schema import Table
from fundloom.warehouse.zones import ProcessedZone, RawZone, Warehouse

logger = logging.getLogger(__name__)


def _load_scratch_warehouse(
    spark: SparkSession,
    data_dir: str,
    *tables: Table,
    date_layouts: DateLayouts | None = None,
) -> Warehouse:
    scratch_dir = scratch.new_scratch_path(spark, "trial-load")
    logger.info("loading %s into %s", data_dir, scratch_dir)
    warehouse = Warehouse(spark, f"{scratch_dir}/warehouse")
    raw_zone = RawZone(spark, data_dir, date_layouts or {})
    load_tables(
        tables, raw_zone, ProcessedZone(spark, f"{scratch_dir}/processed"), warehouse
    )
    return warehouse


def _load_and_read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    return _load_scratch_warehouse(spark, data_dir, table).read(table)


def calendar_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the date dimension and add the transaction count for each date."""
    transactions_df = RawZone(spark, data_dir).read(schema.FACT_TRANSACTIONS)
    return with_daily_activity(
        _load_and_read_table(spark, data_dir, schema.DIM_DATE), transactions_df
    )


def load_fund_master(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fund master into the fund dimension."""
    return _load_and_read_table(spark, data_dir, schema.DIM_FUND)


def load_nav_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one NAV per scheme and calendar day, forward-filling missing prices."""
    return _load_and_read_table(spark, data_dir, schema.FACT_NAV).drop("source_date")


def load_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid transactions, with standardised values and surrogate keys."""
    return _load_and_read_table(spark, data_dir, schema.FACT_TRANSACTIONS)


def load_scheme_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rating vendor's performance metrics, defaulting unparseable returns to 0."""
    return _load_and_read_table(spark, data_dir, schema.FACT_PERFORMANCE)


def load_fund_house_aum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the fund houses' AUM reports, including restatements, with surrogate keys."""
    return _load_and_read_table(spark, data_dir, schema.FACT_AUM)


def load_portfolio_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the portfolio snapshots, with surrogate keys."""
    return _load_and_read_table(spark, data_dir, schema.PORTFOLIO_HOLDINGS)


def load_benchmark_indices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the index closing values as reported, with surrogate keys and without filling gaps."""
    return _load_and_read_table(spark, data_dir, schema.BENCHMARK_INDICES)


def load_monthly_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three monthly industry tables and unpivot their measures to long format."""
    warehouse = _load_scratch_warehouse(spark, data_dir, *schema.MONTHLY_TABLES)

    def unpivot_measures(table: Table) -> DataFrame:
        measures = {
            name: F.col(name)
            for name, dtype in table.stored_types.items()
            if dtype == "double"
        }
        category = (
            F.col("category")
            if "category" in table.stored_types
            else F.lit(None).cast("string")
        )
        id_cols = [
            F.lit(table.name).alias("table_name"),
            "month",
            category.alias("category"),
        ]
        return warehouse.read(table).select(
            *id_cols, explode_named_values(measures, "measure", "value")
        )

    return union_all(map(unpivot_measures, schema.MONTHLY_TABLES))


def ingest_date_layouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the dated tables, accepting both ISO and DD/MM/YYYY dates, and return daily control totals."""
    layouts = {
        table.source.name: (ISO_LAYOUT, "DD/MM/YYYY") for table in schema.DATED_TABLES
    }
    return control_totals.daily_totals(
        _load_scratch_warehouse(
            spark, data_dir, *schema.DATED_TABLES, date_layouts=layouts
        )
    )


def transactions_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the transactions in yearly batches and return each batch's id range and totals.

    The last batch is replayed to simulate a retry after an interruption, which is a no-op.
    """
    table = schema.FACT_TRANSACTIONS
    warehouse = Warehouse(spark, scratch.new_scratch_path(spark, "trial-append"))
    year = F.year("transaction_date")
    cleaned_df = RawZone(spark, data_dir).read(table)
    batch_name = F.lpad(year.cast("string"), 4, "0")
    warehouse.reset(table)
    for last_batch in append_batches(warehouse, table, cleaned_df, batch_name)[-1:]:
        append_batch(
            warehouse, table, cleaned_df.filter(batch_name == last_batch), last_batch
        )
    stored_df = warehouse.read(table).select(
        "transaction_id", year.alias("batch_year"), "amount_inr"
    )
    # Count distinct ids with a window: sorting uses far less memory than the two hash tables a groupBy would build.
    is_first = (
        F.row_number().over(
            Window.partitionBy("transaction_id", "batch_year").orderBy("batch_year")
        )
        == 1
    )
    return (
        repartition_by_keys(stored_df, "transaction_id")
        .withColumn("first_copy", F.when(is_first, F.col("transaction_id")))
        .groupBy("batch_year")
        .agg(
            F.count("*").alias("row_count"),
            F.count("first_copy").alias("distinct_ids"),
            F.min("transaction_id").alias("first_id"),
            F.max("transaction_id").alias("last_id"),
            rounded_sum(F.col("amount_inr")).alias("total_amount_inr"),
        )
    )
