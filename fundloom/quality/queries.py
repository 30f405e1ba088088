"""Data quality queries for a delivery directory. The orphan, breach and spike checks also accept a warehouse."""

from pyspark.sql import DataFrame, SparkSession

from fundloom.quality import (
    audit,
    breaches,
    codes,
    constraints,
    fields,
    narrowing,
    prices,
    register,
)
from fundloom.session import map_concurrently
from fundloom.sources import csv
from fundloom.sources.datasets import (
    FUND_MASTER,
    INVESTOR_TRANSACTIONS,
    NAV_HISTORY,
    NAV_REPLIES,
    NAV_REQUESTS,
    WAREHOUSE_DATASETS,
    Dataset,
)
from fundloom.sources.delivery import Delivery
from fundloom.warehouse import plausibility
from fundloom.warehouse.schema import (
    BENCHMARK_INDICES,
    DELIVERED_TABLES,
    DIM_FUND,
    FACT_NAV,
    FACT_PERFORMANCE,
    FACT_TRANSACTIONS,
)
from fundloom.warehouse.zones import RawZone, open_zone


def _read_raw_csvs(spark: SparkSession, data_dir: str) -> dict[Dataset, DataFrame]:
    delivery = Delivery(spark, data_dir)
    raw_dfs = map_concurrently(
        spark,
        lambda path: csv.read_text(spark, path),
        map(delivery.csv_path, WAREHOUSE_DATASETS),
    )
    return dict(zip(WAREHOUSE_DATASETS, raw_dfs, strict=True))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the type of every column in a CSV delivery, and count its missing and non-numeric fields."""
    return fields.infer_types(
        spark,
        {dataset.name: df for dataset, df in _read_raw_csvs(spark, data_dir).items()},
    )


def narrow_type_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values in a CSV delivery that cannot be downcast to their narrow storage type."""
    return fields.check_narrow_types(spark, _read_raw_csvs(spark, data_dir))


def ingest_narrow_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a CSV delivery with narrow types, and return the transactions with each row's cast failure count."""
    transactions = narrowing.load_narrow(spark, data_dir)[INVESTOR_TRANSACTIONS]
    if transactions.rows is None:
        raise ValueError(
            f"the transactions are {transactions.status}: {transactions.error}"
        )
    return transactions.rows


def dataset_code_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each dataset's scheme code column by name, and validate its codes against the fund master."""
    datasets = (*WAREHOUSE_DATASETS, NAV_REQUESTS, NAV_REPLIES)
    dfs = map_concurrently(spark, Delivery(spark, data_dir).read_undeclared, datasets)
    dfs_by_name = {dataset.name: df for dataset, df in zip(datasets, dfs, strict=True)}
    return codes.check_codes(dfs_by_name.pop(FUND_MASTER.name), dfs_by_name)


def transaction_rule_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the transactions below their scheme's minimum, before its launch, or without a verified identity."""
    zone = open_zone(spark, data_dir)
    return breaches.find_rule_breaches(
        zone.read(FACT_TRANSACTIONS), zone.read(DIM_FUND)
    )


def fund_master_domains(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct fund houses, categories, sub-categories and risk grades in the fund master."""
    return register.list_distinct_values(Delivery(spark, data_dir).read(FUND_MASTER))


def scheme_code_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the scheme codes that appear only in the fund master or only in the NAV history."""
    delivery = Delivery(spark, data_dir)
    return register.code_coverage(
        delivery.read(FUND_MASTER), delivery.read(NAV_HISTORY)
    )


def expense_ratio_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the schemes whose reported expense ratio lies outside 0.1% to 2.5%."""
    return plausibility.expense_ratio_outliers(
        RawZone(spark, data_dir).read(FACT_PERFORMANCE)
    )


def constraint_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each not-null, allowed-value and primary-key constraint."""
    zone = RawZone(spark, data_dir)
    return constraints.constraint_violations(
        {table: zone.raw(table) for table in DELIVERED_TABLES}
    )


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the cleaned rows whose scheme is not in the fund master or whose date lies outside the calendar."""
    return constraints.foreign_key_orphans(open_zone(spark, data_dir))


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each cleaning rule drops, fills with defaults or adds."""
    zone = RawZone(spark, data_dir)
    return audit.cleaning_audit(
        zone.raw(FACT_NAV), zone.raw(FACT_TRANSACTIONS), zone.raw(FACT_PERFORMANCE)
    )


def nav_price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the one-day NAV spikes that pass cleaning but are most likely data entry errors."""
    return prices.find_price_spikes(open_zone(spark, data_dir).observed_navs())


def vendor_figure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the rating vendor's return and risk metrics with those recomputed from prices."""
    zone = RawZone(spark, data_dir)
    return prices.vendor_figure_gaps(
        zone.raw(FACT_PERFORMANCE),
        zone.observed_navs(),
        zone.read(DIM_FUND),
        zone.read(BENCHMARK_INDICES),
    )
