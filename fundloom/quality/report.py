"""Build the data quality report for a CSV delivery: one table of findings, ``(dataset, metric, item, value)``."""

from collections.abc import Iterator
from functools import partial
from operator import call

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fundloom.functions.generators import explode_named_values
from fundloom.operators.grouping import union_all, drop_nulls
from fundloom.quality import register
from fundloom.quality.profile import LOADED, Profile, profile_dataset
from fundloom.session import map_concurrently
from fundloom.sources import scratch
from fundloom.sources.datasets import (
    FUND_MASTER,
    NAV_HISTORY,
    NAV_REQUESTS,
    WAREHOUSE_DATASETS,
    Dataset,
)
from fundloom.sources.delivery import Delivery
from fundloom.sources.parquet import literal_table, save

UNMATCHED_SAMPLE_SIZE = 10


def write_quality_report(
    spark: SparkSession,
    raw_dir: str,
    report_dir: str,
    name_checks: DataFrame | None = None,
) -> DataFrame:
    """Profile the delivery, overwrite the previous report, and return the findings.

    The report has two tables: ``findings``, and ``load_status`` with the error of any dataset that failed to load.
    Load failures are not fatal; dependent checks are skipped. ``name_checks`` is the optional result of
    ``feed.replies.check_names``, whose mismatches are added to the findings.
    """
    delivery = Delivery(spark, raw_dir)
    other_datasets = [
        dataset
        for dataset in WAREHOUSE_DATASETS
        if dataset not in (FUND_MASTER, NAV_HISTORY)
    ]
    checks = [partial(_check_register, delivery), partial(_check_names, name_checks)]
    checks += [
        partial(profile_dataset, delivery, dataset) for dataset in other_datasets
    ]
    (master_profile, history_profile, master_findings), name_findings, *profiles = (
        map_concurrently(spark, call, checks)
    )
    profiles += [master_profile, history_profile]

    metric_rows = [
        (profile.dataset.name, *finding)
        for profile in profiles
        for finding in _iter_profile_metrics(profile)
    ]
    sections = [
        literal_table(
            spark,
            metric_rows,
            "dataset string, metric string, item string, value bigint",
        )
    ]
    sections += master_findings + name_findings
    statuses = [
        (profile.dataset.name, profile.status, profile.error) for profile in profiles
    ]
    load_status_df = literal_table(
        spark, statuses, "dataset string, status string, error string"
    )
    tables = {"findings": union_all(sections), "load_status": load_status_df}
    return map_concurrently(
        spark,
        lambda name: save(tables[name].hint("rebalance"), f"{report_dir}/{name}"),
        tables,
    )[0]


def _check_register(delivery: Delivery) -> tuple[Profile, Profile, list[DataFrame]]:
    """Profile the fund master and NAV history, and compare them while the larger datasets are still being read."""
    tasks = [
        partial(profile_dataset, delivery, FUND_MASTER),
        partial(profile_dataset, delivery, NAV_HISTORY, True),
    ]
    master_profile, history_profile = map_concurrently(delivery.spark, call, tasks)
    if master_profile.status != LOADED:
        return master_profile, history_profile, []
    sections = list(_register_findings(master_profile.rows))
    if history_profile.status == LOADED:
        sections.extend(_coverage_findings(master_profile.rows, history_profile.codes))
    return (
        master_profile,
        history_profile,
        [scratch.checkpoint(union_all(sections).hint("rebalance"))],
    )


def _check_names(name_checks: DataFrame | None) -> list[DataFrame]:
    if name_checks is None:
        return []
    mismatches_df = name_checks.filter(~F.col("name_matches"))
    findings_df = _select_findings(
        mismatches_df,
        NAV_REQUESTS,
        "name_mismatch",
        F.lit(1),
        item=F.col("scheme_code"),
    )
    return [scratch.checkpoint(findings_df.hint("rebalance"))]


def _select_findings(
    df: DataFrame,
    dataset: Dataset,
    metric: str | Column,
    value: Column,
    item: str | Column = "",
) -> DataFrame:
    return df.select(
        F.lit(dataset.name).alias("dataset"),
        F.lit(metric).alias("metric"),
        F.lit(item).cast("string").alias("item"),
        value.cast("bigint").alias("value"),
    )


def _iter_profile_metrics(profile: Profile) -> Iterator[tuple[str, str, int]]:
    yield "loaded", "", int(profile.status == LOADED)
    if profile.status == LOADED:
        yield "rows", "", profile.row_count
        yield "columns", "", len(profile.rows.columns)
        yield "duplicate_rows", "", profile.duplicate_count
        yield from (
            ("missing", name, count) for name, count in profile.missing_counts.items()
        )


def _register_findings(fund_master_df: DataFrame) -> Iterator[DataFrame]:
    role_columns = register.find_role_columns(fund_master_df.columns).values()
    counts_df = fund_master_df.agg(
        *[F.count_distinct(name).alias(name) for name in role_columns]
    )
    counts_df = counts_df.select(
        explode_named_values(
            {name: F.col(name) for name in role_columns}, "column", "size"
        )
    )
    yield _select_findings(
        counts_df, FUND_MASTER, "distinct_values", F.col("size"), item=F.col("column")
    )
    yield _select_findings(
        register.count_code_lengths(fund_master_df),
        FUND_MASTER,
        "code_length",
        F.col("schemes"),
        item=F.col("length"),
    )
    bounds_df = fund_master_df.agg(
        F.min("amfi_code").alias("code_min"), F.max("amfi_code").alias("code_max")
    )
    bounds_df = drop_nulls(
        bounds_df.unpivot([], bounds_df.columns, "end", "code"), ["code"]
    )
    yield _select_findings(bounds_df, FUND_MASTER, F.col("end"), F.col("code"))


def _coverage_findings(
    fund_master_df: DataFrame, history_df: DataFrame
) -> Iterator[DataFrame]:
    presence_df = scratch.checkpoint(register.code_presence(fund_master_df, history_df))
    in_master = F.col("register_rows") > 0
    in_history = F.col("history_rows") > 0
    for dataset, in_dataset, in_other in (
        (FUND_MASTER, in_master, in_history),
        (NAV_HISTORY, in_history, in_master),
    ):
        is_unmatched = in_dataset & ~in_other
        counts_df = presence_df.agg(
            F.count_if(in_dataset).alias("distinct_codes"),
            F.count_if(is_unmatched).alias("unmatched_codes"),
        )
        yield _select_findings(
            counts_df.unpivot([], counts_df.columns, "kind", "codes"),
            dataset,
            F.col("kind"),
            F.col("codes"),
        )
        sample_df = (
            presence_df.filter(is_unmatched)
            .orderBy("amfi_code")
            .limit(UNMATCHED_SAMPLE_SIZE)
        )
        row_number = F.row_number().over(Window.orderBy("amfi_code"))
        yield _select_findings(
            sample_df, dataset, "unmatched_sample", F.col("amfi_code"), item=row_number
        )
