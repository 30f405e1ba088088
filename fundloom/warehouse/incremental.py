"""Incremental load: append a delivery to the warehouse without rebuilding it.

Existing rows and their ids never change. As long as deliveries do not overlap in time, the result matches a single
full load of all of them. Each table commits a delivery independently and skips one that it has already committed, so
an interrupted run can be completed by rerunning it.
"""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.sizing import repartition_by_keys
from fundloom.session import map_concurrently
from fundloom.sources import scratch
from fundloom.sources.parquet import stage
from fundloom.warehouse import cleaning
from fundloom.warehouse.append import append_new_batch, append_staged
from fundloom.warehouse.schema import DATED_TABLES, FACT_NAV, Table
from fundloom.warehouse.screening import (
    ALREADY_STORED,
    LoadReport,
    ValidatedDataset,
    to_rejected_records,
    save_rejected,
    validate_dataset,
)
from fundloom.warehouse.zones import RawZone, Warehouse, validate_batch_name

logger = logging.getLogger(__name__)


def append_delivery(
    raw_zone: RawZone,
    warehouse: Warehouse,
    batch: str,
    tables: Sequence[Table] = DATED_TABLES,
) -> dict[Table, LoadReport]:
    """Clean a delivery and append it as ``batch``. Return a report for each table that did not have the batch yet.

    Rejected rows are saved to the load findings under the batch name, as are NAVs that conflict with the stored value
    for their scheme and date. Correcting history requires a full refresh, or the stream that repairs filled dates.
    """
    validate_batch_name(batch)
    spark = warehouse.spark
    pending_tables = [
        table for table in tables if batch not in warehouse.batches(table)
    ]
    with scratch.temporary_folder(spark, "staging") as staging_dir:
        validated_datasets = map_concurrently(
            spark,
            lambda table: validate_dataset(table, raw_zone.delivery, staging_dir),
            pending_tables,
        )
        reports = map_concurrently(
            spark,
            lambda validated: _add(validated, warehouse, batch),
            validated_datasets,
        )
    return dict(zip(pending_tables, reports, strict=True))


def _add(validated: ValidatedDataset, warehouse: Warehouse, batch: str) -> LoadReport:
    table = validated.table
    accepted_df = validated.kept
    rejected_df = validated.rejected
    if table is FACT_NAV and warehouse.batches(table):
        accepted_df, conflicting_df = _split_new_and_conflicting_navs(
            accepted_df, warehouse, validated.folder
        )
        rejected_df = rejected_df.union(
            to_rejected_records(table, conflicting_df, ALREADY_STORED)
        )
    elif table is FACT_NAV:
        accepted_df = cleaning.filled_navs(accepted_df)
    # Save rejected rows first, because a committed batch is never reprocessed.
    reject_counts = save_rejected(warehouse, table, rejected_df, batch)
    # Tables without a primary key need no deduplication, so reuse the rows staged during validation.
    append_fn = append_new_batch if table.primary_key else append_staged
    report = validated.report(
        reject_counts, **append_fn(warehouse, table, accepted_df, batch)
    )
    logger.log(
        logging.WARNING if report.needs_attention else logging.INFO,
        "%s: %s",
        batch,
        report,
    )
    return report


def _split_new_and_conflicting_navs(
    observed_df: DataFrame, warehouse: Warehouse, staging_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Return forward-filled NAVs outside each scheme's stored date range, and NAVs that conflict with stored ones."""
    nav_date = F.col("date")
    first_date = F.col("first")
    last_date = F.col("last")
    ranges_df = (
        warehouse.read(FACT_NAV)
        .groupBy("amfi_code")
        .agg(F.min(nav_date).alias("first"), F.max(nav_date).alias("last"))
    )
    range_position = (
        F.when(nav_date < first_date, "before")
        .when(nav_date <= last_date, "within")
        .otherwise("after")
        .alias("side")
    )
    classified_df = observed_df.join(ranges_df, "amfi_code", "left").select(
        *observed_df.columns, range_position
    )
    classified_df = repartition_by_keys(
        stage(classified_df, f"{staging_dir}/placed", "side"), "amfi_code"
    )
    before_df, within_df, after_df = (
        classified_df.filter(F.col("side") == position).drop("side")
        for position in ("before", "within", "after")
    )
    filled_df = cleaning.filled_navs(before_df).union(cleaning.filled_navs(after_df))
    # Compare only the overlapping date range, so a delivery of new dates does not shuffle stored prices.
    overlap_range = within_df.agg(F.min(nav_date), F.max(nav_date)).dropna().first()
    return filled_df, (
        within_df.join(
            warehouse.read(FACT_NAV, overlap_range), observed_df.columns, "left_anti"
        )
        if overlap_range
        else within_df
    )
