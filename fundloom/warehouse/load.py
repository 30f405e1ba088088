"""Full load: clean and validate raw datasets, export them as CSV and overwrite the warehouse tables.

Every dataset is read once into a staging directory before any table is modified. An unreadable delivery
therefore leaves the previous load intact, and an interrupted load can be recovered by rerunning it.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from datetime import date
from functools import partial
from operator import call

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from fundloom.operators.grouping import union_all
from fundloom.operators.row_ids import with_consecutive_ids
from fundloom.session import map_concurrently
from fundloom.sources import files, scratch
from fundloom.sources.delivery import DateLayouts
from fundloom.sources.parquet import literal_table, save
from fundloom.warehouse.calendar import CALENDAR_SPAN, build_date_dimension
from fundloom.warehouse.plausibility import expense_ratio_outliers
from fundloom.warehouse.schema import (
    DIM_DATE,
    DIMENSIONS,
    FACT_NAV,
    FACT_PERFORMANCE,
    TABLES,
    Table,
)
from fundloom.warehouse.screening import (
    LoadReport,
    ValidatedDataset,
    observe_row_counts,
    save_rejected,
    validate_dataset,
)
from fundloom.warehouse.zones import ProcessedZone, RawZone, Warehouse, Zone

logger = logging.getLogger(__name__)

Export = Callable[[Table, DataFrame], None]


def full_refresh(
    spark: SparkSession,
    raw_dir: str,
    processed_dir: str,
    warehouse_dir: str,
    calendar_span: tuple[date, date] = CALENDAR_SPAN,
    date_layouts: DateLayouts | None = None,
    compressed: bool = True,
) -> DataFrame:
    """Rebuild all eleven tables from a delivery and return the row count reconciliation.

    Dates are parsed as ``YYYY-MM-DD`` unless ``date_layouts`` specifies other formats for a dataset. The exported CSV
    files are gzipped unless ``compressed`` is false.
    """
    processed_zone = ProcessedZone(spark, processed_dir, compressed)
    warehouse = Warehouse(spark, warehouse_dir)
    reports = load_tables(
        TABLES,
        RawZone(spark, raw_dir, date_layouts or {}),
        processed_zone,
        warehouse,
        calendar_span,
    )
    return reconcile(reports, processed_zone, warehouse)


def load_tables(
    tables: Sequence[Table],
    raw_zone: RawZone,
    processed_zone: ProcessedZone | None,
    warehouse: Warehouse,
    calendar_span: tuple[date, date] = CALENDAR_SPAN,
) -> dict[Table, LoadReport]:
    """Overwrite the given tables, dimensions first, and return a report for each table with a source dataset.

    The CSV exports are also overwritten, unless ``processed_zone`` is None.
    """
    spark = warehouse.spark
    if processed_zone and files.is_same_path(
        spark, processed_zone.folder, raw_zone.folder
    ):
        raise ValueError(
            "the processed folder must differ from the raw folder, whose files it would replace"
        )
    export = processed_zone.replace if processed_zone else lambda table, df: None
    delivered_tables = [table for table in tables if table.source]
    with scratch.temporary_folder(spark, "staging") as staging_dir:

        def prepare_writer(table: Table) -> Callable[[], LoadReport]:
            screened = validate_dataset(table, raw_zone.delivery, staging_dir)
            surrogate_key = table.surrogate_key
            numbered, last_id = (
                with_consecutive_ids(screened.kept, surrogate_key)
                if surrogate_key
                else (screened.kept, 0)
            )
            return partial(_publish, screened, numbered, last_id, export, warehouse)

        writers = dict(
            zip(
                delivered_tables,
                map_concurrently(spark, prepare_writer, delivered_tables),
                strict=True,
            )
        )
        writers[DIM_DATE] = partial(_publish_calendar, calendar_span, export, warehouse)
        reports = {}
        for is_dimension in (True, False):
            table_group = [
                table for table in tables if (table in DIMENSIONS) == is_dimension
            ]
            reports.update(
                zip(
                    table_group,
                    map_concurrently(spark, call, map(writers.get, table_group)),
                    strict=True,
                )
            )
    return {table: reports[table] for table in delivered_tables}


def export_tables(
    tables: Sequence[Table], source_zone: Zone, processed_zone: ProcessedZone
) -> None:
    """Overwrite only the CSV exports, reading from a delivery or from the warehouse."""
    map_concurrently(
        processed_zone.spark,
        lambda table: processed_zone.replace(table, source_zone.read(table)),
        tables,
    )


def reconcile(
    reports: Mapping[Table, LoadReport],
    processed_zone: ProcessedZone,
    warehouse: Warehouse,
) -> DataFrame:
    """Read back each table and its CSV export, and report whether their row counts match."""

    def read_labelled_rows(table: Table) -> DataFrame:
        table_name = F.lit(table.name).alias("table")
        exported_df = processed_zone.read_back(table).select(
            table_name, F.lit("exported").alias("side")
        )
        return exported_df.union(
            warehouse.read(table).select(table_name, F.lit("stored"))
        )

    labelled_df = union_all(
        map_concurrently(warehouse.spark, read_labelled_rows, reports)
    )
    row_counts = {
        (name, side): count
        for name, side, count in labelled_df.groupBy("table", "side").count().collect()
    }

    def compare_counts(table: Table) -> tuple:
        exported_count, stored_count = (
            row_counts.get((table.name, side), 0) for side in ("exported", "stored")
        )
        return (
            table.name,
            reports[table].raw_rows,
            exported_count,
            stored_count,
            "MATCH" if exported_count == stored_count else "MISMATCH",
        )

    ddl = "table_name string, raw_rows bigint, processed_rows bigint, table_rows bigint, status string"
    return literal_table(warehouse.spark, map(compare_counts, reports), ddl)


def _publish_calendar(
    span: tuple[date, date], export: Export, warehouse: Warehouse
) -> None:
    calendar_df = build_date_dimension(warehouse.spark, span)
    map_concurrently(
        warehouse.spark,
        lambda write: write(DIM_DATE, calendar_df),
        [export, warehouse.replace],
    )


def _publish(
    screened: ValidatedDataset,
    numbered: DataFrame,
    last_id: int,
    export: Export,
    warehouse: Warehouse,
) -> LoadReport:
    table, observation = screened.table, Observation()

    def write_table(df: DataFrame) -> None:
        warehouse.replace(table, observe_row_counts(table, df, observation), last_id)

    def write_and_export_navs() -> None:
        """Write the NAV table and export from it, so the forward fill is computed only once."""
        write_table(screened.filled)
        export(table, warehouse.read(table))

    if table is FACT_NAV:
        tasks = [write_and_export_navs]
    else:
        tasks = [partial(write_table, numbered), partial(export, table, screened.kept)]
    if table is FACT_PERFORMANCE:
        tasks.append(partial(_save_expense_ratio_outliers, screened.valid, warehouse))
    tasks.append(partial(save_rejected, warehouse, table, screened.rejected))
    *_, reject_counts = map_concurrently(warehouse.spark, call, tasks)
    report = screened.report(reject_counts, **observation.get)
    logger.log(
        logging.WARNING if report.needs_attention else logging.INFO, "%s", report
    )
    return report


def _save_expense_ratio_outliers(performance: DataFrame, warehouse: Warehouse) -> None:
    path = warehouse.findings_path("expense_ratio_outliers")
    if outlier_count := save(expense_ratio_outliers(performance), path).count():
        logger.warning(
            "%d schemes have an unusual expense ratio; see %s", outlier_count, path
        )
