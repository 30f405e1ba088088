"""Idempotent batch appends of cleaned rows to warehouse tables.

Columns are matched by name, and surrogate keys continue from the stored maximum. Parquet enforces no constraints, so
they are checked here: any violation raises ``ConstraintError`` and leaves the table unchanged. A batch whose name is
already committed is skipped, so the same batches can safely be retried after an interruption.

The daily NAV table stays gapless: dates between a scheme's stored prices and a batch's are forward-filled on append.
"""

import logging

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fundloom.operators.row_ids import with_consecutive_ids
from fundloom.operators.sizing import aggregate_skewed
from fundloom.sources import files, scratch
from fundloom.sources.datasets import as_ddl
from fundloom.sources.parquet import stage
from fundloom.warehouse.schema import FACT_NAV, Table
from fundloom.warehouse.screening import observe_row_counts
from fundloom.warehouse.zones import BATCH_COLUMN, Warehouse

logger = logging.getLogger(__name__)


class ConstraintError(ValueError):
    """Raised when a batch violates its table's constraints."""


def append_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch: str
) -> bool:
    """Append the rows as ``batch`` unless it is already committed. Return whether the batch was appended."""
    if batch in warehouse.batches(table):
        logger.info("%s already holds batch %s", table.name, batch)
        return False
    append_new_batch(warehouse, table, rows, batch)
    return True


def append_new_batch(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch: str
) -> dict[str, int]:
    """Append a batch that is not yet in the table. Return its ``stored_rows`` and ``filled_rows`` counts."""
    with scratch.working_copy(rows.select(*_typed_columns(table))) as staged:
        return append_staged(warehouse, table, staged, batch)


def append_batches(
    warehouse: Warehouse, table: Table, rows: DataFrame, batch: Column
) -> list[str]:
    """Backfill a table: partition the rows by the ``batch`` expression and append the batches in name order.

    The input is read once, regardless of the number of batches. Return the names of the newly appended batches.
    """
    batch_name = F.coalesce(
        F.nullif(batch.cast("string"), F.lit("")),
        F.raise_error("a row has no batch name"),
    )
    batched_df = rows.select(*_typed_columns(table), batch_name.alias(BATCH_COLUMN))
    is_committed = F.col(BATCH_COLUMN).isin(warehouse.batches(table))
    with scratch.temporary_folder(warehouse.spark, "staging") as staging_dir:
        path = f"{staging_dir}/{table.name}"
        prefix = f"{BATCH_COLUMN}="
        stage(batched_df.filter(~is_committed), path, BATCH_COLUMN)
        partitions = [
            name
            for name in files.list_names(warehouse.spark, path)
            if name.startswith(prefix)
        ]
        for partition in partitions:
            staged = warehouse.spark.read.schema(
                as_ddl(_get_input_types(table))
            ).parquet(f"{path}/{partition}")
            append_staged(warehouse, table, staged, partition.removeprefix(prefix))
    return [partition.removeprefix(prefix) for partition in partitions]


def _get_input_types(table: Table) -> dict[str, str]:
    return {
        name: dtype
        for name, dtype in table.stored_types.items()
        if name != table.surrogate_key
    }


def _typed_columns(table: Table) -> list[Column]:
    return [F.col(name).cast(dtype) for name, dtype in _get_input_types(table).items()]


def append_staged(
    warehouse: Warehouse, table: Table, staged: DataFrame, batch: str
) -> dict[str, int]:
    """Append a new batch like ``append_new_batch``, but without making a staging copy.

    ``staged`` must be an unfiltered read of one Parquet directory, already in the table's column types.
    """
    violation_counts = {
        **_count_rule_violations(table, staged),
        "repeated primary keys": _count_duplicate_keys(warehouse, table, staged),
    }
    if violations := {rule: count for rule, count in violation_counts.items() if count}:
        raise ConstraintError(f"batch {batch} does not fit {table.name}: {violations}")
    last_id = warehouse.last_id(table)
    if table.surrogate_key:
        staged, last_id = with_consecutive_ids(
            staged, table.surrogate_key, after=last_id
        )
    if table is FACT_NAV and warehouse.batches(table):
        staged = staged.unionByName(_fill_boundary_gaps(warehouse.read(table), staged))
    observation = Observation()
    warehouse.add_batch(
        table, observe_row_counts(table, staged, observation), batch, last_id
    )
    logger.info("appended batch %s to %s", batch, table.name)
    return observation.get


def _fill_boundary_gaps(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Return forward-filled NAVs for the gaps between each scheme's stored dates and new dates before or after them."""
    fill_columns = ("nav", "source_date")
    date_bounds = F.min("date").alias("first"), F.max("date").alias("last")
    range_summary = F.struct(
        *date_bounds, *[F.max_by(name, "date").alias(name) for name in fill_columns]
    )
    joined_df = new_df.join(
        stored_df.groupBy("amfi_code").agg(range_summary.alias("stored")), "amfi_code"
    )
    ranges_df = joined_df.groupBy(
        "amfi_code", "stored", F.col("date") < F.col("stored.first")
    ).agg(range_summary.alias("new"))
    earlier = F.least("stored", "new")
    later = F.greatest("stored", "new")
    gap_start = F.date_add(earlier["last"], 1)
    gap_end = F.date_sub(later["first"], 1)
    gap_dates = F.explode(F.sequence(gap_start, gap_end)).alias("date")
    return ranges_df.filter(gap_start <= gap_end).select(
        "amfi_code", gap_dates, *[earlier[name].alias(name) for name in fill_columns]
    )


def _count_rule_violations(table: Table, staged: DataFrame) -> dict[str, int]:
    checks = {f"null {name}": F.col(name).isNull() for name in table.required_columns}
    checks |= {
        f"unknown {name}": ~F.col(name).isin(*values)
        for name, values in table.allowed.items()
    }
    return (
        staged.agg(
            *[
                F.count_if(is_violated).alias(rule)
                for rule, is_violated in checks.items()
            ]
        )
        .first()
        .asDict()
    )


def _count_duplicate_keys(warehouse: Warehouse, table: Table, staged: DataFrame) -> int:
    if not table.primary_key:
        return 0
    key_columns = list(table.primary_key)
    keys_df = staged.select(*key_columns)
    if warehouse.batches(table):
        # If the key includes the date, duplicates can only occur within the batch's date range.
        date_range = (
            staged.agg(F.min(table.day), F.max(table.day)).dropna().first()
            if table.day in key_columns
            else None
        )
        keys_df = keys_df.union(
            warehouse.read(table, date_range)
            .select(*key_columns)
            .join(keys_df, key_columns, "left_semi")
        )
    key_counts_df = aggregate_skewed(
        keys_df.withColumn("copies", F.lit(1)),
        key_columns,
        F.sum("copies").alias("copies"),
    )
    return key_counts_df.filter(F.col("copies") > 1).count()
