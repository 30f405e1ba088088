"""First stage of every load: read a dataset once and split its rows into valid and rejected rows."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from fundloom.operators.grouping import find_duplicate_keys, filter_unique_keys
from fundloom.operators.joins import join_summary
from fundloom.operators.series import (
    count_gap_days,
    explode_gap_days,
    aggregate_value_range,
)
from fundloom.operators.sizing import repartition_by_keys
from fundloom.session import METHOD_LIMIT_SETTING, TUNING_CONFIG, borrowed_setting
from fundloom.sources import csv
from fundloom.sources.delivery import ORIGINAL_COLUMN, Delivery
from fundloom.sources.parquet import stage
from fundloom.warehouse import cleaning
from fundloom.warehouse.schema import FACT_NAV, Table
from fundloom.warehouse.zones import FULL_LOAD, Warehouse

# Reject reasons for a row that has all required values: it conflicts with a row in its delivery, or with a stored row.
KEY_CONFLICT = "conflict"
ALREADY_STORED = "already_stored"


@dataclass(frozen=True)
class LoadReport:
    """Row counts and data quality metrics for the load of one dataset.

    Attributes:
        rejected: Rejected row counts by reason. The rows themselves are saved in the warehouse's load findings.
        defaulted: Counts of missing or unparseable values in valid rows that were replaced by a default, by column.
        filled_rows: Number of stored rows that were forward-filled for days without a price.
        unreadable: Counts of non-numeric values in numeric CSV columns that became null, by column.
    """

    table_name: str
    raw_rows: int
    rejected: Mapping[str, int]
    defaulted: Mapping[str, int]
    filled_rows: int
    stored_rows: int
    unreadable: Mapping[str, int] = field(default_factory=dict)

    @property
    def merged_copies(self) -> int:
        """Number of rows removed by deduplication."""
        return (
            self.raw_rows
            - sum(self.rejected.values())
            + self.filled_rows
            - self.stored_rows
        )

    @property
    def needs_attention(self) -> bool:
        """Whether any row was rejected or any value failed type conversion."""
        return bool(self.rejected or self.unreadable)

    def __str__(self) -> str:
        details = {
            f"with unreadable {name}": count for name, count in self.unreadable.items()
        }
        details |= {
            f"rejected as {reason}": count for reason, count in self.rejected.items()
        }
        details["copies merged"] = self.merged_copies
        details |= {
            f"with {name} defaulted": count for name, count in self.defaulted.items()
        }
        details["before filling"] = (
            self.stored_rows - self.filled_rows if self.filled_rows else 0
        )
        summary = "".join(
            f"{count} {label}, " for label, count in details.items() if count
        )
        return f"{self.table_name}: {self.raw_rows} raw rows, {summary}{self.stored_rows} stored"


@dataclass(frozen=True)
class ValidatedDataset:
    """A dataset validated in a single pass over the raw data, with its rows staged in ``folder``.

    Attributes:
        valid: The standardised rows that have all required values.
        kept: The valid rows to store, one per key, before gap filling.
        filled: The kept rows plus, for NAVs, the forward-filled days between them.
        rejected: Invalid and conflicting rows, each as a ``reject_reason`` and a JSON ``record``.
    """

    table: Table
    folder: str
    valid: DataFrame
    kept: DataFrame
    filled: DataFrame
    rejected: DataFrame
    raw_rows: int
    defaulted: Mapping[str, int]
    unreadable: Mapping[str, int]

    def report(
        self, rejected: Mapping[str, int], stored_rows: int, filled_rows: int
    ) -> LoadReport:
        """Build the load report after the rows have been written."""
        counts = (
            self.raw_rows,
            rejected,
            self.defaulted,
            filled_rows,
            stored_rows,
            self.unreadable,
        )
        return LoadReport(self.table.name, *counts)


def validate_dataset(
    table: Table, delivery: Delivery, staging_dir: str
) -> ValidatedDataset:
    """Validate, standardise and stage a dataset. Invalid rows keep their raw field values."""
    raw_df = delivery.read_with_original(table.source)
    observation = Observation()
    is_valid = F.col("reject_reason").isNull()
    cast_columns = [
        original.name
        for original in raw_df.schema[ORIGINAL_COLUMN].dataType
        if original.dataType != raw_df.schema[original.name].dataType
    ]
    missing_conditions = {
        name: cleaning.recognised_value(table, name).isNull() for name in table.defaults
    }
    metric_flags = {
        f"defaulted {name}": is_valid & is_missing
        for name, is_missing in missing_conditions.items()
    }
    metric_flags |= {
        f"unreadable {name}": csv.is_conversion_failure(
            F.col(ORIGINAL_COLUMN)[name], F.col(name)
        )
        for name in cast_columns
    }
    flagged_df = raw_df.withColumn(
        "reject_reason", cleaning.reject_reason(table)
    ).select(
        *cleaning.standardise_columns(table),
        "reject_reason",
        F.when(~is_valid, _as_json(F.col(ORIGINAL_COLUMN))).alias("record"),
        F.when(is_valid, "valid").otherwise("invalid").alias("status"),
        *[flag.alias(name) for name, flag in metric_flags.items()],
    )
    observed_df = flagged_df.observe(
        observation,
        F.count("*").alias("rows"),
        *[F.count_if(name).alias(name) for name in metric_flags],
    )
    folder = f"{staging_dir}/{table.name}"
    with borrowed_setting(
        delivery.spark,
        METHOD_LIMIT_SETTING,
        TUNING_CONFIG[METHOD_LIMIT_SETTING],
        default="65535",
    ):
        staged_df = stage(
            observed_df.drop(*metric_flags), f"{folder}/rows", "status", compact=True
        )
    valid_df = staged_df.filter(F.col("status") == "valid").select(*table.cleaned_types)
    accepted_df = valid_df
    filled_df = valid_df
    rejected_df = staged_df.filter(F.col("status") == "invalid").select(
        "reject_reason", "record"
    )
    if table.primary_key:
        accepted_df, filled_df, conflicts_df = _split_key_conflicts(
            table, valid_df, folder
        )
        rejected_df = rejected_df.union(
            to_rejected_records(table, conflicts_df, KEY_CONFLICT)
        )
    counts = observation.get
    defaulted = {name: counts[f"defaulted {name}"] for name in table.defaults}
    unreadable = {
        name: count for name in cast_columns if (count := counts[f"unreadable {name}"])
    }
    return ValidatedDataset(
        table,
        folder,
        valid_df,
        accepted_df,
        filled_df,
        rejected_df,
        counts["rows"],
        defaulted,
        unreadable,
    )


def _split_key_conflicts(
    table: Table, valid_df: DataFrame, folder: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return one row per non-conflicting key, those rows after gap filling, and all rows with conflicting keys."""
    if table is FACT_NAV:
        # A single aggregation finds the days with a consistent NAV, the days with conflicting NAVs and, while each
        # scheme's rows are still in the same partition, the gaps to fill.
        unique_nav = F.when(F.col("low") == F.col("high"), F.col("low"))
        is_conflict = F.col("nav").isNull()
        daily_df = aggregate_value_range(valid_df, table.primary_key, "nav").select(
            *table.primary_key, unique_nav.alias("nav")
        )
        gap_days = count_gap_days(["amfi_code", is_conflict], "date")
        ranges_df = stage(
            daily_df.withColumn("gap", gap_days), f"{folder}/ranges", compact=True
        )
        consistent_df = ranges_df.filter(~is_conflict)
        conflicts_df = ranges_df.filter(is_conflict)
        accepted_df = repartition_by_keys(consistent_df.drop("gap"), "amfi_code")
        filled_df = explode_gap_days(consistent_df, "date", "gap")
        # Stage the conflicting keys separately so their size is known: a small set joins without shuffling all rows.
        conflicts_df = stage(
            conflicts_df.select(*table.primary_key), f"{folder}/disputed"
        )
    else:
        accepted_df = filter_unique_keys(valid_df, table.primary_key)
        conflicts_df = find_duplicate_keys(valid_df, table.primary_key)
        filled_df = accepted_df
    return (
        accepted_df,
        filled_df,
        join_summary(valid_df, conflicts_df, table.primary_key, "left_semi"),
    )


def to_rejected_records(table: Table, df: DataFrame, reason: str) -> DataFrame:
    """Convert standardised rows to the rejected-row schema: ``reject_reason`` and a JSON ``record``."""
    return df.select(
        F.lit(reason).alias("reject_reason"),
        _as_json(F.struct(*table.source.columns)).alias("record"),
    )


def observe_row_counts(
    table: Table, df: DataFrame, observation: Observation
) -> DataFrame:
    """Attach ``stored_rows`` and ``filled_rows`` metrics, available in ``observation`` once the result is written."""
    is_filled = (
        F.col("date") > F.col("source_date") if table is FACT_NAV else F.lit(False)
    )
    return df.observe(
        observation,
        F.count("*").alias("stored_rows"),
        F.count_if(is_filled).alias("filled_rows"),
    )


def save_rejected(
    warehouse: Warehouse, table: Table, rejected: DataFrame, batch: str = FULL_LOAD
) -> dict[str, int]:
    """Write a batch's rejected rows, overwriting any earlier attempt, and return their counts by reason."""
    observation = Observation()
    reasons = (*table.required, KEY_CONFLICT, ALREADY_STORED)
    counts = [
        F.count_if(F.col("reject_reason") == reason).alias(reason) for reason in reasons
    ]
    rejected.observe(observation, *counts).write.mode("overwrite").parquet(
        _rejected_path(warehouse, table, batch)
    )
    return {reason: count for reason, count in observation.get.items() if count}


def read_rejected_rows(
    warehouse: Warehouse, table: Table, batch: str = FULL_LOAD
) -> DataFrame:
    """Read the rows rejected by the last full load or a later batch, as ``reject_reason`` and a JSON ``record``."""
    return warehouse.spark.read.parquet(_rejected_path(warehouse, table, batch))


def _rejected_path(warehouse: Warehouse, table: Table, batch: str) -> str:
    return warehouse.findings_path(f"{table.name}_rejected/{batch}")


def _as_json(row: Column) -> Column:
    return F.to_json(row, {"ignoreNullFields": "false"})
