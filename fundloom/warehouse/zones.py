"""The three zones that provide cleaned tables: a raw delivery, the processed CSV folder and the warehouse.

Each has a ``read(table)`` method, so a report can run on any of them.
"""

import re
from dataclasses import dataclass, field
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.sources import csv, files
from fundloom.sources.datasets import as_ddl
from fundloom.sources.delivery import DateLayouts, Delivery
from fundloom.sources.parquet import COMPACT_OPTIONS, literal_table, unsorted_writes
from fundloom.warehouse import cleaning
from fundloom.warehouse.calendar import build_date_dimension
from fundloom.warehouse.schema import DIM_DATE, DIM_FUND, FACT_NAV, TABLES, Table

BATCH_COLUMN = "load_batch"
YEAR_COLUMN = "stored_year"
FULL_LOAD = "full"


class Zone(Protocol):
    """Interface for reading cleaned tables."""

    def read(self, table: Table) -> DataFrame:
        """Read the cleaned table."""


@dataclass(frozen=True)
class RawZone:
    """A raw delivery, cleaned on read. Nothing is persisted, and a query scans only the columns it needs."""

    spark: SparkSession
    folder: str
    date_layouts: DateLayouts = field(default_factory=dict)

    @property
    def delivery(self) -> Delivery:
        """The delivery that holds the source datasets."""
        return Delivery(self.spark, self.folder, self.date_layouts)

    def raw(self, table: Table) -> DataFrame:
        """Read the table's source dataset without cleaning it."""
        return self.delivery.read(table.source)

    def read(self, table: Table) -> DataFrame:
        """Return the rows that a load would store, without surrogate keys."""
        return (
            build_date_dimension(self.spark)
            if table is DIM_DATE
            else cleaning.clean(table, self.raw(table))
        )

    def observed_navs(self) -> DataFrame:
        """Return NAVs for trading days only, before gap filling."""
        return cleaning.observed_navs(
            cleaning.filter_valid_rows(FACT_NAV, self.raw(FACT_NAV))
        )


@dataclass(frozen=True)
class ProcessedZone:
    """Cleaned datasets exported as CSV under their source names, for external tools.

    Plain CSV is many times the size of the tables, so the part files are gzipped unless ``compressed`` is false.
    """

    spark: SparkSession
    folder: str
    compressed: bool = True

    def path(self, table: Table) -> str:
        """Return the directory that holds the table's part files."""
        return f"{self.folder}/{(table.source or table).name}.csv"

    def read(self, table: Table) -> DataFrame:
        """Read the export, matching columns by header and casting them to their declared types."""
        text_df = csv.read_text(
            self.spark, self.path(table), table.cleaned_types, line_breaks=True
        )
        return csv.convert_columns(text_df, table.cleaned_types)

    def read_back(self, table: Table) -> DataFrame:
        """Read the rows exactly as ``replace`` wrote them, failing on a header mismatch or malformed row."""
        return csv.read_strict(self.spark, self.path(table), table.cleaned_types)

    def replace(self, table: Table, df: DataFrame) -> None:
        """Write the rows as CSV, overwriting the previous export."""
        csv.write(df.select(*table.cleaned_types), self.path(table), self.compressed)


@dataclass(frozen=True)
class Warehouse:
    """The stored star schema: one Parquet directory per table, partitioned by batch and, for large tables, by year.

    Each table's commit log records its committed batches and their highest surrogate key. This lets an
    interrupted load be retried, and an append continue the key sequence without scanning the table.
    """

    spark: SparkSession
    folder: str

    def path(self, table: Table) -> str:
        """Return the table's directory."""
        return f"{self.folder}/{table.name}"

    def findings_path(self, name: str) -> str:
        """Return the path for load findings that need manual review, such as rejected rows."""
        return f"{self.folder}/load_findings/{name}"

    def batches(self, table: Table) -> list[str]:
        """Return the names of the table's committed batches, oldest first."""
        return self._state(table)["batches"]

    def last_id(self, table: Table) -> int:
        """Return the highest stored surrogate key, or 0 for an empty table."""
        return self._state(table)["last_id"]

    def read(
        self, table: Table, date_range: tuple[date, date] | None = None
    ) -> DataFrame:
        """Read all committed batches, optionally filtered to the inclusive ``date_range``."""
        batches = self.batches(table)
        if not batches:
            raise FileNotFoundError(
                f"{table.name} has not been loaded into {self.folder}"
            )
        reader = self.spark.read.schema(
            as_ddl({**table.stored_types, BATCH_COLUMN: "string", YEAR_COLUMN: "int"})
        )
        df = reader.parquet(self.path(table)).filter(F.col(BATCH_COLUMN).isin(batches))
        if date_range:
            if not table.day:
                raise ValueError(f"the rows of {table.name} are not dated")
            df = df.filter(F.col(table.day).between(*date_range))
            if table.by_year:
                df = df.filter(
                    F.col(YEAR_COLUMN).between(*[day.year for day in date_range])
                )
        return df.select(*table.stored_types)

    def observed_navs(self) -> DataFrame:
        """Return NAVs for trading days only, excluding forward-filled rows."""
        return (
            self.read(FACT_NAV)
            .filter(F.col("date") == F.col("source_date"))
            .drop("source_date")
        )

    def replace(self, table: Table, df: DataFrame, last_id: int = 0) -> None:
        """Overwrite the table with a full load, replacing all earlier batches."""
        batch_df = df.select(*table.stored_types, F.lit(FULL_LOAD).alias(BATCH_COLUMN))
        _overwrite(table, batch_df, self.path(table), BATCH_COLUMN)
        self._log(table).commit({"batches": [FULL_LOAD], "last_id": last_id})

    def reset(self, table: Table) -> None:
        """Truncate the table, creating it if it does not exist."""
        self.replace(table, literal_table(self.spark, [], as_ddl(table.stored_types)))

    def add_batch(
        self, table: Table, df: DataFrame, batch: str, last_id: int = 0
    ) -> None:
        """Append a batch, overwriting any uncommitted attempt with the same name."""
        batches = self.batches(table)
        if validate_batch_name(batch) in batches:
            raise ValueError(f"{table.name} already has the batch name {batch!r}")
        _overwrite(
            table,
            df.select(*table.stored_types),
            f"{self.path(table)}/{BATCH_COLUMN}={batch}",
        )
        self._log(table).commit({"batches": [*batches, batch], "last_id": last_id})

    def register_views(self) -> None:
        """Register every loaded table as a temporary view of the same name."""
        for table in filter(self.batches, TABLES):
            self.read(table).createOrReplaceTempView(table.name)

    def _log(self, table: Table) -> files.CommitLog:
        return files.CommitLog(self.spark, self.path(table))

    def _state(self, table: Table) -> dict:
        return self._log(table).latest() or {"batches": [], "last_id": 0}


def validate_batch_name(batch: str) -> str:
    """Return the batch name, or raise ``ValueError`` if it is not a safe directory name."""
    if not re.fullmatch(r"\w[\w.-]*", batch, re.ASCII):
        raise ValueError(
            f"{batch!r} is not a batch name of letters, digits and '_', with '.' and '-' after the first"
        )
    return batch


def _overwrite(table: Table, df: DataFrame, path: str, *partition_by: str) -> None:
    if table.by_year:
        df = df.withColumn(YEAR_COLUMN, F.year(table.day))
        partition_by = (*partition_by, YEAR_COLUMN)
    writer = df.write.mode("overwrite").options(
        partitionOverwriteMode="static", **COMPACT_OPTIONS
    )
    with unsorted_writes(df.sparkSession):
        writer.partitionBy(*partition_by).parquet(path)


def open_zone(spark: SparkSession, folder: str) -> RawZone | Warehouse:
    """Open ``folder`` as a warehouse if one has been loaded there, otherwise as a raw zone."""
    warehouse = Warehouse(spark, folder)
    return (
        warehouse
        if files.exists(spark, warehouse.path(DIM_FUND))
        else RawZone(spark, folder)
    )
