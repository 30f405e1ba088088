"""Reader for a delivery: a directory of raw datasets in Parquet or CSV format."""

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.dates import parse_day
from fundloom.sources import csv, files
from fundloom.sources.datasets import DAY_TEXT, WAREHOUSE_DATASETS, Dataset, as_ddl

# Maps each dataset name to its date formats, in the order they are tried.
DateLayouts = Mapping[str, Sequence[str]]

ORIGINAL_COLUMN = "as_delivered"


@dataclass(frozen=True)
class Delivery:
    """Resolves each dataset to ``<name>.parquet`` or ``<name>.csv``, either a file or a directory of part files.

    Suppliers often number their CSV files, so a numeric prefix such as ``01_`` is accepted. For datasets listed in
    ``date_layouts``, dates are normalized to ``YYYY-MM-DD``, or set to null if no format matches.
    """

    spark: SparkSession
    folder: str
    date_layouts: DateLayouts = field(default_factory=dict)

    def __post_init__(self) -> None:
        if unknown := set(self.date_layouts) - {
            dataset.name for dataset in WAREHOUSE_DATASETS
        }:
            raise ValueError(
                f"date layouts are given for unknown datasets: {', '.join(sorted(unknown))}"
            )

    def read(self, dataset: Dataset) -> DataFrame:
        """Read the dataset with its declared raw schema."""
        return self.read_with_original(dataset).drop(ORIGINAL_COLUMN)

    def read_with_original(self, dataset: Dataset) -> DataFrame:
        """Read the dataset, keeping each row's unconverted values in the ``as_delivered`` struct."""
        if parquet_path := self._parquet_path(dataset):
            raw_df = self.spark.read.schema(as_ddl(dataset.raw_types)).parquet(
                parquet_path
            )
        else:
            raw_df = csv.read_text(self.spark, self.csv_path(dataset), dataset.columns)

        def convert_column(name: str, data_type: str) -> Column | str:
            if dataset.columns[name] == DAY_TEXT and dataset.name in self.date_layouts:
                return (
                    parse_day(F.col(name), self.date_layouts[dataset.name])
                    .cast("string")
                    .alias(name)
                )
            return (
                name
                if parquet_path or data_type == "string"
                else csv.convert(F.col(name), data_type).alias(name)
            )

        columns = [
            convert_column(name, data_type)
            for name, data_type in dataset.raw_types.items()
        ]
        return raw_df.select(
            *columns, F.struct(*dataset.columns).alias(ORIGINAL_COLUMN)
        )

    def read_undeclared(self, dataset: Dataset) -> DataFrame:
        """Read the dataset without applying its declared schema. CSV columns are read as strings."""
        path = self._parquet_path(dataset)
        return (
            self.spark.read.parquet(path)
            if path
            else csv.read_text(self.spark, self.csv_path(dataset))
        )

    def csv_path(self, dataset: Dataset) -> str:
        """Return the dataset's CSV path, or raise ``FileNotFoundError`` if it is missing."""
        pattern = re.compile(rf"(\d+_)?{dataset.name}\.csv")
        names = [
            name
            for name in files.list_names(self.spark, self.folder)
            if pattern.fullmatch(name)
        ]
        if not names:
            raise FileNotFoundError(f"{self.folder} holds no dataset {dataset.name}")
        if len(names) > 1:
            raise ValueError(
                f"{self.folder} holds {dataset.name} more than once: {', '.join(names)}"
            )
        return f"{self.folder}/{names[0]}"

    def _parquet_path(self, dataset: Dataset) -> str | None:
        path = f"{self.folder}/{dataset.name}.parquet"
        return path if files.exists(self.spark, path) else None
