"""Load full CSV datasets with numeric columns downcast to narrow types, for consumers that hold them in memory."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.numbers import parse_number
from fundloom.functions.text import column_named, null_if_missing
from fundloom.quality.fields import NARROW_RANGES, get_narrow_types
from fundloom.quality.profile import LOADED, Profile, try_load_dataset
from fundloom.session import map_concurrently
from fundloom.sources import csv
from fundloom.sources.datasets import WAREHOUSE_DATASETS, Dataset
from fundloom.sources.delivery import Delivery

logger = logging.getLogger(__name__)


def load_narrow(spark: SparkSession, raw_dir: str) -> dict[Dataset, Profile]:
    """Load and downcast all ten datasets of a CSV delivery, with their row counts and cast failures per column.

    No rows are cleaned or dropped. Missing values become null, as do values that cannot be downcast: they are never
    rounded to an integer or wrapped on overflow. The last column, ``misfit_count``, counts each row's cast failures.
    A missing or unreadable dataset has a status and error instead of rows, and does not stop the others.
    """
    delivery = Delivery(spark, raw_dir)
    profiles = map_concurrently(
        spark,
        lambda dataset: try_load_dataset(delivery, dataset, _downcast_dataset),
        WAREHOUSE_DATASETS,
    )
    return {profile.dataset: profile for profile in profiles}


def try_cast_narrow(text: Column, dtype: str) -> Column:
    """Cast a string to a narrow type. Return null if it is non-numeric, out of range or, for integer types, not whole."""
    number = parse_number(text)
    in_range = number.between(*NARROW_RANGES[dtype])
    return F.when(
        in_range if dtype == "float" else in_range & (number == F.rint(number)),
        number.try_cast(dtype),
    )


def _downcast_dataset(dataset: Dataset, text: DataFrame) -> Profile:
    cast_columns = {
        name: try_cast_narrow(F.col(name), dtype)
        for name, dtype in get_narrow_types(dataset).items()
    }
    cast_failures = {
        name: csv.is_conversion_failure(F.col(name), number)
        for name, number in cast_columns.items()
    }
    row_count, *failure_counts = text.agg(
        F.count("*"), *map(F.count_if, cast_failures.values())
    ).first()
    failures_by_column = dict(zip(cast_failures, failure_counts, strict=True))
    level = logging.WARNING if any(failure_counts) else logging.INFO
    logger.log(
        level,
        "%s: %d rows, %d columns, misfits %s",
        dataset.name,
        row_count,
        len(text.columns),
        failures_by_column,
    )
    columns = [
        cast_columns.get(name, null_if_missing(column_named(name))).alias(name)
        for name in text.columns
    ]
    downcast_df = text.select(
        *columns,
        sum(is_failure.cast("int") for is_failure in cast_failures.values()).alias(
            "misfit_count"
        )
    )
    return Profile(
        dataset,
        LOADED,
        rows=downcast_df,
        row_count=row_count,
        misfit_counts=failures_by_column,
    )
