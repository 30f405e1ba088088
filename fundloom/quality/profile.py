"""Load a CSV dataset with its declared types and profile its shape, missing values and duplicates in one scan."""

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from functools import partial

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.functions.text import column_named, null_if_missing
from fundloom.quality.register import find_code_column
from fundloom.sources import csv, scratch
from fundloom.sources.datasets import Dataset
from fundloom.sources.delivery import Delivery

logger = logging.getLogger(__name__)

LOADED = "loaded"
ABSENT = "absent"
UNREADABLE = "unreadable"

# One-character field status flags that make up a row's ``_pattern``: present, missing or failed to cast.
_PRESENT, _MISSING, _MISFIT = "pmx"


@dataclass(frozen=True)
class Profile:
    """The result of loading one dataset. ``rows`` and the requested metrics are only set if the load succeeded."""

    dataset: Dataset
    status: str
    error: str | None = None
    rows: DataFrame | None = None
    row_count: int = 0
    duplicate_count: int = 0
    missing_counts: Mapping[str, int] = field(default_factory=dict)
    misfit_counts: Mapping[str, int] = field(default_factory=dict)
    codes: DataFrame | None = None


def try_load_dataset(
    delivery: Delivery,
    dataset: Dataset,
    loader: Callable[[Dataset, DataFrame], Profile],
) -> Profile:
    """Apply ``loader`` to a dataset's raw CSV rows. Report a missing or unreadable dataset instead of raising.

    If the file lacks ``amfi_code``, the first undeclared column with ``code`` in its name is used instead.
    """
    try:
        path = delivery.csv_path(dataset)
        text = csv.read_text(delivery.spark, path)
        code_column = find_code_column(
            [name for name in text.columns if name not in dataset.columns]
        )
        if code_column and "amfi_code" in dataset.columns.keys() - text.columns:
            text = text.withColumnRenamed(code_column, "amfi_code")
        return loader(dataset, csv.require_columns(text, dataset.columns, path))
    except FileNotFoundError as error:
        logger.warning("skipping %s: %s", dataset.name, error)
        return Profile(dataset, ABSENT, str(error))
    except (ValueError, PySparkException, Py4JJavaError) as error:
        message = str(error).partition("\n\tat ")[0]
        logger.error("cannot read %s: %s", dataset.name, message)
        return Profile(dataset, UNREADABLE, message)


def profile_dataset(
    delivery: Delivery, dataset: Dataset, keep_codes: bool = False
) -> Profile:
    """Load and profile a dataset. With ``keep_codes``, also keep its scheme codes from the same scan.

    Dates remain strings, since cleaning parses them. A non-numeric value in a numeric column marks the dataset as
    unreadable.
    """
    return try_load_dataset(
        delivery, dataset, partial(_profile_text, keep_codes=keep_codes)
    )


def _profile_text(dataset: Dataset, text: DataFrame, keep_codes: bool) -> Profile:
    numeric_types = {
        name: dtype
        for name, dtype in dataset.parsed_types.items()
        if dtype not in ("string", "date")
    }
    columns = {name: column_named(name) for name in text.columns}
    typed_columns = [
        (
            csv.convert(column, numeric_types[name])
            if name in numeric_types
            else null_if_missing(column)
        ).alias(name)
        for name, column in columns.items()
    ]
    has_raw_value = F.struct(
        *[
            null_if_missing(columns[name]).isNotNull().alias(name)
            for name in numeric_types
        ]
    ).alias("_given")

    def get_status_flag(name: str) -> Column:
        flag = F.when(columns[name].isNotNull(), _PRESENT)
        return (
            flag.when(F.col("_given")[name], _MISFIT) if name in numeric_types else flag
        ).otherwise(_MISSING)

    # Group by the status pattern and 128 bits of hash to avoid shuffling full rows. Map-side aggregation also
    # collapses duplicates before the shuffle.
    group_keys = ["_pattern", *(["amfi_code"] if keep_codes else [])]
    flagged_df = text.select(*typed_columns, has_raw_value).withColumn(
        "_pattern", F.concat(*map(get_status_flag, columns))
    )
    distinct_df = flagged_df.groupBy(
        *group_keys, *[F.xxhash64(F.lit(seed), *columns.values()) for seed in (1, 2)]
    ).count()
    counts_df = distinct_df.select(
        *group_keys, F.lit(1).alias("distinct"), F.col("count").alias("rows")
    )
    if keep_codes:
        counts_df = scratch.checkpoint(
            counts_df.groupBy(*group_keys).agg(
                *[F.sum(n).alias(n) for n in ("distinct", "rows")]
            )
        )

    def count_rows_with_flag(flag: str) -> Column:
        conditions = [
            F.substring("_pattern", position + 1, 1) == flag
            for position in range(len(columns))
        ]
        return F.array(
            *[F.sum(F.when(condition, F.col("rows"))) for condition in conditions]
        )

    distinct_count, row_count, *column_counts = counts_df.agg(
        F.sum("distinct"),
        F.sum("rows"),
        count_rows_with_flag(_MISSING),
        count_rows_with_flag(_MISFIT),
    ).first()
    missing_counts, cast_failures = (
        {name: n for name, n in zip(columns, counts, strict=True) if n}
        for counts in column_counts
    )
    if cast_failures:
        raise ValueError(
            f"values that are not numbers: {', '.join(f'{n} in {name}' for name, n in cast_failures.items())}"
        )
    return Profile(
        dataset,
        LOADED,
        rows=text.select(*typed_columns),
        row_count=row_count or 0,
        duplicate_count=(row_count or 0) - (distinct_count or 0),
        missing_counts=missing_counts,
        codes=counts_df.select("amfi_code") if keep_codes else None,
    )
