"""Type inference and numeric downcast checks for the string fields of CSV datasets.

Both unpivot a table to one row per field, so one small expression handles any number of columns in a single scan.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.functions.numbers import (
    INTEGER_PATTERN,
    NUMBER_PATTERN,
    matches_number_pattern,
    parse_number,
)
from fundloom.functions.text import column_named, null_if_missing
from fundloom.operators.grouping import union_all
from fundloom.sources import csv
from fundloom.sources.datasets import Dataset
from fundloom.sources.parquet import literal_table

# Narrow integer types that memory-constrained consumers use for these columns. Other decimal columns become floats.
NARROW_INTEGERS = {
    "amfi_code": "int",
    "min_sip_amount": "int",
    "min_lumpsum_amount": "int",
    "aum_crore": "int",
    "sip_inflow_crore": "int",
    "amount_inr": "int",
    "num_schemes": "smallint",
    "morningstar_rating": "tinyint",
}

# The minimum and maximum value of each narrow type.
_FLOAT_MAX = (2 - 2**-23) * 2**127
NARROW_RANGES = {
    "tinyint": (-(2**7), 2**7 - 1),
    "smallint": (-(2**15), 2**15 - 1),
    "int": (-(2**31), 2**31 - 1),
    "float": (-_FLOAT_MAX, _FLOAT_MAX),
}

# Field types, ordered from most to least specific.
_MISSING, _INTEGER, _NUMBER, _TEXT = range(4)


def get_narrow_types(dataset: Dataset) -> dict[str, str]:
    """Return the narrow type of each numeric column in the dataset."""
    numeric_columns = [
        name
        for name, dtype in dataset.parsed_types.items()
        if dtype == "double" or name in NARROW_INTEGERS
    ]
    return {name: NARROW_INTEGERS.get(name, "float") for name in numeric_columns}


def _fields(dataset_name: str, raw_df: DataFrame, columns: list[str]) -> DataFrame:
    """Unpivot to rows of ``dataset``, ``place`` (zero-based column position) and ``field`` (null if missing)."""
    fields_df = raw_df.select(
        F.posexplode(F.array(*map(column_named, columns))).alias("place", "field")
    )
    return fields_df.withColumns(
        {"dataset": F.lit(dataset_name), "field": null_if_missing(F.col("field"))}
    )


def infer_types(spark: SparkSession, raw_dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each column's narrowest type (integer, double or string) from all its non-missing values.

    ``non_numeric_count`` includes missing values. A column with no values is inferred as double.
    """
    field, field_type = F.col("field"), F.col("kind")
    field_type_expr = (
        F.when(field.isNull(), _MISSING)
        # Letters sort after digits, signs and decimal points, so most text skips the regex matching.
        .when(field >= "J", _TEXT)
        .when(~matches_number_pattern(field, NUMBER_PATTERN), _TEXT)
        .when(matches_number_pattern(field, INTEGER_PATTERN), _INTEGER)
        .otherwise(_NUMBER)
    )
    type_counts_df = (
        union_all(_fields(name, df, df.columns) for name, df in raw_dfs.items())
        .groupBy("dataset", "place", field_type_expr.alias("kind"))
        .count()
    )
    column_metadata = [
        (name, position, column)
        for name, df in raw_dfs.items()
        for position, column in enumerate(df.columns)
    ]
    return (
        literal_table(
            spark, column_metadata, "dataset string, place int, column_name string"
        )
        .join(type_counts_df, ["dataset", "place"], "left")
        .groupBy(
            "dataset", "column_name", (F.col("place") + 1).alias("column_position")
        )
        .agg(
            F.when(F.max(field_type) == _TEXT, "string")
            .when(F.max(field_type) == _INTEGER, "integer")
            .otherwise("double")
            .alias("inferred_type"),
            F.sum(F.when(field_type == _MISSING, F.col("count")).otherwise(0)).alias(
                "missing_count"
            ),
            F.sum(
                F.when(field_type.isin(_MISSING, _TEXT), F.col("count")).otherwise(0)
            ).alias("non_numeric_count"),
        )
    )


def read_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read any CSV with a header using the schema from ``infer_types``. Missing values become null."""
    raw_df = csv.read_text(spark, path)
    inferred_types = dict(
        infer_types(spark, {path: raw_df})
        .select("column_name", "inferred_type")
        .collect()
    )
    types = {
        name: inferred_types[name].replace("integer", "bigint")
        for name in raw_df.columns
    }
    return raw_df.select(
        *[
            csv.convert(null_if_missing(column_named(name)), types[name]).alias(name)
            for name in types
        ]
    )


def check_narrow_types(
    spark: SparkSession, raw_dfs: Mapping[Dataset, DataFrame]
) -> DataFrame:
    """For each numeric column, count the values that cannot be downcast and report the range of the downcast values.

    A value can be downcast if it is a finite number in the narrow type's range and, for an integer type, whole.
    """
    types_by_dataset = {dataset: get_narrow_types(dataset) for dataset in raw_dfs}
    position = F.col("place")
    dtype = F.col("kind")
    number = F.col("number")
    fields_df = union_all(
        _fields(dataset.name, raw_dfs[dataset], list(types)).withColumn(
            "kind", F.lit(list(types.values()))[position]
        )
        for dataset, types in types_by_dataset.items()
    )
    in_range = F.coalesce(
        *[
            F.when(dtype == name, number.between(*bounds))
            for name, bounds in NARROW_RANGES.items()
        ]
    )
    downcast_value = F.when(dtype == "float", number.cast("float").cast("double")).when(
        number == F.rint(number), number
    )
    stats_df = (
        fields_df.withColumn("number", parse_number(F.col("field")))
        .withColumn("narrowed", F.when(in_range, downcast_value))
        .groupBy("dataset", "place")
        .agg(
            (F.count("*") - F.count("field")).alias("missing_count"),
            (F.count("field") - F.count("narrowed")).alias("misfit_count"),
            F.min("narrowed").alias("min_value"),
            F.max("narrowed").alias("max_value"),
        )
    )
    column_metadata = [
        (dataset.name, position, column, dtype)
        for dataset, types in types_by_dataset.items()
        for position, (column, dtype) in enumerate(types.items())
    ]
    columns_df = literal_table(
        spark,
        column_metadata,
        "dataset string, place int, column_name string, declared_type string",
    )
    checked_df = columns_df.join(stats_df, ["dataset", "place"], "left").drop("place")
    return checked_df.fillna(0, ["missing_count", "misfit_count"])
