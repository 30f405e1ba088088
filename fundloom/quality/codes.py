"""Validate the scheme codes of any dataset against the fund master, regardless of how the code column is named."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.text import column_named
from fundloom.operators.grouping import union_all, drop_nulls
from fundloom.quality.register import find_code_column
from fundloom.sources import csv
from fundloom.sources.parquet import literal_table


def check_codes(
    fund_master_df: DataFrame, datasets: Mapping[str, DataFrame], sample_size: int = 10
) -> DataFrame:
    """Count each dataset's distinct codes, and its missing and extra codes relative to the fund master.

    The lowest ``sample_size`` missing and extra codes are listed. If the dataset or the fund master has no code column,
    ``status`` reports it and the metrics are null. All datasets are compared in one shuffle of their distinct codes.
    """
    master_has_codes = find_code_column(fund_master_df.columns) is not None
    code_columns = {
        name: find_code_column(df.columns) if master_has_codes else None
        for name, df in datasets.items()
    }
    findings_df = _classify_codes(
        fund_master_df,
        {name: datasets[name] for name, column in code_columns.items() if column},
    )
    statuses = [
        (name, "checked" if column else "no_code_column", column)
        for name, column in code_columns.items()
    ]
    status_df = literal_table(
        fund_master_df.sparkSession,
        statuses,
        "dataset string, status string, code_column string",
    )
    has_codes = F.col("code_column").isNotNull()
    checked_df = status_df.filter(has_codes).join(
        _summarise_findings(findings_df, sample_size), "dataset", "left"
    )
    return (
        checked_df.fillna(0)
        .fillna("")
        .unionByName(status_df.filter(~has_codes), allowMissingColumns=True)
    )


def _classify_codes(
    fund_master_df: DataFrame, datasets: Mapping[str, DataFrame]
) -> DataFrame:
    """Classify each ``(dataset, code)`` pair as matched, extra or missing relative to the fund master."""
    codes_df = union_all(
        [
            _select_codes(fund_master_df, None),
            *(_select_codes(df, name) for name, df in datasets.items()),
        ]
    )
    presence_df = codes_df.groupBy("code").agg(
        F.bool_or(F.col("holder").isNull()).alias("registered"),
        F.collect_set("holder").alias("holders"),
    )
    in_dataset = F.array_contains("holders", F.col("dataset"))
    in_master = F.col("registered")
    finding = (
        F.when(in_dataset & in_master, "matched")
        .when(in_dataset, "extra")
        .when(in_master, "missing")
    )
    exploded_df = presence_df.withColumn(
        "dataset", F.explode(F.lit(list(datasets)).cast("array<string>"))
    )
    return drop_nulls(
        exploded_df.select("dataset", "code", finding.alias("finding")), ["finding"]
    )


def _summarise_findings(findings_df: DataFrame, sample_size: int) -> DataFrame:
    finding = F.col("finding")
    finding_types = ("missing", "extra")

    def collect_sample(finding_type: str) -> Column:
        sorted_codes = F.sort_array(
            F.collect_list(F.when(finding == finding_type, F.col("code")))
        )
        return F.array_join(sorted_codes.cast("array<string>"), ",").alias(
            f"{finding_type}_sample"
        )

    counts_df = findings_df.groupBy("dataset").agg(
        F.count_if(finding != "missing").alias("distinct_codes"),
        *[
            F.count_if(finding == finding_type).alias(f"{finding_type}_count")
            for finding_type in finding_types
        ],
    )
    row_number = F.row_number().over(
        Window.partitionBy("dataset", "finding").orderBy("code")
    )
    sample_df = findings_df.withColumn("place", row_number).filter(
        F.col("place") <= sample_size
    )
    return counts_df.join(
        sample_df.groupBy("dataset").agg(*map(collect_sample, finding_types)), "dataset"
    )


def _select_codes(df: DataFrame, dataset_name: str | None) -> DataFrame:
    code_column = find_code_column(df.columns)
    code = column_named(code_column) if code_column else F.lit(None)
    numeric_code = (
        csv.convert(code, "bigint")
        if dict(df.dtypes).get(code_column) == "string"
        else code.try_cast("bigint")
    )
    return drop_nulls(
        df.select(
            numeric_code.alias("code"),
            F.lit(dataset_name).cast("string").alias("holder"),
        ),
        ["code"],
    )
