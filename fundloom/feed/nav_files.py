"""CSV output for fetched NAV histories: one file per scheme, plus a combined dataset for the latest run."""

import logging
import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.feed.policy import STANDARD_POLICY, RetryPolicy
from fundloom.feed.replies import extract_payloads, nav_records
from fundloom.functions.numbers import exact_sum
from fundloom.session import borrowed_setting
from fundloom.sources import csv, files, keyed_csv, scratch
from fundloom.sources.datasets import as_ddl
from fundloom.sources.parquet import literal_table

logger = logging.getLogger(__name__)

RECORD_TYPES = {
    "scheme_code": "bigint",
    "scheme_name": "string",
    "date": "string",
    "nav": "double",
}
# A scheme's file is retained across failed runs, so it also records the run that wrote it.
SCHEME_FILE_TYPES = {**RECORD_TYPES, "run_date": "date"}

FILES_PER_TASK = 500
LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"

# Returns one run's reply log for a request table, either by calling the service or by replaying a saved log.
ReplySource = Callable[[DataFrame], DataFrame]


def replay_source(run: DataFrame) -> ReplySource:
    """Return a source that replays a run's saved reply log."""
    return lambda requests_df: run


def fetch_to_files(
    requests_df: DataFrame,
    source: ReplySource,
    output_dir: str,
    policy: RetryPolicy = STANDARD_POLICY,
) -> int:
    """Fetch one run, write its NAV histories, and return the number of schemes that returned prices.

    Only those schemes' files are overwritten, each in full. The combined dataset is overwritten unless no scheme
    returned prices. Reruns are idempotent, even after an interruption.
    """
    spark = requests_df.sparkSession
    payloads_df = extract_payloads(requests_df, source(requests_df), policy).withColumn(
        "record_count", F.array_size("data")
    )
    with scratch.working_copy(
        payloads_df.filter(F.col("record_count") > 0)
    ) as fetched_df:
        scheme_count, record_count = fetched_df.agg(
            F.count("*"), F.sum("record_count")
        ).first()
        if scheme_count:
            # Opening a file has a fixed overhead, so size the partitions by file count as well as by record
            # count. Each scheme is still a single row here, which keeps its records together.
            min_partitions = max(
                scheme_count / FILES_PER_TASK, record_count / csv.ROWS_PER_FILE
            )
            num_partitions = max(
                math.ceil(min_partitions), spark.sparkContext.defaultParallelism
            )
            partitioned_df = fetched_df.repartition(
                num_partitions, "scheme_code"
            ).sortWithinPartitions("scheme_code")
            records_df = nav_records(partitioned_df).select(*SCHEME_FILE_TYPES)
            combined = keyed_csv.CombinedOutput(
                _combined_path(output_dir),
                list(RECORD_TYPES),
                _format_csv_lines(partitioned_df),
            )
            keyed_csv.replace_files(
                records_df, "scheme_code", _schemes_dir(output_dir), "scheme", combined
            )
    logger.log(
        logging.INFO if scheme_count else logging.WARNING,
        "wrote the NAVs of %d schemes",
        scheme_count,
    )
    return scheme_count


def read_combined(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the combined records of the latest run that fetched any data."""
    return _read(spark, _combined_path(output_dir), RECORD_TYPES)


def summarise_scheme_files(spark: SparkSession, output_dir: str) -> DataFrame:
    """Return the run date, scheme name, row count, NAV count and NAV sum of each per-scheme file."""
    # Cap listing parallelism: launching a task per scheme directory takes far longer than listing its single file.
    with borrowed_setting(
        spark,
        LISTING_TASKS_SETTING,
        2 * spark.sparkContext.defaultParallelism,
        default="10000",
    ):
        records_df = _read(
            spark, _schemes_dir(output_dir), SCHEME_FILE_TYPES, by_key=True
        )
    return records_df.groupBy("scheme_code", "run_date", "scheme_name").agg(
        F.count("*").alias("record_count"),
        F.count("nav").alias("nav_count"),
        exact_sum(F.col("nav"), 5).alias("nav_sum"),
    )


def _format_csv_lines(payloads_df: DataFrame) -> DataFrame:
    """Format the records for ``keyed_csv.CombinedOutput``. Scheme-level fields are formatted once per scheme."""
    scheme_cols = {
        "head": csv.to_csv_line(["scheme_code", "scheme_name"]),
        "rest": _string_or_empty("run_date"),
    }
    concatenated = F.concat_ws(",", "head", "date", _string_or_empty("nav"))
    line = F.when(csv.needs_no_quotes(F.col("date")), concatenated).otherwise(
        csv.to_csv_line(RECORD_TYPES)
    )
    records_df = nav_records(payloads_df.withColumns(scheme_cols))
    return records_df.select(
        F.col("scheme_code").alias("key"), line.alias("line"), "rest"
    )


def _string_or_empty(name: str) -> Column:
    return F.coalesce(F.col(name).cast("string"), F.lit(""))


def _schemes_dir(output_dir: str) -> str:
    return f"{output_dir}/schemes"


def _combined_path(output_dir: str) -> str:
    return f"{output_dir}/combined.csv"


def _read(
    spark: SparkSession, path: str, types: dict[str, str], by_key: bool = False
) -> DataFrame:
    if not files.exists(spark, path):
        return literal_table(spark, [], as_ddl(types))
    return csv.read_strict(spark, path, types, by_key)
