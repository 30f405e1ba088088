"""Shared helpers for corpus operators: reading tables, building join keys and staging intermediate data.

A documents table has ``doc_id`` and ``text`` columns. Both are nullable and may contain duplicates, and null text is
treated as empty. Operators therefore match rows by a content hash and never by ``doc_id`` alone.
"""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.sources.parquet import stage
from fundloom.sources.scratch import new_scratch_path, temporary_folder

DIGEST_BYTES = 16
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a Parquet table from a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def digest(content: Column | str) -> Column:
    """Return SHA-256 truncated to 128 bits, enough to identify texts at any scale, even with adversarial input."""
    return F.substring(F.unhex(F.sha2(content, 256)), 1, DIGEST_BYTES)


def text_key(text: Column | str = "text") -> Column:
    """Return a content hash of the text, treating null as empty."""
    return digest(null_to_empty(text))


def row_key(key: Column) -> Column:
    """Build a non-null composite key from the given text key and ``doc_id``."""
    return F.concat(key, null_to_empty(F.col("doc_id").cast("string")).cast("binary"))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def workspace(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a shared temporary folder for an operator's intermediate tables, and delete it on exit.

    Within the context, Spark cleans up each step's shuffle files once its table is written, so an operator only needs
    disk space for its largest step rather than for all steps combined.
    """
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        with temporary_folder(spark, purpose) as folder:
            yield folder
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Write an operator's results to shared scratch storage so they survive workspace cleanup and executor loss."""
    return stage(df, new_scratch_path(df.sparkSession, purpose))
