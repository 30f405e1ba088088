"""Helpers for writing Parquet and building small DataFrames from Python values."""

import math
from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager, closing, suppress

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fundloom.session import borrowed_setting

# Staged files are scanned in full and then discarded, so data-skipping statistics are not worth writing.
STAGING_OPTIONS = {
    "parquet.column.statistics.enabled": "false",
    "parquet.size.statistics.enabled": "false",
}
# Used for full datasets, where Spark's default codec produces files about 50% larger.
COMPACT_OPTIONS = {"compression": "zstd"}

OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
# Enough writers for yearly partitions. Above this limit, a task falls back to sorting its remaining rows.
OPEN_FILES = 64

# Enough footers to estimate rows per byte, but few enough to read during query planning.
FOOTER_SAMPLE_SIZE = 8


def unsorted_writes(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily enable concurrent output writers so partitioned writes avoid sorting and spilling."""
    return borrowed_setting(spark, OPEN_FILES_SETTING, OPEN_FILES, default="0")


def stage(
    df: DataFrame, path: str, *partition_by: str, compact: bool = False
) -> DataFrame:
    """Write ``df`` to a new staging path and read it back."""
    options = STAGING_OPTIONS | COMPACT_OPTIONS if compact else STAGING_OPTIONS
    with unsorted_writes(df.sparkSession):
        df.write.options(**options).partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def save(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` and read it back."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def estimate_rows_per_byte(spark: SparkSession, uris: Sequence[str]) -> float:
    """Estimate rows per byte from the footers of a few evenly spaced files. Return 0 if none is readable.

    Unreadable files are skipped and left for the scan to report, since it may prune them anyway.
    """
    jvm = spark._jvm
    hadoop_conf = spark._jsc.hadoopConfiguration()
    num_rows = 0
    num_bytes = 0
    parquet = jvm.org.apache.parquet.hadoop
    options = jvm.org.apache.parquet.HadoopReadOptions.builder(hadoop_conf).build()
    for index in range(0, len(uris), math.ceil(len(uris) / FOOTER_SAMPLE_SIZE) or 1):
        jvm_path = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(uris[index]))
        with suppress(Py4JJavaError):
            file = parquet.util.HadoopInputFile.fromPath(jvm_path, hadoop_conf)
            with closing(parquet.ParquetFileReader.open(file, options)) as reader:
                num_rows, num_bytes = (
                    num_rows + reader.getRecordCount(),
                    num_bytes + file.getLength(),
                )
    return num_rows / max(num_bytes, 1)


def literal_table(spark: SparkSession, rows: Iterable[Sequence], ddl: str) -> DataFrame:
    """Create a small DataFrame via Arrow, which gives the planner size statistics and avoids Python workers."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
