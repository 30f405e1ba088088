"""Working space in the shared folder named by ``spark.checkpoint.dir``, which outlives any executor."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from fundloom.sources.files import hadoop_path
from fundloom.sources.parquet import stage

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a temporary directory in local mode only."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if context.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    context.setCheckpointDir(tempfile.mkdtemp(prefix="fundloom-"))
    return context.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/fundloom-{purpose}-{uuid.uuid4().hex}"
    )


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Create a scratch directory and delete it when the ``with`` block exits."""
    temp_dir = new_scratch_path(spark, purpose)
    fs, jvm_path = hadoop_path(spark, temp_dir)
    fs.mkdirs(jvm_path)
    try:
        yield temp_dir
    finally:
        fs.delete(jvm_path, True)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize the DataFrame as a reliable checkpoint in the shared directory."""
    spark = rows.sparkSession
    checkpoint_dir = get_shared_folder(spark)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return rows.checkpoint()


@contextmanager
def working_copy(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize the DataFrame for reuse across actions, and delete the copy when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession, "working-copy") as temp_dir:
        yield stage(rows, f"{temp_dir}/rows")
