"""Shuffles whose partition count scales with the input, keeping the rows per task constant as tables grow.

Adaptive query execution (AQE) coalesces small partitions but never exceeds the session's shuffle partition count, and
it relies on compressed size, a poor proxy for the memory used by narrow rows. Input that fits one task is left to AQE.
"""

import math
from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fundloom.sources.parquet import estimate_rows_per_byte

ROWS_PER_TASK = 1_000_000


def estimate_num_partitions(rows: DataFrame, size_factor: int = 1) -> int:
    """Estimate the partition count from the source files, allowing for compression, without reading any rows.

    ``size_factor`` multiplies the target rows per task, for tasks that need little memory per row.
    """
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    ]
    num_rows = sum(_estimate_scan_rows(rows.sparkSession, scan) for scan in scans)
    if num_rows <= ROWS_PER_TASK:
        return 1
    return max(
        math.ceil(num_rows / ROWS_PER_TASK / size_factor),
        rows.sparkSession.sparkContext.defaultParallelism,
    )


def _estimate_scan_rows(spark: SparkSession, scan: Any) -> float:
    """Estimate a scan's row count at one byte per value, or higher if Parquet compresses better, as on sorted data."""
    rows_per_byte = 1 / max(scan.output().size(), 1)
    relation = scan.relation()
    if str(relation) == "parquet":
        rows_per_byte = max(
            rows_per_byte, estimate_rows_per_byte(spark, relation.inputFiles())
        )
    return int(str(scan.stats().sizeInBytes())) * rows_per_byte


def repartition_by_keys(
    rows: DataFrame, *keys: str, tasks: int | None = None
) -> DataFrame:
    """Repartition by ``keys``, which must not be skewed. Aggregations and windows on them need no further shuffle."""
    tasks = tasks or estimate_num_partitions(rows)
    return rows.repartition(tasks, *keys) if tasks > 1 else rows


def aggregate_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    *aggs: Column,
    inputs: Mapping[str, Column] | None = None,
    earlier: DataFrame | None = None,
    partition: Column | None = None,
) -> DataFrame:
    """Aggregate by high-cardinality, possibly skewed keys, leaving the result partitioned by the first key.

    Each aggregate must be aliased to its input column and be able to merge its own partial results, like sum or min.
    Spark would aggregate a whole input split in one hash table, regardless of its row count. Instead, rows are salted
    with their split id and repartitioned before partial aggregation, which still leaves a skewed key one row per split.

    ``inputs`` are input columns for the aggregates, added only after the salted shuffle. ``earlier`` is a previous
    result that is merged in the final aggregation, since it already has one row per key.

    If ``partition`` gives the table's partition as an expression of the keys, each task gets a range of adjacent table
    partitions, or part of a large one. The result can then be written without another shuffle.
    """
    if (tasks := estimate_num_partitions(rows)) > 1:
        salted = repartition_by_keys(
            rows.withColumn("_split", F.spark_partition_id()),
            keys[0],
            "_split",
            tasks=tasks,
        )
        rows = (
            salted.withColumns(dict(inputs or {}))
            .groupBy("_split", *keys)
            .agg(*aggs)
            .drop("_split")
        )
    else:
        rows = rows.withColumns(dict(inputs or {}))
    if earlier is not None:
        rows = earlier.union(rows.select(*earlier.columns))
    if partition is None:
        return repartition_by_keys(rows, keys[0]).groupBy(*keys).agg(*aggs)
    rows, tasks = rows.withColumn("_part", partition), estimate_num_partitions(rows)
    repartitioned = (
        rows.repartitionByRange(tasks, "_part", keys[0])
        if tasks > 1
        else rows.repartition("_part")
    )
    return repartitioned.groupBy("_part", *keys).agg(*aggs).drop("_part")
