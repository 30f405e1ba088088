"""Hilbert-curve sharding for data skipping on multiple metadata columns.

A lexicographic sort clusters only the leading column. Instead, each column is quantised into quantile buckets, rows
are sorted along a Hilbert curve over those buckets, and the curve is split into contiguous ranges. The curve preserves
locality in every dimension, so each shard, and each row group within it, covers a narrow range of all columns.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.corpus import unique_column_name, workspace
from fundloom.llm.ordering import weighted_bucket, quantile_bucket, with_prefix_sums
from fundloom.operators.joins import join_summary
from fundloom.sources.parquet import stage
from fundloom.sources.scratch import new_scratch_path

INDEX_BITS = 63


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    num_shards: int,
    size_col: str | None = None,
    tiebreak_cols: Sequence[str] = ("doc_id",),
    bits: int = 8,
) -> DataFrame:
    """Add ``curve_index``, a zero-based ``shard`` and a zero-based, consecutive ``slot`` within that shard.

    ``dimensions`` are columns of any sortable type, each split into 2^``bits`` buckets with nulls in the lowest. Rows
    with the same curve index are ordered by ``tiebreak_cols`` and may span shards, so skewed values do not unbalance
    the shards. Duplicate rows get distinct slots. Existing columns with the output names are overwritten.

    If ``size_col`` is set, each shard's size differs from the mean by at most the size of the largest row; null and
    negative sizes count as 0. Otherwise, shard row counts differ by at most one.
    """
    if num_shards < 1 or not 0 < bits * len(dimensions) <= INDEX_BITS:
        raise ValueError(
            f"there must be at least one shard, and 1 to {INDEX_BITS} bits over all dimensions"
        )
    row_id, rank, offset, min_rank = (
        unique_column_name(df, name) for name in ("row_id", "rank", "before", "first")
    )
    weight = (
        F.greatest(F.col(size_col).cast("long"), F.lit(0)) if size_col else F.lit(1)
    )

    with workspace(df.sparkSession, "sharding") as staging_dir:
        indexed_df = stage(
            df.withColumn(row_id, F.monotonically_increasing_id()),
            f"{staging_dir}/rows",
        )
        buckets = [
            quantile_bucket(indexed_df, dimension, 1 << bits)
            for dimension in dimensions
        ]
        sorted_df, totals = with_prefix_sums(
            indexed_df.withColumn("curve_index", curve_index(buckets, bits)),
            ["curve_index", *tiebreak_cols, row_id],
            {rank: F.lit(1), offset: weight},
            new_scratch_path(df.sparkSession, "curve-order"),
        )
    sharded_df = sorted_df.withColumn(
        "shard", weighted_bucket(F.col(offset), weight, totals[offset], num_shards)
    )
    joined_df = join_summary(
        sharded_df,
        sharded_df.groupBy("shard").agg(F.min(rank).alias(min_rank)),
        ["shard"],
    )
    return joined_df.withColumn("slot", F.col(rank) - F.col(min_rank)).drop(
        row_id, rank, offset, min_rank
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the output of ``assign_shards`` to a new directory, partitioned by shard and sorted in curve order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return per-shard pruning statistics: the count (``rows``) and each dimension's ``low`` and ``high`` bounds."""
    low, high = (
        F.struct(*(agg_fn(name).alias(name) for name in dimensions))
        for agg_fn in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(
        F.count("*").alias("rows"), low.alias("low"), high.alias("high")
    )


def curve_index(coordinates: Sequence[Column], bits: int) -> Column:
    """Return the Hilbert index of a point, given one coordinate below 2^``bits`` per dimension."""

    @F.arrow_udf("long")
    def hilbert_index(points: pa.Array) -> pa.Array:
        return pa.array(
            hilbert_positions(
                points.flatten().to_numpy().reshape(len(points), -1), bits
            )
        )

    return hilbert_index(F.array(*coordinates))


def hilbert_positions(points: np.ndarray, bits: int) -> np.ndarray:
    """Compute the Hilbert index of each matrix row, following Skilling (2004), "Programming the Hilbert curve"."""
    axes = points.T.astype(np.int64)
    positions, parity = np.zeros((2, len(points)), np.int64)
    for level in reversed(range(bits)):
        low_mask = (1 << level) - 1
        for axis in axes:
            # Each bit is a digit of the index's Gray code, and reflects or rotates the lower levels.
            bit = axis >> level & 1
            parity ^= bit
            positions = positions << 1 | parity
            swap_mask = np.where(bit, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(bit, low_mask, swap_mask)
            axis ^= swap_mask
    return positions
