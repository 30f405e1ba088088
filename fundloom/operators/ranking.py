"""Exact ranks and quantiles for groups that are too large for one task.

Spark's ``rank`` and ``percentile`` process a whole group in one task. This module first counts rows per distinct value
and assigns the values to narrow range buckets. A value's position is its position within its bucket plus the row count
of all lower buckets, so a task only needs one bucket's distinct values or one total per bucket.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.operators.grouping import value_counts
from fundloom.operators.joins import join_summary
from fundloom.operators.series import cumulative_frame, unbounded_frame

# Gives each bucket a relative width of about 0.02%.
_BUCKETS_PER_DOUBLING = 4096
# Shifts log2 of the smallest double above zero, so that the sign alone separates negative from positive values.
_EXPONENT_OFFSET = 1100

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def _value_bucket(value: Column) -> Column:
    """Return a bucket id that is non-decreasing in ``value``. It uses no sampling, so is stable across task retries."""
    scaled = (
        F.signum(value)
        * (F.log2(F.abs(value)) + _EXPONENT_OFFSET)
        * _BUCKETS_PER_DOUBLING
    )
    return F.coalesce(F.floor(scaled), F.lit(0))


def _with_cumulative_counts(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Add ``below``, the number of rows in the group with a smaller value, and ``total``, the group's row count."""
    bucketed = histogram.withColumn("_band", _value_bucket(F.col(value_col)))
    bucket_window = Window.partitionBy(*keys).orderBy("_band")
    bucket_sizes = bucketed.groupBy(*keys, "_band").agg(F.sum("copies").alias("size"))
    offsets = bucket_sizes.select(
        *keys,
        "_band",
        (F.sum("size").over(cumulative_frame(bucket_window)) - F.col("size")).alias(
            "_offset"
        ),
        F.sum("size").over(unbounded_frame(bucket_window)).alias("total"),
    )
    local_position = F.sum("copies").over(
        cumulative_frame(Window.partitionBy(*keys, "_band").orderBy(value_col))
    ) - F.col("copies")
    positions = bucketed.withColumn("below", local_position).join(
        offsets, [*keys, "_band"]
    )
    return positions.withColumn("below", F.col("_offset") + F.col("below")).drop(
        "_band", "_offset"
    )


def with_descending_rank(
    df: DataFrame, keys: Sequence[str], value_col: str, rank_col: str
) -> DataFrame:
    """Add each row's descending rank in its group, with gaps after ties. It is null if a key or the value is null."""
    positions = _with_cumulative_counts(
        value_counts(df, [*keys, value_col], "copies"), keys, value_col
    )
    higher_count = F.col("total") - F.col("below") - F.col("copies")
    ranks = positions.select(*keys, value_col, (higher_count + 1).alias(rank_col))
    return df.join(ranks, [*keys, value_col], "left").select(*df.columns, rank_col)


def _quantile(value_col: str, probability: float) -> Column:
    """Build an aggregate over cumulative counts that interpolates linearly at ``(total - 1) * probability``."""
    position = (F.col("total") - 1) * probability

    def value_at(index: Column) -> Column:
        return F.max(F.when(F.col("below") <= index, F.col(value_col)))

    lower = value_at(F.floor(position))
    upper = value_at(F.ceil(position))
    return lower + (upper - lower) * F.max(position - F.floor(position))


def compute_box_plot_stats(
    df: DataFrame, keys: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Compute box plot statistics per group. Values must be finite; rows with a null key or value are excluded.

    Whiskers extend to the most extreme values within 1.5 IQR of the box, but never end inside the box.
    Values beyond those fences are counted as outliers.
    """
    histogram = value_counts(df, [*keys, value_col], "copies")
    quartile_aggs = [
        _quantile(value_col, probability).alias(name)
        for name, probability in QUARTILES.items()
    ]
    quartiles = (
        _with_cumulative_counts(histogram, keys, value_col)
        .groupBy(*keys)
        .agg(*quartile_aggs)
    )
    margin = WHISKER_IQR_MULTIPLIER * (F.col("q3") - F.col("q1"))
    is_inlier = F.col(value_col).between(
        F.col("q1") - margin - FENCE_TOLERANCE, F.col("q3") + margin + FENCE_TOLERANCE
    )
    return (
        join_summary(histogram, quartiles, keys)
        .groupBy(*keys, *QUARTILES)
        .agg(
            F.sum("copies").alias(count_col),
            F.least(F.min(F.when(is_inlier, F.col(value_col))), "q1").alias(
                "whisker_low"
            ),
            F.greatest(F.max(F.when(is_inlier, F.col(value_col))), "q3").alias(
                "whisker_high"
            ),
            F.sum(F.when(is_inlier, 0).otherwise(F.col("copies"))).alias(
                "outlier_count"
            ),
        )
        .select(
            *keys, count_col, *QUARTILES, "whisker_low", "whisker_high", "outlier_count"
        )
    )
