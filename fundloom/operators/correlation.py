"""Pairwise Pearson correlation between time series, over the days on which both have a value.

The input has one row per series and day, so the length of a collected series is bounded by the number of days. The
correlation is null if a pair has fewer than two common days or either series is constant over them.
"""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.functions.numbers import has_multiple_values
from fundloom.operators import tiles
from fundloom.operators.tiles import Block

_PAIR_COLUMNS = "key_a bigint, key_b bigint, common_days bigint, correlation double"

# A variance below this fraction of the mean square has lost precision to cancellation and is recomputed.
_CONDITIONING_THRESHOLD = 1e-4


def correlation_within_groups(
    series: DataFrame,
    key_col: str,
    date_col: str,
    value_col: str,
    groups: DataFrame,
    group_col: str,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Correlate each pair of series (``key_a < key_b``) in the same group with at least two common days.

    ``groups`` maps each key to its group.
    """
    members = tiles.with_blocks(
        tiles.collect_items_by_key(series, key_col, date_col, value_col),
        groups,
        key_col,
        group_col,
        block_size,
    )
    return tiles.map_tiles(members, group_col, _correlate, _PAIR_COLUMNS)


def correlation_matrix(
    series: DataFrame, key_col: str, date_col: str, value_col: str
) -> DataFrame:
    """Return the full symmetric correlation matrix in long format, including the diagonal.

    Intended for a few series, as in a chart, and needs no Python UDF. For many, use ``correlation_within_groups``.
    """
    # Mean-centring preserves precision when a series varies little relative to its mean.
    centred_df = series.withColumn(
        value_col, F.col(value_col) - F.avg(value_col).over(Window.partitionBy(key_col))
    )
    observation = F.struct(
        F.col(date_col).alias("day"), F.col(value_col).alias("value")
    )
    # Add a null sentinel observation to every series so that pairs with no common day still appear in the matrix.
    observations = centred_df.select(
        F.col(key_col).alias("key"), F.inline(F.array(observation, F.lit(None)))
    )
    daily_df = observations.groupBy("day").agg(
        F.collect_set(F.struct("key", "value")).alias("present")
    )
    pairs = daily_df.withColumn("a", F.explode("present")).select(
        "a", F.explode("present").alias("b")
    )
    x = F.when(F.col("b.value").isNotNull(), F.col("a.value"))
    y = F.when(F.col("a.value").isNotNull(), F.col("b.value"))
    pearson = F.covar_pop(x, y) / F.sqrt(F.var_pop(x) * F.var_pop(y))
    upper_triangle = (
        pairs.filter(F.col("a.key") <= F.col("b.key"))
        .groupBy(F.col("a.key").alias("key_a"), F.col("b.key").alias("key_b"))
        .agg(
            F.when(
                has_multiple_values(x) & has_multiple_values(y),
                F.least(F.greatest(pearson, F.lit(-1)), F.lit(1)),
            ).alias("correlation")
        )
    )
    swapped = F.struct(F.col("key_b").alias("key_a"), F.col("key_a").alias("key_b"))
    return upper_triangle.select(
        F.inline(F.array_distinct(F.array(F.struct("key_a", "key_b"), swapped))),
        "correlation",
    )


def _correlate(left: Block, right: Block) -> tiles.Pairs:
    common_days, sum_x, sum_y, sum_xx, sum_yy, sum_xy = np.zeros(
        (6, len(left.keys), len(right.keys))
    )
    for x, y in tiles.iter_aligned_matrices(left, right):
        has_x = np.isfinite(x).astype(float)
        has_y = np.isfinite(y).astype(float)
        x = np.where(has_x, x, 0.0)
        y = np.where(has_y, y, 0.0)
        common_days += has_x @ has_y.T
        sum_x += x @ has_y.T
        sum_y += has_x @ y.T
        sum_xx += (x * x) @ has_y.T
        sum_yy += has_x @ (y * y).T
        sum_xy += x @ y.T

    with np.errstate(divide="ignore", invalid="ignore"):
        sq_dev_x = sum_xx - sum_x**2 / common_days
        sq_dev_y = sum_yy - sum_y**2 / common_days
        correlation = (sum_xy - sum_x * sum_y / common_days) / np.sqrt(
            sq_dev_x * sq_dev_y
        )
    pair_mask = (common_days >= 2) & tiles.unique_pair_mask(left, right)
    defined = pair_mask & (sum_xx > 0) & (sum_yy > 0)
    correlation[~defined] = np.nan
    ill_conditioned = defined & (
        (sq_dev_x < _CONDITIONING_THRESHOLD * sum_xx)
        | (sq_dev_y < _CONDITIONING_THRESHOLD * sum_yy)
    )
    for row, column in zip(*np.nonzero(ill_conditioned), strict=True):
        correlation[row, column] = _centred_correlation(
            _get_series(left, row), _get_series(right, column)
        )

    return tiles.select_pairs(
        left,
        right,
        pair_mask,
        common_days=common_days.astype(np.int64),
        correlation=np.clip(correlation, -1, 1),
    )


def _get_series(block: Block, index: int) -> tuple[np.ndarray, np.ndarray]:
    start, stop = np.searchsorted(block.owners, [index, index + 1])
    return (
        block.items[start:stop].to_numpy(zero_copy_only=False),
        block.values[start:stop],
    )


def _centred_correlation(
    left: tuple[np.ndarray, np.ndarray], right: tuple[np.ndarray, np.ndarray]
) -> float:
    _, left_indices, right_indices = np.intersect1d(
        left[0], right[0], assume_unique=True, return_indices=True
    )
    x = left[1][left_indices]
    y = right[1][right_indices]
    return np.corrcoef(x, y)[0, 1] if np.ptp(x) > 0 and np.ptp(y) > 0 else np.nan
