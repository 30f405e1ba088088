"""Exact co-occurrence counts for item pairs, robust to skew where a few baskets contain nearly every item.

Enumerating a basket's pairs is quadratic in its size, so this uses prefix filtering. With baskets sorted by size, if
two items share at least ``n`` baskets, the first of those is not among the last ``n - 1`` of either item. Each item's
largest baskets can therefore skip candidate generation, and are only used to verify candidates from other baskets.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundloom.operators.joins import join_summary
from fundloom.sources import scratch

PAIR_COLUMNS = ["item_a", "item_b"]


def find_frequent_pairs(
    items: DataFrame, min_support: int, wide_above: int = 64
) -> DataFrame:
    """Return the pairs ``item_a`` < ``item_b`` that co-occur in at least ``min_support`` ``baskets``.

    ``items`` has one row per ``basket`` and ``item``. A basket with more than ``wide_above`` items is wide. Wide
    baskets needed for candidate generation are split into slices of about that size to spread the work across tasks.
    """
    sized_df = join_summary(
        items, items.groupBy("basket").agg(F.count("*").alias("size")), ["basket"]
    )
    sized_df = scratch.checkpoint(sized_df)
    is_wide = F.col("size") > wide_above
    size_rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    wide_df = scratch.checkpoint(
        sized_df.filter(is_wide).withColumn("place", size_rank)
    )
    prefix_df = sized_df.filter(~is_wide).union(
        wide_df.filter(F.col("place") >= min_support).drop("place")
    )
    deferred_df = (
        wide_df.filter(F.col("place") < min_support)
        .groupBy("item")
        .agg(F.collect_list("basket"))
    )

    pairs = _count_pairs(prefix_df, wide_above)
    for item_col in PAIR_COLUMNS:
        pairs = join_summary(
            pairs, deferred_df.toDF(item_col, f"held_{item_col}"), [item_col], "left"
        )
    deferred_baskets = F.array_union(
        *[F.coalesce(f"held_{item_col}", F.array()) for item_col in PAIR_COLUMNS]
    )
    candidates = pairs.filter(
        F.col("baskets") + F.size(deferred_baskets) >= min_support
    )
    lookups = candidates.select(
        *PAIR_COLUMNS, "baskets", F.explode_outer(deferred_baskets).alias("basket")
    )
    for item_col in PAIR_COLUMNS:
        membership_df = wide_df.select(
            "basket",
            F.col("item").alias(item_col),
            F.lit(True).alias(f"has_{item_col}"),
        )
        lookups = lookups.join(membership_df, ["basket", item_col], "left")
    support = F.max("baskets") + F.count_if(F.col("has_item_a") & F.col("has_item_b"))
    return (
        lookups.groupBy(*PAIR_COLUMNS)
        .agg(support.alias("baskets"))
        .filter(F.col("baskets") >= min_support)
    )


def _count_pairs(items: DataFrame, slice_size: int) -> DataFrame:
    num_slices = F.ceil(F.col("size") / slice_size)
    salted_df = items.select(
        "basket",
        F.pmod(F.xxhash64("item"), num_slices).alias("slice"),
        F.col("item").alias("item_a"),
    )
    all_slices = F.explode(F.sequence(F.lit(0), num_slices - 1)).alias("slice")
    replicated_df = items.select("basket", all_slices, F.col("item").alias("item_b"))
    pairs = salted_df.join(replicated_df, ["basket", "slice"]).filter(
        F.col("item_a") < F.col("item_b")
    )
    return pairs.groupBy(*PAIR_COLUMNS).agg(F.count("*").alias("baskets"))
