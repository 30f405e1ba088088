"""Set similarity: weighted overlap within groups and exact clustering of near-duplicates."""

from fractions import Fraction
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.operators import tiles
from fundloom.operators.components import connected_components
from fundloom.operators.joins import join_summary
from fundloom.operators.tiles import Block
from fundloom.sources import scratch
from fundloom.sources.parquet import stage


def compute_overlap_within_groups(
    df: DataFrame,
    key: str,
    item_col: str,
    weight_col: str,
    groups: DataFrame,
    group_col: str,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Compute ``common_items`` and ``overlap`` (the sum of minimum weights) per pair of intersecting sets in a group.

    ``df`` has one row per key and item, with a finite weight. ``groups`` maps each key to its group.
    """
    blocked = tiles.with_blocks(
        tiles.collect_items_by_key(df, key, item_col, weight_col),
        groups,
        key,
        group_col,
        block_size,
    )
    return tiles.map_tiles(
        blocked,
        group_col,
        _compute_tile_overlap,
        "key_a bigint, key_b bigint, common_items bigint, overlap double",
    )


def cluster_near_duplicates(
    df: DataFrame,
    key: str,
    item_col: str,
    threshold: Fraction,
    block_size: int = tiles.BLOCK_SIZE,
) -> DataFrame:
    """Return each key's ``root``: the lowest key connected to it by pairs with Jaccard similarity >= ``threshold``.

    ``df`` has one row per key and item. These steps prune comparisons without missing any similar pair:

    1. Deduplicate identical sets.
    2. Apply prefix filtering (Chaudhuri et al., 2006): with items sorted rarest first, similar sets must share a prefix
       item. Sets are compared only in the buckets of those items, so frequent items generate no candidates. Buckets are
       also split by size band and a pair is compared in the smaller set's band, which prunes very different sizes.
    3. Compare sets within each block of a bucket. This takes linear time and connects any large component.
    4. Compare across blocks in multi-block buckets, skipping pairs within the bucket's largest component, which are
       already connected. Even a component containing a third of all sets therefore avoids quadratic cost.
    """
    with scratch.temporary_folder(df.sparkSession, "near-copies") as temp_dir:
        prefixed = stage(
            _build_prefixes(df, key, item_col, threshold), f"{temp_dir}/sets"
        )
        distinct_sets = prefixed.groupBy("items", "prefix").agg(
            F.min("key").alias("key")
        )
        bucketed = _explode_prefix_buckets(distinct_sets, threshold, block_size)
        block_counts = bucketed.groupBy("bucket").agg(
            tiles.block_count(F.count("*"), block_size).alias("blocks")
        )
        bucketed = join_summary(bucketed, block_counts, ["bucket"])

        components = connected_components(
            _find_similarity_edges(_with_bucket_per_block(bucketed), threshold),
            f"{temp_dir}/within-blocks",
        )
        if not block_counts.filter(F.col("blocks") > 1).isEmpty():
            multi_block = _isolate_largest_component(
                bucketed.filter(F.col("blocks") > 1), components, block_size
            )
            components = connected_components(
                components.union(_find_similarity_edges(multi_block, threshold)),
                f"{temp_dir}/across-blocks",
            )

        with_nodes = join_summary(
            prefixed,
            distinct_sets.select("items", F.col("key").alias("node")),
            ["items"],
        )
        with_roots = with_nodes.join(components, "node", "left")
        return scratch.checkpoint(
            with_roots.select(
                F.col("key").alias(key), F.coalesce("root", "node").alias("root")
            )
        )


def _build_prefixes(
    df: DataFrame, key: str, item_col: str, threshold: Fraction
) -> DataFrame:
    """Return each set's ``items`` by ascending frequency and the ``prefix`` that any similar set must intersect."""
    item_counts = df.groupBy(item_col).agg(F.count("*").alias("holders"))
    by_frequency = F.sort_array(
        F.collect_list(F.struct("holders", F.col(item_col).alias("item")))
    )
    ranked = (
        join_summary(df, item_counts, [item_col])
        .groupBy(F.col(key).alias("key"))
        .agg(by_frequency.alias("ranked"))
    )
    size = F.size("ranked")
    max_missing = size - F.ceil(
        size * threshold.numerator / threshold.denominator
    ).cast("int")
    prefix = F.filter(
        F.slice("ranked", 1, max_missing + 1), lambda entry: entry["holders"] > 1
    )
    return ranked.select(
        "key", F.col("ranked.item").alias("items"), prefix["item"].alias("prefix")
    )


def _explode_prefix_buckets(
    distinct_sets: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Explode each set to one row per prefix bucket. Rare items share buckets to amortise the per-tile overhead.

    Sets too large to match any other set are filtered out first, which avoids replicating them across many buckets.
    """
    by_size = distinct_sets.groupBy(F.size("items").alias("size"))
    sizes = sorted(
        by_size.agg(
            F.count("*").alias("sets"), F.sum(F.size("prefix")).alias("copies")
        ).collect()
    )
    while (
        sizes
        and sizes[-1].sets == 1
        and (len(sizes) == 1 or sizes[-2].size < threshold * sizes[-1].size)
    ):
        sizes.pop()
    candidates = distinct_sets.filter(
        F.size("items") <= (sizes[-1].size if sizes else 0)
    )
    num_buckets = 2 * sum(row.copies for row in sizes) // block_size + 1
    min_match_size = F.ceil(
        F.size("items") * threshold.numerator / threshold.denominator
    )
    size_bands = F.sequence(
        F.floor(F.log2(min_match_size)), F.floor(F.log2(F.size("items")))
    )

    def hash_prefix_to_buckets(band: Column) -> Column:
        return F.transform(
            "prefix", lambda item: F.pmod(F.xxhash64(item, band), F.lit(num_buckets))
        )

    buckets = F.array_distinct(
        F.flatten(F.transform(size_bands, hash_prefix_to_buckets))
    )
    unit_weights = F.array_repeat(F.lit(1).cast("tinyint"), F.size("items"))
    return candidates.select(
        "key", "items", unit_weights.alias("values"), F.explode(buckets).alias("bucket")
    )


def _with_bucket_per_block(bucketed: DataFrame) -> DataFrame:
    block_bucket = F.xxhash64("bucket", tiles.hash_block_id("bucket", F.col("blocks")))
    return bucketed.withColumns(
        {"bucket": block_bucket, "block": F.lit(0), "partners": F.lit(1)}
    )


def _isolate_largest_component(
    bucketed: DataFrame, components: DataFrame, block_size: int
) -> DataFrame:
    """Assign each bucket's largest component to its last blocks, which are compared only with the other blocks."""
    labelled = bucketed.join(components.withColumnRenamed("node", "key"), "key", "left")
    labelled = labelled.withColumn("root", F.coalesce("root", "key"))
    layout = (
        labelled.groupBy("bucket", "root")
        .count()
        .groupBy("bucket")
        .agg(
            F.max(F.struct("count", "root"))["root"].alias("largest"),
            tiles.block_count(F.max("count"), block_size).alias("family_blocks"),
            tiles.block_count(F.sum("count") - F.max("count"), block_size).alias(
                "other_blocks"
            ),
        )
        .filter(F.col("other_blocks") > 0)
    )
    in_largest = F.col("root") == F.col("largest")
    num_other_blocks = F.col("other_blocks")
    component_block = num_other_blocks + tiles.hash_block_id(
        "bucket", F.col("family_blocks")
    )
    return join_summary(labelled, layout, ["bucket"]).withColumns(
        {
            "block": F.when(in_largest, component_block).otherwise(
                tiles.hash_block_id("bucket", num_other_blocks)
            ),
            "partners": F.when(in_largest, num_other_blocks).otherwise(
                num_other_blocks + F.col("family_blocks")
            ),
        }
    )


def _find_similarity_edges(blocked: DataFrame, threshold: Fraction) -> DataFrame:
    compare = partial(_find_spanning_edges, threshold=threshold)
    return tiles.map_tiles(
        blocked, "bucket", compare, "key_a bigint, key_b bigint"
    ).drop("bucket")


def _count_shared_items(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    return (
        np.isfinite(x).astype(np.float32) @ np.isfinite(y).astype(np.float32).T
    ).astype(np.int64)


def _compute_tile_overlap(left: Block, right: Block) -> tiles.Pairs:
    intersection = np.zeros((len(left.keys), len(right.keys)), np.int64)
    overlap = np.zeros(intersection.shape)
    for x, y in tiles.iter_aligned_matrices(left, right):
        intersection += _count_shared_items(x, y)
        right_by_item = np.ascontiguousarray(y.T)
        for row_idx, weights in enumerate(x):
            is_present = np.isfinite(weights)
            overlap[row_idx] += np.nansum(
                np.minimum(right_by_item[is_present], weights[is_present, None]), axis=0
            )
    return tiles.select_pairs(
        left, right, intersection > 0, common_items=intersection, overlap=overlap
    )


def _find_spanning_edges(left: Block, right: Block, threshold: Fraction) -> tiles.Pairs:
    """Return edges that preserve the tile's connected components, with at most one per set instead of one per pair."""
    intersection = np.zeros((len(left.keys), len(right.keys)), np.int64)
    for x, y in tiles.iter_aligned_matrices(left, right):
        intersection += _count_shared_items(x, y)
    union = left.sizes[:, None] + right.sizes[None, :] - intersection
    pairs = tiles.select_pairs(
        left, right, intersection * threshold.denominator >= union * threshold.numerator
    )

    keys, src = np.unique(
        np.concatenate([pairs["key_a"], pairs["key_b"]]), return_inverse=True
    )
    dst = np.roll(src, len(src) // 2)
    roots = np.arange(len(keys))
    while np.any(roots[src] != roots[dst]):
        np.minimum.at(roots, src, roots[dst])
        roots = roots[roots]
    is_non_root = keys[roots] != keys
    return {"key_a": keys[roots][is_non_root], "key_b": keys[is_non_root]}
