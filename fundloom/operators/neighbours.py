"""Approximate nearest neighbour search over unit vectors with an inverted file (IVF) index (Jégou et al., 2011).

K-means partitions the vectors into cells, and large cells are split into blocks. Each query vector first searches its
own block. It probes another cell only if, by the triangle inequality, that cell could contain a neighbour that exceeds
its ``k``-th best similarity by more than the tolerance. The error is therefore within the tolerance for every vector at
any input size. Clustered data is cheap to search, while unclustered data requires an exhaustive comparison.

Blocks are packed into size-bounded shards (the ``shelf`` column), and each task reads one pair of shards. A vector is
therefore shuffled only to its own shard, regardless of how many blocks it probes.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fundloom.operators.vectors import as_matrix
from fundloom.sources import scratch

# Target shard size. A shard can exceed it by at most one block.
VECTORS_PER_SHARD = 8192
SEED = 7

_ROUTING_BATCH_SIZE = 512
_MATCH_COLUMNS = "key bigint, peer bigint, similarity double"
# Exceeds the rounding error of arccos for a cosine near 1.
_ANGLE_TOLERANCE = 1e-6


@dataclass(frozen=True)
class _IvfCells:
    """Each IVF cell's centroid, block count and radius (the largest angle between the centroid and a member)."""

    centres: np.ndarray
    blocks: np.ndarray
    radii: np.ndarray

    def blocks_of(self, cell: Column) -> Column:
        """Return the block ids of a cell."""
        offsets = F.lit(np.cumsum([0, *self.blocks]).tolist())
        return F.sequence(offsets[cell], offsets[cell + 1] - 1)

    def promising(self, vector: Column, threshold: Column) -> Column:
        """Return the candidate cells that may contain a member whose similarity to ``vector`` exceeds ``threshold``."""

        def find_candidate_cells(vectors: pa.Array, cutoffs: pa.Array) -> pa.Array:
            bounds = (
                np.cos(np.maximum(angles - self.radii, 0))
                for angles in _iter_centroid_angles(vectors, self.centres)
            )
            batches = zip(bounds, _split_into_batches(cutoffs.to_numpy()), strict=True)
            mask = np.concatenate(
                [
                    (bound > cutoff[:, None]) & (self.blocks > 0)
                    for bound, cutoff in batches
                ]
            )
            return pa.ListArray.from_arrays(
                np.cumsum([0, *mask.sum(axis=1)]), mask.nonzero()[1].astype(np.int32)
            )

        return F.arrow_udf(find_candidate_cells, "array<int>")(vector, threshold)


def find_nearest_neighbours(
    vectors: DataFrame, k: int, tolerance: float, block_size: int = 2048
) -> DataFrame:
    """Return ``k`` neighbours of each ``key`` as ``peer``, with their exact ``similarity`` and a 1-based ``rank``.

    Each similarity is at most ``tolerance`` below that of the true neighbour of the same rank.
    """
    stored, cells = _build_index(scratch.checkpoint(vectors), block_size)
    local = scratch.checkpoint(
        _search(stored.withColumn("kth_best", F.lit(-math.inf)), stored, k)
    )
    kth_best = local.groupBy("key").agg(
        F.when(F.count("*") == k, F.min("similarity")).alias("kth_best")
    )
    threshold = F.coalesce(F.col("kth_best") + tolerance, F.lit(-math.inf))
    candidates = stored.join(kth_best, "key", "left").withColumn(
        "cells", cells.promising(F.col("vector"), threshold)
    )
    probe_blocks = F.array_remove(
        F.flatten(F.transform("cells", lambda cell: cells.blocks_of(cell))),
        F.col("block"),
    )
    probes = scratch.checkpoint(
        candidates.select("key", "kth_best", probe_blocks.alias("route"))
    )
    cross_block = _search(probes.withColumn("block", F.explode("route")), stored, k)
    rank = F.row_number().over(
        Window.partitionBy("key").orderBy(F.desc("similarity"), "peer")
    )
    return (
        local.union(cross_block)
        .select("key", rank.alias("rank"), "peer", "similarity")
        .filter(F.col("rank") <= k)
    )


def _fit_centroids(vectors: DataFrame) -> np.ndarray:
    """Fit about sqrt(n) unit-length centroids to all n distinct vectors. The centroids are sent to every task."""
    with scratch.working_copy(vectors.select("vector").distinct()) as distinct:
        if (count := distinct.count()) < 2:
            return np.array([row.vector for row in distinct.collect()] or [[1.0]])
        kmeans = KMeans(
            k=math.ceil(math.sqrt(count)), initMode="random", maxIter=8, seed=SEED
        )
        centroids = np.array(
            kmeans.fit(
                distinct.select(array_to_vector("vector").alias("features"))
            ).clusterCenters()
        )
    return centroids / np.maximum(
        np.linalg.norm(centroids, axis=1, keepdims=True), np.finfo(float).tiny
    )


def _build_index(vectors: DataFrame, block_size: int) -> tuple[DataFrame, _IvfCells]:
    """Build the IVF index. Return the vectors with their ``block`` and shard (``shelf``), and the cell metadata."""
    centroids = _fit_centroids(vectors)

    def find_nearest_cell(batch: pa.Array) -> pa.Array:
        nearest = [
            (angles.argmin(axis=1).astype(np.int32), angles.min(axis=1))
            for angles in _iter_centroid_angles(batch, centroids)
        ]
        return pa.StructArray.from_arrays(
            map(np.concatenate, zip(*nearest, strict=True)), ["cell", "angle"]
        )

    nearest_cell = F.arrow_udf(find_nearest_cell, "struct<cell: int, angle: double>")(
        "vector"
    )
    assigned = scratch.checkpoint(vectors.withColumn("home", nearest_cell))
    block_counts = np.zeros(len(centroids), int)
    radii = np.zeros(len(centroids))
    for cell, num_vectors, radius in (
        assigned.groupBy("home.cell").agg(F.count("*"), F.max("home.angle")).collect()
    ):
        block_counts[cell], radii[cell] = (
            math.ceil(num_vectors / block_size),
            radius + _ANGLE_TOLERANCE,
        )
    cells = _IvfCells(centroids, block_counts, radii)
    block_ids = cells.blocks_of(F.col("home.cell"))
    stored = assigned.select(
        "key",
        "vector",
        block_ids[F.pmod(F.hash("key"), F.size(block_ids))].alias("block"),
    )
    return stored.withColumn("shelf", _assign_shard(stored, block_counts.sum())), cells


def _assign_shard(stored: DataFrame, num_blocks: int) -> Column:
    """Pack consecutive blocks into shards. Small inputs still get enough shards for one shard pair per core."""
    block_sizes = np.zeros(num_blocks, int)
    for block, num_vectors in stored.groupBy("block").count().collect():
        block_sizes[block] = num_vectors
    min_shards = math.ceil(
        math.sqrt(stored.sparkSession.sparkContext.defaultParallelism)
    )
    capacity = min(VECTORS_PER_SHARD, block_sizes.sum() // min_shards + 1)
    return F.lit((np.cumsum([0, *block_sizes]) // capacity).tolist())[F.col("block")]


def _split_into_batches(rows: np.ndarray) -> list[np.ndarray]:
    return np.array_split(rows, len(rows) // _ROUTING_BATCH_SIZE + 1)


def _iter_centroid_angles(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[np.ndarray]:
    return (
        np.arccos(np.clip(batch @ centroids.T, -1, 1))
        for batch in _split_into_batches(as_matrix(vectors))
    )


def _search(visits: DataFrame, stored: DataFrame, k: int) -> DataFrame:
    """Probe the blocks in ``visits`` for each key's top ``k`` matches per shard that score at least ``kth_best``."""
    probes = visits.groupBy("key").agg(
        F.collect_list("block").alias("route"), F.min("kth_best").alias("floor")
    )
    entry = F.struct(
        "key",
        "block",
        "vector",
        "route",
        F.coalesce("floor", F.lit(-math.inf)).alias("floor"),
    )
    num_shards = (stored.agg(F.max("shelf")).first()[0] or 0) + 1
    by_shard = (
        stored.join(probes, "key", "left")
        .repartition(num_shards, "shelf")
        .groupBy("shelf")
    )
    shards = scratch.checkpoint(
        by_shard.agg(
            F.collect_list(entry).alias("members"),
            F.collect_set("block").alias("blocks"),
            F.array_distinct(F.flatten(F.collect_list("route"))).alias("visited"),
        )
    )
    pairs = shards.select(F.col("members").alias("visitors"), "members")
    query_shards = shards.select(
        F.col("members").alias("visitors"),
        F.array_except("visited", "blocks").alias("away"),
    )
    if query_shards.filter(F.size("away") > 0).count():
        # Without the hint, Spark might broadcast all the shards.
        targets = shards.select("members", "blocks").hint("shuffle_replicate_nl")
        pairs = pairs.union(
            query_shards.join(targets, F.arrays_overlap("away", "blocks")).select(
                "visitors", "members"
            )
        )

    def search_shard_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for queries, candidates in zip(
                batch["visitors"], batch["members"], strict=True
            ):
                yield _search_shard(queries.values, candidates.values, k)

    return pairs.mapInArrow(search_shard_pairs, _MATCH_COLUMNS)


def _search_shard(
    queries: pa.StructArray, candidates: pa.StructArray, k: int
) -> pa.RecordBatch:
    keys = queries.field("key").to_numpy()
    probes = queries.field("route")
    peers = candidates.field("key").to_numpy()
    blocks = candidates.field("block").to_numpy()
    query_vectors = as_matrix(queries.field("vector"))
    candidate_vectors = as_matrix(candidates.field("vector"))
    query_idx = np.repeat(
        np.arange(len(keys)), pc.list_value_length(probes).fill_null(0).to_numpy()
    )
    probe_blocks = probes.flatten().to_numpy()
    top_scores = np.full((len(keys), k), -np.inf)
    top_peers = np.zeros((len(keys), k), np.int64)
    for block in np.unique(blocks):
        candidate_idx = np.flatnonzero(blocks == block)
        candidate_idx = candidate_idx[np.argsort(peers[candidate_idx])]
        block_peers = peers[candidate_idx]
        block_matrix = candidate_vectors[candidate_idx].T
        for batch_idx in _split_into_batches(query_idx[probe_blocks == block]):
            similarity = np.clip(query_vectors[batch_idx] @ block_matrix, -1, 1)
            similarity[keys[batch_idx, None] == block_peers] = -np.inf
            scores = np.hstack([top_scores[batch_idx], similarity])
            top_idx = np.argpartition(scores, -k, axis=1)[:, -k:]
            previous_peers = np.take_along_axis(
                top_peers[batch_idx], np.minimum(top_idx, k - 1), axis=1
            )
            top_peers[batch_idx] = np.where(
                top_idx < k, previous_peers, block_peers[np.maximum(top_idx - k, 0)]
            )
            top_scores[batch_idx] = np.take_along_axis(scores, top_idx, axis=1)
    rows, cols = np.nonzero(
        (top_scores > -np.inf)
        & (top_scores >= queries.field("floor").to_numpy()[:, None])
    )
    return pa.record_batch(
        {
            "key": keys[rows],
            "peer": top_peers[rows, cols],
            "similarity": top_scores[rows, cols],
        }
    )
