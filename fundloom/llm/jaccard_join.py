"""Exact Jaccard similarity self-join on word shingles, with linked documents grouped into near-duplicate clusters.

1. Count shingle frequencies across distinct texts. Texts with too many unique shingles cannot match another text and
   are pruned, which eliminates most of a corpus. A prefix length is chosen for each remaining text (see ``prefixes``).
2. Collapse equal-size texts that differ only in their unique shingles into one node, keyed by the ``twins`` signature.
   They have the same links, so a million copies of a page that differ by a timestamp are joined as a single node.
3. Partition the nodes into blocks of bounded size, colocating similar nodes. A node probes a block only if its prefix
   has the required number of matches with the block's prefixes.
4. Each task takes one block and a bounded batch of its probes, applies the same prefix filter to each pair and verifies
   the remaining candidates. It returns link counts and a spanning forest, so pairs are never materialized as rows.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.llm.arrays import arrow_schema
from fundloom.llm.chunks import HashCounts, map_with_counts
from fundloom.llm.corpus import (
    materialize,
    row_key,
    unique_column_name,
    text_key,
    workspace,
)
from fundloom.llm.ordering import with_prefix_sums
from fundloom.llm.prefixes import BlockIndex, Similarity
from fundloom.operators.components import connected_components
from fundloom.operators.joins import join_summary
from fundloom.sources.parquet import stage

BLOCK_SHINGLES = 1 << 18

TEXT_COLUMNS = (
    "key binary, first_id long, copies long, size long, twins binary, twins_link boolean, neighbourhood long, "
    "n_shared long, matches int, probe_length int, index_length int, shared array<long>"
)
LINK_COLUMNS = "node long, links long, joins array<long>"


def near_duplicate_groups(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` and ``component_id`` to each row, overwriting columns with the same names.

    ``n_links`` is the number of other matching rows, including identical texts and duplicate rows. ``component_id`` is
    the minimum ``doc_id`` in the row's connected component, including the row itself, or null if all those IDs are null.
    A text shorter than the shingle length is treated as one shingle. Null or blank text never matches.
    """
    key_col = unique_column_name(documents, "key")
    stats_col = unique_column_name(documents, "found")
    texts = _join_texts(documents, similarity, block_shingles).select(
        "key", F.struct("size", "links", "lowest")
    )
    joined = documents.withColumn(key_col, text_key()).join(
        texts.toDF(key_col, stats_col), key_col
    )
    stats = F.col(stats_col)
    component_id = F.when(stats["size"] > 0, stats.lowest.first_id).otherwise(
        F.col("doc_id")
    )
    output_columns = {
        "n_shingles": stats["size"],
        "component_id": component_id,
        "n_links": stats.links,
    }
    return joined.withColumns(output_columns).drop(key_col, stats_col)


def drop_near_duplicates(
    documents: DataFrame,
    similarity: Similarity = Similarity(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each group, sorting nulls last and breaking ties by text digest.

    Retained rows are unchanged. Documents without words belong to no group and are retained. Rows with the same ID and
    text are always deduplicated.
    """
    texts = _join_texts(documents, similarity, block_shingles)
    joined = documents.select("doc_id", text_key().alias("key")).join(texts, "key")
    is_canonical = (F.col("key") == F.col("lowest.key")) & F.col("doc_id").eqNullSafe(
        F.col("lowest.first_id")
    )
    key_col = unique_column_name(documents, "key")
    retained_keys = (
        joined.filter(is_canonical | (F.col("size") == 0))
        .select(row_key(F.col("key")).alias(key_col))
        .distinct()
    )
    return (
        documents.withColumn(key_col, row_key(text_key()))
        .dropDuplicates([key_col])
        .join(retained_keys, key_col, "semi")
        .drop(key_col)
    )


def _join_texts(
    documents: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Return ``size``, ``links`` and ``lowest`` (the group's canonical ``first_id`` and ``key``) per text ``key``."""
    with workspace(documents.sparkSession, "jaccard-join") as staging_dir:
        features = _build_text_features(documents, similarity)
        texts = stage(
            features.withColumn("node", F.monotonically_increasing_id()),
            f"{staging_dir}/texts",
        )
        nodes = stage(
            _assign_node_blocks(texts, block_shingles, f"{staging_dir}/order"),
            f"{staging_dir}/nodes",
        )
        candidates = stage(
            _find_candidate_blocks(nodes, similarity), f"{staging_dir}/visits"
        )
        links = stage(
            _verify_candidates(nodes, candidates, similarity, block_shingles),
            f"{staging_dir}/links",
        )
        roots = connected_components(
            links.select("node", F.explode("joins")), f"{staging_dir}/components"
        )
        grouped = stage(
            _with_groups(texts, nodes, links, roots), f"{staging_dir}/groups"
        )
        sort_key = F.struct(
            F.col("first_id").isNull().alias("no_id"), "first_id", "key"
        )
        canonical_texts = grouped.groupBy("group").agg(F.min(sort_key).alias("lowest"))
        return materialize(
            join_summary(grouped, canonical_texts, ["group"]).select(
                "key", "size", "links", "lowest"
            ),
            "near-copies",
        )


def _build_text_features(documents: DataFrame, similarity: Similarity) -> DataFrame:
    """Build one feature row per distinct text. Columns from ``twins`` onward are null if no other text can match."""

    def compute_features(shingles: np.ndarray, counts: HashCounts) -> dict:
        size = len(shingles)
        frequencies = counts.of(shingles)
        if not size or np.count_nonzero(frequencies > 1) < similarity.smallest_partner(
            size
        ):
            return {"size": size}
        order = np.argsort(frequencies, kind="stable")
        order = order[frequencies[order] > 1]
        shared = shingles[order].view(np.int64)
        required_matches = similarity.cheapest_matches(size, frequencies[order])
        overlap_slack = len(shared) - similarity.overlap_needed(size, size)
        return {
            "size": size,
            "twins": xxhash.xxh3_128_digest(shared.tobytes(), seed=size),
            "twins_link": overlap_slack >= 0,
            "neighbourhood": shared.min(),
            "n_shared": len(shared),
            "matches": required_matches,
            "probe_length": len(shared)
            - similarity.smallest_partner(size)
            + required_matches,
            "index_length": (
                overlap_slack + similarity.max_matches if overlap_slack >= 0 else 0
            ),
            "shared": shared,
        }

    def compute_chunk_features(chunk: pa.Table, counts: HashCounts) -> pa.Table:
        texts = chunk.select(["key", "first_id", "copies"]).to_pylist()
        shingle_sets = similarity.shingle_sets(chunk["text"].combine_chunks())
        rows = [
            text | compute_features(shingles, counts)
            for text, shingles in zip(texts, shingle_sets, strict=True)
        ]
        return pa.Table.from_pylist(rows, schema)

    def extract_shingles(texts: pa.Array) -> np.ndarray:
        return np.concatenate(list(similarity.shingle_sets(texts)))

    schema = arrow_schema(TEXT_COLUMNS)
    return map_with_counts(
        documents, extract_shingles, compute_chunk_features, TEXT_COLUMNS
    )


def _assign_node_blocks(texts: DataFrame, block_shingles: int, path: str) -> DataFrame:
    """Collapse texts with the same ``twins`` signature into one node, sum their ``copies`` and assign a ``block``."""
    nodes = texts.filter(F.col("twins").isNotNull()).groupBy(
        "neighbourhood", "size", "n_shared", "twins"
    )
    nodes = nodes.agg(F.min("node").alias("node"), F.sum("copies").alias("copies"))
    ordered, _ = with_prefix_sums(
        nodes, ["neighbourhood", "size", "node"], {"before": F.col("n_shared")}, path
    )
    blocks = ordered.select(
        "node", "copies", F.floor(F.col("before") / block_shingles).alias("block")
    )
    return (
        texts.filter(F.col("twins").isNotNull())
        .drop("key", "first_id", "copies")
        .join(blocks, "node")
    )


def _find_candidate_blocks(nodes: DataFrame, similarity: Similarity) -> DataFrame:
    """Find the blocks where each node may match a smaller node. Even frequent shingles get one posting per block."""

    def explode_prefix(length_col: str) -> Column:
        return F.explode(F.slice("shared", 1, F.col(length_col))).alias("shingle")

    sort_key = F.struct("size", "node")
    postings = nodes.select(
        "block", "size", "node", explode_prefix("index_length")
    ).groupBy("shingle", "block")
    postings = postings.agg(
        F.min(sort_key).alias("smallest"), F.max("size").alias("largest")
    )
    probes = nodes.select(
        "node", "size", "n_shared", "matches", explode_prefix("probe_length")
    )
    numerator, denominator = similarity.ratio.as_integer_ratio()
    size_filter = (F.col("smallest") < sort_key) & (
        F.col("largest") * denominator >= F.col("size") * numerator
    )
    hits = (
        join_summary(probes, postings, ["shingle"])
        .filter(size_filter)
        .groupBy("node", "n_shared", "matches", "block")
    )
    return (
        hits.count()
        .filter(F.col("count") >= F.col("matches"))
        .select("node", "n_shared", "block")
    )


def _verify_candidates(
    nodes: DataFrame, candidates: DataFrame, similarity: Similarity, block_shingles: int
) -> DataFrame:
    """Verify candidates, returning partial ``links`` counts per node and edges (``joins``) that span each group."""
    batch_counts = candidates.groupBy("block").agg(
        F.ceil(F.sum("n_shared") / (2 * block_shingles)).alias("turns")
    )
    shingle_sets = nodes.select(
        "node", "size", "copies", "matches", "shared", "block", "index_length"
    )
    batch_ids = F.explode(F.sequence(F.lit(0), F.col("turns") - 1))
    index_nodes = join_summary(
        shingle_sets.filter(F.col("index_length") > 0), batch_counts, ["block"]
    ).withColumn("turn", batch_ids)
    probes = join_summary(candidates.drop("n_shared"), batch_counts, ["block"]).join(
        shingle_sets.drop("block"), "node"
    )
    probes = probes.withColumn("turn", F.pmod(F.xxhash64("node"), "turns"))
    tiles = index_nodes.withColumn("visits", F.lit(False)).unionByName(
        probes.withColumn("visits", F.lit(True))
    )

    def join_tile(tile: pa.Table) -> pa.Table:
        return pa.Table.from_pylist(_find_tile_links(tile, similarity), schema)

    schema = arrow_schema(LINK_COLUMNS)
    return tiles.groupBy("block", "turn").applyInArrow(join_tile, LINK_COLUMNS)


def _find_tile_links(tile: pa.Table, similarity: Similarity) -> list[dict]:
    index_nodes = tile.filter(pc.invert(tile["visits"])).sort_by("node")
    probes = tile.filter(tile["visits"])
    index = BlockIndex(index_nodes, similarity)
    copies = index_nodes["copies"].to_numpy()
    link_counts = np.zeros(len(index_nodes), np.int64)
    roots = np.arange(len(index_nodes))
    rows = []
    for probe, shared in zip(
        probes.drop_columns("shared").to_pylist(), probes["shared"], strict=True
    ):
        match_indices = index.partners(
            probe["node"], probe["size"], shared.values.to_numpy(), probe["matches"]
        )
        if len(match_indices):
            link_counts[match_indices] += probe["copies"]
            matched_roots = np.unique(roots[match_indices])
            roots[np.isin(roots, matched_roots)] = matched_roots[0]
            rows.append(
                {
                    "node": probe["node"],
                    "links": copies[match_indices].sum(),
                    "joins": index.nodes[matched_roots],
                }
            )
    return rows + [
        {"node": index.nodes[i], "links": link_counts[i]}
        for i in np.flatnonzero(link_counts)
    ]


def _with_groups(
    texts: DataFrame, nodes: DataFrame, links: DataFrame, roots: DataFrame
) -> DataFrame:
    """Return each text with its ``group`` and the number of ``links`` per copy."""
    link_totals = links.groupBy("node").agg(F.sum("links").alias("outside"))
    node_stats = nodes.join(link_totals, "node", "left").join(roots, "node", "left")
    root = F.coalesce("root", "node").alias("root")
    node_stats = node_stats.select(
        "twins", "outside", F.col("copies").alias("alike"), root
    )
    is_linked = F.col("twins_link") | F.col("outside").isNotNull()
    internal_links = (
        F.when(F.col("twins_link"), F.col("alike"))
        .when(F.col("size") > 0, F.col("copies"))
        .otherwise(1)
        - 1
    )
    # The join key is null for most texts. Fall back to the text key to avoid partition skew.
    joined = texts.withColumn("twins", F.coalesce("twins", "key")).join(
        node_stats, "twins", "left"
    )
    return joined.select(
        "key",
        "first_id",
        "size",
        (F.coalesce("outside", F.lit(0)) + internal_links).alias("links"),
        F.when(is_linked, F.col("root")).otherwise(F.col("node")).alias("group"),
    )
