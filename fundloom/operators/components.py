"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

The number of iterations grows with the logarithm of a component's size rather than with its diameter. No step collects
a node's adjacency list: each is a per-node minimum aggregation followed by a join.
"""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundloom.operators.joins import join_summary
from fundloom.sources.parquet import stage


def connected_components(edges: DataFrame, checkpoint_dir: str) -> DataFrame:
    """Map each ``node`` to its ``root``, the minimum id in its component. Roots get no row of their own.

    ``edges`` has two columns of node ids. Each iteration is written under ``checkpoint_dir`` to truncate the lineage
    and survive executor loss; the returned DataFrame reads from that directory.
    """
    node_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*node_cols).alias("node"), F.least(*node_cols).alias("root")
    )
    directed_edges = directed_edges.filter(F.col("node") != F.col("root")).distinct()
    for iteration in count():
        directed_edges = stage(directed_edges, f"{checkpoint_dir}/pass-{iteration}")
        if _is_forest_of_stars(directed_edges):
            return directed_edges
        directed_edges = _small_star(_large_star(directed_edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if it is smaller still."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("node", "root")
    joined_df = join_summary(edges, min_neighbours, ["root"], "left")
    return joined_df.select(
        "node", F.coalesce("lowest", "root").alias("root")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = join_summary(edges, _min_neighbours(edges), ["node"])
    return joined_df.select(
        new_node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_forest_of_stars(edges: DataFrame) -> bool:
    """Check that every node pointing to a root has no other incoming or outgoing edge."""
    endpoints = edges.select(F.posexplode(F.array("node", "root")).alias("end", "id"))
    degrees = endpoints.groupBy("id").agg(
        F.count("*").alias("links"), F.bool_or(F.col("end") == 0).alias("points_down")
    )
    return degrees.filter(F.col("points_down") & (F.col("links") > 1)).isEmpty()
