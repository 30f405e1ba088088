"""Pairwise comparison of group members using bounded-size tiles.

A self-join on the group key would send a large group to a single task and produce a row for every pair and item.
Instead, each member is aggregated into one row, each group is hash-partitioned into blocks, and each pair of blocks
forms a *tile*. Tiles are distributed across the cluster, so large groups do not cause task skew. Within a tile, the
comparison is a matrix product that emits only the qualifying pairs.

Members are rows with a bigint ``key``, an ``items`` array and a ``values`` array of the same length.
"""

from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundloom.operators.joins import join_summary

BLOCK_SIZE = 256

# Maximum number of item columns per dense matrix. Bounds task memory regardless of how many items a member has.
_ITEMS_PER_SLICE = 4096

Pairs = Mapping[str, np.ndarray]


@dataclass(frozen=True)
class Block:
    """The members on one side of a tile. ``owners``, ``items`` and ``values`` have one element per item."""

    keys: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    items: pa.Array
    values: np.ndarray

    @classmethod
    def of(cls, members: pa.Table) -> "Block":
        """Build a block by flattening an Arrow table of member rows."""
        items = members["items"].combine_chunks()
        values = members["values"].combine_chunks()
        sizes = items.value_lengths().to_numpy()
        member_indices = np.repeat(np.arange(len(sizes)), sizes)
        return cls(
            members["key"].to_numpy(),
            sizes,
            member_indices,
            items.flatten(),
            values.flatten().to_numpy(),
        )


def collect_items_by_key(rows: DataFrame, key: str, item: str, value: str) -> DataFrame:
    """Aggregate one row per key and item into one member row per key, skipping items with a null value."""
    entry = F.when(
        F.col(value).isNotNull(),
        F.struct(F.col(item).alias("item"), F.col(value).alias("value")),
    )
    aggregated = rows.groupBy(F.col(key).alias("key")).agg(
        F.collect_list(entry).alias("entries")
    )
    return aggregated.select(
        "key",
        F.col("entries.item").alias("items"),
        F.col("entries.value").alias("values"),
    )


def block_count(member_count: Column, block_size: int) -> Column:
    """Return the number of blocks needed for ``member_count`` members."""
    return F.ceil(member_count / block_size).cast("int")


def hash_block_id(group: str, num_blocks: Column) -> Column:
    """Return a member's block ID. Hashing avoids sorting the group and is deterministic across retries."""
    return F.pmod(F.xxhash64(group, "key"), num_blocks).cast("int")


def with_blocks(
    members: DataFrame, groups: DataFrame, key: str, group: str, block_size: int
) -> DataFrame:
    """Add each member's group from the ``groups`` lookup, its block ID and the group's block count (``partners``)."""
    block_counts = groups.groupBy(group).agg(
        block_count(F.count("*"), block_size).alias("partners")
    )
    group_lookup = join_summary(
        groups.select(F.col(key).alias("key"), group), block_counts, [group]
    )
    return members.join(
        group_lookup.withColumn("block", hash_block_id(group, F.col("partners"))), "key"
    )


def map_tiles(
    members: DataFrame, group: str, compare: Callable[[Block, Block], Pairs], ddl: str
) -> DataFrame:
    """Pair each member's ``block`` with blocks 0 to ``partners - 1`` of its group and apply ``compare`` to each tile.

    When a block is paired with itself, ``compare`` receives the same object twice. The result has the group column
    followed by the columns in ``ddl``; NaN is converted to null.
    """

    def compare_tile(tile_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        group_value, left_id, right_id = tile_key
        left = Block.of(rows.filter(pc.equal(rows["block"], left_id)))
        right = (
            left
            if left_id == right_id
            else Block.of(rows.filter(pc.equal(rows["block"], right_id)))
        )
        pairs = pa.table(
            {
                name: pa.array(values, from_pandas=True)
                for name, values in compare(left, right).items()
            }
        )
        return pairs.add_column(0, group, pa.repeat(group_value, len(pairs)))

    replicated = members.withColumn(
        "partner", F.explode(F.sequence(F.lit(0), F.col("partners") - 1))
    )
    tile_cols = [
        F.least("block", "partner").alias("first"),
        F.greatest("block", "partner").alias("second"),
    ]
    tiles = replicated.select(
        group, *tile_cols, "block", "key", "items", "values"
    ).groupBy(group, "first", "second")
    return tiles.applyInArrow(
        compare_tile, f"{group} {dict(members.dtypes)[group]}, {ddl}"
    )


def iter_aligned_matrices(
    left: Block, right: Block
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield aligned member-by-item matrix slices over items shared by at least one pair, with NaN for missing items."""
    if right is left:
        items, member_counts = pc.value_counts(left.items).flatten()
        shared_items = items.filter(pc.greater(member_counts, 1))
    else:
        items = pc.unique(left.items)
        shared_items = items.filter(pc.is_in(items, pc.unique(right.items)))

    def iter_slices(block: Block) -> Iterator[np.ndarray]:
        col_indices = pc.index_in(block.items, shared_items).fill_null(-1).to_numpy()
        for start in range(0, len(shared_items), _ITEMS_PER_SLICE):
            stop = min(start + _ITEMS_PER_SLICE, len(shared_items))
            in_slice = (col_indices >= start) & (col_indices < stop)
            matrix = np.full((len(block.keys), stop - start), np.nan)
            matrix[block.owners[in_slice], col_indices[in_slice] - start] = (
                block.values[in_slice]
            )
            yield matrix

    if right is left:
        return ((matrix, matrix) for matrix in iter_slices(left))
    return zip(iter_slices(left), iter_slices(right), strict=True)


def unique_pair_mask(left: Block, right: Block) -> np.ndarray:
    """Return a boolean mask over a tile that selects each pair of distinct members exactly once."""
    mask = np.ones((len(left.keys), len(right.keys)), bool)
    return np.triu(mask, 1) if right is left else mask


def select_pairs(
    left: Block, right: Block, mask: np.ndarray, **metrics: np.ndarray
) -> Pairs:
    """Return the pairs selected by ``mask`` and their metrics, as rows with ``key_a < key_b``."""
    row_indices, col_indices = np.nonzero(mask & unique_pair_mask(left, right))
    pair_keys = left.keys[row_indices], right.keys[col_indices]
    pair_metrics = {
        name: matrix[row_indices, col_indices] for name, matrix in metrics.items()
    }
    return {
        "key_a": np.minimum(*pair_keys),
        "key_b": np.maximum(*pair_keys),
        **pair_metrics,
    }
