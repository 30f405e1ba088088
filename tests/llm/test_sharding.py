"""Tests for Hilbert curve ordering, shard balance and data skipping."""

import itertools
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundloom.llm import queries
from fundloom.llm.ordering import quantile_bucket
from fundloom.llm.sharding import (
    assign_shards,
    hilbert_positions,
    shard_bounds,
    write_shards,
)
from tests.llm.texts import (
    EDGE_CASE_ROWS,
    assert_keeps_columns,
    make_documents_df,
    read_sample_rows,
)
from tests.support import assert_rows_equal, sample_dir


def assert_shards_follow_curve_order(rows):
    sorted_rows = sorted(rows, key=lambda row: (row.shard, row.slot))
    assert [row.curve_index for row in sorted_rows] == sorted(
        row.curve_index for row in rows
    )
    for _, shard_rows in itertools.groupby(sorted_rows, lambda row: row.shard):
        assert all(row.slot == slot for slot, row in enumerate(shard_rows))


@pytest.mark.parametrize(
    ("dimensions", "bits"), [(1, 4), (2, 1), (2, 5), (3, 3), (5, 2)]
)
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(1 << bits), repeat=dimensions)))
    positions = hilbert_positions(cells, bits)
    assert sorted(positions) == list(range(len(cells)))
    assert (
        np.abs(np.diff(cells[np.argsort(positions)], axis=0)).sum(axis=1) == 1
    ).all()


def test_sample_corpus_shards_are_balanced_by_bytes(spark):
    rows = queries.hilbert_shards(spark, sample_dir("sf0.01")).collect()
    contents = [
        (doc_id, text.encode())
        for doc_id, text in read_sample_rows("documents", "doc_id", "text")
    ]
    assert_rows_equal(
        [row[:3] for row in rows],
        [(doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in contents],
    )
    assert_shards_follow_curve_order(rows)
    sizes = np.bincount([row.shard for row in rows], [row.size for row in rows])
    assert len(sizes) == 8 and np.abs(sizes - sizes.mean()).max() <= max(
        row.size for row in rows
    )


def test_shards_are_balanced_with_skewed_and_edge_case_rows(spark):
    result = assign_shards(
        make_documents_df(spark, [(1, "same")] * 90 + EDGE_CASE_ROWS),
        ["text", "doc_id", "key"],
        7,
    )
    rows = result.collect()
    assert sorted(Counter(row.shard for row in rows).values()) == [
        14,
        14,
        14,
        15,
        15,
        15,
        15,
    ]
    assert_shards_follow_curve_order(rows)
    assert_keeps_columns(result, "shard", "slot")


def test_written_shards_support_data_skipping_on_either_dimension(spark, tmp_path):
    grid_df = spark.range(1024).select(
        F.col("id").alias("doc_id"),
        F.expr("id % 32 AS x"),
        F.expr("exp(id div 32) AS y"),
    )
    write_shards(assign_shards(grid_df, ["x", "y"], 16), str(tmp_path / "shards"))
    bounds = shard_bounds(
        spark.read.parquet(str(tmp_path / "shards")), ["x", "y"]
    ).collect()
    assert [row.rows for row in bounds] == [64] * 16
    assert sum(row.low.x <= 5 <= row.high.x for row in bounds) == 4
    assert sum(row.low.y <= 5 <= row.high.y for row in bounds) == 4


def test_quantile_buckets_are_balanced_for_skewed_values(spark):
    df = spark.range(-1, 400).select(
        F.when(F.col("id") >= 0, F.pow(1.1, "id")).alias("value")
    )
    assert_rows_equal(
        df.groupBy(quantile_bucket(df, "value", 4)).count(),
        [(0, 101), (1, 100), (2, 100), (3, 100)],
    )


def test_empty_input(spark):
    assert assign_shards(make_documents_df(spark, []), ["text"], 8).isEmpty()
