"""Tests for frequent pair mining against a brute-force count of all pairs."""

import random
from collections import Counter
from itertools import combinations

import pytest

from fundloom.operators import baskets
from fundloom.sources.parquet import literal_table
from tests.support import assert_rows_equal


def make_baskets_df(spark, itemsets):
    return literal_table(
        spark,
        [(n, item) for n, items in enumerate(itemsets) for item in items],
        "basket int, item int",
    )


@pytest.mark.parametrize("min_baskets", [1, 5])
def test_finds_all_frequent_pairs_with_many_wide_baskets(spark, min_baskets):
    rng = random.Random(1)
    itemsets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 40, *range(2, 24, 2), *[3] * 60]
    ]
    counts = Counter(pair for items in itemsets for pair in combinations(items, 2))
    expected = [
        (*pair, count) for pair, count in counts.items() if count >= min_baskets
    ]
    assert_rows_equal(
        baskets.find_frequent_pairs(
            make_baskets_df(spark, itemsets), min_baskets, wide_above=4
        ),
        expected,
    )


def test_very_wide_basket_adds_support_without_enumerating_its_pairs(spark):
    itemsets = [range(100_000), *[(1, 2)] * 4, *[(3, 4)] * 3]
    assert_rows_equal(
        baskets.find_frequent_pairs(make_baskets_df(spark, itemsets), 5), [(1, 2, 5)]
    )
