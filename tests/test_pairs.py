"""Tests for pairwise operators against brute-force results, using small blocks so every group spans many tiles."""

import random
from datetime import timedelta
from fractions import Fraction
from itertools import combinations, pairwise, product

import numpy as np
import pytest

from fundloom.operators import correlation, similarity, tiles
from fundloom.operators.components import connected_components
from fundloom.plans.queries import lookalike_scheme_groups
from fundloom.sources.parquet import literal_table
from tests.support import assert_rows_equal, day, sample_dir, fetch_sql_rows


def pearson(left, right):
    common_keys = sorted(left.keys() & right.keys())
    x = [left[key] for key in common_keys]
    y = [right[key] for key in common_keys]
    return len(common_keys), (
        np.corrcoef(x, y)[0, 1] if len(set(x)) > 1 and len(set(y)) > 1 else None
    )


def find_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return {node: min(members) for node, members in components.items()}


def near_copy_roots(sets, threshold):
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]
    return find_connected_components(sets, edges)


@pytest.fixture
def histories():
    rng = random.Random(1)
    series = {
        key: {
            offset: rng.gauss(0, 1)
            for offset in rng.sample(range(40), rng.randint(1, 40))
        }
        for key in range(16)
    }
    series[16] = dict.fromkeys(range(40), 0.1)
    series[17] = dict.fromkeys(range(40), 0.0)
    series[18] = {offset: 1e6 + rng.random() * 1e-2 for offset in range(40)}
    series[19] = {**dict.fromkeys(range(40), 0.3), 50: 9.0}
    series[20] = {}
    return series


def make_series_df(spark, histories):
    start_date = day("2024-01-01")
    rows = [
        (key, start_date + timedelta(offset), histories[key][offset])
        for key in histories
        for offset in histories[key]
    ]
    return literal_table(
        spark, [*rows, (20, start_date, None)], "code bigint, day date, value double"
    )


def test_correlations_within_groups(spark, histories, monkeypatch):
    monkeypatch.setattr(tiles, "_ITEMS_PER_SLICE", 7)
    key_to_group = {
        key: "small" if key < 3 else "large" for key in histories if key != 5
    }
    groups_df = literal_table(spark, key_to_group.items(), "code bigint, house string")
    actual_df = correlation.correlation_within_groups(
        make_series_df(spark, histories),
        "code",
        "day",
        "value",
        groups_df,
        "house",
        block_size=4,
    )
    pairs = [
        (a, b)
        for a, b in combinations(key_to_group, 2)
        if key_to_group[a] == key_to_group[b]
    ]
    expected = [
        (key_to_group[a], a, b, *pearson(histories[a], histories[b])) for a, b in pairs
    ]
    assert_rows_equal(actual_df, [row for row in expected if row[3] >= 2])


def test_correlation_matrix_includes_all_pairs(spark, histories):
    actual_df = correlation.correlation_matrix(
        make_series_df(spark, histories), "code", "day", "value"
    )
    assert_rows_equal(
        actual_df,
        [
            (a, b, pearson(histories[a], histories[b])[1])
            for a, b in product(histories, repeat=2)
        ],
    )


def test_overlap_within_groups(spark, monkeypatch):
    monkeypatch.setattr(tiles, "_ITEMS_PER_SLICE", 5)
    rng = random.Random(2)
    weights = {
        key: {
            item: rng.randint(-2, 9) / 4 for item in rng.sample("abcdefghijklmnop", 3)
        }
        for key in range(30)
    }
    rows = [
        (key, *entry) for key, entries in weights.items() for entry in entries.items()
    ]
    weights_df = literal_table(spark, rows, "code bigint, item string, weight double")
    groups_df = literal_table(
        spark, [(key, str(key < 4)) for key in weights], "code bigint, house string"
    )
    expected = [
        (
            str(a < 4),
            a,
            b,
            len(common_items),
            sum(min(weights[a][item], weights[b][item]) for item in common_items),
        )
        for a, b in combinations(weights, 2)
        if (a < 4) == (b < 4)
        and (common_items := weights[a].keys() & weights[b].keys())
    ]
    actual_df = similarity.compute_overlap_within_groups(
        weights_df, "code", "item", "weight", groups_df, "house", block_size=2
    )
    assert_rows_equal(actual_df, expected)


def test_connected_components_converge_in_few_iterations_on_long_chains(
    spark, tmp_path
):
    chain = random.Random(3).sample(range(500), 500)
    edges = [
        *pairwise(chain),
        *[(1000, leaf) for leaf in range(900, 950)],
        (7000, 7000),
        (8001, 8000),
        (8000, 8001),
    ]
    roots = find_connected_components({node for edge in edges for node in edge}, edges)
    actual_df = connected_components(
        literal_table(spark, edges, "a bigint, b bigint"), str(tmp_path)
    )
    assert_rows_equal(
        actual_df, [(node, root) for node, root in roots.items() if node != root]
    )
    assert len(list(tmp_path.iterdir())) <= 12


@pytest.mark.parametrize(
    ("threshold", "block_size"), [(Fraction(7, 10), 8), (Fraction(1, 2), 256)]
)
def test_near_duplicate_clusters_match_brute_force(spark, threshold, block_size):
    rng = random.Random(4)
    similar_sets = [
        set(range(20)) - {rng.randrange(20)} | {rng.randrange(20, 30)}
        for _ in range(60)
    ]
    sliding_sets = [set(range(start, start + 6)) for start in range(100, 112)]
    boundary_sets = [
        set(range(200, 207)),
        set(range(200, 210)),
        set(range(300, 309)),
        set(range(300, 313)),
    ]
    random_sets = [set(rng.sample(range(12), rng.randint(1, 9))) for _ in range(60)]
    all_sets = [
        *similar_sets,
        *sliding_sets,
        *boundary_sets,
        *random_sets,
        *[{500}] * 20,
        {501},
        set(range(400)),
    ]
    sets = dict(zip(rng.sample(range(-500, 500), len(all_sets)), all_sets, strict=True))
    items_df = literal_table(
        spark,
        [(key, str(item)) for key in sets for item in sets[key]],
        "code bigint, item string",
    )
    actual_df = similarity.cluster_near_duplicates(
        items_df, "code", "item", threshold, block_size
    )
    assert_rows_equal(actual_df, near_copy_roots(sets, threshold).items())


def test_lookalike_scheme_groups_match_brute_force_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    portfolios = fetch_sql_rows(
        data_dir,
        "SELECT amfi_code, list(stock_symbol) FROM latest_holdings GROUP BY amfi_code",
    )
    roots = near_copy_roots(
        {code: set(symbols) for code, symbols in portfolios}, Fraction(7, 10)
    )
    expected = [
        (code, root, list(roots.values()).count(root)) for code, root in roots.items()
    ]
    assert_rows_equal(lookalike_scheme_groups(spark, data_dir), expected)
