"""Tests that validate the models against brute-force results and holdout months."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundloom.models import forecast, lapses, queries, segments
from fundloom.operators import neighbours, vectors
from fundloom.sources.parquet import literal_table
from fundloom.warehouse.schema import FACT_TRANSACTIONS
from fundloom.warehouse.zones import RawZone
from tests.deliveries import transaction
from tests.support import (
    assert_rows_equal,
    day,
    collect_rows,
    sample_dir,
    fetch_sql_rows,
    make_df,
)

SAMPLE = "sf0.01"


@pytest.fixture(scope="module")
def transactions(spark):
    return RawZone(spark, sample_dir(SAMPLE)).read(FACT_TRANSACTIONS)


@pytest.fixture(scope="module")
def rewritten_future(transactions):
    """Return repartitioned transactions with only the rows after the cutoff altered, to detect data leakage."""
    is_training_row = F.col("transaction_date") <= day("2025-09-30")
    holdout_df = (
        transactions.filter(~is_training_row)
        .sample(0.5, seed=1)
        .withColumn("amount_inr", F.lit(1.0))
    )
    return holdout_df.unionByName(transactions.filter(is_training_row)).repartition(
        3, "city"
    )


@pytest.fixture(scope="module")
def true_correlations():
    series = fetch_sql_rows(
        sample_dir(SAMPLE),
        """SELECT amfi_code, list(daily_return ORDER BY date) FROM nav_daily_returns WHERE year(date) = 2025
        GROUP BY amfi_code HAVING count(daily_return) = 365 AND count(DISTINCT daily_return) > 1 ORDER BY amfi_code""",
    )
    return [code for code, _ in series], np.corrcoef([returns for _, returns in series])


def make_cleaned_transactions_df(spark, *rows):
    records = [
        transaction(investor, day(date_str), *rest)
        for investor, date_str, *rest in rows
    ]
    return make_df(spark, FACT_TRANSACTIONS.cleaned_types, records)


def make_vectors_and_similarities(spark, matrix):
    unit_vectors = matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    return (
        literal_table(
            spark, enumerate(unit_vectors.tolist()), "key bigint, vector array<double>"
        ),
        unit_vectors @ unit_vectors.T,
    )


def compute_neighbor_accuracy(actual, keys, similarities, k=5):
    key_index = {key: i for i, key in enumerate(keys)}
    ranks = range(1, min(k, len(keys) - 1) + 1)
    assert sorted(row[:2] for row in actual) == [
        (key, rank) for key in keys for rank in ranks
    ]
    assert len(
        {(key, neighbour) for key, _, neighbour, _ in actual if key != neighbour}
    ) == len(actual)
    assert [row[3] for row in actual] == pytest.approx(
        [similarities[key_index[row[0]], key_index[row[2]]] for row in actual]
    )
    ranked_similarities = -np.sort(
        np.where(np.eye(len(keys)), np.inf, -similarities), axis=1
    )
    return np.mean(
        [
            score >= ranked_similarities[key_index[key], rank - 1] - 0.01
            for key, rank, _, score in actual
        ]
    )


def test_approx_correlated_schemes_is_accurate_on_sample_data(spark, true_correlations):
    actual = collect_rows(queries.approx_correlated_schemes(spark, sample_dir(SAMPLE)))
    assert compute_neighbor_accuracy(actual, *true_correlations) >= 0.95


@pytest.mark.parametrize(
    ("noise", "most_compared"),
    [(0.2, 0.3), (100.0, 1.0)],
    ids=["clustered", "no structure"],
)
def test_neighbour_search_adapts_comparison_count_to_data(
    spark, monkeypatch, noise, most_compared
):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(40, 24))[rng.integers(0, 40, 1500)] + noise * rng.normal(
        size=(1500, 24)
    )
    matrix[:500] = matrix[0]
    vectors_df, similarities = make_vectors_and_similarities(spark, matrix)
    comparison_counts = []
    original_search = neighbours._search

    def spy_search(probes_df, index_df, k):
        comparison_counts.append(
            probes_df.select("block").join(index_df.select("block"), "block").count()
        )
        return original_search(probes_df, index_df, k)

    monkeypatch.setattr(neighbours, "_search", spy_search)
    actual = collect_rows(
        neighbours.find_nearest_neighbours(vectors_df, 5, tolerance=0.01, block_size=48)
    )
    assert compute_neighbor_accuracy(actual, range(len(matrix)), similarities) == 1
    assert sum(comparison_counts) <= most_compared * len(matrix) ** 2


def test_neighbour_search_returns_all_other_vectors_when_fewer_than_k(spark):
    vectors_df, similarities = make_vectors_and_similarities(
        spark, np.array([[1.0, 0.0], [1.0, 0.0], [-1.0, 1.0]])
    )
    assert (
        compute_neighbor_accuracy(
            collect_rows(neighbours.find_nearest_neighbours(vectors_df, 5, 0.01)),
            range(3),
            similarities,
        )
        == 1
    )
    assert neighbours.find_nearest_neighbours(vectors_df.limit(1), 5, 0.01).isEmpty()


def test_return_factors_match_full_eigendecomposition(spark, true_correlations):
    codes, matrix = true_correlations
    eigenvalues, eigenvectors = np.linalg.eigh(matrix)
    loadings = (
        eigenvectors * np.sign(eigenvectors.sum(axis=0)) * np.sqrt(np.abs(eigenvalues))
    )
    expected = [
        (code, factor, loadings[i, -factor], eigenvalues[-factor] / len(codes))
        for i, code in enumerate(codes)
        for factor in (1, 2, 3)
    ]
    assert_rows_equal(queries.nav_return_factors(spark, sample_dir(SAMPLE)), expected)


def test_pca_excludes_zero_variance_factors(spark):
    vectors_df, _ = make_vectors_and_similarities(
        spark, np.array([[1.0, -2.0, 1.0], [2.0, -4.0, 2.0], [-1.0, 2.0, -1.0]])
    )
    assert_rows_equal(
        vectors.compute_pca_loadings(vectors_df, 3),
        [(0, 1, 1.0, 1.0), (1, 1, 1.0, 1.0), (2, 1, -1.0, 1.0)],
    )


def compute_best_kmeans_cost(points, k, n_init=20):
    rng, costs = np.random.default_rng(1), []
    for _ in range(n_init):
        centroids = points[rng.choice(len(points), k, replace=False)]
        for _ in range(50):
            distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
            labels = distances.argmin(axis=1)
            centroids = np.array(
                [points[labels == label].mean(axis=0) for label in np.unique(labels)]
            )
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_segments_have_low_kmeans_cost_and_are_deterministic(transactions):
    feature_rows = fetch_sql_rows(
        sample_dir(SAMPLE),
        """SELECT investor_id, count(*), count(DISTINCT amfi_code), sum(amount_inr * (transaction_type = 'SIP')::INT),
            sum(amount_inr * (transaction_type = 'Lumpsum')::INT), sum(amount_inr * (net_amount < 0)::INT)
        FROM exact_transactions GROUP BY investor_id ORDER BY investor_id""",
    )
    actual = sorted(collect_rows(segments.segment_investors(transactions)))
    assert [row[:3] for row in actual] == [row[:3] for row in feature_rows]

    log_features = np.log1p([row[1:] for row in feature_rows])
    labels = np.array([row[3] for row in actual])
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(labels) == set(range(5))
    centroids = np.array([points[labels == label].mean(axis=0) for label in range(5)])
    distances = ((points[:, None] - centroids[None]) ** 2).sum(axis=2)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.99
    assert distances[
        np.arange(len(points)), labels
    ].sum() <= 1.1 * compute_best_kmeans_cost(points, 5)
    assert (
        sorted(
            collect_rows(
                segments.segment_investors(transactions.repartition(5, "amount_inr"))
            )
        )
        == actual
    )


@pytest.mark.parametrize("kinds", [1, 3, 5])
def test_segment_count_matches_distinct_investor_profiles_up_to_k(spark, kinds):
    amounts = [100.0] * 50 + [100.0 * 10**power for power in range(kinds)]
    rows = [
        (str(i), "2024-01-01", 1, "SIP", amount) for i, amount in enumerate(amounts)
    ]
    assert {
        row[3]
        for row in collect_rows(
            segments.segment_investors(make_cleaned_transactions_df(spark, *rows))
        )
    } == set(range(kinds))


def test_lapse_prediction_generalises_to_holdout_months(transactions, rewritten_future):
    expected = fetch_sql_rows(
        sample_dir(SAMPLE),
        """SELECT investor_id, amfi_code, NOT bool_or(month BETWEEN '2025-10-01' AND '2025-12-01')
        FROM exact_transactions WHERE transaction_type = 'SIP' GROUP BY ALL HAVING bool_or(month = '2025-09-01')""",
    )
    predictions = sorted(collect_rows(lapses.sip_lapse_prediction(transactions)))
    assert [row[:3] for row in predictions] == sorted(expected)

    lapsed = np.array([row[2] for row in predictions])
    scores = np.array([row[3] for row in predictions])
    roc_auc = np.mean(
        (np.sign(scores[lapsed][:, None] - scores[~lapsed][None]) + 1) / 2
    )
    assert roc_auc >= 0.6
    assert abs(scores.mean() - lapsed.mean()) <= 0.04
    assert [
        row[3]
        for row in sorted(collect_rows(lapses.sip_lapse_prediction(rewritten_future)))
    ] == scores.tolist()


def test_lapse_prediction_scores_sips_without_history_or_investor_attributes(spark):
    new_sip_df = make_cleaned_transactions_df(
        spark, ("a", "2025-09-30", 1, "SIP", 5.0), ("a", "2026-01-01", 1, "SIP", 5.0)
    )
    assert_rows_equal(lapses.sip_lapse_prediction(new_sip_df), [("a", 1, True, 0.5)])


def test_forecast_generalises_to_holdout_months(transactions, rewritten_future):
    query = "SELECT amfi_code, month, sip_inflow_inr FROM scheme_sip_yoy_growth WHERE sip_inflow_inr > 0"
    inflows = {
        (code, month): inflow
        for code, month, inflow in fetch_sql_rows(sample_dir(SAMPLE), query)
    }
    baseline = {
        code: inflow
        for (code, month), inflow in inflows.items()
        if month == day("2025-09-01")
    }
    keys = [
        (code, day(f"2025-{month}-01"))
        for code in sorted(baseline)
        for month in (10, 11, 12)
    ]
    predictions = sorted(collect_rows(forecast.scheme_sip_forecast(transactions)))
    assert [row[:3] for row in predictions] == [
        (*key, inflows.get(key, 0)) for key in keys
    ]

    total_abs_error = sum(
        abs(actual - predicted) for _, _, actual, predicted in predictions
    )
    assert total_abs_error <= 1.05 * sum(
        abs(actual - baseline[code]) for code, _, actual, _ in predictions
    )
    rerun_predictions = sorted(
        collect_rows(forecast.scheme_sip_forecast(rewritten_future))
    )
    assert [row[3] for row in rerun_predictions] == [row[3] for row in predictions]


def test_forecast_falls_back_to_latest_month_without_history(spark):
    actual_df = forecast.scheme_sip_forecast(
        make_cleaned_transactions_df(spark, ("a", "2025-09-30", 1, "SIP", 5.0)),
        horizon=1,
    )
    assert_rows_equal(actual_df, [(1, day("2025-10-01"), 0.0, 5.0)])


@pytest.mark.parametrize(
    "predict", [forecast.scheme_sip_forecast, lapses.sip_lapse_prediction]
)
def test_oldest_history_affects_predictions(spark, predict):
    active_sip_rows = [("a", "2025-09-30", 1, "SIP", 5.0)]
    historical_sip_rows = [
        ("b", f"2022-0{month}-01", 2, "SIP", 5.0) for month in range(1, 6)
    ]
    without_history = sorted(
        collect_rows(predict(make_cleaned_transactions_df(spark, *active_sip_rows)))
    )
    with_history = sorted(
        collect_rows(
            predict(
                make_cleaned_transactions_df(
                    spark, *active_sip_rows, *historical_sip_rows
                )
            )
        )
    )
    assert (
        without_history[0][:3] == with_history[0][:3]
        and without_history[0][3] > with_history[0][3]
    )
