"""Tests for time series, grouping, ranking and row ID operators."""

import random
from datetime import timedelta

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundloom.operators import grouping, ranking, row_ids, series
from fundloom.sources.parquet import literal_table, save
from tests.support import assert_rows_equal, day, collect_rows

SERIES_SCHEMA = "key int, day date, value double"


def january_date(day_number):
    return day("2023-12-31") + timedelta(day_number)


def test_conflicting_dates_are_forward_filled_like_gaps(spark):
    rows = [(1, january_date(5), 10.0)] * 2 + [
        (1, january_date(7), 1.0),
        (1, january_date(7), 2.0),
        (1, january_date(8), 12.0),
    ]
    rows.append((2, january_date(6), 5.0))
    deduplicated_df = series.deduplicate_consistent_values(
        literal_table(spark, rows, SERIES_SCHEMA), ["key", "day"], "value"
    )
    expected = [
        (1, january_date(day_number), 10.0, january_date(5)) for day_number in (5, 6, 7)
    ]
    expected += [
        (1, january_date(8), 12.0, january_date(8)),
        (2, january_date(6), 5.0, january_date(6)),
    ]
    assert_rows_equal(
        series.forward_fill_daily(deduplicated_df, "key", "day"), expected
    )


def test_forward_fill_daily_raises_on_duplicate_dates(spark):
    with pytest.raises(PySparkException, match="sequence"):
        series.forward_fill_daily(
            literal_table(spark, [(1, january_date(5), 1.0)] * 2, SERIES_SCHEMA),
            "key",
            "day",
        ).collect()


def test_forward_and_backward_fill_do_not_cross_keys(spark):
    rows = [
        (1, january_date(1), None),
        (1, january_date(2), 3.0),
        (1, january_date(4), 4.0),
        (1, january_date(5), None),
    ]
    dense_df = series.densify_daily(
        literal_table(spark, [*rows, (2, january_date(3), None)], SERIES_SCHEMA),
        "key",
        "day",
    )
    fill_cols = [
        series.forward_fill("value", "key", "day"),
        series.backward_fill("value", "key", "day"),
    ]
    actual = [
        row[2:]
        for row in collect_rows(
            dense_df.select("key", "day", *fill_cols).orderBy("key", "day")
        )
    ]
    assert actual == [(None, 3), (3, 3), (3, 4), (4, 4), (4, None), (None, None)]


@pytest.mark.parametrize("days", [1, 7, 100])
def test_rolling_range_matches_sliding_window(spark, days):
    values = np.random.default_rng(days).normal(size=40).tolist()
    rows = [(1, january_date(i), value) for i, value in enumerate(values)]
    windows = [values[max(i + 1 - days, 0) : i + 1] for i in range(len(values))]
    actual_df = series.with_rolling_range(
        literal_table(spark, rows, SERIES_SCHEMA), "key", "day", "value", days
    )
    assert_rows_equal(
        actual_df,
        [
            (*row, max(window), min(window))
            for row, window in zip(rows, windows, strict=True)
        ],
    )


def test_growth_from_zero_is_null(spark):
    input_df = literal_table(
        spark,
        [(1, january_date(i), value) for i, value in enumerate([0.0, 50.0, 75.0])],
        SERIES_SCHEMA,
    )
    growth_df = series.with_lag_growth(input_df, ["key"], "day", "value", 1).orderBy(
        "day"
    )
    assert [row.growth_pct for row in growth_df.collect()] == [None, None, 50.0]


def test_value_share_excludes_nulls_from_total(spark):
    input_df = literal_table(spark, [("a",)] * 15 + [("b",), (None,)], "label string")
    assert_rows_equal(
        grouping.value_share(input_df, "label", "rows"),
        [("a", 15, 93.8), ("b", 1, 6.3)],
    )


@pytest.mark.parametrize(
    ("n", "expected"),
    [
        (3, [(1, "Others", 5.0), (2, "a", 2.0), (3, "b", 2.0)]),
        (2, [(1, "Others", 5.0), (2, "a", 2.0), (3, "Others", 2.0)]),
        (1, [(1, "Others", 5.0), (2, "Others", 4.0)]),
    ],
)
def test_top_n_adds_remainder_row_only_when_groups_exceed_n(spark, n, expected):
    totals_df = literal_table(
        spark, [("b", 2.0), ("Others", 5.0), ("a", 2.0)], "label string, total double"
    )
    assert_rows_equal(
        grouping.top_n_and_rest(totals_df, "label", "total", n, "Others"), expected
    )


def test_pivot_orders_rows_and_columns(spark):
    long_df = literal_table(
        spark, [(2, january_date(9), 1.0), (1, january_date(10), 2.0)], SERIES_SCHEMA
    )
    wide_df = grouping.pivot_by_date(long_df, "key", "day", "value")
    assert wide_df.columns == ["key", "2024-01-09", "2024-01-10"]
    assert collect_rows(wide_df) == [(1, None, 2.0), (2, 1.0, None)]


def make_value_groups():
    rng = np.random.default_rng(1)
    return {
        "outlier": [1.0, 2.0, 3.0, 4.0, 5.0, 100.0],
        "single": [-3.0],
        "whisker inside the box": [0.0, 0.0, 0.0, 100.0],
        "many ties": rng.integers(-3, 4, 500).astype(float).tolist(),
        "all magnitudes": (
            rng.normal(size=500) * 10.0 ** rng.integers(-300, 8, 500)
        ).tolist(),
        "one band": (1000 + rng.random(500) * 1e-3).tolist(),
    }


def test_box_plot_stats_match_numpy(spark):
    expected = []
    for name, group_values in make_value_groups().items():
        values = np.array(group_values)
        q1, median, q3 = np.quantile(values, [0.25, 0.5, 0.75])
        inliers = values[
            (values >= q1 - 1.5 * (q3 - q1) - 1e-9)
            & (values <= q3 + 1.5 * (q3 - q1) + 1e-9)
        ]
        whiskers = min(inliers.min(), q1), max(inliers.max(), q3)
        expected.append(
            (name, len(values), q1, median, q3, *whiskers, len(values) - len(inliers))
        )
    rows = [
        (name, value)
        for name, values in make_value_groups().items()
        for value in [*values, None]
    ]
    input_df = literal_table(spark, [*rows, (None, 1.0)], "name string, value double")
    assert_rows_equal(
        ranking.compute_box_plot_stats(input_df, ["name"], "value", "rows"), expected
    )


def test_descending_rank_is_one_plus_count_of_greater_values(spark):
    expected = [
        (name, value, 1 + sum(other > value for other in values))
        for name, values in make_value_groups().items()
        for value in values
    ]
    expected += [("single", None, None), (None, 1.0, None)]
    input_df = literal_table(
        spark, [row[:2] for row in expected], "name string, value double"
    )
    assert_rows_equal(
        ranking.with_descending_rank(input_df, ["name"], "value", "rank"), expected
    )


@pytest.mark.parametrize("broadcast_limit", [0, 100])
def test_ids_are_consecutive_regardless_of_file_splits(
    spark, setting, tmp_path, monkeypatch, broadcast_limit
):
    monkeypatch.setattr(row_ids, "MAX_BROADCAST_FILES", broadcast_limit)
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    values = random.Random(1).sample(range(10_000), 700)
    stored_df = save(
        spark.range(0, 10_000, numPartitions=5).filter(F.col("id").isin(values)),
        str(tmp_path),
    )
    numbered_df, last_id = row_ids.with_consecutive_ids(stored_df, "number", after=50)
    first_run_rows = sorted(collect_rows(numbered_df))
    assert last_id == 750
    assert [row_id for row_id, _ in first_run_rows] == list(range(51, 751))

    setting("spark.sql.files.maxPartitionBytes", "300")
    assert (
        sorted(
            collect_rows(row_ids.with_consecutive_ids(stored_df, "number", after=50)[0])
        )
        == first_run_rows
    )
