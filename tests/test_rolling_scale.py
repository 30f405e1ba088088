"""Test that rolling statistics sort the daily rows only once per direction, since each sort buffers a copy of them."""

import random

from fundloom.operators.series import with_rolling_range
from fundloom.plans.prices import rolling_stats
from fundloom.sources.parquet import literal_table
from tests.support import assert_rows_equal, day
from tests.test_scale import NAV_SCHEMA, make_price_history_df


def test_rolling_stats_sort_once_per_direction(spark, capsys):
    rolling_stats(make_price_history_df(spark, 100)).explain()
    assert capsys.readouterr().out.count("+- Sort ") == 2


def test_rolling_range_ignores_nulls(spark):
    values = random.Random(1).choices([None, None, None, -2.0, 1.0, 3.0, 4.0], k=31)
    rows = [(1, day(f"2024-01-{i + 1:02}"), value) for i, value in enumerate(values)]
    frames = [set(values[max(i - 3, 0) : i + 1]) - {None} for i in range(len(values))]
    expected = [
        (*row, max(frame, default=None), min(frame, default=None))
        for row, frame in zip(rows, frames, strict=True)
    ]
    assert_rows_equal(
        with_rolling_range(
            literal_table(spark, rows, NAV_SCHEMA), "amfi_code", "date", "nav", 4
        ),
        expected,
    )
