"""Tests for the shuffle volume of NAV loads and their forward-fill consistency with standalone cleaning."""

from pyspark.sql import functions as F

from fundloom.operators import sizing
from fundloom.sources.datasets import NAV_HISTORY
from fundloom.warehouse.load import load_tables
from fundloom.warehouse.schema import FACT_NAV
from fundloom.warehouse.zones import RawZone, Warehouse
from tests.deliveries import price
from tests.support import (
    assert_rows_equal,
    day,
    count_max_stage_tasks,
    collect_rows,
    count_shuffled_rows,
    make_df,
    write_repeated,
)
from tests.test_scale import make_price_history_df


def test_forward_fill_adds_no_extra_shuffle(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 5000)
    weekdays_df = make_price_history_df(spark, 20_000).filter(F.weekday("date") < 5)
    weekdays_df.withColumn("date", F.col("date").cast("string")).write.parquet(
        f"{tmp_path}/raw/nav_history.parquet"
    )
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    # Deduplicating a large table requires two shuffles.
    assert (
        count_shuffled_rows(
            spark, lambda: load_tables([FACT_NAV], raw_zone, None, warehouse)
        )
        == 2 * weekdays_df.count()
    )
    assert_rows_equal(warehouse.read(FACT_NAV), collect_rows(raw_zone.read(FACT_NAV)))


def test_conflicting_dates_are_forward_filled_within_series_and_dropped_at_boundaries(
    spark, tmp_path
):
    observations = [
        (1, 1.0),
        (1, 9.0),
        (2, 2.0),
        (3, 3.0),
        (3, 9.0),
        (5, 5.0),
        (7, 7.0),
        (7, 9.0),
    ]
    raw_df = make_df(
        spark,
        NAV_HISTORY.raw_types,
        [price(1, f"2024-01-0{n}", nav) for n, nav in observations],
    )
    raw_df.write.parquet(f"{tmp_path}/raw/nav_history.parquet")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    report = load_tables(
        [FACT_NAV], RawZone(spark, f"{tmp_path}/raw"), None, warehouse
    )[FACT_NAV]
    source_days = {2: 2, 3: 2, 4: 2, 5: 5}
    expected = [
        (1, day(f"2024-01-0{n}"), float(source), day(f"2024-01-0{source}"))
        for n, source in source_days.items()
    ]
    assert_rows_equal(warehouse.read(FACT_NAV), expected)
    assert (report.rejected, report.filled_rows) == ({"conflict": 6}, 2)


def test_highly_compressed_prices_are_partitioned_by_row_count(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    write_repeated(
        spark, f"{tmp_path}/raw", NAV_HISTORY, [price(1, "2024-01-05", 2.0)], 30_000
    )
    raw_zone = RawZone(spark, f"{tmp_path}/raw")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    assert (
        count_max_stage_tasks(
            spark, lambda: load_tables([FACT_NAV], raw_zone, None, warehouse)
        )
        >= 30
    )
    assert_rows_equal(
        warehouse.read(FACT_NAV), [(1, day("2024-01-05"), 2.0, day("2024-01-05"))]
    )
