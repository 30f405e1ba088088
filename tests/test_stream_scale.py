"""Test the cost of a price stream micro-batch, using a small table and lowered thresholds."""

import pytest
from pyspark.sql import functions as F

from fundloom.operators import sizing
from fundloom.operators.series import aggregate_value_range
from fundloom.sources.parquet import save
from fundloom.streaming.prices import NavFill
from fundloom.warehouse.cleaning import clean
from fundloom.warehouse.schema import FACT_NAV
from tests.support import assert_rows_equal, collect_rows, count_shuffled_rows
from tests.test_scale import make_price_history_df


def test_stored_prices_are_shuffled_once_each_for_merge_and_forward_fill(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 20_000)
    num_stored = 20_000
    job = NavFill(spark, f"{tmp_path}/job")
    history_df = save(
        make_price_history_df(spark, num_stored).withColumn(
            "date", F.col("date").cast("string")
        ),
        f"{tmp_path}/history",
    )
    late_df = history_df.filter(F.dayofmonth("date") == 15).withColumn(
        "nav", F.col("nav") + F.col("amfi_code") % 2
    )
    job.apply_batch(history_df, 0)
    assert (
        count_shuffled_rows(spark, lambda: job.apply_batch(late_df, 1))
        < 2.5 * num_stored
    )
    assert_rows_equal(
        job.read(), collect_rows(clean(FACT_NAV, history_df.union(late_df)))
    )


@pytest.mark.parametrize("rows_per_task", [1000, 10**9])
def test_partitioned_value_range_returns_one_row_per_key(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", rows_per_task)
    values_df = spark.range(3000).select(
        F.nullif(F.col("id") % 1000, F.lit(0)).alias("key"), F.col("id").alias("value")
    )
    ranges_df = aggregate_value_range(
        save(values_df, str(tmp_path)),
        ["key"],
        "value",
        partition=(F.col("key") > 990).cast("int"),
    )
    assert_rows_equal(
        ranges_df, [(key or None, key, key + 2000) for key in range(1000)]
    )
