"""Tests for the sketch-based approximate queries against exact results."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from fundloom.plans import flows, queries
from tests.support import (
    assert_rows_equal,
    day,
    collect_rows,
    sample_dir,
    fetch_sql_rows,
)


def assert_within_rank_error(estimates, amounts):
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip(
        flows.TICKET_QUANTILES.values(), estimates, strict=True
    ):
        assert estimate in amounts
        assert np.sum(amounts < estimate) <= (quantile + 0.01) * len(amounts) + 1
        assert np.sum(amounts <= estimate) >= (quantile - 0.01) * len(amounts) - 1


@pytest.fixture
def busy_scheme(spark):
    """Return 14 months of transactions for one scheme with 30,000 investors per month, 10,000 of them new."""
    month = F.floor(F.col("id") / 30_000).cast("int")
    return spark.range(14 * 30_000).select(
        F.lit(1).alias("amfi_code"),
        F.add_months(F.lit(day("2024-01-15")), month).alias("transaction_date"),
        (F.col("id") - month * 20_000).cast("string").alias("investor_id"),
        F.lit("SIP").alias("transaction_type"),
        F.exp(F.hash("id") / 2**28).alias("amount_inr"),
    )


def test_ticket_quantiles_within_rank_error_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    statement = "SELECT amfi_code, transaction_type, list(amount_inr) FROM cleaned_transactions GROUP BY ALL"
    groups = {
        (code, txn_type): np.array(amounts)
        for code, txn_type, amounts in fetch_sql_rows(data_dir, statement)
    }
    actual = collect_rows(queries.approx_ticket_quantiles(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(amounts)) for key, amounts in groups.items()
    )
    for row in actual:
        assert_within_rank_error(row[3:], groups[row[:2]])


def test_ticket_quantiles_within_rank_error_for_high_volume_scheme(busy_scheme):
    (row,) = collect_rows(flows.approx_ticket_quantiles(busy_scheme))
    assert_within_rank_error(
        row[3:], busy_scheme.select("amount_inr").toArrow()[0].to_numpy()
    )


def test_small_investor_counts_are_exact(spark, awkward_dir):
    expected = fetch_sql_rows(
        awkward_dir,
        """SELECT amfi_code, month, count(*), count(DISTINCT investor_id), (
            SELECT count(DISTINCT investor_id) FROM exact_transactions
            WHERE amfi_code = own.amfi_code AND date_diff('month', month, own.month) BETWEEN 0 AND 11
        ) FROM exact_transactions AS own GROUP BY amfi_code, month""",
    )
    assert_rows_equal(queries.approx_active_investors(spark, awkward_dir), expected)


def test_large_investor_counts_are_within_tolerance_and_ignore_order_and_duplicates(
    busy_scheme,
):
    estimates = [
        row[3:]
        for row in sorted(collect_rows(flows.approx_active_investors(busy_scheme)))
    ]
    assert estimates == [
        pytest.approx((30_000, 30_000 + 10_000 * min(month, 11)), rel=0.05)
        for month in range(14)
    ]

    shuffled_df = busy_scheme.union(busy_scheme.sample(0.3, seed=1)).repartition(
        5, "amount_inr"
    )
    assert [
        row[3:]
        for row in sorted(collect_rows(flows.approx_active_investors(shuffled_df)))
    ] == estimates
