"""Test realised gains and money-weighted returns against pure-Python reference implementations."""

from collections import deque
from itertools import groupby

import pytest
from pyspark.sql import functions as F

from fundloom.operators.cash_flows import growth_factor
from fundloom.plans import queries
from fundloom.sources.parquet import literal_table
from tests.deliveries import transaction, price, write_delivery
from tests.support import (
    assert_rows_equal,
    day,
    collect_rows,
    sample_dir,
    fetch_sql_rows,
)


@pytest.fixture(params=["sample", "awkward"])
def data_dir(request, awkward_dir):
    return sample_dir("sf0.01") if request.param == "sample" else awkward_dir


def compute_fifo_sales(daily_trades):
    lots = deque()
    for *key, nav, bought, sold in daily_trades:
        if bought:
            lots.append((bought, nav))
        unmatched, cost = sold, 0.0
        while unmatched > 0 and lots:
            units, purchase_nav = lots.popleft()
            matched = min(units, unmatched)
            unmatched = unmatched - matched
            cost = cost + matched * purchase_nav
            if matched < units:
                lots.appendleft((units - matched, purchase_nav))
        if sold:
            yield tuple(key), (
                sold,
                sold - unmatched,
                cost,
                (sold - unmatched) * nav - cost,
            )


def solve_growth_by_bisection(flows):
    start_date = min(flow_date for flow_date, _ in flows)

    def npv(growth):
        return sum(
            amount / growth ** ((flow_date - start_date).days / 365)
            for flow_date, amount in flows
        )

    low, high = 0.01, 11.0
    if npv(low) * npv(high) >= 0:
        return None
    is_positive_at_low = npv(low) > 0
    for _ in range(45):
        mid = (low + high) / 2
        low, high = (mid, high) if (npv(mid) > 0) == is_positive_at_low else (low, mid)
    return low


def test_oversold_units_are_not_matched_to_later_purchases(spark, tmp_path):
    navs = [
        price(1, f"2024-01-0{day_num}", nav)
        for day_num, nav in enumerate([10.0, 10.0, 20.0, 40.0, 50.0], start=1)
    ]
    transactions = [
        transaction("a", "2024-01-01", 1, "Redemption", 50.0),
        transaction("a", "2024-01-02", 1, "SIP", 100.0),
        transaction("a", "2024-01-03", 1, "Redemption", 400.0),
        transaction("a", "2024-01-03", 1, "Lumpsum", 100.0),
        transaction("a", "2024-01-04", 1, "SIP", 400.0),
        transaction("a", "2024-01-05", 1, "Redemption", 100.0),
    ]
    delivery_dir = write_delivery(
        tmp_path, {"nav_history": navs, "investor_transactions": transactions}
    )
    expected = [
        ("a", 1, day("2024-01-01"), 5, 0, 0, 0),
        ("a", 1, day("2024-01-03"), 20, 15, 200, 100),
        ("a", 1, day("2024-01-05"), 2, 2, 80, 20),
    ]
    assert_rows_equal(queries.realised_gains_fifo(spark, delivery_dir), expected)


def test_realised_gains_match_fifo_reference(spark, data_dir):
    daily_trades = fetch_sql_rows(
        data_dir,
        """SELECT investor_id, amfi_code, transaction_date, nav, sum(greatest(units, 0)), sum(greatest(-units, 0))
        FROM transaction_units WHERE nav IS NOT NULL GROUP BY ALL ORDER BY ALL""",
    )
    expected = dict(
        sale
        for _, trades in groupby(daily_trades, lambda row: row[:2])
        for sale in compute_fifo_sales(trades)
    )
    actual = collect_rows(queries.realised_gains_fifo(spark, data_dir))
    assert sorted(row[:3] for row in actual) == sorted(expected)
    for row in actual:
        # Only the actual values are rounded, so allow half a unit in the last decimal place.
        assert row[3:5] == pytest.approx(expected[row[:3]][:2], abs=0.501e-6)
        assert row[5:] == pytest.approx(expected[row[:3]][2:], abs=0.501e-2)


def test_growth_factor_for_known_cash_flows(spark):
    cases = [
        (1.1, [("2023-01-01", -100.0), ("2024-01-01", 110.0)]),
        (0.5, [("2023-01-01", 25.0), ("2021-01-01", -100.0)]),
        (1.0, [("0001-01-01", -100.0), ("2024-01-01", 100.0), ("9999-01-01", 0.0)]),
        (None, [("2023-01-01", -100.0), ("2024-01-01", 1200.0)]),
        (None, [("2023-01-01", -100.0), ("2023-01-01", 150.0)]),
        (None, [("2023-01-01", 0.0)]),
    ]
    rows = [
        (i, [(day(date_str), amount) for date_str, amount in flows])
        for i, (_, flows) in enumerate(cases)
    ]
    accounts_df = literal_table(
        spark, rows, "place int, flows array<struct<day: date, amount: double>>"
    )
    actual_df = accounts_df.select("place", growth_factor(F.col("flows")))
    assert_rows_equal(actual_df, [(i, growth) for i, (growth, _) in enumerate(cases)])


def test_position_xirr_matches_bisection_reference(spark, data_dir):
    positions = fetch_sql_rows(
        data_dir,
        """SELECT investor_id, amfi_code, list(transaction_date), list(-sign(units) * amount_inr), valued_on, value_inr
        FROM transaction_units JOIN investor_positions USING (investor_id, amfi_code)
        WHERE nav IS NOT NULL AND net_units >= 0 GROUP BY ALL""",
    )
    expected = [
        (
            investor,
            code,
            min(dates),
            solve_growth_by_bisection(
                [*zip(dates, amounts, strict=True), (valued_on, value)]
            ),
        )
        for investor, code, dates, amounts, valued_on, value in positions
    ]
    assert_rows_equal(queries.position_xirr(spark, data_dir), expected)
