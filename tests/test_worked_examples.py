"""Small hand-computed test cases for business rules that a query and its reference SQL could both get wrong."""

from math import sqrt

import pytest

from fundloom.catalog import QUERIES
from tests.deliveries import fund, holding, transaction, price, write_delivery
from tests.support import assert_rows_equal, day


@pytest.fixture
def answer(spark, tmp_path):
    return lambda query_name, **records: QUERIES[query_name](
        spark, write_delivery(tmp_path, records)
    )


def make_january_prices(*navs):
    return [
        price(1, f"2024-01-{day_num:02}", float(nav))
        for day_num, nav in enumerate(navs, start=1)
    ]


def test_monthly_avg_nav_includes_forward_filled_days(answer):
    prices = [
        price(1, "2024-01-05", 10.0),
        price(1, "2024-01-08", 0.0),
        price(1, "2024-01-09", 12.0),
    ]
    result_df = answer("monthly_avg_nav", nav_history=prices, fund_master=[fund(1)])
    assert_rows_equal(result_df, [(1, "Scheme 1", "2024-01", 10.4)])


def test_max_drawdown_uses_earliest_peak_and_trough(answer):
    result_df = answer(
        "scheme_max_drawdown",
        nav_history=make_january_prices(8, 10, 10, 5, 9, 5, 10, 12),
    )
    assert_rows_equal(
        result_df, [(1, -50.0, day("2024-01-02"), day("2024-01-04"), day("2024-01-07"))]
    )


def test_flags_price_spikes_but_not_level_shifts(answer):
    result_df = answer(
        "nav_price_spikes", nav_history=make_january_prices(10, 100, 10, 10, 1, 1, 50)
    )
    assert_rows_equal(result_df, [(1, day("2024-01-02"), 100.0, 10.0, 10.0)])


def test_trailing_returns_handle_leap_day_and_discontinued_benchmark(answer):
    navs = {
        "2021-02-26": 1.0,
        "2021-03-01": 5.0,
        "2023-02-28": 4.0,
        "2023-03-01": 5.0,
        "2024-02-29": 8.0,
    }
    closes = {"2020-01-01": 10.0, "2022-01-01": 270.0}
    result_df = answer(
        "scheme_trailing_returns",
        nav_history=[price(1, *entry) for entry in navs.items()],
        benchmark_indices=[
            {"index_name": "Old", "date": date, "close_value": closes[date]}
            for date in closes
        ],
        fund_master=[fund(1, benchmark="Old")],
    )
    assert_rows_equal(result_df, [(1, day("2024-02-29"), 100.0, 100.0, 200.0)])


def test_sip_streak_spans_year_end_but_breaks_on_missed_month(answer):
    sips = [
        transaction("a", date, 1, "SIP", 10.0)
        for date in ("2023-12-31", "2024-01-01", "2024-01-20", "2024-03-01")
    ]
    result_df = answer(
        "sip_streaks",
        investor_transactions=[
            *sips,
            transaction("a", "2024-02-01", 1, "Lumpsum", 5.0),
        ],
    )
    first_streak = ("a", 1, day("2023-12-01"), day("2024-01-01"), 2, 3, 30.0, False)
    assert_rows_equal(
        result_df,
        [
            first_streak,
            ("a", 1, day("2024-03-01"), day("2024-03-01"), 1, 1, 10.0, True),
        ],
    )


def test_reverted_profile_starts_new_validity_period(answer):
    states = [(1, "A"), (2, "A"), (4, None), (4, "B"), (7, "A")]
    txns = [
        transaction("a", f"2024-01-0{day_num}", 1, "SIP", 1.0, state=state)
        for day_num, state in states
    ]
    result_df = answer("investor_profile_history", investor_transactions=txns).select(
        "state", "valid_from", "valid_to"
    )
    closed_periods = [
        ("A", day("2024-01-01"), day("2024-01-03")),
        ("B", day("2024-01-04"), day("2024-01-06")),
    ]
    assert_rows_equal(result_df, [*closed_periods, ("A", day("2024-01-07"), None)])


def test_repurchased_stock_counts_as_new_entry(answer):
    snapshots = {
        "2024-03-31": {"X": 6.0, "Y": 4.0},
        "2024-06-30": {"Y": 10.0},
        "2024-09-30": {"X": 6.0},
    }
    holdings = [
        holding(1, date, *stock)
        for date, weights in snapshots.items()
        for stock in weights.items()
    ]
    result_df = answer("holdings_changes", portfolio_holdings=holdings).drop(
        "amfi_code", "previous_date"
    )
    assert_rows_equal(
        result_df,
        [(day("2024-06-30"), 0, 1, 1, 6.0), (day("2024-09-30"), 1, 1, 0, 8.0)],
    )


def test_yearly_aum_uses_last_non_null_value_per_column(answer):
    reports = [
        {"date": "2024-03-31", "fund_house": "H", "aum_crore": 5.0, "num_schemes": 10},
        {"date": "2024-09-30", "fund_house": "H", "num_schemes": 9},
    ]
    assert_rows_equal(
        answer("aum_latest_by_year", aum_by_fund_house=reports),
        [("H", 2024, day("2024-09-30"), None, 5.0, 9)],
    )


def test_risk_ratios_for_one_gain_and_one_loss(answer):
    # Returns of +30% and -10% have a mean of 0.1, a sample variance of 0.08 and a downside variance of 0.005.
    result_df = answer(
        "scheme_risk_ratios", nav_history=make_january_prices(100, 130, 117)
    )
    assert_rows_equal(
        result_df,
        [
            (
                1,
                2,
                100 * sqrt(0.08 * 252),
                0.1 * sqrt(252 / 0.08),
                0.1 * sqrt(252 / 0.005),
            )
        ],
    )


def test_alpha_beta_for_returns_linear_in_benchmark(answer):
    # Index returns are +10%, 0% and -10%; scheme returns are +21%, +1% and -19%, so daily tracking error is 10%.
    index_levels = make_january_prices(100, 110, 110, 99)
    closes = [
        {"index_name": "I", "date": row["date"], "close_value": row["nav"]}
        for row in index_levels
    ]
    prices = make_january_prices(100, 121, 122.21, 98.9901)
    funds = [fund(1, benchmark="I")]
    result_df = answer(
        "scheme_alpha_beta",
        nav_history=prices,
        benchmark_indices=closes,
        fund_master=funds,
    )
    assert_rows_equal(result_df, [(1, "I", 3, 252.0, 2.0, 10 * sqrt(252))])


def test_scorecard_includes_scheme_without_fact_rows(answer):
    result_df = answer(
        "scheme_scorecard",
        fund_master=[fund(code, sub_category="Liquid") for code in (1, 2, 3)],
        scheme_performance=[
            {"amfi_code": 1, "return_3yr_pct": "5", "aum_crore": 7.0},
            {"amfi_code": 2, "return_3yr_pct": "6"},
        ],
        nav_history=make_january_prices(10, 12),
        investor_transactions=[
            transaction("a", "2024-01-01", 1, *flow)
            for flow in [("SIP", 50.0), ("Redemption", 20.0)]
        ],
        portfolio_holdings=[
            *[holding(1, "2024-03-31", stock, 1.0) for stock in "XY"],
            holding(1, "2024-06-30", "Y", 1),
        ],
    )
    expected = [
        (1, 12.0, 1, 30.0, 1, 7.0, 5.0, 2),
        (2, None, 0, 0.0, 0, None, 6.0, 1),
        (3, None, 0, 0.0, 0, None, None, None),
    ]
    assert_rows_equal(result_df.drop("scheme_name", "sub_category"), expected)


def test_rollup_subtotals_count_distinct_investors(answer):
    txns = [
        transaction("a", "2024-01-05", 1, "SIP", 10.0),
        transaction("a", "2024-01-06", 2, "Redemption", 4.0),
    ]
    result_df = answer(
        "net_flow_rollup",
        investor_transactions=txns * 2,
        fund_master=[fund(1, category="Debt")],
    )
    by_category = [
        ("category", 2024, 1, "Debt", 20.0, 0.0, 20.0, 1),
        ("category", 2024, 1, "Unknown", 0.0, 8.0, -8.0, 1),
    ]
    rollup_levels = [
        ("month", 2024, 1, None),
        ("year", 2024, None, None),
        ("total", None, None, None),
    ]
    assert_rows_equal(
        result_df,
        by_category + [(*level, 20.0, 8.0, 12.0, 1) for level in rollup_levels],
    )


def test_cohort_assignment_and_retention_ignore_redemptions(answer):
    txns = [
        transaction(investor_id, "2023-12-15", 1, "SIP", 1.0) for investor_id in "ab"
    ]
    txns += [transaction("a", "2024-02-01", 2, "Lumpsum", 1.0)]
    txns += [
        transaction("b", date, 1, "Redemption", 1.0)
        for date in ("2023-11-01", "2024-02-01")
    ]
    result_df = answer("investor_cohort_retention", investor_transactions=txns)
    assert_rows_equal(
        result_df,
        [(day("2023-12-01"), 0, 2, 2, 100.0), (day("2023-12-01"), 2, 1, 2, 50.0)],
    )


def test_sector_exposure_uses_latest_portfolio_snapshot(answer):
    # Ten units are worth 200 at the latest NAV, with 30% allocated to banks and 10% to steel.
    latest_positions = [
        ("X", 20.0, "Banks"),
        ("Y", 10.0, "Banks"),
        ("Z", 10.0, "Steel"),
    ]
    positions = [
        ("2023-09-30", "W", 90.0, "Oil"),
        *[("2023-12-31", *position) for position in latest_positions],
    ]
    result_df = answer(
        "investor_sector_exposure",
        nav_history=make_january_prices(10, 20),
        investor_transactions=[transaction("a", "2024-01-01", 1, "SIP", 100.0)],
        portfolio_holdings=[
            holding(1, *position) | {"sector": sector}
            for *position, sector in positions
        ],
    )
    assert_rows_equal(
        result_df, [("a", "Banks", 60.0, 1, 75.0), ("a", "Steel", 20.0, 1, 25.0)]
    )


def test_vendor_reconciliation_ignores_spikes_and_history_outside_lookback(answer):
    prices = [price(1, "2019-01-01", 200.0), *make_january_prices(100, 130, 1300, 117)]
    vendor_rows = [{"amfi_code": 1, "max_drawdown_pct": -12.0, "return_1yr_pct": "N/A"}]
    result_df = answer(
        "vendor_figure_gaps",
        nav_history=prices,
        scheme_performance=vendor_rows,
        fund_master=[fund(1)],
    )
    metrics = [
        ("max_drawdown_pct", -12.0, -10.0, -2.0),
        ("return_1yr_pct", None, -41.5, None),
    ]
    metrics.append(("std_dev_ann_pct", None, 100 * sqrt(0.08 * 252), None))
    assert_rows_equal(
        result_df.filter("figure NOT LIKE '%3yr%'"),
        [(1, day("2024-01-04"), 1, *metric) for metric in metrics],
    )


def test_assets_roll_forward_through_month_without_transactions(answer):
    navs = {
        "2023-12-01": 9.0,
        "2024-01-10": 10.0,
        "2024-01-30": 12.0,
        "2024-02-15": 15.0,
        "2024-03-05": 20.0,
    }
    txns = [
        transaction(investor_id, "2024-01-10", 1, "SIP", 100.0) for investor_id in "ab"
    ]
    txns += [
        transaction("b", date, 1, "Redemption", 150.0)
        for date in ("2024-03-01", "2024-03-06")
    ]
    prices = [price(1, *nav) for nav in navs.items()]
    result_df = answer(
        "scheme_assets_rollforward", nav_history=prices, investor_transactions=txns
    )
    expected = [
        (day("2024-01-31"), 0.0, 200.0, 0.0, 40.0, 240.0, 2),
        (day("2024-02-29"), 240.0, 0.0, 0.0, 60.0, 300.0, 2),
        (day("2024-03-05"), 300.0, 0.0, 150.0, 50.0, 200.0, 1),
    ]
    assert_rows_equal(result_df.drop("amfi_code", "month"), expected)


def test_one_transaction_can_breach_all_three_rules(answer):
    funds = [fund(1, launch_date="2024-01-10", min_sip_amount=500)]
    txns = [
        transaction("a", "2024-01-07", 1, "sip", 499.5),
        transaction("b", "2024-01-10", 1, "SIP", 500, kyc_status="Verified"),
    ]
    result_df = answer(
        "transaction_rule_breaches", fund_master=funds, investor_transactions=txns
    )
    expected = [
        ("a", "below_minimum", 0.5, None),
        ("a", "before_launch", None, 3),
        ("a", "kyc_pending", None, None),
    ]
    assert_rows_equal(
        result_df.select("investor_id", "rule", "shortfall_inr", "days_early"), expected
    )


def test_expense_return_regression_excludes_unparseable_returns(answer):
    # Fit on (0.5, 10), (1, 6) and (1.5, 8): the centered sums are Sxx = 0.5, Syy = 8 and Sxy = -1.
    points = enumerate([(0.5, "10"), (1.0, " 6"), (1.5, "8"), (2.0, "--")])
    vendor_rows = [
        {
            "amfi_code": code,
            "category": "C",
            "expense_ratio_pct": x,
            "return_3yr_pct": y,
        }
        for code, (x, y) in points
    ]
    assert_rows_equal(
        answer("expense_return_fit", scheme_performance=vendor_rows),
        [("C", 3, -2.0, 10.0, 0.25)],
    )


def test_foreign_key_orphans_include_forward_filled_rows(answer):
    prices = [
        price(1, "2021-12-30", 1.0),
        price(1, "2022-01-01", 1.0),
        price(2, "2024-01-01", 1.0),
    ]
    result_df = answer(
        "foreign_key_orphans",
        nav_history=[*prices, price(2, "2024-01-04", 1.0)],
        fund_master=[fund(1)],
    )
    assert_rows_equal(
        result_df.filter("checked_rows > 0"),
        [("fact_nav", "amfi_code", 7, 4, 1), ("fact_nav", "date", 7, 2, 2)],
    )
