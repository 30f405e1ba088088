"""Tests that incremental loads produce the same result as a full load."""

import pytest

from fundloom.plans import reports
from fundloom.warehouse import schema
from fundloom.warehouse.control_totals import table_totals
from fundloom.warehouse.incremental import append_delivery
from fundloom.warehouse.load import load_tables
from fundloom.warehouse.screening import LoadReport, read_rejected_rows
from fundloom.warehouse.zones import RawZone, Warehouse
from tests.deliveries import fund, transaction, price, write_delivery
from tests.support import assert_rows_equal, day, collect_rows

NAV = schema.FACT_NAV


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def delivery(spark, tmp_path):
    return lambda name, **records: RawZone(
        spark, write_delivery(tmp_path / name, records)
    )


def test_append_forward_fills_weekend_gap_after_initial_load(warehouse, delivery):
    friday_delivery = delivery(
        "friday", nav_history=[price(1, "2024-01-05", 10.0)], fund_master=[fund(1)]
    )
    load_tables([NAV], friday_delivery, None, warehouse)
    prices = [
        price(1, "2024-01-08", 20.0),
        price(1, "2024-01-05", 11.0),
        price(1, "2024-01-09", -1.0),
    ]
    report = append_delivery(
        delivery("monday", nav_history=prices), warehouse, "monday", [NAV]
    )[NAV]
    assert_rows_equal(
        reports.monthly_avg_nav(
            warehouse.read(NAV), friday_delivery.read(schema.DIM_FUND)
        ).select("avg_nav"),
        [(12.5,)],
    )
    assert report == LoadReport(
        "fact_nav", 3, {"bad_nav": 1, "already_stored": 1}, {}, 2, 3
    )
    assert (
        read_rejected_rows(warehouse, NAV, "monday").count() == 2
        and read_rejected_rows(warehouse, NAV).isEmpty()
    )


def test_appending_earlier_and_later_prices_matches_full_load(warehouse, delivery):
    first_batch = [price(1, "2023-12-20", 1.0), price(1, "2023-12-29", 2.0)]
    first_batch += [price(2, "2023-12-29", 5.0), price(4, "2023-12-31", 1.0)]
    second_batch = [
        price(1, "2023-12-10", 3.0),
        price(1, "2023-12-14", 4.0),
        price(1, "2024-01-03", 6.0),
        first_batch[1],
    ]
    second_batch += [price(1, "2024-01-01", 7.0), price(1, "2024-01-01", 8.0)]
    second_batch += [price(3, "2024-01-02", 9.0), price(4, "2024-01-01", 2.0)]
    for name, prices in {"first": first_batch, "second": second_batch}.items():
        append_delivery(delivery(name, nav_history=prices), warehouse, name, [NAV])
    assert_rows_equal(
        warehouse.read(NAV),
        collect_rows(
            delivery("both", nav_history=first_batch + second_batch).read(NAV)
        ),
    )


def test_interrupted_append_resumes_and_is_idempotent(
    warehouse, delivery, stop_before_commit
):
    transactions = [transaction("a", "2024-01-05", 1, "SIP", 1.5)] * 2
    raw_zone = delivery(
        "raw",
        nav_history=[price(1, "2024-01-04", 2.0)],
        investor_transactions=transactions,
    )
    stop_before_commit(successes=2)
    with pytest.raises(InterruptedError):
        append_delivery(raw_zone, warehouse, "january")
    assert [len(append_delivery(raw_zone, warehouse, "january")) for _ in range(2)] == [
        1,
        0,
    ]
    totals = {row[0]: row[1:] for row in collect_rows(table_totals(warehouse))}
    assert totals["fact_transactions"] == (2, day("2024-01-05"), 2, 3.0)
    assert (totals["fact_nav"], totals["fact_aum"]) == (
        (1, day("2024-01-04"), None, 2.0),
        (0, None, None, None),
    )
