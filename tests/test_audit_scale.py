"""Tests that the audit detects conflicting NAVs without a per-date hash aggregate on top of the per-price one."""

import re

from pyspark.sql import functions as F

from fundloom.quality.audit import cleaning_audit
from fundloom.warehouse.schema import FACT_NAV, FACT_PERFORMANCE, FACT_TRANSACTIONS
from tests.deliveries import price
from tests.support import assert_rows_equal, make_df


def test_detects_conflicting_navs_without_hash_aggregate_on_date(spark, capsys):
    daily_navs = [
        (1, 1.0),
        (1, 9.0),
        (2, 2.0),
        (2, 2.0),
        (2, -1.0),
        (3, 3.0),
        (3, 4.0),
        (3, 5.0),
        (5, 5.0),
    ]
    prices = [price(1, f"2024-01-0{n}", nav) for n, nav in daily_navs] + [
        price(1, None, 1.0),
        price(2, "2024-01-05", 1.0),
    ]
    empty_dfs = [
        make_df(spark, table.source.raw_types, [])
        for table in (FACT_TRANSACTIONS, FACT_PERFORMANCE)
    ]
    audit_df = cleaning_audit(
        make_df(spark, FACT_NAV.source.raw_types, prices), *empty_dfs
    )
    expected = {
        "raw": 11,
        "bad_key": 1,
        "bad_nav": 1,
        "duplicate": 1,
        "conflict": 5,
        "filled": 2,
        "loaded": 5,
    }
    assert_rows_equal(
        audit_df.filter(F.col("dataset") == "nav_history").drop("dataset"),
        expected.items(),
    )
    audit_df.explain()
    assert not re.search(
        r"HashAggregate\(keys=\[[^\]]*date#\d+\]", capsys.readouterr().out
    )
