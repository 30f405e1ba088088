"""Tests that parallelism for pricing and holdings look-through scales with transaction count, not file size."""

from fundloom.operators import sizing
from fundloom.plans.queries import investor_sector_exposure
from fundloom.warehouse.schema import FACT_NAV, FACT_TRANSACTIONS, PORTFOLIO_HOLDINGS
from tests.deliveries import transaction, price
from tests.support import assert_rows_equal, count_max_stage_tasks, write_repeated


def test_sector_exposure_repartitions_highly_compressed_transactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    holding = {
        "amfi_code": 1,
        "stock_symbol": "X",
        "sector": "Fuels",
        "weight_pct": 50.0,
        "portfolio_date": "2024-01-05",
    }
    write_repeated(
        spark,
        tmp_path,
        FACT_TRANSACTIONS.source,
        [transaction("a", "2024-01-05", 1, "SIP", 5.0)],
        30_000,
    )
    write_repeated(spark, tmp_path, FACT_NAV.source, [price(1, "2024-01-05", 2.0)], 1)
    write_repeated(spark, tmp_path, PORTFOLIO_HOLDINGS.source, [holding], 1)
    exposures_df = investor_sector_exposure(spark, str(tmp_path))
    assert count_max_stage_tasks(spark, exposures_df.collect) >= 30
    assert_rows_equal(exposures_df.collect(), [("a", "Fuels", 75_000.0, 1, 100.0)])
