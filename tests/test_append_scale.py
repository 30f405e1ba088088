"""Tests that appended ids get an exact distinct count without a hash aggregate keyed on the id."""

import re

from pyspark.sql import functions as F

from fundloom.warehouse import append
from fundloom.warehouse.queries import transactions_append
from fundloom.warehouse.schema import FACT_TRANSACTIONS
from tests.deliveries import transaction
from tests.support import assert_rows_equal, write_repeated


def test_detects_duplicate_ids_without_hash_aggregate_on_id(
    spark, tmp_path, monkeypatch, capsys
):
    def with_duplicate_ids(staged, name, after):
        return staged.withColumn(name, F.col("amfi_code")), after

    monkeypatch.setattr(append, "with_consecutive_ids", with_duplicate_ids)
    transactions = [
        transaction("a", f"{year}-01-05", code, "SIP", 0.1)
        for year, code in [(2023, 1), (2023, 2), (2024, 2)]
    ]
    write_repeated(spark, tmp_path, FACT_TRANSACTIONS.source, transactions, 3)
    summary_df = transactions_append(spark, str(tmp_path))
    summary_df.explain()
    assert_rows_equal(summary_df, [(2023, 6, 2, 1, 2, 0.6), (2024, 3, 1, 2, 2, 0.3)])
    assert not re.search(
        r"HashAggregate\(keys=\[[^\]]*transaction_id", capsys.readouterr().out
    )
