"""Test that the partition count scales with the row count, even for highly compressed tables."""

import pytest
from pyspark.sql import functions as F

from fundloom.catalog import QUERIES
from fundloom.operators import sizing
from fundloom.sources.parquet import save
from fundloom.warehouse.schema import DIM_FUND, FACT_TRANSACTIONS
from tests.deliveries import transaction
from tests.support import assert_rows_equal, count_max_stage_tasks, write_repeated


@pytest.mark.parametrize(("folder", "files"), [("one", 1), ("50% of many", 20)])
def test_partition_estimate_uses_row_count_for_highly_compressed_data(
    spark, tmp_path, monkeypatch, folder, files
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    df = save(
        spark.range(499_500, numPartitions=files).select(F.lit(1).alias("code")),
        f"{tmp_path}/{folder}",
    )
    assert sizing.estimate_num_partitions(df) == 500


def test_repartition_ignores_corrupt_file_in_pruned_partition(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/year=2024")
    (tmp_path / "year=2023").mkdir()
    # Simulate a corrupt Parquet file.
    (tmp_path / "year=2023" / "part.parquet").write_text("not a Parquet file at all")
    df = (
        spark.read.schema("id bigint, year int")
        .parquet(str(tmp_path))
        .filter(F.col("year") == 2024)
    )
    assert sizing.repartition_by_keys(df, "id").count() == 3


def test_rollup_repartitions_highly_compressed_transactions(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    write_repeated(
        spark,
        tmp_path,
        FACT_TRANSACTIONS.source,
        [transaction("a", "2024-01-05", 1, "SIP", 5.0)],
        30_000,
    )
    write_repeated(spark, tmp_path, DIM_FUND.source, [], 1)
    rollup_df = QUERIES["net_flow_rollup"](spark, str(tmp_path))
    assert count_max_stage_tasks(spark, rollup_df.collect) >= 30
    assert_rows_equal([row[-2:] for row in rollup_df.collect()], [(150_000.0, 1)] * 4)
