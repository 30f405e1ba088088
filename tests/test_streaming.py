"""Test that streaming jobs match their batch equivalents regardless of arrival order, batching and restarts."""

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from fundloom.sources.datasets import NAV_HISTORY, NAV_REPLIES
from fundloom.sources.merge_table import MergeTable
from fundloom.streaming.job import FileSource
from fundloom.streaming.prices import LatestNav, NavFill
from fundloom.streaming.transactions import DailySchemeFlows, TransactionLoad
from fundloom.warehouse.cleaning import clean
from fundloom.warehouse.schema import FACT_NAV
from tests.deliveries import payload, price, reply
from tests.support import assert_rows_equal, day, collect_rows, fetch_sql_rows, make_df

EQUIVALENT_BATCH_SQL = {
    TransactionLoad: "SELECT * FROM cleaned_transactions",
    NavFill: "SELECT * FROM filled_navs",
    DailySchemeFlows: """SELECT amfi_code, transaction_date, count(*),
            round(sum(amount * (transaction_type = 'SIP')::INT), 2)::DOUBLE,
            round(sum(amount * (transaction_type = 'Lumpsum')::INT), 2)::DOUBLE,
            round(sum(amount * (transaction_type = 'Redemption')::INT), 2)::DOUBLE, round(sum(net_amount), 2)::DOUBLE
        FROM exact_transactions GROUP BY ALL""",
    LatestNav: """SELECT DISTINCT ON (scheme_code) scheme_code, day, nav, fetched_at FROM reply_records
        WHERE day IS NOT NULL AND nav > 0 ORDER BY day DESC, fetched_at DESC, nav DESC""",
}


@pytest.mark.parametrize("kind", EQUIVALENT_BATCH_SQL)
def test_stream_matches_batch_with_out_of_order_input_and_replay(
    spark, awkward_dir, tmp_path, monkeypatch, kind
):
    rows = pq.read_table(f"{awkward_dir}/{kind.dataset.name}.parquet")
    (tmp_path / "inbox").mkdir()
    for file_num, indices in enumerate(
        np.array_split(np.random.default_rng(1).permutation(len(rows)), 3)
    ):
        pq.write_table(rows.take(indices), tmp_path / "inbox" / f"{file_num}.parquet")
    job = kind(spark, f"{tmp_path}/job")
    source = FileSource(f"{tmp_path}/inbox", files_per_batch=1)
    assert job.read().isEmpty()
    applied_batch_ids = []
    apply_batch = kind.apply_batch

    def fail_after_second_batch(self, raw_df, batch_id):
        apply_batch(self, raw_df, batch_id)
        applied_batch_ids.append(batch_id)
        if applied_batch_ids == [0, 1]:
            raise InterruptedError("stopped on purpose")

    monkeypatch.setattr(kind, "apply_batch", fail_after_second_batch)
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.catch_up(source)
    job.catch_up(source)

    assert applied_batch_ids == [0, 1, 1, 2]
    assert_rows_equal(
        job.read(), fetch_sql_rows(awkward_dir, EQUIVALENT_BATCH_SQL[kind])
    )
    if kind is TransactionLoad:
        outcomes_df = job.monthly_outcomes().groupBy("outcome").sum("row_count")
        assert_rows_equal(
            outcomes_df,
            fetch_sql_rows(
                awkward_dir,
                "SELECT outcome, count(*) FROM screened_transactions GROUP BY ALL",
            ),
        )


def test_forward_fill_matches_full_recompute_after_each_batch(
    spark, tmp_path, stop_before_commit
):
    batches = [
        [
            price(1, "2023-12-30", 1.0),
            price(1, "2024-01-05", 2.0),
            price(1, "2024-04-02", 3.0),
        ],
        [price(1, "2024-01-02", 9.0), price(2, "2024-01-03", 5.0)],
        [price(1, "2024-04-02", 4.0)],
        [
            price(1, "2023-12-30", 8.0),
            price(2, "2024-01-03", 6.0),
            price(3, "never", 1.0),
        ],
        [price(1, "2024-04-02", 3.0), price(2, "2024-01-03", 5.0)],
    ]
    job = NavFill(spark, str(tmp_path))
    processed_rows = []
    for batch_id, batch in enumerate(batches):
        raw_df = make_df(spark, NAV_HISTORY.raw_types, batch)
        if batch_id == 2:
            stop_before_commit(successes=1)
            with pytest.raises(InterruptedError):
                job.apply_batch(raw_df, batch_id)
        job.apply_batch(raw_df, batch_id)
        processed_rows += batch
        expected_df = clean(
            FACT_NAV, make_df(spark, NAV_HISTORY.raw_types, processed_rows)
        )
        assert_rows_equal(job.read(), collect_rows(expected_df))
    assert job.read().count() == 4


def test_running_stream_ingests_new_csv_files_and_quarantines_malformed_rows(
    spark, tmp_path
):
    (tmp_path / "inbox").mkdir()
    job = NavFill(spark, f"{tmp_path}/job")
    malformed = "2,2024-01-05,1,234.5\n3,2024-01-05\n"
    stream = job.start(FileSource(f"{tmp_path}/inbox", "csv"), every="100 milliseconds")
    try:
        (tmp_path / "prices.csv").write_text(
            f"amfi_code,date,nav\n1,2024-01-05,1.5\n1,2024-01-06,N/A\n{malformed}"
        )
        (tmp_path / "inbox" / "prices.csv").hardlink_to(tmp_path / "prices.csv")
        stream.processAllAvailable()
    finally:
        stream.stop()
    assert_rows_equal(job.read(), [(1, day("2024-01-05"), 1.5, day("2024-01-05"))])
    assert (
        sorted(line.strip() for (line,) in collect_rows(job.malformed()))
        == malformed.split()
    )


def test_late_price_reads_and_writes_only_its_quarter_and_bucket(
    spark, tmp_path, monkeypatch
):
    history = [
        price(code, f"2023-{month:02}-10", 1.0)
        for code in range(8)
        for month in range(1, 13)
    ]
    late_prices = [price(1, "2023-05-20", 2.0)]
    NavFill(spark, str(tmp_path), scheme_buckets=3).apply_batch(
        make_df(spark, NAV_HISTORY.raw_types, history), 0
    )
    existing_files = set(tmp_path.rglob("*.parquet"))
    files_read = set()
    original_read = MergeTable.read

    def spy_read(table, partitions=None):
        files_read.update(original_read(table, partitions).inputFiles())
        return original_read(table, partitions)

    job = NavFill(spark, str(tmp_path))
    with monkeypatch.context() as patch:
        patch.setattr(MergeTable, "read", spy_read)
        job.apply_batch(make_df(spark, NAV_HISTORY.raw_types, late_prices), 1)
    for paths in (files_read, set(tmp_path.rglob("*.parquet")) - existing_files):
        partitions = {tuple(str(path).split("/")[-4:-2]) for path in paths}
        assert sorted(table for table, _ in partitions) == [
            "filled_nav",
            "priced_quarters",
            "reported_nav",
        ]
    assert_rows_equal(
        job.read(),
        collect_rows(
            clean(
                FACT_NAV, make_df(spark, NAV_HISTORY.raw_types, history + late_prices)
            )
        ),
    )


def test_stale_prices_do_not_trigger_rewrite(spark, tmp_path):
    job = LatestNav(spark, str(tmp_path))
    file_snapshots = []
    for batch_id, date_str in enumerate(["02-02-2024", "01-02-2024"]):
        job.apply_batch(
            make_df(
                spark,
                NAV_REPLIES.raw_types,
                [reply(1, payload("Fund", (date_str, "1.5")))],
            ),
            batch_id,
        )
        file_snapshots.append(set(tmp_path.rglob("*.parquet")))
    assert file_snapshots[0] == file_snapshots[1] != set()
