"""End-to-end tests for the command-line interface."""

import pytest

from fundloom import cli
from fundloom.catalog import QUERIES
from fundloom.feed.price_store import PriceStore
from tests.deliveries import transaction, payload, price, write_delivery
from tests.support import assert_rows_equal, day


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)

    def run_cli(*args):
        assert cli.main([str(arg) for arg in args]) == 0
        return capsys.readouterr().out

    return run_cli


def test_list_command_prints_every_query(run):
    assert [line.split()[0] for line in run("list").splitlines()] == list(QUERIES)


def test_warehouse_workflow_end_to_end(
    spark, run, awkward_csv_dir, awkward_dir, tmp_path
):
    processed_dir = tmp_path / "processed"
    warehouse_dir = tmp_path / "warehouse"
    assert "duplicate_rows" in run(
        "quality", awkward_csv_dir, tmp_path / "report", "--feed", awkward_dir
    )
    refresh_output = run(
        "refresh",
        awkward_csv_dir,
        processed_dir,
        warehouse_dir,
        "--calendar",
        "2024-01-01",
        "2024-12-31",
    )
    assert refresh_output.count("|MATCH") == 10
    assert "top_investors" in run("reports", warehouse_dir, tmp_path / "reports")
    assert "folio_growth" in run("explore", processed_dir, tmp_path / "analyses")
    heatmap_df = spark.read.csv(
        f"{tmp_path}/analyses/category_inflow_heatmap.csv", header=True
    )
    assert heatmap_df.columns[:3] == ["category", "2016-05-01", "2022-01-01"]

    late_batch_dir = write_delivery(
        tmp_path / "late",
        {"investor_transactions": [transaction("late", "2024-03-02", 1, "sip", 5.0)]},
    )
    for _ in range(2):
        run("append", "fact_transactions", "march", late_batch_dir, warehouse_dir)
    statement = """SELECT day_name, amount_inr FROM fact_transactions JOIN dim_date ON date = transaction_date
        WHERE investor_id = 'late'"""
    run("sql", warehouse_dir, statement, "--output", tmp_path / "answer")
    assert_rows_equal(spark.read.parquet(f"{tmp_path}/answer"), [("Saturday", 5.0)])


def test_query_output_does_not_overwrite_existing_path(run, awkward_dir, tmp_path):
    run("query", "low_expense_funds", awkward_dir, "--output", tmp_path / "cheap.csv")
    with pytest.raises(FileExistsError):
        run(
            "query",
            "low_expense_funds",
            awkward_dir,
            "--output",
            tmp_path / "cheap.csv",
        )


def test_fetch_populates_output_files_price_store_and_stream(spark, run, tmp_path):
    records = {
        "nav_requests": [{"scheme_code": 1, "expected_name": "x"}],
        "nav_history": [price(1, "2024-01-31", 1.0)],
    }
    raw_dir = write_delivery(tmp_path / "raw", records)
    output_dir = tmp_path / "fetched"
    store_dir = tmp_path / "store"
    # Stub the API with a synthetic response in a local file.
    (tmp_path / "1.json").write_text(payload("Fund", ("01-02-2024", "1.5")))
    url = f"{tmp_path.as_uri()}/{{scheme_code}}.json"
    assert "|ok" in run(
        "fetch", raw_dir, output_dir, "--url", url, "--price-store", store_dir
    )
    expected = [
        (1, day("2024-01-31"), 1.0, "kept"),
        (1, day("2024-02-01"), 1.5, "inserted"),
    ]
    assert_rows_equal(PriceStore(spark, str(store_dir)).read(), expected)

    run("stream", "latest-nav", output_dir / "replies" / "*", tmp_path / "latest")
    latest_nav_df = cli.STREAM_JOBS["latest-nav"](spark, f"{tmp_path}/latest").read()
    assert_rows_equal(latest_nav_df.drop("fetched_at"), [(1, day("2024-02-01"), 1.5)])
