"""Tests for warehouse loads and batch appends."""

import json
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from fundloom.warehouse import queries, schema
from fundloom.warehouse.append import ConstraintError, append_batch, append_batches
from fundloom.warehouse.calendar import build_date_dimension
from fundloom.warehouse.cleaning import clean
from fundloom.warehouse.load import full_refresh, load_tables, reconcile
from fundloom.warehouse.screening import LoadReport, read_rejected_rows
from fundloom.warehouse.zones import ProcessedZone, RawZone, Warehouse
from tests.deliveries import fund, transaction, price, write_delivery
from tests.support import (
    assert_rows_equal,
    day,
    collect_rows,
    sample_dir,
    fetch_sql_rows,
    make_df,
)

CLEANING_SQL_BY_TABLE = {
    schema.DIM_DATE: "calendar_days",
    schema.DIM_FUND: "cleaned_funds",
    schema.FACT_NAV: "filled_navs",
    schema.FACT_TRANSACTIONS: "cleaned_transactions",
    schema.FACT_PERFORMANCE: "cleaned_performance",
    schema.FACT_AUM: "cleaned_aum",
    schema.MONTHLY_SIP_INFLOWS: "cleaned_sip_inflows",
    schema.CATEGORY_INFLOWS: "cleaned_category_inflows",
    schema.INDUSTRY_FOLIO_COUNT: "cleaned_folios",
    schema.PORTFOLIO_HOLDINGS: "cleaned_holdings",
    schema.BENCHMARK_INDICES: "cleaned_indices",
}


def assert_holds_cleaned_rows(stored_df, table, data_dir):
    columns = [name for name in stored_df.columns if name != table.surrogate_key]
    expected = fetch_sql_rows(
        data_dir, f"SELECT {', '.join(columns)} FROM {CLEANING_SQL_BY_TABLE[table]}"
    )
    assert_rows_equal(stored_df.select(*columns), expected)
    if table.surrogate_key in stored_df.columns:
        assert sorted(collect_rows(stored_df.select(table.surrogate_key))) == [
            (n + 1,) for n in range(len(expected))
        ]


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, f"{tmp_path}/warehouse")


@pytest.fixture
def processed(spark, tmp_path):
    return ProcessedZone(spark, f"{tmp_path}/processed")


@pytest.fixture
def load(spark, tmp_path, processed, warehouse):
    def load_records(table, records):
        raw_zone = RawZone(
            spark, write_delivery(tmp_path / "raw", {table.source.name: records})
        )
        return load_tables([table], raw_zone, processed, warehouse)[table]

    return load_records


def make_transactions_df(spark, *investor_ids, kind="SIP"):
    records = [
        transaction(investor_id, day("2024-01-01"), 1, kind, 1.0)
        for investor_id in investor_ids
    ]
    return make_df(
        spark, dict(reversed(schema.FACT_TRANSACTIONS.cleaned_types.items())), records
    )


def read_stored_ids(warehouse):
    return sorted(
        collect_rows(
            warehouse.read(schema.FACT_TRANSACTIONS).select(
                "transaction_id", "investor_id"
            )
        )
    )


def test_full_refresh_from_csv_recovers_after_interruption(
    spark, awkward_dir, awkward_csv_dir, processed, warehouse, stop_before_commit
):
    append_batch(
        warehouse,
        schema.FACT_TRANSACTIONS,
        make_transactions_df(spark, "stale"),
        "earlier",
    )
    stop_before_commit(successes=1)
    with pytest.raises(InterruptedError):
        full_refresh(spark, awkward_csv_dir, processed.folder, warehouse.folder)

    counts_df = full_refresh(spark, awkward_csv_dir, processed.folder, warehouse.folder)
    expected = []
    for table, cleaned_relation in CLEANING_SQL_BY_TABLE.items():
        assert_holds_cleaned_rows(warehouse.read(table), table, awkward_dir)
        assert_holds_cleaned_rows(processed.read(table), table, awkward_dir)
        if table.source:
            statement = f"SELECT (SELECT count(*) FROM {table.source.name}), count(*), count(*) FROM {cleaned_relation}"
            expected.append(
                (table.name, *fetch_sql_rows(awkward_dir, statement)[0], "MATCH")
            )
    assert_rows_equal(counts_df, expected)


@pytest.mark.parametrize(
    ("query", "table"),
    [
        (queries.load_transactions, schema.FACT_TRANSACTIONS),
        (queries.load_fund_house_aum, schema.FACT_AUM),
        (queries.load_portfolio_holdings, schema.PORTFOLIO_HOLDINGS),
        (queries.load_benchmark_indices, schema.BENCHMARK_INDICES),
    ],
)
def test_loads_with_surrogate_keys(spark, query, table):
    stored_df = query(spark, sample_dir("sf0.01"))
    assert stored_df.dtypes == list(table.stored_types.items())
    assert_holds_cleaned_rows(stored_df, table, sample_dir("sf0.01"))


def test_nav_load_accounts_for_every_row(load, warehouse):
    prices = [price(1, "2024-01-05", 10.0)] * 2 + [
        price(1, "2024-01-08", 0.0),
        price(1, "2024-01-09", 12.0),
    ]
    prices += [
        price(1, "2024-01-07", 7.0),
        price(1, "2024-01-07", 8.0),
        price(1, "soon", 0.0),
    ]
    report = load(schema.FACT_NAV, prices)
    assert report == LoadReport(
        "fact_nav", 7, {"bad_key": 1, "bad_nav": 1, "conflict": 2}, {}, 3, 5
    )
    assert report.merged_copies == 1
    rejected_rows = sorted(collect_rows(read_rejected_rows(warehouse, schema.FACT_NAV)))
    assert [json.loads(record) for _, record in rejected_rows] == [
        prices[6],
        prices[2],
        prices[4],
        prices[5],
    ]


def test_transaction_load_reports_unknown_types_bad_amounts_and_defaults(load):
    txns = [
        transaction("a", "2024-01-05", 1, kind, amount)
        for kind, amount in [("sip", 1.0), ("x", 1.0), ("x", 0.0)]
    ]
    report = load(schema.FACT_TRANSACTIONS, txns)
    assert (report.rejected, report.defaulted) == (
        {"bad_amount": 1, "bad_type": 1},
        {"kyc_status": 1},
    )


def test_performance_load_reports_defaults_and_expense_ratio_outliers(
    spark, load, warehouse
):
    vendor_row = {
        "amfi_code": 1,
        "expense_ratio_pct": 2.6,
        **dict.fromkeys(schema.RETURN_COLUMNS, "0"),
    }
    report = load(schema.FACT_PERFORMANCE, [vendor_row | {"return_5yr_pct": "--"}])
    assert report.defaulted == dict.fromkeys(schema.RETURN_COLUMNS, 0) | {
        "return_5yr_pct": 1
    }
    assert_rows_equal(
        spark.read.parquet(warehouse.findings_path("expense_ratio_outliers")),
        [(1, None, 2.6)],
    )


def test_fund_load_rejects_conflicting_codes_and_missing_names(load, warehouse):
    report = load(
        schema.DIM_FUND,
        [fund(1), fund(1, plan="Direct"), fund(2), fund(3, scheme_name=None)],
    )
    assert report.rejected == {"bad_key": 1, "conflict": 2}
    assert_rows_equal(warehouse.read(schema.DIM_FUND).select("amfi_code"), [(2,)])


def test_missing_source_file_leaves_warehouse_unchanged(
    spark, load, processed, warehouse, tmp_path
):
    load(schema.FACT_NAV, [price(1, "2024-01-05", 10.0)])
    (tmp_path / "nav_history.csv").write_text("amfi_code,date,nav\n2,2024-01-01,1\n")
    with pytest.raises(FileNotFoundError, match="fund_master"):
        full_refresh(spark, str(tmp_path), processed.folder, warehouse.folder)
    assert_rows_equal(
        warehouse.read(schema.FACT_NAV),
        [(1, day("2024-01-05"), 10.0, day("2024-01-05"))],
    )


def test_full_refresh_rejects_same_raw_and_processed_path(
    spark, awkward_csv_dir, warehouse
):
    with pytest.raises(ValueError, match="must differ"):
        full_refresh(
            spark, awkward_csv_dir, f"file:{awkward_csv_dir}/.", warehouse.folder
        )


def test_reconciliation_detects_modified_export(load, processed, warehouse):
    report = load(schema.FACT_NAV, [price(1, "2024-01-05", 10.0)])
    Path(processed.path(schema.FACT_NAV), "extra.csv").write_text(
        "amfi_code,date,nav\n2,2024-01-01,1.0\n"
    )
    assert_rows_equal(
        reconcile({schema.FACT_NAV: report}, processed, warehouse),
        [("fact_nav", 1, 2, 1, "MISMATCH")],
    )


def test_nav_cleaning_is_idempotent(spark, awkward_dir):
    cleaned_df = RawZone(spark, awkward_dir).read(schema.FACT_NAV).drop("source_date")
    recleaned_df = clean(
        schema.FACT_NAV, cleaned_df.withColumn("date", F.col("date").cast("string"))
    ).drop("source_date")
    assert_rows_equal(recleaned_df, collect_rows(cleaned_df))


def test_interrupted_append_can_be_retried_idempotently(
    spark, load, warehouse, stop_before_commit
):
    load(schema.FACT_TRANSACTIONS, [transaction("a", "2024-01-05", 1, "SIP", 1.0)])
    stop_before_commit()
    with pytest.raises(InterruptedError):
        append_batch(
            warehouse, schema.FACT_TRANSACTIONS, make_transactions_df(spark, "b"), "007"
        )
    assert read_stored_ids(warehouse) == [(1, "a")]

    assert append_batch(
        warehouse, schema.FACT_TRANSACTIONS, make_transactions_df(spark, "c"), "7"
    )
    assert append_batch(
        warehouse, schema.FACT_TRANSACTIONS, make_transactions_df(spark, "b"), "007"
    )
    assert not append_batch(
        warehouse, schema.FACT_TRANSACTIONS, make_transactions_df(spark, "b"), "007"
    )
    assert read_stored_ids(warehouse) == [(1, "a"), (2, "c"), (3, "b")]


def test_interrupted_backfill_resumes_with_remaining_batches(
    spark, warehouse, stop_before_commit
):
    df = make_transactions_df(spark, "c", "a", "b")
    stop_before_commit(successes=1)
    with pytest.raises(InterruptedError):
        append_batches(warehouse, schema.FACT_TRANSACTIONS, df, F.col("investor_id"))
    assert append_batches(
        warehouse, schema.FACT_TRANSACTIONS, df, F.col("investor_id")
    ) == ["b", "c"]
    assert read_stored_ids(warehouse) == [(1, "a"), (2, "b"), (3, "c")]


@pytest.mark.parametrize(
    ("investor", "kind", "rule"),
    [(None, "SIP", "null investor_id"), ("a", "sip", "unknown")],
)
def test_constraint_violation_rejects_entire_batch(
    spark, warehouse, investor, kind, rule
):
    with pytest.raises(ConstraintError, match=rule):
        append_batch(
            warehouse,
            schema.FACT_TRANSACTIONS,
            make_transactions_df(spark, "b", investor, kind=kind),
            "first",
        )
    assert warehouse.batches(schema.FACT_TRANSACTIONS) == []


def test_append_rejects_existing_primary_key(spark, warehouse):
    append_batch(
        warehouse,
        schema.DIM_DATE,
        build_date_dimension(spark, (day("2024-01-01"), day("2024-01-31"))),
        "january",
    )
    with pytest.raises(ConstraintError, match="repeated primary keys"):
        append_batch(
            warehouse,
            schema.DIM_DATE,
            build_date_dimension(spark, (day("2024-01-31"), day("2024-02-29"))),
            "next",
        )


def test_append_rejects_path_traversal_in_batch_name(spark, warehouse):
    with pytest.raises(ValueError, match="batch name"):
        append_batch(
            warehouse,
            schema.FACT_TRANSACTIONS,
            make_transactions_df(spark, "a"),
            "x/../../y",
        )


def test_backfill_fails_on_null_batch_name(spark, warehouse):
    with pytest.raises(PySparkException, match="no batch name"):
        append_batches(
            warehouse,
            schema.FACT_TRANSACTIONS,
            make_transactions_df(spark, "a"),
            F.col("state"),
        )


def test_csv_load_counts_unparseable_numbers_and_preserves_raw_text_in_rejects(
    spark, warehouse, tmp_path
):
    table = schema.FACT_TRANSACTIONS
    fields = [("500d", "1"), ('"5,000"', "1"), ("7", "5 lakh"), ("8", "N/A")]
    lines = [
        f"a,2024-01-05,1,SIP,{amount},,,,,,{income},," for amount, income in fields
    ]
    (tmp_path / "investor_transactions.csv").write_text(
        "\n".join([",".join(table.source.columns), *lines])
    )
    report = load_tables([table], RawZone(spark, str(tmp_path)), None, warehouse)[table]
    assert (report.rejected, report.unreadable) == (
        {"bad_amount": 2},
        {"amount_inr": 2, "annual_income_lakh": 1},
    )
    rejected_records = [
        json.loads(record)
        for _, record in collect_rows(read_rejected_rows(warehouse, table))
    ]
    assert {record["amount_inr"] for record in rejected_records} == {"500d", "5,000"}


def test_date_range_read_prunes_year_partitions(load, warehouse):
    load(schema.FACT_NAV, [price(1, "2022-12-30", 10.0), price(1, "2024-01-02", 11.0)])
    [out_of_range_file] = Path(warehouse.path(schema.FACT_NAV)).glob(
        "*/stored_year=2022/*.parquet"
    )
    out_of_range_file.write_text("damaged on purpose")
    assert (
        warehouse.read(schema.FACT_NAV, (day("2023-12-31"), day("2024-06-30"))).count()
        == 3
    )


def test_configured_date_formats_are_tried_in_order_with_strict_parsing(
    spark, tmp_path
):
    raw_dates = [
        "03/04/2024 09:30",
        "2024-04-03",
        "04/13/2024",
        "3/4/2024",
        " 05/04/2024",
        "31/04/2024",
        None,
    ]
    prices = [
        price(1, "2024-04-01", 1.0),
        *[price(1, raw_date, 2.0) for raw_date in raw_dates],
    ]
    raw_dir = write_delivery(tmp_path, {"nav_history": prices})
    expected = [
        ("fact_nav", day(f"2024-04-0{day_num}"), 1, nav)
        for day_num, nav in [(1, 1.0), (2, 1.0), (3, 2.0)]
    ]
    assert_rows_equal(queries.ingest_date_layouts(spark, raw_dir), expected)
    month_first_df = RawZone(
        spark, raw_dir, {"nav_history": ["MM/DD/YYYY", "DD/MM/YYYY"]}
    ).observed_navs()
    assert_rows_equal(
        month_first_df.select("date"), [(day("2024-03-04"),), (day("2024-04-13"),)]
    )
    with pytest.raises(ValueError, match="layout"):
        RawZone(spark, raw_dir, {"nav_history": ["DD/MM/YY"]}).observed_navs()
