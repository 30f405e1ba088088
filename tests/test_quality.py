"""Test data quality checks on CSV deliveries and the fund master. All data, including malformed files, is synthetic."""

import numpy as np

from fundloom.quality import codes, fields, narrowing, queries, register
from fundloom.quality.report import write_quality_report
from fundloom.sources import csv
from fundloom.sources.datasets import (
    AUM_BY_FUND_HOUSE,
    FUND_MASTER,
    NAV_HISTORY,
    WAREHOUSE_DATASETS,
)
from fundloom.sources.parquet import literal_table
from tests.deliveries import fund
from tests.support import assert_rows_equal, collect_rows, fetch_sql_rows, make_df


def test_single_nonconforming_value_changes_inferred_type(spark, tmp_path):
    path = tmp_path / "any.csv"
    path.write_text(
        'whole,a.b,text,blank\n 7 ,1,1,\n-2,-Infinity,"1,5",NA\nnull,1e3,"x\ny",""\n'
    )
    expected = [
        ("any", "whole", 1, "integer", 1, 1),
        ("any", "a.b", 2, "double", 0, 0),
        ("any", "text", 3, "string", 0, 2),
        ("any", "blank", 4, "double", 3, 3),
    ]
    assert_rows_equal(
        fields.infer_types(spark, {"any": csv.read_text(spark, str(path))}), expected
    )

    typed_df = fields.read_inferred(spark, str(path))
    assert [dtype for _, dtype in typed_df.dtypes] == [
        "bigint",
        "double",
        "string",
        "double",
    ]
    assert_rows_equal(
        typed_df,
        [(7, 1.0, "1", None), (-2, -np.inf, "1,5", None), (None, 1000.0, "x\ny", None)],
    )


def test_schema_inference_counts_match_sql_for_full_delivery(
    spark, awkward_dir, awkward_csv_dir
):
    expected = fetch_sql_rows(
        awkward_dir,
        """SELECT dataset, column_name, column_position, count(*) - count(field), count(*) - count(number)
        FROM raw_fields GROUP BY ALL""",
    )
    assert_rows_equal(
        queries.csv_schema_inference(spark, awkward_csv_dir).drop("inferred_type"),
        expected,
    )


def test_narrow_type_check_flags_non_finite_out_of_range_and_fractional_values(
    spark, tmp_path
):
    path = tmp_path / "aum.csv"
    path.write_text(
        "num_schemes,aum_crore,aum_lakh_crore\n32767,1.5,0.1\n32768,x,1e39\n-32768.0,NaN,Infinity\n"
    )
    float32_value = float(np.float32(0.1))
    expected = [
        ("num_schemes", "smallint", 0, 1, -32768, 32767),
        ("aum_crore", "int", 1, 2, None, None),
        ("aum_lakh_crore", "float", 0, 2, float32_value, float32_value),
    ]
    actual_df = fields.check_narrow_types(
        spark, {AUM_BY_FUND_HOUSE: csv.read_text(spark, str(path))}
    )
    assert_rows_equal(actual_df.drop("dataset"), expected)


def test_report_skips_missing_and_unreadable_datasets(spark, tmp_path, caplog):
    raw_dir = tmp_path / "raw"
    report_dir = f"{tmp_path}/report"
    funds = [
        fund(1, category="Equity"),
        fund(2, category="N/A"),
        fund(300, category="equity"),
    ]
    csv.write(
        make_df(spark, FUND_MASTER.raw_types, funds), f"{raw_dir}/fund_master.csv"
    )
    extra_codes = "".join(f"{code},x,1\n" for code in range(10, 22))
    (raw_dir / "nav_history.csv").write_text(
        f"Scheme_Code,date,nav\n1,,1.0\n1,NA,1\n,x,nan\n{extra_codes}"
    )
    (raw_dir / "category_inflows.csv").write_text(
        "month,category,net_inflow_crore\n2024-01,Liquid,plenty\n"
    )
    (raw_dir / "benchmark_indices.csv").write_text("date\n2024-01-01\n")
    (raw_dir / "aum_by_fund_house.csv").write_text(
        ",".join(AUM_BY_FUND_HOUSE.columns) + "\nx,Comma, Ltd,1,1,1\n"
    )
    name_checks_df = literal_table(
        spark, [(5, False), (6, True)], "scheme_code bigint, name_matches boolean"
    )

    metrics = {
        row[:3]: row[3]
        for row in collect_rows(
            write_quality_report(spark, str(raw_dir), report_dir, name_checks_df)
        )
    }

    def get_metrics(dataset):
        return {key[1:]: value for key, value in metrics.items() if key[0] == dataset}

    assert get_metrics("nav_history") == {
        **{
            (metric, ""): value
            for metric, value in [("loaded", 1), ("rows", 15), ("columns", 3)]
        },
        **{
            ("missing", name): count
            for name, count in [("amfi_code", 1), ("date", 2), ("nav", 1)]
        },
        **{
            ("duplicate_rows", ""): 1,
            ("distinct_codes", ""): 13,
            ("unmatched_codes", ""): 12,
        },
        **{("unmatched_sample", str(rank)): 9 + rank for rank in range(1, 11)},
    }
    expected_fund_metrics = {
        ("distinct_values", "category"): 2,
        ("distinct_values", "risk_category"): 0,
    }
    expected_fund_metrics |= {
        ("code_length", "1"): 2,
        ("code_max", ""): 300,
        ("unmatched_sample", "2"): 300,
    }
    assert expected_fund_metrics.items() <= get_metrics("fund_master").items()
    assert (
        get_metrics("category_inflows")
        == get_metrics("investor_transactions")
        == {("loaded", ""): 0}
    )
    assert get_metrics("nav_requests") == {("name_mismatch", "5"): 1}

    statuses = {
        row[0]: row[1:]
        for row in collect_rows(spark.read.parquet(f"{report_dir}/load_status"))
    }
    assert statuses["category_inflows"] == (
        "unreadable",
        "values that are not numbers: 1 in net_inflow_crore",
    )
    assert (statuses["benchmark_indices"][0], statuses["investor_transactions"][0]) == (
        "unreadable",
        "absent",
    )
    assert (
        statuses["aum_by_fund_house"][0] == "unreadable"
        and "aum_by_fund_house" in statuses["aum_by_fund_house"][1]
    )
    assert "skipping investor_transactions" in caplog.text

    overwritten_df = write_quality_report(spark, f"{tmp_path}/nothing", report_dir)
    assert_rows_equal(
        overwritten_df,
        [(dataset.name, "loaded", "", 0) for dataset in WAREHOUSE_DATASETS],
    )


def test_roles_resolve_to_first_matching_column(spark):
    columns = ["AMC Name", "SubCategory", "category_sub", "Scheme Category", "category"]
    expected = {
        "fund_houses": "AMC Name",
        "categories": "Scheme Category",
        "sub_categories": "SubCategory",
    }
    assert register.find_role_columns(columns) == expected
    assert register.list_distinct_values(spark.range(3)).isEmpty()


def test_load_narrow_keeps_all_rows_and_counts_cast_failures(spark, tmp_path):
    lines = [
        ",".join(AUM_BY_FUND_HOUSE.columns),
        'soon," A,\n""b""",0.1,-7.0,1e2',
        "NA,,500d,99.5,40000",
    ]
    (tmp_path / "aum_by_fund_house.csv").write_text("\n".join(lines))
    (tmp_path / "nav_history.csv").write_text("amfi_code,date,nav\n1,x,2,3\n")
    loaded = narrowing.load_narrow(spark, str(tmp_path))
    aum = loaded[AUM_BY_FUND_HOUSE]
    assert [dtype for _, dtype in aum.rows.dtypes] == [
        "string",
        "string",
        "float",
        "int",
        "smallint",
        "int",
    ]
    assert_rows_equal(
        aum.rows,
        [("soon", ' A,\n"b"', float(np.float32(0.1)), -7, 100, 0), (*[None] * 5, 3)],
    )
    assert (aum.row_count, list(aum.misfit_counts.values())) == (2, [1, 1, 1])
    assert (loaded[NAV_HISTORY].status, loaded[FUND_MASTER].status) == (
        "unreadable",
        "absent",
    )


def test_code_columns_are_detected_by_name(spark):
    funds_df = literal_table(
        spark, [(9,), (10,), (11,), (None,)], "`Scheme.Code` bigint"
    )
    prices_df = literal_table(
        spark,
        [("11", 9), ("11.0", 9), ("x", 9), ("100", 9), ("20", 9)],
        "CODE string, code_2 int",
    )
    actual_df = codes.check_codes(
        funds_df, {"prices": prices_df, "plain": spark.range(1)}
    )
    expected = [
        ("prices", "checked", "CODE", 3, 2, 2, "9,10", "20,100"),
        ("plain", "no_code_column", *[None] * 6),
    ]
    assert_rows_equal(actual_df, expected)
    assert_rows_equal(
        codes.check_codes(spark.range(1), {"prices": prices_df}),
        [("prices", "no_code_column", *[None] * 6)],
    )
