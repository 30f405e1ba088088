"""Tests that feed records are serialised once and match Spark's CSV writer output. All responses are synthetic."""

import pytest
from pyspark.sql import functions as F

from fundloom.feed import nav_files, replies
from fundloom.sources import csv, keyed_csv
from fundloom.sources.parquet import literal_table
from tests.deliveries import payload, reply
from tests.support import assert_rows_equal
from tests.test_feed import make_reply_log_df


def fetch(log_df, output_dir):
    return nav_files.fetch_to_files(
        log_df.select("scheme_code"), nav_files.replay_source(log_df), str(output_dir)
    )


def test_scheme_and_combined_outputs_share_single_pass(spark, tmp_path, monkeypatch):
    record_count = spark.sparkContext.accumulator(0)

    def count_batch_rows(batches):
        for batch in batches:
            record_count.add(len(batch))
            yield batch

    def spy_nav_records(payloads_df):
        records_df = replies.nav_records(payloads_df)
        return records_df.mapInArrow(count_batch_rows, records_df.schema)

    monkeypatch.setattr(nav_files, "nav_records", spy_nav_records)
    fetch(
        make_reply_log_df(
            spark, reply(1, payload("Fund", ("01-02-2024", "1.5"), ("02-02-2024", "2")))
        ),
        tmp_path,
    )
    assert record_count.value == 2
    assert_rows_equal(
        nav_files.read_combined(spark, str(tmp_path)).select("nav"), [(1.5,), (2.0,)]
    )
    assert_rows_equal(
        nav_files.summarise_scheme_files(spark, str(tmp_path)).select(
            "record_count", "nav_sum"
        ),
        [(2, 3.5)],
    )


@pytest.mark.parametrize("begun_by_spark", [False, True])
def test_scheme_and_combined_outputs_match_spark_csv_writer(
    spark, setting, tmp_path, begun_by_spark
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    texts = [None, "", "01-02-2024", ' "a", ', "two\nlines", "é\\", "#"]
    prices = [
        (text, nav)
        for text in texts
        for nav in ("1.50", "0", "-0.0", "1e-9", 12345678.9, "1,5", None)
    ]
    log_df = make_reply_log_df(
        spark, *[reply(code, payload(name, *prices)) for code, name in enumerate(texts)]
    )
    if begun_by_spark:
        (tmp_path / "found" / "schemes").mkdir(parents=True)
    fetch(log_df, tmp_path / "found")
    assert (
        tmp_path / "found" / "schemes" / keyed_csv.MARKER_FILE_NAME
    ).exists() != begun_by_spark
    records_df = replies.nav_records(
        replies.extract_payloads(log_df.select("scheme_code"), log_df)
    )
    csv.write_by_key(
        records_df.select(*nav_files.SCHEME_FILE_TYPES),
        "scheme_code",
        f"{tmp_path}/schemes",
        "scheme",
    )
    csv.write(records_df.select(*nav_files.RECORD_TYPES), f"{tmp_path}/combined.csv")

    def read_outputs(output_dir):
        by_scheme = sorted(
            (path.parent.name, path.read_bytes())
            for path in output_dir.glob("schemes/*/*.csv")
        )
        parts = [
            path.read_bytes().splitlines()
            for path in output_dir.glob("combined.csv/*.csv")
        ]
        return (
            by_scheme,
            {lines[0] for lines in parts},
            sorted(line for lines in parts for line in lines[1:]),
        )

    assert read_outputs(tmp_path / "found") == read_outputs(tmp_path)


def test_parse_payload_rejects_json_array_injection(spark):
    malformed = [
        '{}],"list":[{},{}',
        '{}],"list":[{},{"data": []}',
        '{}],"other":[{}',
        "{}]} junk",
        '{}],"misfit":[null',
    ]
    bodies_df = literal_table(spark, [(body,) for body in malformed], "body string")
    assert bodies_df.filter(replies.parse_payload(F.col("body")).isNotNull()).isEmpty()


def test_numeric_date_and_scheme_name_preserve_digits(spark):
    log_df = make_reply_log_df(
        spark,
        reply(
            1,
            '{"meta": {"scheme_name": 12345678.5}, "data": [{"date": 20240102.5, "nav": 2}]}',
        ),
    )
    records_df = replies.nav_records(
        replies.extract_payloads(log_df.select("scheme_code"), log_df)
    )
    assert_rows_equal(
        records_df.select("scheme_name", "date", "nav"),
        [("12345678.5", "20240102.5", 2.0)],
    )
