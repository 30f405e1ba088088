"""Test the optimisations that bound memory and disk usage at scale, using small tables and lowered thresholds."""

import gzip
import re
from datetime import timedelta
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from fundloom.catalog import QUERIES
from fundloom.definitions import get_sql_definition
from fundloom.feed import nav_files
from fundloom.feed.price_store import PriceStore
from fundloom.functions.dates import quarter_number
from fundloom.models import lapses
from fundloom.operators import neighbours, sizing
from fundloom.session import METHOD_LIMIT_SETTING
from fundloom.sources import csv, keyed_csv
from fundloom.sources.datasets import NAV_HISTORY, NAV_REPLIES
from fundloom.sources.merge_table import MergeTable
from fundloom.sources.parquet import literal_table, save
from fundloom.streaming import prices
from fundloom.warehouse import cleaning, schema
from fundloom.warehouse.append import ConstraintError, append_batch
from fundloom.warehouse.incremental import append_delivery
from fundloom.warehouse.load import load_tables
from fundloom.warehouse.screening import validate_dataset
from fundloom.warehouse.zones import ProcessedZone, RawZone, Warehouse
from tests.deliveries import transaction, payload, price, reply
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    day,
    collect_rows,
    make_df,
)

NAV_SCHEMA = "amfi_code bigint, date date, nav double"
MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
PARTITION_SORT_PATTERN = (
    r"Arguments: \[[^\]\n]*\b(status|stored_year|load_batch)#\d+ ASC"
)


@pytest.fixture
def plans(spark, setting, monkeypatch):
    """Simulate large tables on an untuned session and return a getter for the physical plans executed since setup."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 1000)
    setting("spark.sql.shuffle.partitions", "2")
    setting(MAX_FILE_WRITERS_KEY, "0")
    status_store = spark._jsparkSession.sharedState().statusStore()

    def get_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        latest = status_store.executionsList().takeRight(100)
        return {
            run.executionId(): run for run in map(latest.apply, range(latest.size()))
        }

    baseline = get_executions()
    return lambda: "\n".join(
        run.physicalPlanDescription()
        for key, run in get_executions().items()
        if key not in baseline
    )


def run_and_verify_query(spark, data_dir, name):
    result = QUERIES[name](spark, data_dir).toArrow()
    if sql := get_sql_definition(QUERIES[name]):
        assert_matches_sql(result, data_dir, sql)


def get_shuffle_keys(plan, origin="REPARTITION_BY_NUM"):
    """Return the hash partitioning keys of shuffles with the given origin (by default, input-sized repartitions)."""
    return {
        re.sub(r"#\w+", "", keys)
        for keys in re.findall(rf"hashpartitioning\((.*), \d+\), {origin}", plan)
    }


def test_lapse_prediction_works_after_session_observes_metric(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    payments = [
        ("a", "2025-09-30"),
        *[("b", f"2022-0{month}-01") for month in range(1, 6)],
    ]
    transactions = [
        transaction(investor, day(date_str), 1, "SIP", 5.0)
        for investor, date_str in payments
    ]
    [row] = lapses.sip_lapse_prediction(
        make_df(spark, schema.FACT_TRANSACTIONS.cleaned_types, transactions)
    ).collect()
    assert row[:3] == ("a", 1, True) and 0 < row.lapse_probability < 1


def test_rollup_counts_investors_with_explicit_repartition(spark, awkward_dir, plans):
    run_and_verify_query(spark, awkward_dir, "net_flow_rollup")
    assert "investor_id" in get_shuffle_keys(plans())
    assert not any(
        "investor_id" in keys
        for keys in get_shuffle_keys(plans(), "ENSURE_REQUIREMENTS")
    )


def test_nearest_neighbours_does_not_shuffle_vectors_once_per_block(spark):
    def get_shuffle_bytes():
        context = spark.sparkContext._jsc.sc()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().executorSummary("driver").totalShuffleWrite()

    matrix = np.random.default_rng(1).normal(size=(600, 200))
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    vectors_df = literal_table(
        spark, enumerate(matrix.tolist()), "key bigint, vector array<double>"
    )
    bytes_before = get_shuffle_bytes()
    actual = collect_rows(
        neighbours.find_nearest_neighbours(vectors_df, 1, tolerance=0.0).select(
            "key", "peer"
        )
    )
    assert_rows_equal(
        actual,
        enumerate(
            (matrix @ matrix.T - 2 * np.eye(len(matrix))).argmax(axis=1).tolist()
        ),
    )
    assert get_shuffle_bytes() - bytes_before < 8 * matrix.nbytes


@pytest.mark.parametrize(
    ("options", "suffix", "opener"),
    [({}, "gz", gzip.open), ({"compressed": False}, "csv", open)],
)
def test_exports_are_gzipped_unless_compression_is_disabled(
    spark, tmp_path, options, suffix, opener
):
    processed = ProcessedZone(spark, str(tmp_path), **options)
    rows = [(1, day("2024-01-05"), 1.5)]
    processed.replace(schema.FACT_NAV, literal_table(spark, rows, NAV_SCHEMA))
    [part_file] = Path(processed.path(schema.FACT_NAV)).glob(f"*.{suffix}")
    with opener(part_file, "rt") as file:
        assert file.read() == "amfi_code,date,nav\n1,2024-01-05,1.5\n"
    assert_rows_equal(processed.read(schema.FACT_NAV), rows)


def test_rolling_stats_have_no_implicit_shuffles(spark, awkward_dir, plans):
    run_and_verify_query(spark, awkward_dir, "nav_rolling_stats")
    assert get_shuffle_keys(plans()) == {"amfi_code, _split", "amfi_code"}
    assert not get_shuffle_keys(plans(), "ENSURE_REQUIREMENTS")


def test_scheme_files_are_written_without_dynamic_partition_overwrite(
    spark, tmp_path, plans
):
    # Synthetic API response.
    log_df = make_df(
        spark, NAV_REPLIES.raw_types, [reply(1, payload("Fund", ("01-02-2024", "1.5")))]
    )
    nav_files.fetch_to_files(
        log_df.select("scheme_code"), nav_files.replay_source(log_df), str(tmp_path)
    )
    assert [path.name for path in tmp_path.glob("schemes/scheme=1/*")] == [
        keyed_csv.FILE_NAME
    ]
    assert "partitionOverwriteMode" not in plans()


def test_keyed_csv_matches_spark_writer_and_is_idempotent(spark, setting, tmp_path):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "4")
    texts = [None, "", ' "a", ', "two\nlines", "é\\", "#"]
    records = [(key, text, day("2024-01-05")) for key in (-1, 2) for text in texts]
    df = literal_table(spark, records, "key bigint, text string, day date").coalesce(1)

    def read_files(dir_name):
        return sorted(
            (path.parent.name, path.read_bytes())
            for path in tmp_path.glob(f"{dir_name}/*/*.csv")
        )

    csv.write_by_key(df, "key", f"{tmp_path}/earlier", "of")
    expected = read_files("earlier")
    for dir_name in ("earlier", "new", "new"):
        keyed_csv.replace_files(df, "key", f"{tmp_path}/{dir_name}", "of")
        assert read_files(dir_name) == expected


def test_date_layout_ingest_avoids_partition_sort(spark, awkward_dir, plans):
    run_and_verify_query(spark, awkward_dir, "ingest_date_layouts")
    assert not re.search(PARTITION_SORT_PATTERN, plans())


def test_append_avoids_partition_sort_and_repartitions_by_transaction_id(
    spark, awkward_dir, plans
):
    run_and_verify_query(spark, awkward_dir, "transactions_append")
    assert not re.search(PARTITION_SORT_PATTERN, plans())
    assert "transaction_id" in get_shuffle_keys(plans())


def test_large_export_is_split_into_multiple_files(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv, "ROWS_PER_FILE", 10)
    processed = ProcessedZone(spark, str(tmp_path))
    rows = [(code, day("2024-01-05"), 1.5) for code in range(35)]
    processed.replace(
        schema.FACT_NAV, literal_table(spark, rows, NAV_SCHEMA).coalesce(1)
    )
    assert len(processed.read(schema.FACT_NAV).inputFiles()) == 4
    assert_rows_equal(processed.read(schema.FACT_NAV), rows)


def test_delivered_transactions_are_staged_once(spark, awkward_dir, tmp_path, plans):
    raw = RawZone(spark, awkward_dir)
    warehouse = Warehouse(spark, str(tmp_path))
    table = schema.FACT_TRANSACTIONS
    append_delivery(raw, warehouse, "first", [table])
    assert "working-copy" not in plans() and not re.search(
        PARTITION_SORT_PATTERN, plans()
    )
    assert_rows_equal(
        warehouse.read(table).drop("transaction_id"), collect_rows(raw.read(table))
    )


def test_transaction_load_avoids_sorts_and_restores_session_config(
    spark, awkward_dir, plans
):
    run_and_verify_query(spark, awkward_dir, "load_transactions")
    assert not re.search(r"\bSort\b", plans())
    assert spark.conf.get(MAX_FILE_WRITERS_KEY) == "0"


def test_overlapping_repair_spans_are_merged_per_scheme(spark):
    changes = [
        (1, day(date_str), day(date_str))
        for date_str in ("2023-02-10", "2023-05-10", "2024-05-10")
    ]
    price_dates = [
        "2023-01-10",
        "2023-02-10",
        "2023-05-10",
        "2023-06-10",
        "2024-04-10",
        "2024-05-10",
    ]
    spans_df = prices._find_spans_to_repair(
        literal_table(spark, changes, "amfi_code bigint, first date, last date"),
        literal_table(
            spark,
            [(1, day(date_str)) for date_str in price_dates],
            "amfi_code bigint, date date",
        ),
    )
    assert_rows_equal(
        spans_df,
        [
            (1, day("2023-01-10"), day("2023-06-10")),
            (1, day("2024-04-10"), day("2024-05-10")),
        ],
    )


def test_nav_load_has_no_implicit_shuffles(spark, awkward_dir, plans):
    run_and_verify_query(spark, awkward_dir, "load_nav_history")
    assert "amfi_code" in get_shuffle_keys(plans()) and not get_shuffle_keys(
        plans(), "ENSURE_REQUIREMENTS"
    )


def test_cleaning_audit_has_no_implicit_shuffles(spark, awkward_dir, plans):
    run_and_verify_query(spark, awkward_dir, "cleaning_audit")
    assert "amfi_code" in get_shuffle_keys(plans()) and not get_shuffle_keys(
        plans(), "ENSURE_REQUIREMENTS"
    )


def test_sector_exposure_repartitions_for_pricing_and_aggregation(
    spark, awkward_dir, plans
):
    run_and_verify_query(spark, awkward_dir, "investor_sector_exposure")
    assert {"amfi_code, transaction_date", "investor_id"} <= get_shuffle_keys(plans())


def test_upsert_compares_prices_without_implicit_shuffle_by_date(
    spark, awkward_dir, plans
):
    run_and_verify_query(spark, awkward_dir, "nav_upsert_fetched")
    assert "amfi_code, date" not in get_shuffle_keys(plans(), "ENSURE_REQUIREMENTS")


def get_executor_summary(spark):
    context = spark.sparkContext._jsc.sc()
    context.listenerBus().waitUntilEmpty()
    return context.statusStore().executorSummary("driver")


def make_price_history_df(spark, num_rows):
    """Generate random daily prices for 50 schemes, ending on 2023-12-31."""
    date = F.date_sub(F.lit(day("2023-12-31")), (F.col("id") / 50).cast("int"))
    prices_df = spark.range(num_rows, numPartitions=2).select(
        F.col("id") % 50, date, F.rand(1) + 10
    )
    return prices_df.toDF("amfi_code", "date", "nav")


def test_staging_and_load_write_zstd_and_restore_session_config(
    spark, awkward_dir, tmp_path, setting
):
    setting(METHOD_LIMIT_SETTING, "65535")
    raw = RawZone(spark, awkward_dir)
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    table = schema.FACT_NAV
    validate_dataset(table, raw.delivery, f"{tmp_path}/staging")
    load_tables([table], raw, None, warehouse)
    for folder in (
        "staging/fact_nav/rows",
        "staging/fact_nav/ranges",
        "warehouse/fact_nav",
    ):
        footers = map(pq.read_metadata, (tmp_path / folder).rglob("*.parquet"))
        assert {
            footer.row_group(0).column(0).compression
            for footer in footers
            if footer.num_rows
        } == {"ZSTD"}
    assert spark.conf.get(METHOD_LIMIT_SETTING) == "65535"
    assert_rows_equal(warehouse.read(table), collect_rows(raw.read(table)))


def test_file_listing_does_not_launch_one_task_per_scheme(spark, tmp_path):
    codes = range(40 + 4 * spark.sparkContext.defaultParallelism)
    # Synthetic API responses.
    log_df = make_df(
        spark,
        NAV_REPLIES.raw_types,
        [reply(code, payload("Fund", ("01-02-2024", "2"))) for code in codes],
    )
    nav_files.fetch_to_files(
        log_df.select("scheme_code"), nav_files.replay_source(log_df), str(tmp_path)
    )
    tasks_before = get_executor_summary(spark).totalTasks()
    summary_df = nav_files.summarise_scheme_files(spark, str(tmp_path))
    assert get_executor_summary(spark).totalTasks() - tasks_before < len(codes) / 2
    assert_rows_equal(
        summary_df.select("scheme_code", "nav_sum"), [(code, 2.0) for code in codes]
    )


def test_append_duplicate_key_check_prunes_year_partitions(spark, tmp_path, plans):
    warehouse = Warehouse(spark, str(tmp_path))
    table = schema.FACT_NAV
    rows = [
        (code, day(date_str), 1.5, day(date_str))
        for code, date_str in enumerate(["2022-03-01", "2024-01-05", "2024-02-01"])
    ]

    def append(batch_id, batch_rows):
        append_batch(
            warehouse,
            table,
            literal_table(spark, batch_rows, f"{NAV_SCHEMA}, source_date date"),
            batch_id,
        )

    append("first", rows)
    append("empty", [])
    with pytest.raises(ConstraintError, match="'repeated primary keys': 2"):
        append("second", rows[1:])
    assert re.search(r"PartitionFilters: .*stored_year#\d+ >= 2024", plans())
    assert_rows_equal(warehouse.read(table), rows)


def test_incoming_prices_are_read_once_and_merged_with_stored_prices(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 500)
    history = [
        price(code, f"2023-{month:02}-10", 1.0)
        for code in range(8)
        for month in range(1, 7)
    ]
    late_prices = [
        price(code, date_str, 1.0 + code % 2)
        for code in range(8)
        for date_str in ("2023-03-10", "2023-03-30")
    ]
    job = prices.NavFill(spark, f"{tmp_path}/job")
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    for batch_id, batch in enumerate([history, late_prices]):
        raw_df = make_df(spark, NAV_HISTORY.raw_types, batch)
        job.apply_batch(raw_df.mapInArrow(count_rows, raw_df.schema), batch_id)
    assert rows_read.value == len(history + late_prices)
    all_prices_df = make_df(spark, NAV_HISTORY.raw_types, history + late_prices)
    assert_rows_equal(
        job.read(), collect_rows(cleaning.clean(schema.FACT_NAV, all_prices_df))
    )


def test_upsert_does_not_shuffle_unaffected_schemes(spark, tmp_path):
    num_unaffected = 50_000
    observed_df = spark.range(num_unaffected + 1).select(
        "id", F.lit(day("2024-01-05")), F.rand(1) + 10
    )
    store = PriceStore(spark, f"{tmp_path}/store")
    store.start_from(
        save(observed_df.toDF("amfi_code", "date", "nav"), f"{tmp_path}/observed")
    )
    # Synthetic API response.
    log_df = make_df(
        spark, NAV_REPLIES.raw_types, [reply(1, payload("Fund", ("05-01-2024", "1.5")))]
    )
    bytes_before = get_executor_summary(spark).totalShuffleWrite()
    store.upsert_run(log_df.select("scheme_code"), log_df)
    assert (
        get_executor_summary(spark).totalShuffleWrite() - bytes_before < num_unaffected
    )
    assert_rows_equal(
        store.read().groupBy("change").count(),
        [("kept", num_unaffected), ("updated", 1)],
    )


def test_price_store_without_flags_preserves_delivered_prices(spark, tmp_path):
    stored_navs = [(2.0, 2.0), (2.0, 2.0), (3.0, 2.0), (3.0, 2.0), (3.0, None)]
    dates = [day(f"2024-01-0{day_num}") for day_num in range(1, 6)]
    table = MergeTable(
        spark,
        str(tmp_path),
        f"{NAV_SCHEMA}, delivered_nav double",
        quarter_number(F.col("date")),
    )
    table.replace(
        literal_table(
            spark,
            [(1, date, *navs) for date, navs in zip(dates, stored_navs, strict=True)],
            table.ddl,
        )
    )
    # Synthetic API response.
    log_df = make_df(
        spark,
        NAV_REPLIES.raw_types,
        [reply(1, payload("Fund", ("02-01-2024", "4"), ("03-01-2024", "2")))],
    )
    store = PriceStore(spark, str(tmp_path))
    store.upsert_run(log_df.select("scheme_code"), log_df)
    expected = [
        (2.0, "kept"),
        (4.0, "updated"),
        (2.0, "kept"),
        (3.0, "updated"),
        (3.0, "inserted"),
    ]
    assert_rows_equal(
        store.read().orderBy("date").select("nav", "change"), expected, ordered=True
    )


@pytest.mark.parametrize(
    "restated",
    [[], [price(1, "2022-03-01", 99.0)]],
    ids=["new days", "a stored day too"],
)
def test_append_delivery_does_not_shuffle_stored_prices(
    spark, tmp_path, setting, restated
):
    setting("spark.sql.autoBroadcastJoinThreshold", "-1")
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    table = schema.FACT_NAV
    num_stored = 50_000
    warehouse.replace(
        table,
        make_price_history_df(spark, num_stored).withColumn(
            "source_date", F.col("date")
        ),
    )
    incoming_df = make_df(
        spark, NAV_HISTORY.raw_types, [price(1, "2024-01-03", 1.5), *restated]
    )
    incoming_df.write.parquet(f"{tmp_path}/later/nav_history.parquet")
    bytes_before = get_executor_summary(spark).totalShuffleWrite()
    report = append_delivery(
        RawZone(spark, f"{tmp_path}/later"), warehouse, "later", [table]
    )[table]
    assert get_executor_summary(spark).totalShuffleWrite() - bytes_before < num_stored
    assert (report.stored_rows, report.filled_rows, sum(report.rejected.values())) == (
        3,
        2,
        len(restated),
    )


def test_upsert_with_many_inserts_and_one_update_does_not_shuffle_stored_prices(
    spark, tmp_path, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", "6k")
    store = PriceStore(spark, f"{tmp_path}/store")
    num_stored = 50_000
    observed_df = spark.range(num_stored).select(
        "id", F.lit(day("2024-01-05")), F.rand(1) + 10
    )
    store.start_from(
        save(observed_df.toDF("amfi_code", "date", "nav"), f"{tmp_path}/observed")
    )
    # Synthetic API response.
    records = [
        (f"{day('2024-01-05') - timedelta(age):%d-%m-%Y}", str(20 + age / 7))
        for age in range(2000)
    ]
    log_df = make_df(
        spark, NAV_REPLIES.raw_types, [reply(1, payload("Fund", *records))]
    )
    bytes_before = get_executor_summary(spark).totalShuffleWrite()
    store.upsert_run(log_df.select("scheme_code"), log_df)
    assert (
        get_executor_summary(spark).totalShuffleWrite() - bytes_before < 8 * num_stored
    )
    assert_rows_equal(
        store.read().groupBy("change").count(),
        [("kept", num_stored - 1), ("updated", 1), ("inserted", 1999)],
    )
