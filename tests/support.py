"""Shared test helpers: sample data paths, small DataFrame builders and comparisons against DuckDB."""

import math
import os
from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fundloom.definitions import prepend_definitions
from fundloom.sources.datasets import (
    NAV_REPLIES,
    NAV_REQUESTS,
    WAREHOUSE_DATASETS,
    Dataset,
    as_ddl,
)
from fundloom.sources.parquet import literal_table

ALL_DATASETS = (*WAREHOUSE_DATASETS, NAV_REQUESTS, NAV_REPLIES)

day = date.fromisoformat


def sample_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor such as ``sf0.01``."""
    return f"{os.environ['TEST_DATA_DIR']}/{scale}"


def make_df(
    spark: SparkSession, schema: Mapping[str, str], records: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame with the given schema, using null for any column a record omits."""
    return literal_table(
        spark,
        [[record.get(name) for name in schema] for record in records],
        as_ddl(schema),
    )


def write_repeated(
    spark: SparkSession,
    data_dir: str,
    dataset: Dataset,
    records: Iterable[Mapping],
    num_copies: int,
) -> None:
    """Write a Parquet dataset with each record repeated consecutively, so it compresses to a very small file."""
    repeated_df = make_df(spark, dataset.raw_types, records).selectExpr(
        "*", f"explode(sequence(1, {num_copies})) AS copy"
    )
    repeated_df.drop("copy").coalesce(1).write.parquet(
        f"{data_dir}/{dataset.name}.parquet"
    )


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect a DataFrame or Arrow table as plain tuples, preserving row order."""
    arrow_table = table if isinstance(table, pa.Table) else table.toArrow()
    return list(
        zip(*(column.to_pylist() for column in arrow_table.columns), strict=True)
    )


def count_shuffled_rows(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the total number of shuffle records written."""
    return sum(
        _collect_stage_metric(spark, action, lambda stage: stage.shuffleWriteRecords())
    )


def count_max_stage_tasks(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run the action and return the highest number of completed tasks in any of its stages."""
    return max(
        _collect_stage_metric(spark, action, lambda stage: stage.numCompleteTasks())
    )


def _collect_stage_metric(
    spark: SparkSession,
    action: Callable[[], object],
    get_metric: Callable[[object], int],
) -> list[int]:
    context = spark.sparkContext._jsc.sc()
    gateway = spark.sparkContext._gateway

    def get_recent_stage_metrics() -> dict[int, int]:
        context.listenerBus().waitUntilEmpty()
        no_quantiles = gateway.new_array(gateway.jvm.double, 0)
        stages = (
            context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .take(300)
        )
        return {
            stage.stageId(): get_metric(stage)
            for stage in map(stages.apply, range(stages.size()))
        }

    last_stage_id = max(get_recent_stage_metrics(), default=-1)
    action()
    return [
        value
        for stage_id, value in get_recent_stage_metrics().items()
        if stage_id > last_stage_id
    ]


def run_duckdb_query(data_dir: str, statement: str) -> pa.Table:
    """Run a self-contained SQL statement in DuckDB against the Parquet datasets in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for dataset in ALL_DATASETS:
            path = f"{data_dir}/{dataset.name}.parquet"
            connection.read_parquet(
                f"{path}/*.parquet" if os.path.isdir(path) else path
            ).create_view(dataset.name)
        return connection.sql(statement).to_arrow_table()


def fetch_sql_rows(data_dir: str, statement: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may reference the library's SQL definitions by name."""
    return collect_rows(run_duckdb_query(data_dir, prepend_definitions(statement)))


def assert_rows_equal(
    actual: DataFrame | Sequence[tuple],
    expected: Iterable[tuple],
    ordered: bool = False,
) -> None:
    """Assert that the rows are equal, comparing doubles to nine digits."""
    actual_rows = list(actual) if isinstance(actual, Sequence) else collect_rows(actual)
    expected_rows = list(expected)
    if not ordered:
        actual_rows.sort(key=_sort_key)
        expected_rows.sort(key=_sort_key)
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if not _rows_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(expected_rows)} rows differ (found, wanted): {mismatches[:3]}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, wanted {len(expected_rows)}"


def assert_matches_sql(actual: pa.Table, data_dir: str, statement: str) -> None:
    """Assert that a result matches a DuckDB query's schema and rows, and its row order if the query is sorted."""
    expected = run_duckdb_query(data_dir, statement)
    assert _column_types(actual) == _column_types(expected)
    ordered = "\nORDER BY" in statement.rpartition("result AS (")[2]
    assert_rows_equal(collect_rows(actual), collect_rows(expected), ordered)


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _sort_key(row: tuple) -> list:
    return [
        (
            (0, 0)
            if cell is None
            else (1, float(f"{cell:.9g}") if isinstance(cell, float) else cell)
        )
        for cell in row
    ]


def _rows_equal(actual: tuple, expected: tuple) -> bool:
    def values_equal(a: object, b: object) -> bool:
        if isinstance(a, float) and isinstance(b, float | int):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) and (
                abs(a - b) < 1e-3 or abs(a) > 1e10
            )
        return a == b

    return actual == expected or (
        len(actual) == len(expected) and all(map(values_equal, actual, expected))
    )
