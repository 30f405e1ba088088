"""Test CSV I/O, deliveries, merge tables and scratch directories."""

from math import inf
from pathlib import Path
from types import SimpleNamespace

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from fundloom.sources import csv, scratch
from fundloom.sources.datasets import NAV_HISTORY, as_ddl
from fundloom.sources.delivery import Delivery
from fundloom.sources.files import CommitLog
from fundloom.sources.merge_table import MergeTable
from fundloom.sources.parquet import literal_table
from tests.support import assert_rows_equal, collect_rows

COLUMN_TYPES = {"first": "string", "number": "double", "last": "string"}

# Generate strings from characters that need special handling in CSV.
texts = st.none() | st.text(" \t\r\n,\"'\\#aé\N{ROCKET}\N{NO-BREAK SPACE}", max_size=6)


@settings(max_examples=10, deadline=None, database=None, derandomize=True)
@given(
    rows=st.lists(
        st.tuples(texts, st.none() | st.floats(allow_nan=False), texts),
        min_size=40,
        max_size=80,
    )
)
@example(
    rows=[
        (None, None, None),
        ("", inf, ""),
        ("NA", 1e-320, "null"),
        ("a\r\nb", 0.1, '"'),
        ("\r", 1.0, "\n"),
    ]
)
@example(rows=[])
def test_csv_round_trip_preserves_values(spark, tmp_path_factory, rows):
    path = str(tmp_path_factory.mktemp("csv"))
    csv.write(literal_table(spark, rows, as_ddl(COLUMN_TYPES)), path)
    assert sorted(
        collect_rows(csv.read_typed(spark, path, COLUMN_TYPES)), key=repr
    ) == sorted(rows, key=repr)


def test_csv_columns_are_resolved_by_header(spark, tmp_path):
    lines = "\N{ZERO WIDTH NO-BREAK SPACE}nav,note,date,amfi_code\r\n1.5,x,NA, 7 \r\nN/A,,,500.0\r\nabc,,y,1.5\r\n"
    (tmp_path / "2_nav_history.csv").write_bytes(lines.encode())
    actual_df = Delivery(spark, str(tmp_path)).read(NAV_HISTORY)
    assert_rows_equal(actual_df, [(7, "NA", 1.5), (500, None, None), (None, "y", None)])


def test_csv_missing_declared_column_is_rejected(spark, tmp_path):
    (tmp_path / "nav_history.csv").write_text("amfi_code,date\n1,2024-01-01\n")
    with pytest.raises(csv.MissingColumnsError, match="nav"):
        Delivery(spark, str(tmp_path)).read(NAV_HISTORY)


def test_part_files_with_mismatched_headers_are_rejected(spark, tmp_path):
    (tmp_path / "one.csv").write_text("a,b\n1,2\n")
    (tmp_path / "two.csv").write_text("b,a\n2,1\n")
    with pytest.raises(Py4JJavaError, match="header"):
        csv.read_text(spark, str(tmp_path)).collect()


@pytest.mark.parametrize(
    ("text", "is_split"), [('say "a,b"', True), ("two\nlines", False)]
)
def test_csv_is_splittable_unless_fields_are_multiline(
    spark, setting, tmp_path, caplog, text, is_split
):
    setting("spark.sql.files.maxPartitionBytes", "1000")
    rows = [(text, float(number), "") for number in range(300)]
    csv.write(
        literal_table(spark, rows, as_ddl(COLUMN_TYPES)).coalesce(1), str(tmp_path)
    )
    actual_df = csv.read_typed(spark, str(tmp_path), COLUMN_TYPES)
    assert_rows_equal(actual_df, rows)
    assert (actual_df.rdd.getNumPartitions() > 1) == is_split
    assert ("single task" in caplog.text) != is_split


@pytest.mark.parametrize("split_bytes", ["6", "128m"])
@pytest.mark.parametrize(
    "content", [b"a,b\n1,x\r\n2,y\r\n", b"a,b\r\n1,x\n2,y\n", b"a,b\n1,x\n   \n2,y\n"]
)
def test_mixed_line_endings_and_blank_lines_parse_at_any_split_size(
    spark, setting, tmp_path, content, split_bytes
):
    setting("spark.sql.files.maxPartitionBytes", split_bytes)
    (tmp_path / "any.csv").write_bytes(content)
    assert_rows_equal(csv.read_text(spark, str(tmp_path)), [("1", "x"), ("2", "y")])


def test_malformed_row_is_rejected_regardless_of_selected_columns(spark, tmp_path):
    (tmp_path / "any.csv").write_text("a,b\n1,2,3\n")
    with pytest.raises(Py4JJavaError, match="MALFORMED"):
        csv.read_text(spark, str(tmp_path)).select("a").collect()


def test_commit_log_returns_latest_commit(spark, tmp_path):
    log = CommitLog(spark, str(tmp_path))
    for number in range(18):
        assert log.latest() == ({"number": number - 1} if number else None)
        log.commit({"number": number})


class TestMergeTable:
    @pytest.fixture
    def table(self, spark, tmp_path):
        table = MergeTable(
            spark, str(tmp_path), "key int, total bigint", F.floor(F.col("key") / 10)
        )
        table.replace(literal_table(spark, [(1, 1), (2, 1), (11, 1)], table.ddl))
        return table

    @staticmethod
    def add(table, rows, batch_id=None):
        def sum_by_key(stored_df, incoming_df):
            return (
                stored_df.union(incoming_df)
                .groupBy("key")
                .agg(F.sum("total").alias("total"))
            )

        table.merge(literal_table(table.spark, rows, table.ddl), sum_by_key, batch_id)

    def test_merge_rewrites_only_affected_partitions_and_reuses_storage(self, table):
        unaffected_files = set(Path(table.path).glob("part=1/*/*"))
        for _ in range(3):
            self.add(table, [(1, 5), (25, 1)])
        assert_rows_equal(table.read(), [(1, 16), (2, 1), (11, 1), (25, 3)])
        assert set(Path(table.path).glob("part=1/*/*")) == unaffected_files
        assert len(list(Path(table.path).glob("part=0/*/*.parquet"))) == 2

    def test_merge_is_atomic_and_replay_is_idempotent(self, table, stop_before_commit):
        stop_before_commit()
        with pytest.raises(InterruptedError):
            self.add(table, [(1, 5), (25, 1)], batch_id=0)
        assert_rows_equal(table.read(), [(1, 1), (2, 1), (11, 1)])
        for _ in range(2):
            self.add(table, [(1, 5), (25, 1)], batch_id=0)
        assert_rows_equal(table.read(), [(1, 6), (2, 1), (11, 1), (25, 1)])

    def test_rewrite_can_empty_a_partition(self, table):
        table.rewrite({0}, table.read({0}).filter(F.col("total") < 0))
        assert_rows_equal(table.read(), [(11, 1)])


def test_temporary_folder_is_created_in_shared_folder_and_removed_on_error(spark):
    with pytest.raises(KeyError), scratch.temporary_folder(spark, "test") as folder:
        temp_dir = Path(folder.removeprefix("file:"))
        assert temp_dir.is_dir() and folder.startswith(scratch.get_shared_folder(spark))
        raise KeyError
    assert temp_dir.parent.is_dir() and not temp_dir.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_shared_folder_has_no_local_fallback_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch.get_shared_folder(session)
