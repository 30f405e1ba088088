"""Shared fixtures: a Spark session, and edge-case, empty and CSV deliveries."""

from itertools import count

import pytest

from fundloom.session import build_session
from fundloom.sources import csv
from fundloom.sources.datasets import WAREHOUSE_DATASETS
from fundloom.sources.delivery import Delivery
from fundloom.sources.files import CommitLog
from tests.deliveries import EDGE_CASE_ROWS, write_delivery
from tests.support import sample_dir


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    """The smallest sample delivery, extended with edge-case rows for every rule."""
    return write_delivery(
        tmp_path_factory.mktemp("awkward"),
        EDGE_CASE_ROWS,
        on_top_of=sample_dir("sf0.001"),
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    """A delivery whose datasets have no rows."""
    return write_delivery(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def awkward_csv_dir(spark, awkward_dir, tmp_path_factory):
    """The edge-case delivery as CSV."""
    folder = tmp_path_factory.mktemp("awkward-csv")
    delivery = Delivery(spark, awkward_dir)
    for dataset in WAREHOUSE_DATASETS:
        csv.write(delivery.read(dataset), f"{folder}/{dataset.name}.csv")
    return str(folder)


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values, and restore them after the test."""
    original_values = {}

    def set_conf(name, value):
        original_values.setdefault(name, spark.conf.get(name))
        spark.conf.set(name, value)

    yield set_conf
    for name, value in original_values.items():
        spark.conf.set(name, value)


@pytest.fixture
def stop_before_commit(monkeypatch):
    """Return a function that makes one later commit fail, simulating a job interrupted after writing its data."""
    original_commit = CommitLog.commit

    def inject_failure(successes=0):
        calls = count()

        def flaky_commit(log, entry):
            if next(calls) == successes:
                raise InterruptedError("stopped on purpose")
            original_commit(log, entry)

        monkeypatch.setattr(CommitLog, "commit", flaky_commit)

    return inject_failure
