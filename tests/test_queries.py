"""Test queries against their SQL definitions on sample data, edge cases, a loaded warehouse and empty input."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from fundloom.catalog import QUERIES
from fundloom.definitions import get_sql_definition
from fundloom.plans import queries as plans
from fundloom.warehouse.load import load_tables
from fundloom.warehouse.schema import TABLES
from fundloom.warehouse.zones import RawZone, Warehouse
from tests.support import assert_matches_sql

QUERIES_WITH_SQL = [
    name for name, query in QUERIES.items() if get_sql_definition(query)
]
QUERIES_REQUIRING_CSV = (
    "csv_schema_inference",
    "narrow_type_check",
    "ingest_narrow_types",
)
QUERIES_REQUIRING_DELIVERY = (
    "expense_vs_return",
    "warehouse_reports_run",
    "exploratory_analysis_run",
)
STORED_TABLE_QUERIES = [
    name
    for name in QUERIES_WITH_SQL
    if hasattr(plans, name) and name not in QUERIES_REQUIRING_DELIVERY
]

# These queries return one row per rule, key, day or report even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "calendar_activity": 1826,
    "constraint_violations": 30,
    "foreign_key_orphans": 9,
    "cleaning_audit": 19,
    "dataset_code_check": 11,
    "warehouse_reports_run": 10,
    "exploratory_analysis_run": 16,
}


@pytest.fixture(scope="class")
def results(request, spark, folder):
    """Return a future per selected query in the class. Small queries are latency-bound, so they run concurrently."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, folder).toArrow(), QUERIES[name]
            )
            for name in names
        }


class TestLoadedWarehouse:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, spark, awkward_dir, tmp_path_factory):
        warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
        load_tables(TABLES, RawZone(spark, awkward_dir), None, warehouse)
        return warehouse.folder

    @pytest.mark.parametrize(
        "name", [*STORED_TABLE_QUERIES, "foreign_key_orphans", "nav_price_spikes"]
    )
    def test_query_matches_sql_on_raw_delivery(self, name, results, awkward_dir):
        assert_matches_sql(
            results[name].result(), awkward_dir, get_sql_definition(QUERIES[name])
        )


class TestEmptyDelivery:
    @pytest.fixture(scope="class")
    @classmethod
    def folder(cls, empty_dir):
        return empty_dir

    @pytest.mark.parametrize(
        "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_CSV]
    )
    def test_query_handles_empty_input(self, name, results):
        assert len(results[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
