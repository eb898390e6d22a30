"""Test queries and stored tables against their reference SQL definitions, on sample and edge-case data."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from spinledger.cli import QUERIES
from spinledger.errors import LoadError
from spinledger.plans.refresh import raise_on_failure, refresh
from spinledger.plans.reporting import refresh_reports
from spinledger.runtime.session import map_concurrently
from spinledger.schemas import (
    LOAD_TIME_COLUMN,
    SALES_LOAD_TIME_COLUMN,
    get_layer_tables,
)
from spinledger.sources.inputs import read_rules
from spinledger.storage.warehouse import Warehouse
from tests.support.definitions import SQL_DEFINITIONS, assert_matches_definition

DEFINITIONS = {name: name for name in QUERIES if name in SQL_DEFINITIONS} | {
    "parse_files_with": "statement_preambles",
    "load_rules": "rule_summary",
    "custom_models": "sales_counts",
    "refresh_warehouse": "warehouse_sizes",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir):
    """Run the selected comparisons in a thread pool, because a single small query leaves most cores idle."""

    def compare_query(query):
        assert_matches_definition(
            QUERIES[query](spark, data_dir), data_dir, DEFINITIONS[query]
        )

    selected = [
        test.callspec.params["query"]
        for test in request.session.items
        if "comparisons" in test.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        query: pool.submit(compare_query, query) for query in dict.fromkeys(selected)
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", DEFINITIONS)
def test_query_matches_sql_definition(comparisons, query):
    comparisons[query].result()


@pytest.mark.parametrize("query", ["silver_cycles", "dim_customers"])
def test_strict_load_fails_on_invalid_rows(spark, odd_dir, query):
    with pytest.raises(LoadError, match=query):
        QUERIES[query](spark, odd_dir, strict=True)


def test_stored_tables_and_reports_match_sql_definitions(spark, odd_dir):
    warehouse = Warehouse.working_copy(spark, odd_dir)
    raise_on_failure(refresh(warehouse, read_rules(spark, odd_dir)))
    reports = {
        name: warehouse.result("reports", name) for name in refresh_reports(warehouse)
    }
    assert set(reports) == {
        name for name, query in QUERIES.items() if ".reports." in query.__module__
    }
    tables = reports | {
        name: warehouse.table(name)
        for name in get_layer_tables("silver") + get_layer_tables("gold")
    }

    def compare_table(name):
        assert_matches_definition(
            tables[name].read().drop(LOAD_TIME_COLUMN, SALES_LOAD_TIME_COLUMN),
            odd_dir,
            name,
        )

    map_concurrently(spark, compare_table, tables.keys() & SQL_DEFINITIONS.keys())
