"""Compare each query that has a SQL equivalent with DuckDB, and run all on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from halfstar.queries.registry import QUERIES
from tests.support import NO_BROADCAST, assert_same_rows, run_sql, settings

SQL_BY_QUERY = {
    name: sql
    for name, query in QUERIES.items()
    if (sql := getattr(import_module(f"{query.__module__}_sql"), name.upper(), None))
}


def run_queries_concurrently(spark, data_dir, query_names):
    """Return futures by query name. Small queries mostly wait, so they run in a thread pool."""
    with ThreadPoolExecutor(4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in query_names
        }


@pytest.fixture(scope="module")
def on_small(spark, small):
    return run_queries_concurrently(spark, small, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_odd(spark, odd):
    with settings(spark, NO_BROADCAST):
        return run_queries_concurrently(spark, odd, SQL_BY_QUERY)


@pytest.fixture(scope="module")
def on_empty(spark, empty):
    return run_queries_concurrently(spark, empty, QUERIES)


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_sample_tables(on_small, small, name):
    assert_same_rows(on_small[name].result(), run_sql(small, SQL_BY_QUERY[name]))


@pytest.mark.parametrize("name", SQL_BY_QUERY)
def test_matches_sql_on_edge_case_tables_with_shuffle_joins(on_odd, odd, name):
    assert_same_rows(on_odd[name].result(), run_sql(odd, SQL_BY_QUERY[name]))


@pytest.mark.parametrize("name", QUERIES)
def test_handles_empty_tables(on_empty, empty, name):
    result = on_empty[name].result()
    if name in SQL_BY_QUERY:
        assert_same_rows(result, run_sql(empty, SQL_BY_QUERY[name]))
