"""Test that queries match their DuckDB reference SQL, where available, and that all queries handle empty tables."""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module
from importlib.util import find_spec

import pytest

from commentlens.plans import all_queries
from tests.helpers import assert_arrow_rows_equal, run_duckdb_query

QUERIES = all_queries()


def get_reference_sql(name):
    module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(module), name.upper(), None)
        if find_spec(module)
        else None
    )


@pytest.fixture(scope="module")
def finished_runs():
    return {}


@pytest.fixture
def result_of(spark, request, finished_runs):
    """Return a query result getter. Small queries are latency-bound, so all selected ones run concurrently on first use."""

    def run_query(name, data_dir):
        return QUERIES[name](spark, data_dir).toArrow()

    def get_result(name, data_dir):
        if data_dir not in finished_runs:
            cases = [
                item
                for item in request.session.items
                if item.function is request.function
            ]
            query_names = dict.fromkeys(case.callspec.params["name"] for case in cases)
            with ThreadPoolExecutor(4) as pool:
                finished_runs[data_dir] = {
                    query_name: pool.submit(run_query, query_name, data_dir)
                    for query_name in query_names
                }
        return finished_runs[data_dir][name].result()

    return get_result


@pytest.mark.parametrize("name", [name for name in QUERIES if get_reference_sql(name)])
def test_query_matches_sql(result_of, data_dir, name):
    expected = run_duckdb_query(data_dir, get_reference_sql(name))
    assert expected
    assert_arrow_rows_equal(result_of(name, data_dir), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(result_of, empty_dir, name):
    result = result_of(name, empty_dir)
    if get_reference_sql(name):
        assert_arrow_rows_equal(
            result, run_duckdb_query(empty_dir, get_reference_sql(name))
        )
    else:
        # Only summary queries return rows for empty input, and their counts must be zero.
        assert all(
            row.get("n_values") == 0 or row.get("n_loaded") == 0
            for row in result.to_pylist()
        )
