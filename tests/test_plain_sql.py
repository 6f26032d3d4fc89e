"""Test each query against its plain SQL equivalent on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import assert_same_rows, run_sql, collect_tuples
from threadtally.catalog import QUERIES
from threadtally.plain_sql import load_plain_sql

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if load_plain_sql(query)]
QUERIES_WITHOUT_SQL = [name for name in QUERIES if name not in QUERIES_WITH_SQL]


@pytest.fixture(scope="module")
def results(request, spark):
    """Map each selected test case to a future. The jobs are small, so they run concurrently."""

    def run_query(name, data_dir):
        df = QUERIES[name](spark, data_dir)
        return df.columns, collect_tuples(df)

    items = [item for item in request.session.items if item.module is request.module]
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"]) for item in items
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (name, data): pool.submit(run_query, name, request.getfixturevalue(data))
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_plain_sql(results, request, name, data):
    columns, rows = results[name, data].result()
    expected_columns, expected = run_sql(
        request.getfixturevalue(data), load_plain_sql(QUERIES[name])
    )
    assert columns == expected_columns
    assert_same_rows(rows, expected)
    assert (
        rows or data != "awkward_dir"
    ), "the awkward tables should exercise every query"


@pytest.mark.parametrize("data", ["awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES_WITHOUT_SQL)
def test_query_without_sql_returns_rows_unless_input_is_empty(results, name, data):
    _, rows = results[name, data].result()
    assert bool(rows) == (data != "empty_dir")
