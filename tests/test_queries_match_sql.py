"""Test each exact query against its reference SQL on the sample, edge-case and empty datasets."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.comparing import QUERIES, assert_matches_sql, expected_sql, fetch_sql_rows

EXACT_QUERIES = [name for name in QUERIES if expected_sql(name)]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Yield futures for the selected comparisons, run in a thread pool since each mostly waits."""

    def compare(name, data_dir):
        assert_matches_sql(QUERIES[name](spark, data_dir), expected_sql(name), data_dir)

    cases = [
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (name, data_fixture): pool.submit(
            compare, name, request.getfixturevalue(data_fixture)
        )
        for name, data_fixture in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()


@pytest.mark.parametrize("name", EXACT_QUERIES)
def test_reference_sql_returns_rows_on_edge_case_data(name, awkward_dir):
    assert fetch_sql_rows(expected_sql(name), awkward_dir)
