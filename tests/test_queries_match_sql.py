"""Check each query that has a reference SQL implementation against it on realistic, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from holdfast.queries.catalog import QUERIES
from holdfast.queries.sql import has_sql, load_sql
from tests.compare import assert_same_table, connect_duckdb


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future per selected case. Queries run concurrently because each uses only one core on small tables."""

    def run_query(name, folder):
        return QUERIES[name](spark, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if has_sql(name)])
def test_query_matches_reference_sql(results, request, name, tables):
    expected = (
        connect_duckdb(request.getfixturevalue(tables))
        .sql(load_sql(name))
        .to_arrow_table()
    )
    assert_same_table(results[name, tables].result(), expected)
