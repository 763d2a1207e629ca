"""Compare each query with its reference SQL, where it has one, on the sample, edge-case and empty lakes."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from eodlake.queries import find_queries, sql
from tests.comparison import assert_matches_sql

QUERIES = find_queries()


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Provide a future for each selected comparison. Small queries are latency-bound, so they run concurrently."""

    def compare(name, data_dir):
        assert_matches_sql(
            QUERIES[name](spark, data_dir), data_dir, sql.statement(name)
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            compare, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample_lake", "odd_lake", "empty_lake"])
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(comparisons, name, tables):
    comparisons[name, tables].result()
