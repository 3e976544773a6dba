"""Check every exact query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from riskframe.session import temporary_settings
from tests.exact_queries import EXACT_QUERIES
from tests.support import assert_matches_sql


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, as each mostly waits. The time zone is deliberately not UTC."""

    def assert_query_matches_sql(query, input_dir):
        assert_matches_sql(query(spark, input_dir), input_dir, EXACT_QUERIES[query])

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    with temporary_settings(
        spark, {"spark.sql.session.timeZone": "America/New_York"}
    ), ThreadPoolExecutor(6) as pool:
        yield {
            (case["query"], case["tables"]): pool.submit(
                assert_query_matches_sql,
                case["query"],
                request.getfixturevalue(case["tables"]),
            )
            for case in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("query", EXACT_QUERIES)
@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
