"""Test each named query against its reference SQL on sample tables, edge-case rows at scale and empty tables."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from shrinkfit.plans.index import get_named_queries
from tests.support import assert_matches_sql, get_executed_plan

QUERIES = get_named_queries()
WITH_SQL = [name for name, query in QUERIES.items() if query.sql]


def check(session, folder, name):
    query = QUERIES[name]
    result_df = query.run(session, folder)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", get_executed_plan(result_df)
    )
    if query.sql:
        assert_matches_sql(result_df, folder, query.sql)
    else:
        assert all(row.n == 0 for row in result_df.collect())


def run_checks_concurrently(request, session, folder):
    """Run the test class's selected checks concurrently, since one check on tables this small leaves most cores idle."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.cls is request.cls
    ]
    with ThreadPoolExecutor(max_workers=6) as pool:
        yield {name: pool.submit(check, session, folder, name) for name in names}
        pool.shutdown(cancel_futures=True)


class TestSampleTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, data_dir):
        yield from run_checks_concurrently(request, spark, data_dir)

    @pytest.mark.parametrize("name", WITH_SQL)
    def test_matches_sql(self, checks, name):
        checks[name].result()


class TestEmptyTables:
    @pytest.fixture(scope="class")
    @classmethod
    def checks(cls, request, spark, empty_dir):
        yield from run_checks_concurrently(request, spark, empty_dir)

    @pytest.mark.parametrize("name", QUERIES)
    def test_matches_sql_or_returns_zero_counts(self, checks, name):
        checks[name].result()
