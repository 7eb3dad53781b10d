"""Compare every query that can be expressed in SQL with its reference SQL, run in DuckDB.

On inputs this small a query spends most of its time waiting, so each test class runs its
queries concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from latewing import catalog
from tests.support import LARGE_SCALE_CONF, assert_same_rows, run_sql, session_settings

SQL_REFERENCE_CASES = [
    pytest.param(query, sql, id=name)
    for area in catalog.AREAS
    for name, query in catalog.get_area_queries(area).items()
    if (sql := getattr(import_module(f"latewing.{area}.sql"), name.upper(), None))
]

pytestmark = pytest.mark.parametrize(("query", "sql"), SQL_REFERENCE_CASES)


@pytest.fixture(scope="class")
def outcomes(request, spark):
    """Run the queries for the class's selected tests and map each to its completed future."""
    data_dir = request.getfixturevalue(request.cls.data)
    selected_tests = [item for item in request.session.items if item.cls is request.cls]
    with session_settings(spark, request.cls.settings), ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, data_dir).toArrow(), query
            )
            for query in (item.callspec.params["query"] for item in selected_tests)
        }


class TestOnSampleTables:
    data, settings = "small_data", {}

    def test_matches_reference_sql(self, outcomes, small_data, query, sql):
        assert_same_rows(outcomes[query].result(), run_sql(small_data, sql))


class TestOnAwkwardTables:
    data, settings = "awkward", {}

    def test_matches_reference_sql(self, outcomes, awkward, query, sql):
        expected = run_sql(awkward, sql)
        assert expected.num_rows > 0
        assert_same_rows(outcomes[query].result(), expected)


class TestOnAwkwardTablesAsIfTheyWereLarge(TestOnAwkwardTables):
    settings = LARGE_SCALE_CONF


class TestOnEmptyTables:
    data, settings = "empty_data", {}

    def test_matches_reference_sql(self, outcomes, empty_data, query, sql):
        assert_same_rows(outcomes[query].result(), run_sql(empty_data, sql))
