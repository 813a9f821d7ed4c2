"""Test that each query with a SQL definition matches the result of running that SQL in DuckDB."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from closebook.catalog import QUERIES
from closebook.definitions import get_definition_file
from tests.comparing import assert_matches_definition

QUERIES_WITH_DEFINITIONS = [
    query for query in QUERIES if get_definition_file(query).is_file()
]


@pytest.fixture(scope="module")
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single query on small tables leaves most cores idle."""

    def compare(query, data_dir):
        assert_matches_definition(query(spark, data_dir), query, data_dir)

    selected_params = [
        item.callspec.params
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    cases = [(params["query"], params["tables"]) for params in selected_params]
    pool = ThreadPoolExecutor(6)
    yield {
        (query, tables): pool.submit(compare, query, request.getfixturevalue(tables))
        for query, tables in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "dirty", "empty"])
@pytest.mark.parametrize("query", QUERIES_WITH_DEFINITIONS)
def test_query_matches_sql_definition(comparisons, query, tables):
    comparisons[query, tables].result()
