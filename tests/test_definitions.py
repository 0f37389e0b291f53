"""Check that every query with a SQL definition returns the same results as that SQL."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from claimflow.catalog import get_all_queries
from claimflow.definitions import list_definitions, load_definition
from tests.compare import assert_matches_sql

QUERIES = {
    name: query
    for name, query in get_all_queries().items()
    if name in list_definitions()
}

# Maps each data directory fixture to the Spark session fixture used to query it.
SESSIONS = {
    "sample_dir": "spark",
    "awkward_dir": "strained_spark",
    "empty_dir": "spark",
}


def compare(session, name, data_dir):
    assert_matches_sql(
        QUERIES[name](session, data_dir), load_definition(name), data_dir
    )


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    futures = {}
    for item in selected_tests:
        name = item.callspec.params["name"]
        folder = item.callspec.params["folder"]
        session, data_dir = map(request.getfixturevalue, (SESSIONS[folder], folder))
        futures[name, folder] = pool.submit(compare, session, name, data_dir)
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("folder", SESSIONS)
def test_query_matches_sql_definition(comparisons, folder, name):
    comparisons[name, folder].result()
