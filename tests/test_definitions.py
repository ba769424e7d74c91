"""Check that every built-in query with a SQL definition returns the same result as that SQL."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from importlib import import_module

import pytest

from assaymart.definitions import get_sql_definition
from tests.support.tables import assert_meets_definition

PACKAGES = ("sources", "plans", "quality", "identity", "clinical", "operations")
QUERIES = [
    query
    for package in PACKAGES
    for _, query in inspect.getmembers(
        import_module(f"assaymart.{package}.queries"), inspect.isfunction
    )
    if query.__module__ == f"assaymart.{package}.queries" and get_sql_definition(query)
]
# These queries each run several refreshes, so on the sample data only refresh_mart is tested as a representative.
MULTI_REFRESH_QUERIES = "merge_cases merge_history rebuild_mart replay_refresh resume_refresh stale_histories".split()
CASES = [(query, "unruly") for query in QUERIES]
CASES += [
    (query, "sample")
    for query in QUERIES
    if query.__name__ not in MULTI_REFRESH_QUERIES
]


@pytest.fixture(scope="module")
def comparisons(request, spark, large_spark, data_dir, unruly_dir):
    """Run the selected comparisons concurrently and yield their futures, since each uses little more than one core."""
    setups = {
        "sample": (spark, str(data_dir / "sf0.001")),
        "unruly": (large_spark, unruly_dir),
    }
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=5)
    yield {
        (case["query"], case["data"]): pool.submit(
            assert_meets_definition, case["query"], *setups[case["data"]]
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    ("query", "data"), CASES, ids=[f"{query.__name__}-{data}" for query, data in CASES]
)
def test_query_matches_sql_definition(comparisons, query, data):
    comparisons[query, data].result()
