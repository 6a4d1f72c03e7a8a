"""Compare each query that has a SQL equivalent against its reference SQL."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from sheetfold.queries import get_named_queries
from tests.support.compare import assert_frame_equal, run_sql

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def check(spark, name, folder):
    expected = run_sql(folder, STATEMENTS[name])
    assert_frame_equal(QUERIES[name](spark, folder), expected)
    return expected


def check_queries_concurrently(request, spark, folder):
    """Check the queries of all selected tests that use the requesting fixture.

    Checks run concurrently because a single query leaves cores idle.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    query_names = [test.callspec.params["name"] for test in tests]
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(check, spark, name, folder) for name in query_names}


@pytest.fixture(scope="module")
def odd_checks(request, spark, odd_tables):
    return check_queries_concurrently(request, spark, odd_tables)


@pytest.fixture(scope="module")
def empty_checks(request, spark, empty_tables):
    return check_queries_concurrently(request, spark, empty_tables)


@pytest.mark.parametrize("name", STATEMENTS)
def test_matches_sql_on_edge_cases(odd_checks, name):
    assert len(odd_checks[name].result()) > 0


@pytest.mark.parametrize(
    "name",
    [
        "consolidated_report",
        "search_by_names",
        "custom_catalog_report",
        "order_history",
    ],
)
def test_matches_sql_on_realistic_data_with_many_partitions(
    spark, small_tables, many_partitions, name
):
    assert len(check(spark, name, small_tables)) > 0


@pytest.mark.parametrize(
    "name",
    """
    catalog_change_impact discover_workbooks field_completeness identity_clusters
    load_name_requests placeholder_keys rollback_deliveries search_per_request_list
    streaming_ingest streaming_request_lookup streaming_result_matching write_report
    """.split(),
)
def test_matches_sql_on_empty_tables(empty_checks, name):
    empty_checks[name].result()
