"""Test that every query with a reference SQL statement returns the same rows as that statement.

Each query runs on the sample tables, then on edge-case data with automatic broadcast joins
disabled and a non-UTC session time zone.
"""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from equipanel.cli import discover_queries
from tests.comparison import assert_tables_equal, run_sql

QUERIES = discover_queries()
SQL_STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}
SPARK_CONF_BY_FIXTURE = {
    "sample_tables": {},
    "awkward_tables": {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.session.timeZone": "Asia/Tokyo",
    },
}


@pytest.fixture(scope="module", params=SPARK_CONF_BY_FIXTURE)
def outcomes(request, spark):
    """Map each selected query name to a future of its Spark and reference SQL results.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    tables = request.getfixturevalue(request.param)
    session = spark.newSession()
    for key, value in SPARK_CONF_BY_FIXTURE[request.param].items():
        session.conf.set(key, value)

    def run_query_and_sql(name):
        return QUERIES[name](session, tables).toArrow(), run_sql(
            SQL_STATEMENTS[name], tables
        )

    selected_tests = [
        item for item in request.session.items if item.module is request.module
    ]
    query_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_query_and_sql, name) for name in query_names}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL_STATEMENTS)
def test_query_matches_reference_sql(outcomes, name):
    actual, expected = outcomes[name].result()
    assert expected.num_rows > 0
    assert_tables_equal(actual, expected)
