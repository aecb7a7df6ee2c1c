"""Tests that every query with a reference SQL statement returns the same rows as that statement.

Each query runs on the sample tables, on empty tables, and on dirty tables with Spark configured
to plan them as large tables.
"""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from cellcast.catalog import all_queries
from cellcast.plans import sql
from tests.support import (
    LARGE_TABLE_CONF,
    assert_matches_sql,
    assert_same_rows,
    physical_plan,
    settings,
)

QUERIES = all_queries()
CONF_BY_DATASET = {"small_data": {}, "empty_data": {}, "untidy_data": LARGE_TABLE_CONF}


@pytest.fixture(scope="module", params=CONF_BY_DATASET)
def outcomes(request, spark):
    """Return a future per selected query. The checks are latency-bound, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    test_items = (
        item for item in request.session.items if "outcomes" in item.fixturenames
    )
    query_names = sorted({item.callspec.params["name"] for item in test_items})

    def check_query(name):
        result_df = QUERIES[name](spark, data_dir)
        assert not re.search(
            "Cartesian|NestedLoop|EvalPython", physical_plan(result_df)
        )
        assert_matches_sql(result_df, data_dir, sql.load_statement(name))

    with settings(spark, CONF_BY_DATASET[request.param]), ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check_query, name) for name in query_names}


@pytest.mark.parametrize(
    "other",
    [
        [],
        [(1, 0.5000001)],
        [(1, None)],
        [(1.0, 0.5)],
        [(1, float("nan"))],
        [(1, 0.5)] * 2,
    ],
)
def test_assert_same_rows_detects_mismatches(other):
    with pytest.raises(AssertionError):
        assert_same_rows([(1, 0.5)], other)
