"""Queries with a reference SQL definition must match it exactly, with no Cartesian/nested loop joins or Python UDFs."""

import inspect
import re
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from landfall.queries import all_queries
from tests.support import (
    NO_BROADCAST_SETTINGS,
    NON_UTC_SETTINGS,
    assert_matches_sql,
    physical_plan,
    settings,
)

QUERIES_WITH_SQL = {
    name: (query, sql)
    for name, query in all_queries().items()
    if (sql := getattr(inspect.getmodule(query), f"{name.upper()}_SQL", None))
}

# Maps each export fixture to the session settings used to query it.
SCENARIOS = {
    "export": {},
    "odd_export": NO_BROADCAST_SETTINGS | NON_UTC_SETTINGS,
    "empty_export": {},
}


@pytest.fixture(scope="module", params=SCENARIOS)
def comparisons(request, spark) -> dict[str, Future]:
    """Return a completed comparison future per selected query. Small queries mostly wait, so they run concurrently."""
    data_dir = request.getfixturevalue(request.param)
    selected = {
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    }

    def check_query(query, sql):
        result = query(spark, data_dir)
        assert not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", physical_plan(result)
        )
        assert_matches_sql(result, sql, data_dir)

    with settings(spark, SCENARIOS[request.param]), ThreadPoolExecutor(8) as pool:
        return {
            name: pool.submit(check_query, *QUERIES_WITH_SQL[name])
            for name in sorted(selected, reverse=True)
        }


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql(comparisons, name):
    comparisons[name].result()
