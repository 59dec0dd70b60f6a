"""Tests for every catalog query against its reference SQL.

A query on a few rows leaves most cores idle, so all queries selected for a test are submitted
concurrently, each in its own session, and each test case waits for its own result.
"""

import math
import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.awkward_data import write_dataset
from tests.support import (
    assert_matches_sql,
    dataset,
    physical_plan,
    collect_sorted_rows,
)
from tripmill.catalog import discover_queries, get_reference_sql
from tripmill.operators.split_window import SLICE_ROWS_SETTING

QUERIES = discover_queries()
QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Treat keys with more than two rows as hot, disable auto-broadcast, and use a time zone with DST.
ADVERSE_SETTINGS = {
    SLICE_ROWS_SETTING: 2,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.session.timeZone": "America/New_York",
}

SLOW_OPERATORS = "CartesianProduct|NestedLoopJoin|EvalPython"

# These queries report on a fixed set of runs or outputs, so they return rows even for empty input.
EMPTY_INPUT_ROW_COUNTS = {
    "approx_distinct_by_run": 4,
    "daily_run": 20,
    "daily_run_restart": 4,
    "volume_by_run": 5,
}


def submit_queries(request, spark, data_dir, settings):
    """Yield futures, keyed by query name, for the selected tests that use the calling fixture."""

    def run_query(name):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        result_df = QUERIES[name](session, data_dir)
        assert not re.search(SLOW_OPERATORS, physical_plan(result_df))
        return result_df.toArrow()

    cases = [
        case
        for case in request.session.items
        if request.fixturename in case.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=6)
    yield {
        name: pool.submit(run_query, name)
        for name in (c.callspec.params["name"] for c in cases)
    }
    pool.shutdown(cancel_futures=True)


@pytest.fixture(scope="module")
def awkward_dir(tmp_path_factory):
    return write_dataset(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="module")
def on_given(request, spark):
    yield from submit_queries(request, spark, dataset("sf0.01"), {})


@pytest.fixture(scope="module")
def on_awkward(request, spark, awkward_dir):
    yield from submit_queries(request, spark, awkward_dir, ADVERSE_SETTINGS)


@pytest.fixture(scope="module")
def on_empty(request, spark, tmp_path_factory):
    empty_dir = write_dataset(tmp_path_factory.mktemp("empty"), empty=True)
    yield from submit_queries(request, spark, empty_dir, {})


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_dataset(on_given, name):
    assert_matches_sql(
        on_given[name].result(), get_reference_sql(QUERIES[name]), dataset("sf0.01")
    )


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_edge_cases_with_hot_keys_and_daylight_saving(
    on_awkward, awkward_dir, name
):
    result = on_awkward[name].result()
    if name in QUERIES_WITH_SQL:
        assert_matches_sql(result, get_reference_sql(QUERIES[name]), awkward_dir)
    else:
        float_values = [
            value
            for row in collect_sorted_rows(result)
            for value in row
            if isinstance(value, float)
        ]
        assert all(map(math.isfinite, float_values))


@pytest.mark.parametrize("name", QUERIES)
def test_query_handles_empty_tables(on_empty, name):
    assert len(on_empty[name].result()) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
