"""Tests that compare built-in queries with their independent reference SQL and check their physical plans."""

import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from unittest.mock import patch

import pytest

from luxfield.plans.directory import discover_queries
from luxfield.plans.expected import load_expected_sql, list_queries_with_sql
from tests.support import add_seconds, assert_same_rows, connect_duckdb, write_tables

# Config key naming the query a session runs. Streaming queries propagate it to their micro-batch sessions.
WATCHED_QUERY_KEY = "test.watchedQuery"


def get_physical_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def plans(spark):
    """Capture the physical plan of every write per watched query, including intermediate tables and micro-batches."""
    plans_by_query = defaultdict(list)
    original_write = type(spark.range(0)).write.fget

    def record_and_write(df):
        if name := df.sparkSession.conf.get(WATCHED_QUERY_KEY, None):
            plans_by_query[name].append(get_physical_plan(df))
        return original_write(df)

    with patch.object(type(spark.range(0)), "write", property(record_and_write)):
        yield plans_by_query


@pytest.fixture(scope="module")
def results(spark, plans, request):
    """Yield a result future per selected test case. Queries run concurrently, as one small query leaves most cores idle.

    Queries on the edge-case tables (`awkward_dir`) run with automatic broadcast joins disabled and their plans captured.
    """

    def run_query(name, dataset_fixture, data_dir):
        if dataset_fixture != "awkward_dir":
            return discover_queries()[name](spark, data_dir).toArrow()
        session = spark.newSession()
        session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        session.conf.set(WATCHED_QUERY_KEY, name)
        df = discover_queries()[name](session, data_dir)
        plans[name].append(get_physical_plan(df))
        return df.toArrow()

    selected_tests = (
        item for item in request.session.items if "results" in item.fixturenames
    )
    cases = dict.fromkeys(
        (item.callspec.params["name"], item.callspec.params["tables"])
        for item in selected_tests
    )
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_query, *case, request.getfixturevalue(case[1]))
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", list_queries_with_sql())
@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
def test_query_matches_reference_sql(results, request, name, tables):
    expected = (
        connect_duckdb(request.getfixturevalue(tables))
        .sql(load_expected_sql(name))
        .to_arrow_table()
    )
    assert_same_rows(results[name, tables].result(), expected)
    assert expected.num_rows or tables == "empty_dir"


@pytest.mark.parametrize("name", discover_queries())
@pytest.mark.parametrize("tables", ["awkward_dir"])
def test_plans_avoid_broadcasts_cross_joins_and_single_partition_windows(
    results, plans, name, tables
):
    results[name, tables].result()
    for plan in plans[name]:
        assert not re.search("Broadcast|CartesianProduct|BatchEvalPython", plan)
        assert not re.search(r"Window.*\n.*Sort.*\n.*SinglePartition", plan)


@pytest.mark.parametrize(
    "name", sorted(set(discover_queries()) - set(list_queries_with_sql()))
)
def test_estimates_and_models_return_no_rows_for_empty_input(spark, empty_dir, name):
    assert discover_queries()[name](spark, empty_dir).collect() == []


@pytest.mark.parametrize(
    "name",
    ["chart_day_axes", "daily_light_exposure", "heatmap_raster", "shade_episodes"],
)
def test_query_handles_extreme_levels(spark, awkward, tmp_path, name):
    levels = {"a": 2**63 - 1, "A": 2**63 - 1, "a ": -(2**63)}
    docs = [
        (sensor, add_seconds(seconds), level, "yard")
        for sensor, level in levels.items()
        for seconds in (0, 900)
    ]
    assert discover_queries()[name](
        spark, write_tables(tmp_path, awkward | {"level_docs": docs})
    ).collect()
