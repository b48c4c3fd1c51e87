"""Compare the chunk- and block-based operators with pure-Python reference implementations."""

import math
from collections import Counter, defaultdict
from itertools import pairwise
from random import Random

import pytest
from pyspark.sql.functions import col, desc, lit

from luxfield.operators import joins, ranking, sequences
from luxfield.operators.components import connected_components
from tests.support import add_seconds, frame, sort_nulls_first, settings, collect_tuples

SERIES_SCHEMA = "key string, time timestamp, value long"


@pytest.fixture(scope="module")
def series():
    """Generate 30 time series, from single-row to dense, with many timestamps on chunk boundaries."""
    rng = Random(1)
    return {
        f"k{n}": [
            (add_seconds(15 * step), rng.choice([1, 1, 1, 1, 2, None]) if n % 5 else 1)
            for step in sorted(rng.sample(range(400), 1 + n * n // 4))
        ]
        for n in range(30)
    }


@pytest.fixture
def rows(spark, series):
    return frame(
        spark,
        SERIES_SCHEMA,
        [(key, *point) for key, points in series.items() for point in points],
    )


@pytest.mark.parametrize("chunk_seconds", [15, 120, 900, 86400])
def test_runs_are_independent_of_chunk_size(rows, series, chunk_seconds):
    expected = []
    for key, points in series.items():
        runs = [[points[0]]]
        for previous, point in pairwise(points):
            if previous[1] == point[1]:
                runs[-1].append(point)
            else:
                runs.append([point])
        next_starts = [run[0][0] for run in runs[1:]] + [None]
        for run, next_start in zip(runs, next_starts, strict=True):
            expected.append(
                (key, run[0][0], run[-1][0], len(run), 3 * len(run), next_start)
            )
    result_df = sequences.find_runs(
        rows.withColumn("three", lit(3)),
        ["key"],
        "time",
        lambda previous, current: previous["value"].eqNullSafe(current["value"]),
        values=["value"],
        sums=["three"],
        keep=col("row_count") > 1,
        chunk_seconds=chunk_seconds,
    )
    result_df = result_df.withColumn("end", col("last.time"))
    actual = collect_tuples(
        result_df, "key", "first.time", "end", "row_count", "three", "next_start"
    )
    assert actual == sort_nulls_first(run for run in expected if run[3] > 1)


@pytest.mark.parametrize("chunk_seconds", [120, 900])
def test_finds_neighbours_across_chunk_boundaries(rows, series, chunk_seconds):
    def find_neighbour_time(time, candidates):
        return next(
            (
                other
                for other, _ in candidates
                if abs((other - time).total_seconds()) <= 60
            ),
            None,
        )

    expected = [
        (
            key,
            time,
            find_neighbour_time(time, points[:n][-1:]),
            find_neighbour_time(time, points[n + 1 : n + 2]),
        )
        for key, points in series.items()
        for n, (time, _) in enumerate(points)
    ]
    result_df = sequences.with_neighbours(
        rows, ["key"], "time", ["value"], 60, chunk_seconds
    )
    assert collect_tuples(
        result_df.selectExpr("key", "time", "previous.time AS a", "next.time AS b")
    ) == sort_nulls_first(expected)


def test_forward_fill_spans_empty_chunks(rows, series):
    expected = []
    for key, points in series.items():
        last_value = None
        for time, value in points:
            last_value = value or last_value
            expected.append((key, time, last_value))
    result_df = sequences.forward_fill(rows, ["key"], "time", "value", chunk_seconds=30)
    assert collect_tuples(result_df, "key", "time", "value") == sort_nulls_first(
        expected
    )


def test_asof_join_preserves_nulls_in_matched_row(spark, rows, series):
    events = [
        (key, add_seconds(seconds))
        for key in (*series, None, "other")
        for seconds in (-1, 0, 0, 601, 3600, 10**8)
    ]
    expected = []
    for key, event_time in events:
        candidates = [point for point in series.get(key, []) if point[0] <= event_time]
        expected.append(
            (key, event_time, *(candidates[-1] if candidates else (None, None)))
        )
    result_df = joins.asof_join(
        frame(spark, "key string, moment timestamp", events),
        rows,
        ["key"],
        "moment",
        "time",
        600,
    )
    assert collect_tuples(result_df) == sort_nulls_first(expected)


def test_expand_periods_returns_one_row_per_member_and_period(spark):
    members = [("large", f"m{n}") for n in range(25)] + [
        ("small", "only"),
        ("idle", "x"),
    ]
    periods = [("large", 1), ("large", 2), ("small", 1), ("empty", 1)]
    result_df = joins.expand_periods_by_member(
        frame(spark, "key string, period int", periods),
        frame(spark, "key string, id string", members),
        "key",
        "id",
        4,
    )
    expected = [
        (key, period, member)
        for key, period in periods
        for member_key, member in members
        if member_key == key
    ]
    assert collect_tuples(result_df, "key", "period", "id") == sort_nulls_first(
        expected
    )


@pytest.fixture(scope="module")
def values():
    rng = Random(2)
    return {
        "spread": [rng.randrange(-(10**15), 10**15) for _ in range(300)],
        "narrow": [10**15 + rng.randrange(10**6) for _ in range(500)],
        "ties": [rng.choice([-1, 0, 0, 1]) for _ in range(100)],
        "single": [7],
    }


def test_tied_values_have_equal_rank(spark, values):
    rows = [(key, value) for key, group in values.items() for value in group]
    result_df = ranking.rank_descending(
        frame(spark, "key string, value long", rows), ["key"], "value", "rank"
    )
    assert collect_tuples(result_df) == sort_nulls_first(
        (key, v, 1 + sum(other > v for other in values[key])) for key, v in rows
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        numbered_df = ranking.with_row_number(
            spark.range(1000).repartition(5), [desc("id")], "place"
        )
    assert numbered_df.rdd.getNumPartitions() > 1
    assert collect_tuples(numbered_df) == [(n, 1000 - n) for n in range(1000)]


@pytest.mark.parametrize("max_bins", [8, ranking.MAX_BINS])
def test_percentiles_are_exact(spark, values, max_bins):
    groups = {**values, None: [3, 1, 2]}
    df = frame(
        spark,
        "key string, value long",
        [(key, value) for key, group in groups.items() for value in group],
    )
    percentiles = {"median": 50, "high": 95, "top": 100}
    result_df = ranking.exact_percentiles(
        df, ["key"], "value", percentiles, {"negative": col("value") < 0}, max_bins
    )
    assert collect_tuples(result_df) == sort_nulls_first(
        (
            key,
            len(group),
            sum(value < 0 for value in group),
            *(
                sorted(group)[math.ceil(percentile * len(group) / 100) - 1]
                for percentile in percentiles.values()
            ),
        )
        for key, group in groups.items()
    )


def test_connected_components_of_long_chains_and_random_graphs(spark):
    rng = Random(3)
    edges = [("chain", a, b) for a, b in pairwise(rng.sample(range(200), 200))]
    edges += [
        ("random", node, rng.randrange(150) if node % 3 else node)
        for node in range(150)
    ]
    neighbours = defaultdict(set)
    for key, a, b in edges:
        neighbours[key, a].add(b)
        neighbours[key, b].add(a)

    def find_component_id(key, node):
        visited, frontier = set(), {node}
        while frontier:
            visited |= frontier
            frontier = {
                neighbour
                for current in frontier
                for neighbour in neighbours[key, current]
            } - visited
        return min(visited)

    actual = collect_tuples(
        connected_components(
            frame(spark, "key string, a int, b int", edges), "key", "a", "b"
        )
    )
    assert actual == sort_nulls_first(
        (key, a, find_component_id(key, a)) for key, a, _ in edges
    )
    assert (
        len(Counter(component_id for key, _, component_id in actual if key == "random"))
        > 1
    )
