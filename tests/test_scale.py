"""Tests for query plan properties that determine scalability on large, skewed tables."""

import io
import re
from contextlib import redirect_stdout
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    count,
    spark_partition_id,
    timestamp_micros,
    try_parse_json,
    unix_seconds,
)

from luxfield import session
from luxfield.operators import joins, keyed, quality
from luxfield.operators.projections import build_hour_range_predicate
from tests.support import assert_same_rows, settings

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


def get_explain_output(df, mode="simple") -> str:
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def test_hour_range_predicate_covers_sparse_hours_and_excludes_large_gap(spark):
    times_df = spark.range(-3000, 3000).selectExpr(
        "id", "timestamp_seconds(id * 1800) AS time"
    )
    target_df = times_df.filter("abs(id) % 50 = 7 AND abs(id) > 1000")
    filtered_df = times_df.filter(build_hour_range_predicate(target_df, "time"))
    assert (
        target_df.exceptAll(filtered_df).isEmpty()
        and filtered_df.filter("abs(id) < 1000").isEmpty()
    )


def test_iteration_checkpoint_retains_only_latest_table(spark):
    checkpoint_dir = Path(session.get_checkpoint_dir(spark).removeprefix("file:"))
    checkpoint, df, initial_paths = (
        session.IterationCheckpoint(),
        spark.range(3),
        set(checkpoint_dir.iterdir()),
    )
    for _ in range(4):
        df = checkpoint.replace(df.selectExpr("id + 1 AS id"))
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1 and sorted(
        row.id for row in df.collect()
    ) == [4, 5, 6]


def test_concurrent_step_reuses_cached_parsed_json(spark):
    def run_parse_step():
        with session.cached(json_df.select(try_parse_json("text"))) as parsed_df:
            return get_explain_output(parsed_df.groupBy().count())

    with session.cached(spark.range(3).selectExpr("string(id) AS text")) as json_df:
        plan = session.run_steps_concurrently(spark, {"parse": run_parse_step})["parse"]
    assert plan.count("InMemoryRelation") == 2


@pytest.fixture
def skewed(spark):
    """Return two days of readings, a third of them from one sensor."""
    return spark.range(150_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 1000)) AS sensor_id",
        "timestamp_millis(id * 1151) AS reading_time",
        "double(hash(id)) AS light_intensity",
        "'yard' AS sensor_set_id",
        "timestamp_seconds(id) AS ingestion_time",
    )


def test_summary_join_splits_skewed_partition(spark, skewed):
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        watermarks_df = skewed.groupBy("sensor_id").agg(
            F.max("reading_time").alias("mark")
        )
        joined_df = joins.join_summary(skewed, watermarks_df, ["sensor_id"], "left")
        assert joined_df.toArrow().num_rows == 150_000
        assert "skew=true" in get_explain_output(joined_df)


def test_asof_join_splits_skewed_partition_without_intermediate_writes(
    spark, skewed, monkeypatch
):
    monkeypatch.setattr(session, "work_folder", None)
    events_df = skewed.withColumn(
        "reading_time", timestamp_micros(unix_seconds("ingestion_time"))
    )
    states_df = events_df.groupBy("sensor_id").agg(F.min("reading_time").alias("since"))
    with settings(spark, NO_BROADCAST_CONF | TINY_PARTITIONS_CONF):
        joined_df = joins.asof_join(
            events_df, states_df, ["sensor_id"], "reading_time", "since"
        )
        assert joined_df.toArrow()["since"].null_count == 0
        assert "skew=true" in get_explain_output(joined_df)


@pytest.mark.parametrize("operator", [quality.spikes, quality.stuck_runs])
def test_samples_are_not_partitioned_by_sensor_id_alone(skewed, operator):
    assert not re.search(
        r"hashpartitioning\(sensor_id#\d+, \d+\)", get_explain_output(operator(skewed))
    )


@pytest.mark.parametrize("operator", [quality.spikes, quality.stuck_runs])
def test_no_aggregate_or_sort_before_first_shuffle(skewed, operator):
    pre_shuffle_plan = get_explain_output(operator(skewed)).rpartition("Exchange")[2]
    assert not re.search("Aggregate|Sort", pre_shuffle_plan)


def test_stuck_runs_shuffles_samples_once_then_only_partial_runs(skewed):
    assert get_explain_output(quality.stuck_runs(skewed)).count("Exchange") == 2


def test_merge_duplicates_scales_partitions_with_row_count(skewed, monkeypatch):
    monkeypatch.setattr(keyed, "TASK_ROWS", 5000)
    merged_df = keyed.merge_duplicates(
        skewed, ["sensor_id", "reading_time"], count("*")
    )
    partition_sizes = [
        row["count"]
        for row in merged_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 150_000 and max(partition_sizes) < 10_000


def test_hot_key_is_partially_aggregated_before_shuffle(spark, monkeypatch):
    monkeypatch.setattr(keyed, "TASK_ROWS", 1000)
    df = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN id WHEN 1 THEN -1 END AS key"
    )
    aggregates = F.min("id").alias("least"), count("*").alias("copies")
    merged_df = keyed.merge_duplicates(df, ["key"], *aggregates)
    assert re.search(
        r"Exchange hashpartitioning.*\n.*partial_min", get_explain_output(merged_df)
    )
    assert_same_rows(merged_df, df.groupBy("key").agg(*aggregates))


def test_work_folders_are_unique_and_under_checkpoint_dir(spark):
    assert session.work_folder(spark).startswith(session.get_checkpoint_dir(spark))
    assert session.work_folder(spark) != session.work_folder(spark)


def test_work_folder_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(type(spark.conf), "get", lambda *_: None)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.work_folder(spark)
