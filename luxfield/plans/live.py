"""Batch queries for the live pipeline: history, latest values, notifications, logs and change feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from luxfield.jobs import exports
from luxfield.jobs import live as jobs
from luxfield.operators import feed, latest, live
from luxfield.plans.workspace import Workspace


def live_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic readings into the history table, keeping the latest arrival per key, and return the table."""
    workspace = Workspace(spark, data_dir)
    history_table = workspace.copy("live_readings")
    jobs.upsert_history(
        live.live_readings(workspace.read_texts("topic_messages")), history_table
    )
    return history_table.read().drop("arrival")


def live_latest_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert topic readings into the latest-state table in arrival order and return the table."""
    workspace = Workspace(spark, data_dir)
    state_table = workspace.copy("latest_state")
    jobs.upsert_latest_values(
        live.live_readings(workspace.read_texts("topic_messages")), state_table
    )
    return state_table.read().drop("precedence")


def latest_by_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the latest state from history by event time, so late arrivals cannot overwrite newer values."""
    return latest.latest_by_device_time(
        Workspace(spark, data_dir).read("live_readings")
    )


def latest_state_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff each sensor set's latest-state snapshot against one rebuilt from history."""
    state_df, history_df = Workspace(spark, data_dir).read_all(
        "latest_state", "live_readings"
    )
    return feed.diff_snapshots(state_df, latest.latest_by_arrival(history_df))


def latest_readings_export(
    spark: SparkSession, data_dir: str, sensor_set_id: str | None = None
) -> DataFrame:
    """Export the latest values as JSON, optionally for a single sensor set, and return the records."""
    workspace = Workspace(spark, data_dir)
    return exports.export_latest_values(
        workspace.read("latest_state"),
        workspace.lake.path("latest_values"),
        sensor_set_id,
    )


def status_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue a notification for every battery and boot report and return the outbox."""
    workspace = Workspace(spark, data_dir)
    return jobs.queue_notifications(
        workspace.read("topic_messages"), workspace.lake.table("outbox")
    ).select(
        "message_id",
        "element_index",
        "status_class",
        "sensor_id",
        "sensor_set_id",
        "title",
        "body",
        "by_email",
    )


def status_action_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log the action taken for each status report and ping group and return the log entries."""
    workspace = Workspace(spark, data_dir)
    return jobs.write_action_log(
        workspace.read("topic_messages"), workspace.lake.table("action_log")
    ).select(
        "message_id",
        "element_index",
        "log_name",
        "sensor_id",
        "sensor_set_id",
        "status",
        "data_point_count",
    )


def sensor_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each sensor set's feed of full snapshots and return the changes in each update."""
    workspace = Workspace(spark, data_dir)
    return exports.export_change_feed(
        workspace.read("live_readings"), workspace.lake.path("change_feed")
    )


def device_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that devices resent under different IDs, which suggests lost acknowledgements."""
    return live.find_retried_messages(Workspace(spark, data_dir).read("topic_messages"))
