"""Streaming queries. Each processes all available input and returns its output table."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from luxfield.functions.times import timestamp_lit, utc_date
from luxfield.operators import feed
from luxfield.plans.workspace import AS_OF, Workspace
from luxfield.streaming import live, monitoring, warehouse, watermarked
from luxfield.streaming.batches import append_to_folder, append_and_count_late_rows


def land_topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest every decodable message into the raw table, partitioned by ingestion date."""
    workspace = Workspace(spark, data_dir)
    warehouse.land_messages(
        workspace.follow("topic_messages"), workspace.lake
    ).awaitTermination()
    return (
        workspace.lake.table("raw_messages")
        .read()
        .withColumn("ingestion_date", utc_date("ingestion_time"))
    )


def stream_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw message stream and write it to the readings table with exactly-once semantics."""
    workspace = Workspace(spark, data_dir)
    warehouse.clean_messages(
        workspace.stream_texts("raw_messages"), workspace.lake
    ).awaitTermination()
    return workspace.lake.table("light_readings").read().drop("last_updated")


def _to_minute_readings(samples_df: DataFrame, extra: str) -> DataFrame:
    intensity_col = col("light_intensity").alias("smoothed_light_intensity")
    return samples_df.select(
        "sensor_id", "observation_minute", intensity_col, "sensor_set_id", extra
    )


def stream_downsample_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample to the first sample per sensor and minute without dropping late data."""
    workspace = Workspace(spark, data_dir)
    warehouse.keep_first_samples(
        workspace.follow("light_readings"), workspace.lake
    ).awaitTermination()
    samples_df = workspace.lake.table("first_samples").read()
    return _to_minute_readings(
        samples_df.withColumnRenamed("reading_time", "sample_time"), "sample_time"
    )


def stream_rollup_15_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up readings to 15-minute levels in a single job, using the first sample of each minute."""
    workspace = Workspace(spark, data_dir)
    warehouse.keep_quarter_hours(
        workspace.follow("light_readings"), workspace.lake
    ).awaitTermination()
    return workspace.lake.table("quarter_hours").read()


def stream_per_sensor_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample with per-sensor watermarks, so each sensor's backlog is handled independently."""
    workspace = Workspace(spark, data_dir)
    warehouse.downsample_with_marks(
        workspace.follow("light_readings", in_portions=False), workspace.lake
    ).awaitTermination()
    return _to_minute_readings(
        workspace.lake.table("accepted_minutes").read(), "accepted_rows"
    )


def stream_hourly_light_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate light per yard and hour and join it to the stored hourly weather."""
    workspace = Workspace(spark, data_dir)
    readings_df = workspace.follow("light_readings")
    weather_df = workspace.read("hourly_weather")
    warehouse.keep_hourly_light(
        readings_df, workspace.lake, hourly_weather=weather_df
    ).awaitTermination()
    return workspace.lake.table("hourly_light").read().drop("total_intensity")


def stream_dedup_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate topic messages, regardless of how late they are redelivered."""
    workspace = Workspace(spark, data_dir)
    live.drop_redeliveries(
        workspace.follow("topic_messages"), workspace.lake
    ).awaitTermination()
    return workspace.lake.table("topic_messages").read()


def live_message_processor(
    spark: SparkSession, data_dir: str, store_readings: bool = True
) -> DataFrame:
    """Run storage, notification and logging for each incoming topic message and return the message outcomes."""
    workspace = Workspace(spark, data_dir)
    live.process_messages(
        workspace.follow("topic_messages"),
        workspace.lake,
        store_readings=store_readings,
    ).awaitTermination()
    return workspace.lake.table("message_outcomes").read().drop("publish_time")


def stream_status_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route status reports to battery, boot and skipped outputs as they arrive."""
    workspace = Workspace(spark, data_dir)
    live.classify_statuses(
        workspace.follow("topic_messages"), workspace.lake
    ).awaitTermination()
    return workspace.lake.table("status_reports").read()


def stream_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain each sensor's latest metric values by arrival order."""
    workspace = Workspace(spark, data_dir)
    live.keep_last_values(
        workspace.follow("live_readings"), workspace.lake
    ).awaitTermination()
    return workspace.lake.table("latest_by_arrival").read()


def stream_ping_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count pings and data points per sensor and minute."""
    workspace = Workspace(spark, data_dir)
    monitoring.count_pings(
        workspace.follow("topic_messages"), workspace.lake
    ).awaitTermination()
    return workspace.lake.table("ping_metrics").read()


def stream_online_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize readings to track when each sensor was online."""
    workspace = Workspace(spark, data_dir)
    monitoring.track_sessions(
        workspace.follow("light_readings"), workspace.lake
    ).awaitTermination()
    return monitoring.read_online_sessions(workspace.lake).withColumnRenamed(
        "event_count", "reading_count"
    )


def _replay_pings(workspace: Workspace, now: datetime) -> None:
    messages_df = workspace.stream_texts("topic_messages").filter(
        col("publish_time") <= timestamp_lit(now)
    )
    monitoring.watch_pings(
        messages_df, workspace.lake, clock=lambda: now
    ).awaitTermination()


def ping_absence_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Replay the topic up to ``now`` and raise an alert for every ping gap longer than 15 minutes."""
    workspace = Workspace(spark, data_dir)
    _replay_pings(workspace, now)
    return workspace.lake.table("absence_alerts").read()


def stream_change_feed(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Publish each sensor set's change feed of latest values and return its initial record and final update."""
    workspace = Workspace(spark, data_dir)
    sensor_sets_df = workspace.read("sensor_sets")
    feed_table = workspace.lake.table("change_feed")
    history_df = workspace.follow("live_readings")
    live.publish_changes(
        history_df, workspace.lake, clock=lambda: now, sensor_sets=sensor_sets_df
    ).awaitTermination()
    if not feed_table.version():
        live.poll_feeds(workspace.lake, sensor_sets_df, now)
    return feed.build_subscriber_view(feed_table.read())


def stream_closed_quarter_hours(
    spark: SparkSession, data_dir: str, delay: str = "1 hour", now: datetime = AS_OF
) -> DataFrame:
    """Emit each finalized 15-minute level once, ``delay`` after its window ends, for append-only sinks."""
    workspace = Workspace(spark, data_dir)
    lake = workspace.lake
    valid_df, clock_skewed_df = watermarked.split_by_clock_skew(
        workspace.follow("light_readings", in_portions=False), timestamp_lit(now)
    )
    quarantine_query = append_to_folder(
        clock_skewed_df, lake.path("misdated"), lake.checkpoint("misdated")
    )
    levels_df = watermarked.closed_quarter_hours(valid_df, delay)
    append_and_count_late_rows(
        levels_df, lake.path("emitted"), lake.checkpoint("emitted")
    )
    quarantine_query.awaitTermination()
    return spark.read.schema(levels_df.schema).parquet(lake.path("emitted"))


def stream_fired_alerts(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Fire each absence alert due at ``now`` once, for paging, even if no sensors are reporting."""
    workspace = Workspace(spark, data_dir)
    _replay_pings(workspace, now)
    monitoring.fire_alerts(workspace.lake, now)
    return workspace.lake.table("fired_alerts").read()
