"""Streaming jobs for the live pipeline. Each takes a stream, a lake and an optional trigger interval."""

from __future__ import annotations

import logging
from collections.abc import Callable
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from luxfield.functions.times import wall_clock
from luxfield.jobs.live import upsert_history, upsert_latest_values
from luxfield.operators import feed, live, status
from luxfield.operators.latest import latest_by_arrival
from luxfield.operators.messages import decode_deliveries
from luxfield.session import StepsFailedError, cached, run_steps_concurrently
from luxfield.sources.catalog import Lake
from luxfield.sources.table import NULL_PARTITION, Source, Stamp, read_source
from luxfield.streaming.batches import run_batches, filter_new_messages

log = logging.getLogger(__name__)


def drop_redeliveries(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append messages to ``topic_messages``, deduplicating redeliveries no matter how late they arrive."""
    table = lake.table("topic_messages")

    def process_batch(batch_df: DataFrame, _: Stamp) -> None:
        table.insert_missing(live.deduplicate_messages(batch_df))

    return run_batches(
        deliveries, lake.checkpoint("drop_redeliveries"), process_batch, every
    )


def classify_statuses(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append every status report to ``status_reports``, which is partitioned by day and then by class."""
    table = lake.table("status_reports")

    def process_batch(batch_df: DataFrame, _: Stamp) -> None:
        table.insert_missing(
            status.status_reports(status.decode_status_messages(batch_df))
        )

    return run_batches(
        deliveries, lake.checkpoint("classify_statuses"), process_batch, every
    )


def keep_last_values(
    history: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Upsert each sensor's latest metrics into ``latest_by_arrival``.

    State is bounded at one row per sensor, so it is kept in Spark's state store and only updated rows are emitted.
    """
    table = lake.table("latest_by_arrival")

    def process_batch(updates_df: DataFrame, _: Stamp) -> None:
        table.upsert(updates_df)

    return run_batches(
        latest_by_arrival(history),
        lake.checkpoint("keep_last_values"),
        process_batch,
        every,
        "update",
    )


def poll_feeds(
    lake: Lake, sensor_sets: Source, now: datetime, stamp: Stamp | None = None
) -> None:
    """Append each sensor set's ``polled_state`` changes since the previous poll to ``change_feed``.

    ``published_state`` holds the snapshots of the last two polls, and change records are emitted once per table
    version. If a poll is interrupted between the two writes, the next poll appends its pending records.
    """
    published_table = lake.table("published_state")
    feed_table = lake.table("change_feed")

    def append_pending_records() -> None:
        version = published_table.version()
        snapshots_df = published_table.read()
        if version > (feed_table.last_stamp(published_table.path) or 0):
            records_df = feed.build_poll_records(
                snapshots_df.filter("NOT is_current"),
                snapshots_df.filter("is_current"),
                now,
            )
            sorted_df = (
                records_df.withColumn("poll", lit(version))
                .repartition("sensor_set_id")
                .sortWithinPartitions("type")
            )
            feed_table.append(sorted_df, Stamp(published_table.path, version))

    append_pending_records()
    previous_df = (
        published_table.read().filter("is_current").withColumn("is_current", lit(False))
    )
    current_df = feed.build_poll_snapshots(
        lake.table("polled_state").read(), read_source(sensor_sets)
    )
    published_table.overwrite(
        current_df.withColumn("is_current", lit(True)).unionByName(previous_df),
        [NULL_PARTITION],
        stamp,
    )
    append_pending_records()


def publish_changes(
    history: DataFrame,
    lake: Lake,
    every: str | None = None,
    clock: Callable[[], datetime] = wall_clock,
    sensor_sets: Source | None = None,
) -> StreamingQuery:
    """Upsert each sensor's latest values and update the sensor sets' change feeds after every micro-batch.

    ``sensor_sets`` defaults to the lake's table of the same name.
    """
    sensor_sets_source = (
        lake.table("sensor_sets") if sensor_sets is None else sensor_sets
    )

    def process_batch(updates_df: DataFrame, stamp: Stamp) -> None:
        lake.table("polled_state").upsert(updates_df)
        poll_feeds(lake, sensor_sets_source, clock(), stamp)

    return run_batches(
        latest_by_arrival(history),
        lake.checkpoint("publish_changes"),
        process_batch,
        every,
        "update",
    )


def _write_readings(readings: DataFrame, lake: Lake, stamp: Stamp) -> None:
    """Upsert into the history and latest-state tables. On failure, queue the readings for retry in the next batch."""
    backlog_table = lake.table("unstored_readings")
    has_backlog = bool(backlog_table.days())
    pending_df = readings.unionByName(backlog_table.read()) if has_backlog else readings
    try:
        run_steps_concurrently(
            lake.spark,
            {
                "history": lambda: upsert_history(
                    pending_df, lake.table("live_readings")
                ),
                "last values": lambda: upsert_latest_values(
                    pending_df, lake.table("latest_state")
                ),
            },
        )
    except StepsFailedError:
        log.exception(
            "readings of batch %d wait in %s", stamp.number, backlog_table.path
        )
        backlog_table.append(readings, stamp)
    else:
        if has_backlog:
            backlog_table.overwrite(readings.limit(0))


def process_messages(
    deliveries: DataFrame,
    lake: Lake,
    every: str | None = None,
    store_readings: bool = True,
) -> StreamingQuery:
    """Process each message end to end: store its readings, queue notifications and log the outcome.

    Status handling continues even if storing readings is disabled or fails. ``message_outcomes`` is written last
    and also tracks which messages have already been processed.
    """
    outcomes_table = lake.table("message_outcomes")

    def process_batch(batch_df: DataFrame, stamp: Stamp) -> None:
        with (
            cached(
                decode_deliveries(filter_new_messages(batch_df, outcomes_table)).drop(
                    "payload_base64"
                )
            ) as messages_df,
            cached(
                live.validate_readings(live.explode_message_elements(messages_df)),
                fill=True,
            ) as validated_df,
        ):
            outputs = {
                "outbox": status.build_notifications(
                    status.prefilter_status_messages(messages_df)
                ),
                "action_log": status.action_log(status.extract_signals(validated_df)),
                "failed_readings": live.failed_readings(validated_df),
            }
            steps = {
                name: partial(lake.table(name).append, df, stamp)
                for name, df in outputs.items()
            }
            if store_readings:
                steps["readings"] = partial(
                    _write_readings,
                    live.select_accepted_readings(validated_df),
                    lake,
                    stamp,
                )
            run_steps_concurrently(lake.spark, steps)
            outcomes_table.append(live.message_outcomes(validated_df), stamp)

    return run_batches(
        deliveries, lake.checkpoint("process_messages"), process_batch, every
    )
