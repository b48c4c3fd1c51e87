"""Streaming jobs for fleet monitoring: ping counts, online sessions and absence alerts."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull
from pyspark.sql.streaming import StreamingQuery

from luxfield.functions.times import utc_date, wall_clock
from luxfield.operators import status
from luxfield.operators.keyed import present_in
from luxfield.operators.messages import decode_deliveries
from luxfield.operators.sequences import build_activity_spans, merge_spans
from luxfield.operators.status import SERIES_KEYS, SILENCE_SECONDS
from luxfield.session import cached
from luxfield.sources.catalog import Lake
from luxfield.sources.table import NULL_PARTITION, Stamp, Table, read_incremental
from luxfield.streaming.batches import run_batches, filter_new_messages

log = logging.getLogger(__name__)


def count_pings(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain ping and data point counts per sensor and minute in ``ping_metrics``, counting each message once."""
    metrics_table = lake.table("ping_metrics")
    processed_table = lake.table("counted_messages")

    def merge_counts(existing: DataFrame, new_counts: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("ping_count", "data_points"))
        return (
            existing.unionByName(new_counts)
            .groupBy(*SERIES_KEYS, "minute_start")
            .agg(*totals)
        )

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        messages = filter_new_messages(batch, processed_table)
        metrics_table.merge(
            status.ping_metrics(
                status.extract_monitored_pings(decode_deliveries(messages))
            ),
            merge_counts,
            token,
        )
        processed_table.append(messages.select("message_id", "publish_time"), token)

    return run_batches(deliveries, lake.checkpoint("count_pings"), process_batch, every)


def _get_affected_sessions(
    table: Table, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the stored sessions that new spans may affect, from the one preceding each key's earliest span onward.

    Sessions are partitioned by ``next_start`` date, with each key's latest session in the null partition, so
    partitions older than the batch are pruned.
    """
    first_day = min(
        table.periods_of(spans.withColumnRenamed("session_start", "next_start")),
        default=NULL_PARTITION,
    )
    recent = table.read(
        {NULL_PARTITION, *(day for day in table.days() if day >= first_day)}
    )
    earliest = spans.groupBy(*keys).agg(F.min("session_start").alias("earliest"))
    return recent.join(earliest, list(keys)).filter(
        isnull("next_start") | (col("next_start") >= col("earliest"))
    )


def _merge_sessions(
    table: Table, events: DataFrame, keys: Sequence[str], time_col: str, token: Stamp
) -> None:
    """Sessionize events and merge them into the stored sessions."""
    spans = build_activity_spans(events, keys, time_col, SILENCE_SECONDS)
    if not table.days():
        table.overwrite(merge_spans(spans, keys, SILENCE_SECONDS), stamp=token)
        return
    with cached(spans):
        affected = _get_affected_sessions(table, spans, keys)
        merged = merge_spans(
            spans.unionByName(affected.select(*spans.columns)), keys, SILENCE_SECONDS
        )
        table.revise(affected, merged, token)


def track_sessions(
    readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Sessionize each sensor's readings into ``daily_sessions``. A late row can merge two sessions.

    Sessions are split at UTC midnight, so a batch reads only its own date partitions, however far apart they are.
    """
    table = lake.table("daily_sessions")

    def add_day_column(spans: DataFrame) -> DataFrame:
        return spans.withColumn("day", utc_date("session_start"))

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        with cached(
            build_activity_spans(batch, ["sensor_id"], "reading_time", SILENCE_SECONDS)
        ) as spans:
            affected = present_in(
                add_day_column(table.read(table.periods_of(spans))),
                add_day_column(spans),
                ["sensor_id", "day"],
            )
            merged = merge_spans(
                add_day_column(spans).unionByName(affected),
                ["sensor_id", "day"],
                SILENCE_SECONDS,
            )
            table.revise(affected, merged, token)

    reading_times = readings.select("sensor_id", "reading_time")
    return run_batches(
        reading_times, lake.checkpoint("track_sessions"), process_batch, every
    )


def read_online_sessions(lake: Lake) -> DataFrame:
    """Read the sessions written by ``track_sessions``, merging those that were split at midnight."""
    return merge_spans(
        lake.table("daily_sessions").read(), ["sensor_id"], SILENCE_SECONDS
    ).drop("next_start")


def refresh_alerts(lake: Lake, now: datetime) -> None:
    """Incrementally refresh ``absence_alerts`` as of ``now``.

    An alert has the same partition date as the session it follows, so only open alerts and the
    partitions whose sessions changed are recomputed. Also run this on a schedule: if every sensor stops
    reporting, no batch arrives to trigger it.
    """
    sessions_table = lake.table("ping_sessions")
    alerts_table = lake.table("absence_alerts")
    base_version = alerts_table.version()
    source_version = sessions_table.version()
    processed_version = alerts_table.last_stamp(sessions_table.path) or 0
    orphaned_days = set(alerts_table.days()) - set(sessions_table.days())
    days = {
        NULL_PARTITION,
        *sessions_table.days(changed_after=processed_version),
        *orphaned_days,
    }
    token = (
        Stamp(sessions_table.path, source_version)
        if source_version > processed_version
        else None
    )
    try:
        alerts_table.overwrite(
            status.absence_alerts(sessions_table.read(days), now),
            days,
            token,
            based_on=base_version,
        )
    except FileExistsError:
        log.info(
            "another run has just refreshed the alerts; the next one covers whatever it missed"
        )


def fire_alerts(lake: Lake, now: datetime) -> DataFrame:
    """Append alerts that are due at ``now`` and have not yet fired to ``fired_alerts`` for paging, and return them.

    Alerts use wall-clock time rather than event time, so they fire even if the whole fleet stops reporting. Call this
    only after ``watch_pings`` has caught up, or an unprocessed backlog will look like an outage.
    """
    refresh_alerts(lake, now)
    fired_table = lake.table("fired_alerts")
    alerts, token = read_incremental(lake.table("absence_alerts"), fired_table)
    return fired_table.insert_missing(alerts, token)


def watch_pings(
    deliveries: DataFrame,
    lake: Lake,
    every: str | None = None,
    clock: Callable[[], datetime] = wall_clock,
) -> StreamingQuery:
    """Maintain one row in ``absence_alerts`` per long gap in a sensor's pings, as of ``clock()``.

    A ping resolves an open alert, and a late ping retracts or splits the alert covering its timestamp.
    Redeliveries do not change ping times, so no deduplication is needed.
    """
    sessions_table = lake.table("ping_sessions")

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        _merge_sessions(sessions_table, batch, SERIES_KEYS, "publish_time", token)
        refresh_alerts(lake, clock())

    pings = status.extract_monitored_pings(decode_deliveries(deliveries))
    return run_batches(pings, lake.checkpoint("watch_pings"), process_batch, every)
