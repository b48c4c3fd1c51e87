"""Append-mode streams for consumers that need final results, emitted once and with low latency.

These drop rows more than ``delay`` behind the latest event time, in exchange for bounded state and output
that any sink supports. Each returns a streaming DataFrame for ``append_and_count_late_rows``, which reports the
dropped rows. A backlog must be processed as a single batch, so that none of its rows count as late.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, rint, window

from luxfield.functions.times import EPOCH, MINUTE_SECONDS, timestamp_lit, plus_seconds
from luxfield.operators.keyed import min_struct
from luxfield.operators.messages import decode_deliveries
from luxfield.operators.minutes import SAMPLE_ORDER
from luxfield.operators.status import SERIES_KEYS, extract_monitored_pings

# Maximum clock skew: how far a reading's timestamp may be ahead of the current time.
CLOCK_TOLERANCE_SECONDS = MINUTE_SECONDS


def split_by_clock_skew(
    readings: DataFrame, now: Column
) -> tuple[DataFrame, DataFrame]:
    """Split readings into those that can safely advance a watermark and those to quarantine.

    A single reading from 2036 would close every window, and readings before 1970 are behind the initial watermark.
    """
    has_valid_time = col("reading_time").between(
        timestamp_lit(EPOCH), plus_seconds(now, CLOCK_TOLERANCE_SECONDS)
    )
    return readings.filter(has_valid_time), readings.filter(~has_valid_time)


def _aggregate_minute_windows(readings: DataFrame, delay: str) -> DataFrame:
    return (
        readings.withWatermark("reading_time", delay)
        .groupBy("sensor_id", window("reading_time", "1 minute"))
        .agg(min_struct(*SAMPLE_ORDER).alias("first"))
    )


def closed_minutes(readings: DataFrame, delay: str) -> DataFrame:
    """Return the first sample per sensor and minute. Filter the input with ``split_by_clock_skew`` first."""
    return _aggregate_minute_windows(readings, delay).select(
        "sensor_id",
        col("window.start").alias("observation_minute"),
        col("first.light_intensity").alias("smoothed_light_intensity"),
        "first.sensor_set_id",
    )


def closed_quarter_hours(readings: DataFrame, delay: str) -> DataFrame:
    """Compute 15-minute light levels by chaining a second window aggregation onto the finalized minute windows."""
    return (
        _aggregate_minute_windows(readings, delay)
        .select("sensor_id", "window", "first.sensor_set_id", "first.light_intensity")
        .groupBy("sensor_id", "sensor_set_id", window("window", "15 minutes"))
        .agg(
            count("*").alias("minute_count"),
            rint(avg("light_intensity"))
            .try_cast("long")
            .alias("smoothed_light_intensity"),
        )
        .withColumn("observation_minute", col("window.start"))
        .select(
            "sensor_id",
            "sensor_set_id",
            "observation_minute",
            "minute_count",
            "smoothed_light_intensity",
        )
    )


def first_deliveries(deliveries: DataFrame, delay: str) -> DataFrame:
    """Deduplicate messages by id, provided that redeliveries arrive within ``delay``."""
    return deliveries.withWatermark(
        "publish_time", delay
    ).dropDuplicatesWithinWatermark(["message_id"])


def closed_ping_metrics(deliveries: DataFrame, delay: str) -> DataFrame:
    """Count the messages containing pings, and the total pings, per series and minute."""
    return (
        extract_monitored_pings(decode_deliveries(first_deliveries(deliveries, delay)))
        .groupBy("message_id", *SERIES_KEYS, window("publish_time", "1 minute"))
        .count()
        .groupBy(*SERIES_KEYS, "window")
        .agg(count("*").alias("ping_count"), F.sum("count").alias("data_points"))
        .select(
            *SERIES_KEYS,
            col("window.start").alias("minute_start"),
            "ping_count",
            "data_points",
        )
    )
