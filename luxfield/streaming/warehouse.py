"""Streaming jobs for the warehouse pipeline. Each takes a stream, a lake and an optional trigger interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, isnotnull, isnull, lit, when
from pyspark.sql.streaming import StreamingQuery

from luxfield.functions.times import QUARTER_HOUR_SECONDS, floor_time
from luxfield.operators import marks
from luxfield.operators.messages import (
    decode_deliveries,
    rejected_readings,
    explode_messages,
    select_valid_readings,
)
from luxfield.operators.minutes import (
    SAMPLE_ORDER,
    first_samples,
    in_quarter_hours_of,
    quarter_hours,
)
from luxfield.operators.traffic import (
    HOUR_KEYS,
    merge_hourly_partials,
    to_hourly_partials,
)
from luxfield.session import cached, run_steps_concurrently
from luxfield.sources.catalog import Lake
from luxfield.sources.table import Source, Stamp, Table, read_matching_hours
from luxfield.streaming.batches import run_batches


def land_messages(
    deliveries: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append decoded deliveries to ``raw_messages`` and quarantine undecodable ones in ``rejected_deliveries``."""
    raw_table = lake.table("raw_messages")
    quarantine_table = lake.table("rejected_deliveries")

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        with cached(batch, fill=True):
            valid = batch.filter(isnotnull("payload")).withColumnRenamed(
                "publish_time", "ingestion_time"
            )
            rejected = batch.filter(isnull("payload")).withColumns(
                {
                    "source_id": col("message_id"),
                    "arrived_at": col("publish_time"),
                    "reason": lit("undecodable"),
                }
            )
            run_steps_concurrently(
                lake.spark,
                {
                    "raw": lambda: raw_table.append(valid, token),
                    "quarantine": lambda: quarantine_table.append(rejected, token),
                },
            )

    undecodable_payload = when(isnull("payload"), col("payload_base64")).alias(
        "content"
    )
    decoded = decode_deliveries(deliveries).select(
        "message_id", "publish_time", "payload", undecodable_payload
    )
    return run_batches(decoded, lake.checkpoint("land_messages"), process_batch, every)


def clean_messages(
    messages: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Append valid readings from raw messages to ``light_readings`` and the rest to ``rejected_readings``."""
    readings_table = lake.table("light_readings")
    quarantine_table = lake.table("rejected_readings")

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        with cached(batch, fill=True):
            valid = select_valid_readings(batch).withColumn(
                "last_updated", current_timestamp()
            )
            run_steps_concurrently(
                lake.spark,
                {
                    "readings": lambda: readings_table.append(valid, token),
                    "quarantine": lambda: quarantine_table.append(
                        rejected_readings(batch), token
                    ),
                },
            )

    return run_batches(
        explode_messages(messages),
        lake.checkpoint("clean_messages"),
        process_batch,
        every,
    )


def _select_sample_columns(readings: DataFrame) -> DataFrame:
    """Select the required columns up front, since Spark does not prune columns across ``foreachBatch``."""
    return readings.select("sensor_id", *SAMPLE_ORDER)


def _merge_first_samples(
    readings: DataFrame, samples_table: Table, token: Stamp
) -> None:
    samples_table.merge(
        first_samples(readings),
        lambda old, new: first_samples(old.unionByName(new)),
        token,
    )


def keep_first_samples(
    readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Maintain the earliest sample per sensor and minute in ``first_samples``, no matter how late it arrives."""
    samples_table = lake.table("first_samples")

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        _merge_first_samples(batch, samples_table, token)

    return run_batches(
        _select_sample_columns(readings),
        lake.checkpoint("keep_first_samples"),
        process_batch,
        every,
    )


def keep_quarter_hours(
    readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Keep both ``first_samples`` and ``quarter_hours`` up to date.

    Affected 15-minute windows are recomputed from the stored minute samples, so superseded samples no longer count.
    """
    samples_table = lake.table("first_samples")
    levels_table = lake.table("quarter_hours")

    def aggregate_levels(samples: DataFrame) -> DataFrame:
        return quarter_hours(
            samples.withColumnRenamed("light_intensity", "smoothed_light_intensity")
        )

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        _merge_first_samples(batch, samples_table, token)
        if not levels_table.days():
            levels_table.append(aggregate_levels(samples_table.read()), token)
            return
        bucket = floor_time("reading_time", QUARTER_HOUR_SECONDS).alias(
            "observation_minute"
        )
        with cached(batch.select("sensor_id", bucket).distinct()) as affected_keys:
            hours = levels_table.periods_of(affected_keys)
            existing, samples = (
                in_quarter_hours_of(table.read(hours), affected_keys)
                for table in (levels_table, samples_table)
            )
            levels_table.revise(existing, aggregate_levels(samples), token)

    return run_batches(
        _select_sample_columns(readings),
        lake.checkpoint("keep_quarter_hours"),
        process_batch,
        every,
    )


def downsample_with_marks(
    readings: DataFrame, lake: Lake, every: str | None = None
) -> StreamingQuery:
    """Downsample an arrival-ordered stream into ``accepted_minutes``, dropping rows behind their sensor's watermark.

    ``late_rows`` counts the dropped rows. Watermarks are written last, so a replayed batch is evaluated against the
    same watermarks as on its first attempt.
    """
    minutes_table, late_rows_table, watermarks_table = (
        lake.table(name) for name in ("accepted_minutes", "late_rows", "sensor_marks")
    )

    def merge_accepted(existing: DataFrame, accepted: DataFrame) -> DataFrame:
        return marks.merge_minutes(existing.unionByName(accepted))

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        with (
            cached(marks.build_minute_candidates(batch)) as candidates,
            cached(
                marks.build_watermark_timeline(candidates, watermarks_table.read()),
                fill=True,
            ) as timeline,
        ):
            accepted, dropped = marks.split_late_rows(candidates, timeline)
            run_steps_concurrently(
                lake.spark,
                {
                    "minutes": lambda: minutes_table.merge(
                        accepted, merge_accepted, token
                    ),
                    "late rows": lambda: late_rows_table.append(dropped, token),
                },
            )
            watermarks_table.overwrite(marks.prune_watermarks(timeline), stamp=token)

    return run_batches(
        _select_sample_columns(readings),
        lake.checkpoint("downsample_with_marks"),
        process_batch,
        every,
    )


def keep_hourly_light(
    readings: DataFrame,
    lake: Lake,
    every: str | None = None,
    hourly_weather: Source | None = None,
) -> StreamingQuery:
    """Maintain the count, mean and peak per sensor set and UTC hour in ``hourly_light``, joined with hourly weather.

    ``hourly_weather`` defaults to the lake's ``hourly_weather`` table.
    """
    table = lake.table("hourly_light")
    weather_source = (
        lake.table("hourly_weather") if hourly_weather is None else hourly_weather
    )

    def process_batch(batch: DataFrame, token: Stamp) -> None:
        matching_weather = read_matching_hours(
            weather_source,
            batch.withColumnRenamed("hour_start", "weather_time"),
            "weather_time",
        )
        weather = matching_weather.withColumnRenamed("weather_time", "hour_start")

        def summarize(partials: DataFrame) -> DataFrame:
            return merge_hourly_partials(partials).join(
                weather, list(HOUR_KEYS), "left"
            )

        table.merge(
            summarize(batch), lambda old, new: summarize(old.unionByName(new)), token
        )

    return run_batches(
        to_hourly_partials(readings),
        lake.checkpoint("keep_hourly_light"),
        process_batch,
        every,
    )
