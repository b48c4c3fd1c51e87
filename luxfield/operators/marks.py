"""Per-sensor watermarks for a stream processed in arrival order.

Spark's watermark is global, so it would drop one sensor's backlog whenever other sensors are up to date.
This module groups arrivals into 15-minute runs instead. A sensor's watermark is the latest minute that it
sent in earlier runs and that precedes the current run's end. A minute is late only if it is older than its
own sensor's watermark.

A late minute can never advance a watermark. Watermarks are therefore a running maximum over all rows, and
a batch spanning any number of runs can be evaluated at once rather than run by run.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
)

from luxfield.functions.times import QUARTER_HOUR_SECONDS, floor_time, plus_seconds
from luxfield.operators.keyed import min_struct
from luxfield.operators.minutes import MINUTE_KEYS, SAMPLE_ORDER, with_minute
from luxfield.operators.sequences import cumulative_window


def _first_and_count(df: DataFrame, keys: list[str], count_expr: Column) -> DataFrame:
    grouped = df.groupBy(*keys).agg(
        min_struct(*SAMPLE_ORDER).alias("first"), count_expr.alias("accepted_rows")
    )
    return grouped.select(
        *keys, *(f"first.{name}" for name in SAMPLE_ORDER), "accepted_rows"
    )


def build_minute_candidates(readings: DataFrame) -> DataFrame:
    """Return the first sample and row count per sensor, minute and ``run``.

    The rows in each group are accepted or dropped together.
    """
    ingested = with_minute(readings.filter(isnotnull("ingestion_time")))
    with_run = ingested.withColumn(
        "run", floor_time("ingestion_time", QUARTER_HOUR_SECONDS)
    )
    return _first_and_count(with_run, [*MINUTE_KEYS, "run"], count("*"))


def build_watermark_timeline(
    minute_candidates: DataFrame, stored_watermarks: DataFrame
) -> DataFrame:
    """Compute each sensor's watermark (``mark``) for every run in which it sent rows or a minute takes effect."""
    effective_run = greatest(
        plus_seconds("run", QUARTER_HOUR_SECONDS),
        floor_time("observation_minute", QUARTER_HOUR_SECONDS),
    )
    arrival_event = struct("run", lit(None).cast("timestamp").alias("mark"))
    watermark_event = struct(
        effective_run.alias("run"), col("observation_minute").alias("mark")
    )
    events = minute_candidates.select(
        "sensor_id", inline(array(arrival_event, watermark_event))
    )
    return (
        events.unionByName(stored_watermarks)
        .groupBy("sensor_id", "run")
        .agg(F.max("mark").alias("mark"), bool_or(isnull("mark")).alias("has_rows"))
        .withColumn(
            "mark",
            F.max("mark").over(
                cumulative_window(Window.partitionBy("sensor_id").orderBy("run"))
            ),
        )
    )


def prune_watermarks(timeline: DataFrame) -> DataFrame:
    """Keep only the state later batches need: each sensor's watermark at its latest run and any pending advances."""
    latest_run = F.max(when(col("has_rows"), col("run"))).over(
        Window.partitionBy("sensor_id")
    )
    return (
        timeline.withColumn("newest_run", latest_run)
        .filter(isnotnull("mark") & (col("run") >= coalesce("newest_run", "run")))
        .select("sensor_id", "run", "mark")
    )


def split_late_rows(
    minute_candidates: DataFrame, timeline: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the accepted minutes and the number of late rows dropped per sensor and run."""
    with_watermark = minute_candidates.join(timeline, ["sensor_id", "run"])
    is_late = (col("observation_minute") < col("mark")).eqNullSafe(True)
    dropped_counts = (
        with_watermark.filter(is_late)
        .groupBy("sensor_id", "run")
        .agg(F.sum("accepted_rows").alias("dropped_rows"))
    )
    return merge_minutes(with_watermark.filter(~is_late)), dropped_counts


def merge_minutes(accepted: DataFrame) -> DataFrame:
    """Merge accepted rows into one per sensor and minute, keeping the first sample and summing the counts."""
    return _first_and_count(accepted, list(MINUTE_KEYS), F.sum("accepted_rows"))
