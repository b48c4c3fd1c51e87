"""Synthetic light readings with a recognisable pattern, for testing the jobs and dashboard without hardware."""

from __future__ import annotations

import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat,
    date_add,
    exp,
    expr,
    lit,
    pmod,
    sin,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

from luxfield.functions.times import (
    DAY_SECONDS,
    MINUTE_SECONDS,
    iso_text,
    local_day_bounds,
    plus_seconds,
)
from luxfield.operators.projections import TEST_SET

# A two-hour sine wave with a Gaussian envelope that peaks at noon; times are in minutes.
WAVE_PERIOD = 120
PEAK_MINUTE = 720
BELL_WIDTH = 300
MIN_LUX = 10
MAX_LUX = 10_000

MINUTES_PER_DAY = DAY_SECONDS // MINUTE_SECONDS


def pattern_lux(minute: Column, sensor_number: Column) -> Column:
    """Compute the synthetic lux value for a minute of the day; each sensor leads the previous one by a quarter period."""
    wave = (1 + sin(math.tau * (minute / WAVE_PERIOD + sensor_number / 4))) / 2
    envelope = exp(-0.5 * F.pow((minute - PEAK_MINUTE) / BELL_WIDTH, 2))
    return MIN_LUX + (MAX_LUX - MIN_LUX) * wave * envelope


def generate_light_pattern(
    spark: SparkSession,
    start_date: date,
    timezone: str = "UTC",
    sensors: int = 4,
    days: int = 1,
    jitter_seconds: int = 5,
    seed: int = 0,
) -> DataFrame:
    """Generate one reading per test sensor per minute, starting each day at local midnight.

    Jitter is derived from a hash of the row ID, so task retries produce the same readings.
    """
    grid_df = spark.range(sensors * days * MINUTES_PER_DAY).select(
        expr(f"id div {days * MINUTES_PER_DAY}").alias("sensor_number"),
        date_add(
            lit(start_date), expr(f"int(id div {MINUTES_PER_DAY} % {days})")
        ).alias("local_date"),
        (col("id") % MINUTES_PER_DAY).alias("minute"),
        (
            pmod(xxhash64("id", lit(seed)), lit(2 * jitter_seconds + 1))
            - jitter_seconds
        ).alias("jitter"),
    )
    day_start = local_day_bounds("local_date", lit(timezone))["day_start"]
    return grid_df.select(
        concat(lit("test_sensor_"), "sensor_number").alias("sensor_id"),
        lit(TEST_SET).alias("sensor_set_id"),
        "local_date",
        plus_seconds(day_start, col("minute") * MINUTE_SECONDS + col("jitter")).alias(
            "reading_time"
        ),
        pattern_lux(col("minute"), col("sensor_number")).alias("light_intensity"),
    )


def to_messages(readings_df: DataFrame) -> DataFrame:
    """Convert readings to device messages, with one JSON array ``payload`` per sensor and day."""
    timestamp = concat(iso_text("reading_time"), lit("Z")).alias("timestamp")
    readings_array = sort_array(
        collect_list(struct(timestamp, "sensor_id", "sensor_set_id", "light_intensity"))
    )
    return (
        readings_df.groupBy("sensor_id", "local_date")
        .agg(to_json(readings_array).alias("payload"))
        .select("payload")
    )
