"""Time zone and local date handling for sensor sets."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from luxfield.functions.times import (
    DAY_SECONDS,
    local_date,
    local_day_bounds,
    utc_midnight,
    plus_seconds,
    usable_zone,
)
from luxfield.operators.projections import filter_by_set

# No time zone is further than 18 hours from UTC.
MAX_UTC_OFFSET_SECONDS = 18 * 3600


def list_sets(sensor_sets: DataFrame) -> DataFrame:
    """Return the sensor sets for display in a picker, defaulting a missing time zone to UTC."""
    return sensor_sets.withColumn(
        "timezone", coalesce(nullif("timezone", lit("")), lit("UTC"))
    )


def resolve_timezones(sensor_sets: DataFrame) -> DataFrame:
    """Return each set's time zone as ``zone``, falling back to UTC if it is missing or invalid."""
    return sensor_sets.select(
        "sensor_set_id", usable_zone(col("timezone")).alias("zone")
    )


def with_timezone(df: DataFrame, sensor_sets: DataFrame) -> DataFrame:
    """Add the sensor set's ``zone`` to each row, dropping rows with no matching set."""
    return df.join(resolve_timezones(sensor_sets), "sensor_set_id")


def with_local_date(df: DataFrame, sensor_sets: DataFrame, time_col: str) -> DataFrame:
    """Add ``zone`` and the ``local_date`` of ``time_col``, dropping rows with no matching set."""
    return with_timezone(df, sensor_sets).withColumn(
        "local_date", local_date(time_col, col("zone"))
    )


def filter_by_local_day(
    df: DataFrame,
    sensor_sets: DataFrame,
    time_col: str,
    day: date,
    sensor_set_id: str | None = None,
) -> DataFrame:
    """Return rows whose ``time_col`` falls on ``day`` in their set's time zone, with ``zone`` and the day's bounds.

    The exact bounds vary by set, so a constant range covering all time zones is pushed down to the scan.
    """
    ts = col(time_col)
    utc_start = utc_midnight(lit(day))
    in_scan_range = ts.between(
        plus_seconds(utc_start, -MAX_UTC_OFFSET_SECONDS),
        plus_seconds(utc_start, DAY_SECONDS + MAX_UTC_OFFSET_SECONDS),
    )
    bounds = resolve_timezones(sensor_sets).withColumns(
        local_day_bounds(lit(day), col("zone"))
    )
    return (
        filter_by_set(df.filter(in_scan_range), sensor_set_id)
        .join(bounds, "sensor_set_id")
        .filter((ts >= col("day_start")) & (ts < col("day_end")))
    )
