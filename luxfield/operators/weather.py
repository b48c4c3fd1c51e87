"""Parse raw weather API responses into daily and hourly rows.

A response has two sections of parallel arrays, each with a ``time`` array and one array per metric.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_size,
    arrays_zip,
    avg,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    desc,
    exists,
    expr,
    isnotnull,
    isnull,
    least,
    lit,
    map_filter,
    map_values,
    posexplode,
    struct,
    to_json,
    transform,
    try_variant_get,
    when,
)
from pyspark.sql.types import ArrayType

from luxfield import schemas
from luxfield.functions import json_values as J
from luxfield.functions.times import (
    HOUR_SECONDS,
    parse_date,
    parse_utc_minute,
    slot_of_day,
    utc_date,
)
from luxfield.operators.keyed import any_of, first_per_key
from luxfield.operators.sequences import preceding_window
from luxfield.schemas import DAILY_NUMBERS, HOURLY_NUMBERS, SUN_EVENTS

# Name of the weather provider, stored with every row.
DATA_SOURCE = "open-meteo"

# The string arrays, numeric arrays and time parser for each section.
SECTIONS = {
    "daily": (("time", *SUN_EVENTS), DAILY_NUMBERS),
    "hourly": (("time",), HOURLY_NUMBERS),
}
_PERIOD_PARSERS = {"daily": parse_date, "hourly": parse_utc_minute}

RESPONSE_SCHEMA = schemas.columns(
    **{
        section: schemas.columns(
            **dict.fromkeys(strings, ArrayType(schemas.TEXT)),
            **dict.fromkeys(metrics, ArrayType(schemas.DOUBLE)),
        )
        for section, (strings, metrics) in SECTIONS.items()
    }
)

# Reads arrays as variants, so a numeric array containing strings can be distinguished from a missing array.
_VARIANT_RESPONSE_SCHEMA = (
    "struct<daily: map<string, variant>, hourly: map<string, variant>>"
)


def _cast_section(section: str) -> Column:
    """Cast a section's arrays to their declared types; missing or non-array fields become null."""
    variants = col(f"untyped.{section}")
    fields = RESPONSE_SCHEMA[section].dataType
    typed_cols = (
        try_variant_get(variants[f.name], "$", f.dataType.simpleString()).alias(f.name)
        for f in fields
    )
    return struct(*typed_cols).alias(section)


def _zip_section_arrays(section: str) -> Column:
    """Zip a section's arrays into one struct per ``time``, parsed as ``period``; treat missing arrays as empty."""
    strings, metrics = SECTIONS[section]
    arrays = (
        expr(f"coalesce(body.{section}.{name}, array()) AS {name}")
        for name in (*strings, *metrics)
    )
    times = col(f"body.{section}.time")
    periods = transform(times, _PERIOD_PARSERS[section]).alias("period")
    return F.slice(arrays_zip(periods, *arrays), 1, array_size(times))


def _has_type_mismatch(section: str) -> Column:
    """Check whether any of a section's numeric arrays contains values other than numbers and nulls."""
    numeric_arrays = map_filter(
        f"untyped.{section}", lambda name, _: name.isin(*SECTIONS[section][1])
    )
    return exists(map_values(numeric_arrays), J.holds_non_numbers)


def parse_responses(responses: DataFrame, sensor_sets: DataFrame) -> DataFrame:
    """Return one row per response, with its site and either a ``refusal`` reason or ``daily`` and ``hourly`` entries.

    ``complete_days`` is the length of the shortest daily metric array.
    """
    raw_json = col("response_json")
    is_valid = isnull("refusal")
    rejection_reason = (
        when(isnull("_listed"), "unknown_set")
        .when(col("http_status") != 200, "http_error")
        .when(isnull("untyped") | any_of(map(_has_type_mismatch, SECTIONS)), "bad_json")
    )
    daily_lengths = (
        expr(f"coalesce(array_size(body.daily.{name}), 0)")
        for name in schemas.DAILY_VALUES.names
    )
    return (
        responses.join(
            sensor_sets.withColumn("_listed", lit(True)), "sensor_set_id", "left"
        )
        .withColumn("untyped", J.read_json(raw_json, _VARIANT_RESPONSE_SCHEMA))
        .withColumn("refusal", rejection_reason)
        .withColumn("body", when(is_valid, struct(*map(_cast_section, SECTIONS))))
        .select(
            "response_id",
            "sensor_set_id",
            "fetched_at",
            *schemas.SITE.names,
            "refusal",
            when(~is_valid, raw_json).alias("refused_text"),
            *(_zip_section_arrays(section).alias(section) for section in SECTIONS),
            least(*daily_lengths).alias("complete_days"),
        )
    )


def _explode_section(parsed: DataFrame, section: str) -> DataFrame:
    metadata_cols = [
        "response_id",
        "sensor_set_id",
        "fetched_at",
        "complete_days",
        *schemas.SITE.names,
    ]
    return parsed.select(
        *metadata_cols, posexplode(section).alias("position", "values")
    )


def _explode_daily(parsed: DataFrame) -> DataFrame:
    error = when(isnull("weather_date"), "bad_date").when(
        col("position") >= col("complete_days"), "short_daily_array"
    )
    return (
        _explode_section(parsed, "daily")
        .withColumn("weather_date", col("values.period"))
        .withColumn("flaw", error)
    )


def _explode_hourly(parsed: DataFrame) -> DataFrame:
    entries = _explode_section(parsed, "hourly").withColumn(
        "weather_time", col("values.period")
    )
    return entries.withColumn("flaw", when(isnull("weather_time"), "bad_hour"))


def _get_latest_records(
    entries: DataFrame,
    period_col: str,
    metrics: Sequence[str],
    missing: float | None,
    *extra_cols: Column,
) -> DataFrame:
    """Return the most recently fetched valid record for each set and period."""
    valid = entries.filter(isnull("flaw")).select(
        period_col,
        "sensor_set_id",
        *extra_cols,
        *(coalesce(f"values.{name}", lit(missing)).alias(name) for name in metrics),
        *schemas.SITE.names,
        lit(DATA_SOURCE).alias("data_source"),
        col("fetched_at").alias("last_updated"),
        "response_id",
        "position",
    )
    latest_first = [desc(name) for name in ("last_updated", "response_id", "position")]
    return first_per_key(valid, [period_col, "sensor_set_id"], latest_first).drop(
        "response_id", "position"
    )


def daily_rows(parsed: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Return the latest row per set and date from parsed responses, filling null metrics with ``missing``."""
    sun_event_cols = (
        parse_utc_minute(col(f"values.{name}")).alias(name) for name in SUN_EVENTS
    )
    return _get_latest_records(
        _explode_daily(parsed), "weather_date", DAILY_NUMBERS, missing, *sun_event_cols
    )


def hourly_rows(parsed: DataFrame, missing: float | None = 0.0) -> DataFrame:
    """Return the latest row per set and timestamp from parsed responses, filling null metrics with ``missing``."""
    return _get_latest_records(
        _explode_hourly(parsed), "weather_time", HOURLY_NUMBERS, missing
    )


def rejected_weather(parsed: DataFrame) -> DataFrame:
    """Return rejected responses and invalid entries as quarantine rows."""
    metadata_cols = [
        col("response_id").alias("source_id"),
        col("fetched_at").alias("arrived_at"),
    ]
    rejects = parsed.filter(isnotnull("refusal")).select(
        *metadata_cols,
        col("refusal").alias("reason"),
        col("refused_text").alias("content"),
    )
    for entries in (_explode_daily(parsed), _explode_hourly(parsed)):
        invalid = entries.filter(isnotnull("flaw")).select(
            *metadata_cols,
            "position",
            col("flaw").alias("reason"),
            to_json("values").alias("content"),
        )
        rejects = rejects.unionByName(invalid, allowMissingColumns=True)
    return rejects


def summarize_response_outcomes(parsed: DataFrame) -> DataFrame:
    """Return each response's outcome (its first error, or ``ok``) and its valid row counts."""
    valid_days = F.filter(
        "daily",
        lambda day, index: day["period"].isNotNull() & (index < col("complete_days")),
    )
    valid_entries = {
        "daily_rows": valid_days,
        "hourly_rows": array_compact("hourly.period"),
    }
    with_counts = parsed.withColumns(
        {
            name: coalesce(array_size(entries), lit(0)).cast("long")
            for name, entries in valid_entries.items()
        }
    )
    outcome = (
        when(isnotnull("refusal"), col("refusal"))
        .when(col("daily_rows") < array_size("daily"), "daily_error")
        .when(col("hourly_rows") == 0, "no_hourly_rows")
        .otherwise("ok")
    )
    return with_counts.select(
        "response_id",
        "sensor_set_id",
        outcome.alias("outcome"),
        "daily_rows",
        "hourly_rows",
    )


def compute_revision_stats(parsed: DataFrame, hourly: DataFrame) -> DataFrame:
    """Summarize differences between fetched and stored values, per hourly metric and age in days at fetch time."""
    join_keys = ["sensor_set_id", "weather_time"]
    stored = hourly.select(*join_keys, struct(*HOURLY_NUMBERS).alias("stored"))
    age = datediff(utc_date("last_updated"), utc_date("weather_time")).alias("age_days")
    changes = (
        F.abs(col(name) - col(f"stored.{name}")).alias(name) for name in HOURLY_NUMBERS
    )
    change = col("change")
    return (
        hourly_rows(parsed, missing=None)
        .join(stored, join_keys)
        .select(age, *changes)
        .unpivot("age_days", list(HOURLY_NUMBERS), "metric", "change")
        .filter(change.isNotNull())
        .groupBy("metric", "age_days")
        .agg(
            count("*").alias("compared"),
            count_if(change > 0).alias("revised"),
            avg(change).alias("mean_change"),
            F.max(change).alias("max_change"),
        )
    )


def find_gaps_to_refetch(
    sensor_sets: DataFrame, daily: DataFrame, hourly: DataFrame
) -> DataFrame:
    """Find each set's date ranges that are missing the daily row or any hour, within the hourly table's date range.

    Gaps are derived from the complete dates around them, so no date spine is needed.
    """
    day = col("weather_date")
    date_range = hourly.agg(
        struct(
            utc_date(F.min("weather_time")).alias("first"),
            utc_date(F.max("weather_time")).alias("last"),
        )
    ).scalar()
    first_day = date_range["first"]
    last_day = date_range["last"]
    hour_bit = call_function(
        "shiftleft", lit(1), slot_of_day("weather_time", HOUR_SECONDS)
    )
    coverage = (
        hourly.select(
            "sensor_set_id",
            utc_date("weather_time").alias("weather_date"),
            hour_bit.alias("hour_bit"),
        )
        .unionByName(
            daily.select("sensor_set_id", day, lit(1).alias("daily_row")),
            allowMissingColumns=True,
        )
        .filter(day.between(first_day, last_day))
        .groupBy("sensor_set_id", day)
        .agg(
            bit_count(bit_or("hour_bit")).alias("hours"),
            F.max("daily_row").alias("days"),
        )
        .join(sensor_sets, "sensor_set_id", "left_semi")
    )
    # Add a complete sentinel date just past the range to close each set's trailing gap.
    sentinels = sensor_sets.select(
        "sensor_set_id",
        date_add(last_day, 1).alias("weather_date"),
        lit(24).alias("hours"),
        lit(1).alias("days"),
    )
    is_complete = (col("hours") == 24) & (col("days") == 1)
    last_complete = F.max(when(is_complete, day)).over(
        preceding_window(Window.partitionBy("sensor_set_id").orderBy(day))
    )
    num_days = datediff(F.max(day), "start_date").cast("long") + 1
    return (
        coverage.unionByName(sentinels)
        .withColumn("last_complete", last_complete)
        .withColumn("start_date", coalesce(date_add("last_complete", 1), first_day))
        .groupBy("sensor_set_id", "start_date")
        .agg(
            date_sub(F.max(day), 1).alias("end_date"),
            (num_days - F.sum("days")).alias("missing_days"),
            (num_days * 24 - F.sum("hours")).alias("missing_hours"),
        )
        .filter(col("start_date") <= col("end_date"))
    )
