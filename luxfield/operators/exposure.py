"""Sensor light exposure metrics and their relationship to the weather."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bitwise_not,
    col,
    count,
    count_if,
    floor,
    isnotnull,
    regr_intercept,
    regr_r2,
    regr_slope,
    struct,
    when,
)

from luxfield.functions.sun import sun_position
from luxfield.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MINUTE_SECONDS,
    QUARTER_HOUR_SECONDS,
    floor_time,
    plus_seconds,
    seconds_between,
)
from luxfield.operators.charts import (
    DAY_KEYS,
    LEVEL_COLUMN,
    aggregate_frames,
    sum_levels,
)
from luxfield.operators.joins import join_summary
from luxfield.operators.ranking import rank_descending
from luxfield.operators.sequences import find_runs, one_step_apart
from luxfield.operators.sites import with_local_date

FRAMES_PER_HOUR = HOUR_SECONDS // QUARTER_HOUR_SECONDS

# Minimum light levels for daylight and full sun, respectively.
LIT_LUX = 100
BRIGHT_LUX = 10_000

SKY_SECTOR_DEGREES = 15

_OBSERVATION_KEYS = ("sensor_set_id", "observation_minute")


def compute_daily_exposure(docs: DataFrame, sensor_sets: DataFrame) -> DataFrame:
    """Compute total exposure, peak level and rank within the set for each set, sensor and local date."""
    level = col(LEVEL_COLUMN)
    earliest_peak = F.min(struct(bitwise_not(level), "observation_minute"))[
        "observation_minute"
    ]
    totals = (
        with_local_date(
            docs.filter(level.isNotNull()), sensor_sets, "observation_minute"
        )
        .groupBy("sensor_id", *DAY_KEYS)
        .agg(
            count("*").alias("doc_count"),
            (sum_levels() / FRAMES_PER_HOUR).alias("lux_hours"),
            (count_if(level >= BRIGHT_LUX) / FRAMES_PER_HOUR).alias("bright_hours"),
            F.max(level).alias("peak_level"),
            earliest_peak.alias("peak_time"),
        )
    )
    return rank_descending(totals, DAY_KEYS, "lux_hours", "exposure_rank").select(
        "sensor_set_id",
        *totals.drop("sensor_set_id").columns,
        col("exposure_rank").cast("int"),
    )


def _find_bright_frames(docs: DataFrame) -> DataFrame:
    """Return frames where any sensor in the set is in full sun, with the maximum level as ``yard_level``."""
    return (
        docs.filter(col(LEVEL_COLUMN) >= BRIGHT_LUX)
        .groupBy(*_OBSERVATION_KEYS)
        .agg(F.max(LEVEL_COLUMN).alias("yard_level"))
    )


def _is_shaded() -> Column:
    return col(LEVEL_COLUMN) < col("yard_level") / 2


def shade_episodes(docs: DataFrame) -> DataFrame:
    """Find runs of consecutive bright frames in which a sensor reads less than half of its set's maximum."""
    shaded = (
        join_summary(docs, _find_bright_frames(docs), _OBSERVATION_KEYS)
        .filter(_is_shaded())
        .withColumn("lost_lux", col("yard_level").cast("double") - col(LEVEL_COLUMN))
    )
    episodes = find_runs(
        shaded,
        ["sensor_id", "sensor_set_id"],
        "observation_minute",
        one_step_apart("observation_minute", QUARTER_HOUR_SECONDS),
        sums=["lost_lux"],
        chunk_seconds=DAY_SECONDS,
    )
    return episodes.select(
        "sensor_id",
        col("first.observation_minute").alias("started_at"),
        "sensor_set_id",
        plus_seconds("last.observation_minute", QUARTER_HOUR_SECONDS).alias("ended_at"),
        col("row_count").alias("doc_count"),
        (col("lost_lux") / FRAMES_PER_HOUR).alias("lost_lux_hours"),
    )


def compute_shade_horizon(
    docs: DataFrame, sensor_sets: DataFrame, sector_degrees: int = SKY_SECTOR_DEGREES
) -> DataFrame:
    """Compute each sensor's mean share of its set's maximum level in bright frames, by the sun's sky sector.

    Mostly shaded sectors indicate nearby obstructions such as trees and walls. Unlike time-of-day buckets,
    sectors are comparable across seasons. Sets without coordinates are excluded.
    """
    frame_midpoint = plus_seconds("observation_minute", QUARTER_HOUR_SECONDS // 2)
    sectors = {
        f"{angle}_from": (floor(col(angle) / sector_degrees) * sector_degrees).cast(
            "int"
        )
        for angle in ("azimuth", "elevation")
    }
    frame_sectors = (
        _find_bright_frames(docs)
        .join(sensor_sets, "sensor_set_id")
        .withColumns(sun_position(frame_midpoint, col("latitude"), col("longitude")))
        .filter(col("elevation") > 0)
        .withColumns(sectors)
    )
    return (
        join_summary(
            docs.filter(isnotnull(LEVEL_COLUMN)), frame_sectors, _OBSERVATION_KEYS
        )
        .groupBy("sensor_set_id", "sensor_id", *sectors)
        .agg(
            count("*").alias("doc_count"),
            avg(col(LEVEL_COLUMN) / col("yard_level")).alias("light_share"),
            avg(_is_shaded().cast("int")).alias("shaded_share"),
        )
    )


def compute_observed_daylight(
    docs: DataFrame, sensor_sets: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Compare observed daylight with the reported sunrise, sunset and sunshine per set and local date."""
    lit_frames = aggregate_frames(
        docs.filter(col(LEVEL_COLUMN) >= LIT_LUX), F.max(LEVEL_COLUMN).alias("peak")
    )
    observed = (
        with_local_date(lit_frames, sensor_sets, "frame_time")
        .groupBy(*DAY_KEYS)
        .agg(
            F.min("frame_time").alias("first_light"),
            plus_seconds(F.max("frame_time"), QUARTER_HOUR_SECONDS).alias("last_light"),
            (count_if(col("peak") >= BRIGHT_LUX) / FRAMES_PER_HOUR).alias(
                "bright_hours"
            ),
        )
    )
    return observed.join(
        daily_weather.withColumnRenamed("weather_date", "local_date"),
        list(DAY_KEYS),
        "left",
    ).select(
        *observed.columns,
        (seconds_between("sunrise", "first_light") / MINUTE_SECONDS).alias(
            "minutes_after_sunrise"
        ),
        (seconds_between("last_light", "sunset") / MINUTE_SECONDS).alias(
            "minutes_before_sunset"
        ),
        (col("sunshine_duration") / HOUR_SECONDS).alias("reported_sunshine_hours"),
    )


def weather_hour() -> Column:
    """Truncate ``observation_minute`` to the hour to match the ``weather_time`` join key."""
    return floor_time("observation_minute", HOUR_SECONDS)


def join_daytime_weather(docs: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Join non-null levels to their set's hourly weather, keeping only hours with positive solar radiation."""
    levels = docs.filter(isnotnull(LEVEL_COLUMN)).withColumn(
        "weather_time", weather_hour()
    )
    return levels.join(
        hourly_weather.filter(col("shortwave_radiation") > 0),
        ["sensor_set_id", "weather_time"],
    )


def aggregate_light_by_cloud_cover(
    docs: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Compute the mean daytime level, mean radiation and their ratio per set and 25% cloud cover band."""
    cloud_cover = col("cloud_cover")
    cloud_band = (
        when(cloud_cover < 25, 0)
        .when(cloud_cover < 50, 1)
        .when(cloud_cover < 75, 2)
        .otherwise(3)
    )
    return (
        join_daytime_weather(docs, hourly_weather.filter(cloud_cover.isNotNull()))
        .groupBy("sensor_set_id", cloud_band.alias("cloud_band"))
        .agg(
            count("*").alias("doc_count"),
            avg(LEVEL_COLUMN).alias("mean_level"),
            avg("shortwave_radiation").alias("mean_radiation"),
        )
        .withColumn("lux_per_watt", col("mean_level") / col("mean_radiation"))
    )


def fit_radiation_regressions(docs: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of light level on shortwave radiation for each sensor."""
    level = col(LEVEL_COLUMN)
    radiation = col("shortwave_radiation")
    return (
        join_daytime_weather(docs, hourly_weather)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("pair_count"),
            regr_slope(level, radiation).alias("slope"),
            regr_intercept(level, radiation).alias("intercept"),
            when(F.min(level) < F.max(level), regr_r2(level, radiation)).alias(
                "r_squared"
            ),
            (F.min(radiation) < F.max(radiation)).alias("determined"),
        )
        .filter("determined")
        .drop("determined")
    )
