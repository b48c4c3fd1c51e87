"""Impute levels during sensor outages so exposure totals do not treat missing data as zero light.

A missing level is estimated as the sensor's mean level at that time of day, which accounts for shading,
times a relative brightness factor. The factor preferably comes from neighbours that are still reporting.
It falls back to weather data if the whole yard is offline, and to 1 if neither is available.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    explode,
    greatest,
    isnotnull,
    least,
    lit,
    rint,
    sequence,
    when,
)

from luxfield.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    QUARTER_HOUR_SECONDS,
    floor_time,
    is_plausible_timestamp,
    plus_seconds,
    seconds_between,
    slot_of_day,
)
from luxfield.models.prediction import quarter_hour_radiation, with_next_radiation
from luxfield.models.yards import SENSOR_KEYS
from luxfield.operators.charts import LEVEL_COLUMN, sum_levels
from luxfield.operators.exposure import FRAMES_PER_HOUR, LIT_LUX
from luxfield.operators.joins import join_summary
from luxfield.operators.sequences import find_runs, one_step_apart
from luxfield.session import materialize

SET_TIME_KEYS = ["sensor_set_id", "observation_minute"]

# Smoothing term added to the numerator and denominator to keep the ratio near one in low light.
RADIATION_FLOOR = 10.0

SATURATION_LUX = 65_535


def _with_slot(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "slot", slot_of_day("observation_minute", QUARTER_HOUR_SECONDS)
    )


def _find_gap_boundaries(docs: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return the end of each consecutive run of a sensor's levels and the start of the next (``resumed``)."""
    runs = find_runs(
        docs.filter(isnotnull(LEVEL_COLUMN)),
        ["sensor_id"],
        "observation_minute",
        one_step_apart("observation_minute", QUARTER_HOUR_SECONDS),
        values=["sensor_set_id", LEVEL_COLUMN],
        chunk_seconds=DAY_SECONDS,
    )
    registered_sets = sensors.select(
        "sensor_id", col("sensor_set_id").alias("listed_set")
    )
    return runs.join(registered_sets, "sensor_id", "left").select(
        "sensor_id",
        coalesce("last.sensor_set_id", "listed_set").alias("sensor_set_id"),
        "listed_set",
        col("last.observation_minute").alias("last_known"),
        col(f"last.{LEVEL_COLUMN}").alias("last_level"),
        col("next_start").alias("resumed"),
    )


def find_outages(docs: DataFrame, sensors: DataFrame) -> DataFrame:
    """Return one row per outage with the ``last_known`` time and level and the count of ``missing`` quarter hours.

    An outage ends at the sensor's next level, regardless of gap length. If there is no later level and the
    sensor is still registered in its set, the outage extends through that set's last observation.
    """
    exclusive_end = plus_seconds(F.max("observation_minute"), QUARTER_HOUR_SECONDS)
    set_ends = docs.groupBy("sensor_set_id").agg(exclusive_end.alias("set_end"))
    outage_end = coalesce(
        "resumed", when(col("listed_set") == col("sensor_set_id"), col("set_end"))
    )
    missing_count = (
        ceil(seconds_between("last_known", outage_end) / QUARTER_HOUR_SECONDS) - 1
    )
    return (
        join_summary(_find_gap_boundaries(docs, sensors), set_ends, ["sensor_set_id"])
        .select(
            *SENSOR_KEYS,
            "last_known",
            "last_level",
            missing_count.cast("int").alias("missing"),
        )
        .filter(col("missing") > 0)
    )


def _compute_relative_radiation(hourly_weather: DataFrame) -> DataFrame:
    """Compute radiation per set and quarter hour, relative to the mean for that time of day."""
    quarter_hours = (
        with_next_radiation(
            hourly_weather.filter(
                col("weather_time") == floor_time("weather_time", HOUR_SECONDS)
            )
        )
        .withColumn("quarter", explode(sequence(lit(0), lit(FRAMES_PER_HOUR - 1))))
        .withColumn(
            "observation_minute",
            plus_seconds("weather_time", col("quarter") * QUARTER_HOUR_SECONDS),
        )
        .withColumn("radiation", quarter_hour_radiation() + RADIATION_FLOOR)
    )
    slot_mean = avg("radiation").over(Window.partitionBy("sensor_set_id", "slot"))
    return _with_slot(quarter_hours).select(
        *SET_TIME_KEYS, (col("radiation") / slot_mean).alias("by_weather")
    )


def _with_imputation_features(
    missing_rows: DataFrame, known_levels: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Add time-of-day mean levels and the neighbour and weather brightness factors to each missing quarter hour."""
    sensor_slot_keys = [*SENSOR_KEYS, "slot"]
    yard_slot_keys = ["sensor_set_id", "slot"]
    sensor_means = materialize(
        known_levels.groupBy(*sensor_slot_keys).agg(avg(LEVEL_COLUMN).alias("usual"))
    )
    yard_means = sensor_means.groupBy(*yard_slot_keys).agg(
        avg("usual").alias("usual_in_yard")
    )
    brightness = (sum_levels() + LIT_LUX) / (F.sum(F.abs("usual")) + LIT_LUX)
    neighbour_factors = (
        known_levels.join(sensor_means, sensor_slot_keys)
        .groupBy(*SET_TIME_KEYS)
        .agg(brightness.alias("by_neighbours"))
    )
    with_means = join_summary(
        missing_rows.join(sensor_means, sensor_slot_keys, "left"),
        yard_means,
        yard_slot_keys,
        "left",
    )
    return join_summary(with_means, neighbour_factors, SET_TIME_KEYS, "left").join(
        _compute_relative_radiation(hourly_weather), SET_TIME_KEYS, "left"
    )


def impute_levels(
    docs: DataFrame, sensors: DataFrame, hourly_weather: DataFrame, now: datetime
) -> DataFrame:
    """Return all observed levels plus an imputed level for each quarter hour of every outage.

    ``method`` is ``observed`` or the imputation method: ``neighbours``, ``weather``, ``time_of_day``, or
    ``last_level`` when no sensor in the yard has ever reported a level at that time of day.
    Levels with implausible timestamps are included in the output but excluded from outage detection.
    """
    known_levels = _with_slot(docs.filter(isnotnull(LEVEL_COLUMN)))
    missing_rows = _with_slot(
        find_outages(
            docs.filter(is_plausible_timestamp("observation_minute", now)), sensors
        )
        .withColumn("step", explode(sequence(lit(1), "missing")))
        .withColumn(
            "observation_minute",
            plus_seconds("last_known", col("step") * QUARTER_HOUR_SECONDS),
        )
    )
    # Sensors that sleep at night have no mean for those slots, so fall back to the yard mean.
    baseline = coalesce("usual", "usual_in_yard")
    estimate = coalesce(
        baseline * coalesce("by_neighbours", "by_weather", lit(1.0)), "last_level"
    )
    method = (
        when(baseline.isNull(), "last_level")
        .when(isnotnull("by_neighbours"), "neighbours")
        .when(isnotnull("by_weather"), "weather")
        .otherwise("time_of_day")
    )
    key_cols = ["sensor_id", "observation_minute", "sensor_set_id"]
    imputed = _with_imputation_features(
        missing_rows, known_levels, hourly_weather
    ).select(
        *key_cols,
        rint(least(greatest(estimate, lit(0)), lit(SATURATION_LUX)))
        .cast("long")
        .alias(LEVEL_COLUMN),
        lit(True).alias("is_imputed"),
        method.alias("method"),
        (col("missing") / FRAMES_PER_HOUR).alias("outage_hours"),
    )
    observed = known_levels.select(
        *key_cols,
        LEVEL_COLUMN,
        lit(False).alias("is_imputed"),
        lit("observed").alias("method"),
    )
    return observed.unionByName(imputed, allowMissingColumns=True)
