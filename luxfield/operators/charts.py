"""Build the datasets for the dashboard's daily charts and animations.

A frame consists of a set's level documents at one timestamp. Documents are aggregated to frames before any
window function, and windows are partitioned by set and local day: about 100 rows regardless of sensor count.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    isnotnull,
    isnull,
    last,
    lit,
    map_from_entries,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    transform,
    try_add,
    unix_micros,
    when,
)

from luxfield.functions.times import (
    HOUR_SECONDS,
    MINUTE_SECONDS,
    local_day_bounds,
    format_local_time,
    plus_seconds,
    seconds_between,
)
from luxfield.operators.joins import BLOCK_SIZE, expand_periods_by_member
from luxfield.operators.sequences import cumulative_window
from luxfield.operators.sites import filter_by_local_day, with_local_date
from luxfield.session import ensure_case_sensitivity

LEVEL_COLUMN = "smoothed_light_intensity"
FRAME_KEYS = ("sensor_set_id", "frame_time")
DAY_KEYS = ("sensor_set_id", "local_date")

# Axis step sizes, and default upper bounds for days with no positive values.
LEVEL_STEP, DEFAULT_LEVEL_MAX = 1000, 10000
RADIATION_STEP, DEFAULT_RADIATION_MAX = 100, 1000


def sum_levels(level_col: str = LEVEL_COLUMN) -> Column:
    """Sum levels as doubles, which is exact for realistic values and avoids overflow on corrupt ones."""
    return F.sum(col(level_col).cast("double"))


def aggregate_frames(docs: DataFrame, *aggregates: Column) -> DataFrame:
    """Return one row per set and ``frame_time``, with ``aggregates`` computed over the frame's documents."""
    frame_docs = docs.withColumnRenamed("observation_minute", "frame_time")
    return (
        frame_docs.groupBy(*FRAME_KEYS).agg(*aggregates)
        if aggregates
        else frame_docs.select(*FRAME_KEYS).distinct()
    )


def build_indexed_frames(
    docs: DataFrame, sensor_sets: DataFrame, *aggregates: Column
) -> DataFrame:
    """Return frames for registered sets with their ``local_date`` and a zero-based ``frame_index`` per day."""
    frame_index = (
        row_number().over(Window.partitionBy(*DAY_KEYS).orderBy("frame_time")) - 1
    )
    return with_local_date(
        aggregate_frames(docs, *aggregates), sensor_sets, "frame_time"
    ).withColumn("frame_index", frame_index)


def _collect_levels_by_sensor() -> Column:
    return sort_array(collect_list(struct("sensor_id", LEVEL_COLUMN)))


def _filter_sets_with_sensors(sensor_sets: DataFrame, sensors: DataFrame) -> DataFrame:
    return sensor_sets.join(
        sensors.select("sensor_set_id").distinct(), "sensor_set_id", "left_semi"
    )


def build_frame_maps(
    docs: DataFrame, sensor_sets: DataFrame, sensors: DataFrame
) -> DataFrame:
    """Return indexed frames for sets with registered sensors, with ``levels`` as a map keyed by sensor ID.

    Null levels are kept in the map; sensors without a document are omitted.
    """
    levels = map_from_entries(_collect_levels_by_sensor()).alias("levels")
    indexed_frames = build_indexed_frames(
        docs, _filter_sets_with_sensors(sensor_sets, sensors), levels
    )
    return indexed_frames.select(*FRAME_KEYS, "local_date", "frame_index", "levels")


def pivot_levels_by_sensor(
    docs: DataFrame, sensors: DataFrame, max_columns: int = 10_000
) -> DataFrame:
    """Pivot one set's documents to one row per timestamp, sorted, and one column per registered or reporting sensor.

    Column names are the exact sensor IDs. If any differ only in case, the session is made case-sensitive and stays so.
    """
    distinct_ids = (
        sensors.select("sensor_id").union(docs.select("sensor_id")).distinct()
    )
    sensor_ids = sorted(
        row.sensor_id for row in distinct_ids.limit(max_columns + 1).collect()
    )
    if len(sensor_ids) > max_columns:
        raise ValueError(
            f"more than {max_columns} sensors do not fit one table; use the frame maps"
        )
    ensure_case_sensitivity(docs.sparkSession, ["frame_time", *sensor_ids])
    frames = aggregate_frames(
        docs, map_from_entries(_collect_levels_by_sensor()).alias("levels")
    ).orderBy("frame_time")
    return frames.select(
        "frame_time",
        *(col("levels")[sensor_id].alias(sensor_id) for sensor_id in sensor_ids),
    )


def get_day_levels(
    docs: DataFrame, sensor_sets: DataFrame, day: date, sensor_set_id: str | None = None
) -> DataFrame:
    """Return documents for one calendar day in each set's time zone, with local time and elapsed minutes."""
    return filter_by_local_day(
        docs, sensor_sets, "observation_minute", day, sensor_set_id
    ).select(
        "sensor_id",
        "observation_minute",
        "sensor_set_id",
        LEVEL_COLUMN,
        format_local_time("observation_minute", col("zone"), "HH:mm").alias(
            "local_clock"
        ),
        (seconds_between("day_start", "observation_minute") / MINUTE_SECONDS)
        .cast("int")
        .alias("elapsed_minutes"),
    )


def _build_weather_timeline(
    frames: DataFrame,
    hourly_weather: DataFrame,
    sensor_sets: DataFrame,
    metrics: Sequence[str],
) -> DataFrame:
    """Full outer join frames with weather and forward-fill the whole ``weather`` struct within each local day."""
    weather = hourly_weather.select(
        "sensor_set_id",
        col("weather_time").alias("frame_time"),
        struct("weather_time", *metrics).alias("weather"),
    )
    timeline = frames.withColumn("is_frame", lit(True)).join(
        weather, list(FRAME_KEYS), "full"
    )
    fill_window = cumulative_window(Window.partitionBy(*DAY_KEYS).orderBy("frame_time"))
    return with_local_date(timeline, sensor_sets, "frame_time").withColumn(
        "weather", last("weather", True).over(fill_window)
    )


def build_chart_series(
    docs: DataFrame,
    sensor_sets: DataFrame,
    sensors: DataFrame,
    hourly_weather: DataFrame,
) -> DataFrame:
    """Build daily chart points with parallel arrays of sensor IDs and levels, and the most recent radiation."""
    radiation_cols = ["direct_radiation", "shortwave_radiation"]
    sets_with_sensors = _filter_sets_with_sensors(sensor_sets, sensors)
    return (
        _build_weather_timeline(
            aggregate_frames(docs, _collect_levels_by_sensor().alias("docs")),
            hourly_weather,
            sets_with_sensors,
            radiation_cols,
        )
        .withColumn(
            "day_has_frames", F.max("is_frame").over(Window.partitionBy(*DAY_KEYS))
        )
        .filter("day_has_frames")
        .select(
            "sensor_set_id",
            col("frame_time").alias("point_time"),
            "local_date",
            coalesce("docs.sensor_id", array()).alias("sensor_ids"),
            coalesce(f"docs.{LEVEL_COLUMN}", array()).alias("levels"),
            *(f"weather.{name}" for name in radiation_cols),
        )
    )


def join_frame_weather(
    docs: DataFrame, sensor_sets: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """As-of join each frame to the same day's weather. ``match_kind`` is ``exact``, ``previous`` or ``none``."""
    metrics = ["temperature_2m", "cloud_cover", "uv_index", "precipitation"]
    match_kind = (
        when(isnull("weather"), "none")
        .when(col("weather.weather_time") == col("frame_time"), "exact")
        .otherwise("previous")
    )
    timeline = _build_weather_timeline(
        aggregate_frames(docs), hourly_weather, sensor_sets, metrics
    )
    return timeline.filter("is_frame").select(
        *FRAME_KEYS, match_kind.alias("match_kind"), "weather.*"
    )


def get_map_positions(sensors: DataFrame) -> DataFrame:
    """Return sensor map coordinates. The axes are swapped because the yard's long side is drawn horizontally."""
    return sensors.select(
        "sensor_id",
        "sensor_set_id",
        col("position_y_ft").alias("x"),
        col("position_x_ft").alias("y"),
    )


def build_frame_points(
    docs: DataFrame,
    sensors: DataFrame,
    sensor_sets: DataFrame,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Return one row per registered sensor and frame of its set. Null levels get a marker; missing documents do not."""
    join_keys = ["sensor_id", "frame_time", "sensor_set_id"]
    frame_positions = expand_periods_by_member(
        build_indexed_frames(docs, sensor_sets),
        get_map_positions(sensors),
        "sensor_set_id",
        "sensor_id",
        block_size,
    )
    readings = docs.withColumnsRenamed(
        {"observation_minute": "frame_time", LEVEL_COLUMN: "light_level"}
    )
    return frame_positions.join(
        readings.withColumn("found", lit(True)), join_keys, "left"
    ).select(
        *join_keys,
        "local_date",
        "frame_index",
        "x",
        "y",
        "light_level",
        isnotnull("found").alias("has_marker"),
    )


def _with_sun_frames(indexed_frames: DataFrame, daily_weather: DataFrame) -> DataFrame:
    """Add the day's ``frame_count`` and its ``at_sunrise`` and ``at_sunset`` frames to each frame.

    Ties go to the earliest frame, except that sunset prefers the day's last frame. If an event time is null,
    all frames tie, so sunrise defaults to the first frame and sunset to the last.
    """
    day_window = Window.partitionBy(*DAY_KEYS)

    def find_nearest_frame(event_col: str, tiebreaker: Column) -> Column:
        distance = coalesce(
            F.abs(unix_micros("frame_time") - unix_micros(event_col)), lit(0)
        )
        return F.min(struct(distance, tiebreaker, "frame_index", "frame_time")).over(
            day_window
        )

    return (
        indexed_frames.withColumn("frame_count", count("*").over(day_window))
        .join(
            daily_weather.withColumnRenamed("weather_date", "local_date"),
            list(DAY_KEYS),
            "left",
        )
        .withColumns(
            {
                "at_sunrise": find_nearest_frame("sunrise", lit(False)),
                "at_sunset": find_nearest_frame(
                    "sunset", col("frame_index") < col("frame_count") - 1
                ),
            }
        )
    )


def find_sun_frames(
    docs: DataFrame, sensor_sets: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Return the frames nearest to sunrise and sunset for each set and local day."""
    frames = _with_sun_frames(build_indexed_frames(docs, sensor_sets), daily_weather)
    return frames.filter(col("frame_index") == 0).select(
        *DAY_KEYS,
        "frame_count",
        col("at_sunrise.frame_index").alias("sunrise_index"),
        col("at_sunrise.frame_time").alias("sunrise_frame"),
        col("at_sunset.frame_index").alias("sunset_index"),
        col("at_sunset.frame_time").alias("sunset_frame"),
    )


def get_daylight_frames(
    docs: DataFrame, sensor_sets: DataFrame, daily_weather: DataFrame
) -> DataFrame:
    """Return each day's animation frames, from the sunrise frame to the sunset frame inclusive."""
    frames = _with_sun_frames(
        build_indexed_frames(docs, sensor_sets, avg(LEVEL_COLUMN).alias("mean_level")),
        daily_weather,
    )
    in_daylight = col("frame_index").between(
        col("at_sunrise.frame_index"), col("at_sunset.frame_index")
    )
    return frames.filter(in_daylight).select(
        *FRAME_KEYS, "local_date", "frame_index", "mean_level"
    )


def axis_upper_bound(peak: Column, default: int, step: int = 1) -> Column:
    """Round ``peak`` up to a multiple of ``step``, or return ``default`` if it is not positive."""
    return (
        when(peak > 0, try_add(peak, pmod(-peak, lit(step))))
        .otherwise(default)
        .try_cast("long")
    )


def compute_day_axes(
    docs: DataFrame,
    sensor_sets: DataFrame,
    sensors: DataFrame,
    hourly_weather: DataFrame,
) -> DataFrame:
    """Compute the time bounds, 24 hourly ticks, colour scale and both value axes for each set and local day."""
    registered_sensors = sensors.select(
        "sensor_id", "sensor_set_id", lit(True).alias("listed")
    )
    level_peaks = (
        with_local_date(docs, sensor_sets, "observation_minute")
        .join(registered_sensors, ["sensor_id", "sensor_set_id"], "left")
        .groupBy(*DAY_KEYS, "zone")
        .agg(
            F.max(LEVEL_COLUMN).alias("peak"),
            F.max(when(col("listed"), col(LEVEL_COLUMN))).alias("listed_peak"),
        )
    )
    radiation_peaks = (
        with_local_date(hourly_weather, sensor_sets, "weather_time")
        .groupBy(*DAY_KEYS)
        .agg(
            ceil(F.max(greatest("direct_radiation", "shortwave_radiation"))).alias(
                "radiation_peak"
            )
        )
    )
    ticks = transform(
        sequence(lit(0), lit(23)),
        lambda hour: plus_seconds("day_start", hour * HOUR_SECONDS),
    )
    return (
        level_peaks.join(radiation_peaks, list(DAY_KEYS), "left")
        .withColumns(local_day_bounds("local_date", col("zone")))
        .select(
            *DAY_KEYS,
            "day_start",
            "day_end",
            ticks.alias("hour_ticks"),
            axis_upper_bound(col("peak"), DEFAULT_LEVEL_MAX).alias("colour_max"),
            axis_upper_bound(col("listed_peak"), DEFAULT_LEVEL_MAX, LEVEL_STEP).alias(
                "intensity_axis"
            ),
            axis_upper_bound(
                col("radiation_peak"), DEFAULT_RADIATION_MAX, RADIATION_STEP
            ).alias("radiation_axis"),
        )
    )
