"""Dashboard queries over all sensor sets and days, optionally filtered by sensor set, local day or both."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, size, to_json

from luxfield.functions.times import as_utc
from luxfield.operators import charts, heatmap, latest
from luxfield.operators.cross_check import cross_validate_sensors
from luxfield.plans.workspace import FilteredInputs, Workspace

DEFAULT_DAY = date(2025, 3, 30)


def sensor_details(
    spark: SparkSession, data_dir: str, sensor_set_id: str | None = None
) -> DataFrame:
    """Return the sensors in each set with their hardware, position and latest values."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id)
    return latest.get_sensor_details(
        *inputs.read_all("sensors", "sensor_sets", "latest_state")
    )


def local_day_levels(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Return the light levels for one calendar day in each sensor set's local time zone."""
    workspace = Workspace(spark, data_dir)
    return charts.get_day_levels(
        workspace.read("level_docs", around=day),
        workspace.read("sensor_sets"),
        day,
        sensor_set_id,
    )


def levels_chart_series(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Build the daily chart series of sensor levels per timestamp, with the most recent solar radiation."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id, day)
    series_df = charts.build_chart_series(
        *inputs.read_all("level_docs", "sensor_sets", "sensors", "hourly_weather")
    )
    return (
        series_df if day is None else series_df.orderBy("sensor_set_id", "point_time")
    )


def day_level_pivot(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date = DEFAULT_DAY,
) -> DataFrame:
    """Pivot a local day to one row per timestamp and one column per sensor. Defaults to the set with the most rows."""
    if sensor_set_id is None:
        counts_df = (
            FilteredInputs(spark, data_dir, None, day)
            .read("level_docs")
            .groupBy("sensor_set_id")
            .count()
        )
        largest_set = counts_df.orderBy(desc("count"), "sensor_set_id").first()
        sensor_set_id = largest_set.sensor_set_id if largest_set else ""
    return charts.pivot_levels_by_sensor(
        *FilteredInputs(spark, data_dir, sensor_set_id, day).read_all(
            "level_docs", "sensors"
        )
    )


def heatmap_frame_maps(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
    as_json: bool = True,
) -> DataFrame:
    """Build a sensor-to-level map for each yard and frame, as a JSON string or a map column."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id, day)
    maps_df = charts.build_frame_maps(
        *inputs.read_all("level_docs", "sensor_sets", "sensors")
    )
    maps_df = maps_df.withColumn("sensor_count", size("levels").cast("long"))
    maps_df = (
        maps_df.withColumn("levels_json", to_json("levels")).drop("levels")
        if as_json
        else maps_df
    )
    return maps_df if day is None else maps_df.orderBy(*charts.FRAME_KEYS)


def chart_day_axes(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Compute the time axis, value axes and colour scale for each sensor set and day."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id, day)
    return charts.compute_day_axes(
        *inputs.read_all("level_docs", "sensor_sets", "sensors", "hourly_weather")
    )


def frame_hour_weather(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Join each animation frame to its hourly weather."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id, day)
    return charts.join_frame_weather(
        *inputs.read_all("level_docs", "sensor_sets", "hourly_weather")
    )


def sunrise_sunset_frames(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Find the start and end frames of each sensor set's daily animation."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id, day)
    return charts.find_sun_frames(
        *inputs.read_all("level_docs", "sensor_sets", "daily_weather")
    )


def daylight_frames(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return the daylight frames for each sensor set's daily animation."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id, day)
    return charts.get_daylight_frames(
        *inputs.read_all("level_docs", "sensor_sets", "daily_weather")
    )


def heatmap_frame_points(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Return each registered sensor's position, level and marker for every frame of its yard."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id, day)
    return charts.build_frame_points(
        *inputs.read_all("level_docs", "sensors", "sensor_sets")
    )


def heatmap_raster(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    frame_time: datetime | None = None,
) -> DataFrame:
    """Render each yard's interpolated colour heatmap at ``frame_time``, defaulting to its brightest frame."""
    inputs = FilteredInputs(spark, data_dir, sensor_set_id)
    day = frame_time and as_utc(frame_time).date()
    tables = inputs.read("level_docs", around=day), *inputs.read_all(
        "sensors", "sensor_sets"
    )
    return (
        heatmap.render_brightest_rasters(*tables)
        if frame_time is None
        else heatmap.render_rasters_at(*tables, frame_time)
    )


def _load_heatmap_series(inputs: FilteredInputs) -> DataFrame:
    return heatmap.build_heatmap_series(*inputs.read_all("level_docs", "sensors"))


def heatmap_field_per_frame(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Compute the heatmap's range, mean and brightly lit area for each yard and frame."""
    return heatmap.summarize_fields(
        _load_heatmap_series(FilteredInputs(spark, data_dir, sensor_set_id, day))
    )


def yard_exposure_map(
    spark: SparkSession, data_dir: str, sensor_set_id: str | None = None
) -> DataFrame:
    """Compute each yard's light exposure per square foot over the full history."""
    return heatmap.build_exposure_map(
        _load_heatmap_series(FilteredInputs(spark, data_dir, sensor_set_id))
    )


def yard_sun_hours(
    spark: SparkSession, data_dir: str, sensor_set_id: str | None = None
) -> DataFrame:
    """Compute the daily hours of direct sun and a planting category for each square foot of every yard."""
    return heatmap.build_sun_hours_map(
        _load_heatmap_series(FilteredInputs(spark, data_dir, sensor_set_id))
    )


def interpolation_cross_check(
    spark: SparkSession, data_dir: str, sensor_set_id: str | None = None
) -> DataFrame:
    """Run leave-one-out cross-validation over the sensors to show where the heatmap is reliable."""
    return cross_validate_sensors(
        _load_heatmap_series(FilteredInputs(spark, data_dir, sensor_set_id))
    )
