"""Format stored weather data for the dashboard tables, in each sensor set's local time."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit

from luxfield.functions.display import (
    both_temperatures,
    clock_duration,
    one_decimal,
    fill_not_available,
    plain_number,
)
from luxfield.functions.times import local_date, format_local_time
from luxfield.operators.projections import filter_by_set
from luxfield.operators.sites import filter_by_local_day, with_timezone

Formatter = Callable[[Column], Column]


def _format_time_with_zone(time: Column) -> Column:
    zone = col("zone")
    return concat(format_local_time(time, zone, "h:mm:ss a"), lit(" ("), zone, lit(")"))


def _identity(text: Column) -> Column:
    return text


# Display formatter for each column, including its unit.
DAILY_FORMATTERS: Mapping[str, Formatter] = {
    "sunrise": _format_time_with_zone,
    "sunset": _format_time_with_zone,
    "daylight_duration": clock_duration,
    "sunshine_duration": clock_duration,
    "temperature_2m_max": both_temperatures,
    "temperature_2m_min": both_temperatures,
    "uv_index_max": one_decimal,
    "uv_index_clear_sky_max": one_decimal,
    "rain_sum": partial(one_decimal, suffix=" mm"),
    "showers_sum": partial(one_decimal, suffix=" mm"),
    "precipitation_sum": partial(one_decimal, suffix=" mm"),
    "snowfall_sum": partial(one_decimal, suffix=" cm"),
    "precipitation_hours": plain_number,
    "data_source": _identity,
}
HOURLY_FORMATTERS: Mapping[str, Formatter] = {
    "temperature_2m": both_temperatures,
    "precipitation": partial(one_decimal, suffix=" mm"),
    "relative_humidity_2m": partial(plain_number, suffix="%"),
    "cloud_cover": partial(plain_number, suffix="%"),
    "visibility": partial(plain_number, suffix=" m"),
    "soil_temperature_0cm": partial(plain_number, suffix=" °C"),
    "soil_moisture_1_to_3cm": plain_number,
    "uv_index": one_decimal,
    "shortwave_radiation": partial(plain_number, suffix=" W/m²"),
    "direct_radiation": partial(plain_number, suffix=" W/m²"),
    "wind_speed_10m": partial(plain_number, suffix=" km/h"),
    "data_source": _identity,
}


def _format_columns(formatters: Mapping[str, Formatter]) -> list[Column]:
    return [
        fill_not_available(formatter(col(name))).alias(name)
        for name, formatter in formatters.items()
    ]


def build_daily_view(
    daily: DataFrame,
    sensor_sets: DataFrame,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Format daily weather for display, optionally filtered by set or date."""
    filtered = filter_by_set(
        daily if day is None else daily.filter(col("weather_date") == day),
        sensor_set_id,
    )
    return with_timezone(filtered, sensor_sets).select(
        "sensor_set_id", "weather_date", *_format_columns(DAILY_FORMATTERS)
    )


def _format_hourly_rows(hourly_with_zone: DataFrame) -> DataFrame:
    return hourly_with_zone.select(
        "sensor_set_id",
        "weather_time",
        local_date("weather_time", col("zone")).alias("local_date"),
        format_local_time("weather_time", col("zone"), "HH:mm").alias("local_clock"),
        *_format_columns(HOURLY_FORMATTERS),
    )


def build_hourly_view(
    hourly: DataFrame,
    sensor_sets: DataFrame,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Format hourly weather with local date and time, optionally for one set or local day; sort if ``day`` is given."""
    filtered = filter_by_set(hourly, sensor_set_id)
    if day is None:
        return _format_hourly_rows(with_timezone(filtered, sensor_sets))
    return _format_hourly_rows(
        filter_by_local_day(filtered, sensor_sets, "weather_time", day)
    ).orderBy("weather_time")
