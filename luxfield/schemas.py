"""Explicit schemas for the sensor network's tables. Schemas are never inferred from files."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
    VariantType,
)

BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
JSON = VariantType()
LONG = LongType()
TEXT = StringType()
TIME = TimestampType()


def columns(
    *base_schemas: Iterable[StructField], **column_types: DataType
) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by the columns in ``column_types``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


# Data types of the metrics a device can report, keyed by payload field name.
METRICS = {
    "light_intensity": DOUBLE,
    "status": TEXT,
    "battery_voltage": DOUBLE,
    "battery_percent": INT,
    "wifi_dbm": INT,
    "chip_temp_c": DOUBLE,
    "chip_temp_f": DOUBLE,
    "commit_sha": TEXT,
    "commit_timestamp": TEXT,
}

# Time series fields in a weather response, as named by the weather API.
SUN_EVENTS = ("sunrise", "sunset")
DAILY_NUMBERS = (
    "daylight_duration",
    "sunshine_duration",
    "temperature_2m_max",
    "temperature_2m_min",
    "uv_index_max",
    "uv_index_clear_sky_max",
    "rain_sum",
    "showers_sum",
    "precipitation_sum",
    "snowfall_sum",
    "precipitation_hours",
)
HOURLY_NUMBERS = (
    "temperature_2m",
    "precipitation",
    "relative_humidity_2m",
    "cloud_cover",
    "visibility",
    "soil_temperature_0cm",
    "soil_moisture_1_to_3cm",
    "uv_index",
    "uv_index_clear_sky",
    "shortwave_radiation",
    "direct_radiation",
    "wind_speed_10m",
)

TOPIC_MESSAGES = columns(message_id=LONG, publish_time=TIME, payload_base64=TEXT)
RAW_MESSAGES = columns(payload=TEXT, ingestion_time=TIME)
LIGHT_READINGS = columns(
    sensor_id=TEXT,
    reading_time=TIME,
    light_intensity=DOUBLE,
    sensor_set_id=TEXT,
    ingestion_time=TIME,
    last_updated=TIME,
)
MINUTE_READINGS = columns(
    sensor_id=TEXT,
    observation_minute=TIME,
    smoothed_light_intensity=DOUBLE,
    sensor_set_id=TEXT,
    last_updated=TIME,
)
LEVEL_DOCS = columns(
    sensor_id=TEXT,
    observation_minute=TIME,
    smoothed_light_intensity=LONG,
    sensor_set_id=TEXT,
)
LIVE_READINGS = columns(
    sensor_id=TEXT,
    reading_time=TIME,
    sensor_set_id=TEXT,
    ingestion_time=TIME,
    **METRICS,
)
LATEST_STATE = columns(
    columns(sensor_id=TEXT, sensor_set_id=TEXT, reading_time=TIME, last_seen=TIME),
    *(
        columns(**{name: data_type, f"{name}_timestamp": TIME})
        for name, data_type in METRICS.items()
    ),
)
PUBLISHED_VALUES = columns(
    sensor_id=TEXT,
    sensor_set_id=TEXT,
    light_intensity=DOUBLE,
    light_intensity_timestamp=TEXT,
    battery_voltage=DOUBLE,
    battery_percent=INT,
    battery_percent_timestamp=TEXT,
    wifi_dbm=INT,
    wifi_dbm_timestamp=TEXT,
    chip_temp_f=DOUBLE,
    chip_temp_f_timestamp=TEXT,
    last_seen=TEXT,
)
SENSORS = columns(
    sensor_id=TEXT,
    position_x_ft=DOUBLE,
    position_y_ft=DOUBLE,
    board=TEXT,
    has_display=BOOLEAN,
    light_sensor_model=TEXT,
    display_model=TEXT,
    wifi_antenna=TEXT,
    sensor_set_id=TEXT,
)
SITE = columns(timezone=TEXT, latitude=DOUBLE, longitude=DOUBLE)
SENSOR_SETS = columns(columns(sensor_set_id=TEXT), SITE)
WEATHER_RESPONSES = columns(
    response_id=LONG,
    sensor_set_id=TEXT,
    fetched_at=TIME,
    http_status=INT,
    response_json=TEXT,
)
WEATHER_ORIGIN = columns(SITE, data_source=TEXT, last_updated=TIME)
DAILY_VALUES = columns(
    **dict.fromkeys(SUN_EVENTS, TIME), **dict.fromkeys(DAILY_NUMBERS, DOUBLE)
)
HOURLY_VALUES = columns(**dict.fromkeys(HOURLY_NUMBERS, DOUBLE))
DAILY_WEATHER = columns(
    columns(weather_date=DATE, sensor_set_id=TEXT), DAILY_VALUES, WEATHER_ORIGIN
)
HOURLY_WEATHER = columns(
    columns(weather_time=TIME, sensor_set_id=TEXT), HOURLY_VALUES, WEATHER_ORIGIN
)

# Sort key for a reading's position in the topic. Later arrivals compare greater.
ARRIVAL = columns(publish_time=TIME, message_id=LONG, element_index=INT)

# Rejected input: an entire message or response (null position) or one of its elements.
REJECTS = columns(
    source_id=LONG, arrived_at=TIME, position=INT, reason=TEXT, content=TEXT
)
