"""Compute the last known value of every metric per sensor.

Each value is stored with the precedence of its source reading, so the results of any two batches can be
merged with a simple max. This allows partial aggregation before the shuffle and is independent of batch order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from luxfield import schemas
from luxfield.functions.display import fill_not_available
from luxfield.functions.times import iso_text, format_local_time
from luxfield.operators.projections import has_set_id, filter_by_set
from luxfield.operators.sites import with_timezone

# Latest-state columns that are updated together, keyed by their field in the precedence struct.
FIELD_GROUPS = {
    "reading": ("reading_time", "last_seen"),
    "sensor_set_id": ("sensor_set_id",),
    **{name: (name, f"{name}_timestamp") for name in schemas.METRICS},
}


def _to_update_candidates(readings: DataFrame, precedence: Column) -> DataFrame:
    """Convert readings to latest-state rows, setting precedence only for the field groups that have a value."""
    has_value = {"reading": lit(True), "sensor_set_id": has_set_id()}
    has_value.update({name: isnotnull(name) for name in schemas.METRICS})
    group_precedences = (
        when(has_value[group], precedence).alias(group) for group in FIELD_GROUPS
    )
    return readings.withColumns(
        {
            "last_seen": col("ingestion_time"),
            **{f"{name}_timestamp": col("reading_time") for name in schemas.METRICS},
            "precedence": struct(*group_precedences),
        }
    )


def _select_latest_values(
    candidates: DataFrame, always_eligible: Column, **overrides: Column
) -> DataFrame:
    """Select the highest-precedence values for each sensor and field group.

    Candidates with a null precedence for a group are ignored unless ``always_eligible`` is true.
    """

    def max_by_precedence(group: str) -> Column:
        group_precedence = col(f"precedence.{group}")
        candidate = struct(group_precedence.alias("precedence"), *FIELD_GROUPS[group])
        return F.max(
            when(group_precedence.isNotNull() | always_eligible, candidate)
        ).alias(group)

    column_paths = {
        name: f"{group}.{name}"
        for group, names in FIELD_GROUPS.items()
        for name in names
    }
    column_paths.update({name: name for name in overrides})
    precedence = struct(
        *(col(f"{group}.precedence").alias(group) for group in FIELD_GROUPS)
    )
    return (
        candidates.groupBy("sensor_id")
        .agg(
            *map(max_by_precedence, FIELD_GROUPS),
            *(column.alias(name) for name, column in overrides.items()),
        )
        .select(
            "sensor_id",
            *(column_paths[name] for name in schemas.LATEST_STATE.names[1:]),
            precedence.alias("precedence"),
        )
    )


def apply_readings(
    state: DataFrame, readings: DataFrame, precedence: Column
) -> DataFrame:
    """Upsert readings into the latest state, keeping the value with the highest ``precedence`` per field group.

    Stored values retain their original precedence. If it is unknown, any reading with a value overwrites them.
    """
    candidates = state.withColumn("_stored", lit(True)).unionByName(
        _to_update_candidates(readings, precedence).select(
            *state.columns, lit(False).alias("_stored")
        )
    )
    return _select_latest_values(candidates, col("_stored"))


def latest_by_arrival(history: DataFrame) -> DataFrame:
    """Return the latest values by ingestion time. Also supports streaming DataFrames.

    A late-arriving reading moves ``reading_time`` backwards.
    """
    candidates = _to_update_candidates(
        history, struct("ingestion_time", "reading_time")
    )
    return _select_latest_values(candidates, lit(False)).drop("precedence")


def latest_by_device_time(history: DataFrame) -> DataFrame:
    """Return the latest values by device time, so late-arriving data never overwrites a newer value."""
    candidates = _to_update_candidates(history, col("reading_time"))
    return _select_latest_values(
        candidates, lit(False), last_seen=F.max("ingestion_time")
    ).drop("precedence")


def format_published_values(
    latest: DataFrame, sensor_set_id: str | None = None
) -> DataFrame:
    """Format the latest values for the dashboard, with timestamps as UTC strings."""
    is_timestamp = {
        field.name: field.dataType == schemas.TIME for field in schemas.LATEST_STATE
    }
    output_columns = (
        iso_text(name).alias(name) if is_timestamp[name] else name
        for name in schemas.PUBLISHED_VALUES.names
    )
    return filter_by_set(latest, sensor_set_id).select(*output_columns)


def get_sensor_details(
    sensors: DataFrame, sensor_sets: DataFrame, latest: DataFrame
) -> DataFrame:
    """Return registered sensors with their hardware and latest values, omitting values reported under another set."""
    join_keys = ["sensor_id", "sensor_set_id"]
    hardware_columns = ["position_x_ft", "position_y_ft", "board", "light_sensor_model"]
    value_columns = [
        "light_intensity",
        "battery_percent",
        "wifi_dbm",
        "chip_temp_f",
        "last_seen",
    ]
    last_seen_local = fill_not_available(
        format_local_time("last_seen", col("zone"), "yyyy-MM-dd HH:mm")
    )
    return (
        with_timezone(sensors, sensor_sets)
        .join(latest, join_keys, "left")
        .select(
            *join_keys,
            *hardware_columns,
            *value_columns,
            last_seen_local.alias("last_seen_local"),
        )
    )
