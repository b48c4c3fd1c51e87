"""Change feeds for dashboards that poll a sensor set once a minute."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    explode_outer,
    greatest,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    timestamp_micros,
    unix_micros,
    when,
)

from luxfield import schemas
from luxfield.functions.times import (
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    timestamp_lit,
    iso_text,
    seconds_between,
)
from luxfield.operators.joins import join_summary
from luxfield.operators.keyed import symmetric_difference, first_per_key
from luxfield.operators.latest import format_published_values
from luxfield.operators.projections import has_set_id
from luxfield.operators.sequences import cumulative_window


def build_poll_observations(
    history: DataFrame, poll_seconds: int = MINUTE_SECONDS
) -> DataFrame:
    """Return one row per sensor and poll with new readings, starting when the sensor first reports a set.

    Each row is valid from ``poll_time`` until ``next_poll``; ``former_set`` is the set at the previous poll.
    Readings are aggregated per poll first, so a high-volume sensor does not skew the window partitions.
    """
    ingestion_micros = unix_micros("ingestion_time")
    poll_time = timestamp_micros(
        ingestion_micros
        + pmod(-ingestion_micros, lit(poll_seconds * MICROS_PER_SECOND))
    )
    latest_with_set = F.max(
        when(has_set_id(), struct("ingestion_time", "reading_time", "sensor_set_id"))
    )
    sensor_window = Window.partitionBy("sensor_id").orderBy("poll_time")
    return (
        history.groupBy("sensor_id", poll_time.alias("poll_time"))
        .agg(
            F.max("ingestion_time").alias("last_seen"),
            latest_with_set["sensor_set_id"].alias("sensor_set_id"),
        )
        .withColumn(
            "sensor_set_id",
            last("sensor_set_id", True).over(cumulative_window(sensor_window)),
        )
        .withColumns(
            {
                "former_set": lag("sensor_set_id").over(sensor_window),
                "next_poll": lead("poll_time").over(sensor_window),
            }
        )
        .filter(isnotnull("sensor_set_id"))
    )


def detect_set_updates(
    observations: DataFrame, poll_seconds: int = MINUTE_SECONDS
) -> DataFrame:
    """Return one row per set and poll where the snapshot changed, with added, removed and changed counts."""
    current_set = col("sensor_set_id")
    previous_set = col("former_set")
    same_set = current_set.eqNullSafe(previous_set)
    affected_set = explode(
        when(same_set | previous_set.isNull(), array(current_set)).otherwise(
            array(current_set, previous_set)
        )
    )
    set_window = Window.partitionBy("sensor_set_id").orderBy("poll_time")
    polls_since_last = (
        seconds_between(lag("poll_time").over(set_window), "poll_time") / poll_seconds
    )
    return (
        observations.withColumn("affected_set", affected_set)
        .groupBy("affected_set", "poll_time")
        .agg(
            count_if(~same_set & (col("affected_set") == current_set)).alias("added"),
            count_if(col("affected_set") != current_set).alias("removed"),
            count_if(same_set).alias("changed"),
        )
        .withColumnRenamed("affected_set", "sensor_set_id")
        .withColumns(
            {
                "sensor_count": F.sum(col("added") - col("removed")).over(
                    cumulative_window(set_window)
                ),
                "heartbeats": coalesce(polls_since_last.cast("long") - 1, lit(0)),
            }
        )
    )


def build_update_records(
    observations: DataFrame, updates: DataFrame, sensors_per_record: int | None = None
) -> DataFrame:
    """Build one record per update, with the set's full snapshot at that poll in ``readings``.

    For consumers with a record size limit, set ``sensors_per_record`` to split each update into numbered parts.
    """
    numbered = updates.withColumn(
        "number",
        row_number().over(Window.partitionBy("sensor_set_id").orderBy("poll_time")),
    ).withColumn(
        "last_number", F.max("number").over(Window.partitionBy("sensor_set_id"))
    )

    # An observation starts and ends at updates of its set, so it maps to a range of update numbers.
    starts = numbered.select(
        "sensor_set_id", "poll_time", col("number").alias("first_number"), "last_number"
    )
    ends = numbered.select(
        "sensor_set_id", col("poll_time").alias("next_poll"), col("number").alias("end")
    )
    update_numbers = sequence("first_number", coalesce(col("end") - 1, "last_number"))
    readings = (
        observations.join(ends, ["sensor_set_id", "next_poll"], "left")
        .join(starts, ["sensor_set_id", "poll_time"])
        .withColumn(
            "reading", struct("sensor_id", iso_text("last_seen").alias("last_seen"))
        )
        .select("sensor_set_id", "reading", explode(update_numbers).alias("number"))
    )
    headers = numbered.select("sensor_set_id", "number", "poll_time", "sensor_count")
    if sensors_per_record is None:
        return _assemble_records(readings, headers, ["sensor_set_id", "number"]).drop(
            "number"
        )
    num_parts = greatest(ceil(col("sensor_count") / sensors_per_record), lit(1)).cast(
        "int"
    )
    headers = headers.withColumn("parts", num_parts)
    readings = join_summary(readings, headers, ["sensor_set_id", "number"])
    # Emit every part, including empty ones, so consumers can tell when a snapshot is complete.
    return _assemble_records(
        readings.withColumn("part", pmod(F.hash("reading.sensor_id"), "parts") + 1),
        headers.withColumn("part", explode(sequence(lit(1), "parts"))),
        ["sensor_set_id", "number", "part", "parts"],
    ).drop("number")


def _assemble_records(
    readings: DataFrame, headers: DataFrame, keys: list[str]
) -> DataFrame:
    """Build one update record per header, collecting the matching ``reading`` values into a sorted array."""
    return (
        readings.unionByName(headers, allowMissingColumns=True)
        .groupBy(*keys)
        .agg(
            F.max("poll_time").alias("poll_time"),
            sort_array(collect_list("reading")).alias("readings"),
        )
        .select(
            lit("update").alias("type"),
            *keys,
            iso_text("poll_time").alias("timestamp"),
            "readings",
        )
    )


def diff_snapshots(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return each set's ``added``, ``removed`` and ``changed`` sensors, comparing snapshots on ``last_seen``."""
    keys = ["sensor_set_id", "sensor_id"]

    def project_snapshot(snapshot: DataFrame, alias: str) -> DataFrame:
        return snapshot.filter(has_set_id()).select(
            *keys, struct("last_seen").alias(alias)
        )

    change_type = (
        when(isnull("old"), "added")
        .when(isnull("new"), "removed")
        .when(~col("old.last_seen").eqNullSafe(col("new.last_seen")), "changed")
    )
    joined = project_snapshot(old, "old").join(
        project_snapshot(new, "new"), keys, "full"
    )
    return joined.filter(change_type.isNotNull()).select(
        *keys,
        change_type.alias("change"),
        col("old.last_seen").alias("old_last_seen"),
        col("new.last_seen").alias("new_last_seen"),
    )


def build_poll_snapshots(latest: DataFrame, sensor_sets: DataFrame) -> DataFrame:
    """Return published sensor values for each registered set. An empty set gets one row with a null sensor."""
    return sensor_sets.select("sensor_set_id").join(
        format_published_values(latest), "sensor_set_id", "left"
    )


def build_poll_records(
    old: DataFrame, new: DataFrame, poll_time: datetime
) -> DataFrame:
    """Build each set's feed records from the ``old`` and ``new`` results of ``build_poll_snapshots``.

    New sets get a ``connected`` record. New and changed sets get an ``update`` with all published values, and
    unchanged sets get a ``heartbeat``. All values are compared because an out-of-order row can change a value
    without advancing ``last_seen``.
    """
    keys = ["sensor_set_id"]
    poll_timestamp = timestamp_lit(poll_time)
    current_sets = new.select(*keys).distinct()
    snapshots = (
        snapshot.select(*schemas.PUBLISHED_VALUES.names) for snapshot in (old, new)
    )
    changed_sets = current_sets.join(
        symmetric_difference(*snapshots), keys, "left_semi"
    )
    readings = new.join(changed_sets, keys, "left_semi").filter(isnotnull("sensor_id"))
    readings = readings.select(
        *keys, struct(*schemas.PUBLISHED_VALUES.names).alias("reading")
    )
    control_records = (
        current_sets.join(old, keys, "left_anti")
        .withColumn("type", lit("connected"))
        .unionByName(
            current_sets.join(changed_sets, keys, "left_anti").withColumn(
                "type", lit("heartbeat")
            )
        )
        .withColumn("timestamp", iso_text(poll_timestamp))
    )
    updates = _assemble_records(
        readings, changed_sets.withColumn("poll_time", poll_timestamp), keys
    )
    return control_records.unionByName(updates, allowMissingColumns=True)


def build_subscriber_view(records: DataFrame) -> DataFrame:
    """Reconstruct subscriber state per set: the ``connected`` record and each sensor in the latest update."""
    state_records = records.filter(col("type") != "heartbeat").withColumnRenamed(
        "type", "record_type"
    )
    latest_records = first_per_key(
        state_records, ["sensor_set_id", "record_type"], [desc("poll")]
    )
    fields = (
        f"reading.{name}"
        for name in schemas.PUBLISHED_VALUES.names
        if name != "sensor_set_id"
    )
    return latest_records.withColumn("reading", explode_outer("readings")).select(
        "sensor_set_id", "record_type", *fields
    )
