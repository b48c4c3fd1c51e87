"""Device health metrics: battery, firmware and Wi-Fi signal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    grouping,
    isnotnull,
    isnull,
    lit,
    nullif,
    try_divide,
    when,
)

from luxfield.functions.times import DAY_SECONDS, seconds_between
from luxfield.operators.projections import has_set_id, exclude_test_set
from luxfield.operators.sequences import forward_fill, find_runs, same_value
from luxfield.operators.status import BOOT_BATTERY_PREFIX, BOOT_PREFIX, SILENCE_SECONDS

# Minimum increase, in percentage points, that counts as a recharge. Smaller increases are gauge noise.
RECHARGE_THRESHOLD_PERCENT = 10


def is_reboot() -> Column:
    """Return whether a row is a boot event, excluding the battery report that follows a boot."""
    status = col("status")
    return (
        status.startswith(BOOT_PREFIX) & ~status.startswith(BOOT_BATTERY_PREFIX)
    ).eqNullSafe(True)


def find_discharge_cycles(history: DataFrame) -> DataFrame:
    """Find battery discharge cycles with their drain rate and, for the current cycle, the estimated days left."""

    def not_recharged(previous: Column, current: Column) -> Column:
        return (
            current["battery_percent"].cast("long") - previous["battery_percent"]
            < RECHARGE_THRESHOLD_PERCENT
        )

    reports = history.filter(isnotnull("battery_percent"))
    cycles = find_runs(
        reports,
        ["sensor_id"],
        "reading_time",
        not_recharged,
        values=["battery_percent"],
    )
    start_percent = col("first.battery_percent")
    end_percent = col("last.battery_percent")
    drain_rate = try_divide(
        start_percent.cast("long") - end_percent,
        seconds_between("first.reading_time", "last.reading_time") / DAY_SECONDS,
    )
    return cycles.select(
        "sensor_id",
        col("first.reading_time").alias("started_at"),
        col("last.reading_time").alias("ended_at"),
        start_percent.alias("start_percent"),
        end_percent.alias("end_percent"),
        col("row_count").alias("report_count"),
        drain_rate.alias("drain_per_day"),
        when(isnull("next_start") & (drain_rate > 0), end_percent / drain_rate).alias(
            "days_left"
        ),
    )


def find_firmware_periods(history: DataFrame) -> DataFrame:
    """Return each sensor's firmware validity periods, with the boot count for each period."""
    firmware_events = history.select(
        "sensor_id",
        "reading_time",
        nullif("commit_sha", lit("")).alias("commit_sha"),
        is_reboot().cast("long").alias("boot_count"),
    ).filter(isnotnull("commit_sha") | (col("boot_count") > 0))
    filled_events = forward_fill(
        firmware_events, ["sensor_id"], "reading_time", "commit_sha"
    ).dropna(subset="commit_sha")
    periods = find_runs(
        filled_events,
        ["sensor_id"],
        "reading_time",
        same_value("commit_sha"),
        values=["commit_sha"],
        sums=["boot_count"],
    )
    return periods.select(
        "sensor_id",
        col("first.reading_time").alias("valid_from"),
        col("next_start").alias("valid_to"),
        "first.commit_sha",
        "boot_count",
    )


def find_set_membership_periods(docs: DataFrame) -> DataFrame:
    """Return each sensor's set membership periods. Documents without a set do not end a period."""
    periods = find_runs(
        docs.filter(has_set_id()),
        ["sensor_id"],
        "observation_minute",
        same_value("sensor_set_id"),
        values=["sensor_set_id"],
        chunk_seconds=DAY_SECONDS,
    )
    return periods.select(
        "sensor_id",
        "first.sensor_set_id",
        col("first.observation_minute").alias("valid_from"),
        col("next_start").alias("valid_to"),
        col("row_count").alias("doc_count"),
    )


def fleet_health(sensors: DataFrame, latest: DataFrame) -> DataFrame:
    """Aggregate offline counts, battery, signal and temperature by board and antenna, by board, and fleet-wide.

    Offline status is measured against the latest ``last_seen`` across all sensors.
    """
    max_last_seen = latest.agg(F.max("last_seen")).scalar()
    devices = (
        exclude_test_set(sensors)
        .join(latest.drop("sensor_set_id"), "sensor_id", "left")
        .withColumn(
            "is_offline", seconds_between("last_seen", max_last_seen) > SILENCE_SECONDS
        )
    )
    measures = [
        count("*").alias("sensor_count"),
        count_if(isnull("last_seen")).alias("never_seen"),
        count_if("is_offline").alias("offline"),
        avg("battery_percent").alias("mean_battery_percent"),
        avg("wifi_dbm").alias("mean_wifi_dbm"),
        F.max("chip_temp_f").alias("max_chip_temp_f"),
    ]
    grain = when(grouping("wifi_antenna") == 0, "antenna").otherwise("board")
    by_hardware = devices.groupingSets(
        [["board", "wifi_antenna"], ["board"]], "board", "wifi_antenna"
    ).agg(grain.alias("grain"), *measures)
    # Aggregate the total separately because a rollup returns no total row for empty input.
    total = devices.agg(lit("fleet").alias("grain"), *measures)
    return by_hardware.select("grain", *by_hardware.drop("grain").columns).unionByName(
        total, allowMissingColumns=True
    )
