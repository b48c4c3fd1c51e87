"""Classify status reports and pings, and derive notifications, log entries and monitoring series.

A reading with a ``status`` key is a status report, even if the value is null; any other object is a ping.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_sort,
    coalesce,
    col,
    collect_list,
    explode,
    format_string,
    isnotnull,
    isnull,
    lit,
    struct,
    to_variant_object,
    try_variant_get,
    when,
)

from luxfield.functions import json_values as J
from luxfield.functions.display import fill_not_available
from luxfield.functions.times import (
    MINUTE_SECONDS,
    floor_time,
    timestamp_lit,
    plus_seconds,
    seconds_between,
)
from luxfield.operators.live import (
    deduplicate_messages,
    identify_senders,
    explode_message_elements,
)
from luxfield.operators.messages import decode_deliveries
from luxfield.operators.projections import exclude_test_set

SERIES_KEYS = ("sensor_set_id", "sensor_id")

# A sensor that is inactive for longer than this is considered offline.
SILENCE_SECONDS = 900

# Placeholders for ids that are missing or are not strings.
UNKNOWN_SENSOR = "Unknown Sensor"
UNKNOWN_SET = "Unknown Sensor Set"

# Status strings sent by the firmware.
BATTERY_STATUS = "battery"
BOOT_PREFIX = "[boot]"
BOOT_BATTERY_PREFIX = "[boot] battery"
WAKE_BATTERY_PREFIX = "[wake] battery"

# Log names used in monitoring filters.
BATTERY_LOG = "sensor_status_battery_notification_sent"
BOOT_LOG = "sensor_status_boot_notification_sent"
SKIPPED_LOG = "sensor_status_message_skipped"
PING_LOG = "sensor_status_ping"
METRIC_LOG = "sensor_data_point_metric"

# Notification templates.
BATTERY_TITLE = "Battery %s: %s%% (%sV)"
BATTERY_BODY = "Sensor: %s\nBattery: %sV (%s%%)\nWiFi: %sdBm\nSensor Set: %s"
BOOT_TITLE = "Sensor %s"
BOOT_BODY = "%s\n\nSensor Set: %s"


def status_class(status: Column) -> Column:
    """Classify a status as ``battery`` or ``boot``; any other value, including null, is ``skipped``."""
    is_battery = (
        (status == BATTERY_STATUS)
        | status.startswith(BOOT_BATTERY_PREFIX)
        | status.startswith(WAKE_BATTERY_PREFIX)
    )
    return (
        when(is_battery, "battery")
        .when(status.startswith(BOOT_PREFIX), "boot")
        .otherwise("skipped")
    )


def extract_signals(elements: DataFrame) -> DataFrame:
    """Select objects and their senders from identified or validated elements; ``status_class`` is null for pings."""
    return elements.filter(isnotnull("has_status")).select(
        "message_id",
        "element_index",
        "publish_time",
        "element",
        coalesce("sensor_id", lit(UNKNOWN_SENSOR)).alias("sensor_id"),
        coalesce("sensor_set_id", lit(UNKNOWN_SET)).alias("sensor_set_id"),
        "status",
        when(col("has_status"), status_class(col("status"))).alias("status_class"),
    )


def extract_message_signals(messages: DataFrame) -> DataFrame:
    """Extract status reports and pings from decoded messages."""
    return extract_signals(identify_senders(explode_message_elements(messages)))


def prefilter_status_messages(messages: DataFrame) -> DataFrame:
    """Filter out most decoded messages that contain only samples, without parsing them."""
    return messages.filter(J.may_contain_key(col("payload"), "status"))


def decode_status_messages(deliveries: DataFrame) -> DataFrame:
    """Decode and deduplicate messages that may contain a status report. Only this small subset is shuffled."""
    return deduplicate_messages(
        prefilter_status_messages(decode_deliveries(deliveries))
    )


def status_reports(messages: DataFrame) -> DataFrame:
    """Extract and classify the status reports in decoded messages."""
    return (
        extract_message_signals(messages)
        .filter(isnotnull("status_class"))
        .drop("element")
    )


def build_notifications(messages: DataFrame) -> DataFrame:
    """Build a title and body for each battery and boot report; boot reports are also flagged for e-mail."""
    gauges = ("battery_percent", "battery_voltage", "wifi_dbm")
    quoted_messages = messages.withColumn(
        "payload", J.quote_numbers(col("payload"), gauges)
    )
    percent, volts, wifi = (
        fill_not_available(try_variant_get("element", f"$.{key}", "string"))
        for key in gauges
    )
    is_boot = col("status_class") == "boot"
    title = when(is_boot, format_string(BOOT_TITLE, "sensor_id")).otherwise(
        format_string(BATTERY_TITLE, "sensor_id", percent, volts)
    )
    body = when(is_boot, format_string(BOOT_BODY, "status", "sensor_set_id")).otherwise(
        format_string(BATTERY_BODY, "sensor_id", volts, percent, wifi, "sensor_set_id")
    )
    return (
        extract_message_signals(quoted_messages)
        .filter(col("status_class").isin("battery", "boot"))
        .withColumns({"title": title, "body": body, "by_email": is_boot})
        .drop("element", "status")
    )


def _group_log_signals(signals: DataFrame) -> DataFrame:
    """Group pings by message and sender in element order, keeping each status report in its own group.

    A group never spans messages, so its size is bounded by the size of one message.
    """
    is_ping = isnull("status_class")
    sorted_elements = array_sort(
        collect_list(struct("element_index", "element")),
        lambda a, b: a["element_index"] - b["element_index"],
    )
    return (
        signals.withColumn("_report", when(~is_ping, col("element_index")))
        .groupBy(
            "message_id",
            "publish_time",
            *SERIES_KEYS,
            "status_class",
            "status",
            "_report",
        )
        .agg(
            F.min("element_index").alias("element_index"),
            when(is_ping, F.count("*")).alias("data_point_count"),
            sorted_elements["element"].alias("readings"),
        )
        .drop("_report")
    )


def action_log(signals: DataFrame) -> DataFrame:
    """Build one log entry per status report, plus a ping entry and a metric entry per message and ping sender.

    Expects the output of ``extract_signals``. Status and ping entries include the raw readings.
    """
    kind = col("status_class")
    count = col("data_point_count")
    readings = col("readings")
    is_ping = kind.isNull()
    is_metric = col("log_name") == METRIC_LOG
    status_log = (
        when(kind == "battery", BATTERY_LOG)
        .when(kind == "boot", BOOT_LOG)
        .otherwise(SKIPPED_LOG)
    )
    log_names = when(is_ping, lit([PING_LOG, METRIC_LOG])).otherwise(array(status_log))
    message = (
        when(
            is_metric, format_string("Counted %d data points of %s", count, "sensor_id")
        )
        .when(is_ping, format_string("%s sent %d data points", "sensor_id", count))
        .when(
            kind == "skipped",
            format_string("%s reported '%s'; no action needed", "sensor_id", "status"),
        )
        .otherwise(
            format_string(
                "%s reported '%s'; %s notification queued", "sensor_id", "status", kind
            )
        )
    )
    data_payload = when(~is_ping, readings[0]).when(
        ~is_metric, to_variant_object(readings)
    )
    return (
        _group_log_signals(signals)
        .withColumn("log_name", explode(log_names))
        .withColumns(
            {"severity": lit("INFO"), "message": message, "data_payload": data_payload}
        )
        .drop("readings", "status_class")
    )


def extract_monitored_pings(messages: DataFrame) -> DataFrame:
    """Extract pings and their publish times from decoded messages, excluding the test set."""
    pings = exclude_test_set(
        extract_message_signals(messages).filter(isnull("status_class"))
    )
    return pings.select("message_id", "publish_time", *SERIES_KEYS)


def ping_metrics(pings: DataFrame) -> DataFrame:
    """Count the messages containing pings and the individual pings, per series and minute."""
    return (
        pings.groupBy(
            "message_id",
            *SERIES_KEYS,
            floor_time("publish_time", MINUTE_SECONDS).alias("minute_start"),
        )
        .count()
        .groupBy(*SERIES_KEYS, "minute_start")
        .agg(F.count("*").alias("ping_count"), F.sum("count").alias("data_points"))
    )


def absence_alerts(ping_sessions: DataFrame, now: datetime) -> DataFrame:
    """Return an alert per session followed by a gap over ``SILENCE_SECONDS``, resolved when the next one starts."""
    idle_seconds = seconds_between(
        "session_end", coalesce("next_start", timestamp_lit(now))
    )
    return ping_sessions.filter(idle_seconds > SILENCE_SECONDS).select(
        *SERIES_KEYS,
        col("session_end").alias("last_ping"),
        plus_seconds("session_end", SILENCE_SECONDS).alias("fired_at"),
        col("next_start").alias("resolved_at"),
    )
