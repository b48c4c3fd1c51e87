"""Tests for reading history, latest values, notifications, logs and feeds. All device messages are synthetic."""

from datetime import timedelta

import pytest
from luxfield.jobs import live as jobs
from luxfield.operators import feed, latest, live
from luxfield.schemas import PUBLISHED_VALUES
from luxfield.sources.topic import parse_kafka_records
from tests.support import (
    at,
    make_topic_message,
    frame,
    read_json_lines,
    collect_dicts,
    collect_tuples,
)


def make_reading(time, **fields):
    return {"sensor_id": "a", "timestamp": f"2025-04-07T{time}:00Z", **fields}


TOPIC_MESSAGES = [
    make_topic_message(
        1,
        at("12:01"),
        [
            make_reading(
                "12:00",
                light_intensity=5,
                battery_percent=80,
                sensor_set_id="s",
                status="x",
            )
        ],
    ),
    make_topic_message(
        2,
        at("12:06"),
        make_reading(
            "12:05", light_intensity=None, wifi_dbm=-60, sensor_set_id="", status=""
        ),
    ),
    make_topic_message(
        3,
        at("12:06"),
        [
            make_reading("12:00", wifi_dbm="weak"),
            make_reading("11:00", light_intensity=7),
        ],
    ),
]
LAST_VALUE_COLUMNS = (
    "sensor_set_id",
    "reading_time",
    "light_intensity",
    "light_intensity_timestamp",
    "battery_percent",
    "status",
)


@pytest.mark.parametrize("batches", [[[0, 1, 2]], [[2], [0], [1], [0]]])
def test_latest_values_are_independent_of_batching(spark, lake, batches):
    table = lake.table("latest_state")
    for batch in batches:
        jobs.upsert_latest_values(
            live.live_readings(
                frame(spark, "topic_messages", [TOPIC_MESSAGES[n] for n in batch])
            ),
            table,
        )
    assert collect_tuples(table.read(), *LAST_VALUE_COLUMNS) == [
        ("s", at("11:00"), 7.0, at("11:00"), 80, "")
    ]


def test_late_reading_does_not_overwrite_newer_values_by_device_time(spark):
    history_df = live.live_readings(frame(spark, "topic_messages", TOPIC_MESSAGES))
    assert collect_tuples(
        latest.latest_by_device_time(history_df), *LAST_VALUE_COLUMNS
    ) == [("s", at("12:05"), 5.0, at("12:00"), 80, "")]


def test_history_upsert_keeps_entire_row_with_latest_ingestion_time(spark, lake):
    table = lake.table("live_readings")
    for row in (
        make_topic_message(9, at("12:30"), make_reading("12:00", wifi_dbm=-1)),
        TOPIC_MESSAGES[0],
    ):
        jobs.upsert_history(
            live.live_readings(frame(spark, "topic_messages", [row])), table
        )
    assert collect_tuples(
        table.read(), "ingestion_time", "light_intensity", "wifi_dbm"
    ) == [(at("12:30"), None, -1)]


def test_notifications_preserve_number_formatting_and_are_deduplicated(spark, lake):
    payload = """[
        {"sensor_id": "a", "status": "[wake] battery", "battery_voltage" : 3.70, "battery_percent": "85 pct"},
        {"sensor_id": 7, "sensor_set_id": "s", "st\\u0061tus": "[boot] 100% \\"wifi_dbm\\": 1"},
        {"status": "battery weak"}
    ]"""
    messages_df = frame(
        spark, "topic_messages", [make_topic_message(1, at("12:00"), payload)] * 2
    )
    outbox = lake.table("outbox")
    assert [
        jobs.queue_notifications(messages_df, outbox).count() for _ in range(2)
    ] == [2, 0]
    assert collect_tuples(outbox.read(), "title", "body", "by_email") == [
        (
            "Battery a: 85 pct% (3.70V)",
            "Sensor: a\nBattery: 3.70V (85 pct%)\nWiFi: N/AdBm\nSensor Set: Unknown Sensor Set",
            False,
        ),
        ("Sensor Unknown Sensor", '[boot] 100% "wifi_dbm": 1\n\nSensor Set: s', True),
    ]


def test_action_log_includes_original_readings(spark, lake):
    pings = [
        make_reading("12:00", light_intensity=None),
        make_reading("11:59", extra={"deep": [1, None]}),
    ]
    status_report = make_reading("12:00", status=None)
    messages_df = frame(
        spark,
        "topic_messages",
        [make_topic_message(1, at("12:00"), [5, pings[0], status_report, pings[1]])],
    )
    for _ in range(2):
        jobs.write_action_log(messages_df, lake.table("action_log"))
    entries = read_json_lines(lake.path("action_log"))
    entries_by_name = {entry["log_name"]: entry for entry in entries}
    assert len(entries) == 3 and all(
        entry["severity"] == "INFO" and entry["message"] for entry in entries
    )
    assert entries_by_name["sensor_status_ping"]["data_payload"] == pings
    assert (
        entries_by_name["sensor_status_message_skipped"]["data_payload"]
        == status_report
    )
    assert "data_payload" not in entries_by_name["sensor_data_point_metric"]


def simulate_polling(history):
    """Poll the history at one-minute intervals and return every changed sensor set snapshot."""
    changed_snapshots, current_snapshots = {}, {}
    for minute in range(30):
        poll_time = at("2025-04-09T22:39") + timedelta(minutes=minute)
        last_seen, set_by_sensor = {}, {}
        for row in sorted(
            history, key=lambda row: (row["ingestion_time"], row["reading_time"])
        ):
            if row["ingestion_time"] <= poll_time:
                last_seen[row["sensor_id"]] = row["ingestion_time"]
                set_by_sensor[row["sensor_id"]] = row[
                    "sensor_set_id"
                ] or set_by_sensor.get(row["sensor_id"])
        for set_id in {*set_by_sensor.values(), *current_snapshots} - {None}:
            snapshot = {
                sensor: seen_at
                for sensor, seen_at in last_seen.items()
                if set_by_sensor[sensor] == set_id
            }
            if snapshot != current_snapshots.get(set_id, {}):
                changed_snapshots[set_id, poll_time] = current_snapshots[set_id] = (
                    snapshot
                )
    return changed_snapshots


@pytest.mark.parametrize("sensors_per_record", [2, None])
def test_update_records_match_polled_snapshots(spark, awkward, sensors_per_record):
    observations_df = feed.build_poll_observations(
        frame(spark, "live_readings", awkward["live_readings"])
    )
    actual, parts = {}, {}
    for record in collect_dicts(
        feed.build_update_records(
            observations_df,
            feed.detect_set_updates(observations_df),
            sensors_per_record,
        )
    ):
        key = record["sensor_set_id"], at(record["timestamp"])
        actual.setdefault(key, {}).update(
            {row["sensor_id"]: at(row["last_seen"]) for row in record["readings"]}
        )
        parts.setdefault((*key, record.get("parts", 1)), []).append(
            record.get("part", 1)
        )
    assert actual == simulate_polling(awkward["live_readings"])
    assert {} in actual.values()
    assert all(
        sorted(part_numbers) == list(range(1, total + 1))
        for (*_, total), part_numbers in parts.items()
    )


def test_parses_kafka_records_into_topic_messages(spark):
    payload = "[" + "1, " * 100 + '"☀"]'
    rows = [(0, 5, at("12:00"), payload.encode()), (1, 5, at("12:00"), None)]
    kafka_df = frame(
        spark, "partition int, offset long, timestamp timestamp, value binary", rows
    )
    messages_df = live.decode_distinct_messages(parse_kafka_records(kafka_df))
    assert collect_tuples(messages_df, "message_id", "payload") == [
        (5, payload),
        (2**48 + 5, None),
    ]
