"""Tests for message validation, field profiling and parsing. The malformed messages are synthetic."""

import json

import pytest

from luxfield.jobs import ingest
from luxfield.operators import messages
from luxfield.sources.table import Stamp, Table
from tests.support import at, frame, collect_tuples

NOW = at("13:00")


def sample(time, intensity, **fields):
    return {
        "sensor_id": "a",
        "timestamp": f"2025-04-07T{time}Z",
        "light_intensity": intensity,
        **fields,
    }


def make_minute_readings(spark, rows):
    return frame(
        spark,
        "minute_readings",
        [
            ("a", at(time), value, "s", at(updated_at))
            for time, value, updated_at in rows
        ],
    )


@pytest.fixture
def raw(spark):
    invalid_readings = [
        sample("12:01:00", None),
        sample("12:01:00", 1, sensor_id={"k": 1}),
        sample("bad", 1),
    ]
    rows = [
        (
            json.dumps([sample("12:00:10", 1.5, sensor_set_id="s"), 5, "x", None]),
            at("12:05"),
        ),
        (json.dumps([sample("12:00:25", "12.5")]), at("12:05")),
        (json.dumps(invalid_readings), at("12:06")),
        (json.dumps(sample("12:02:00", 1)), at("12:07")),
        ("[{bad", at("12:07")),
        (json.dumps([sample("12:03:00", 3)]), None),
    ]
    return frame(spark, "raw_messages", rows)


def test_valid_bodies_are_normalized_to_arrays_and_rejected_bodies_keep_raw_text(
    spark, lake
):
    bodies_df = frame(
        spark,
        "raw_messages",
        [('[{"value": 42}]',), (' {"status": "☀"}\n',), ("[]",), ('"text"',), ("{",)],
    )
    valid_table = lake.table("passed_bodies")
    rejected_table = lake.table("refused_bodies")
    for _ in range(2):
        ingest.validate_and_route_bodies(
            bodies_df, valid_table, rejected_table, Stamp("upload", 0)
        )
    assert [
        json.loads(payload)
        for _, payload in collect_tuples(valid_table.read(), "verdict", "payload")
    ] == [
        [{"value": 42}],
        [{"status": "☀"}],
    ]
    assert collect_tuples(rejected_table.read(), "verdict", "payload") == [
        ("empty_array", "[]"),
        ("invalid_json", "{"),
        ("not_list_or_object", '"text"'),
    ]


def test_duplicate_json_key_is_profiled_once_using_last_value(spark):
    profile_df = messages.profile_fields(
        frame(spark, "raw_messages", [('[{"k": 1, "k": "x", "a.b": {"k": null}}]',)])
    )
    assert collect_tuples(profile_df, "field_name", "json_type", "occurrences") == [
        ("a.b", "object", 1),
        ("k", "string", 1),
    ]


def test_numeric_ids_preserve_original_formatting(spark):
    payload = '[{"sensor_id": 1.50, "sensor_set_id":7.0}, {"sensor_id": 1e3, "sensor_set_id": 7}]'
    exploded_df = messages.explode_messages(frame(spark, "raw_messages", [(payload,)]))
    assert collect_tuples(exploded_df, "sensor_id", "sensor_set_id") == [
        ("1.50", "7.0"),
        ("1e3", "7"),
    ]
