"""Tests for weather imports and views. The malformed responses are synthetic."""

import json
from datetime import date

import pytest
from luxfield.jobs.weather import import_weather
from luxfield.operators import weather_views
from luxfield.schemas import DAILY_NUMBERS
from luxfield.session import StepsFailedError
from luxfield.sources.responses import read_response_files
from tests.support import at, frame, collect_dicts, stop_before_write, collect_tuples

NOW = at("2025-04-10T01:00")
DAILY_SECTION = {
    "time": ["2025-04-07"],
    "sunrise": ["none"],
    "sunset": ["2025-04-08T01:45"],
    **{name: [None] for name in DAILY_NUMBERS},
}
HOURLY_SECTION = {
    "time": ["2025-04-07T00:00", "bad", "2025-04-07T02:00"],
    "temperature_2m": [1.0, 2.0],
}


@pytest.fixture
def sets(spark):
    return frame(
        spark, "sensor_sets", [("s", "America/Chicago", 43.0, -89.0), ("t", None)]
    )


@pytest.fixture
def responses(spark):
    parseable_body = json.dumps({"daily": DAILY_SECTION, "hourly": HOURLY_SECTION})
    rows = [
        (1, "s", NOW, 200, parseable_body),
        (2, "unknown", NOW, 500, parseable_body),
        (3, "t", NOW, 500, parseable_body),
        (
            4,
            "t",
            NOW,
            200,
            '{"hourly": {"time": ["2025-04-07T00:00"], "uv_index": ["3"]}}',
        ),
    ]
    return frame(spark, "weather_responses", rows)


def test_import_is_idempotent(responses, sets, lake):
    for _ in range(2):
        assert import_weather(responses, sets, lake) == {"daily": 1, "hourly": 2}
        assert collect_tuples(
            lake.table("hourly_weather").read(),
            "weather_time",
            "temperature_2m",
            "latitude",
        ) == [
            (at("00:00"), 1.0, 43.0),
            (at("02:00"), 0.0, 43.0),
        ]
        assert collect_tuples(
            lake.table("daily_weather").read(), "sunrise", "sunset", "rain_sum"
        ) == [(None, at("2025-04-08T01:45"), 0.0)]
        assert collect_tuples(
            lake.table("rejected_weather").read(), "source_id", "position", "reason"
        ) == [
            (1, 1, "bad_hour"),
            (2, None, "unknown_set"),
            (3, None, "http_error"),
            (4, None, "bad_json"),
        ]
        assert lake.table("weather_outcomes").read().count() == 4


def test_imports_responses_from_files(spark, sets, lake, tmp_path):
    body_by_set = {
        "s": json.dumps({"daily": DAILY_SECTION, "hourly": HOURLY_SECTION}, indent=1),
        "t": "<html>",
        "007": "{}",
    }
    for set_id, body in body_by_set.items():
        partition_dir = tmp_path / "landed" / f"sensor_set_id={set_id}"
        partition_dir.mkdir(parents=True)
        (partition_dir / "monday.json").write_text(body)
    responses_df = read_response_files(spark, str(tmp_path / "landed"))
    assert import_weather(responses_df, sets, lake) == {"daily": 1, "hourly": 2}
    outcomes = collect_tuples(
        lake.table("weather_outcomes").read(), "sensor_set_id", "outcome"
    )
    assert outcomes == [("007", "unknown_set"), ("s", "ok"), ("t", "bad_json")]


def test_non_array_fields_are_treated_as_missing(spark, sets, lake):
    hourly_section = {"uv_index": {"deep": [1]}, "visibility": "far", **HOURLY_SECTION}
    responses_df = frame(
        spark,
        "weather_responses",
        [(1, "s", NOW, 200, json.dumps({"daily": [5], "hourly": hourly_section}))],
    )
    assert import_weather(responses_df, sets, lake) == {"daily": 0, "hourly": 2}
    assert collect_tuples(
        lake.table("hourly_weather").read(), "temperature_2m", "uv_index"
    ) == [(0.0, 0.0), (1.0, 0.0)]


def test_missing_numeric_values_can_remain_null(responses, sets, lake):
    import_weather(responses, sets, lake, ["hourly"], missing=None)
    assert collect_tuples(lake.table("hourly_weather").read(), "temperature_2m") == [
        (None,),
        (1.0,),
    ]


def test_hourly_import_succeeds_when_daily_import_fails(responses, sets, lake):
    with stop_before_write("daily_weather"), pytest.raises(
        StepsFailedError
    ) as exc_info:
        import_weather(responses, sets, lake)
    assert list(exc_info.value.errors) == ["daily"]
    assert [
        lake.table(name).read().count() for name in ("daily_weather", "hourly_weather")
    ] == [0, 2]


@pytest.fixture
def daily(spark):
    rows = [
        (date(2025, 4, 6), "s", at("2025-04-06T11:05")),
        (date(2025, 4, 7), "s"),
        (date(2025, 4, 8), None),
    ]
    return frame(spark, "daily_weather", rows)


@pytest.fixture
def hourly(spark):
    times = [
        "2025-04-08T05:00",
        "2025-04-08T04:30",
        "2025-04-08T04:00",
        "2025-04-07T05:00",
        "2025-04-07T04:00",
    ]
    return frame(
        spark,
        "hourly_weather",
        [(at(time), set_id) for time in times for set_id in ("s", "")],
    )


def test_views_filter_by_sensor_set_and_local_date(daily, hourly, sets):
    daily_view_df = weather_views.build_daily_view(daily, sets, "s", date(2025, 4, 6))
    assert collect_tuples(daily_view_df, "sunrise", "sunset") == [
        ("6:05:00 AM (America/Chicago)", "N/A")
    ]
    hourly_rows = collect_dicts(
        weather_views.build_hourly_view(hourly, sets, "s", date(2025, 4, 7))
    )
    assert [row["local_clock"] for row in hourly_rows] == ["00:00", "23:00", "23:30"]
