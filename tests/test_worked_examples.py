"""Boundary-case tests that run queries on small synthetic inputs and check hand-computed results."""

import json
from datetime import date, timedelta

import pytest

from luxfield.plans import dashboard, health, light, live, weather
from tests.support import (
    add_seconds,
    at,
    make_topic_message,
    collect_tuples,
    write_tables,
)

DAY = date(2025, 4, 7)
NEW_YORK_SENSOR_SETS = [("s", "America/New_York")]


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a query on the given tables and returns sorted rows, with optional projection."""
    return lambda query, *columns, **tables: collect_tuples(
        query(spark, write_tables(tmp_path, tables)), *columns
    )


def sensor(sensor_id, home="s", **values):
    return {"sensor_id": sensor_id, "sensor_set_id": home, **values}


def make_hourly_weather_row(time, home="s", **values):
    return {"weather_time": time, "sensor_set_id": home, **values}


def make_sensor_report(time, sensor_id="a", home="s", **values):
    return sensor(sensor_id, home, reading_time=time, ingestion_time=time, **values)


def make_quarter_hourly_docs(**levels):
    """Build level documents in sensor set "s" from each sensor's levels, at 15-minute intervals starting at noon."""
    return [
        (sensor_id, add_seconds(900 * i), level, "s")
        for sensor_id in levels
        for i, level in enumerate(levels[sensor_id])
    ]


def make_readings(**series):
    """Build reading rows from each sensor's (seconds after noon, value) pairs."""
    return [
        (sensor_id, add_seconds(seconds), float(value))
        for sensor_id, pairs in series.items()
        for seconds, value in pairs
    ]


def round_floats(rows):
    return [
        tuple(round(value, 6) if isinstance(value, float) else value for value in row)
        for row in rows
    ]


def test_device_retries_need_no_timestamp_and_exclude_redeliveries(run):
    boot_payload = {"sensor_id": "a", "status": "[boot]"}
    redelivered_payload = {"sensor_id": "b"}
    messages = [
        (2, 0, boot_payload),
        (1, 0, boot_payload),
        (3, 9, boot_payload),
        (3, 9, boot_payload),
        (4, 0, redelivered_payload),
        (4, 0, redelivered_payload),
    ]
    messages += [(5, 0, "{"), (6, 1, "{")]
    result = run(
        live.device_retries,
        topic_messages=[
            make_topic_message(message_id, add_seconds(offset), payload)
            for message_id, offset, payload in messages
        ],
    )
    assert result == [
        (False, 1, add_seconds(0), add_seconds(9), 2),
        (True, 5, add_seconds(0), add_seconds(1), 1),
    ]


def test_stage_freshness_ignores_future_timestamps(run):
    samples = [
        ("2025-04-10T00:50:30", "s"),
        ("2025-04-10T01:00:01", "s"),
        ("2025-04-10T01:00:00", None),
    ]
    result = run(
        health.stage_freshness,
        *(
            "sensor_set_id",
            "upload_lag_minutes",
            "downsample_lag_minutes",
            "export_lag_minutes",
        ),
        light_readings=[("a", at(time), 1.0, set_id) for time, set_id in samples],
        minute_readings=[("a", at("2025-04-10T00:40"), None, "s")],
        level_docs=[("a", at("2025-04-10T00:15"), 1, "s")],
    )
    assert result == [(None, 0, None, None), ("s", 9.5, 10.5, 25)]


def test_weather_revisions_compare_only_values_present_in_both_sources(run):
    times = [
        "2025-04-06T23:00",
        "2025-04-07T00:00",
        "2025-04-07T01:00",
        "2025-04-07T02:00",
        "2025-04-07T03:00",
    ]
    body = json.dumps(
        {"hourly": {"time": times, "cloud_cover": [10, 10, 16, None, 50]}}
    )
    result = run(
        weather.weather_revisions,
        sensor_sets=NEW_YORK_SENSOR_SETS,
        weather_responses=[(1, "s", at("2025-04-08T00:00"), 200, body)],
        hourly_weather=[
            make_hourly_weather_row(at(time), cloud_cover=10.0, uv_index=1.0)
            for time in times[:4]
        ],
    )
    assert result == [
        ("cloud_cover", 1, 2, 1, 3.0, 6.0),
        ("cloud_cover", 2, 1, 0, 0.0, 0.0),
    ]


def test_latest_state_drift_reports_added_changed_and_removed_rows(run):
    state = [
        sensor(sensor_id, last_seen=add_seconds(0))
        for sensor_id in ("same", "newer", "moved", "gone")
    ]
    history = [
        make_sensor_report(add_seconds(0), "same"),
        make_sensor_report(add_seconds(1), "newer"),
        make_sensor_report(add_seconds(0), "moved", "t"),
    ]
    assert run(
        live.latest_state_drift,
        latest_state=state,
        live_readings=[*history, make_sensor_report(add_seconds(0), "lost", "")],
    ) == [
        ("s", "gone", "removed", add_seconds(0), None),
        ("s", "moved", "removed", add_seconds(0), None),
        ("s", "newer", "changed", add_seconds(0), add_seconds(1)),
        ("t", "moved", "added", None, add_seconds(0)),
    ]


def test_sensor_set_assignment_ends_only_when_different_set_is_reported(run):
    docs = [
        ("a", add_seconds(43_200 * i), 1, set_id)
        for i, set_id in enumerate(["s", None, "", "s", "S", "s"])
    ]
    assert run(health.sensor_set_history, level_docs=docs) == [
        ("a", "S", add_seconds(172_800), add_seconds(216_000), 1),
        ("a", "s", add_seconds(0), add_seconds(172_800), 2),
        ("a", "s", add_seconds(216_000), None, 1),
    ]


def test_shade_horizon_bins_by_solar_position(run):
    # At 48 degrees north on the prime meridian in early April, the sun at 12:22 is just west of south
    # at an elevation of 48 degrees.
    levels = {
        "12:15": (40_000, 4000),
        "2025-04-08T12:15": (40_000, 36_000),
        "00:00": (40_000, 0),
    }
    docs = [
        (sensor_id, at(time), level, "s")
        for time, pair in levels.items()
        for sensor_id, level in zip("ab", pair)
    ]
    docs += [
        (f"{sensor_id}2", time, level, "nowhere") for sensor_id, time, level, _ in docs
    ]
    result = run(
        light.shade_horizon,
        level_docs=docs,
        sensor_sets=[("s", "UTC", 48.0, 0.0), ("nowhere",)],
    )
    assert result == [
        ("s", "a", 180, 45, 2, 1.0, 0.0),
        ("s", "b", 180, 45, 2, 0.5, 0.5),
    ]


def test_yard_sun_hours_at_class_boundaries(run):
    sunny_intervals = {"full": (24, 24), "nearly": (24, 23), "dull": (8, 7)}
    docs = [
        (
            set_id,
            add_seconds(86_400 * day + 900 * interval),
            32_000 if interval < sunny_count else 31_999,
            set_id,
        )
        for set_id, daily_counts in sunny_intervals.items()
        for day, sunny_count in enumerate(daily_counts)
        for interval in range(30)
    ]
    sensors = [
        sensor(set_id, set_id, position_x_ft=1.0, position_y_ft=1.0)
        for set_id in sunny_intervals
    ]
    columns = "sensor_set_id", "day_count", "sun_hours", "sun_class"
    cells = run(dashboard.yard_sun_hours, *columns, level_docs=docs, sensors=sensors)
    assert set(cells) == {
        ("dull", 2, 1.875, "shade"),
        ("full", 2, 6, "full sun"),
        ("nearly", 2, 5.875, "part sun"),
    }
    assert len(cells) == 3 * 133 * 33


def test_sensor_details_include_only_values_from_registered_set(run):
    state_fields = {"last_seen": at("03:59:59"), "wifi_dbm": -60}
    result = run(
        dashboard.sensor_details,
        *("sensor_id", "wifi_dbm", "last_seen_local"),
        sensor_sets=NEW_YORK_SENSOR_SETS,
        sensors=[
            sensor("a"),
            sensor("A"),
            sensor("moved"),
            sensor("stray", "unlisted"),
        ],
        latest_state=[
            sensor("a", **state_fields),
            sensor("moved", "t", **state_fields),
            sensor("unregistered", **state_fields),
        ],
    )
    assert result == [
        ("A", None, "N/A"),
        ("a", -60, "2025-04-06 23:59"),
        ("moved", None, "N/A"),
    ]


def test_chart_axes_for_short_dst_day_and_zero_light_day(run):
    start = at("2025-03-29T23:00")
    end = at("2025-03-30T22:00")
    dst_day_axes, dark_day_axes = run(
        dashboard.chart_day_axes,
        sensor_sets=[("s", "Europe/Berlin")],
        sensors=[sensor("a")],
        level_docs=[
            ("a", start, 2000, "s"),
            ("unlisted", start, 2500, "s"),
            ("a", end, 0, "s"),
        ],
        hourly_weather=[make_hourly_weather_row(start, shortwave_radiation=100.5)],
    )
    ticks = [start + timedelta(hours=hours) for hours in range(24)]
    assert dst_day_axes == ("s", date(2025, 3, 30), start, end, ticks, 2500, 2000, 200)
    assert dark_day_axes[-3:] == (10_000, 10_000, 1000)


def test_frames_match_weather_within_same_local_day(run):
    result = run(
        dashboard.frame_hour_weather,
        *("frame_time", "match_kind", "cloud_cover"),
        sensor_sets=NEW_YORK_SENSOR_SETS,
        level_docs=[
            ("a", at(time), None, "s") for time in ("03:45", "04:00", "05:00", "09:15")
        ],
        hourly_weather=[
            make_hourly_weather_row(at("03:00"), cloud_cover=1.0),
            make_hourly_weather_row(at("05:00"), cloud_cover=2.0),
            make_hourly_weather_row(at("06:00")),
        ],
    )
    assert [row[1:] for row in result] == [
        ("previous", 1),
        ("none", None),
        ("exact", 2),
        ("previous", None),
    ]


def test_frame_points_distinguish_null_level_from_missing_doc(run):
    result = run(
        dashboard.heatmap_frame_points,
        *("frame_index", "sensor_id", "x", "y", "light_level", "has_marker"),
        sensor_sets=NEW_YORK_SENSOR_SETS,
        sensors=[sensor("a", position_x_ft=1.0, position_y_ft=100.0), sensor("b")],
        level_docs=[
            ("a", at("12:00"), 7, "s"),
            ("b", at("12:00"), None, "s"),
            ("unlisted", at("12:15"), 9, "s"),
        ],
    )
    assert result == [
        (0, "a", 100, 1, 7, True),
        (0, "b", None, None, None, True),
        (1, "a", 100, 1, None, False),
        (1, "b", None, None, None, False),
    ]


def test_firmware_history_counts_reboots_per_version_period(run):
    reports = [
        (None, "[boot]"),
        ("v1", "[boot]"),
        ("", "[boot] x"),
        ("v1", "[boot] battery"),
    ]
    reports += [("v2", "[boot]"), ("v1", "[Boot]")]
    history = [
        make_sensor_report(add_seconds(i), commit_sha=version, status=status)
        for i, (version, status) in enumerate(reports)
    ]
    assert run(health.firmware_history, live_readings=history) == [
        ("a", add_seconds(1), add_seconds(4), "v1", 2),
        ("a", add_seconds(4), add_seconds(5), "v2", 1),
        ("a", add_seconds(5), None, "v1", 0),
    ]


def test_new_discharge_cycle_requires_ten_point_battery_increase(run):
    percents = [50, 59, None, 20, 30, 90, 70]
    history = [
        make_sensor_report(add_seconds(43_200 * i), battery_percent=percent)
        for i, percent in enumerate(percents)
    ]
    assert [
        row[3:] for row in run(health.battery_discharge_cycles, live_readings=history)
    ] == [
        (50, 20, 3, 20, None),
        (30, 30, 1, None, None),
        (90, 70, 2, 40, 1.75),
    ]


def test_weather_gaps_are_grouped_into_refetch_ranges(run):
    days = [DAY + timedelta(days=i) for i in range(4)]
    hourly_rows = [
        make_hourly_weather_row(add_seconds(3600 * i, at("00:00")))
        for i in range(96)
        if i != 23
    ]
    hourly_rows += [make_hourly_weather_row(at("22:30"))]
    daily_rows = [(day, "s") for day in days[:2]]
    sensor_sets = [("s",), ("t",)]
    assert run(
        weather.weather_gaps_to_refetch,
        sensor_sets=sensor_sets,
        hourly_weather=hourly_rows,
        daily_weather=daily_rows,
    ) == [
        ("s", days[0], days[0], 0, 1),
        ("s", days[2], days[3], 2, 0),
        ("t", days[0], days[3], 4, 96),
    ]


def test_export_pages_count_timestamp_ties_beyond_page_boundary(run):
    hourly_rows = [
        make_hourly_weather_row(add_seconds(3600 * i), f"{set_number:03}")
        for i in range(2)
        for set_number in range(150)
    ]
    daily_rows = [
        (DAY, None),
        *((DAY, f"{set_number:03}") for set_number in range(500)),
    ]
    assert run(
        weather.weather_export_pages,
        hourly_weather=hourly_rows,
        daily_weather=daily_rows,
    ) == [
        ("daily", 1, 500, at("00:00"), at("00:00"), "498", 1),
        ("daily", 2, 1, at("00:00"), at("00:00"), "499", 0),
        ("hourly", 1, 200, at("12:00"), at("13:00"), "049", 100),
        ("hourly", 2, 100, at("13:00"), at("13:00"), "149", 0),
    ]


def test_reporting_gaps_exclude_interval_of_exactly_900_seconds(run):
    times = [
        at(f"2025-04-10T{time_of_day}")
        for time_of_day in ("00:14:59", "00:29:59", "00:45:00", "01:30:00")
    ]
    rows = [
        (sensor_id, time, 1.0, set_id)
        for sensor_id, set_id in (("a", "s"), ("b", "test"))
        for time in times
    ]
    assert [gap[:3] for gap in run(health.reporting_gaps, light_readings=rows)] == [
        ("a", times[1], times[2])
    ]


def test_null_sensor_set_is_flagged_unknown_but_not_mismatched(run):
    senders = [
        ("a", "s"),
        ("a", "t"),
        ("a", "t"),
        ("a", None),
        ("loose", "t"),
        ("A", "s"),
    ]
    result = run(
        health.unregistered_senders,
        sensors=[sensor("a"), sensor("loose", None)],
        sensor_sets=[("s",), ("t",)],
        light_readings=[
            (sensor_id, add_seconds(i), 1.0, set_id)
            for i, (sensor_id, set_id) in enumerate(senders)
        ],
    )
    assert result == [
        ("A", "s", True, False, False, 1, add_seconds(5), add_seconds(5)),
        ("a", None, False, True, False, 1, add_seconds(3), add_seconds(3)),
        ("a", "t", False, False, True, 2, add_seconds(1), add_seconds(2)),
    ]


def test_ingestion_lag_uses_discrete_quantiles_and_900_seconds_is_not_late(run):
    readings = [
        ("a", add_seconds(-lag), 1.0, None, add_seconds(0))
        for lag in (-0.5, *range(17), 900, 900.5)
    ]
    result = run(
        health.ingestion_lag, light_readings=[*readings, ("a", add_seconds(0), 1.0)]
    )
    assert result == [(None, DAY, 20, 8, 900, 900.5, 1, 1)]


def test_daily_coverage_for_short_dst_day_and_sensor_without_data(run):
    docs = [
        ("a", "29T23:00", 1),
        ("a", "30T12:00", None),
        ("a", "30T21:45", 0),
        ("unlisted", "30T22:00", 1),
    ]
    result = run(
        health.sensor_daily_coverage,
        *("sensor_id", "local_date", "expected_docs", "coverage"),
        sensors=[sensor("a"), sensor("b")],
        sensor_sets=[("s", "Europe/Berlin")],
        level_docs=[
            (sensor_id, at(f"2025-03-{time}"), level, "s")
            for sensor_id, time, level in docs
        ],
    )
    dst_day = date(2025, 3, 30)
    normal_day = date(2025, 3, 31)
    assert result == [
        ("a", dst_day, 92, 2 / 92),
        ("a", normal_day, 96, 0),
        ("b", dst_day, 92, 0),
        ("b", normal_day, 96, 0),
    ]


def test_interpolates_only_gaps_up_to_fifteen_minutes(run):
    readings = [
        ("a", add_seconds(60 * minute), value)
        for minute, value in [(0, 0.0), (5, None), (15, 30.0), (31, 5.0)]
    ]
    interpolated_rows = [
        ("a", add_seconds(60 * minute), 2 * minute, 0 < minute < 15)
        for minute in range(16)
    ]
    assert round_floats(run(health.fill_minute_gaps, minute_readings=readings)) == [
        *interpolated_rows,
        ("a", at("12:31"), 5, False),
    ]


def test_stuck_run_requires_900_seconds_and_can_span_midnight(run):
    readings = make_readings(
        stuck=[(42_600, 5), (43_500, 5), (43_500, 6)],
        brief=[(0, 5), (899, 5)],
        dark=[(0, 0), (900, 0)],
        paused=[(0, 5), (901, 5)],
    )
    result = run(health.stuck_sensor_runs, light_readings=readings)
    assert result == [("stuck", at("23:50"), at("2025-04-08T00:05"), 5, 2)]


def test_spike_must_exceed_both_nearby_neighbours_by_more_than_10000(run):
    readings = make_readings(
        first=[(0, 0), (60, 10_001), (120, 0)],
        second=[(0, 0), (15, 20_000), (30, 5)],
        low=[(0, 0), (15, 10_001), (30, 1)],
        far=[(0, 0), (61, 20_000), (62, 0)],
        doubted=[(0, 0), (15, 20_000), (15, 1), (30, 0)],
    )
    result = run(health.light_spikes, light_readings=readings)
    assert result == [
        ("first", add_seconds(60), 10_001, 0, 0, True),
        ("second", add_seconds(15), 20_000, 0, 5, False),
    ]


def test_fleet_health_separates_subtotals_from_null_groups_and_uses_test_set_only_for_reference_time(
    run,
):
    result = run(
        health.fleet_health,
        *(
            "grain",
            "board",
            "wifi_antenna",
            "sensor_count",
            "never_seen",
            "offline",
            "mean_battery_percent",
        ),
        sensors=[
            sensor("a", board="x", wifi_antenna="pcb"),
            sensor("b", board="x"),
            sensor("c"),
            sensor("t", "test"),
        ],
        latest_state=[
            sensor("a", last_seen=add_seconds(1), battery_percent=10),
            sensor("b", last_seen=add_seconds(0), battery_percent=21),
            sensor("t", "test", last_seen=add_seconds(901), battery_percent=99),
        ],
    )
    assert result == [
        ("antenna", None, None, 1, 1, 0, None),
        ("antenna", "x", None, 1, 0, 1, 21),
        ("antenna", "x", "pcb", 1, 0, 0, 10),
        ("board", None, None, 1, 1, 0, None),
        ("board", "x", None, 2, 0, 1, 15.5),
        ("fleet", None, None, 3, 1, 1, 15.5),
    ]


def test_daily_exposure_ranks_ties_equally_and_uses_earliest_peak(run):
    docs = make_quarter_hourly_docs(a=[10_000, 10_000], b=[9_999, 10_001], c=[4, None])
    assert run(
        light.daily_light_exposure, sensor_sets=NEW_YORK_SENSOR_SETS, level_docs=docs
    ) == [
        ("s", "a", DAY, 2, 5000, 0.5, 10_000, add_seconds(0), 1),
        ("s", "b", DAY, 2, 5000, 0.25, 10_001, add_seconds(900), 1),
        ("s", "c", DAY, 1, 1, 0, 4, add_seconds(0), 3),
    ]


def test_shade_requires_bright_yard_and_level_below_half_of_max(run):
    docs = make_quarter_hourly_docs(
        sun=[10_000] * 4 + [9_999, 20_000], a=[4_999, 0, 5_000, 1_000, 0, None]
    )
    assert run(light.shade_episodes, level_docs=docs) == [
        ("a", at("12:00"), "s", at("12:30"), 2, 3750.25),
        ("a", at("12:45"), "s", at("13:00"), 1, 2250),
    ]


def test_cloud_bands_exclude_zero_radiation_and_null_cloud_cover(run):
    weather_by_hour = {
        "12:00": (24.9, 100.0),
        "13:00": (25.0, 50.0),
        "14:00": (75.0, 0.0),
        "15:00": (None, 10.0),
    }
    levels = {
        "12:00": 100,
        "12:45": 300,
        "13:00": 50,
        "13:15": None,
        "14:00": 9,
        "15:00": 9,
    }
    result = run(
        light.light_by_cloud_cover,
        hourly_weather=[
            make_hourly_weather_row(
                at(time), cloud_cover=conditions[0], shortwave_radiation=conditions[1]
            )
            for time, conditions in weather_by_hour.items()
        ],
        level_docs=[("a", at(time), level, "s") for time, level in levels.items()],
    )
    assert result == [("s", 0, 2, 200, 100, 2), ("s", 1, 1, 50, 50, 1)]


def test_observed_daylight_handles_light_before_sunrise_and_null_sunset(run):
    daily_row = {
        "weather_date": DAY,
        "sensor_set_id": "s",
        "sunrise": at("12:15:30"),
        "sunshine_duration": 5400.0,
    }
    docs = make_quarter_hourly_docs(a=[99, 100, 10_000, 9_999, None])
    result = run(
        light.observed_daylight,
        sensor_sets=NEW_YORK_SENSOR_SETS,
        level_docs=docs,
        daily_weather=[daily_row],
    )
    assert result == [("s", DAY, at("12:15"), at("13:00"), 0.25, -0.5, None, 1.5)]


def test_linear_fit_requires_two_radiation_values_and_has_null_r_squared_for_constant_light(
    run,
):
    hourly_rows = [
        make_hourly_weather_row(add_seconds(3600 * i), shortwave_radiation=i + 1.0)
        for i in range(3)
    ]
    series = {"a": (1, 3, 2), "flat": (7, 7, 7)}
    docs = [
        (sensor_id, add_seconds(3600 * i), level, "s")
        for sensor_id in series
        for i, level in enumerate(series[sensor_id])
    ]
    result = run(
        light.fit_light_to_radiation,
        hourly_weather=hourly_rows,
        level_docs=docs + make_quarter_hourly_docs(once=[1, 2]),
    )
    assert round_floats(result) == [("a", 3, 0.5, 1, 0.25), ("flat", 3, 0, 7, None)]


def test_colocated_sensors_produce_uniform_field(run):
    colocated_sensors = [
        sensor(sensor_id, position_x_ft=40.0, position_y_ft=1.0) for sensor_id in "ab"
    ]
    tables = {
        "sensors": [*colocated_sensors, sensor("unplaced", position_x_ft=1.0)],
        "level_docs": make_quarter_hourly_docs(
            a=[100, 10_000], b=[300, None], unplaced=[9, 9, 9]
        ),
    }
    assert round_floats(run(dashboard.heatmap_field_per_frame, **tables)) == [
        ("s", add_seconds(0), 2, 200, 200, 200, 0),
        ("s", add_seconds(900), 1, 10_000, 10_000, 10_000, 4389),
    ]
    assert (
        round_floats(
            run(dashboard.yard_exposure_map, "frame_count", "lux_hours", **tables)
        )
        == [(2, 2550)] * 4389
    )


def test_late_arriving_record_does_not_overwrite_newer_values(run):
    history = [
        {
            **make_sensor_report(
                at("12:00"), home="old", battery_percent=90, status="boot"
            ),
            "ingestion_time": at("15:00"),
        },
        make_sensor_report(at("13:00"), status=""),
        make_sensor_report(at("14:00"), home=""),
    ]
    columns = (
        "sensor_set_id",
        "reading_time",
        "last_seen",
        "battery_percent",
        "status",
        "status_timestamp",
    )
    result = run(live.latest_by_event_time, *columns, live_readings=history)
    assert result == [("s", at("14:00"), at("15:00"), 90, "", at("13:00"))]


def test_weather_corrections_at_watermark_boundary(run):
    watermark = at("2025-04-08T00:00")
    after_watermark = add_seconds(1, watermark)
    result = run(
        weather.export_weather_corrections,
        *("doc_id", "is_correction"),
        daily_weather=[
            {"weather_date": DAY, "sensor_set_id": "s", "last_updated": after_watermark}
        ],
        hourly_weather=[
            make_hourly_weather_row(at("21:00")),
            make_hourly_weather_row(at("22:00"), last_updated=watermark),
            make_hourly_weather_row(at("23:00"), last_updated=after_watermark),
            make_hourly_weather_row(at("23:00"), "", last_updated=after_watermark),
            make_hourly_weather_row(watermark, last_updated=after_watermark),
        ],
    )
    assert result == [
        ("s_2025-04-07", True),
        ("s_2025-04-07_23", True),
        ("s_2025-04-08_00", False),
    ]


def test_elapsed_minutes_account_for_dst_transition(run):
    times = "29T22:45", "29T23:00", "30T01:00", "30T21:45", "30T22:00"
    result = run(
        dashboard.local_day_levels,
        *("local_clock", "elapsed_minutes"),
        sensor_sets=[("s", "Europe/Berlin")],
        level_docs=[("a", at(f"2025-03-{time}"), None, "s") for time in times],
    )
    assert result == [("00:00", 0), ("03:00", 120), ("23:45", 1365)]


def test_sunrise_and_sunset_ties_resolve_to_earlier_frame(run):
    daily_row = {
        "weather_date": DAY,
        "sensor_set_id": "s",
        "sunrise": at("12:22:30"),
        "sunset": at("12:37:30"),
    }
    tables = {
        "level_docs": make_quarter_hourly_docs(a=[1, 2, None, 4, 5], b=[1, 5]),
        "daily_weather": [daily_row],
    }
    result = run(
        dashboard.daylight_frames,
        "frame_index",
        "mean_level",
        sensor_sets=NEW_YORK_SENSOR_SETS,
        **tables,
    )
    assert result == [(1, 3.5), (2, None)]
