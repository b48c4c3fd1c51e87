"""Edge-case data for a small sensor network: ties, nulls, boundary values and malformed payloads.

All data, including the corrupted messages, is synthetic.
"""

from __future__ import annotations

import json
from datetime import date, timedelta
from random import Random

from luxfield.schemas import DAILY_NUMBERS, HOURLY_NUMBERS, METRICS
from tests.support import add_seconds, at, make_topic_message

SENSOR_SETS = [
    ("yard", "Europe/Berlin", 52.5, 13.4),
    ("Yard", "Australia/Adelaide", None, None),
    ("yard ", "Asia/Kathmandu", 27.7, 85.3),
    ("庭_1", "Europe/Berlinn", 0.0, 0.0),
    ("test", None, None, None),
    ("", "", None, None),
    ("bare", "America/St_Johns", None, None),
]
SET_IDS = ["yard", "yard", "Yard", "yard ", "庭_1", "test", "", "unlisted", None]
SENSOR_IDS = ["a", "A", "a ", "b_2", "ü", "～", "🌱", "", "g", "h", "i", "stranger"]
ABSENT = object()

MALFORMED_PAYLOADS = [
    "",
    " ",
    "null",
    "[]",
    " [\n] ",
    "{}",
    "7",
    '"text"',
    "true",
    '[{"sensor_id":',
    "[1] x",
    "1,2",
    "[1]]",
]
METRIC_VALUES = {
    "light_intensity": [0.0, 2.25, -1.0],
    "status": [
        "battery",
        "[boot] battery low",
        "[wake] battery",
        "[boot]",
        "[boot] é\n",
        "Battery",
        "",
    ],
    "battery_voltage": [3.75, 4.0],
    "battery_percent": [5, 14, 15, 25, 50, 50, 100],
    "wifi_dbm": [-45, -90],
    "chip_temp_c": [20.5],
    "chip_temp_f": [68.9, 101.0],
    "commit_sha": ["abc", "abc", "ABC", ""],
    "commit_timestamp": ["2025-01-01T00:00:00-06:00", ""],
}


def generate_edge_case_tables(seed: int = 7) -> dict[str, list]:
    rng = Random(seed)
    sensors = _generate_sensors(rng)
    return {
        "sensor_sets": SENSOR_SETS,
        "sensors": sensors,
        "raw_messages": _generate_raw_messages(rng),
        "topic_messages": _generate_topic_messages(rng),
        "light_readings": _generate_light_readings(rng),
        "minute_readings": _generate_minute_readings(rng),
        "level_docs": _generate_level_docs(rng, sensors),
        "live_readings": _generate_live_readings(rng),
        "latest_state": _generate_latest_state(rng),
        "weather_responses": _generate_weather_responses(rng),
        "daily_weather": _generate_daily_weather(rng),
        "hourly_weather": _generate_hourly_weather(rng),
    }


def _maybe_edge_case(rng: Random, default, *edge_cases, share: float = 0.2):
    return rng.choice(edge_cases) if rng.random() < share else default


def _generate_sensors(rng: Random) -> list:
    set_ids = ["yard"] * 5 + ["Yard"] * 2 + ["庭_1", "test", None, "unlisted"]
    positions = [
        (0.5, 0.5),
        (0.5, 0.5),
        (10.0, 60.25),
        (None, 3.0),
        (40.0, -5.0),
        (3.0, 7.0),
        (30.0, 120.0),
    ]
    return [
        (
            sensor,
            *positions[n % 7],
            rng.choice(["x", "X", None]),
            None,
            "m",
            None,
            rng.choice(["pcb", None]),
            set_id,
        )
        for n, (sensor, set_id) in enumerate(zip(SENSOR_IDS, set_ids, strict=False))
    ]


def _generate_reading(rng: Random):
    timestamp = add_seconds(
        rng.choice([0, 15, 60, 75, 899, 900]), at("2025-04-09T22:00")
    )
    edge_case_times = [
        f"{timestamp:%FT%T}",
        f"{timestamp:%FT%T}.250+05:45",
        "2025-02-30T00:00:00Z",
        "12:30",
        "",
        2025,
    ]
    fields = {
        "sensor_id": _maybe_edge_case(
            rng, rng.choice(SENSOR_IDS[:8]), ABSENT, None, 12, True, {"k": 1}, [1]
        ),
        "sensor_set_id": _maybe_edge_case(
            rng, rng.choice(SET_IDS[:3]), ABSENT, None, "", "test", 5, {"k": 1}
        ),
        "timestamp": _maybe_edge_case(
            rng, f"{timestamp:%FT%T}Z", ABSENT, None, *edge_case_times
        ),
        "light_intensity": _maybe_edge_case(
            rng, rng.randrange(8) / 4, ABSENT, None, "2.5", "NaN", "x", True, [1], 3
        ),
        "Status": _maybe_edge_case(rng, ABSENT, "battery", {"status": "nested"}),
    }
    for name in list(METRICS)[1:]:
        fields[name] = _maybe_edge_case(
            rng, ABSENT, *METRIC_VALUES[name] * 4, None, "5 pct", 1.5, share=0.3
        )
    reading = {key: value for key, value in fields.items() if value is not ABSENT}
    return _maybe_edge_case(rng, reading, None, 5, "flush", [1, 2], {}, share=0.1)


def _generate_message_text(rng: Random) -> str:
    content = _maybe_edge_case(
        rng,
        [_generate_reading(rng) for _ in range(rng.randint(1, 8))],
        _generate_reading(rng),
        share=0.1,
    )
    text = json.dumps(
        content, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
    )
    return _maybe_edge_case(rng, text, *MALFORMED_PAYLOADS)


def _generate_raw_messages(rng: Random) -> list:
    ingestion_times = [
        "2025-04-07T14:00",
        "2025-04-07T14:00:00.000001",
        "2025-04-09T23:59:59",
        "2025-04-10T00:00",
    ]
    ingestion_times += [
        "2020-04-10T12:00",
        "2020-04-11T00:59:59.999999",
        "2020-04-11T01:00",
    ]
    rows = [
        (_generate_message_text(rng), rng.choice([None, *map(at, ingestion_times)]))
        for _ in range(120)
    ]
    return (
        rows
        + rows[:10]
        + [(text, at(ingestion_times[2])) for text in MALFORMED_PAYLOADS]
    )


def _generate_topic_messages(rng: Random) -> list:
    rows = []
    for message_id in rng.sample(range(1000), 150):
        seconds = rng.randrange(12) * 900 + _maybe_edge_case(rng, 0, 0.001, 59, 450)
        row = make_topic_message(
            message_id,
            add_seconds(seconds, at("2025-04-09T22:30")),
            _generate_message_text(rng),
        )
        rows.append(
            (
                *row[:2],
                _maybe_edge_case(rng, row[2], None, "%%", "//6A", "W10", share=0.1),
            )
        )
    retries = [
        (1000 + n, add_seconds(30 * (n % 3), time), payload)
        for n, (_, time, payload) in enumerate(rows[:12] * 2)
    ]
    return rows + retries + rng.sample(rows, 30)


def _generate_light_readings(rng: Random) -> list:
    rows = []
    for sensor in SENSOR_IDS:
        timestamp = add_seconds(rng.randrange(60), at("11:00"))
        value = 1.0
        for _ in range(150):
            timestamp = add_seconds(
                _maybe_edge_case(
                    rng, rng.choice([0, 15, 30, 60]), 60.5, 450, 900, 900.5, share=0.1
                ),
                timestamp,
            )
            value = _maybe_edge_case(
                rng, value, 0.0, -1.0, 0.5, 10000.0, 10000.75, 65535.0, share=0.35
            )
            ingestion_time = _maybe_edge_case(
                rng,
                min(add_seconds(rng.choice([0, 300, 900]), timestamp), at("14:00")),
                None,
                at("12:15"),
            )
            reading_time = _maybe_edge_case(
                rng,
                timestamp,
                at("1970-01-01T00:00"),
                at("1969-12-31T23:59:30"),
                share=0.02,
            )
            reading_time = _maybe_edge_case(
                rng,
                reading_time,
                at("2036-02-07T06:28:16"),
                at("2025-04-10T00:45"),
                share=0.02,
            )
            set_id = _maybe_edge_case(rng, "yard", *SET_IDS)
            rows.append(
                (
                    sensor,
                    reading_time,
                    value,
                    set_id,
                    ingestion_time,
                    _maybe_edge_case(rng, timestamp, None),
                )
            )
    return rows + rng.sample(rows, 100)


def _generate_minute_readings(rng: Random) -> list:
    outlier_times = [
        at("1970-01-01T00:00"),
        at("2025-04-10T01:00"),
        at("2036-02-07T06:28"),
    ]
    update_times = [None, at("12:00"), at("12:00:00.000001"), at("12:15"), at("12:30")]
    return [
        (
            sensor,
            minute,
            _maybe_edge_case(rng, rng.randrange(9) / 2, None),
            rng.choice(SET_IDS),
            rng.choice(update_times),
        )
        for n, sensor in enumerate(SENSOR_IDS[1:] + ["retired"])
        for minute in [
            add_seconds(60 * step, at("11:00")) for step in range(20 * n + 5)
        ]
        + outlier_times
        if rng.random() < (0.1 if n == 9 else 0.8)
    ]


def _generate_level_docs(rng: Random, sensors: list) -> list:
    set_id_by_sensor = {row[0]: row[-1] for row in sensors}
    times = [
        add_seconds(900 * step, at(start))
        for start in ("2025-03-29T21:30", "2025-04-05T12:30")
        for step in range(36)
    ]
    times += [
        at("2025-03-30T21:45"),
        at("2025-03-30T22:00"),
        at("1970-01-01T00:00"),
        at("2036-02-07T06:15"),
    ]
    intensity_by_time = {
        time: rng.choice([0, 0, 99, 100, 5000, 10000, 20000, 64000]) for time in times
    }
    return [
        (
            sensor,
            time,
            _maybe_edge_case(
                rng,
                intensity_by_time[time] // (1 + n % 3),
                None,
                -1,
                4999,
                5000,
                share=0.1,
            ),
            _maybe_edge_case(
                rng, set_id_by_sensor.get(sensor, "yard"), *SET_IDS, share=0.1
            ),
        )
        for n, sensor in enumerate(SENSOR_IDS)
        for time in times
        if rng.random() < 0.85
    ]


def _generate_metrics(rng: Random) -> dict:
    return {
        name: _maybe_edge_case(rng, None, *values, share=0.5)
        for name, values in METRIC_VALUES.items()
    }


def _generate_live_readings(rng: Random) -> list:
    return [
        {
            "sensor_id": sensor,
            "reading_time": add_seconds(-seconds, at("2025-04-09T22:15")),
            "sensor_set_id": _maybe_edge_case(rng, "yard", *SET_IDS, share=0.4),
            "ingestion_time": add_seconds(
                rng.randrange(40) * 30 + rng.choice([0, 0, 0.5]), at("2025-04-09T22:40")
            ),
            **_generate_metrics(rng),
        }
        for n, sensor in enumerate(SENSOR_IDS)
        for seconds in rng.sample(range(0, 9000, 75), 1 + 6 * n)
    ]


def _generate_latest_state(rng: Random) -> list:
    rows = []
    for sensor in SENSOR_IDS[2:]:
        last_seen = rng.choice([None, at("12:00"), at("11:45"), at("11:44:59.999")])
        values = _generate_metrics(rng)
        times = {
            f"{name}_timestamp": at("11:00:00.25")
            for name, value in values.items()
            if value is not None
        }
        rows.append(
            {
                "sensor_id": sensor,
                "sensor_set_id": rng.choice(SET_IDS),
                "last_seen": last_seen,
            }
            | values
            | times
        )
    return rows


def _generate_number(rng: Random):
    return rng.choice(
        [
            None,
            0.0,
            0.05,
            0.25,
            -0.04,
            -17.75,
            25.0,
            50.0,
            75.0,
            100.0,
            100.5,
            12000.0,
            90061.9,
        ]
    )


def _generate_weather_section(
    rng: Random, times: list, invalid_times: list, generators: dict
):
    section = {
        "time": [
            _maybe_edge_case(rng, time, None, times[0], *invalid_times, share=0.15)
            for time in times
        ]
    }
    for name, generate_value in generators.items():
        length = _maybe_edge_case(
            rng, len(times), 0, 1, len(times) + 2, None, share=0.04
        )
        if length is not None:
            section[name] = [generate_value() for _ in range(length)]
    return section


def _generate_weather_responses(rng: Random) -> list:
    def generate_measurement():
        return _maybe_edge_case(
            rng, _generate_number(rng), "n/a", "5", True, 7, 7, 7, share=0.004
        )

    def generate_sun_time():
        return _maybe_edge_case(
            rng, "2025-04-06T05:25", None, "none", "2025-04-06T05:25:00"
        )

    days = ["2025-04-05", "2025-04-06", "2025-04-07"]
    hours = [
        "2025-04-05T13:00",
        "2025-04-05T14:00",
        "2025-04-05T14:30",
        "2025-04-08T00:00",
    ]
    daily_generators = {
        "sunrise": generate_sun_time,
        "sunset": generate_sun_time,
        **dict.fromkeys(DAILY_NUMBERS, generate_measurement),
    }
    rows = []
    for response_id in range(80):
        sections = {
            "daily": _generate_weather_section(
                rng, days, ["2025-02-30", "2025-4-5"], daily_generators
            ),
            "hourly": _generate_weather_section(
                rng,
                hours,
                ["2025-04-05T25:00", "pending"],
                dict.fromkeys(HOURLY_NUMBERS, generate_measurement),
            ),
        }
        text = json.dumps(
            {name: section for name, section in sections.items() if rng.random() < 0.9}
        )
        text = _maybe_edge_case(
            rng, text, None, text[:50], text + "}", "[]", "{}", share=0.15
        )
        fetched_at = rng.choice([at("2025-04-09T01:00"), at("2025-04-10T00:30")])
        rows.append(
            (
                response_id,
                rng.choice(SET_IDS[:-1]),
                fetched_at,
                _maybe_edge_case(rng, 200, 429, share=0.1),
                text,
            )
        )
    return rows


def _generate_source_metadata(rng: Random) -> dict:
    last_updated = rng.choice([None, at("2025-04-08T00:00"), at("2025-04-08T00:00:01")])
    return {
        "timezone": "ignored",
        "data_source": _maybe_edge_case(rng, "archive", None),
        "last_updated": last_updated,
    }


def _generate_daily_weather(rng: Random) -> list:
    def generate_sun_time(day: date):
        return _maybe_edge_case(
            rng, add_seconds(450 * rng.randrange(-30, 192), at(f"{day}T00:00")), None
        )

    return [
        {
            "weather_date": day,
            "sensor_set_id": set_id,
            "sunrise": generate_sun_time(day),
            "sunset": generate_sun_time(day),
            **{name: _generate_number(rng) for name in DAILY_NUMBERS},
            **_generate_source_metadata(rng),
        }
        for set_id in SET_IDS[1:]
        for day in (date(2025, 1, 20) + timedelta(days=n) for n in range(78))
        if rng.random() < 0.9
    ]


def _generate_hourly_weather(rng: Random) -> list:
    return [
        {
            "weather_time": add_seconds(1800 * step, at("2025-03-29T00:00")),
            "sensor_set_id": set_id,
            **{name: _generate_number(rng) for name in HOURLY_NUMBERS},
            **_generate_source_metadata(rng),
        }
        for set_id, coverage in (
            ("yard", 0.98),
            ("Yard", 0.5),
            ("", 0.05),
            ("unlisted", 0.05),
        )
        for step in range(48 * 9)
        if rng.random() < (0.1 if step % 2 else coverage)
    ]
