"""Streams run in multiple batches and interrupted between writes must match a single run over the full input."""

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from luxfield import cli
from luxfield.functions.times import timestamp_lit
from luxfield.operators import status
from luxfield.plans import streams, workspace
from luxfield.plans.expected import load_expected_sql
from luxfield.sources import datasets
from luxfield.sources.datasets import INPUT_SCHEMAS, Dataset
from luxfield.sources.table import Table
from luxfield.streaming import live, monitoring, warehouse, watermarked
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    at,
    make_topic_message,
    drain_stream,
    connect_duckdb,
    frame,
    read_json_lines,
    stop_after_write,
    stop_before_write,
    collect_tuples,
)

# (query name, input table, table whose writes trigger the injected failure)
CRASH_SCENARIOS = [
    ("land_topic_messages", "topic_messages", "rejected_deliveries"),
    ("stream_clean_readings", "raw_messages", "rejected_readings"),
    ("stream_downsample_minutes", "light_readings", "first_samples"),
    ("stream_rollup_15_minutes", "light_readings", "quarter_hours"),
    ("stream_per_sensor_marks", "light_readings", "sensor_marks"),
    ("stream_hourly_light_with_weather", "light_readings", "hourly_light"),
    ("stream_online_sessions", "light_readings", "daily_sessions"),
    ("stream_latest_readings", "live_readings", "latest_by_arrival"),
    ("stream_change_feed", "live_readings", "change_feed"),
    ("stream_dedup_messages", "topic_messages", "topic_messages"),
    ("stream_status_classes", "topic_messages", "status_reports"),
    ("stream_ping_metrics", "topic_messages", "counted_messages"),
    ("ping_absence_alerts", "topic_messages", "absence_alerts"),
    ("live_message_processor", "topic_messages", "message_outcomes"),
]


class StreamInputFolder:
    """A streaming source directory that receives one Parquet file at a time."""

    def __init__(self, spark, folder: Path):
        self.spark, self.folder = spark, folder

    def add(self, table: str, rows: list) -> None:
        table_dir = self.folder / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(INPUT_SCHEMAS[table], rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )

    def stream(self, table: str):
        return Dataset(self.spark, str(self.folder)).stream(
            table, str(self.folder / "progress")
        )


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolder(spark, tmp_path / "inbox")


@pytest.fixture
def run_in_pieces(spark, awkward, inbox, lake, monkeypatch):
    """Run a query in three batches on the same lake, injecting one failure before a write and one after."""
    monkeypatch.setattr(workspace, "work_folder", lambda _: lake.root)
    for name in ("hourly_weather", "sensor_sets"):
        inbox.add(name, awkward[name])

    def run(query_name: str, input_table: str, failing_table: str):
        query = getattr(streams, query_name)
        rows = Random(5).sample(awkward[input_table], len(awkward[input_table]))
        if query_name == "stream_per_sensor_marks":
            rows.sort(key=lambda row: row[4] or at("12:00"))
        for batch_index, inject_failure in enumerate(
            (None, stop_before_write, stop_after_write)
        ):
            inbox.add(
                input_table,
                rows[batch_index * len(rows) // 3 : (batch_index + 1) * len(rows) // 3],
            )
            if inject_failure:
                with inject_failure(failing_table), pytest.raises(
                    StreamingQueryException, match="stopped on purpose"
                ):
                    query(spark, str(inbox.folder))
            result_df = query(spark, str(inbox.folder))
        return result_df

    return run


@pytest.fixture
def expected(awkward_dir):
    return (
        lambda name: connect_duckdb(awkward_dir)
        .sql(load_expected_sql(name))
        .to_arrow_table()
    )


@pytest.mark.parametrize(("name", "table", "failing"), CRASH_SCENARIOS)
def test_batching_and_restarts_preserve_results(
    run_in_pieces, expected, lake, awkward, name, table, failing
):
    result_df = run_in_pieces(name, table, failing)
    assert_same_rows(result_df, expected(name))
    if name == "land_topic_messages":
        assert result_df.count() + lake.table(
            "rejected_deliveries"
        ).read().count() == len(awkward[table])
        assert all(
            "/ingestion_date=2025-04-" in path for path in result_df.inputFiles()
        )
    if name == "stream_status_classes":
        partitions = {Path(path).parent.name for path in result_df.inputFiles()}
        assert partitions == {
            f"by_status_class={status_class}"
            for status_class in ("battery", "boot", "skipped")
        }


def test_every_row_is_either_accepted_or_reported_late(run_in_pieces, lake, awkward):
    accepted_df = run_in_pieces(
        "stream_per_sensor_marks", "light_readings", "accepted_minutes"
    )
    [(accepted_count,)] = collect_tuples(accepted_df.selectExpr("sum(accepted_rows)"))
    [(dropped_count,)] = collect_tuples(
        lake.table("late_rows").read().selectExpr("sum(dropped_rows)")
    )
    assert dropped_count and accepted_count + dropped_count == sum(
        row[4] is not None for row in awkward["light_readings"]
    )


def test_processor_writes_side_outputs_exactly_once(run_in_pieces, expected, lake):
    outcomes_df = run_in_pieces("live_message_processor", "topic_messages", "outbox")
    for table, query in (
        ("outbox", "status_notifications"),
        ("action_log", "status_action_log"),
    ):
        assert_same_rows(
            lake.table(table).read().select(*expected(query).column_names),
            expected(query),
        )
    [(failure_count,)] = collect_tuples(
        outcomes_df.selectExpr("sum(errors + skipped + int(NOT decoded))")
    )
    assert lake.table("failed_readings").read().count() == failure_count


def make_sensor_message(message_id, time, sensor_id="a", **fields):
    reading = {
        "sensor_id": sensor_id,
        "sensor_set_id": "s",
        "timestamp": f"2025-04-07T{time}Z",
        **fields,
    }
    return make_topic_message(message_id, at(time), [reading])


def test_statuses_are_processed_when_reading_storage_is_disabled(inbox, lake):
    inbox.add("topic_messages", [make_sensor_message(1, "12:00:00", status="[boot]")])
    live.process_messages(
        inbox.stream("topic_messages"), lake, store_readings=False
    ).awaitTermination()
    assert [
        lake.table(name).read().count()
        for name in ("outbox", "live_readings", "latest_state")
    ] == [1, 0, 0]


def test_readings_are_buffered_and_retried_after_write_failure(inbox, lake):
    def get_row_counts():
        return [
            lake.table(name).read().count()
            for name in ("outbox", "live_readings", "unstored_readings")
        ]

    inbox.add("topic_messages", [make_sensor_message(1, "12:00:00", status="[boot]")])
    with stop_before_write("live_readings"):
        live.process_messages(inbox.stream("topic_messages"), lake).awaitTermination()
    assert get_row_counts() == [1, 0, 1]
    inbox.add("topic_messages", [make_sensor_message(2, "12:05:00", light_intensity=3)])
    live.process_messages(inbox.stream("topic_messages"), lake).awaitTermination()
    assert get_row_counts() == [1, 2, 0]
    assert collect_tuples(
        lake.table("latest_state").read(), "status", "light_intensity"
    ) == [("[boot]", 3.0)]


def test_alert_fires_resolves_and_is_retracted_by_late_ping(inbox, lake):
    def ingest_and_collect_alerts(message, now):
        inbox.add("topic_messages", [message])
        monitoring.watch_pings(
            inbox.stream("topic_messages"), lake, clock=lambda: at(now)
        ).awaitTermination()
        return collect_tuples(
            lake.table("absence_alerts").read(), "fired_at", "resolved_at"
        )

    assert ingest_and_collect_alerts(make_sensor_message(1, "12:00:00"), "12:15") == []
    monitoring.refresh_alerts(lake, at("12:15:01"))
    assert collect_tuples(
        lake.table("absence_alerts").read(), "fired_at", "resolved_at"
    ) == [(at("12:15"), None)]
    assert ingest_and_collect_alerts(make_sensor_message(2, "12:30:00"), "12:31") == [
        (at("12:15"), at("12:30"))
    ]
    assert ingest_and_collect_alerts(make_sensor_message(3, "12:15:00"), "12:32") == []


def test_stale_alert_refresh_does_not_overwrite_concurrent_refresh(
    inbox, lake, monkeypatch
):
    inbox.add("topic_messages", [make_sensor_message(1, "12:00:00")])
    monitoring.watch_pings(
        inbox.stream("topic_messages"), lake, clock=lambda: at("12:01")
    ).awaitTermination()

    def inject_concurrent_refresh(sessions, now):
        monkeypatch.undo()
        monitoring.refresh_alerts(lake, at("12:20"))
        return status.absence_alerts(sessions, now)

    monkeypatch.setattr(status, "absence_alerts", inject_concurrent_refresh)
    monitoring.refresh_alerts(lake, at("12:10"))
    assert collect_tuples(lake.table("absence_alerts").read(), "fired_at") == [
        (at("12:15"),)
    ]


def test_new_ping_does_not_rewrite_earlier_alert_partitions(inbox, lake):
    def ingest_and_read_alerts(day):
        ping_time = at(f"2025-04-0{day}T12:00")
        inbox.add(
            "topic_messages", [make_topic_message(day, ping_time, {"sensor_id": "a"})]
        )
        monitoring.watch_pings(
            inbox.stream("topic_messages"), lake, clock=lambda: ping_time
        ).awaitTermination()
        return lake.table("absence_alerts").read()

    *_, before_df, after_df = map(ingest_and_read_alerts, (1, 2, 3))
    assert collect_tuples(after_df, "resolved_at") == [
        (at("2025-04-02T12:00"),),
        (at("2025-04-03T12:00"),),
    ]
    assert set() < set(before_df.inputFiles()) < set(after_df.inputFiles())


def test_change_feed_emits_updates_and_heartbeats(inbox, lake):
    def poll(time):
        live.publish_changes(
            inbox.stream("live_readings"), lake, clock=lambda: at(time)
        ).awaitTermination()
        events_df = (
            lake.table("change_feed")
            .read()
            .filter(f"timestamp = '2025-04-07T{time}:00'")
        )
        return collect_tuples(
            events_df,
            "sensor_set_id",
            "type",
            "readings.sensor_id",
            "readings.light_intensity",
        )

    set_by_sensor = {"a": "old", "b": "new", "c": "quiet"}
    sensor_sets = [(set_id,) for set_id in (*set_by_sensor.values(), "vacant")]
    lake.table("sensor_sets").append(frame(lake.spark, "sensor_sets", sensor_sets))
    inbox.add(
        "live_readings",
        [
            (sensor_id, at("12:00"), set_id, at("12:00"), 1.0)
            for sensor_id, set_id in set_by_sensor.items()
        ],
    )
    assert [event_type for _, event_type, *_ in poll("12:01")] == [
        "connected",
        "update",
    ] * 4
    records = read_json_lines(lake.path("change_feed"))
    assert [
        record["type"] for record in records if record["sensor_set_id"] == "old"
    ] == ["connected", "update"]
    assert {
        len(reading) for record in records for reading in record["readings"] or ()
    } == {12}
    inbox.add("live_readings", [("a", at("12:01"), "new", at("12:01"), 2.0)])
    with stop_after_write("published_state"), pytest.raises(StreamingQueryException):
        poll("12:02")
    assert poll("12:02") == [
        ("new", "update", ["a", "b"], [2.0, 1.0]),
        ("old", "update", [], []),
        ("quiet", "heartbeat", None, None),
        ("vacant", "heartbeat", None, None),
    ]


def test_watermarked_windows_close_once_and_ignore_future_timestamps(inbox, tmp_path):
    def collect_closed_windows():
        readings_df, _ = watermarked.split_by_clock_skew(
            inbox.stream("light_readings"), timestamp_lit(at("13:00"))
        )
        minutes_df = drain_stream(
            watermarked.closed_minutes(readings_df, "5 minutes"), tmp_path / "minutes"
        )
        quarter_hours_df = drain_stream(
            watermarked.closed_quarter_hours(readings_df, "5 minutes"),
            tmp_path / "quarters",
        )
        return [
            collect_tuples(df, "observation_minute", "smoothed_light_intensity")
            for df in (minutes_df, quarter_hours_df)
        ]

    def add_readings(*samples):
        inbox.add(
            "light_readings",
            [("a", at(time), value, "s", at("13:00")) for time, value in samples],
        )

    add_readings(
        ("12:00:40", 9.0),
        ("12:00:10", 1.0),
        ("12:14:00", 4.0),
        ("2036-02-07T06:28", 7.0),
    )
    assert collect_closed_windows() == [[(at("12:00"), 1.0)], []]
    add_readings(("12:00:05", 100.0), ("12:25:00", 8.0))
    assert collect_closed_windows() == [
        [(at("12:00"), 1.0), (at("12:14"), 4.0)],
        [(at("12:00"), 2)],
    ]


def test_watermarked_ping_metrics_deduplicate_messages(inbox, tmp_path):
    regular_pings = [
        make_sensor_message(10 + n, time, "b")
        for n, time in enumerate(("12:01:00", "12:16:00", "12:31:00", "12:40:00"))
    ]
    duplicate = make_topic_message(
        2, at("12:00:30"), [{"sensor_id": "a", "sensor_set_id": "s"}] * 2
    )
    inbox.add(
        "topic_messages",
        [make_sensor_message(1, "12:00:00"), duplicate, duplicate, *regular_pings],
    )
    metrics_df = drain_stream(
        watermarked.closed_ping_metrics(inbox.stream("topic_messages"), "1 minute"),
        tmp_path / "metrics",
    )
    assert collect_tuples(metrics_df.filter("sensor_id = 'a'")) == [
        ("s", "a", at("12:00"), 2, 3)
    ]


def test_alerts_fire_once_per_outage_when_all_sensors_are_offline(inbox, lake):
    def fire_alerts_at(now):
        return collect_tuples(
            monitoring.fire_alerts(lake, at(now)), "sensor_id", "fired_at"
        )

    def ingest_pings(*pings):
        inbox.add("topic_messages", list(pings))
        monitoring.watch_pings(
            inbox.stream("topic_messages"), lake, clock=lambda: pings[-1][1]
        ).awaitTermination()

    ingest_pings(
        make_sensor_message(1, "12:00:00"), make_sensor_message(2, "12:00:30", "b")
    )
    assert [fire_alerts_at("12:15:00"), fire_alerts_at("12:15:01")] == [
        [],
        [("a", at("12:15"))],
    ]
    assert [fire_alerts_at("13:00"), fire_alerts_at("14:00")] == [
        [("b", at("12:15:30"))],
        [],
    ]
    ingest_pings(make_sensor_message(3, "14:01:00"))
    assert [fire_alerts_at("14:02"), fire_alerts_at("14:17")] == [
        [],
        [("a", at("14:16"))],
    ]


@pytest.mark.parametrize("batch_bytes", [1, 1 << 30])
def test_out_of_order_backlog_is_not_dropped_as_late_at_any_batch_size(
    inbox, lake, tmp_path, monkeypatch, capsys, batch_bytes
):
    def run_emit_command():
        path_args = "--data", inbox.folder, "--out", tmp_path / "out"
        cli.main(
            [
                "--lake",
                lake.root,
                "--now",
                "2025-04-07T20:00",
                "emit",
                "quarter-hours",
                *map(str, path_args),
            ]
        )
        levels_df = lake.spark.read.parquet(str(tmp_path / "out"))
        return capsys.readouterr().out.strip(), collect_tuples(
            levels_df, "observation_minute", "smoothed_light_intensity"
        )

    monkeypatch.setattr(datasets, "BATCH_BYTES_PER_CORE", batch_bytes)
    monkeypatch.setattr(cli, "build_session", lambda: lake.spark)
    # The second reading has no arrival time; the third has an event time one hour ahead of its arrival time.
    for event_time, arrival_time in (
        ("19:00", at("19:00")),
        ("12:00", None),
        ("11:00", at("10:00")),
        ("2036-02-07T06:28", None),
    ):
        inbox.add("light_readings", [("a", at(event_time), 5.0, "s", arrival_time)])
    assert run_emit_command() == (
        "0 late rows dropped",
        [(at("11:00"), 5), (at("12:00"), 5)],
    )
    misdated_df = lake.spark.read.parquet(lake.path("misdated/quarter-hours"))
    assert collect_tuples(misdated_df, "reading_time") == [(at("2036-02-07T06:28"),)]
    inbox.add("light_readings", [("a", at("12:01"), 9.0, "s", None)])
    assert run_emit_command() == (
        "1 late rows dropped",
        [(at("11:00"), 5), (at("12:00"), 5)],
    )


@pytest.mark.parametrize(
    ("name", "table"),
    [
        ("stream_fired_alerts", "ping_sessions"),
        ("stream_dedup_messages", "topic_messages"),
    ],
)
def test_splitting_backlog_into_four_batches_preserves_results(
    spark, awkward, inbox, lake, expected, monkeypatch, name, table
):
    monkeypatch.setattr(workspace, "work_folder", lambda _: lake.root)
    monkeypatch.setattr(datasets, "BATCH_BYTES_PER_CORE", 1)
    for offset in range(4):
        inbox.add("topic_messages", awkward["topic_messages"][offset::4])
    assert_same_rows(getattr(streams, name)(spark, str(inbox.folder)), expected(name))
    assert lake.table(table).version() == 4


def test_clock_skew_does_not_cause_scan_of_unrelated_session_partitions(
    inbox, lake, monkeypatch
):
    def ingest_and_track_sessions(*times):
        inbox.add("light_readings", [("a", at(time), 1.0) for time in times])
        monitoring.track_sessions(
            inbox.stream("light_readings"), lake
        ).awaitTermination()

    ingest_and_track_sessions("2025-04-01T12:00", "2025-04-06T23:50", "00:05", "00:35")
    scanned_paths, original_scan = [], Table._scan
    monkeypatch.setattr(
        Table,
        "_scan",
        lambda table, paths: scanned_paths.extend(paths) or original_scan(table, paths),
    )
    ingest_and_track_sessions("1970-01-01T00:01", "00:20")
    assert {Path(path).name for path in scanned_paths} == {"day=2025-04-07"}
    assert collect_tuples(monitoring.read_online_sessions(lake))[-1] == (
        "a",
        at("2025-04-06T23:50"),
        at("00:35"),
        4,
    )


def test_batch_recomputes_only_affected_quarter_hours(inbox, lake):
    def ingest_and_roll_up(*samples):
        inbox.add(
            "light_readings",
            [("a", at(time), value, set_id) for time, value, set_id in samples],
        )
        warehouse.keep_quarter_hours(
            inbox.stream("light_readings"), lake
        ).awaitTermination()

    ingest_and_roll_up(*((f"{hour:02}:00:30", 1.0, "old") for hour in range(12)))
    ingest_and_roll_up(("03:00:10", 7.0, "new"), ("11:20:00", 9.0, "old"))
    rollup_table = lake.table("quarter_hours")
    assert collect_tuples(rollup_table.written_after(1)) == [
        ("a", "new", at("03:00"), 1, 7),
        ("a", "old", at("11:15"), 1, 9),
    ]
    assert rollup_table.read().count() == 13
