"""Tests for the synthetic light pattern and end-to-end job runs through the CLI."""

import math
from datetime import date

import pytest

from luxfield.cli import main
from luxfield.sources.pattern import generate_light_pattern
from tests.support import assert_same_rows, at, read_json_lines, collect_tuples


def test_pattern_starts_each_day_at_local_midnight(spark):
    pattern_df = generate_light_pattern(
        spark, date(2025, 3, 9), "America/Chicago", days=2, jitter_seconds=0
    )
    rows = collect_tuples(
        pattern_df, "sensor_id", "local_date", "reading_time", "light_intensity"
    )
    assert len(rows) == 4 * 2 * 1440
    assert (rows[0][2], rows[1440][2]) == (
        at("2025-03-09T06:00"),
        at("2025-03-10T05:00"),
    )
    assert [rows[2880 * sensor + 720][3] for sensor in range(4)] == pytest.approx(
        [5005, 10000, 5005, 10]
    )
    assert rows[30][3] == pytest.approx(10 + 9990 * math.exp(-(690**2) / 180_000))


def test_jitter_is_bounded_and_deterministic(spark):
    first, second = (
        collect_tuples(
            generate_light_pattern(spark, date(2025, 4, 7), sensors=1), "reading_time"
        )
        for _ in range(2)
    )
    assert first == second and {(time.second + 5) % 60 for (time,) in first} == set(
        range(11)
    )


@pytest.fixture
def run(spark, lake, capsys, monkeypatch):
    monkeypatch.setattr("luxfield.cli.build_session", lambda: spark)

    def run_command(*args, now="2025-04-09T00:00"):
        main(["--lake", lake.root, "--now", now, *map(str, args)])
        return capsys.readouterr().out.strip()

    return run_command


def test_pipeline_processes_pattern_from_messages_to_charts(run, lake, tmp_path):
    (tmp_path / "sets.json").write_text('[{"sensor_set_id": "test"}]')
    run("reload", "sensor_sets", tmp_path / "sets.json")
    run("post-pattern", "2025-04-07", "--sensors", 2)
    assert [run("clean"), run("clean")] == ["2880", "0"]
    run("downsample")
    assert run("backfill") == "0"
    exported_count = int(run("export-levels", "--whole-buckets"))
    run("stream", "quarter-hours")
    columns = ("sensor_id", "observation_minute", "smoothed_light_intensity")
    levels = collect_tuples(lake.table("level_docs").read(), *columns)
    assert len(levels) == exported_count >= 2 * 96 and levels == collect_tuples(
        lake.table("quarter_hours").read(), *columns
    )
    assert "test_sensor_1" in run("query", "daily_light_exposure")


def test_weather_live_and_maintenance_commands(
    run, lake, awkward, awkward_dir, tmp_path
):
    run("load", "--data", awkward_dir, "sensor_sets", "raw_messages")
    assert "hourly" in run(
        "import-weather", "--data", awkward_dir, "--grains", "hourly"
    )
    run("export-weather", "--by-update")
    assert lake.table("hourly_weather_docs").read().count()

    run("stream", "process", "--data", awkward_dir)
    run("export-latest", "--out", tmp_path / "latest")
    run("export-feed", "--out", tmp_path / "feed")
    assert read_json_lines(tmp_path / "latest") and read_json_lines(tmp_path / "feed")

    run("backup", "--snapshots", tmp_path / "snapshots", "raw_messages")
    run("expire", "--keep-days", 30)
    assert "ingestion_date=2020-04-11" in run("superseded", "raw_messages")
    run("restore", tmp_path / "snapshots" / "backup_20250409T000000Z")
    assert lake.table("raw_messages").read().count() == len(awkward["raw_messages"])
    assert run(
        "drop-snapshots", "--snapshots", tmp_path / "snapshots", now="2026-01-01"
    ).endswith("T000000Z")


def test_screen_passes_valid_payloads_to_clean_job(run, lake, awkward, awkward_dir):
    for _ in range(2):
        run("screen", f"{awkward_dir}/raw_messages.parquet")
    valid_df, rejected_df = (
        lake.table(name).read() for name in ("raw_messages", "refused_bodies")
    )
    assert valid_df.count() + rejected_df.count() == len(awkward["raw_messages"])
    assert valid_df.filter("ingestion_time IS NULL").isEmpty() and int(run("clean"))


def test_streams_consume_loaded_topic(spark, run, lake, awkward_dir, tmp_path):
    run("load", "--data", awkward_dir, "topic_messages")
    run("stream", "last-values")
    run("emit", "distinct-messages", "--out", tmp_path / "once")
    assert lake.table("latest_by_arrival").read().count()
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "once")),
        lake.table("topic_messages").read().distinct(),
    )


def test_query_accepts_only_supported_options(run, awkward_dir):
    assert "reporting_gaps: Every gap" in run("queries")
    output = run(
        "query",
        "daily_weather_display",
        "--data",
        awkward_dir,
        "--set",
        "yard",
        "--day",
        "2025-04-06",
    )
    assert output.count("|2025-") == 1 and "|2025-04-06" in output
    with pytest.raises(SystemExit, match="does not take --day"):
        run("query", "fleet_health", "--data", awkward_dir, "--day", "2025-04-06")
