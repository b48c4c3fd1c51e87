"""Tests for metadata reloads, snapshots and retention. The malformed files are synthetic."""

import json
from datetime import date, timedelta
from itertools import count
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.functions import udf

from luxfield.jobs import maintenance
from luxfield.jobs.metadata import reload_list
from luxfield.operators.sites import list_sets
from tests.support import (
    SimulatedCrash,
    assert_same_rows,
    at,
    frame,
    stop_before_write,
    collect_tuples,
    written_plans,
)

NOW = at("2025-04-10T01:00")


@pytest.fixture
def sites(spark, lake):
    table = lake.table("sensor_sets")
    table.append(frame(spark, "sensor_sets", [("stale",)]))
    return table


def test_reload_overwrites_table(sites, tmp_path):
    records = [
        {
            "sensor_set_id": "庭 ",
            "timezone": "Asia/Tokyo",
            "latitude": 35,
            "note": "ignored",
        },
        {"sensor_set_id": "b", "timezone": ""},
    ]
    (tmp_path / "sets.json").write_text(
        json.dumps(records, indent=2, ensure_ascii=False), encoding="utf-8"
    )
    for _ in range(2):
        assert reload_list(str(tmp_path / "sets.json"), sites)
        assert collect_tuples(list_sets(sites.read())) == [
            ("b", "UTC", None, None),
            ("庭 ", "Asia/Tokyo", 35.0, None),
        ]


@pytest.mark.parametrize(
    "text",
    [
        '[{"sensor_set_id": "a"}, {"sensor_set_id": "a"}]',
        '[{"timezone": "UTC"}]',
        '[{"sensor_set_id": "a"}, {"sens',
        '[{"sensor_set_id": "a", "latitude": "north"}]',
    ],
)
def test_reload_of_invalid_file_leaves_table_unchanged(sites, tmp_path, text):
    (tmp_path / "sets.json").write_text(text)
    with pytest.raises(
        (ValueError, PySparkException, Py4JJavaError),
        match="repeated ids|MALFORMED|FAILED_READ",
    ):
        reload_list(str(tmp_path / "sets.json"), sites)
    assert collect_tuples(sites.read(), "sensor_set_id") == [("stale",)]


def test_reload_skips_missing_file(sites, tmp_path):
    assert not reload_list(str(tmp_path / "absent.json"), sites)
    assert sites.read().count() == 1


def test_backup_and_restore_round_trip(
    spark, awkward, awkward_dir, sites, lake, tmp_path
):
    root = str(tmp_path / "snapshots")
    paths = {
        "gone": lake.path("gone"),
        "sensor_sets": sites.path,
        "raw_messages": f"{awkward_dir}/raw_messages.parquet",
    }
    report = maintenance.backup_tables(spark, paths, root, NOW)
    message_count = len(awkward["raw_messages"])
    assert collect_tuples(report, "table_name", "outcome", "row_count") == [
        ("gone", "failed", None),
        ("raw_messages", "copied", message_count),
        ("sensor_sets", "copied", 1),
    ]
    with pytest.raises(FileExistsError):
        maintenance.backup_tables(spark, paths, root, NOW)

    sites.append(sites.read())
    snapshot = f"{root}/backup_20250410T010000Z"
    first, second = (
        collect_tuples(maintenance.restore_tables(spark, snapshot, lake.root))
        for _ in range(2)
    )
    assert first == [("raw_messages", 0, message_count), ("sensor_sets", 2, 1)]
    assert second == [
        ("raw_messages", message_count, message_count),
        ("sensor_sets", 1, 1),
    ]
    assert_same_rows(
        lake.table("raw_messages").read().drop("message_id"),
        spark.read.parquet(paths["raw_messages"]),
    )


def test_restore_recovers_table_with_corrupt_files(spark, sites, lake, tmp_path):
    maintenance.backup_tables(
        spark, {"sensor_sets": sites.path}, str(tmp_path / "snapshots"), NOW
    )
    for path in Path(sites.path).rglob("part-*.parquet"):
        path.write_bytes(b"no longer Parquet")
    report = maintenance.restore_tables(
        spark, str(tmp_path / "snapshots" / "backup_20250410T010000Z"), lake.root
    )
    assert collect_tuples(report) == [("sensor_sets", None, 1)]
    assert collect_tuples(sites.read(), "sensor_set_id") == [("stale",)]


def test_only_expired_snapshots_are_dropped(spark, sites, lake, tmp_path):
    root = tmp_path / "snapshots"
    for age in (timedelta(days=30, seconds=1), timedelta(days=30)):
        maintenance.backup_tables(
            spark, {"sensor_sets": sites.path}, str(root), NOW - age
        )
    for unrelated_dir in (
        "backup_by_hand",
        "backup_20201399T000000Z",
        "20200101T000000Z",
    ):
        (root / unrelated_dir).mkdir()
    [dropped] = maintenance.drop_old_snapshots(spark, str(root), NOW)
    assert dropped.endswith("backup_20250311T005959Z")
    assert maintenance.list_snapshots(spark, str(root)) == ["backup_20250311T010000Z"]
    assert maintenance.drop_old_snapshots(spark, str(root), NOW) == []
    with pytest.raises(FileNotFoundError):
        maintenance.restore_tables(spark, dropped, lake.root)


def test_retention_deletes_only_rows_before_cutoff(spark, lake):
    times = {
        "old": "2020-01-01T00:00",
        "just old": "2020-04-11T00:59:59.999999",
        "limit": "2020-04-11T01:00",
    }
    table = lake.table("raw_messages")
    table.append(
        frame(
            spark,
            "raw_messages",
            [*((payload, at(time)) for payload, time in times.items()), ("new", None)]
            * 2,
        )
    )
    with stop_before_write("raw_messages"), pytest.raises(SimulatedCrash):
        maintenance.expire_rows(table, NOW)
    assert collect_tuples(maintenance.expire_rows(table, NOW)) == [
        (date(2020, 1, 1), 2, 0),
        (date(2020, 4, 11), 2, 2),
        (date(2025, 4, 10), 0, 2),
    ]
    assert collect_tuples(table.read(), "payload") == [
        ("limit",),
        ("limit",),
        ("new",),
        ("new",),
    ]
    assert collect_tuples(maintenance.expire_rows(table, NOW), "expired_rows") == [
        (0,),
        (0,),
    ]


def make_raw_message(light_intensity, ingestion_time, *set_ids):
    reading = {
        "sensor_id": "a",
        "timestamp": "2025-04-07T12:00:00Z",
        "light_intensity": light_intensity,
    }
    return json.dumps(
        [{**reading, "sensor_set_id": set_id} for set_id in set_ids or ["s"]]
    ), at(ingestion_time)


@pytest.mark.parametrize("target", ["sensors", "sensors.parquet"])
def test_restore_rejects_plain_parquet_target_before_writing(
    spark, lake, awkward_dir, tmp_path, target
):
    paths = {
        name: f"{awkward_dir}/{name}.parquet" for name in ("sensor_sets", "sensors")
    }
    maintenance.backup_tables(spark, paths, str(tmp_path / "snapshots"), NOW)
    frame(spark, "sensors", [("a",)]).write.parquet(lake.path(target))
    with pytest.raises(FileExistsError, match="sensors as plain Parquet"):
        maintenance.restore_tables(
            spark, str(tmp_path / "snapshots" / "backup_20250410T010000Z"), lake.root
        )
    assert lake.table("sensor_sets").version() == 0


def test_purge_removes_readings_from_payloads_and_is_idempotent(spark, lake):
    matching = '{"sensor_set_id": "te\\u0073t"}'
    non_matching = [
        '{"sensor_id": 1.50, "z": [1e3, "],"]}',
        '"test"',
        "null",
        f'{{"nested": {matching}}}',
        f"[{matching}]",
    ]
    unaffected_payloads = [
        "[]",
        "[]",
        f"[{matching}",
        '[{"sensor_set_id": "Test"},\n{"sensor_set_id": null}]',
    ]
    payloads = [
        matching,
        f"[{matching},{matching}]",
        f" [ {matching} ,\n{' , '.join(non_matching)}, {matching} ]",
        *unaffected_payloads,
    ]
    tables = {name: lake.table(name) for name in ("raw_messages", "minute_readings")}
    tables["raw_messages"].append(
        frame(spark, "raw_messages", [(payload, NOW) for payload in payloads])
    )
    set_ids = ["test", "test ", None]
    tables["minute_readings"].append(
        frame(spark, "minute_readings", [("a", NOW, 1.0, set_id) for set_id in set_ids])
    )

    with stop_before_write("raw_messages"), pytest.raises(RuntimeError):
        maintenance.purge_set(spark, tables, "test")
    assert collect_tuples(tables["minute_readings"].read(), "sensor_set_id") == [
        (None,),
        ("test ",),
    ]
    report = maintenance.purge_set(spark, tables, "test")
    assert collect_tuples(report) == [
        ("minute_readings", 2, 0, 0, 2),
        ("raw_messages", 7, 2, 1, 5),
    ]
    expected = sorted(
        (payload, NOW)
        for payload in [f"[{','.join(non_matching)}]", *unaffected_payloads]
    )
    assert (
        collect_tuples(tables["raw_messages"].read(), "payload", "ingestion_time")
        == expected
    )
    assert collect_tuples(maintenance.purge_set(spark, tables, "test"))[1] == (
        "raw_messages",
        5,
        0,
        0,
        5,
    )


@pytest.mark.parametrize(
    ("sensor_set_id", "as_sent"),
    [
        ("test", '"test"'),
        ("a/b", '"a\\/b"'),
        ("1.50", "1.50"),
        ("true", "true"),
        ("[1,2]", "[1, 2]"),
        ("", '""'),
    ],
)
def test_purge_matches_any_id_encoding_and_counts_duplicates_and_nulls(
    spark, lake, sensor_set_id, as_sent
):
    # All messages are synthetic, including the malformed one.
    matching = f'{{"sensor_set_id": {as_sent}}}'
    non_matching = f'{{"status": {as_sent}}}'
    unaffected_rows = [
        (None, NOW),
        ("", NOW),
        (non_matching, None),
        (non_matching, None),
        (matching[:-1], NOW),
    ]
    affected_rows = [
        (matching, NOW),
        (matching, None),
        (f"[{matching}, {non_matching}]", None),
    ] * 2
    raw_table = lake.table("raw_messages")
    raw_table.append(frame(spark, "raw_messages", unaffected_rows + affected_rows))
    assert collect_tuples(
        maintenance.purge_set(spark, {"raw": raw_table}, sensor_set_id)
    ) == [("raw", 11, 4, 2, 7)]
    expected_df = frame(
        spark, "raw_messages", unaffected_rows + [(f"[{non_matching}]", None)] * 2
    )
    assert_same_rows(raw_table.read().drop("message_id"), expected_df)


def create_daily_readings_table(spark, lake, days):
    """Create a table with two readings per day: one in the "test" sensor set and one with a null set ID."""
    table = lake.table("light_readings")
    rows = [
        ("a", NOW - timedelta(days=day), 1.0, set_id)
        for day in range(days)
        for set_id in ("test", None)
    ]
    table.append(frame(spark, "light_readings", rows))
    return table


def test_purge_scans_table_only_to_search_rewrite_and_count(spark, lake, monkeypatch):
    table = create_daily_readings_table(spark, lake, 2)
    rows_read = spark.sparkContext.accumulator(0)
    original_read = table.read
    count_row_udf = udf(lambda _: rows_read.add(1) or True, "boolean")
    monkeypatch.setattr(
        table,
        "read",
        lambda *periods: original_read(*periods).filter(count_row_udf("sensor_id")),
    )
    assert collect_tuples(
        maintenance.purge_set(spark, {"readings": table}, "test")
    ) == [("readings", 4, 2, 0, 2)]
    matched_count, retained_count = 2, 2
    assert rows_read.value == matched_count + 2 * retained_count


@pytest.mark.parametrize(("days", "is_shuffled"), [(3, False), (20, True)])
def test_purge_shuffles_only_when_date_partitions_exceed_concurrent_writer_limit(
    spark, lake, days, is_shuffled
):
    table = create_daily_readings_table(spark, lake, days)
    with written_plans(spark) as plans:
        maintenance.purge_set(spark, {"readings": table}, "test")
    assert ["Exchange" in plan for plan in plans] == [is_shuffled]
    assert (
        collect_tuples(table.read(), "sensor_set_id") == [(None,)] * days
        and len(table.days()) == days
    )
