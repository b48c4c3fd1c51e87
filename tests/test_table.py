"""Tests for atomic table operations and job bookmarks."""

from dataclasses import replace
from fnmatch import fnmatch
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from luxfield.functions.times import EPOCH
from luxfield.sources.table import Stamp, Table, read_rows_after
from luxfield.sources.versions import get_later_version_globs, version_name
from tests.support import NOON, at, drain_stream, frame, collect_tuples

MONDAY = at("2025-04-07T23:59")
TUESDAY = at("2025-04-08T00:00")
COMPARED_COLUMNS = ("sensor_id", "observation_minute", "smoothed_light_intensity")


@pytest.fixture
def minutes(spark):
    return lambda *rows: frame(spark, "minute_readings", list(rows))


@pytest.fixture
def table(lake, minutes):
    table = lake.table("minute_readings")
    table.append(minutes(("a", MONDAY, 1.0), ("a", TUESDAY, 2.0), ("b", TUESDAY, 3.0)))
    return table


def list_partition_files(table, day):
    return {path for path in table.read().inputFiles() if f"day={day}" in path}


def test_unwritten_table_returns_empty_dataframe_with_schema(lake):
    df = lake.table("minute_readings").read()
    assert df.collect() == [] and df.columns[:3] == list(COMPARED_COLUMNS)


def test_upsert_rewrites_only_affected_day_partitions(table, minutes):
    monday_files = list_partition_files(table, "2025-04-07")
    tuesday_files = list_partition_files(table, "2025-04-08")
    table.upsert(minutes(("a", TUESDAY, None), ("c", TUESDAY, 4.0)))
    assert collect_tuples(table.read(), *COMPARED_COLUMNS) == [
        ("a", MONDAY, 1.0),
        ("a", TUESDAY, None),
        ("b", TUESDAY, 3.0),
        ("c", TUESDAY, 4.0),
    ]
    assert (
        list_partition_files(table, "2025-04-07") == monday_files
        and not list_partition_files(table, "2025-04-08") & tuesday_files
    )
    assert table.superseded_folders() == [
        f"{table.path}/v00000001/appended/day=2025-04-08/hour=0"
    ]


def test_upsert_rewrites_only_hour_partitions_with_matching_keys(table, minutes):
    table.append(
        minutes(
            *(
                (sensor_id, at(f"{hour:02}:30"), 1.0)
                for sensor_id in "ab"
                for hour in range(12)
            )
        )
    )
    files_before = set(table.read().inputFiles())
    version = table.version()
    table.upsert(minutes(("a", at("11:31"), 2.0), ("a", at("03:30"), 3.0)))
    assert {
        Path(path).parent.name for path in files_before - set(table.read().inputFiles())
    } == {"hour=3"}
    assert collect_tuples(table.written_after(version), *COMPARED_COLUMNS) == [
        ("a", at("03:30"), 3.0),
        ("a", at("11:31"), 2.0),
        ("b", at("03:30"), 1.0),
    ]


def test_upsert_merges_data_written_before_hourly_partitioning(lake, minutes):
    table = lake.table("minute_readings")
    Table(table.spark, table.path, replace(table.layout, hourly=False)).append(
        minutes(("a", MONDAY, 1.0), ("b", NOON))
    )
    table.upsert(minutes(("a", MONDAY, 2.0)))
    assert collect_tuples(table.read(), *COMPARED_COLUMNS) == [
        ("a", MONDAY, 2.0),
        ("b", NOON, None),
    ]


def test_failed_write_leaves_table_unchanged(table, minutes):
    rows_before = collect_tuples(table.read())
    with pytest.raises(PySparkException, match="several rows for the key"):
        table.upsert(
            minutes(("a", MONDAY, 9.0), ("b", TUESDAY, 5.0), ("b", TUESDAY, 6.0))
        )
    assert collect_tuples(table.read()) == rows_before


def test_upsert_does_not_match_null_keys(lake, spark):
    table = lake.table("daily_weather")
    null_key_df = frame(spark, "daily_weather", [(MONDAY.date(), None)])
    table.upsert(null_key_df)
    table.upsert(null_key_df)
    assert table.read().count() == 2


def test_reads_use_snapshot_isolation(table, minutes):
    snapshot_df = table.read()
    table.overwrite(minutes(("z", MONDAY, 0.0)))
    assert snapshot_df.count() == 3 and table.read().count() == 1


def test_second_concurrent_writer_fails_to_commit(table, lake, minutes):
    def merge_with_concurrent_append(existing_df, incoming_df):
        lake.table("minute_readings").append(minutes(("first", MONDAY, 0.0)))
        return existing_df.unionByName(incoming_df)

    with pytest.raises(FileExistsError):
        table.merge(
            minutes(("a", MONDAY, 0.0), ("second", MONDAY, 0.0)),
            merge_with_concurrent_append,
        )
    assert collect_tuples(table.read().select("sensor_id").distinct()) == [
        ("a",),
        ("b",),
        ("first",),
    ]


def test_overwrite_based_on_stale_version_is_rejected(table, minutes):
    version = table.version()
    snapshot_df = table.read()
    table.append(minutes(("c", MONDAY, 0.0)))
    with pytest.raises(FileExistsError):
        table.overwrite(snapshot_df, based_on=version)
    assert table.read().count() == 4


def test_idempotency_token_prevents_duplicate_writes(table, minutes):
    for token in (
        Stamp("one", 0),
        Stamp("one", 0),
        Stamp("two", 0),
        Stamp("one", 1),
        Stamp("one", 0),
    ):
        table.append(minutes(("c", MONDAY, 0.0)), token)
    assert table.read().count() == 3 + 3


def test_insert_missing_does_not_update_existing_rows(table, minutes):
    incoming_df = minutes(("a", MONDAY, 9.0), ("b", MONDAY, 8.0))
    assert collect_tuples(table.insert_missing(incoming_df), *COMPARED_COLUMNS) == [
        ("b", MONDAY, 8.0)
    ]
    assert table.insert_missing(incoming_df).count() == 0
    assert ("a", MONDAY, 1.0) in collect_tuples(table.read(), *COMPARED_COLUMNS)


def test_revise_skips_unchanged_partitions(table, minutes):
    monday_files = list_partition_files(table, "2025-04-07")
    table.revise(table.read(), minutes(("a", MONDAY, 1.0)))
    assert collect_tuples(table.read(), *COMPARED_COLUMNS) == [("a", MONDAY, 1.0)]
    assert list_partition_files(
        table, "2025-04-07"
    ) == monday_files and table.days() == ["2025-04-07"]


def test_greatest_includes_rows_from_earlier_commits(table, minutes):
    table.append(minutes(("late", at("2025-01-01T00:00"), 0.0)))
    assert table.greatest("observation_minute") == TUESDAY
    assert table.greatest("last_updated") is None


def test_read_rows_after_prunes_earlier_partitions(table):
    newer_df = read_rows_after(table, "observation_minute", at("2025-04-08T00:00"))
    assert newer_df.count() == 0 and all(
        "day=2025-04-08" in path for path in newer_df.inputFiles()
    )
    assert read_rows_after(table, "observation_minute", MONDAY).count() == 2


def collect_streamed_rows(table, work_dir):
    return collect_tuples(
        drain_stream(table.stream(str(work_dir / "progress")), work_dir)
    )


def test_compaction_preserves_rows_without_replaying_them_to_streams(
    table, minutes, tmp_path
):
    assert collect_streamed_rows(table, tmp_path / "old") == collect_tuples(
        table.read()
    )
    table.append(minutes(("c", MONDAY, 0.0)))
    rows_before = collect_tuples(table.read())
    assert table.compact(most_folders=1) == ["2025-04-07/23"]
    assert collect_tuples(table.read()) == rows_before
    table.append(minutes(("d", MONDAY, 0.0)))
    assert (
        collect_streamed_rows(table, tmp_path / "old")
        == collect_streamed_rows(table, tmp_path / "new")
        == collect_tuples(table.read())
    )


def test_stream_fails_after_source_table_is_overwritten(table, minutes, tmp_path):
    stream_df = table.stream(str(tmp_path / "progress"))
    drain_stream(stream_df, tmp_path)
    table.overwrite(minutes(("z", MONDAY, 0.0)))
    with pytest.raises(PySparkException, match="start it anew"):
        drain_stream(stream_df, tmp_path)
    with pytest.raises(RuntimeError, match="start it anew"):
        collect_streamed_rows(table, tmp_path)


@pytest.mark.parametrize("number", [0, 8, 9, 10, 99, 190, 1000])
def test_globs_match_exactly_the_later_versions(number):
    matched_versions = [
        n
        for n in range(1200)
        if any(
            fnmatch(version_name(n), glob) for glob in get_later_version_globs(number)
        )
    ]
    assert matched_versions == list(range(number + 1, 1200))


def test_find_loads_table_by_path_and_overwrite_retains_old_files(
    table, minutes, tmp_path
):
    files_before = set(Path(table.path).rglob("*"))
    table.overwrite(minutes())
    assert Table.find(table.spark, table.path).layout.schema == table.layout.schema
    assert Table.find(table.spark, str(tmp_path / "nothing")) is None
    assert files_before <= set(Path(table.path).rglob("*"))


def test_bookmark_defaults_to_epoch_and_preserves_microseconds(lake):
    assert lake.bookmark("job").position() == EPOCH
    lake.bookmark("job").store(at("12:00:00.000001"), 2, TUESDAY)
    assert lake.bookmark("job").position() == at("12:00:00.000001")
    assert lake.bookmark("job").last_run()["rows"] == 2
