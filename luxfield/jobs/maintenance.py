"""Snapshots, restores, retention and purges.

These jobs never delete files. Expired rows and snapshots become invisible to readers immediately, and their
directories are reported so that a storage lifecycle policy or an operator can reclaim the space.
"""

from __future__ import annotations

import logging
import re
from collections.abc import Collection, Mapping
from datetime import UTC, datetime, timedelta
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if

from luxfield.functions.times import as_utc, timestamp_lit, utc_date
from luxfield.operators import purge
from luxfield.session import (
    StepsFailedError,
    cached,
    configure,
    materialize,
    run_steps_concurrently,
)
from luxfield.sources.catalog import layout_for
from luxfield.sources.files import Folder
from luxfield.sources.table import Table
from luxfield.sources.versions import MANIFEST, generate_staging_name

log = logging.getLogger(__name__)

RAW_RETENTION_DAYS = 1825
SNAPSHOT_RETENTION_DAYS = 30
SNAPSHOT_NAME_FORMAT = "backup_%Y%m%dT%H%M%SZ"
DROPPED_MARKER_FILE = "_dropped.json"


def _build_report(
    spark: SparkSession, rows: list[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row, strict=True)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, pa.schema(column_types)))


def backup_tables(
    spark: SparkSession, tables: Mapping[str, str], root: str, now: datetime
) -> DataFrame:
    """Copy ``tables`` (a mapping of name to path) into a new snapshot under ``root`` and return a per-table report.

    Each path may be a luxfield table or plain Parquet. A failed copy does not stop the others. The snapshot is
    published only after every table has been attempted, and never overwrites an existing snapshot.
    """
    folder = Folder(configure(spark), root)
    staging_name = generate_staging_name()
    snapshot = as_utc(now).strftime(SNAPSHOT_NAME_FORMAT)
    if folder.exists(snapshot):
        raise FileExistsError(f"snapshot {folder / snapshot} already exists")

    def copy_table(name: str) -> int:
        table = Table.find(spark, tables[name])
        df = table.read() if table else spark.read.parquet(tables[name])
        df.write.parquet(folder / f"{staging_name}/{name}")
        return (
            spark.read.schema(df.schema)
            .parquet(folder / f"{staging_name}/{name}")
            .count()
        )

    try:
        row_counts = run_steps_concurrently(
            spark, {name: partial(copy_table, name) for name in tables}
        )
    except StepsFailedError as exc:
        log.warning("snapshot %s is incomplete: %s", snapshot, exc)
        row_counts = exc.results
    folder.create_json(f"{staging_name}/{MANIFEST}", {"row_counts": row_counts})
    folder.publish(staging_name, snapshot)
    rows = [
        (
            name,
            snapshot,
            "copied" if name in row_counts else "failed",
            row_counts.get(name),
        )
        for name in tables
    ]
    string_type = pa.string()
    return _build_report(
        spark,
        rows,
        table_name=string_type,
        snapshot_name=string_type,
        outcome=string_type,
        row_count=pa.int64(),
    )


def _parse_snapshot_time(name: str) -> datetime | None:
    if not re.fullmatch(r"backup_\d{8}T\d{6}Z", name):
        return None
    try:
        return datetime.strptime(name, SNAPSHOT_NAME_FORMAT).replace(tzinfo=UTC)
    except ValueError:
        return None


def list_snapshots(spark: SparkSession, root: str) -> list[str]:
    """Return the names of the restorable snapshots under ``root``, oldest first."""
    folder = Folder(spark, root)
    return [
        name
        for name in folder.children()
        if _parse_snapshot_time(name)
        and not folder.exists(f"{name}/{DROPPED_MARKER_FILE}")
    ]


def drop_old_snapshots(
    spark: SparkSession,
    root: str,
    now: datetime,
    retention_days: int = SNAPSHOT_RETENTION_DAYS,
) -> list[str]:
    """Mark snapshots older than ``retention_days`` as dropped and return their paths.

    Age is based on the timestamp in the snapshot name; directories with other names are skipped.
    A dropped snapshot is no longer listed and cannot be restored.
    """
    folder = Folder(spark, root)
    cutoff = as_utc(now) - timedelta(days=retention_days)
    expired = [
        name
        for name in list_snapshots(spark, root)
        if _parse_snapshot_time(name) < cutoff
    ]
    for name in expired:
        folder.create_json(
            f"{name}/{DROPPED_MARKER_FILE}", {"dropped_at": as_utc(now).isoformat()}
        )
    return [folder / name for name in expired]


def _count_table_rows(spark: SparkSession, path: str) -> int | None:
    """Return a live table's row count, 0 if the table is missing, or None if its files are unreadable."""
    table = Table.find(spark, path)
    try:
        return table.read().count() if table else 0
    except (PySparkException, Py4JJavaError):
        log.warning("%s cannot be read", path)
        return None


def _is_plain_parquet(root: Folder, name: str) -> bool:
    version_matches = (re.fullmatch(r"v\d{8}", child) for child in root.children(name))
    return root.exists(f"{name}.parquet") or not all(version_matches)


def restore_tables(spark: SparkSession, snapshot: str, target_root: str) -> DataFrame:
    """Restore the tables under ``target_root`` from ``snapshot``, even if they are corrupt or missing.

    Returns each table's row count before and after. Plain Parquet cannot be overwritten without deleting files,
    so nothing is restored if any target is plain Parquet.
    """
    folder = Folder(configure(spark), snapshot)
    if folder.exists(DROPPED_MARKER_FILE) or not folder.exists(MANIFEST):
        raise FileNotFoundError(f"{snapshot} is no snapshot, or has been dropped")
    table_names = folder.read_json(MANIFEST)["row_counts"]
    target_folder = Folder(spark, target_root)
    if plain_parquet_tables := [
        name for name in table_names if _is_plain_parquet(target_folder, name)
    ]:
        raise FileExistsError(
            f"{target_root} holds {', '.join(plain_parquet_tables)} as plain Parquet; restore into a lake instead"
        )

    def restore_table(name: str) -> tuple[str, int, int]:
        path = target_folder / name
        snapshot_df = spark.read.parquet(folder / name)
        rows_before = _count_table_rows(spark, path)
        table = Table(spark, path, layout_for(name, snapshot_df.schema))
        table.overwrite(snapshot_df, regroup=False)
        return name, rows_before, table.read().count()

    rows = list(
        run_steps_concurrently(
            spark, {name: partial(restore_table, name) for name in table_names}
        ).values()
    )
    return _build_report(
        spark,
        rows,
        table_name=pa.string(),
        rows_before=pa.int64(),
        rows_after=pa.int64(),
    )


def expire_rows(
    table: Table, now: datetime, retention_days: int = RAW_RETENTION_DAYS
) -> DataFrame:
    """Delete rows older than ``retention_days`` and return the expired and retained row counts per day.

    Rows with a null timestamp are treated as current. Days after the cutoff are left untouched.
    """
    cutoff = as_utc(now) - timedelta(days=retention_days)
    event_time = coalesce(table.layout.time_column, timestamp_lit(now))
    is_expired = event_time < timestamp_lit(cutoff)
    report_df = materialize(
        table.read()
        .groupBy(utc_date(event_time).alias(table.layout.day_name))
        .agg(
            count_if(is_expired).alias("expired_rows"),
            count_if(~is_expired).alias("kept_rows"),
        )
    )
    table.retain(
        [day for day in table.days() if day <= cutoff.date().isoformat()], ~is_expired
    )
    return report_df


def _count_affected_rows(table: Table, sensor_set_id: str) -> DataFrame:
    """Count the rows to be ``removed`` and ``changed`` per affected partition, with a timestamp that identifies it."""
    time_column = table.layout.time_column
    is_mixed = col("is_mixed")
    time_aggs = [F.min(time_column).alias(time_column)] if time_column else []
    return (
        purge.find_rows_to_purge(table.read(), sensor_set_id)
        .groupBy(
            *(
                partition_expr.alias(name)
                for name, partition_expr in table.layout.periods().items()
            )
        )
        .agg(
            count_if(~is_mixed).alias("removed"),
            count_if(is_mixed).alias("changed"),
            *time_aggs,
        )
        .coalesce(1)
    )


def _needs_repartition(table: Table, periods: Collection[str]) -> bool:
    """Return whether rewriting these partitions without a shuffle would force each task to sort its input."""
    max_writers = int(table.spark.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
    return (
        bool(table.layout.cluster_by or table.layout.split_by)
        or len(periods) >= max_writers
    )


def purge_set(
    spark: SparkSession, tables: Mapping[str, Table], sensor_set_id: str
) -> DataFrame:
    """Delete a sensor set's rows from tables with a ``sensor_set_id``, and its readings from those with a ``payload``.

    Each table is updated atomically and only affected partitions are rewritten, so an interrupted run is safe to
    retry. Returns per-table counts of the rows before, removed, changed and after.
    """

    def purge_table(name: str) -> tuple:
        table = tables[name]
        version = table.version()
        with cached(_count_affected_rows(table, sensor_set_id)) as counts_df:
            period_counts = counts_df.select("removed", "changed").collect()
            rows_removed = sum(row.removed for row in period_counts)
            rows_changed = sum(row.changed for row in period_counts)
            periods = (
                table.periods_of(counts_df) if rows_removed or rows_changed else []
            )
        if periods:
            retained_df = purge.purge_set_rows(table.read(periods), sensor_set_id)
            table.overwrite(
                retained_df,
                periods,
                regroup=_needs_repartition(table, periods),
                based_on=version,
            )
        rows_after = table.read().count()
        return name, rows_after + rows_removed, rows_removed, rows_changed, rows_after

    rows = list(
        run_steps_concurrently(
            spark, {name: partial(purge_table, name) for name in tables}
        ).values()
    )
    count_types = dict.fromkeys(
        ("rows_before", "rows_removed", "rows_changed", "rows_after"), pa.int64()
    )
    return _build_report(spark, rows, table_name=pa.string(), **count_types)
