"""Warehouse table maintenance: backups, retention and purges."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from luxfield.jobs import maintenance
from luxfield.operators.projections import TEST_SET
from luxfield.plans.workspace import AS_OF, Workspace
from luxfield.session import run_steps_concurrently
from luxfield.sources.catalog import layout_for
from luxfield.sources.datasets import INPUT_SCHEMAS
from luxfield.sources.table import Table

DEFAULT_BACKUP_TABLES = (
    "daily_weather",
    "minute_readings",
    "sensors",
    "sensor_sets",
    "raw_messages",
    "light_readings",
)
STORED_TABLES = tuple(name for name in INPUT_SCHEMAS if name != "topic_messages")


def backup_tables(
    spark: SparkSession,
    data_dir: str,
    names: Sequence[str] = DEFAULT_BACKUP_TABLES,
    now: datetime = AS_OF,
) -> DataFrame:
    """Back up the given tables to a snapshot named after ``now`` and return the outcome for each table."""
    workspace = Workspace(spark, data_dir)
    return maintenance.backup_tables(
        spark,
        {name: workspace.path(name) for name in names},
        workspace.lake.path("snapshots"),
        now,
    )


def expire_raw_messages(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Enforce five-year retention on raw messages and report expired and retained rows per ingestion date."""
    return maintenance.expire_rows(Workspace(spark, data_dir).copy("raw_messages"), now)


def purge_sensor_set(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str = TEST_SET,
    names: Sequence[str] = STORED_TABLES,
) -> DataFrame:
    """Purge a sensor set from the given tables and from raw message payloads, and report deletions per table."""
    workspace = Workspace(spark, data_dir)
    table_copies = {
        name: Table(
            spark, workspace.lake.path(name), layout_for(name, INPUT_SCHEMAS[name])
        )
        for name in names
    }
    run_steps_concurrently(
        spark,
        {
            name: partial(table.append, workspace.read(name))
            for name, table in table_copies.items()
        },
    )
    return maintenance.purge_set(spark, table_copies, sensor_set_id)
