"""Helpers for building small inputs and comparing results."""

from __future__ import annotations

import base64
import gzip
import json
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from luxfield.sources.datasets import INPUT_SCHEMAS
from luxfield.sources.versions import VersionStore

NOON = datetime(2025, 4, 7, 12, tzinfo=UTC)


def at(text: str) -> datetime:
    """Parse an ISO string as a UTC datetime. The date defaults to 2025-04-07 if only a time is given."""
    return datetime.fromisoformat(
        text if "-" in text else f"2025-04-07T{text}"
    ).replace(tzinfo=UTC)


def add_seconds(seconds: float, start: datetime = NOON) -> datetime:
    return start + timedelta(seconds=seconds)


def make_arrow_table(schema: StructType, rows: list) -> pa.Table:
    """Build an Arrow table from dicts or tuples, filling missing keys or trailing fields with null."""
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=False))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def frame(spark: SparkSession, schema: str | StructType, rows: list) -> DataFrame:
    """Create a DataFrame. ``schema`` is an input table name, a DDL string or a StructType."""
    if isinstance(schema, str):
        schema = INPUT_SCHEMAS.get(schema) or StructType.fromDDL(schema)
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def write_tables(data_dir: Path, tables: dict[str, list]) -> str:
    """Write all input tables as Parquet. Tables missing from ``tables`` are written empty."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(schema, tables.get(name, [])), data_dir / f"{name}.parquet"
        )
    return str(data_dir)


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = [
        tuple(row.values())
        for row in collect_dicts(df.select(*columns) if columns else df)
    ]
    return sort_nulls_first(rows)


def sort_nulls_first(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def make_topic_message(message_id: int, timestamp: datetime, payload) -> tuple:
    """Build a topic row with a base64-encoded ``payload``, serializing non-strings as JSON first."""
    text = payload if isinstance(payload, str) else json.dumps(payload)
    return message_id, timestamp, base64.b64encode(text.encode()).decode()


class SimulatedCrash(RuntimeError):
    """Raised to simulate a job being killed."""

    @classmethod
    def now(cls, *_) -> None:
        raise cls("stopped on purpose")


@contextmanager
def _crash_on_write(table_name: str, published: bool) -> Iterator[None]:
    original_publish = VersionStore.publish

    def publish_with_crash(store: VersionStore, *args) -> None:
        should_crash = store.folder.path.endswith(f"/{table_name}")
        if published or not should_crash:
            original_publish(store, *args)
        if should_crash:
            SimulatedCrash.now()

    with patch.object(VersionStore, "publish", publish_with_crash):
        yield


def stop_before_write(table_name: str) -> AbstractContextManager[None]:
    """Simulate a crash after the named table's files are written but before they are published."""
    return _crash_on_write(table_name, published=False)


def stop_after_write(table_name: str) -> AbstractContextManager[None]:
    """Simulate a crash immediately after a new version of the named table is published."""
    return _crash_on_write(table_name, published=True)


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {key: spark.conf.get(key) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            spark.conf.set(key, value)


@contextmanager
def written_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every DataFrame written inside the block."""
    plans, df_class = [], type(spark.range(0))
    original_write = df_class.write.fget

    def capture_plan(df: DataFrame):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_write(df)

    with patch.object(df_class, "write", property(capture_plan)):
        yield plans


def drain_stream(stream_df: DataFrame, base_dir: Path) -> DataFrame:
    """Process all available input and return the output under ``base_dir``, including that of earlier runs."""
    writer = stream_df.writeStream.trigger(availableNow=True)
    writer.start(
        str(base_dir / "out"), checkpointLocation=str(base_dir / "progress")
    ).awaitTermination()
    return stream_df.sparkSession.read.schema(stream_df.schema).parquet(
        str(base_dir / "out")
    )


def read_json_lines(output_dir: Path | str) -> list[dict]:
    """Read all records from the plain and gzipped JSON part files under ``output_dir``."""
    plain = [path.read_bytes() for path in Path(output_dir).rglob("part-*.json")]
    decompressed = [
        gzip.decompress(path.read_bytes())
        for path in Path(output_dir).rglob("part-*.json.gz")
    ]
    return [
        json.loads(line)
        for content in plain + decompressed
        for line in content.splitlines()
    ]


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def _normalize_for_comparison(table: pa.Table) -> pa.Table:
    """Convert timezone-aware timestamps to UTC and lists to strings, then sort by all columns, floats last."""

    def normalize_column(column: pa.ChunkedArray) -> pa.ChunkedArray | pa.Array:
        dtype = column.type
        if pa.types.is_timestamp(dtype) and dtype.tz:
            return column.cast(pa.timestamp("us", "UTC"))
        if pa.types.is_list(dtype):
            column = (
                column.cast(pa.list_(pa.int64()))
                if pa.types.is_timestamp(dtype.value_type)
                else column
            )
            return pa.array(map(repr, column.to_pylist()), pa.string())
        return column

    table = pa.table(
        {name: normalize_column(table[name]) for name in table.column_names}
    )
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that schemas and rows match, ignoring row order and allowing for floating-point error."""
    actual, expected = (
        _normalize_for_comparison(t.toArrow() if isinstance(t, DataFrame) else t)
        for t in (actual, expected)
    )
    assert actual.schema == expected.schema, f"{actual.schema}\n!=\n{expected.schema}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        if pa.types.is_floating(actual_col.type):
            matches = np.isclose(
                actual_col.to_numpy(), expected_col.to_numpy(), rtol=1e-9, atol=2e-6
            )
        else:
            matches = pc.equal(actual_col, expected_col).fill_null(False).to_numpy()
        mismatches = np.flatnonzero(
            ~(
                matches
                | (actual_col.is_null().to_numpy() & expected_col.is_null().to_numpy())
            )
        )
        assert not len(mismatches), (
            f"{name} differs in {len(mismatches)} rows:\n"
            f"{actual.take(mismatches[:1]).to_pylist()}\n{expected.take(mismatches[:1]).to_pylist()}"
        )
