"""Versioned, time-partitioned tables with atomic commits.

Plain Parquet directories do not support MERGE, and overwriting one in place leaves a mix of old and new files
if the job fails. Each commit is therefore written to a new version directory::

    minute_readings/v00000007/rewritten/day=2025-04-08/hour=13/part-....parquet
    minute_readings/v00000007/_manifest.json

The manifest lists the directories of each time partition, or *period*: a day like ``2025-04-08``, or an hour
like ``2025-04-08/13`` for tables with frequent merges. Readers never see a partial commit, and no file is
ever overwritten or deleted.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection
from dataclasses import dataclass, field, replace
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    lit,
    pmod,
    regexp_extract,
    unix_micros,
)
from pyspark.sql.types import DateType, StructType

from luxfield.functions.times import (
    HOUR_SECONDS,
    as_utc,
    from_micros,
    timestamp_lit,
    slot_of_day,
    utc_date,
)
from luxfield.operators import keyed
from luxfield.operators.projections import build_hour_range_predicate
from luxfield.session import cached, configure
from luxfield.sources.versions import (
    VersionStore,
    generate_staging_name,
    get_later_version_globs,
    version_name,
)

# A version's subdirectory name tells streaming readers whether its rows are new, replacements or carried over.
APPENDED = "appended"
REWRITTEN = "rewritten"
RETAINED = "retained"

# Spark's partition name for null values. Tables without a time column track all rows under it.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Hash buckets per day when writing a clustered table, before adaptive execution splits the large ones further.
CLUSTER_BUCKETS = 4

# JSON Lines files repeat their keys in every record and compress about tenfold, even at the fastest level.
GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

MergeFunction = Callable[[DataFrame, DataFrame], DataFrame]


class Stamp(NamedTuple):
    """Identifies a write by writer and sequence number. A table skips writes whose token is already committed."""

    writer: str
    number: int


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, keys, partitioning and file format."""

    schema: StructType
    time_column: str | None = None
    keys: Collection[str] = ()
    cluster_by: Collection[str] = ()
    split_by: str | None = None
    day_name: str = "day"
    file_format: str = "parquet"
    hourly: bool = False
    writes_nulls: bool = False

    def day(self) -> Column:
        """Return the expression for a row's UTC partition date."""
        is_date = self.schema[self.time_column].dataType == DateType()
        return col(self.time_column) if is_date else utc_date(self.time_column)

    def periods(self) -> dict[str, Column]:
        """Return the time partition expressions by column name."""
        partition_cols = {self.day_name: self.day()} if self.time_column else {}
        return partition_cols | (
            {"hour": slot_of_day(self.time_column, HOUR_SECONDS)} if self.hourly else {}
        )

    def partitions(self) -> dict[str, Column]:
        """Return all partition expressions by column name, outermost first."""
        partition_cols = self.periods()
        if self.split_by:
            partition_cols[f"by_{self.split_by}"] = col(self.split_by)
        return partition_cols

    def conform(self, df: DataFrame) -> DataFrame:
        """Project and cast ``df`` to the declared schema, filling missing columns with nulls."""
        input_cols = set(df.columns)
        missing_cols = {
            column.name: lit(None)
            for column in self.schema
            if column.name not in input_cols
        }
        casts = (
            f"CAST(`{c.name}` AS {c.dataType.simpleString()}) AS `{c.name}`"
            for c in self.schema
        )
        return (df.withColumns(missing_cols) if missing_cols else df).selectExpr(*casts)

    def describe(self) -> dict:
        """Serialize the layout for storage in a manifest."""
        return {**vars(self), "schema": self.schema.jsonValue()}

    @classmethod
    def from_description(cls, description: dict) -> TableLayout:
        """Deserialize a layout produced by ``describe``."""
        return cls(
            **{**description, "schema": StructType.fromJson(description["schema"])}
        )


@dataclass(frozen=True)
class _TableSnapshot:
    """One version of a table: its directories by time partition and its committed idempotency tokens."""

    version: int
    layout: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    stamps: dict[str, int] = field(default_factory=dict)
    overwritten_at: int = 0

    def has_seen(self, stamp: Stamp | None) -> bool:
        return stamp is not None and self.stamps.get(stamp.writer, -1) >= stamp.number

    def overlapping(self, periods: Collection[str] | None) -> list[str]:
        """Return the stored partitions that overlap the given days or hours, or all of them for ``None``."""
        requested = set(self.folders if periods is None else periods)
        days = set(map(_get_partition_day, requested))
        return [
            period
            for period in self.folders
            if period in requested
            or period in days
            or _get_partition_day(period) in requested
        ]

    def folders_of(self, periods: Collection[str] | None = None) -> list[str]:
        return [
            name
            for period in self.overlapping(periods)
            for name in self.folders[period]
        ]


def _get_partition_day(period: str) -> str:
    return period.partition("/")[0]


class Table:
    """A versioned table at ``path``; empty until the first write."""

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = configure(spark)
        self.layout = layout
        self._versions = VersionStore(spark, path)
        self._folder = self._versions.folder

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> Table | None:
        """Load the table at ``path`` with its last committed layout, or return ``None`` if it does not exist."""
        _, manifest = VersionStore(spark, path).latest()
        return (
            cls(spark, path, TableLayout.from_description(manifest["layout"]))
            if manifest
            else None
        )

    @property
    def path(self) -> str:
        """The root directory that contains all versions."""
        return self._folder.path

    def version(self) -> int:
        """Return the current version, which equals the number of commits."""
        return self._state().version

    def last_stamp(self, writer: str) -> int | None:
        """Return the highest sequence number committed by ``writer``, if any."""
        return self._state().stamps.get(writer)

    def days(self, changed_after: int = 0) -> list[str]:
        """List the days that contain rows, optionally only those written after version ``changed_after``."""
        min_version = version_name(changed_after + 1)
        return sorted(
            {
                _get_partition_day(period)
                for period, names in self._state().folders.items()
                if max(names) >= min_version
            }
        )

    def periods_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct time partitions of ``df``. The result is bounded by time range, not row count."""
        partition_cols = self.layout.periods()
        if not partition_cols:
            return [NULL_PARTITION] if df.count() else []
        values = (
            coalesce(col(name).cast("string"), lit(NULL_PARTITION))
            for name in partition_cols
        )
        return [
            "/".join(row)
            for row in df.withColumns(partition_cols)
            .select(*partition_cols)
            .distinct()
            .select(*values)
            .collect()
        ]

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the current snapshot, optionally only the given partitions. Later commits do not affect the result."""
        return self._scan(self._state().folders_of(periods))

    def written_after(self, version: int) -> DataFrame:
        """Read the current rows written after ``version``, including unchanged rows in rewritten partitions."""
        return self._scan(
            [
                name
                for name in self._state().folders_of()
                if name >= version_name(version + 1)
            ]
        )

    def was_overwritten(self, after_version: int) -> bool:
        """Return whether an overwrite since ``after_version`` may have removed rows, invalidating derived data."""
        return self._state().overwritten_at > after_version

    def stream(self, checkpoint_dir: str, **options: str) -> DataFrame:
        """Stream the snapshot taken on the first run with ``checkpoint_dir``, followed by later appends.

        Compaction and expiry do not affect the stream. It fails if rows are replaced, as it cannot retract them.
        """
        snapshot = self._state()
        origin_store = VersionStore(self.spark, f"{checkpoint_dir}/origin")
        if not origin_store.latest()[0]:
            origin_store.publish(
                1, {"version": snapshot.version, "folders": snapshot.folders}
            )
        start_snapshot = _TableSnapshot(**origin_store.latest()[1])
        error_message = f"rows of {self.path} were replaced since this stream began; start it anew with a fresh checkpoint"
        if snapshot.overwritten_at > start_snapshot.version:
            raise RuntimeError(error_message)
        later_globs = (
            f"{glob}/{kind}"
            for glob in get_later_version_globs(start_snapshot.version)
            for kind in (APPENDED, REWRITTEN)
        )
        pattern = ",".join([*start_snapshot.folders_of(snapshot.folders), *later_globs])
        reader = self.spark.readStream.schema(self.layout.schema).format(
            self.layout.file_format
        )
        df = reader.load(
            self._folder / f"{{{pattern}}}", recursiveFileLookup=True, **options
        )
        rewrite_version = regexp_extract(
            "_metadata.file_path", rf"/(v\d+)/{REWRITTEN}/", 1
        )
        return df.filter(
            assert_true(
                rewrite_version <= version_name(start_snapshot.version), error_message
            ).isNull()
        )

    def greatest(self, column: str, after_version: int = 0) -> datetime | None:
        """Return the maximum of a timestamp column, optionally only over rows written after ``after_version``."""
        micros = (
            self.written_after(after_version).agg(unix_micros(F.max(column))).first()[0]
            if self.days()
            else None
        )
        return None if micros is None else from_micros(micros)

    def superseded_folders(self) -> list[str]:
        """List the directories that the table no longer references, for cleanup by storage lifecycle rules."""
        snapshot = self._state()
        all_dirs = (
            f"{version}/{kind}/{partition}".rstrip("/")
            for version in map(version_name, range(1, snapshot.version + 1))
            for kind in self._folder.children(version)
            for partition in self._partitions_in(f"{version}/{kind}").values()
        )
        active_dirs = set(snapshot.folders_of())
        return [self._folder / name for name in all_dirs if name not in active_dirs]

    def append(self, df: DataFrame, stamp: Stamp | None = None) -> DataFrame:
        """Append rows and return them. Input in arrival order spans few days, so only hourly tables need a shuffle."""
        return self._scan(self._publish(self._state(), df, (), stamp, regroup=False))

    def overwrite(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        stamp: Stamp | None = None,
        regroup: bool = True,
        based_on: int | None = None,
    ) -> None:
        """Overwrite the given partitions or the whole table. Time-ordered input can skip the ``regroup`` shuffle.

        If ``df`` is derived from this table, pass the version read as ``based_on``; the write fails if the table has
        changed since. A full overwrite without ``stamp``, such as a restore, clears the stored idempotency tokens.
        """
        snapshot = self._state()
        if based_on not in (None, snapshot.version):
            raise FileExistsError(f"{self.path} was changed by someone else")
        if periods is None and stamp is None:
            snapshot = replace(snapshot, stamps={})
        if snapshot.overlapping(periods):
            snapshot = replace(snapshot, overwritten_at=snapshot.version + 1)
        self._publish(snapshot, df, periods, stamp, regroup=regroup)

    def merge(
        self, df: DataFrame, merge_fn: MergeFunction, stamp: Stamp | None = None
    ) -> None:
        """Replace the stored rows that match ``df`` by key with ``merge_fn(matched_df, df)``.

        Only partitions with a matching row are rewritten; new keys in other partitions are appended. If nothing
        matches, ``df`` is appended without calling ``merge_fn``.
        """
        snapshot, keys = self._state(), self.layout.keys
        if not snapshot.folders or snapshot.has_seen(stamp):
            self._publish(snapshot, df, (), stamp)
            return
        with cached(df):
            matched_df = keyed.present_in(
                self._scan(snapshot.folders_of(self.periods_of(df))), df, keys
            )
            with cached(matched_df):
                if periods := self.periods_of(matched_df):
                    unmatched_df = keyed.missing_from(
                        self._scan(snapshot.folders_of(periods)), matched_df, keys
                    )
                    self._publish(
                        snapshot,
                        self._union(
                            unmatched_df, merge_fn(matched_df, self.layout.conform(df))
                        ),
                        periods,
                        stamp,
                    )
                elif stamp or not df.isEmpty():
                    self._publish(snapshot, df, (), stamp)

    def upsert(self, df: DataFrame, stamp: Stamp | None = None) -> None:
        """Upsert whole rows by key. Fails without modifying the table if ``df`` has duplicate keys."""
        keys = list(self.layout.keys)
        self.merge(
            keyed.assert_unique_keys(df, keys),
            lambda old_df, new_df: keyed.upsert(old_df, new_df, keys),
            stamp,
        )

    def revise(
        self, old_df: DataFrame, new_df: DataFrame, stamp: Stamp | None = None
    ) -> None:
        """Replace the stored rows in ``old_df`` with ``new_df``, rewriting only partitions with removed rows."""
        snapshot = self._state()
        if snapshot.has_seen(stamp):
            return
        with cached(
            keyed.symmetric_difference(
                self.layout.conform(old_df), self.layout.conform(new_df)
            )
        ) as changes_df:
            removed_df, added_df = (
                changes_df.filter(col("is_new") == is_new).drop("is_new")
                for is_new in (False, True)
            )
            periods = self.periods_of(removed_df)
            unchanged_df = self._scan(snapshot.folders_of(periods)).exceptAll(
                removed_df
            )
            self._publish(snapshot, self._union(unchanged_df, added_df), periods, stamp)

    def retain(self, periods: Collection[str], condition: Column) -> None:
        """Rewrite the given partitions, keeping only the rows that satisfy ``condition``."""
        snapshot = self._state()
        if data_dirs := snapshot.folders_of(periods):
            self._publish(
                snapshot,
                self._scan(data_dirs).filter(condition),
                periods,
                None,
                kind=RETAINED,
            )

    def insert_missing(self, df: DataFrame, stamp: Stamp | None = None) -> DataFrame:
        """Insert and return the rows whose key is not yet in the table. Existing rows are never updated."""
        snapshot = self._state()
        if not snapshot.folders:
            return self._scan(self._publish(snapshot, df, (), stamp))
        with cached(df):
            new_df = keyed.missing_from(
                df,
                self._scan(snapshot.folders_of(self.periods_of(df))),
                self.layout.keys,
            )
            return self._scan(self._publish(snapshot, new_df, (), stamp))

    def compact(self, most_folders: int = 16) -> list[str]:
        """Compact the partitions that span more than ``most_folders`` directories, and return their names."""
        periods = [
            period
            for period, data_dirs in self._state().folders.items()
            if len(data_dirs) > most_folders
        ]
        self.retain(periods, lit(True))
        return periods

    def _union(self, df: DataFrame, other_df: DataFrame) -> DataFrame:
        return df.unionByName(self.layout.conform(other_df))

    def _state(self) -> _TableSnapshot:
        version, manifest = self._versions.latest()
        return _TableSnapshot(version, **manifest)

    def _scan(self, data_dirs: list[str]) -> DataFrame:
        if not data_dirs:
            return self.layout.conform(self.spark.range(0).filter(lit(False)).select())
        reader = self.spark.read.schema(self.layout.schema).format(
            self.layout.file_format
        )
        return reader.load(
            [self._folder / name for name in data_dirs], recursiveFileLookup=True
        )

    def _partitions_in(self, output_dir: str) -> dict[str, str]:
        """Map each time partition in a Spark output directory to its subdirectory."""
        children = self._folder.children(output_dir)
        names = [
            name for name in children if name.startswith(f"{self.layout.day_name}=")
        ]
        if self.layout.hourly:
            hours_by_day = {
                day: [
                    n
                    for n in self._folder.children(f"{output_dir}/{day}")
                    if "hour=" in n
                ]
                for day in names
            }
            names = [
                f"{day}/{hour}".rstrip("/")
                for day in names
                for hour in hours_by_day[day] or [""]
            ]
        return {re.sub(r"\w+=", "", name): name for name in names} or (
            {NULL_PARTITION: ""} if children else {}
        )

    def _write(self, df: DataFrame, output_dir: str, regroup: bool) -> None:
        layout = self.layout
        partition_cols = layout.partitions()
        df = layout.conform(df).withColumns(partition_cols)
        if layout.hourly or regroup and partition_cols:
            # Shuffled input would produce a small file per task and partition; rebalancing also splits large partitions.
            use_buckets = layout.cluster_by and not layout.hourly
            bucket = (
                pmod(F.hash(*layout.cluster_by), lit(CLUSTER_BUCKETS))
                if use_buckets
                else lit(0)
            )
            df = (
                df.withColumn("_lane", bucket)
                .hint("rebalance", *partition_cols, "_lane")
                .drop("_lane")
            )
        if layout.cluster_by:
            df = df.sortWithinPartitions(*partition_cols, *layout.cluster_by)
        options = (
            {**GZIP, "ignoreNullFields": not layout.writes_nulls}
            if layout.file_format == "json"
            else {}
        )
        df.write.format(layout.file_format).partitionBy(*partition_cols).save(
            self._folder / output_dir, **options
        )

    def _publish(
        self,
        snapshot: _TableSnapshot,
        df: DataFrame,
        periods: Collection[str] | None,
        stamp: Stamp | None,
        regroup: bool = True,
        kind: str = REWRITTEN,
    ) -> list[str]:
        """Commit ``df`` in place of ``periods`` as the version after ``snapshot``, and return the new directories."""
        if snapshot.has_seen(stamp):
            return []
        staging_name = generate_staging_name()
        version = snapshot.version + 1
        replaced_periods = set(snapshot.overlapping(periods))
        kind = kind if replaced_periods else APPENDED
        self._write(df, f"{staging_name}/{kind}", regroup)
        added_dirs = {
            period: f"{version_name(version)}/{kind}/{partition}".rstrip("/")
            for period, partition in self._partitions_in(
                f"{staging_name}/{kind}"
            ).items()
        }
        dirs_by_period = {
            period: names
            for period, names in snapshot.folders.items()
            if period not in replaced_periods
        }
        for period, name in added_dirs.items():
            dirs_by_period[period] = [*dirs_by_period.get(period, ()), name]
        manifest = {
            "layout": self.layout.describe(),
            "folders": dirs_by_period,
            "stamps": {**snapshot.stamps, **dict([stamp] if stamp else [])},
            "overwritten_at": snapshot.overwritten_at,
        }
        self._versions.publish(version, manifest, staging_name)
        return list(added_dirs.values())


Source = Table | DataFrame


def read_source(source: Source) -> DataFrame:
    """Return all rows of a table or DataFrame source."""
    return source.read() if isinstance(source, Table) else source


def read_rows_after(source: Source, column: str, cutoff: datetime) -> DataFrame:
    """Read rows whose ``column`` is strictly after ``cutoff``, pruning earlier days if it is the partition column."""
    cutoff_date = as_utc(cutoff).date()
    if isinstance(source, Table) and source.layout.time_column == column:
        source = source.read(
            [day for day in source.days() if day >= cutoff_date.isoformat()]
        )
    df = read_source(source)
    is_date = df.schema[column].dataType == DateType()
    return df.filter(
        col(column) > (lit(cutoff_date) if is_date else timestamp_lit(cutoff))
    )


def read_matching_hours(
    source: Source, reference_df: DataFrame, time_column: str
) -> DataFrame:
    """Read a superset of the rows in the hours present in ``reference_df``, pruning a table's other partitions."""
    df = (
        source.read(source.periods_of(reference_df))
        if isinstance(source, Table)
        else source
    )
    return df.filter(build_hour_range_predicate(reference_df, time_column))


def read_incremental(source: Source, target: Table) -> tuple[DataFrame, Stamp | None]:
    """Return the rows written since ``target`` last consumed ``source``, and the token to commit with them.

    A plain DataFrame has no version history, so it is returned in full, without a token.
    """
    if not isinstance(source, Table):
        return source, None
    token = Stamp(source.path, source.version())
    return source.written_after(target.last_stamp(token.writer) or 0), token
