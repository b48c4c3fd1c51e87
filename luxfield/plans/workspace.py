"""Shared support for the built-in queries: input tables, an isolated lake and the default as-of timestamp."""

from __future__ import annotations

from datetime import UTC, date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from luxfield.operators.projections import filter_by_set
from luxfield.operators.sites import filter_by_local_day
from luxfield.session import work_folder
from luxfield.sources.catalog import Lake
from luxfield.sources.datasets import Dataset
from luxfield.sources.table import Table

# Queries default to a fixed as-of timestamp so that their results are reproducible.
AS_OF = datetime(2025, 4, 10, 1, 0, tzinfo=UTC)

# Timestamp column to filter on for each table that the dashboard shows by local day.
_DAY_FILTER_COLUMNS = {
    "level_docs": "observation_minute",
    "hourly_weather": "weather_time",
}


class Workspace(Dataset):
    """Input tables and an initially empty output lake for a single query."""

    @cached_property
    def lake(self) -> Lake:
        """This run's isolated lake, located under the shared directory."""
        return Lake(self.spark, work_folder(self.spark))

    def read_texts(self, name: str) -> DataFrame:
        """Read a table of JSON strings, partitioned across all cores for parallel parsing."""
        return self.spread(name, self.read(name))

    def follow(self, name: str, in_portions: bool = True) -> DataFrame:
        """Read an input table as a stream, using a checkpoint path in the lake."""
        return self.stream(name, self.lake.checkpoint(name), in_portions)

    def stream_texts(self, name: str) -> DataFrame:
        """Stream a table of JSON strings, partitioned across all cores for parallel parsing."""
        return self.spread(name, self.follow(name))

    def copy(self, name: str) -> Table:
        """Copy an input table into the lake and return the copy for a job to modify."""
        table = self.lake.table(name)
        table.append(self.read(name))
        return table


class FilteredInputs(Dataset):
    """Input tables, optionally filtered by sensor set and local day."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        sensor_set_id: str | None,
        day: date | None = None,
    ):
        super().__init__(spark, folder)
        self.sensor_set_id = sensor_set_id
        self.day = day

    def read(self, name: str, around: date | None = None) -> DataFrame:
        """Read a table with the sensor set and day filters applied."""
        df = filter_by_set(super().read(name, around or self.day), self.sensor_set_id)
        if self.day and name == "daily_weather":
            return df.filter(df["weather_date"] == self.day)
        if self.day and name in _DAY_FILTER_COLUMNS:
            return filter_by_local_day(
                df, self.read("sensor_sets"), _DAY_FILTER_COLUMNS[name], self.day
            ).select(*df.columns)
        return df
