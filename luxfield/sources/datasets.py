"""Read-only access to input tables, each a ``<name>.parquet`` file or directory, or a managed table."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from luxfield import schemas
from luxfield.session import configure
from luxfield.sources.files import Folder
from luxfield.sources.table import Table

INPUT_SCHEMAS = {
    "topic_messages": schemas.TOPIC_MESSAGES,
    "raw_messages": schemas.RAW_MESSAGES,
    "light_readings": schemas.LIGHT_READINGS,
    "minute_readings": schemas.MINUTE_READINGS,
    "level_docs": schemas.LEVEL_DOCS,
    "live_readings": schemas.LIVE_READINGS,
    "latest_state": schemas.LATEST_STATE,
    "sensors": schemas.SENSORS,
    "sensor_sets": schemas.SENSOR_SETS,
    "weather_responses": schemas.WEATHER_RESPONSES,
    "daily_weather": schemas.DAILY_WEATHER,
    "hourly_weather": schemas.HOURLY_WEATHER,
}

BATCH_BYTES_PER_CORE = 128 << 20

# Spark's default minimum split size for a file scan.
MIN_SPLIT_BYTES = 4 << 20


class Dataset:
    """The input tables under ``folder``, read with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = configure(spark)
        self.folder = Folder(spark, folder)

    def _kept_table(self, name: str) -> Table | None:
        return (
            None
            if self.folder.exists(f"{name}.parquet")
            else Table.find(self.spark, self.folder / name)
        )

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return self.folder / (name if self._kept_table(name) else f"{name}.parquet")

    def read(self, name: str, around: date | None = None) -> DataFrame:
        """Read a table, pruning any day partitions to ``around`` +/- 2 days to cover all overlapping local days."""
        schema = INPUT_SCHEMAS[name]
        if table := self._kept_table(name):
            can_prune = around and table.layout.time_column
            days = (
                [str(around + timedelta(days=offset)) for offset in range(-2, 3)]
                if can_prune
                else None
            )
            return table.read(days).select(*schema.names)
        return self.spark.read.schema(schema).parquet(self.folder / f"{name}.parquet")

    def read_all(self, *names: str) -> list[DataFrame]:
        """Read the named tables in the given order."""
        return [self.read(name) for name in names]

    def stream(
        self, name: str, checkpoint_dir: str, in_portions: bool = True
    ) -> DataFrame:
        """Read a table as a file stream for the job that uses ``checkpoint_dir``.

        ``in_portions`` caps the micro-batch size, so a failure loses little work. Files may be out of time order,
        so jobs that detect late data must disable it, or their results would depend on batch boundaries.
        """
        schema, options = INPUT_SCHEMAS[name], {}
        if in_portions:
            options["maxBytesPerTrigger"] = str(
                self.spark.sparkContext.defaultParallelism * BATCH_BYTES_PER_CORE
            )
        if table := self._kept_table(name):
            return table.stream(checkpoint_dir, **options).select(*schema.names)
        # The file source rejects a single-file path, but accepts a glob that matches only that file.
        return (
            self.spark.readStream.schema(schema)
            .options(**options)
            .parquet(self.folder / f"{{{name}.parquet}}")
        )

    def spread(self, name: str, rows: DataFrame) -> DataFrame:
        """Repartition ``rows`` across all cores if the table's files are too small to be split.

        JSON text compresses so well that a few megabytes can take seconds to parse.
        """
        parallelism = self.spark.sparkContext.defaultParallelism
        is_small = (
            Folder(self.spark, self.path(name)).size() < parallelism * MIN_SPLIT_BYTES
        )
        return rows.repartition(parallelism) if is_small else rows
