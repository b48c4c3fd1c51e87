"""Progress tracking for incremental exports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from luxfield.functions.times import EPOCH, as_utc
from luxfield.sources.versions import VersionStore


class Bookmark:
    """A job's high-water mark, with the row count and time of the run that set it."""

    def __init__(self, spark: SparkSession, path: str):
        self._versions = VersionStore(spark, path)

    def last_run(self) -> dict:
        """Return the last run's ``position``, ``rows`` and ``run_time``; empty if the job has never run."""
        return self._versions.latest()[1]

    def position(self) -> datetime:
        """Return the timestamp up to which all data has been exported, or the epoch for a new job."""
        run = self.last_run()
        return datetime.fromisoformat(run["position"]) if run else EPOCH

    def exported_version(self, table_path: str) -> int:
        """Return the last fully exported version of a table, whose directories need not be rescanned."""
        return self.last_run().get("versions", {}).get(table_path, 0)

    def store(
        self,
        position: datetime,
        row_count: int,
        run_time: datetime,
        versions: dict[str, int] | None = None,
    ) -> None:
        """Record a completed run, or move the bookmark manually to replay or skip a time range."""
        run = {
            "position": as_utc(position).isoformat(),
            "rows": row_count,
            "run_time": as_utc(run_time).isoformat(),
        }
        self._versions.publish(
            self._versions.latest()[0] + 1,
            run | ({"versions": versions} if versions else {}),
        )
