"""Spark session configuration, checkpointing, caching and concurrent execution helpers."""

from __future__ import annotations

import atexit
import logging
import tempfile
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

SESSION_DEFAULTS = {
    # Devices may send duplicate keys in a JSON object; the last value is used.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Unlike INT96, this encoding has min/max statistics, so time filters skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Readings compress to a few bytes each, so even a small file or shuffle is worth splitting across cores.
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "16k",
    # For the same reason, file size underestimates the memory needed for a broadcast.
    "spark.sql.sources.fileCompressionFactor": "5",
    # Rows in arrival order span only a few day partitions, so concurrent writers avoid a sort.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
    # Prefer a shuffled hash join to a sort-merge join when every partition of one side is within this size.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let adaptive execution coalesce and split the last stage of a cached plan too.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
    # Rows vary widely in size, so limit Arrow batches by bytes as well as by row count.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    # Listing a few weeks of hourly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "512",
    # Merge session windows before the shuffle to reduce skew from high-volume sensors.
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
    # Keep streaming state off-heap, and upload only the changelog for each batch.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}

# Deletes a query's shuffle files when it ends instead of waiting for JVM garbage collection.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

CASE_SENSITIVE = "spark.sql.caseSensitive"


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the library defaults. If ``master`` is omitted, the launcher sets it."""
    builder = (
        SparkSession.builder.appName("luxfield")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config(map=dict(settings or {}))
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())


def configure(spark: SparkSession) -> SparkSession:
    """Apply the library defaults to a session without overriding existing settings."""
    for key, value in SESSION_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def ensure_case_sensitivity(spark: SparkSession, names: Collection[str]) -> None:
    """Make the session case-sensitive if any of these column names differ only in case.

    Spark cannot otherwise select, write or read such columns. Those operations run later, so the setting stays on.
    """
    if (
        len({name.casefold() for name in names}) < len(names)
        and spark.conf.get(CASE_SENSITIVE).lower() != "true"
    ):
        log.warning(
            "turning %s on, as some column names differ only in case", CASE_SENSITIVE
        )
        spark.conf.set(CASE_SENSITIVE, "true")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave the setting out; it then gets a temporary folder that lasts as
    long as the process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.TemporaryDirectory(
        prefix="luxfield-", ignore_cleanup_errors=True
    )
    atexit.register(temp_dir.cleanup)
    sc.setCheckpointDir(temp_dir.name)
    return sc.getCheckpointDir()


def work_folder(spark: SparkSession) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/luxfield-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the checkpoint directory and read them back, so they survive executor loss.

    Unlike ``DataFrame.checkpoint``, a written table has a known size, so downstream joins are planned with
    accurate statistics, and size estimates do not compound across loop iterations. Upstream shuffle
    files are deleted immediately, and the table itself when the application exits.
    """
    return IterationCheckpoint().replace(rows)


class IterationCheckpoint:
    """Loop state stored as Parquet in the checkpoint directory. Each write deletes the previous checkpoint."""

    def __init__(self) -> None:
        self._written = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Checkpoint ``rows`` like ``materialize``, invalidating the DataFrame returned by the previous call."""
        spark = rows.sparkSession
        path = work_folder(spark)
        with _temporary_default_conf(spark, SHUFFLE_CLEANUP, "true"):
            rows.write.parquet(path)
        previous_path, self._written = self._written, getattr(
            spark._jvm, "org.apache.hadoop.fs.Path"
        )(path)
        fs = self._written.getFileSystem(spark._jsc.hadoopConfiguration())
        fs.deleteOnExit(self._written)
        if previous_path is not None:
            fs.delete(previous_path, True)
            fs.cancelDeleteOnExit(previous_path)
        return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def _temporary_default_conf(
    spark: SparkSession, key: str, value: str
) -> Iterator[None]:
    """Set a config value for the duration of the block, unless the session already sets it."""
    if spark.conf.get(key, None) is not None:
        yield
        return
    spark.conf.set(key, value)
    try:
        yield
    finally:
        spark.conf.unset(key)


@contextmanager
def cached(rows: DataFrame, fill: bool = False) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of the block. Lost partitions are recomputed.

    Set ``fill`` to populate the cache eagerly; otherwise concurrent actions would each compute it.
    """
    if rows.is_cached:
        yield rows
        return
    try:
        rows.persist()
        if fill:
            rows.select().write.format("noop").mode("append").save()
        yield rows
    finally:
        rows.unpersist()


class StepsFailedError(RuntimeError):
    """One or more independent steps failed; ``results`` holds the results of the successful ones."""

    def __init__(self, errors: Mapping[str, BaseException], results: Mapping[str, Any]):
        super().__init__(
            "; ".join(f"{name}: {error}" for name, error in errors.items())
        )
        self.errors = dict(errors)
        self.results = dict(results)


def run_steps_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Any]]
) -> dict[str, Any]:
    """Run steps concurrently and return their results by name.

    A failing step does not stop the others: ``StepsFailedError`` is raised once all have finished.
    """

    def run_step(step: Callable[[], Any]) -> Any:
        # Without an active session, a thread caches JSON-parsing plans under the default config, so lookups always miss.
        getattr(spark._jvm, "org.apache.spark.sql.SparkSession").setActiveSession(
            spark._jsparkSession
        )
        return step()

    with ThreadPoolExecutor() as pool:
        futures = {
            name: pool.submit(inheritable_thread_target(spark)(run_step), step)
            for name, step in steps.items()
        }
    errors = {
        name: future.exception()
        for name, future in futures.items()
        if future.exception()
    }
    results = {
        name: future.result() for name, future in futures.items() if name not in errors
    }
    if errors:
        log.warning("steps failed: %s", ", ".join(errors))
        raise StepsFailedError(errors, results) from next(iter(errors.values()))
    return results
