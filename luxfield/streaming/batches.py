"""Helpers for processing streams in micro-batches.

Devices upload backlogs a week late and faulty clocks report 2036, so no watermark can bound a job's
state without losing data. Jobs that must be lossless keep their state in the target table instead: each batch is
aggregated and merged with the existing rows for its keys. Spark replays an interrupted batch with the same batch id,
which tables use to make writes idempotent.
"""

from __future__ import annotations

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from luxfield.operators.live import deduplicate_messages
from luxfield.sources.table import Stamp, Table

log = logging.getLogger(__name__)

PROGRESS_INTERVAL_SECONDS = 10


def _create_stream_writer(
    stream: DataFrame, checkpoint: str, every: str | None
) -> DataStreamWriter:
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return stream.writeStream.option("checkpointLocation", checkpoint).trigger(
        **trigger
    )


def append_to_folder(
    stream: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Start an exactly-once append of a stream to plain Parquet. See ``run_batches`` for ``every``."""
    return _create_stream_writer(stream, checkpoint, every).start(path, "parquet")


def append_and_count_late_rows(
    stream: DataFrame, path: str, checkpoint: str, every: str | None = None
) -> int:
    """Append a watermarked stream to ``path`` until it terminates. Log and return the number of late rows dropped.

    Spark counts dropped rows after partial aggregation, so several input rows for a key and window may count as one.
    """
    query = append_to_folder(stream, path, checkpoint, every)
    dropped_by_batch = {}
    while True:
        terminated = query.awaitTermination(PROGRESS_INTERVAL_SECONDS)
        for progress in query.recentProgress:
            late_count = sum(
                operator.numRowsDroppedByWatermark
                for operator in progress.stateOperators
            )
            if late_count and progress.batchId not in dropped_by_batch:
                dropped_by_batch[progress.batchId] = late_count
                log.warning(
                    "batch %d dropped %d rows behind the watermark",
                    progress.batchId,
                    late_count,
                )
        if terminated:
            return sum(dropped_by_batch.values())


def run_batches(
    stream: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, Stamp], object],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``handler(batch, token)`` on each micro-batch.

    ``every`` is the trigger interval, such as ``"1 minute"``; without it, the query stops once it has caught up.
    The output of a stateful operator must be consumed even on replay, or Spark's state store will not advance,
    so its handler should upsert by key and not pass the idempotency token.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch, Stamp(query_id or checkpoint, batch_id))

    return (
        _create_stream_writer(stream, checkpoint, every)
        .outputMode(output_mode)
        .foreachBatch(process_batch)
        .start()
    )


def filter_new_messages(deliveries: DataFrame, processed_table: Table) -> DataFrame:
    """Deduplicate messages and return those whose id is not in ``processed_table``.

    A redelivery keeps its original publish time, so only the date partitions covered by this batch are read.
    """
    messages = deduplicate_messages(deliveries)
    if not processed_table.days():
        return messages
    return messages.join(
        processed_table.read(processed_table.periods_of(deliveries)),
        "message_id",
        "left_anti",
    )
