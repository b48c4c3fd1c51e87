"""Live data jobs that update the reading history, latest values, notification outbox and action log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from luxfield.operators import live, status
from luxfield.operators.latest import apply_readings
from luxfield.sources.table import Table


def upsert_history(readings_df: DataFrame, history_table: Table) -> None:
    """Upsert live readings by sensor and timestamp, keeping the latest arrival regardless of batch order."""

    def merge_latest_arrivals(
        existing_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        return live.deduplicate_by_last_arrival(existing_df.unionByName(updates_df))

    history_table.merge(
        live.deduplicate_by_last_arrival(readings_df), merge_latest_arrivals
    )


def upsert_latest_values(readings_df: DataFrame, latest_table: Table) -> None:
    """Upsert each sensor's latest values, updating only the fields present in the live readings."""
    version = latest_table.version()
    latest_table.overwrite(
        apply_readings(latest_table.read(), readings_df, col("arrival")),
        based_on=version,
    )


def queue_notifications(messages_df: DataFrame, outbox_table: Table) -> DataFrame:
    """Insert and return notifications not already in the outbox. The outbox consumer is responsible for sending them."""
    return outbox_table.insert_missing(
        status.build_notifications(status.decode_status_messages(messages_df))
    )


def write_action_log(messages_df: DataFrame, log_table: Table) -> DataFrame:
    """Insert and return entries not already in the action log."""
    return log_table.insert_missing(
        status.action_log(
            status.extract_message_signals(live.decode_distinct_messages(messages_df))
        )
    )
