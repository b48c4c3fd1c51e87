"""Validation and routing of device payloads at ingestion."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from luxfield.operators.messages import PASSED_VERDICTS, validate_payloads
from luxfield.session import cached, run_steps_concurrently
from luxfield.sources.table import Stamp, Table


def validate_and_route_bodies(
    bodies_df: DataFrame,
    valid_table: Table,
    quarantine_table: Table,
    idempotency_token: Stamp | None = None,
) -> None:
    """Append valid request bodies as JSON arrays and quarantine invalid ones with their rejection reason.

    Bodies have no unique key and duplicates can be legitimate, so a batch that may be retried needs an ``idempotency_token``.
    """
    is_valid = col("verdict").isin(*PASSED_VERDICTS)
    with cached(validate_payloads(bodies_df), fill=True) as validated_df:
        run_steps_concurrently(
            bodies_df.sparkSession,
            {
                "passed": lambda: valid_table.append(
                    validated_df.filter(is_valid), idempotency_token
                ),
                "refused": lambda: quarantine_table.append(
                    validated_df.filter(~is_valid), idempotency_token
                ),
            },
        )
