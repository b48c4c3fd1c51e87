"""Ingest weather responses from the landing zone."""

from __future__ import annotations

import logging
from collections.abc import Collection
from functools import partial

from pyspark.sql import DataFrame

from luxfield.operators import weather
from luxfield.session import cached, run_steps_concurrently
from luxfield.sources.catalog import Lake

log = logging.getLogger(__name__)

_ROW_BUILDERS = {"daily": weather.daily_rows, "hourly": weather.hourly_rows}
GRAINS = tuple(_ROW_BUILDERS)


def import_weather(
    responses: DataFrame,
    sensor_sets: DataFrame,
    lake: Lake,
    grains: Collection[str] = GRAINS,
    missing: float | None = 0.0,
) -> dict[str, int]:
    """Upsert responses into the weather tables of ``lake`` and return the upserted row count per grain.

    Responses are parsed once, and each one's outcome and rejected records are stored. All writes are keyed, so
    the job is idempotent. They are also independent, so one grain is imported even if the other fails.
    Numeric values absent from a response are filled with ``missing``.
    """

    def upsert_grain(grain: str) -> int:
        with cached(_ROW_BUILDERS[grain](parsed_df, missing)) as weather_df:
            lake.table(f"{grain}_weather").upsert(weather_df)
            return weather_df.count()

    def quarantine_rejected() -> None:
        lake.table("rejected_weather").insert_missing(
            weather.rejected_weather(parsed_df)
        )

    def record_outcomes() -> None:
        lake.table("weather_outcomes").upsert(
            weather.summarize_response_outcomes(parsed_df)
        )

    with cached(
        weather.parse_responses(responses, sensor_sets), fill=True
    ) as parsed_df:
        upsert_steps = {grain: partial(upsert_grain, grain) for grain in grains}
        results = run_steps_concurrently(
            lake.spark,
            {
                **upsert_steps,
                "quarantine": quarantine_rejected,
                "report": record_outcomes,
            },
        )
    row_counts = {grain: results[grain] for grain in grains}
    log.info("weather rows affected: %s", row_counts)
    return row_counts
