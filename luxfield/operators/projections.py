"""Row-level projections and filters shared across jobs."""

from __future__ import annotations

from itertools import chain, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
)

from luxfield.functions.times import HOUR_SECONDS, floor_time
from luxfield.operators.keyed import any_of

# Maximum number of time ranges in a pushed-down filter. Above this limit, the closest ranges are merged.
MAX_RANGES = 32

# Sensor set used by bench-test devices; excluded from monitoring.
TEST_SET = "test"


def with_columns_evaluated_once(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    With ``withColumns``, the optimizer inlines an expression into every downstream filter that references it,
    which would parse the same text repeatedly. Using a generator blocks this predicate pushdown.
    """
    return rows.select(
        "*", inline(array(struct(*(c.alias(name) for name, c in columns.items()))))
    )


def filter_by_set(rows: DataFrame, sensor_set_id: str | None) -> DataFrame:
    """Filter to one sensor set, or return all rows if ``sensor_set_id`` is None."""
    return (
        rows
        if sensor_set_id is None
        else rows.filter(col("sensor_set_id") == sensor_set_id)
    )


def exclude_test_set(rows: DataFrame) -> DataFrame:
    """Filter out the test sensor set, keeping rows with a null set ID."""
    return rows.filter(~col("sensor_set_id").eqNullSafe(TEST_SET))


def has_set_id() -> Column:
    """Return a predicate that is true when ``sensor_set_id`` is neither null nor empty."""
    return col("sensor_set_id").isNotNull() & (col("sensor_set_id") != "")


def build_hour_range_predicate(rows: DataFrame, time_col: str) -> Column:
    """Build a predicate on ``time_col`` that covers at least every hour present in ``rows``.

    The predicate compares against literals, so unlike a join it enables data skipping based on file statistics.
    """
    hour_starts = (
        rows.select(unix_seconds(floor_time(time_col, HOUR_SECONDS)))
        .distinct()
        .collect()
    )
    hours = sorted(start for (start,) in hour_starts if start is not None)
    if not hours:
        return lit(False)
    gaps = sorted(
        (pair for pair in pairwise(hours) if pair[1] - pair[0] > HOUR_SECONDS),
        key=lambda pair: pair[0] - pair[1],
    )
    bounds = [hours[0], *chain.from_iterable(sorted(gaps[: MAX_RANGES - 1])), hours[-1]]
    return any_of(
        (col(time_col) >= timestamp_seconds(lit(first)))
        & (col(time_col) < timestamp_seconds(lit(last + HOUR_SECONDS)))
        for first, last in zip(bounds[::2], bounds[1::2], strict=True)
    )
