"""Order-dependent time series operators that avoid sorting a whole series in one task.

A factory-default id shared by many boards can account for a third of a table, so a window partitioned by
``sensor_id`` alone is badly skewed. These operators process short time chunks, then combine them using one or
two boundary rows each. The data per key in a task is thus bounded by time, not by the key's total volume.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    first,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from luxfield.functions.times import (
    QUARTER_HOUR_SECONDS,
    floor_time,
    plus_seconds,
    seconds_between,
)
from luxfield.operators.joins import join_summary
from luxfield.operators.keyed import merge_duplicates

RunPredicate = Callable[[Column, Column], Column]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def preceding_window(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows before the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def one_step_apart(time_col: str, step_seconds: int) -> RunPredicate:
    """Return a run predicate that requires consecutive rows to be exactly ``step_seconds`` apart."""
    return (
        lambda previous, current: seconds_between(previous[time_col], current[time_col])
        == step_seconds
    )


def same_value(col_name: str) -> RunPredicate:
    """Return a run predicate that requires consecutive rows to have the same value in ``col_name``."""
    return lambda previous, current: previous[col_name] == current[col_name]


def aggregate_by_timestamp(
    df: DataFrame, keys: Sequence[str], time_col: str, *aggregates: Column
) -> DataFrame:
    """Aggregate to one row per key and timestamp, partitioned by key and ``_chunk`` for ``find_runs``."""
    chunk_keys = [*keys, "_chunk"]
    chunked = df.withColumn("_chunk", floor_time(time_col, QUARTER_HOUR_SECONDS))
    return merge_duplicates(
        chunked, [*chunk_keys, time_col], *aggregates, together=chunk_keys
    )


def with_neighbours(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    values: Sequence[str],
    max_gap: int,
    chunk_seconds: int,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs with the time and values of adjacent rows within ``max_gap`` seconds.

    Rows near a chunk boundary are replicated into the adjacent chunk. Timestamps must be unique per key.
    """
    if chunk_seconds < 2 * max_gap:
        raise ValueError("a chunk must be at least twice as long as the reach")
    earliest, latest = (
        floor_time(plus_seconds(time_col, offset), chunk_seconds)
        for offset in (-max_gap, max_gap)
    )
    chunks = when(earliest == latest, array(earliest)).otherwise(
        array(earliest, latest)
    )
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(time_col)
    point = struct(time_col, *values)

    def mask_distant_neighbour(side: str) -> Column:
        return when(
            F.abs(seconds_between(time_col, f"{side}.{time_col}")) <= max_gap, col(side)
        )

    return (
        df.withColumn("_chunk", explode(chunks))
        .withColumns(
            {
                "previous": lag(point).over(chunk_window),
                "next": lead(point).over(chunk_window),
            }
        )
        .filter(col("_chunk") == floor_time(time_col, chunk_seconds))
        .withColumns(
            {side: mask_distant_neighbour(side) for side in ("previous", "next")}
        )
        .drop("_chunk")
    )


def forward_fill(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    chunk_seconds: int = QUARTER_HOUR_SECONDS,
) -> DataFrame:
    """Fill nulls in ``value_col`` with the key's last non-null value, however old. Timestamps must be unique."""
    chunk_keys = [*keys, "_chunk"]
    chunked = df.withColumn("_chunk", floor_time(time_col, chunk_seconds))
    last_in_chunk = max_by(value_col, when(col(value_col).isNotNull(), col(time_col)))
    seed_value = last("_closing", True).over(
        preceding_window(Window.partitionBy(*keys).orderBy("_chunk"))
    )
    seeds = (
        chunked.groupBy(*chunk_keys)
        .agg(last_in_chunk.alias("_closing"))
        .select(*chunk_keys, seed_value.alias("_inherited"))
    )
    local_fill = last(value_col, True).over(
        cumulative_window(Window.partitionBy(*chunk_keys).orderBy(time_col))
    )
    filled = join_summary(chunked, seeds, chunk_keys, "left").withColumn(
        value_col, coalesce(local_fill, "_inherited")
    )
    return filled.drop("_chunk", "_inherited")


def find_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_same_run: RunPredicate,
    values: Sequence[str] = (),
    sums: Sequence[str] = (),
    keep: Column | None = None,
    chunk_seconds: int = QUARTER_HOUR_SECONDS,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows that satisfy ``is_same_run(previous, current)``.

    ``is_same_run`` receives structs of ``time_col`` and ``values``; timestamps must be unique per key. Each run
    has the keys, its ``first`` and ``last`` structs, ``row_count``, the totals of ``sums``, and ``next_start``,
    the start time of the key's next run. The ``keep`` filter is applied as soon as a run is complete.
    Input from ``aggregate_by_timestamp`` retains its existing chunks, which avoids a shuffle.
    """
    sum_cols = ["row_count", *sums]
    partial_runs = _find_runs_within_chunks(
        df.withColumn("row_count", lit(1)),
        keys,
        time_col,
        is_same_run,
        values,
        sum_cols,
        chunk_seconds,
    )
    on_boundary = col("_opens_chunk") | col("next_start").isNull()
    if keep is not None:
        partial_runs = partial_runs.filter(on_boundary | keep)

    # Interior runs are complete and stay partitioned by chunk; only boundary runs are partitioned by key alone.
    start = col("first")[time_col]
    merge_window = Window.partitionBy(*keys, "_lane").orderBy(start)
    extends_previous = col("_opens_chunk") & is_same_run(
        lag("last").over(merge_window), col("first")
    )
    runs = (
        partial_runs.withColumn("_lane", when(~on_boundary, col("_chunk")))
        .withColumns(
            {
                "_opens_run": when(extends_previous, 0).otherwise(1),
                "next_start": coalesce("next_start", lead(start).over(merge_window)),
            }
        )
        .withColumn("_run", F.sum("_opens_run").over(cumulative_window(merge_window)))
        .groupBy(*keys, "_lane", "_run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            *(F.sum(name).alias(name) for name in sum_cols),
            max_by("next_start", start).alias("next_start"),
        )
        .drop("_lane", "_run")
    )
    return runs if keep is None else runs.filter(keep)


def _find_runs_within_chunks(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    is_same_run: RunPredicate,
    values: Sequence[str],
    sum_cols: Sequence[str],
    chunk_seconds: int,
) -> DataFrame:
    """Find runs split at chunk boundaries in a single sort, computing totals as differences of running sums."""
    chunk_window = Window.partitionBy(*keys, "_chunk").orderBy(time_col)
    point = struct(time_col, *values)
    chunked = (
        df
        if "_chunk" in df.columns
        else df.withColumn("_chunk", floor_time(time_col, chunk_seconds))
    )
    run_ends = (
        chunked.withColumn("last", point)
        .withColumns(
            {
                "_next": lead("last").over(chunk_window),
                "_chunk_first": first("last").over(cumulative_window(chunk_window)),
                **{
                    name: F.sum(name).over(cumulative_window(chunk_window))
                    for name in sum_cols
                },
            }
        )
        .filter(
            isnull("_next") | ~is_same_run(col("last"), col("_next")).eqNullSafe(True)
        )
    )
    point_after_previous_run = lag("_next").over(chunk_window)
    return run_ends.select(
        *keys,
        "_chunk",
        point_after_previous_run.isNull().alias("_opens_chunk"),
        coalesce(point_after_previous_run, "_chunk_first").alias("first"),
        "last",
        *(
            (col(name) - lag(name, 1, 0).over(chunk_window)).alias(name)
            for name in sum_cols
        ),
        col("_next")[time_col].alias("next_start"),
    )


def build_activity_spans(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Aggregate events to one span per key and ``gap_seconds`` bucket, so no span can contain a longer gap."""
    return (
        events.groupBy(*keys, floor_time(time_col, gap_seconds).alias("_slot"))
        .agg(
            F.min(time_col).alias("session_start"),
            F.max(time_col).alias("session_end"),
            count("*").alias("event_count"),
        )
        .drop("_slot")
    )


def merge_spans(spans: DataFrame, keys: Sequence[str], gap_seconds: int) -> DataFrame:
    """Merge spans that overlap or are at most ``gap_seconds`` apart; ``next_start`` is the next session's start."""
    key_window = Window.partitionBy(*keys).orderBy("session_start")
    idle_seconds = seconds_between(
        F.max("session_end").over(preceding_window(key_window)), "session_start"
    )
    return (
        spans.withColumn("_opens", when(idle_seconds <= gap_seconds, 0).otherwise(1))
        .withColumn("_session", F.sum("_opens").over(key_window))
        .groupBy(*keys, "_session")
        .agg(
            F.min("session_start").alias("session_start"),
            F.max("session_end").alias("session_end"),
            F.sum("event_count").alias("event_count"),
        )
        .withColumn("next_start", lead("session_start").over(key_window))
        .drop("_session")
    )


def sessionize(
    events: DataFrame, keys: Sequence[str], time_col: str, gap_seconds: int
) -> DataFrame:
    """Return one row per key and session, starting a new session after a gap longer than ``gap_seconds``."""
    return merge_spans(
        build_activity_spans(events, keys, time_col, gap_seconds), keys, gap_seconds
    )
