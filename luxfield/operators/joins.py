"""Join helpers for skewed data.

None forces a broadcast. Device and site tables grow with the network, so Spark picks the strategy by size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    explode,
    greatest,
    isnotnull,
    isnull,
    last,
    lead,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from luxfield.functions.times import HOUR_SECONDS, floor_time, plus_seconds
from luxfield.operators.keyed import all_of

# Target number of group members that one task processes together.
BLOCK_SIZE = 1024


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a large DataFrame to a summary aggregated by the same keys.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle, but an
    aggregate would reuse its existing partitioning. Rebalancing the summary keeps hot keys splittable.
    """
    return df.join(summary.hint("rebalance"), list(keys), how)


def join_summary_where(
    df: DataFrame,
    summary: DataFrame,
    keys: Sequence[str],
    condition: Column,
    how: str = "inner",
) -> DataFrame:
    """Join ``df`` to a summary using null-safe equality on ``keys`` and an additional condition."""
    key_aliases = {key: f"_summary_{key}" for key in keys}
    keys_match = all_of(
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    )
    return df.join(
        summary.withColumnsRenamed(key_aliases), keys_match & condition, how
    ).drop(*key_aliases.values())


def block_id(member_col: str) -> Column:
    """Hash a member into one of its group's ``blocks``."""
    return pmod(xxhash64(member_col), col("blocks")).cast("int")


def explode_blocks() -> Column:
    """Repeat a row for each of its group's ``blocks``."""
    return explode(sequence(lit(0), col("blocks") - 1))


def count_blocks(
    members: DataFrame, key: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Count the ``blocks`` needed per ``key``, at about ``block_size`` members per block."""
    return members.groupBy(key).agg(
        ceil(count("*") / block_size).cast("int").alias("blocks")
    )


def assign_blocks(
    members: DataFrame, key: str, member_col: str, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Add each member's ``block`` and its group's number of ``blocks``."""
    return join_summary(
        members, count_blocks(members, key, block_size), [key]
    ).withColumn("block", block_id(member_col))


def explode_block_pairs(df: DataFrame) -> DataFrame:
    """Repeat each row for every ``partner`` block in its group; ``block_pair`` identifies the unordered pair."""
    low = least("block", "partner")
    high = greatest("block", "partner")
    return df.withColumn("partner", explode_blocks()).withColumn(
        "block_pair", low.cast("long") * col("blocks") + high
    )


def expand_periods_by_member(
    periods: DataFrame,
    members: DataFrame,
    key: str,
    member_col: str,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Repeat each period of a group for every member of that group.

    Both inputs are small relative to the output, so skew handling based on input size would leave a large
    group in one task. Salting the join key with the block spreads it across tasks.
    """
    salted_periods = join_summary(
        periods, count_blocks(members, key, block_size), [key]
    ).withColumn("block", explode_blocks())
    salted_members = assign_blocks(members, key, member_col, block_size)
    return salted_periods.join(salted_members, [key, "blocks", "block"]).drop(
        "blocks", "block"
    )


def asof_join(
    events: DataFrame,
    states: DataFrame,
    keys: Sequence[str],
    event_time: str,
    state_time: str,
    slot_seconds: int = HOUR_SECONDS,
) -> DataFrame:
    """Left join each event to the latest state row for its key at or before the event time.

    ``states`` must be unique by key and time, with about one row per slot. To avoid sorting events, states
    are converted to validity intervals within each slot that has events, then matched with an equi-join
    on key and slot.
    """
    slot_keys = [*keys, "_slot"]
    events = events.withColumn("_slot", floor_time(event_time, slot_seconds))
    state = struct(*(name for name in states.columns if name not in keys))
    changes = states.dropna(subset=[*keys, state_time]).select(
        *keys,
        floor_time(state_time, slot_seconds).alias("_slot"),
        col(state_time).alias("_from"),
        state.alias("_state"),
    )
    slot_starts = events.select(*slot_keys).distinct().withColumn("_from", col("_slot"))

    # The window has about two rows per key and slot, regardless of the number of events.
    key_window = Window.partitionBy(*keys).orderBy("_from", col("_state").isNotNull())
    running_window = key_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    state_intervals = (
        changes.unionByName(slot_starts, allowMissingColumns=True)
        .select(
            *slot_keys,
            "_from",
            least(
                lead("_from").over(key_window), plus_seconds("_slot", slot_seconds)
            ).alias("_until"),
            last("_state", True).over(running_window).alias("_state"),
            last(when(isnull("_state"), col("_slot")), True)
            .over(running_window)
            .alias("_opened"),
        )
        .filter(
            (col("_opened") == col("_slot"))
            & (col("_from") < col("_until"))
            & isnotnull("_state")
        )
        .drop("_opened")
    )
    in_interval = (col(event_time) >= col("_from")) & (col(event_time) < col("_until"))
    matched = join_summary_where(
        events, state_intervals, slot_keys, in_interval, "left"
    )
    return matched.select("*", "_state.*").drop("_slot", "_from", "_until", "_state")
