"""Helpers to deduplicate, upsert and compare rows by key."""

from __future__ import annotations

import operator
from collections.abc import Collection, Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    col,
    collect_list,
    concat,
    isnotnull,
    isnull,
    lit,
    struct,
    to_json,
    when,
    xxhash64,
)

# Target rows per merge task. Readings compress too well for a byte limit to bound task memory.
TASK_ROWS = 1_000_000

# Rows sampled per merge task, and the minimum number of sampled rows that marks a key as hot.
SAMPLES_PER_TASK = 100
HOT_KEY_SAMPLE_THRESHOLD = 20


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with AND."""
    return reduce(operator.and_, conditions)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR."""
    return reduce(operator.or_, conditions)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Return the first row for each key according to ``order_by``.

    Spark applies the limit before and after the shuffle, so a hot key shuffles only one row per input task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return (
        rows.withColumn("_place", row_number).filter(col("_place") == 1).drop("_place")
    )


def min_struct(*columns: str) -> Column:
    """Aggregate to the minimum struct of ``columns``, comparing them in order with nulls last."""
    fields = (
        field
        for name in columns
        for field in (isnull(name).alias(f"_no_{name}"), col(name))
    )
    return F.min(struct(*fields))


def merge_duplicates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    together: Sequence[str] | None = None,
) -> DataFrame:
    """Compute ``rows.groupBy(*keys).agg(*aggregates)``, optimized for mostly unique keys.

    Map-side aggregation would hold a whole input split in memory without reducing the shuffle. Instead, rows are
    range-partitioned by ``keys``, or by the subset given in ``together``, with about ``TASK_ROWS`` per partition.
    Only hot keys are pre-aggregated. An eagerly evaluated sample determines the hot keys and the
    partition count; it does not affect the result.
    """
    key_hash = xxhash64(*keys)
    sample_count = col("count")
    sampled_keys = (
        rows.select(*keys)
        .sample(SAMPLES_PER_TASK / TASK_ROWS, seed=0)
        .groupBy(key_hash.alias("hash"))
        .count()
    )
    sample_size, hot_hashes = sampled_keys.agg(
        F.sum(sample_count),
        collect_list(when(sample_count >= HOT_KEY_SAMPLE_THRESHOLD, col("hash"))),
    ).first()
    num_partitions = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        (sample_size or 0) // SAMPLES_PER_TASK + 1,
    )
    is_hot_key = key_hash.isin(hot_hashes)
    merged = (
        rows.filter(~is_hot_key)
        .repartitionByRange(num_partitions, *(together or keys))
        .groupBy(*keys)
        .agg(*aggregates)
    )
    return (
        merged.union(rows.filter(is_hot_key).groupBy(*keys).agg(*aggregates))
        if hot_hashes
        else merged
    )


def upsert(target: DataFrame, updates: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Upsert ``updates`` into ``target`` by key. As in SQL MERGE, null keys never match."""
    return target.join(updates.select(*keys), list(keys), "left_anti").unionByName(
        updates
    )


def _null_safe_join(
    rows: DataFrame, others: DataFrame, keys: Collection[str], how: str
) -> DataFrame:
    other_keys = others.select(*(col(key).alias(f"_other_{key}") for key in keys))
    return rows.join(
        other_keys,
        all_of(col(key).eqNullSafe(col(f"_other_{key}")) for key in keys),
        how,
    )


def missing_from(
    rows: DataFrame, others: DataFrame, keys: Collection[str]
) -> DataFrame:
    """Return the rows whose key is not in ``others``, using a null-safe anti join."""
    return _null_safe_join(rows, others, keys, "left_anti")


def present_in(rows: DataFrame, others: DataFrame, keys: Collection[str]) -> DataFrame:
    """Return the rows whose key is in ``others``, using a null-safe semi join."""
    return _null_safe_join(rows, others, keys, "left_semi")


def symmetric_difference(old: DataFrame, new: DataFrame) -> DataFrame:
    """Return the distinct rows found in only one input, with ``is_new`` marking those from ``new``."""
    combined = old.withColumn("is_new", lit(False)).unionByName(
        new.withColumn("is_new", lit(True))
    )
    source_flag = when(F.min("is_new") == F.max("is_new"), F.max("is_new"))
    return (
        combined.groupBy(*old.columns)
        .agg(source_flag.alias("is_new"))
        .filter(isnotnull("is_new"))
    )


def assert_unique_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``rows`` with a lazy check that fails on duplicate keys. Keys containing a null are ignored.

    No extra shuffle is needed if the input is already grouped by the same keys.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(lit(0)))
    is_valid = (col("_place") == 1) | any_of(map(isnull, keys))
    error_message = concat(lit("several rows for the key "), to_json(struct(*keys)))
    return (
        rows.withColumn("_place", row_number)
        .filter(assert_true(is_valid, error_message).isNull())
        .drop("_place")
    )
