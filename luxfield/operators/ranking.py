"""Exact ranks, percentiles and row numbers for groups too large to sort in one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    floor,
    from_json,
    lit,
    log2,
    monotonically_increasing_id,
    signum,
    spark_partition_id,
    struct,
    when,
)

from luxfield.operators.joins import join_summary_where, join_summary
from luxfield.operators.sequences import preceding_window
from luxfield.session import materialize

# Number of log-scale buckets per power of two. All 64-bit integers fit in about 4,000 buckets.
BUCKETS_PER_DOUBLING = 32

# Maximum number of rows that a single task sorts when computing one percentile.
MAX_BINS = 100_000


def _value_bucket(value_col: str) -> Column:
    """Map a numeric column to an order-preserving, log-scale bucket."""
    return signum(value_col) * floor(
        log2(F.abs(col(value_col).cast("double")) + 1) * BUCKETS_PER_DOUBLING
    )


def _preceding_row_count(keys: Sequence[str], order_by: Column | str) -> Column:
    return coalesce(
        F.sum("_rows").over(
            preceding_window(Window.partitionBy(*keys).orderBy(order_by))
        ),
        lit(0),
    )


def rank_descending(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with each row's descending rank by ``value_col`` within its group of non-null keys.

    The rank is one plus the number of rows with a greater value. Distinct values are sorted within narrow
    buckets, and cumulative bucket sizes provide each bucket's rank offset.
    """
    df = materialize(df)
    bucket_keys = [*keys, "_band"]
    value_counts = (
        df.groupBy(*keys, value_col)
        .agg(count("*").alias("_rows"))
        .withColumn("_band", _value_bucket(value_col))
    )
    bucket_offsets = (
        df.groupBy(*keys, _value_bucket(value_col).alias("_band"))
        .agg(count("*").alias("_rows"))
        .select(
            *bucket_keys, _preceding_row_count(keys, desc("_band")).alias("_offset")
        )
    )
    rank = col("_offset") + _preceding_row_count(bucket_keys, desc(value_col)) + 1
    ranks = join_summary(value_counts, bucket_offsets, bucket_keys).select(
        *keys, value_col, rank.alias(output_col)
    )
    return join_summary(df, ranks, [*keys, value_col])


def with_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add ``output_col`` with a global, 1-based row number ordered by ``order_by``.

    Range partitions are sorted in parallel; only one summary row per partition is collected to the driver.
    """
    # Materialize to freeze the sampled range boundaries, so both uses below see the same partitions.
    sorted_df = materialize(
        df.orderBy(*order_by).withColumns(
            {"_range": spark_partition_id(), "_serial": monotonically_increasing_id()}
        )
    )
    partition_stats = (
        sorted_df.groupBy("_range")
        .agg(count("*").alias("rows"), F.min("_serial").alias("first"))
        .collect()
    )
    offsets = [0] * (max((stats["_range"] for stats in partition_stats), default=0) + 1)
    preceding_rows = 0
    for stats in sorted(partition_stats):
        offsets[stats["_range"]] = preceding_rows + 1 - stats["first"]
        preceding_rows += stats["rows"]
    # Use a single JSON literal instead of one literal per partition to keep the query plan small.
    offset = from_json(lit(str(offsets)), "array<bigint>")[col("_range")]
    return sorted_df.withColumn(output_col, col("_serial") + offset).drop(
        "_range", "_serial"
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    count_conditions: Mapping[str, Column] | None = None,
    max_bins: int = MAX_BINS,
) -> DataFrame:
    """Compute ``row_count``, a count for each of ``count_conditions``, and the named percentiles per group.

    Percentile p of n non-null integers is the value at rank ``ceil(p * n / 100)`` (the nearest-rank method).
    No group is sorted or collected: a histogram locates the bin containing the target rank, and later passes
    refine only that bin until it holds a single value. Null keys are grouped like any other key value.
    """
    count_conditions = count_conditions or {}
    target_keys = [*keys, "_percent"]
    bin_aggregates = [
        count("*").alias("_rows"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    ]

    def select_target_bins(bins: DataFrame) -> DataFrame:
        with_relative_rank = bins.withColumn(
            "_place", col("_place") - _preceding_row_count(target_keys, "_low")
        )
        contains_rank = col("_place").between(1, col("_rows"))
        return with_relative_rank.filter(contains_rank).select(
            *target_keys, "_totals", "_place", "_rows", "_low", "_high"
        )

    def refine_bins(target_bins: DataFrame, bin_number: Column) -> DataFrame:
        is_in_bin = col(value_col).between(col("_low"), col("_high"))
        candidates = join_summary_where(
            df.select(*keys, value_col), target_bins, keys, is_in_bin
        )
        return select_target_bins(
            candidates.groupBy(*target_keys, "_totals", "_place", bin_number).agg(
                *bin_aggregates
            )
        )

    group_window = Window.partitionBy(*keys)
    total_columns = {"row_count": "_rows", **{name: name for name in count_conditions}}
    histogram = (
        df.groupBy(*keys, _value_bucket(value_col))
        .agg(
            *bin_aggregates,
            *(
                count_if(condition).alias(name)
                for name, condition in count_conditions.items()
            ),
        )
        .withColumn(
            "_totals",
            struct(
                *(
                    F.sum(c).over(group_window).alias(name)
                    for name, c in total_columns.items()
                )
            ),
        )
        .withColumn("_percent", explode(lit(sorted(set(percentiles.values())))))
        .withColumn(
            "_place", expr("greatest((_totals.row_count * _percent + 99) div 100, 1)")
        )
    )
    target_bins = materialize(select_target_bins(histogram))
    needs_refinement = (col("_rows") > max_bins) & (
        col("_high") - col("_low") >= max_bins
    )
    while not target_bins.filter(needs_refinement).isEmpty():
        equal_width_bin = expr(
            f"(`{value_col}` - _low) div ((_high - _low) div {max_bins} + 1)"
        )
        target_bins = materialize(refine_bins(target_bins, equal_width_bin))
    percentile_columns = (
        F.max(when(col("_percent") == p, col("_low"))).alias(name)
        for name, p in percentiles.items()
    )
    result = (
        refine_bins(target_bins, col(value_col))
        .groupBy(*keys, "_totals")
        .agg(*percentile_columns)
    )
    return result.select(*keys, "_totals.*", *percentiles)
