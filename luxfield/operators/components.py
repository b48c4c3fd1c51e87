"""Distributed connected components for graphs too large for one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from luxfield.operators.joins import join_summary
from luxfield.session import IterationCheckpoint, materialize


def connected_components(
    input_edges: DataFrame, key_col: str, src_col: str, dst_col: str
) -> DataFrame:
    """Label each ``src_col`` node with ``root``, the smallest node in its component, per ``key_col`` group.

    Uses the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). They contract long paths in a logarithmic number of iterations without increasing the edge count.
    """
    input_edges = materialize(input_edges.select(key_col, src_col, dst_col))
    edges = input_edges.select(
        key_col,
        greatest(src_col, dst_col).alias("high"),
        least(src_col, dst_col).alias("low"),
    )
    edges = edges.filter(col("high") != col("low")).distinct()
    checkpoint = IterationCheckpoint()
    while not _is_star_forest(edges, key_col):
        edges = checkpoint.replace(
            _small_star(checkpoint.replace(_large_star(edges, key_col)), key_col)
        )
    roots = edges.select(key_col, col("high").alias(src_col), "low")
    nodes = input_edges.select(key_col, src_col).distinct()
    return nodes.join(roots, [key_col, src_col], "left").select(
        key_col, src_col, coalesce("low", src_col).alias("root")
    )


def _min_neighbours(edges: DataFrame, key_col: str) -> DataFrame:
    return edges.groupBy(key_col, "high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame, key_col: str) -> DataFrame:
    """Replace each edge's low endpoint with that endpoint's smallest lower neighbour, if it has one."""
    min_neighbours = _min_neighbours(edges, key_col).withColumnRenamed("high", "low")
    joined = join_summary(edges, min_neighbours, [key_col, "low"], "left")
    return joined.select(
        key_col, "high", coalesce("least", "low").alias("low")
    ).distinct()


def _small_star(edges: DataFrame, key_col: str) -> DataFrame:
    """Connect each node and all its lower neighbours to the smallest of them."""
    joined = join_summary(edges, _min_neighbours(edges, key_col), [key_col, "high"])
    new_high = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return joined.select(
        key_col, new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame, key_col: str) -> bool:
    """Return whether every node with a lower neighbour has degree one."""
    endpoints = edges.select(
        key_col, posexplode(array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy(key_col, "node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("edges")
    )
    return degrees.filter((col("is_high") == 1) & (col("edges") > 1)).isEmpty()
