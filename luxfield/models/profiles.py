"""Cluster sensors by daily light profile using k-means.

MLlib's k-means samples initial centroids per partition, so its results depend on the file layout, and it may
return fewer clusters than requested. This implementation samples by a hash of the profile instead. Each
iteration of Lloyd's algorithm is one aggregation, and only per-cluster statistics are collected to the driver.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_position,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    from_json,
    from_utc_timestamp,
    get,
    isnotnull,
    lit,
    log,
    map_from_entries,
    pmod,
    sqrt,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from luxfield.functions.times import HOUR_SECONDS, slot_of_day
from luxfield.operators.charts import LEVEL_COLUMN
from luxfield.operators.projections import with_columns_evaluated_once
from luxfield.operators.sites import with_timezone
from luxfield.session import materialize

HOURS = range(24)
NUM_CLUSTERS = 4

# Convergence threshold: the maximum fraction of sensors closer to another cluster's mean than to their own.
MAX_REASSIGNED_FRACTION = 0.01
MAX_ITERATIONS = 500

Centroids = Sequence[Sequence[float]]


def compute_day_profiles(docs: DataFrame, sensor_sets: DataFrame) -> DataFrame:
    """Compute each sensor's fraction of daily light per local hour, and its ``peak_hour``."""
    local_hour = slot_of_day(
        from_utc_timestamp("observation_minute", col("zone")), HOUR_SECONDS
    )
    means_by_hour = map_from_entries(collect_list(struct("hour", "mean")))
    means = transform(
        lit(list(HOURS)),
        lambda hour: coalesce(try_element_at("by_hour", hour), lit(0.0)),
    )
    sensor_means = (
        with_timezone(docs.filter(isnotnull(LEVEL_COLUMN)), sensor_sets)
        .groupBy("sensor_id", local_hour.alias("hour"))
        .agg(avg(LEVEL_COLUMN).alias("mean"))
        .groupBy("sensor_id")
        .agg(means_by_hour.alias("by_hour"))
    )
    total = aggregate(means, lit(0.0), lambda acc, mean: acc + mean)
    return (
        with_columns_evaluated_once(sensor_means, means=means, total=total)
        .filter(col("total") > 0)
        .select(
            "sensor_id",
            (array_position("means", array_max("means")) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform("means", lambda mean: mean / col("total")).alias("profile"),
        )
    )


def _squared_distances(centroids: Centroids) -> Column:
    return expr(
        f"transform(from_json('{json.dumps(centroids)}', 'array<array<double>>'),"
        " centre -> aggregate(zip_with(profile, centre, (a, b) -> a - b), 0D, (sum, gap) -> sum + gap * gap))"
    )


def _assign_clusters(
    profiles: DataFrame, centroids: Centroids, output_col: str = "cluster_id"
) -> DataFrame:
    nearest = (array_position("_distances", array_min("_distances")) - 1).cast("int")
    return (
        profiles.withColumn("_distances", _squared_distances(centroids))
        .withColumn(output_col, nearest)
        .drop("_distances")
    )


def _seed_centroids(
    profiles: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Extend ``centroids`` using k-means++, weighting profiles by squared distance to the nearest centroid."""
    centroids = list(centroids)
    while len(centroids) < num_clusters:
        weight = array_min(_squared_distances(centroids)) if centroids else lit(1.0)
        uniform = (
            pmod(xxhash64("profile", lit(len(centroids))), lit(2**52)) + 1
        ) / 2**52
        candidates = profiles.select("profile", weight.alias("weight")).filter(
            col("weight") > 0
        )
        sampled = candidates.orderBy(-log(uniform) / col("weight"), "profile").first()
        if sampled is None:
            break
        centroids.append(sampled.profile)
    return centroids


def _fit_kmeans(profiles: DataFrame, num_clusters: int) -> tuple[Centroids, Centroids]:
    """Return the centroids that assign profiles to converged, non-empty clusters, and those clusters' means."""
    # Decimal sums are exact, so the means do not depend on row order.
    totals = expr(
        f"array({', '.join(f'sum(cast(profile[{hour}] AS decimal(38, 20)))' for hour in HOURS)})"
    )
    prev_centroids = None
    centroids = _seed_centroids(profiles, [], num_clusters)
    if not centroids:
        return [], []
    for _ in range(MAX_ITERATIONS):
        cluster_stats = sorted(
            _assign_clusters(
                _assign_clusters(profiles, centroids),
                prev_centroids or centroids,
                "former",
            )
            .groupBy("cluster_id")
            .agg(
                count("*").alias("size"),
                count_if(col("former") != col("cluster_id")).alias("moved"),
                totals.alias("totals"),
            )
            .collect()
        )
        if prev_centroids and sum(
            row.moved for row in cluster_stats
        ) <= MAX_REASSIGNED_FRACTION * sum(row.size for row in cluster_stats):
            return prev_centroids, centroids
        means = [
            [float(total / row.size) for total in row.totals] for row in cluster_stats
        ]
        if len(means) < len(centroids):
            prev_centroids = None
            centroids = _seed_centroids(profiles, means, num_clusters)
        else:
            prev_centroids, centroids = centroids, means
    raise RuntimeError(f"clusters did not settle in {MAX_ITERATIONS} iterations")


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = NUM_CLUSTERS
) -> tuple[DataFrame, DataFrame]:
    """Return sensor cluster assignments with distances to the cluster mean, and each cluster's mean profile."""
    profiles = materialize(profiles)
    centroids, means = _fit_kmeans(profiles, num_clusters)
    distance = sqrt(get(_squared_distances(means), col("cluster_id")))
    assignments = _assign_clusters(profiles, centroids).select(
        "sensor_id", "peak_hour", "cluster_id", distance.alias("distance")
    )
    mean_profiles = from_json(lit(json.dumps(means)), "array<array<double>>")
    return assignments, profiles.sparkSession.tvf.posexplode(mean_profiles).toDF(
        "cluster_id", "mean_profile"
    )
