"""Group each yard's sensors into zones with correlated light levels."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, size

from luxfield.functions.matrices import label_connected_components
from luxfield.models.yards import (
    SENSOR_KEYS,
    DEFAULT_TILE_LIMITS,
    TileLimits,
    build_daylight_series,
    split_by_size,
)
from luxfield.operators.components import connected_components
from luxfield.operators.joins import block_id, explode_block_pairs, join_summary
from luxfield.operators.tiles import Tile, over_tiles, apply_per_tile
from luxfield.session import materialize

# Minimum correlation and number of shared frames required to link two sensors.
MIN_CORRELATION = 0.9
MIN_SHARED_FRAMES = 20

_ZONE_SCHEMA = "sensor_id string, zone_id string, zone_size long"


def _pairwise_sums(tiles: Iterable[Tile]) -> tuple[pa.Array, np.ndarray]:
    """Return sorted sensor IDs and four matrices whose (i, j) entries sum over frames shared by sensors i and j."""
    index_by_id = {}
    offsets = np.empty(0)
    sums = np.zeros((4, 0, 0))
    for tile in tiles:
        num_seen = len(index_by_id)
        sensor_idx = np.array(
            [
                index_by_id.setdefault(sensor_id, len(index_by_id))
                for sensor_id in tile.sensors.to_pylist()
            ]
        )
        if num_new := len(index_by_id) - num_seen:
            offsets = np.pad(offsets, (0, num_new))
            sums = np.pad(sums, ((0, 0), (0, num_new), (0, num_new)))
        # Shift each series by one of its own levels to keep the sums small, integer-valued and exact.
        point_sensor_idx = sensor_idx[tile.sensor]
        offsets[point_sensor_idx[point_sensor_idx >= num_seen]] = tile.level[
            point_sensor_idx >= num_seen
        ]
        matrices = tile.matrix_parts(
            tile.level - offsets[point_sensor_idx]
        ), tile.matrix_parts(np.ones(len(point_sensor_idx)))
        for values, mask in zip(*matrices, strict=True):
            factors = (mask, mask), (values, mask), (values**2, mask), (values, values)
            for total, (left, right) in zip(sums, factors, strict=True):
                total[np.ix_(sensor_idx, sensor_idx)] += left.T @ right
    sort_order = [index_by_id[sensor_id] for sensor_id in sorted(index_by_id)]
    return pa.array(sorted(index_by_id)), sums[np.ix_(range(4), sort_order, sort_order)]


def _compute_tile_zones(tiles: Iterable[Tile]) -> dict:
    sensor_ids, (counts, sum_x, sum_xx, sum_xy) = _pairwise_sums(tiles)
    variance = np.maximum(counts * sum_xx - sum_x**2, 0)
    std_product = np.sqrt(variance * variance.T)
    covariance = counts * sum_xy - sum_x * sum_x.T
    roots = label_connected_components(
        (counts >= MIN_SHARED_FRAMES)
        & (std_product > 0)
        & (covariance >= MIN_CORRELATION * std_product)
    )
    return {
        "sensor_id": sensor_ids,
        "zone_id": sensor_ids.take(roots),
        "zone_size": np.bincount(roots)[roots],
    }


def _compute_large_set_zones(series: DataFrame) -> DataFrame:
    """Compute zones per pair of sensor blocks, reading one week at a time, then merge overlapping zones."""
    block_pairs = explode_block_pairs(series.withColumn("block", block_id("sensor_id")))
    partial_zones = over_tiles(
        block_pairs, ["block_pair"], "span", _compute_tile_zones, _ZONE_SCHEMA
    )
    zones = connected_components(
        partial_zones, "sensor_set_id", "sensor_id", "zone_id"
    ).withColumnRenamed("root", "zone_id")
    zone_keys = ["sensor_set_id", "zone_id"]
    return join_summary(
        zones, zones.groupBy(*zone_keys).agg(count("*").alias("zone_size")), zone_keys
    )


def light_zones(docs: DataFrame, limits: TileLimits = DEFAULT_TILE_LIMITS) -> DataFrame:
    """Return the zone ID (the zone's smallest sensor ID) and zone size for each set and sensor.

    Correlations are computed as matrix products within a tile, which emits one row per sensor, not per pair.
    Sensors with too few levels to be linked skip tiling and form singleton zones.
    """
    level_count = F.sum(size("points")).over(Window.partitionBy(*SENSOR_KEYS))
    series = materialize(
        build_daylight_series(docs).withColumn(
            "can_link", level_count >= MIN_SHARED_FRAMES
        )
    )
    singleton_cols = {"zone_id": col("sensor_id"), "zone_size": lit(1)}
    singleton_zones = (
        series.filter(~col("can_link"))
        .select(*SENSOR_KEYS)
        .distinct()
        .withColumns(singleton_cols)
    )
    small_yards, large_yards = split_by_size(series.filter("can_link"), limits)
    zones = apply_per_tile(
        small_yards, [], lambda tile: _compute_tile_zones([tile]), _ZONE_SCHEMA
    ).unionByName(singleton_zones)
    return (
        zones
        if large_yards is None
        else zones.unionByName(_compute_large_set_zones(large_yards))
    )
