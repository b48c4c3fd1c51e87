"""Leave-one-out cross-validation of the light map: predict each sensor from the others in its yard.

Every point in a frame contributes to every other's estimate, but pairs exist only in a tile's weight matrix. Each
sensor's series is shuffled only to its own block, where its estimates are computed in full. Blocks of a large set
share data through per-position aggregates, whose size is independent of the number of sensors at each position.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    inline,
    lit,
    struct,
    transform,
)

from luxfield.operators.heatmap import YARD, Grid
from luxfield.operators.joins import block_id, explode_blocks
from luxfield.operators.tiles import Tile, over_tiles

# Sorts a block's held-out series before the position aggregate tiles, which are numbered from 0.
HELD_OUT_MARKER = -1


def cross_validate_sensors(series: DataFrame, grid: Grid = YARD) -> DataFrame:
    """Return each sensor's mean level, estimate and absolute error over frames that contain other points.

    ``series`` is the output of ``build_heatmap_series``.
    """

    def cross_validate_block(tiles: Iterator[Tile]) -> dict:
        held_out = next(tiles)
        is_single_block = held_out.series["blocks"][0].as_py() == 1
        weighted_sum, total_weight = _leave_one_out_sums(
            held_out, [held_out] if is_single_block else tiles, grid
        )
        has_estimate = total_weight > 0
        level = held_out.level[has_estimate]
        estimate = weighted_sum[has_estimate] / total_weight[has_estimate]
        metrics = {
            "frames": None,
            "level": level,
            "estimate": estimate,
            "error": np.abs(estimate - level),
        }
        totals = {
            name: np.bincount(
                held_out.sensor[has_estimate], values, len(held_out.sensors)
            )
            for name, values in metrics.items()
        }
        return {
            "sensor_id": held_out.sensors,
            **{name: total.astype(np.float64) for name, total in totals.items()},
        }

    single_sensor_points = transform(
        "points",
        lambda point: _point_struct(point["frame_time"], point["level"], lit(1)),
    )
    held_out_series = series.withColumns(
        {"points": single_sensor_points, "turn": lit(HELD_OUT_MARKER)}
    )
    position_totals = _aggregate_by_position(
        series.filter(col("blocks") > 1)
    ).withColumn("turn", block_id("sensor_id"))
    block_inputs = held_out_series.unionByName(
        position_totals.withColumn("block", explode_blocks())
    )
    schema = (
        "sensor_id string, frames double, level double, estimate double, error double"
    )
    return (
        over_tiles(
            block_inputs, ["span", "block"], "turn", cross_validate_block, schema
        )
        .filter(col("frames") > 0)
        .groupBy("sensor_id", "sensor_set_id")
        .agg(
            F.sum("frames").cast("long").alias("frame_count"),
            (F.sum("level") / F.sum("frames")).alias("mean_level"),
            (F.sum("estimate") / F.sum("frames")).alias("mean_estimate"),
            F.round(F.sum("error") / F.sum("frames"), 6).alias("mean_abs_error"),
        )
    )


def _point_struct(frame_time: Column, level: Column, sensors: Column) -> Column:
    """Build a struct with the total ``level`` and the sensor count (``sensors``) at ``frame_time``."""
    value_cols = level.cast("double").alias("level"), sensors.cast("long").alias(
        "sensors"
    )
    return struct(frame_time.alias("frame_time"), *value_cols)


def _aggregate_by_position(series: DataFrame) -> DataFrame:
    """Aggregate co-located sensors into one series, using their coordinates as its ``sensor_id``."""
    position_keys = ["sensor_set_id", "blocks", "span", "x", "y"]
    total = _point_struct(
        col("frame_time"), F.sum(col("level").cast("double")), count("*")
    )
    return (
        series.select(*position_keys, inline("points"))
        .groupBy(*position_keys, "frame_time")
        .agg(total.alias("point"))
        .groupBy(*position_keys)
        .agg(collect_list("point").alias("points"))
        .withColumn("sensor_id", concat_ws(" ", "x", "y"))
    )


def _leave_one_out_sums(
    held_out: Tile, sources: Iterable[Tile], grid: Grid
) -> np.ndarray:
    """For each ``held_out`` point, sum the weighted levels and the weights of all other points in its frame.

    Co-located points are summed separately and unweighted, so subtracting the held-out point is exact.
    """
    other_sums = np.zeros((2, len(held_out.level)))
    colocated_sums = -np.stack([held_out.level, np.ones(len(held_out.level))])
    for source in sources:
        dx, dy = (
            np.subtract.outer(source.per_sensor(axis), held_out.per_sensor(axis))
            for axis in "xy"
        )
        is_colocated = (dx == 0) & (dy == 0)
        has_colocated = is_colocated.any(axis=1)
        frame_idx = (
            pc.index_in(held_out.times, value_set=source.times)
            .fill_null(-1)
            .to_numpy()[held_out.frame]
        )
        totals = np.stack(
            [source.matrix(source.level), source.matrix(source.per_point("sensors"))]
        )
        other_sums += (totals @ (grid.weights(dx, dy) * ~is_colocated))[
            :, frame_idx, held_out.sensor
        ] * (frame_idx >= 0)
        colocated_sums += (totals[:, :, has_colocated] @ is_colocated[has_colocated])[
            :, frame_idx, held_out.sensor
        ] * (frame_idx >= 0)
    return other_sums + colocated_sums * grid.weights(0.0, 0.0)
