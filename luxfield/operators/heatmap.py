"""Light heatmaps built by inverse distance weighting (IDW) of each frame's levels over the yard.

A frame's field is the ratio of two matrix products: weighted levels divided by weights. Both are computed
per tile (one set, time span and sensor block). A typical set fits in one block and needs no further
aggregation. For larger sets, partial sums are combined across blocks, so a task holds at most one tile.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    asc,
    coalesce,
    col,
    desc,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
    zip_with,
)

from luxfield.functions.matrices import matrix_to_list_array
from luxfield.functions.times import (
    DAY_SECONDS,
    QUARTER_HOUR_SECONDS,
    timestamp_lit,
    plus_seconds,
    slot_of_day,
)
from luxfield.operators.charts import (
    DAY_KEYS,
    DEFAULT_LEVEL_MAX,
    FRAME_KEYS,
    LEVEL_COLUMN,
    axis_upper_bound,
    aggregate_frames,
    sum_levels,
    get_map_positions,
)
from luxfield.operators.exposure import BRIGHT_LUX, FRAMES_PER_HOUR, LIT_LUX
from luxfield.operators.joins import BLOCK_SIZE, assign_blocks
from luxfield.operators.keyed import first_per_key
from luxfield.operators.sites import with_local_date
from luxfield.operators.tiles import (
    SPAN_SECONDS,
    Tile,
    elementwise_sum,
    pack_levels,
    apply_per_tile,
    unpack_levels,
)
from luxfield.session import materialize

# Colour scale endpoints, for zero light and the day's maximum level.
DARK_RGB = {"red": 31, "green": 41, "blue": 55}
LIGHT_RGB = {"red": 254, "green": 240, "blue": 138}

# Minimum level for direct sunlight. The sun classes used on plant labels are based on daily hours of direct sun.
DIRECT_SUN_LUX = 32_000
SUN_CLASSES = {"full sun": 6, "part sun": 4, "part shade": 2, "shade": 0}

CELL_KEYS = ("sensor_set_id", "cell_x", "cell_y")

# Frames per matrix multiplication, sized so the resulting fields fit in the CPU cache.
FRAMES_PER_MATMUL = 16


@dataclass(frozen=True)
class Grid:
    """Yard dimensions in one-foot cells, distance weighting parameters and tile size."""

    length: int = 133
    width: int = 33
    power: float = 2.0
    least_distance: float = 0.5
    block_size: int = BLOCK_SIZE
    span_seconds: int = SPAN_SECONDS

    @property
    def cells(self) -> int:
        """The number of cells."""
        return self.length * self.width

    def weights(self, dx: np.ndarray, dy: np.ndarray) -> np.ndarray:
        """Return inverse distance weights for offsets along the yard's length (``dx``) and width (``dy``)."""
        return np.maximum(dx**2 + dy**2, self.least_distance**2) ** (-self.power / 2)

    def cell_weights(self, x: np.ndarray, y: np.ndarray) -> np.ndarray:
        """Return each point's weight at each cell centre, with cells indexed by ``cell_x * width + cell_y``."""
        dx = np.subtract.outer(x, np.arange(self.length) + 0.5)
        dy = np.subtract.outer(y, np.arange(self.width) + 0.5)
        return self.weights(dx[:, :, None], dy[:, None, :]).reshape(len(x), self.cells)

    def per_cell(self, df: DataFrame) -> DataFrame:
        """Explode the ``field`` array into rows with ``cell_x``, ``cell_y`` and ``value``."""
        cell = col("cell")
        cells = df.select(
            *df.drop("field").columns, posexplode_outer("field").alias("cell", "value")
        )
        return cells.withColumns(
            {"cell_x": (cell / self.width).cast("int"), "cell_y": cell % self.width}
        )


YARD = Grid()


class _TileFrames:
    """A tile's frames as matrices: levels, a sensor presence mask and sensor-to-cell weights."""

    def __init__(self, tile: Tile, grid: Grid):
        self.times = tile.times
        self.levels = tile.matrix(tile.level)
        self.present = tile.matrix(1.0)
        self.weights = grid.cell_weights(tile.per_sensor("x"), tile.per_sensor("y"))
        self.point_count = np.bincount(tile.frame)
        self.least = np.where(self.present > 0, self.levels, np.inf).min(axis=1)
        self.greatest = np.where(self.present > 0, self.levels, -np.inf).max(axis=1)

    def fields(self, indices: np.ndarray | slice = slice(None)) -> np.ndarray:
        """Interpolate the fields of the selected frames, returning one row per frame."""
        fields = self.levels[indices] @ self.weights
        fields /= self.present[indices] @ self.weights
        return fields

    def uneven_fields(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of frame indices and fields, skipping frames with uniform levels (e.g. at night)."""
        nonuniform_indices = np.flatnonzero(self.least < self.greatest)
        batch_size = max(FRAMES_PER_MATMUL, len(self.weights) // 4)
        for start in range(0, len(nonuniform_indices), batch_size):
            indices = nonuniform_indices[start : start + batch_size]
            yield indices, self.fields(indices)


def build_heatmap_series(
    docs: DataFrame, sensors: DataFrame, grid: Grid = YARD
) -> DataFrame:
    """Return packed levels for sensors that are registered in the document's set and have both coordinates."""
    positions = assign_blocks(
        get_map_positions(sensors).dropna(),
        "sensor_set_id",
        "sensor_id",
        grid.block_size,
    )
    return pack_levels(docs, grid.span_seconds).join(
        positions, ["sensor_id", "sensor_set_id"]
    )


def _apply_per_block(
    series: DataFrame, grid: Grid, func: Callable[[_TileFrames], dict], schema: str
) -> DataFrame:
    return apply_per_tile(
        series, ["span", "block"], lambda tile: func(_TileFrames(tile, grid)), schema
    )


def _split_by_set_size(series: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the series into single-block and multi-block sets."""
    return series.filter(col("blocks") == 1), series.filter(col("blocks") > 1)


def _interpolate_across_blocks(series: DataFrame, grid: Grid) -> DataFrame:
    """Interpolate fields for multi-block sets, combining the partial sums of all blocks before dividing."""

    def compute_partial_sums(tile: _TileFrames) -> dict:
        return {
            "frame_time": tile.times,
            "point_count": tile.point_count,
            "least": tile.least,
            "greatest": tile.greatest,
            "weighted": matrix_to_list_array(tile.levels @ tile.weights),
            "weight": matrix_to_list_array(tile.present @ tile.weights),
        }

    def weighted_mean(weighted_sum: Column, total_weight: Column) -> Column:
        # Clamp the mean so floating-point error cannot push it outside the range of the input levels.
        return least(greatest(weighted_sum / total_weight, "least"), "greatest")

    schema = (
        "frame_time timestamp, point_count long, least double, greatest double, "
        "weighted array<double>, weight array<double>"
    )
    return (
        _apply_per_block(series, grid, compute_partial_sums, schema)
        .groupBy(*FRAME_KEYS)
        .agg(
            F.sum("point_count").alias("point_count"),
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            elementwise_sum("weighted"),
            elementwise_sum("weight"),
        )
        .select(
            *FRAME_KEYS,
            "point_count",
            zip_with("weighted", "weight", weighted_mean).alias("field"),
        )
    )


def interpolate_frame_fields(series: DataFrame, grid: Grid = YARD) -> DataFrame:
    """Return each frame's ``point_count`` and interpolated ``field``, an array with one value per cell."""

    def interpolate_tile(tile: _TileFrames) -> dict:
        field = matrix_to_list_array(
            tile.fields().clip(tile.least[:, None], tile.greatest[:, None])
        )
        return {
            "frame_time": tile.times,
            "point_count": tile.point_count,
            "field": field,
        }

    single_block, multi_block = _split_by_set_size(series)
    single_block_fields = _apply_per_block(
        single_block,
        grid,
        interpolate_tile,
        "frame_time timestamp, point_count long, field array<double>",
    )
    return single_block_fields.unionByName(
        _interpolate_across_blocks(multi_block, grid)
    )


def summarize_fields(series: DataFrame, grid: Grid = YARD) -> DataFrame:
    """Compute each frame's min, mean and max intensity, and count cells that are bright to the nearest lux."""
    bright_threshold = BRIGHT_LUX - 0.5

    def summarize_tile(tile: _TileFrames) -> dict:
        min_lux, mean_lux, max_lux = (tile.least.copy() for _ in range(3))
        bright_cells = np.where(tile.least >= bright_threshold, grid.cells, 0)
        for indices, fields in tile.uneven_fields():
            min_lux[indices], mean_lux[indices], max_lux[indices] = (
                fields.min(axis=1),
                fields.mean(axis=1),
                fields.max(axis=1),
            )
            bright_cells[indices] = [
                np.count_nonzero(mask) for mask in fields >= bright_threshold
            ]
        return {
            "frame_time": tile.times,
            "point_count": tile.point_count,
            "min_intensity": min_lux,
            "mean_intensity": mean_lux,
            "max_intensity": max_lux,
            "bright_cells": bright_cells,
        }

    schema = (
        "frame_time timestamp, point_count long, "
        "min_intensity double, mean_intensity double, max_intensity double, bright_cells long"
    )
    single_block, multi_block = _split_by_set_size(series)
    multi_block_stats = _interpolate_across_blocks(multi_block, grid).select(
        *FRAME_KEYS,
        "point_count",
        array_min("field").alias("min_intensity"),
        (
            aggregate("field", lit(0.0), lambda total, cell: total + cell) / grid.cells
        ).alias("mean_intensity"),
        array_max("field").alias("max_intensity"),
        size(F.filter("field", lambda cell: cell >= bright_threshold))
        .cast("long")
        .alias("bright_cells"),
    )
    return _apply_per_block(single_block, grid, summarize_tile, schema).unionByName(
        multi_block_stats
    )


def _sum_over_frames(
    series: DataFrame, grid: Grid, threshold: float | None = None
) -> DataFrame:
    """Return each set's ``frame_count`` and per-cell sums, or counts of frames reaching ``threshold`` if given."""

    def apply_threshold(lux: np.ndarray) -> np.ndarray:
        return lux if threshold is None else lux >= threshold

    def sum_tile(tile: _TileFrames) -> dict:
        cell_totals = np.full(
            grid.cells,
            float(apply_threshold(tile.least[tile.least == tile.greatest]).sum()),
        )
        for _, fields in tile.uneven_fields():
            cell_totals += apply_threshold(fields).sum(axis=0)
        return {
            "frame_count": [len(tile.times)],
            "field": matrix_to_list_array(cell_totals[None, :]),
        }

    single_block, multi_block = _split_by_set_size(series)
    field = (
        col("field")
        if threshold is None
        else transform("field", lambda lux: (lux >= threshold).cast("double"))
    )
    multi_block_fields = _interpolate_across_blocks(multi_block, grid).select(
        "sensor_set_id", lit(1).alias("frame_count"), field.alias("field")
    )
    return (
        _apply_per_block(
            single_block, grid, sum_tile, "frame_count long, field array<double>"
        )
        .unionByName(multi_block_fields)
        .groupBy("sensor_set_id")
        .agg(F.sum("frame_count").alias("frame_count"), elementwise_sum("field"))
    )


def build_exposure_map(series: DataFrame, grid: Grid = YARD) -> DataFrame:
    """Compute total lux-hours per set and cell, treating each frame as 15 minutes."""
    lux_hours = (col("value") / FRAMES_PER_HOUR).alias("lux_hours")
    return grid.per_cell(_sum_over_frames(series, grid)).select(
        *CELL_KEYS, "frame_count", lux_hours
    )


def build_sun_hours_map(series: DataFrame, grid: Grid = YARD) -> DataFrame:
    """Compute the mean daily hours of direct sun and the matching sun class per set and cell.

    A set's day count is the maximum number of lit frames in any time-of-day slot. This needs no
    time zone, and days on which the whole set was offline do not lower the mean.
    """
    lit_frames = (
        unpack_levels(series)
        .filter(col("level") >= LIT_LUX)
        .select(*FRAME_KEYS)
        .distinct()
    )
    day_counts = (
        lit_frames.groupBy(
            "sensor_set_id", slot_of_day("frame_time", QUARTER_HOUR_SECONDS)
        )
        .count()
        .groupBy("sensor_set_id")
        .agg(F.max("count").alias("day_count"))
    )
    totals = _sum_over_frames(series, grid, DIRECT_SUN_LUX - 0.5).join(
        day_counts, "sensor_set_id"
    )
    hours = col("value") / FRAMES_PER_HOUR / col("day_count")
    sun_class = coalesce(
        *(when(hours >= min_hours, name) for name, min_hours in SUN_CLASSES.items())
    )
    return grid.per_cell(totals).select(
        *CELL_KEYS, "day_count", hours.alias("sun_hours"), sun_class.alias("sun_class")
    )


def _get_renderable_frames(
    docs: DataFrame, sensors: DataFrame, sensor_sets: DataFrame
) -> DataFrame:
    """Return frames with levels from positioned sensors, with their sum as ``brightness`` and the day's ``colour_max``."""
    points = docs.join(
        get_map_positions(sensors).dropna(), ["sensor_id", "sensor_set_id"], "left"
    ).withColumn("point_level", when(isnotnull("x"), col(LEVEL_COLUMN)))
    brightness = sum_levels("point_level").alias("brightness")
    day_peak = F.max("peak").over(Window.partitionBy(*DAY_KEYS))
    return (
        with_local_date(
            aggregate_frames(points, brightness, F.max(LEVEL_COLUMN).alias("peak")),
            sensor_sets,
            "frame_time",
        )
        .withColumn("day_peak", day_peak)
        .select(
            *FRAME_KEYS,
            "brightness",
            axis_upper_bound(col("day_peak"), DEFAULT_LEVEL_MAX).alias("colour_max"),
        )
        .filter(isnotnull("brightness"))
    )


def interpolate_colours(intensity: Column, colour_max: Column) -> list[Column]:
    """Linearly interpolate ``red``, ``green`` and ``blue`` from dark to light, rounding half up."""
    fraction = least(intensity / colour_max, lit(1.0))
    return [
        floor(
            DARK_RGB[channel]
            + (LIGHT_RGB[channel] - DARK_RGB[channel]) * fraction
            + 0.5
        )
        .try_cast("int")
        .alias(channel)
        for channel in DARK_RGB
    ]


def _render_rasters(
    frames: DataFrame, docs: DataFrame, sensors: DataFrame, grid: Grid
) -> DataFrame:
    frames = materialize(frames)
    frame_times = frames.select(
        "sensor_set_id", col("frame_time").alias("observation_minute")
    )
    series = build_heatmap_series(
        docs.join(frame_times, frame_times.columns, "left_semi"), sensors, grid
    )
    intensity = col("value")
    return grid.per_cell(
        interpolate_frame_fields(series, grid).join(frames, list(FRAME_KEYS))
    ).select(
        *CELL_KEYS,
        "frame_time",
        intensity.alias("intensity"),
        *interpolate_colours(intensity, col("colour_max")),
    )


def render_brightest_rasters(
    docs: DataFrame, sensors: DataFrame, sensor_sets: DataFrame, grid: Grid = YARD
) -> DataFrame:
    """Render an RGB raster of each registered set's brightest frame, breaking ties by earliest time."""
    brightest_first = [desc("brightness"), asc("frame_time")]
    frames = first_per_key(
        _get_renderable_frames(docs, sensors, sensor_sets),
        ["sensor_set_id"],
        brightest_first,
    )
    return _render_rasters(frames, docs, sensors, grid)


def render_rasters_at(
    docs: DataFrame,
    sensors: DataFrame,
    sensor_sets: DataFrame,
    frame_time: datetime,
    grid: Grid = YARD,
) -> DataFrame:
    """Render an RGB raster for each registered set that has data points at ``frame_time``."""
    timestamp = timestamp_lit(frame_time)
    docs_in_range = docs.filter(
        col("observation_minute").between(
            plus_seconds(timestamp, -2 * DAY_SECONDS),
            plus_seconds(timestamp, 2 * DAY_SECONDS),
        )
    )
    frames = _get_renderable_frames(docs_in_range, sensors, sensor_sets).filter(
        col("frame_time") == timestamp
    )
    return _render_rasters(frames, docs_in_range, sensors, grid)
