"""Process light levels with NumPy in tiles of bounded size.

Computations across the sensors of a set are matrix operations. Levels are packed into series, one row per
sensor and week, so ids are joined, shuffled and serialized to Python once per series instead of once per level.
Spark groups the series into tiles, and each tile is processed with a few matrix products.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    inline,
    isnotnull,
    sort_array,
    struct,
    unix_seconds,
)

from luxfield.functions.matrices import distinct, iter_row_batches, scatter
from luxfield.functions.times import DAY_SECONDS
from luxfield.operators.charts import LEVEL_COLUMN

SPAN_SECONDS = 7 * DAY_SECONDS

# Maximum frames per dense matrix, to bound memory use when a tile covers many spans.
FRAMES_PER_MATRIX = 2048


def pack_levels(docs: DataFrame, span_seconds: int = SPAN_SECONDS) -> DataFrame:
    """Collect non-null levels into time-ordered ``points`` per set, sensor and ``span`` (at most 672 per week)."""
    span = floor(unix_seconds("observation_minute") / span_seconds).alias("span")
    point = struct(
        col("observation_minute").alias("frame_time"), col(LEVEL_COLUMN).alias("level")
    )
    valid = docs.filter(isnotnull("sensor_set_id") & isnotnull(LEVEL_COLUMN))
    return valid.groupBy("sensor_id", "sensor_set_id", span).agg(
        sort_array(collect_list(point)).alias("points")
    )


def unpack_levels(series: DataFrame) -> DataFrame:
    """Explode packed series into one row per point, with its ``frame_time`` and ``level``."""
    return series.select("sensor_set_id", "sensor_id", inline("points"))


class Tile:
    """A batch of series from one sensor set. ``frame``, ``sensor`` and ``level`` have one entry per point.

    ``frame`` and ``sensor`` are indexes into the sorted ``times`` and ``sensors`` arrays.
    """

    def __init__(self, series: pa.Table):
        self.series = series
        point_lists = series["points"].combine_chunks()
        self._points = point_lists.flatten()
        times, self.frame = distinct(self._points.field("frame_time"))
        # Spark sends timestamps tagged with the session time zone, but expects them back tagged as UTC.
        self.times = times.cast(pa.timestamp("us", "UTC"))
        self.sensors, self._sensor_of_series = distinct(series["sensor_id"])
        self.sensor = self._sensor_of_series[
            point_lists.value_parent_indices().to_numpy()
        ]
        self.level = self.per_point("level")

    def per_point(self, field_name: str) -> np.ndarray:
        """Return a numeric field as a float array with one value per point."""
        return self._points.field(field_name).to_numpy().astype(np.float64)

    def per_sensor(self, col_name: str) -> np.ndarray:
        """Return one value per sensor from a numeric column that is constant across each sensor's series."""
        return scatter(
            (len(self.sensors),),
            (self._sensor_of_series,),
            self.series[col_name].to_numpy(),
        )

    def matrix(self, values: np.ndarray | float) -> np.ndarray:
        """Build a dense frame-by-sensor matrix from per-point values, filling missing entries with zero."""
        return scatter(
            (len(self.times), len(self.sensors)), (self.frame, self.sensor), values
        )

    def matrix_parts(self, values: np.ndarray) -> Iterator[np.ndarray]:
        """Yield ``matrix(values)`` in blocks of at most ``FRAMES_PER_MATRIX`` rows."""
        for indices in iter_row_batches(self.frame, FRAMES_PER_MATRIX):
            rows = self.frame[indices] % FRAMES_PER_MATRIX
            yield scatter(
                (rows.max() + 1, len(self.sensors)),
                (rows, self.sensor[indices]),
                values[indices],
            )


def apply_per_tile(
    series: DataFrame,
    split_by: Sequence[str],
    work: Callable[[Tile], dict],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to one tile per set and ``split_by`` group. It must return the columns of ``schema``."""

    def process_tile(key, table):
        result = pa.table(work(Tile(table)))
        return result.add_column(0, "sensor_set_id", pa.repeat(key[0], result.num_rows))

    keys = ["sensor_set_id", *split_by]
    return (
        _repartition_tiles(series, keys)
        .groupBy(*keys)
        .applyInArrow(process_tile, f"sensor_set_id string, {schema}")
    )


def over_tiles(
    series: DataFrame,
    split_by: Sequence[str],
    turn: str,
    work: Callable[[Iterator[Tile]], dict],
    schema: str,
) -> DataFrame:
    """Like ``apply_per_tile``, but for groups of any size: ``work`` iterates over one tile per ``turn`` value."""
    keys = ["sensor_set_id", *split_by, turn]

    def slice_by_key(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            start = 0
            for key, rows in groupby(
                zip(*batch.select(keys).to_pydict().values(), strict=True)
            ):
                count = len(list(rows))
                yield key[:-1], key[-1], batch.slice(start, count)
                start += count

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for (set_id, *_), group in groupby(slice_by_key(batches), itemgetter(0)):
            tables = (
                pa.Table.from_batches(map(itemgetter(2), slices))
                for _, slices in groupby(group, itemgetter(1))
            )
            result = pa.record_batch(work(map(Tile, tables)))
            yield result.add_column(
                0, "sensor_set_id", pa.repeat(set_id, result.num_rows)
            )

    sorted_series = _repartition_tiles(series, keys[:-1]).sortWithinPartitions(*keys)
    return sorted_series.mapInArrow(
        process_partition, f"sensor_set_id string, {schema}"
    )


def _repartition_tiles(series: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition with an explicit count to prevent AQE coalescing, since tiles are small but compute-heavy."""
    return series.repartition(
        int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )


def elementwise_sum(col_name: str) -> Column:
    """Aggregate equal-length arrays, such as per-tile results, into their element-wise sum."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(col_name)))).alias(
        col_name
    )
