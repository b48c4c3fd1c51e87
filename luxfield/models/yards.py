"""Build daytime level series per yard and determine how many tiles each yard needs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, count, size

from luxfield.operators.charts import LEVEL_COLUMN
from luxfield.operators.exposure import LIT_LUX
from luxfield.operators.joins import BLOCK_SIZE
from luxfield.operators.tiles import pack_levels
from luxfield.session import materialize

SENSOR_KEYS = ["sensor_set_id", "sensor_id"]


@dataclass(frozen=True)
class TileLimits:
    """Approximate limits on how much of one yard's data a task may hold in memory."""

    sensors: int = BLOCK_SIZE
    levels: int = 2_000_000


DEFAULT_TILE_LIMITS = TileLimits()


def build_daylight_series(docs: DataFrame) -> DataFrame:
    """Return packed daylight levels for sensors that have a set ID."""
    return pack_levels(docs.filter(col(LEVEL_COLUMN) >= LIT_LUX))


def split_by_size(
    series: DataFrame, limits: TileLimits
) -> tuple[DataFrame, DataFrame | None]:
    """Split ``series`` into yards that fit in one tile and larger yards (``None`` if there are none).

    Larger yards get a ``blocks`` column with their sensor block count, which is independent of history length.
    """
    num_blocks = ceil(count("*") / limits.sensors).cast("int")
    large_yards = materialize(
        series.groupBy(*SENSOR_KEYS)
        .agg(F.sum(size("points")).alias("levels"))
        .groupBy("sensor_set_id")
        .agg(num_blocks.alias("blocks"), F.sum("levels").alias("levels"))
        .filter((col("blocks") > 1) | (col("levels") > limits.levels))
        .drop("levels")
    )
    if large_yards.isEmpty():
        return series, None
    return series.join(large_yards, "sensor_set_id", "left_anti"), series.join(
        large_yards, "sensor_set_id"
    )
