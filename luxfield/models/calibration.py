"""Estimate each sensor's gain relative to its yard.

A simple ratio of means is biased by outages: a sensor with no morning readings appears brighter. Levels are
therefore modelled as gain times frame brightness and fitted by least squares in log space. Eliminating the
brightness terms leaves one linear equation per sensor, ``L g = b``. Both sides sum a sensor's deviations
from the frame means: log gains on the left, log levels on the right.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    exp,
    lit,
    log,
    try_divide,
    when,
)

from luxfield.functions.matrices import label_connected_components
from luxfield.models.yards import (
    SENSOR_KEYS,
    DEFAULT_TILE_LIMITS,
    TileLimits,
    build_daylight_series,
    split_by_size,
)
from luxfield.operators.charts import FRAME_KEYS
from luxfield.operators.components import connected_components
from luxfield.operators.joins import join_summary
from luxfield.operators.tiles import Tile, apply_per_tile, unpack_levels
from luxfield.session import IterationCheckpoint, materialize

# Convergence threshold: the maximum error in any log gain, holding the others fixed.
TOLERANCE = 1e-11
MAX_ITERATIONS = 10_000


def _solve_yard_gains(tile: Tile) -> dict:
    frame_idx, sensor_idx = tile.frame, tile.sensor
    frame_sizes = np.bincount(frame_idx)
    log_levels = np.log(tile.level)
    deviations = np.bincount(
        sensor_idx,
        log_levels - (np.bincount(frame_idx, log_levels) / frame_sizes)[frame_idx],
    )
    overlap = sum(
        weights.T @ weights
        for weights in tile.matrix_parts(frame_sizes[frame_idx] ** -0.5)
    )
    roots = label_connected_components(overlap > 0)
    # Adding each connected component's sum of log gains to its equations constrains that sum to zero.
    coefficients = (
        np.diag(np.bincount(sensor_idx)) - overlap + np.equal.outer(roots, roots)
    )
    return {
        "sensor_id": tile.sensors,
        "doc_count": np.bincount(
            sensor_idx[frame_sizes[frame_idx] > 1], minlength=len(tile.sensors)
        ),
        "gain": np.exp(np.linalg.solve(coefficients, deviations)),
    }


def _sum_deviations(df: DataFrame, value_col: str, output_col: str) -> DataFrame:
    """Return each sensor's ``doc_count`` and the summed deviations of ``value_col`` from its frame means."""
    frame_means = df.groupBy(*FRAME_KEYS).agg(avg(value_col).alias("frame_mean"))
    deviation = col(value_col) - col("frame_mean")
    by_sensor = join_summary(df, frame_means, FRAME_KEYS).groupBy(*SENSOR_KEYS)
    return by_sensor.agg(
        count("*").alias("doc_count"), F.sum(deviation).alias(output_col)
    )


def _solve_iteratively(shared_levels: DataFrame) -> DataFrame:
    """Solve for all yards' log gains using preconditioned conjugate gradients with per-yard step sizes.

    Uses the variant of Chronopoulos and Gear (1989), which needs one reduction per iteration.
    """
    residual = col("residual")
    preconditioned_residual = col("probe")
    matvec = col("response")
    initial_values = {
        name: lit(0.0) for name in ("log_gain", "direction", "effect", "energy", "step")
    }
    state = _sum_deviations(
        shared_levels.withColumn("log", log("level")), "log", "residual"
    ).withColumns(initial_values)
    checkpoint = IterationCheckpoint()
    for _ in range(MAX_ITERATIONS):
        state = checkpoint.replace(
            state.withColumn("probe", residual / col("doc_count"))
        )
        unconverged = state.filter(F.abs(preconditioned_residual) > TOLERANCE).select(
            "sensor_set_id"
        )
        if unconverged.isEmpty():
            return state
        active_residuals = state.join(
            unconverged.distinct(), "sensor_set_id", "left_semi"
        ).select(*SENSOR_KEYS, "probe")
        active_levels = shared_levels.join(active_residuals, SENSOR_KEYS)
        matvec_df = _sum_deviations(active_levels, "probe", "response").drop(
            "doc_count"
        )
        state = checkpoint.replace(
            state.join(matvec_df, SENSOR_KEYS, "left").fillna({"response": 0.0})
        )
        yard_stats = state.groupBy("sensor_set_id").agg(
            F.sum(residual * preconditioned_residual).alias("new_energy"),
            F.sum(matvec * preconditioned_residual).alias("curvature"),
            (F.max(F.abs(preconditioned_residual)) > TOLERANCE).alias("unsettled"),
        )
        beta = coalesce(try_divide("new_energy", "energy"), lit(0.0))
        correction = coalesce(try_divide(beta * col("new_energy"), "step"), lit(0.0))
        step = when(
            col("unsettled"), col("new_energy") / (col("curvature") - correction)
        ).otherwise(0.0)
        direction = preconditioned_residual + beta * col("direction")
        direction_matvec = matvec + beta * col("effect")
        state = join_summary(state, yard_stats, ["sensor_set_id"]).select(
            *SENSOR_KEYS,
            "doc_count",
            (col("log_gain") + step * direction).alias("log_gain"),
            (residual - step * direction_matvec).alias("residual"),
            direction.alias("direction"),
            direction_matvec.alias("effect"),
            col("new_energy").alias("energy"),
            step.alias("step"),
        )
    raise RuntimeError(f"gains did not converge in {MAX_ITERATIONS} iterations")


def _solve_large_yard_gains(levels: DataFrame) -> DataFrame:
    anchors = (
        levels.groupBy(*FRAME_KEYS)
        .agg(F.min("sensor_id").alias("anchor"), count("*").alias("size"))
        .filter(col("size") > 1)
    )
    shared_levels = materialize(
        join_summary(levels, anchors, FRAME_KEYS).select(
            *SENSOR_KEYS, "frame_time", "level", "anchor"
        )
    )
    edges = shared_levels.select(*SENSOR_KEYS, "anchor").distinct()
    components = connected_components(edges, "sensor_set_id", "sensor_id", "anchor")
    log_gains = _solve_iteratively(shared_levels).join(components, SENSOR_KEYS)
    component_keys = ["sensor_set_id", "root"]
    component_means = log_gains.groupBy(*component_keys).agg(
        avg("log_gain").alias("centre")
    )
    gain = exp(col("log_gain") - col("centre"))
    return join_summary(log_gains, component_means, component_keys).select(
        *SENSOR_KEYS, "doc_count", gain.alias("gain")
    )


def estimate_sensor_gains(
    docs: DataFrame, limits: TileLimits = DEFAULT_TILE_LIMITS
) -> DataFrame:
    """Estimate the gain per set and sensor. Gains of sensors connected by shared frames multiply to one.

    Yards within ``limits`` are solved directly in one task each; larger yards use a distributed iterative solver.
    """
    small_yards, large_yards = split_by_size(
        materialize(build_daylight_series(docs)), limits
    )
    tile_gains = apply_per_tile(
        small_yards,
        [],
        _solve_yard_gains,
        "sensor_id string, doc_count long, gain double",
    )
    gains = tile_gains.filter(col("doc_count") > 0)
    return (
        gains
        if large_yards is None
        else gains.unionByName(_solve_large_yard_gains(unpack_levels(large_yards)))
    )
