"""Single-pass aggregations of the readings table whose shuffle size does not grow with the number of readings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    explode,
    isnotnull,
    lit,
    percentile_approx,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    xxhash64,
)

from luxfield.functions.times import (
    DAY_SECONDS,
    HOUR_SECONDS,
    MINUTE_SECONDS,
    floor_time,
    utc_date,
)

HOUR_KEYS = ("sensor_set_id", "hour_start")
QUANTILES = {"p10": 0.10, "p50": 0.50, "p90": 0.90, "p99": 0.99}


def estimate_light_quantiles(
    readings: DataFrame, rank_error: float = 0.002
) -> DataFrame:
    """Estimate light intensity quantiles per set and UTC day, with a relative rank error of at most ``rank_error``."""
    estimates = percentile_approx(
        "light_intensity", list(QUANTILES.values()), round(1 / rank_error)
    )
    return readings.groupBy(
        "sensor_set_id", utc_date("reading_time").alias("reading_date")
    ).agg(
        count("*").alias("reading_count"),
        *(estimates[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def active_sensors(readings: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate the number of distinct sensors and sensor-minutes per UTC hour and day.

    Theta sketches are built once per hour and merged into days. They are exact up to ``2**sketch_bits``
    distinct values, have under 1% error beyond that, and are unaffected by row order or duplicates.
    """
    sketch_inputs = {
        "active_sensors": xxhash64("sensor_id"),
        "sensor_minutes": xxhash64(
            "sensor_id", floor_time("reading_time", MINUTE_SECONDS)
        ),
    }
    hourly_sketches = readings.groupBy(
        floor_time("reading_time", HOUR_SECONDS).alias("hour")
    ).agg(
        count("*").alias("reading_count"),
        *(
            theta_sketch_agg(value, sketch_bits).alias(name)
            for name, value in sketch_inputs.items()
        ),
    )
    periods = create_map(
        lit("hour"), "hour", lit("day"), floor_time("hour", DAY_SECONDS)
    )
    return (
        hourly_sketches.select("*", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            F.sum("reading_count").alias("reading_count"),
            *(
                theta_sketch_estimate(theta_union_agg(name, sketch_bits)).alias(name)
                for name in sketch_inputs
            ),
        )
    )


def find_heavy_hitters(readings: DataFrame, share: float = 0.01) -> DataFrame:
    """Return the sensor ids that account for more than ``share`` of all rows.

    Partial aggregation shuffles only one row per sensor and task, so exact counts are cheap enough to use.
    """
    counts = readings.groupBy("sensor_id").agg(count("*").alias("estimated_rows"))
    total = readings.agg(count("*")).scalar()
    return counts.withColumn("total_rows", total).filter(
        col("estimated_rows") > share * col("total_rows")
    )


def to_hourly_partials(readings: DataFrame) -> DataFrame:
    """Convert each reading that has a set id into a single-sample partial aggregate for ``merge_hourly_partials``."""
    return readings.filter(isnotnull("sensor_set_id")).select(
        "sensor_set_id",
        floor_time("reading_time", HOUR_SECONDS).alias("hour_start"),
        lit(1).alias("reading_count"),
        col("light_intensity").alias("total_intensity"),
        col("light_intensity").alias("max_intensity"),
    )


def merge_hourly_partials(partials: DataFrame) -> DataFrame:
    """Merge partial aggregates into count, sum, mean and max per set and UTC hour. The output can be merged again."""
    return (
        partials.groupBy(*HOUR_KEYS)
        .agg(
            F.sum("reading_count").alias("reading_count"),
            F.sum("total_intensity").alias("total_intensity"),
            F.max("max_intensity").alias("max_intensity"),
        )
        .withColumn("mean_intensity", col("total_intensity") / col("reading_count"))
    )
