"""Prioritize sensors for maintenance by how anomalous they are relative to the rest of the fleet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    desc,
    element_at,
    greatest,
    isnotnull,
    lit,
    max_by,
    percentile_approx,
    sqrt,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from luxfield.functions.times import DAY_SECONDS, seconds_between, utc_date
from luxfield.operators.charts import LEVEL_COLUMN, sum_levels
from luxfield.operators.exposure import join_daytime_weather
from luxfield.operators.fleet import find_discharge_cycles, is_reboot
from luxfield.operators.ranking import with_row_number
from luxfield.session import materialize

# Maps each symptom to its metric, the unhealthy direction, and a minimum spread. The minimum
# prevents noise from causing false alarms when the fleet is very uniform.
SYMPTOMS = {
    "light_ignores_sun": ("sun_correlation", -1, 0.1),
    "light_too_dim": ("lux_per_watt", -1, 5.0),
    "battery_drains_fast": ("drain_per_day", 1, 2.0),
    "battery_low": ("battery_percent", -1, 10.0),
    "signal_weak": ("mean_wifi_dbm", -1, 3.0),
    "reboots_often": ("reboots_per_day", 1, 1.0),
}

# Minimum number of daytime levels and total discharge time needed for meaningful metrics.
MIN_DAYTIME_LEVELS = 20
MIN_DISCHARGE_DAYS = 0.25

# The interquartile range of a normal distribution, in standard deviations.
NORMAL_IQR = 1.349


def compute_health_metrics(
    docs: DataFrame, history: DataFrame, hourly_weather: DataFrame
) -> DataFrame:
    """Compute health metrics for each sensor in ``docs`` or ``history``. Metrics with insufficient data are null."""
    level = col(LEVEL_COLUMN)
    radiation = col("shortwave_radiation")
    # Correlation is undefined for a constant level. Treat it as zero, since a stuck sensor is what this detects.
    correlation = try_divide(
        covar_pop(level, radiation), stddev_pop(level) * stddev_pop(radiation)
    )
    light_metrics = (
        join_daytime_weather(docs, hourly_weather)
        .groupBy("sensor_id")
        .agg(
            count("*").alias("pairs"),
            when(stddev_pop(radiation) > 0, coalesce(correlation, lit(0.0))).alias(
                "sun_correlation"
            ),
            (sum_levels() / F.sum(radiation)).alias("lux_per_watt"),
        )
        .filter(col("pairs") >= MIN_DAYTIME_LEVELS)
    )
    discharge_days = F.sum(seconds_between("started_at", "ended_at")) / DAY_SECONDS
    percent_drained = F.sum(col("start_percent").cast("long") - col("end_percent"))
    drain_rate = when(
        discharge_days >= MIN_DISCHARGE_DAYS, percent_drained / discharge_days
    )
    battery_metrics = (
        find_discharge_cycles(history)
        .groupBy("sensor_id")
        .agg(drain_rate.alias("drain_per_day"))
    )
    observation_days = (
        datediff(utc_date(F.max("ingestion_time")), utc_date(F.min("ingestion_time")))
        + 1
    )
    device_metrics = history.groupBy("sensor_id").agg(
        max_by(
            "battery_percent", when(isnotnull("battery_percent"), col("reading_time"))
        ).alias("battery_percent"),
        avg("wifi_dbm").alias("mean_wifi_dbm"),
        (count_if(is_reboot()) / observation_days).alias("reboots_per_day"),
    )
    all_sensors = (
        docs.select("sensor_id").distinct().join(device_metrics, "sensor_id", "full")
    )
    metric_columns = [metric for metric, _, _ in SYMPTOMS.values()]
    return (
        all_sensors.join(light_metrics, "sensor_id", "left")
        .join(battery_metrics, "sensor_id", "left")
        .select("sensor_id", *metric_columns)
    )


def score_anomalies(metrics: DataFrame) -> DataFrame:
    """Rank sensors by ``anomaly_score`` and identify each sensor's ``main_symptom``.

    A symptom's severity is the robust z-score of its metric relative to the fleet median, measured in the
    unhealthy direction and floored at zero. The anomaly score is the L2 norm of the severities.
    """
    metrics = materialize(metrics)
    quartiles = (
        percentile_approx(metric, [0.25, 0.5, 0.75]).alias(metric)
        for metric, _, _ in SYMPTOMS.values()
    )
    fleet_quartiles = metrics.agg(struct(*quartiles)).scalar()

    def compute_severity(metric: str, direction: int, min_spread: float) -> Column:
        q1, median, q3 = (col(f"fleet.{metric}")[index] for index in range(3))
        spread = greatest((q3 - q1) / NORMAL_IQR, lit(min_spread))
        return greatest(
            direction * (col(metric).cast("double") - median) / spread, lit(0.0)
        )

    max_severity = array_max("severities")
    l2_norm = sqrt(aggregate("severities", lit(0.0), lambda acc, x: acc + x * x))
    symptom = element_at(
        lit(list(SYMPTOMS)), array_position("severities", max_severity).cast("int")
    )
    scored = (
        metrics.withColumn("fleet", fleet_quartiles)
        .withColumn(
            "severities",
            array(*(compute_severity(*rule) for rule in SYMPTOMS.values())),
        )
        .select(
            "sensor_id",
            F.round(l2_norm, 6).alias("anomaly_score"),
            when(max_severity > 0, symptom).alias("main_symptom"),
            *metrics.drop("sensor_id").columns,
        )
    )
    ranked = with_row_number(scored, [desc("anomaly_score"), "sensor_id"], "visit_rank")
    return ranked.select("visit_rank", *scored.columns)
