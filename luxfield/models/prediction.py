"""Predict a sensor's daytime level from weather data.

The rate at which radiation converts to measured light depends on shading at that time of day. The model
stores this rate per sensor and quarter-hour slot, shrunk towards the sensor's overall rate for slots with
little observed radiation. It has one row per sensor, so training is an aggregation and scoring is a join.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    map_from_entries,
    struct,
    transform_values,
    try_divide,
    try_element_at,
    when,
)

from luxfield.functions.times import (
    HOUR_SECONDS,
    QUARTER_HOUR_SECONDS,
    timestamp_lit,
    plus_seconds,
    seconds_between,
    slot_of_day,
)
from luxfield.operators.charts import LEVEL_COLUMN, sum_levels
from luxfield.operators.exposure import join_daytime_weather

MODEL_SCHEMA = (
    "sensor_id string, mean_level double, overall_rate double, rates map<int, double>"
)
MIN_TRAINING_PAIRS = 100

# Weight of the prior (the overall rate) in each slot's rate, in W/m^2 of observed radiation.
PRIOR_RADIATION = 50


def with_next_radiation(hourly_weather: DataFrame) -> DataFrame:
    """Pair each hour's radiation with the next hour's, falling back to the current value if that is missing."""
    join_keys = ["sensor_set_id", "weather_time"]
    next_hour = hourly_weather.select(
        "sensor_set_id",
        plus_seconds("weather_time", -HOUR_SECONDS).alias("weather_time"),
        col("shortwave_radiation").alias("next_radiation"),
    )
    next_radiation = coalesce("next_radiation", "shortwave_radiation").alias(
        "next_radiation"
    )
    return hourly_weather.join(next_hour, join_keys, "left").select(
        *join_keys, "shortwave_radiation", next_radiation
    )


def quarter_hour_radiation() -> Column:
    """Linearly interpolate hourly radiation at the midpoint of a document's quarter hour."""
    fraction = (
        seconds_between("weather_time", "observation_minute") + QUARTER_HOUR_SECONDS / 2
    ) / HOUR_SECONDS
    radiation = (
        col("shortwave_radiation") * (1 - fraction) + col("next_radiation") * fraction
    )
    return when(radiation < 0, 0.0).otherwise(radiation)


def _build_examples(docs: DataFrame, hourly_weather: DataFrame) -> DataFrame:
    return join_daytime_weather(docs, with_next_radiation(hourly_weather)).select(
        "sensor_id",
        "observation_minute",
        col(LEVEL_COLUMN).alias("actual_level"),
        slot_of_day("observation_minute", QUARTER_HOUR_SECONDS).alias("slot"),
        quarter_hour_radiation().alias("radiation"),
    )


def train(docs: DataFrame, hourly_weather: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit the model for every sensor with enough daytime levels before ``cutoff``."""
    # Integer sums are independent of row order, which keeps training deterministic.
    milliwatts = ceil(col("radiation") * 1000)
    slot_totals = (
        _build_examples(
            docs.filter(col("observation_minute") < timestamp_lit(cutoff)),
            hourly_weather,
        )
        .groupBy("sensor_id", "slot")
        .agg(
            count("*").alias("pairs"),
            sum_levels("actual_level").alias("lux"),
            F.sum(milliwatts).alias("milliwatts"),
        )
    )

    def compute_smoothed_rate(_: Column, totals: Column) -> Column:
        lux = totals["lux"] + PRIOR_RADIATION * col("overall_rate")
        return lux / (totals["milliwatts"] / 1000 + PRIOR_RADIATION)

    return (
        slot_totals.groupBy("sensor_id")
        .agg(
            F.sum("pairs").alias("pairs"),
            (F.sum("lux") / F.sum("pairs")).alias("mean_level"),
            coalesce(
                try_divide(F.sum("lux"), F.sum("milliwatts") / 1000), lit(0.0)
            ).alias("overall_rate"),
            map_from_entries(
                collect_list(struct("slot", struct("lux", "milliwatts")))
            ).alias("seen"),
        )
        .filter(col("pairs") >= MIN_TRAINING_PAIRS)
        .select(
            "sensor_id",
            "mean_level",
            "overall_rate",
            transform_values("seen", compute_smoothed_rate).alias("rates"),
        )
    )


def save_model(model: DataFrame, path: str) -> None:
    """Write the model as Parquet to a new directory."""
    model.write.parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Load a saved model for scoring."""
    return spark.read.schema(MODEL_SCHEMA).parquet(path)


def score(
    model: DataFrame, docs: DataFrame, hourly_weather: DataFrame, since: datetime
) -> DataFrame:
    """Return actual, predicted and baseline levels for modelled sensors' daytime documents at or after ``since``."""
    predicted = col("radiation") * coalesce(
        try_element_at("rates", "slot"), "overall_rate"
    )
    return (
        _build_examples(
            docs.filter(col("observation_minute") >= timestamp_lit(since)),
            hourly_weather,
        )
        .join(model, "sensor_id")
        .select(
            "sensor_id",
            "observation_minute",
            "actual_level",
            greatest(predicted, lit(0.0)).alias("predicted_level"),
            col("mean_level").alias("baseline_level"),
        )
    )


def errors(predictions: DataFrame) -> DataFrame:
    """Return one row with the mean absolute error of the model and the baseline (each sensor's training mean)."""
    return predictions.agg(
        count("*").alias("pairs"),
        avg(F.abs(col("predicted_level") - col("actual_level"))).alias("model_error"),
        avg(F.abs(col("baseline_level") - col("actual_level"))).alias("baseline_error"),
    )
