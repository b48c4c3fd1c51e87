"""Jobs that train models and persist the results."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from luxfield.models import prediction
from luxfield.models.profiles import cluster_profiles, compute_day_profiles
from luxfield.session import materialize
from luxfield.sources.table import Table


def train_and_evaluate(
    docs: DataFrame, hourly_weather: DataFrame, cutoff: datetime, output_dir: str
) -> DataFrame:
    """Train on levels before ``cutoff`` and return the saved model's predictions for the holdout period.

    Writes the model to ``<output_dir>/model``, and the model and baseline error metrics to ``<output_dir>/errors``.
    """
    prediction.save_model(
        prediction.train(docs, hourly_weather, cutoff), f"{output_dir}/model"
    )
    model = prediction.load_model(docs.sparkSession, f"{output_dir}/model")
    predictions_df = materialize(prediction.score(model, docs, hourly_weather, cutoff))
    prediction.errors(predictions_df).write.json(
        f"{output_dir}/errors", ignoreNullFields=False
    )
    return predictions_df.drop("baseline_level")


def cluster_sensors(
    docs: DataFrame, sensor_sets: DataFrame, mean_profiles: Table
) -> DataFrame:
    """Save each cluster's mean daily profile and return the sensors' cluster assignments."""
    assignments_df, centroids_df = cluster_profiles(
        compute_day_profiles(docs, sensor_sets)
    )
    mean_profiles.overwrite(centroids_df)
    return assignments_df
