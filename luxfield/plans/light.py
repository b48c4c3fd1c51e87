"""Light exposure analysis and modelling queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from luxfield.jobs import models
from luxfield.models import calibration, imputation, zones
from luxfield.operators import exposure, traffic
from luxfield.operators.joins import asof_join
from luxfield.plans.workspace import AS_OF, Workspace

TRAINING_CUTOFF = datetime(2025, 4, 5, tzinfo=UTC)


def daily_light_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sensor's light exposure and bright hours per local day, ranked within its yard."""
    return exposure.compute_daily_exposure(
        *Workspace(spark, data_dir).read_all("level_docs", "sensor_sets")
    )


def shade_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods when a sensor is shaded while its yard is bright, with the resulting light loss."""
    return exposure.shade_episodes(Workspace(spark, data_dir).read("level_docs"))


def shade_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each sensor's obstructed sky regions from the sun's position when the sensor is shaded."""
    return exposure.compute_shade_horizon(
        *Workspace(spark, data_dir).read_all("level_docs", "sensor_sets")
    )


def observed_daylight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each yard's observed daylight with the reported sunrise, sunset and sunshine duration."""
    workspace = Workspace(spark, data_dir)
    return exposure.compute_observed_daylight(
        *workspace.read_all("level_docs", "sensor_sets", "daily_weather")
    )


def light_by_cloud_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each yard's daytime light levels by cloud cover."""
    return exposure.aggregate_light_by_cloud_cover(
        *Workspace(spark, data_dir).read_all("level_docs", "hourly_weather")
    )


def fit_light_to_radiation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of light level on solar radiation for each sensor."""
    return exposure.fit_radiation_regressions(
        *Workspace(spark, data_dir).read_all("level_docs", "hourly_weather")
    )


def readings_asof_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """As-of join each reading to its sensor set's most recent hourly weather, with no lookback limit."""
    readings_df, hourly_df = Workspace(spark, data_dir).read_all(
        "light_readings", "hourly_weather"
    )
    samples_df = readings_df.select(
        "sensor_id", "sensor_set_id", "reading_time", "light_intensity"
    )
    weather_df = hourly_df.select(
        "sensor_set_id",
        "weather_time",
        "direct_radiation",
        "shortwave_radiation",
        "cloud_cover",
    )
    return asof_join(
        samples_df, weather_df, ["sensor_set_id"], "reading_time", "weather_time"
    )


def approx_light_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate light quantiles per yard and day, for colour scales that are robust to outliers."""
    return traffic.estimate_light_quantiles(
        Workspace(spark, data_dir).read("light_readings")
    )


def light_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each yard's sensors into zones with correlated light levels."""
    return zones.light_zones(Workspace(spark, data_dir).read("level_docs"))


def sensor_gain_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's gain relative to its yard, without bias from outages."""
    return calibration.estimate_sensor_gains(
        Workspace(spark, data_dir).read("level_docs")
    )


def predict_light_from_weather(
    spark: SparkSession, data_dir: str, cut: datetime = TRAINING_CUTOFF
) -> DataFrame:
    """Predict each sensor's daytime levels after ``cut`` from the weather, training on the data before it."""
    workspace = Workspace(spark, data_dir)
    return models.train_and_evaluate(
        *workspace.read_all("level_docs", "hourly_weather"),
        cut,
        workspace.lake.path("model"),
    )


def cluster_light_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster sensors by their time-of-day light profile and return the cluster assignments."""
    workspace = Workspace(spark, data_dir)
    return models.cluster_sensors(
        *workspace.read_all("level_docs", "sensor_sets"),
        workspace.lake.table("cluster_profiles"),
    )


def impute_outage_levels(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Return all light levels, imputing outages from neighbouring sensors, weather and time of day."""
    tables = Workspace(spark, data_dir).read_all(
        "level_docs", "sensors", "hourly_weather"
    )
    return imputation.impute_levels(*tables, now)
