"""Device health and data quality queries."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from luxfield.models import anomalies
from luxfield.operators import fleet, quality, traffic
from luxfield.plans.workspace import AS_OF, Workspace


def unregistered_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find senders whose sensor or set is unregistered or does not match the device registry."""
    workspace = Workspace(spark, data_dir)
    return quality.find_unregistered_senders(
        *workspace.read_all("light_readings", "sensors", "sensor_sets")
    )


def reporting_gaps(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Find gaps longer than 15 minutes in each sensor's readings, including gaps still open at ``now``."""
    return quality.find_reporting_gaps(
        Workspace(spark, data_dir).read("light_readings"), now
    )


def ingestion_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ingestion lag per sensor set and day."""
    return quality.compute_ingestion_lag(
        Workspace(spark, data_dir).read("light_readings")
    )


def stage_freshness(
    spark: SparkSession, data_dir: str, now: datetime = AS_OF
) -> DataFrame:
    """Compute each set's lag in the reading, minute and level tables to identify the job causing a stale chart."""
    tables = Workspace(spark, data_dir).read_all(
        "light_readings", "minute_readings", "level_docs"
    )
    return quality.compute_stage_freshness(*tables, now)


def sensor_daily_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute data coverage per registered sensor and local day."""
    return quality.compute_daily_coverage(
        *Workspace(spark, data_dir).read_all("level_docs", "sensors", "sensor_sets")
    )


def fill_minute_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample minute readings to a regular series, filling short gaps by linear interpolation."""
    return quality.fill_minute_gaps(Workspace(spark, data_dir).read("minute_readings"))


def stuck_sensor_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive identical values for each sensor."""
    return quality.stuck_runs(Workspace(spark, data_dir).read("light_readings"))


def light_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-sample spikes and flag those that downsampling would retain."""
    return quality.spikes(Workspace(spark, data_dir).read("light_readings"))


def approx_active_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of active sensors and covered sensor-minutes, per hour and per day."""
    return traffic.active_sensors(Workspace(spark, data_dir).read("light_readings"))


def approx_heavy_senders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter IDs in the readings table, such as a factory ID shared by many boards."""
    return traffic.find_heavy_hitters(Workspace(spark, data_dir).read("light_readings"))


def battery_discharge_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each battery's discharge cycles and estimate the days remaining in the current cycle."""
    return fleet.find_discharge_cycles(Workspace(spark, data_dir).read("live_readings"))


def firmware_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's firmware version history, with the reboot count for each period."""
    return fleet.find_firmware_periods(Workspace(spark, data_dir).read("live_readings"))


def sensor_set_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the periods each sensor spent in each yard, based on its reported sensor set."""
    return fleet.find_set_membership_periods(
        Workspace(spark, data_dir).read("level_docs")
    )


def fleet_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize inactivity, battery level and signal strength by board and antenna, with subtotals."""
    return fleet.fleet_health(
        *Workspace(spark, data_dir).read_all("sensors", "latest_state")
    )


def sensor_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank sensors for maintenance by anomalies in their light, battery, signal and reboot metrics."""
    tables = Workspace(spark, data_dir).read_all(
        "level_docs", "live_readings", "hourly_weather"
    )
    return anomalies.score_anomalies(anomalies.compute_health_metrics(*tables))
