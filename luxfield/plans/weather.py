"""Weather pipeline queries: response ingestion, document export and dashboard formatting."""

from __future__ import annotations

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from luxfield.functions.times import timestamp_lit
from luxfield.jobs import exports
from luxfield.jobs.weather import GRAINS, import_weather
from luxfield.operators import documents, weather, weather_views
from luxfield.plans.workspace import AS_OF, Workspace
from luxfield.sources.catalog import Lake

DAILY_EXPORT_WATERMARK = datetime(2025, 3, 15, tzinfo=UTC)
HOURLY_EXPORT_WATERMARK = datetime(2025, 4, 1, tzinfo=UTC)
UPDATE_EXPORT_WATERMARK = datetime(2025, 4, 8, tzinfo=UTC)


def _import_grain(workspace: Workspace, grain: str) -> DataFrame:
    target_table = workspace.copy(f"{grain}_weather")
    import_weather(
        workspace.read_texts("weather_responses"),
        workspace.read("sensor_sets"),
        workspace.lake,
        [grain],
    )
    return target_table.read()


def import_daily_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily records from raw responses into the daily weather table and return the full table."""
    return _import_grain(Workspace(spark, data_dir), "daily")


def import_hourly_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert hourly records from raw responses into the hourly weather table and return the full table."""
    return _import_grain(Workspace(spark, data_dir), "hourly")


def weather_import_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Import daily and hourly weather into new tables and return the outcome for each response."""
    workspace = Workspace(spark, data_dir)
    import_weather(
        workspace.read_texts("weather_responses"),
        workspace.read("sensor_sets"),
        workspace.lake,
    )
    return workspace.lake.table("weather_outcomes").read()


def weather_gaps_to_refetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the date ranges where each sensor set's weather is incomplete and should be refetched."""
    workspace = Workspace(spark, data_dir)
    return weather.find_gaps_to_refetch(
        *workspace.read_all("sensor_sets", "daily_weather", "hourly_weather")
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much new responses revise stored hourly values, by metric and age, to size the refetch window."""
    workspace = Workspace(spark, data_dir)
    parsed_df = weather.parse_responses(
        workspace.read_texts("weather_responses"), workspace.read("sensor_sets")
    )
    return weather.compute_revision_stats(parsed_df, workspace.read("hourly_weather"))


def _export(
    workspace: Workspace,
    grains: tuple[str, ...],
    since: datetime,
    by_update: bool = False,
) -> Lake:
    for grain in grains:
        exports.weather_bookmark(workspace.lake, grain, by_update).store(
            since, 0, AS_OF
        )
    exports.export_weather(
        *workspace.read_all("daily_weather", "hourly_weather"),
        workspace.lake,
        AS_OF,
        grains,
        by_update,
    )
    return workspace.lake


def export_daily_weather_docs(
    spark: SparkSession, data_dir: str, since: datetime = DAILY_EXPORT_WATERMARK
) -> DataFrame:
    """Export daily weather for dates after ``since`` and return the documents."""
    return (
        _export(Workspace(spark, data_dir), ("daily",), since)
        .table("daily_weather_docs")
        .read()
    )


def export_hourly_weather_docs(
    spark: SparkSession, data_dir: str, since: datetime = HOURLY_EXPORT_WATERMARK
) -> DataFrame:
    """Export hourly weather for timestamps after ``since`` and return the documents."""
    return (
        _export(Workspace(spark, data_dir), ("hourly",), since)
        .table("hourly_weather_docs")
        .read()
    )


def export_weather_corrections(
    spark: SparkSession, data_dir: str, since: datetime = UPDATE_EXPORT_WATERMARK
) -> DataFrame:
    """Export all weather written after ``since``, flagging documents that an event-time watermark would miss."""
    lake = _export(Workspace(spark, data_dir), GRAINS, since, by_update=True)

    def read_exported_docs(grain: str) -> DataFrame:
        docs_table = lake.table(f"{grain}_weather_docs")
        period_col = col(docs_table.layout.time_column)
        return docs_table.read().select(
            lit(grain).alias("grain"),
            "doc_id",
            "sensor_set_id",
            period_col.alias("period_start"),
            "last_updated",
            (period_col < timestamp_lit(since)).alias("is_correction"),
        )

    return read_exported_docs("daily").unionByName(read_exported_docs("hourly"))


def weather_export_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Paginate all stored weather for export and report the rows a timestamp-only cursor would skip after each page."""
    return documents.weather_pages(
        *Workspace(spark, data_dir).read_all("daily_weather", "hourly_weather")
    )


def daily_weather_display(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Format daily weather for display in local time, Celsius and Fahrenheit, optionally filtered by set or date."""
    workspace = Workspace(spark, data_dir)
    daily_df = workspace.read("daily_weather", around=day)
    sensor_sets_df = workspace.read("sensor_sets")
    return weather_views.build_daily_view(daily_df, sensor_sets_df, sensor_set_id, day)


def hourly_weather_display(
    spark: SparkSession,
    data_dir: str,
    sensor_set_id: str | None = None,
    day: date | None = None,
) -> DataFrame:
    """Format hourly weather for display, optionally filtered by set or local day. A single day is sorted by time."""
    workspace = Workspace(spark, data_dir)
    hourly_df = workspace.read("hourly_weather", around=day)
    sensor_sets_df = workspace.read("sensor_sets")
    return weather_views.build_hourly_view(
        hourly_df, sensor_sets_df, sensor_set_id, day
    )
