"""Layouts of all managed tables, and a data lake that resolves them by name."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import ArrayType, StructType

from luxfield import schemas
from luxfield.operators.latest import FIELD_GROUPS
from luxfield.operators.live import HISTORY_KEYS
from luxfield.schemas import BOOLEAN, DOUBLE, INT, JSON, LONG, TEXT, TIME, columns
from luxfield.sources.bookmarks import Bookmark
from luxfield.sources.table import TableLayout, Table

_SENSOR_COLUMNS = ("sensor_id", "sensor_set_id")
_MINUTE_KEYS = ("sensor_id", "observation_minute")
_ELEMENT_KEYS = ("message_id", "element_index")
_DOC_SCHEMA = columns(doc_id=TEXT, sensor_set_id=TEXT)
_SIGNAL_SCHEMA = columns(
    message_id=LONG,
    element_index=INT,
    publish_time=TIME,
    sensor_id=TEXT,
    sensor_set_id=TEXT,
)
_FIRST_SAMPLE_SCHEMA = columns(
    sensor_id=TEXT,
    observation_minute=TIME,
    reading_time=TIME,
    ingestion_time=TIME,
    light_intensity=DOUBLE,
    sensor_set_id=TEXT,
)
_LIVE_READING_SCHEMA = columns(schemas.LIVE_READINGS, arrival=schemas.ARRIVAL)
_SESSION_SCHEMA = columns(session_start=TIME, session_end=TIME, event_count=LONG)
_SERIES_SCHEMA = columns(sensor_set_id=TEXT, sensor_id=TEXT)
_VALIDATED_PAYLOAD_SCHEMA = columns(
    schemas.RAW_MESSAGES, payload_bytes=LONG, verdict=TEXT, reading_count=LONG
)
_LATEST_STATE_LAYOUT = TableLayout(schemas.LATEST_STATE, keys=("sensor_id",))
_REJECTS_LAYOUT = TableLayout(schemas.REJECTS, keys=("source_id", "position", "reason"))

LAYOUTS = {
    # Manually maintained reference tables
    "sensors": TableLayout(schemas.SENSORS, keys=("sensor_id",)),
    "sensor_sets": TableLayout(schemas.SENSOR_SETS, keys=("sensor_set_id",)),
    # Ingestion
    "passed_bodies": TableLayout(_VALIDATED_PAYLOAD_SCHEMA),
    "refused_bodies": TableLayout(_VALIDATED_PAYLOAD_SCHEMA),
    "topic_messages": TableLayout(
        schemas.TOPIC_MESSAGES, "publish_time", keys=("message_id",)
    ),
    "rejected_deliveries": _REJECTS_LAYOUT,
    "raw_messages": TableLayout(
        columns(columns(message_id=LONG), schemas.RAW_MESSAGES),
        "ingestion_time",
        day_name="ingestion_date",
    ),
    # Warehouse pipeline (batch)
    "rejected_readings": _REJECTS_LAYOUT,
    "light_readings": TableLayout(schemas.LIGHT_READINGS, "reading_time"),
    "distinct_readings": TableLayout(
        columns(schemas.LIGHT_READINGS, copies=LONG, conflicting=BOOLEAN),
        "reading_time",
        cluster_by=("sensor_id",),
    ),
    "minute_readings": TableLayout(
        schemas.MINUTE_READINGS,
        "observation_minute",
        _MINUTE_KEYS,
        _SENSOR_COLUMNS,
        hourly=True,
    ),
    "minute_marks": TableLayout(
        columns(sensor_id=TEXT, observation_minute=TIME, as_of=TIME)
    ),
    "quarter_hours": TableLayout(
        columns(
            sensor_id=TEXT,
            sensor_set_id=TEXT,
            observation_minute=TIME,
            minute_count=LONG,
            smoothed_light_intensity=LONG,
        ),
        "observation_minute",
        (*_MINUTE_KEYS, "sensor_set_id"),
        hourly=True,
    ),
    "level_docs": TableLayout(
        columns(columns(doc_id=TEXT), schemas.LEVEL_DOCS, exported_at=TIME),
        "observation_minute",
        ("doc_id",),
        hourly=True,
    ),
    # Warehouse pipeline (streaming)
    "first_samples": TableLayout(
        _FIRST_SAMPLE_SCHEMA,
        "observation_minute",
        _MINUTE_KEYS,
        _SENSOR_COLUMNS,
        hourly=True,
    ),
    "accepted_minutes": TableLayout(
        columns(_FIRST_SAMPLE_SCHEMA, accepted_rows=LONG),
        "observation_minute",
        _MINUTE_KEYS,
        _SENSOR_COLUMNS,
        hourly=True,
    ),
    "sensor_marks": TableLayout(columns(sensor_id=TEXT, run=TIME, mark=TIME)),
    "late_rows": TableLayout(columns(sensor_id=TEXT, run=TIME, dropped_rows=LONG)),
    "daily_sessions": TableLayout(
        columns(columns(sensor_id=TEXT), _SESSION_SCHEMA),
        "session_start",
        ("sensor_id",),
    ),
    "hourly_light": TableLayout(
        columns(
            sensor_set_id=TEXT,
            hour_start=TIME,
            reading_count=LONG,
            mean_intensity=DOUBLE,
            max_intensity=DOUBLE,
            shortwave_radiation=DOUBLE,
            cloud_cover=DOUBLE,
            total_intensity=DOUBLE,
        ),
        "hour_start",
        ("sensor_set_id", "hour_start"),
        hourly=True,
    ),
    # Live pipeline
    "live_readings": TableLayout(
        _LIVE_READING_SCHEMA,
        "reading_time",
        HISTORY_KEYS,
        cluster_by=("sensor_id",),
        hourly=True,
    ),
    "unstored_readings": TableLayout(_LIVE_READING_SCHEMA, "ingestion_time"),
    "latest_state": TableLayout(
        columns(
            schemas.LATEST_STATE,
            precedence=columns(**dict.fromkeys(FIELD_GROUPS, schemas.ARRIVAL)),
        ),
        keys=("sensor_id",),
    ),
    "latest_by_arrival": _LATEST_STATE_LAYOUT,
    "polled_state": _LATEST_STATE_LAYOUT,
    "published_state": TableLayout(
        columns(schemas.PUBLISHED_VALUES, is_current=BOOLEAN)
    ),
    "change_feed": TableLayout(
        columns(
            type=TEXT,
            sensor_set_id=TEXT,
            timestamp=TEXT,
            poll=LONG,
            readings=ArrayType(schemas.PUBLISHED_VALUES),
        ),
        file_format="json",
        writes_nulls=True,
    ),
    "failed_readings": _REJECTS_LAYOUT,
    "message_outcomes": TableLayout(
        columns(
            message_id=LONG,
            publish_time=TIME,
            decoded=BOOLEAN,
            written=LONG,
            errors=LONG,
            skipped=LONG,
            status_readings=LONG,
            pings=LONG,
        ),
        "publish_time",
        ("message_id",),
    ),
    "status_reports": TableLayout(
        columns(_SIGNAL_SCHEMA, status=TEXT, status_class=TEXT),
        "publish_time",
        _ELEMENT_KEYS,
        split_by="status_class",
    ),
    "outbox": TableLayout(
        columns(
            _SIGNAL_SCHEMA, status_class=TEXT, title=TEXT, body=TEXT, by_email=BOOLEAN
        ),
        "publish_time",
        _ELEMENT_KEYS,
    ),
    "action_log": TableLayout(
        columns(
            columns(severity=TEXT, message=TEXT, log_name=TEXT),
            _SIGNAL_SCHEMA,
            status=TEXT,
            data_point_count=LONG,
            data_payload=JSON,
        ),
        "publish_time",
        (*_ELEMENT_KEYS, "log_name"),
        cluster_by=("message_id",),
        file_format="json",
    ),
    # Monitoring
    "counted_messages": TableLayout(
        columns(message_id=LONG, publish_time=TIME), "publish_time", ("message_id",)
    ),
    "ping_metrics": TableLayout(
        columns(
            sensor_set_id=TEXT,
            sensor_id=TEXT,
            minute_start=TIME,
            ping_count=LONG,
            data_points=LONG,
        ),
        "minute_start",
        (*_SERIES_SCHEMA.names, "minute_start"),
        hourly=True,
    ),
    "ping_sessions": TableLayout(
        columns(_SERIES_SCHEMA, _SESSION_SCHEMA, next_start=TIME), "next_start"
    ),
    "absence_alerts": TableLayout(
        columns(_SERIES_SCHEMA, last_ping=TIME, fired_at=TIME, resolved_at=TIME),
        "resolved_at",
    ),
    "fired_alerts": TableLayout(
        columns(_SERIES_SCHEMA, last_ping=TIME, fired_at=TIME),
        "fired_at",
        (*_SERIES_SCHEMA.names, "fired_at"),
    ),
    # Weather pipeline
    "daily_weather": TableLayout(
        schemas.DAILY_WEATHER, "weather_date", ("weather_date", "sensor_set_id")
    ),
    "hourly_weather": TableLayout(
        schemas.HOURLY_WEATHER, "weather_time", ("weather_time", "sensor_set_id")
    ),
    "rejected_weather": _REJECTS_LAYOUT,
    "weather_outcomes": TableLayout(
        columns(
            response_id=LONG,
            sensor_set_id=TEXT,
            outcome=TEXT,
            daily_rows=LONG,
            hourly_rows=LONG,
        ),
        keys=("response_id",),
    ),
    "daily_weather_docs": TableLayout(
        columns(
            _DOC_SCHEMA,
            columns(day_start=TIME),
            schemas.DAILY_VALUES,
            schemas.WEATHER_ORIGIN,
        ),
        "day_start",
        ("doc_id",),
    ),
    "hourly_weather_docs": TableLayout(
        columns(
            _DOC_SCHEMA,
            columns(weather_time=TIME),
            schemas.HOURLY_VALUES,
            schemas.WEATHER_ORIGIN,
        ),
        "weather_time",
        ("doc_id",),
    ),
    # Models
    "cluster_profiles": TableLayout(
        columns(cluster_id=INT, mean_profile=ArrayType(DOUBLE))
    ),
}


def layout_for(name: str, schema: StructType) -> TableLayout:
    """Return the named table's layout with its schema replaced, or a default layout for an unknown name."""
    return replace(LAYOUTS.get(name, TableLayout(schema)), schema=schema)


class Lake:
    """A data lake root with one subdirectory per table, plus job bookmarks and streaming checkpoints."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._tables: dict[str, Table] = {}

    def path(self, name: str) -> str:
        """Return the path of ``name`` under the lake root."""
        return f"{self.root}/{name}"

    def table(self, name: str) -> Table:
        """Return the table registered under ``name`` in ``LAYOUTS``."""
        if name not in self._tables:
            self._tables[name] = Table(self.spark, self.path(name), LAYOUTS[name])
        return self._tables[name]

    def bookmark(self, job_name: str) -> Bookmark:
        """Return the bookmark that tracks an export job's progress."""
        return Bookmark(self.spark, self.path(f"bookmarks/{job_name}"))

    def checkpoint(self, job_name: str) -> str:
        """Return the checkpoint location of a streaming job."""
        return self.path(f"checkpoints/{job_name}")
