"""Parse message payloads into typed light readings. This is the first stage of the warehouse pipeline."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    concat,
    count,
    explode,
    get,
    isnotnull,
    isnull,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract,
    to_json,
    try_variant_get,
    when,
)

from luxfield.functions import json_values as J
from luxfield.functions.times import parse_iso
from luxfield.operators.keyed import any_of
from luxfield.operators.projections import with_columns_evaluated_once

PASSED_VERDICTS = ("accepted", "wrapped")
READING_KEYS = ("sensor_id", "sensor_set_id", "timestamp", "light_intensity")
READING_COLUMNS = (
    "sensor_id",
    "reading_time",
    "light_intensity",
    "sensor_set_id",
    "ingestion_time",
)


def decode_deliveries(deliveries: DataFrame) -> DataFrame:
    """Decode ``payload_base64`` into a ``payload`` column, which is null if decoding fails."""
    return with_columns_evaluated_once(
        deliveries, payload=J.decode_base64_text(col("payload_base64"))
    )


def validate_payloads(request_bodies: DataFrame) -> DataFrame:
    """Validate the top-level JSON structure of request bodies without inspecting their elements.

    Adds ``verdict``, ``reading_count`` and ``payload_bytes``. A single object is wrapped in an array, so the
    ``payload`` of every valid row is a non-empty JSON array.
    """
    payload = col("payload")
    first_char = col("_opening")
    element_count = col("_size")
    verdict = (
        when(element_count.isNull() | (first_char == "n"), "invalid_json")
        .when(first_char == "{", "wrapped")
        .when(first_char != "[", "not_list_or_object")
        .when(element_count == 0, "empty_array")
        .otherwise("accepted")
    )
    parsed = with_columns_evaluated_once(
        request_bodies,
        _size=array_size(J.read_json_elements(payload)),
        _opening=regexp_extract(payload, r"^\s*+(.)", 1),
    )
    wrapped_payload = concat(lit("["), payload, lit("]"))
    validated = parsed.withColumns(
        {
            "payload_bytes": octet_length(payload).cast("long"),
            "verdict": verdict,
            "reading_count": when(verdict.isin(*PASSED_VERDICTS), element_count)
            .otherwise(0)
            .cast("long"),
            "payload": when(verdict == "wrapped", wrapped_payload).otherwise(payload),
        }
    )
    return validated.drop("_size", "_opening")


def explode_messages(messages: DataFrame) -> DataFrame:
    """Explode messages into one typed row per array element, with a ``reject_reason`` for invalid readings.

    A payload with no elements produces one rejected row with a null ``element_index``. Rejected rows retain
    their text in ``content``, so a single parse serves both the readings and the quarantine. ``is_garbled``
    flags rows whose timestamp or intensity is present but cannot be parsed.
    """
    fields = J.JsonObjectAccessor("element", "_texts")
    payload_with_quoted_ids = J.quote_numbers(
        col("payload"), ("sensor_id", "sensor_set_id")
    )
    parsed = messages.withColumn(
        "_elements", J.read_json(payload_with_quoted_ids, "array<variant>")
    )
    # Retain the payload only when it has no elements; otherwise the explode would copy it once per element.
    fallback_content = when(get("_elements", 0).isNull(), col("payload"))
    elements = with_columns_evaluated_once(parsed, _lone_text=fallback_content).select(
        "ingestion_time",
        "_lone_text",
        posexplode_outer("_elements").alias("element_index", "element"),
    )
    typed = with_columns_evaluated_once(
        elements.withColumn(
            "_texts", J.extract_fields_as_strings(col("element"), READING_KEYS)
        ),
        sensor_id=fields.scalar("sensor_id"),
        sensor_set_id=fields.scalar("sensor_set_id"),
        reading_time=parse_iso(col("_texts.timestamp")),
        light_intensity=fields.lenient_number("light_intensity"),
    )
    reject_reason = (
        when(isnull("element_index"), "no_elements")
        .when(~fields.is_object(), "not_object")
        .when(isnull("sensor_id"), "no_sensor")
        .when(isnull("reading_time"), "no_time")
        .when(isnull("light_intensity"), "no_intensity")
    )
    is_malformed = any_of(
        isnull(column) & fields.scalar(key).isNotNull()
        for key, column in (
            ("timestamp", "reading_time"),
            ("light_intensity", "light_intensity"),
        )
    )
    return typed.select(
        "element_index",
        *READING_COLUMNS,
        reject_reason.alias("reject_reason"),
        when(
            reject_reason.isNotNull(), coalesce("_lone_text", to_json("element"))
        ).alias("content"),
        is_malformed.alias("is_garbled"),
    )


def select_valid_readings(exploded: DataFrame) -> DataFrame:
    """Select the exploded elements that have a sensor ID, timestamp and light intensity."""
    return exploded.filter(isnull("reject_reason")).select(*READING_COLUMNS)


def rejected_readings(exploded: DataFrame) -> DataFrame:
    """Return rejected elements and payloads with no elements as quarantine rows."""
    return exploded.filter(isnotnull("reject_reason")).select(
        col("ingestion_time").alias("arrived_at"),
        col("element_index").alias("position"),
        col("reject_reason").alias("reason"),
        "content",
    )


def profile_fields(messages: DataFrame) -> DataFrame:
    """Return the occurrence count and first and last ingestion time for each top-level key and JSON type."""
    fields = try_variant_get("element", "$", "map<string, variant>")
    return (
        messages.select(
            "ingestion_time",
            explode(J.read_json_elements(col("payload"))).alias("element"),
        )
        .select("ingestion_time", explode(fields).alias("field_name", "value"))
        .groupBy("field_name", J.json_type(col("value")).alias("json_type"))
        .agg(
            count("*").alias("occurrences"),
            F.min("ingestion_time").alias("first_seen"),
            F.max("ingestion_time").alias("last_seen"),
        )
    )
