"""Parse topic deliveries into wide, strictly typed readings. This is the first stage of the live pipeline."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    desc_nulls_last,
    exists,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sha2,
    struct,
    to_json,
    try_variant_get,
    when,
)
from pyspark.sql.types import DataType

from luxfield import schemas
from luxfield.functions import json_values as J
from luxfield.functions.times import parse_iso
from luxfield.operators.keyed import any_of, first_per_key
from luxfield.operators.messages import decode_deliveries
from luxfield.operators.projections import with_columns_evaluated_once

HISTORY_KEYS = ("sensor_id", "reading_time")

# Expected JSON keys and types of a reading. Optional keys may be omitted, but must match their type if provided.
REQUIRED_KEYS = {"sensor_id": schemas.TEXT, "timestamp": schemas.TEXT}
OPTIONAL_KEYS = {"sensor_set_id": schemas.TEXT, **schemas.METRICS}

_ELEMENT_FIELDS = J.JsonObjectAccessor("element", "_texts")


def deduplicate_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate by ``message_id``. Redelivered rows are identical, so any of them can be kept."""
    return deliveries.dropDuplicates(["message_id"])


def decode_distinct_messages(deliveries: DataFrame) -> DataFrame:
    """Deduplicate messages and add the decoded ``payload``."""
    return decode_deliveries(deduplicate_messages(deliveries))


def find_retried_messages(deliveries: DataFrame) -> DataFrame:
    """Find messages that a device resent under a new ID, which deduplicating by ``message_id`` cannot catch.

    Payloads without a sensor ID are flagged ``is_junk``, as they may come from different devices rather than
    from retries. Payloads are compared by hash to avoid shuffling them.
    """
    decoded = decode_deliveries(deliveries).filter(isnotnull("payload"))
    elements = J.read_json_elements(col("payload"))
    has_sensor_id = exists(
        elements,
        lambda element: try_variant_get(element, "$.sensor_id", "string") != "",
    )
    is_junk = (~has_sensor_id.eqNullSafe(True)).alias("is_junk")
    return (
        decoded.select(
            "message_id", "publish_time", sha2("payload", 256).alias("digest"), is_junk
        )
        .distinct()
        .groupBy("digest", "is_junk")
        .agg(
            F.min(struct("publish_time", "message_id"))["message_id"].alias(
                "first_message_id"
            ),
            F.min("publish_time").alias("first_sent"),
            F.max("publish_time").alias("last_sent"),
            (count("*") - 1).alias("retries"),
        )
        .filter(col("retries") > 0)
        .drop("digest")
    )


def explode_message_elements(messages: DataFrame) -> DataFrame:
    """Explode decoded messages into one row per JSON ``element``, treating a non-array as a single element.

    A message with no elements produces one row with a null ``element_index``. The ``decoded`` column
    indicates whether the payload was valid JSON.
    """
    parsed = messages.withColumn("elements", J.read_json_elements(col("payload")))
    return with_columns_evaluated_once(parsed, decoded=isnotnull("elements")).select(
        "message_id",
        "publish_time",
        "decoded",
        posexplode_outer("elements").alias("element_index", "element"),
    )


def _with_typed_values(
    elements: DataFrame, field_types: Mapping[str, DataType]
) -> DataFrame:
    """Add a typed column per key (null if missing or of the wrong type), plus ``has_status`` for JSON objects."""
    return with_columns_evaluated_once(
        elements.withColumn(
            _ELEMENT_FIELDS.texts,
            J.extract_fields_as_strings(col("element"), field_types),
        ),
        has_status=when(_ELEMENT_FIELDS.is_object(), _ELEMENT_FIELDS.has("status")),
        **{
            key: _ELEMENT_FIELDS.typed(key, data_type)
            for key, data_type in field_types.items()
        },
    )


def identify_senders(elements: DataFrame) -> DataFrame:
    """Add each element's IDs, ``status`` and ``has_status`` for monitoring, without a full ``validate_readings``."""
    keys = ("sensor_id", "sensor_set_id", "status")
    return _with_typed_values(elements, dict.fromkeys(keys, schemas.TEXT)).drop(
        _ELEMENT_FIELDS.texts
    )


def validate_readings(elements: DataFrame) -> DataFrame:
    """Validate each element, adding its typed values and a ``verdict``.

    The verdict is ``skipped`` if the sensor ID or timestamp is blank, ``error`` if a value has the wrong type
    or the timestamp cannot be parsed, and ``written`` if the reading is valid.
    """
    typed = _with_typed_values(elements, {**REQUIRED_KEYS, **OPTIONAL_KEYS})
    is_missing_required = any_of(map(_ELEMENT_FIELDS.is_blank, REQUIRED_KEYS))
    has_type_mismatch = any_of(
        isnull(key) & _ELEMENT_FIELDS.is_given(key)
        for key in ("sensor_id", *OPTIONAL_KEYS)
    )
    verdict = (
        when(is_missing_required, "skipped")
        .when(has_type_mismatch | isnull("reading_time"), "error")
        .otherwise("written")
    )
    return (
        with_columns_evaluated_once(typed, reading_time=parse_iso(col("timestamp")))
        .withColumn("verdict", when(isnotnull("element_index"), verdict))
        .drop(_ELEMENT_FIELDS.texts, "timestamp")
    )


def select_accepted_readings(validated: DataFrame) -> DataFrame:
    """Select valid readings using the history table's schema, plus an ``arrival`` struct."""
    return (
        validated.filter(col("verdict") == "written")
        .withColumn("ingestion_time", col("publish_time"))
        .select(
            *schemas.LIVE_READINGS.names,
            struct(*schemas.ARRIVAL.names).alias("arrival"),
        )
    )


def live_readings(deliveries: DataFrame) -> DataFrame:
    """Extract valid readings from raw topic deliveries.

    Redeliveries produce duplicate readings. Leaving deduplication to the keyed writes avoids shuffling all payloads.
    """
    return select_accepted_readings(
        validate_readings(explode_message_elements(decode_deliveries(deliveries)))
    )


def deduplicate_by_last_arrival(readings: DataFrame) -> DataFrame:
    """Keep the last row to arrive for each sensor and reading time. A null ``arrival`` is treated as the oldest."""
    return first_per_key(readings, HISTORY_KEYS, [desc_nulls_last("arrival")])


def message_outcomes(validated: DataFrame) -> DataFrame:
    """Count each message's elements by verdict, along with its status readings and pings."""
    verdict = col("verdict")
    return validated.groupBy("message_id", "publish_time", "decoded").agg(
        count_if(verdict == "written").alias("written"),
        count_if(verdict == "error").alias("errors"),
        count_if(verdict == "skipped").alias("skipped"),
        count_if("has_status").alias("status_readings"),
        count_if(~col("has_status")).alias("pings"),
    )


def failed_readings(validated: DataFrame) -> DataFrame:
    """Return undecodable messages and rejected elements as quarantine rows."""
    return validated.filter(~col("decoded") | (col("verdict") != "written")).select(
        col("message_id").alias("source_id"),
        col("publish_time").alias("arrived_at"),
        col("element_index").alias("position"),
        coalesce("verdict", lit("undecodable")).alias("reason"),
        to_json("element").alias("content"),
    )
