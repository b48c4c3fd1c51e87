"""Purge a sensor set from tables, including raw message payloads so that a rebuild cannot restore it."""

from __future__ import annotations

import json
import re
from itertools import compress

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_contains,
    arrow_udf,
    coalesce,
    col,
    lit,
    transform,
    try_variant_get,
    when,
)

from luxfield.functions import json_values as J
from luxfield.operators.projections import with_columns_evaluated_once

_ELEMENT_PREFIX_PATTERN = re.compile(r"\s*[\[,]\s*")


def _may_contain_set_id(payload: Column, sensor_set_id: str) -> Column:
    """Build a cheap prefilter that is false only if the JSON cannot contain the ID, either literally or escaped."""
    if sensor_set_id.startswith(("[", "{")):
        # An array or object cast to a string can match this ID regardless of its whitespace in the payload.
        return lit(True)
    return payload.contains(sensor_set_id) | payload.contains("\\")


def _element_keep_mask(payload: Column, sensor_set_id: str) -> Column:
    """Return a mask that is true for each ``payload`` element outside the sensor set, or null for invalid JSON."""
    elements = J.read_json_elements(payload)
    return transform(
        elements,
        lambda e: ~try_variant_get(e, "$.sensor_set_id", "string").eqNullSafe(
            sensor_set_id
        ),
    )


def _with_keep_mask(messages: DataFrame, sensor_set_id: str) -> DataFrame:
    """Add the keep mask ``_stays``, which is empty if the payload is invalid JSON or cannot contain the set ID."""
    payload = col("payload")
    candidate_payload = when(
        _may_contain_set_id(payload, sensor_set_id),
        J.quote_numbers(payload, ["sensor_set_id"]),
    )
    keep_mask = coalesce(_element_keep_mask(col("_suspect"), sensor_set_id), array())
    return with_columns_evaluated_once(
        messages.withColumn("_suspect", candidate_payload), _stays=keep_mask
    ).drop("_suspect")


def _filter_json_array(payload: str, stays: list[bool]) -> str:
    """Filter a JSON array by the boolean mask ``stays``.

    Elements are copied verbatim because reserializing them would alter numbers.
    """
    decoder, elements, end = json.JSONDecoder(), [], 0
    for _ in stays:
        start = _ELEMENT_PREFIX_PATTERN.match(payload, end).end()
        _, end = decoder.raw_decode(payload, start)
        elements.append(payload[start:end])
    return f"[{','.join(compress(elements, stays))}]"


def find_rows_to_purge(df: DataFrame, sensor_set_id: str) -> DataFrame:
    """Find the sensor set's rows, or the messages that contain its readings.

    ``is_mixed`` flags messages that also contain other elements.
    """
    if "payload" in df.columns:
        affected_messages = _with_keep_mask(df, sensor_set_id).filter(
            array_contains("_stays", False)
        )
        return affected_messages.withColumn(
            "is_mixed", array_contains("_stays", True)
        ).drop("_stays")
    return df.filter(col("sensor_set_id") == sensor_set_id).withColumn(
        "is_mixed", lit(False)
    )


def purge_set_rows(df: DataFrame, sensor_set_id: str) -> DataFrame:
    """Remove the sensor set's rows.

    For messages, remove only the set's readings from the payload and drop the message if that leaves it empty.
    """
    if "payload" not in df.columns:
        return df.filter(~col("sensor_set_id").eqNullSafe(sensor_set_id))

    @arrow_udf("string")
    def filter_payloads(payloads: pa.Array, stays: pa.Array) -> pa.Array:
        return pa.array(
            map(_filter_json_array, payloads.to_pylist(), stays.to_pylist()),
            pa.string(),
        )

    with_mask = _with_keep_mask(df, sensor_set_id)
    has_purged, has_retained = (
        array_contains("_stays", value) for value in (False, True)
    )
    rewritten = with_mask.filter(has_purged & has_retained).withColumn(
        "payload", filter_payloads("payload", "_stays")
    )
    return with_mask.filter(~has_purged).unionByName(rewritten).drop("_stays")
