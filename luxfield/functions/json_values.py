"""Strict, typed parsing of untrusted JSON using Spark's VARIANT type.

Unlike ``from_json``, a variant distinguishes a missing key from a null value, ``5`` from ``"5"``,
and a single invalid element from a malformed array.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    create_map,
    isnotnull,
    lit,
    octet_length,
    regexp_replace,
    schema_of_variant,
    substring,
    transform,
    try_parse_json,
    try_to_binary,
    try_validate_utf8,
    try_variant_get,
    when,
    xxhash64,
)
from pyspark.sql.types import DataType, IntegerType, StringType

_JSON_NUMBER = r"-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?"
_NUMERIC_TEXT = r"^[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\z"

# Matches Spark's string representation of objects, arrays, booleans and numbers.
_MAYBE_NON_STRING = r"^(?:[\[{]|(?:true|false|-?Infinity|-?[\d.]++(?:E[+-]?\d++)?)\z)"

# Maps the first three letters of a variant's SQL type to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "DEC": "number",
    "BIG": "number",
    "DOU": "number",
    "BOO": "boolean",
    "VOI": "null",
    "OBJ": "object",
    "ARR": "array",
}


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable so that Spark evaluates it only once."""
    return transform(array(value), func)[0]


def decode_base64_text(encoded: Column) -> Column:
    """Decode standard base64 to a UTF-8 string, returning null if either encoding is invalid."""
    padding = (
        when(encoded.endswith("=="), 2).when(encoded.endswith("="), 1).otherwise(0)
    )

    def validate_decoded(decoded: Column) -> Column:
        # Spark tolerates whitespace and missing padding, so compare lengths to detect both.
        is_standard = (octet_length(decoded) + padding) / 3 == octet_length(encoded) / 4
        return when(is_standard, try_validate_utf8(decoded.cast("string")))

    return _bind(try_to_binary(encoded, lit("base64")), validate_decoded)


def _parse_json_strict(text: Column, extract: Callable[[Column], Column]) -> Column:
    """Apply ``extract`` to a variant array whose first element is the parsed document; return null for invalid JSON.

    Spark's parser stops after the first value and ignores trailing content. To detect this, the input is parsed
    as ``[text, checksum]``: the checksum is the second element only if the text was exactly one JSON value.
    """
    checksum = xxhash64(text)
    wrapped = try_parse_json(
        concat(lit("["), text, lit(","), checksum.cast("string"), lit("]"))
    )
    return _bind(
        wrapped,
        lambda parsed: when(
            try_variant_get(parsed, "$[1]", "bigint") == checksum, extract(parsed)
        ),
    )


def read_json(text: Column, sql_type: str) -> Column:
    """Parse JSON as ``sql_type``, returning null if it is invalid or does not match the type."""
    return _parse_json_strict(
        text, lambda parsed: try_variant_get(parsed, "$[0]", sql_type)
    )


def read_json_elements(text: Column) -> Column:
    """Parse JSON into an array of variants, or null if invalid. A non-array value becomes a single-element array."""

    def extract_elements(parsed: Column) -> Column:
        singleton_array = array(try_variant_get(parsed, "$[0]", "variant"))
        return coalesce(
            try_variant_get(parsed, "$[0]", "array<variant>"), singleton_array
        )

    return _parse_json_strict(text, extract_elements)


def quote_numbers(text: Column, keys: Iterable[str]) -> Column:
    """Quote the numeric values of ``keys`` so that parsing preserves their formatting, e.g. ``3.70``."""
    key_pattern = "|".join(map(re.escape, keys))
    return regexp_replace(
        text, rf'("(?:{key_pattern})"\s*:\s*)({_JSON_NUMBER})', '$1"$2"'
    )


def may_contain_key(text: Column, key: str) -> Column:
    """Cheaply prefilter JSON for ``key``, literal or escaped. May give false positives but no false negatives."""
    return text.contains(f'"{key}"') | text.contains("\\u00")


def json_type(value: Column) -> Column:
    """Return the JSON type (string, number, boolean, null, object or array), or SQL null for a missing value."""
    type_map = create_map(*(lit(text) for pair in _JSON_TYPES.items() for text in pair))
    return type_map[substring(schema_of_variant(value), 1, 3)]


def holds_non_numbers(value: Column) -> Column:
    """Check whether a variant is an array with an element that is neither a number nor null."""
    return schema_of_variant(value).rlike("^ARRAY<(?!VOID|BIGINT|DOUBLE|DECIMAL)")


def extract_fields_as_strings(value: Column, keys: Iterable[str]) -> Column:
    """Extract ``keys`` into a struct of strings, with null for missing or null fields. Non-objects return null."""
    return try_variant_get(
        value, "$", f"struct<{', '.join(f'{key}: string' for key in keys)}>"
    )


@dataclass(frozen=True)
class JsonObjectAccessor:
    """Typed accessor for the JSON object in column ``variant``, with ``extract_fields_as_strings`` output in ``texts``.

    Variant lookups are slow, so the extracted strings are used where possible. The variant is queried
    only when different JSON types share the same string representation.
    """

    variant: str
    texts: str

    def _text(self, key: str) -> Column:
        return col(f"{self.texts}.{key}")

    def _value(self, key: str) -> Column:
        return try_variant_get(self.variant, f"$.{key}", "variant")

    def _has_type(self, key: str, sql_type: str) -> Column:
        return schema_of_variant(self._value(key)) == sql_type

    def is_object(self) -> Column:
        """Check whether the value is a JSON object."""
        return isnotnull(self.texts)

    def has(self, key: str) -> Column:
        """Check whether the key is present, even if its value is null."""
        return self._value(key).isNotNull()

    def is_given(self, key: str) -> Column:
        """Check whether the key is present with a non-null value."""
        return self._text(key).isNotNull()

    def is_blank(self, key: str) -> Column:
        """Check whether the value is missing, null or an empty string."""
        return ~self.is_given(key) | (self._text(key) == "")

    def string(self, key: str) -> Column:
        """Return the value if it is a JSON string, otherwise null."""
        text = self._text(key)
        return when(
            text.rlike(_MAYBE_NON_STRING), when(self._has_type(key, "STRING"), text)
        ).otherwise(text)

    def scalar(self, key: str) -> Column:
        """Return a JSON string, number or boolean as a string, or null for any other type."""
        text = self._text(key)
        maybe_nested = text.startswith("{") | text.startswith("[")
        return when(maybe_nested, when(self._has_type(key, "STRING"), text)).otherwise(
            text
        )

    def lenient_number(self, key: str) -> Column:
        """Parse a JSON number or numeric string as a finite double, returning null on failure."""
        text = self._text(key)
        number = text.try_cast("double")
        return when(text.rlike(_NUMERIC_TEXT) & (F.abs(number) < float("inf")), number)

    def typed(self, key: str, data_type: DataType) -> Column:
        """Return the value as a string, int or finite double if its JSON type matches ``data_type``, otherwise null."""
        if data_type == StringType():
            return self.string(key)
        if data_type == IntegerType():
            return when(
                self.is_given(key) & self._has_type(key, "BIGINT"),
                self._text(key).try_cast("int"),
            )
        return when(
            self.is_given(key) & ~self._has_type(key, "STRING"),
            self.lenient_number(key),
        )
