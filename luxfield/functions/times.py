"""Timestamp utilities. All results are independent of the Spark session time zone."""

from __future__ import annotations

import re
from datetime import UTC, datetime, timedelta
from functools import cache
from zoneinfo import available_timezones

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_add,
    date_from_unix_date,
    floor,
    from_utc_timestamp,
    isnotnull,
    lit,
    pmod,
    regexp_replace,
    struct,
    timestamp_micros,
    timestamp_seconds,
    to_csv,
    to_utc_timestamp,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
MIN_READING_TIME = datetime(2000, 1, 1, tzinfo=UTC)
MICROS_PER_SECOND = 1_000_000

# Durations in seconds.
MINUTE_SECONDS = 60
QUARTER_HOUR_SECONDS = 900
HOUR_SECONDS = 3600
DAY_SECONDS = 86400

_FULL_ISO = r"^\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d+)?(?:Z|[+-]\d\d:\d\d)\z"
_ANY_ISO = (
    r"^(\d{4})-?(\d\d)-?(\d\d)"
    r"(?:[T ](\d\d)(?::?(\d\d)(?::?(\d\d)(?:[.,](\d+))?)?)?(Z|[+-]\d\d(?::?\d\d)?)?)?\z"
)


def wall_clock() -> datetime:
    """Return the current UTC time. Jobs take this as an argument so that runs are reproducible."""
    return datetime.now(UTC)


def as_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def from_micros(micros: int) -> datetime:
    """Convert microseconds since the Unix epoch to a UTC datetime."""
    return EPOCH + timedelta(microseconds=micros)


def timestamp_lit(dt: datetime) -> Column:
    """Convert ``dt`` to a timestamp literal."""
    return timestamp_micros(lit((as_utc(dt) - EPOCH) // timedelta(microseconds=1)))


def floor_time(time: Column | str, bucket_seconds: int) -> Column:
    """Round ``time`` down to the start of its UTC-aligned bucket of ``bucket_seconds``."""
    micros = unix_micros(time)
    return timestamp_micros(
        micros - pmod(micros, lit(bucket_seconds * MICROS_PER_SECOND))
    )


def plus_seconds(time: Column | str, seconds: Column | int) -> Column:
    """Add whole elapsed seconds to ``time``, unaffected by DST or other UTC offset changes."""
    return timestamp_micros(
        unix_micros(time) + lit(seconds).cast("long") * MICROS_PER_SECOND
    )


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in fractional seconds."""
    return (unix_micros(end) - unix_micros(start)) / MICROS_PER_SECOND


def slot_of_day(time: Column | str, bucket_seconds: int) -> Column:
    """Return the zero-based index of the bucket containing ``time`` within its UTC day."""
    return (pmod(unix_seconds(time), lit(DAY_SECONDS)) / bucket_seconds).cast("int")


def utc_date(time: Column | str) -> Column:
    """Return the UTC calendar date of ``time``."""
    return date_from_unix_date(floor(unix_seconds(time) / DAY_SECONDS).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """Return the timestamp of 00:00 UTC on ``day``."""
    return timestamp_seconds(unix_date(day).cast("long") * DAY_SECONDS)


def format_utc_time(time: Column | str, pattern: str) -> Column:
    """Format ``time`` in UTC. ``pattern`` must not contain commas.

    Uses ``to_csv`` because it accepts an explicit time zone, whereas ``date_format`` always uses the session time zone.
    """
    return when(
        isnotnull(time),
        to_csv(struct(time), {"timestampFormat": pattern, "timeZone": "UTC"}),
    )


def iso_text(time: Column | str) -> Column:
    """Format ``time`` as ISO 8601 in UTC, e.g. ``2025-04-09T22:29:52``, with six-digit microseconds only if nonzero."""
    is_whole_second = unix_micros(time) % MICROS_PER_SECOND == 0
    pattern = "yyyy-MM-dd'T'HH:mm:ss"
    return when(is_whole_second, format_utc_time(time, pattern)).otherwise(
        format_utc_time(time, f"{pattern}.SSSSSS")
    )


def parse_iso(text: Column) -> Column:
    """Parse an ISO 8601 calendar date and time, assuming UTC if there is no offset. Invalid input returns null.

    A plain cast would also accept strings such as ``2025`` or ``12:30`` and interpret them in the session time zone.
    """
    normalized = regexp_replace(text, _ANY_ISO, "$1-$2-$3T$4:$5:$6.$7$8")
    zero_filled = regexp_replace(normalized, r"(?<=[T:])(?=[:.])", "00")
    with_offset = regexp_replace(zero_filled, r"\.\d*\z", "$0Z")
    return (
        when(text.rlike(_FULL_ISO), text)
        .when(text.rlike(_ANY_ISO), with_offset)
        .try_cast("timestamp")
    )


def parse_date(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-dd`` date, returning null for any other input."""
    return when(text.rlike(r"^\d{4}-\d\d-\d\d\z"), text).try_cast("date")


def parse_utc_minute(text: Column) -> Column:
    """Parse a strict ``yyyy-MM-ddTHH:mm`` timestamp as UTC, returning null for any other input."""
    is_well_formed = text.rlike(r"^\d{4}-\d\d-\d\dT\d\d:\d\d\z")
    return when(is_well_formed, concat(text, lit(":00Z"))).try_cast("timestamp")


def is_plausible_timestamp(time: Column | str, now: datetime) -> Column:
    """Check that a device timestamp is in range. Unset clocks start in 1970 and overflowed clocks in 2036."""
    micros = unix_micros(time)
    return micros.between(
        unix_micros(timestamp_lit(MIN_READING_TIME)),
        unix_micros(plus_seconds(timestamp_lit(now), DAY_SECONDS)),
    )


@cache
def _build_plain_zone_pattern() -> str:
    """Build a regex matching IANA time zone names without an area prefix, such as ``UTC`` and ``Japan``."""
    return "|".join(
        re.escape(name) for name in sorted(available_timezones()) if "/" not in name
    )


def usable_zone(name: Column) -> Column:
    """Return ``name`` if it is a valid IANA time zone, otherwise ``UTC``.

    Spark fails on unknown names but accepts offsets and abbreviations, interpreting ``BST`` as Bangladesh time.
    """
    is_resolvable = (
        concat(lit("2000-01-01 00:00:00 "), name).try_cast("timestamp").isNotNull()
    )
    is_iana = name.rlike(
        rf"^(?:{_build_plain_zone_pattern()}|(?!SystemV)[A-Za-z]+/[\w/+-]+)\z"
    )
    return when(is_iana & is_resolvable, name).otherwise("UTC")


def local_date(time: Column | str, zone: Column) -> Column:
    """Return the calendar date of ``time`` in ``zone``."""
    return utc_date(from_utc_timestamp(time, zone))


def format_local_time(time: Column | str, zone: Column, pattern: str) -> Column:
    """Format ``time`` as local time in ``zone``."""
    return format_utc_time(from_utc_timestamp(time, zone), pattern)


def local_day_bounds(day: Column | str, zone: Column) -> dict[str, Column]:
    """Return ``day_start`` (inclusive) and ``day_end`` (exclusive) for a date in ``zone``, 23 to 25 hours apart."""
    return {
        "day_start": to_utc_timestamp(utc_midnight(day), zone),
        "day_end": to_utc_timestamp(utc_midnight(date_add(day, 1)), zone),
    }
