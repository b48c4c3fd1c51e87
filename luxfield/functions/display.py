"""Number formatting for the dashboard. Nulls propagate unless replaced with ``fill_not_available``."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    concat,
    floor,
    lit,
    pmod,
    timestamp_seconds,
)

from luxfield.functions.times import DAY_SECONDS, format_utc_time

NOT_AVAILABLE = "N/A"

# Enough optional decimal places to represent the smallest double.
_FULL_PRECISION_FORMAT = "0." + "#" * 340


def fill_not_available(text: Column) -> Column:
    """Replace nulls in ``text`` with the ``N/A`` placeholder."""
    return coalesce(text, lit(NOT_AVAILABLE))


def _format_number(number: Column, pattern: str, suffix: str) -> Column:
    # Adding zero normalizes -0.0 to 0.0.
    return concat(
        call_function("format_number", number + 0.0, lit(pattern)), lit(suffix)
    )


def one_decimal(number: Column, suffix: str = "") -> Column:
    """Format a number to one decimal place, rounding half away from zero, e.g. ``0.4 mm``."""
    return _format_number(F.round(number, 1), "0.0", suffix)


def plain_number(number: Column, suffix: str = "") -> Column:
    """Format a number without an exponent, thousands separators or trailing zeros, e.g. ``12000`` or ``0.245``."""
    return _format_number(number, _FULL_PRECISION_FORMAT, suffix)


def both_temperatures(celsius: Column) -> Column:
    """Like ``71.6 °F (22.0 °C)``. Decimal arithmetic keeps exact halves such as 32.45 from slipping."""
    fahrenheit_decimal = celsius.try_cast("decimal(33,18)") * lit(Decimal("1.8")) + 32
    fahrenheit = coalesce(fahrenheit_decimal.cast("double"), celsius * 1.8 + 32)
    return concat(one_decimal(fahrenheit, " °F ("), one_decimal(celsius, " °C)"))


def clock_duration(seconds: Column) -> Column:
    """Format seconds as ``HH:mm:ss``, dropping fractional seconds and wrapping at 24 hours."""
    return format_utc_time(
        timestamp_seconds(floor(pmod(seconds, lit(DAY_SECONDS)))), "HH:mm:ss"
    )
