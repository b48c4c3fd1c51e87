"""Solar position calculation using the low-precision formulas from the Astronomical Almanac."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    asin,
    atan2,
    cos,
    degrees,
    lit,
    pmod,
    radians,
    sin,
    unix_seconds,
)

from luxfield.functions.times import DAY_SECONDS

# Noon on 2000-01-01, in days since the Unix epoch.
J2000 = 10_957.5

# Each pair is (angle at J2000 in degrees, rate in degrees per day).
MEAN_LONGITUDE = (280.460, 0.9856474)
MEAN_ANOMALY = (357.528, 0.9856003)
OBLIQUITY = (23.439, -0.0000004)
SIDEREAL_TIME = (280.46061837, 360.98564736629)

# First and second harmonic coefficients, in degrees, that correct the mean longitude for orbital eccentricity.
EQUATION_OF_CENTRE_COEFFS = (1.915, 0.020)


def sun_position(
    time: Column, latitude: Column, longitude: Column
) -> dict[str, Column]:
    """Compute the solar ``elevation`` above the horizon and ``azimuth`` clockwise from north, in degrees."""
    days_since_j2000 = unix_seconds(time) / DAY_SECONDS - J2000
    mean_longitude, anomaly, obliquity, sidereal_time = (
        radians(base_angle + rate * days_since_j2000)
        for base_angle, rate in (MEAN_LONGITUDE, MEAN_ANOMALY, OBLIQUITY, SIDEREAL_TIME)
    )
    ecliptic_longitude = mean_longitude + radians(
        EQUATION_OF_CENTRE_COEFFS[0] * sin(anomaly)
        + EQUATION_OF_CENTRE_COEFFS[1] * sin(2 * anomaly)
    )
    declination = asin(sin(obliquity) * sin(ecliptic_longitude))
    hour_angle = (
        sidereal_time
        + radians(longitude)
        - atan2(cos(obliquity) * sin(ecliptic_longitude), cos(ecliptic_longitude))
    )

    latitude_rad = radians(latitude)
    meridian_component = cos(declination) * cos(hour_angle)
    up = sin(latitude_rad) * sin(declination) + cos(latitude_rad) * meridian_component
    north = (
        cos(latitude_rad) * sin(declination) - sin(latitude_rad) * meridian_component
    )
    east = -cos(declination) * sin(hour_angle)
    return {
        "elevation": degrees(asin(up)),
        "azimuth": pmod(degrees(atan2(east, north)), lit(360)),
    }
