"""Unit conversions. Temperatures are stored in Fahrenheit and wind speeds in miles per hour."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors from knots and metres per second to miles per hour.
MPH_PER_KNOT = 1.15077945
MPH_PER_METRE_PER_SECOND = 2.23694

# Substrings that identify a known wind speed unit.
WIND_UNIT_WORDS = ("knot", "m/s", "meter", "mph", "mile")


def celsius_to_fahrenheit(celsius: Column) -> Column:
    """Convert degrees Celsius to degrees Fahrenheit."""
    return celsius * 9.0 / 5.0 + 32.0


def fahrenheit_to_celsius(fahrenheit: Column) -> Column:
    """Convert degrees Fahrenheit to degrees Celsius."""
    return (fahrenheit - 32.0) * 5.0 / 9.0


def mph_per_unit(units: Column) -> Column:
    """Return the factor that converts a wind speed in ``units`` to miles per hour.

    The feed usually omits the unit, which implies miles per hour, so unknown units default to 1.
    """
    units = F.lower(units)
    return (
        F.when(units.contains("knot"), MPH_PER_KNOT)
        .when(units.contains("m/s") | units.contains("meter"), MPH_PER_METRE_PER_SECOND)
        .otherwise(1.0)
    )
