"""Validation rules for stored times and measurements, and values derived from profile arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    date_from_unix_date,
    floor,
    lit,
    size,
    timestamp_seconds,
    try_divide,
    unix_seconds,
    when,
)

# Fill values that the source files use for missing numbers and missing times.
FILL = 99999
TIME_FILL = 999999

# Inclusive ranges of pressure (decibar), temperature (degrees Celsius) and practical salinity.
VALID_RANGES = {
    "pres": (0.0, 12000.0),
    "temp": (-2.5, 40.0),
    "psal": (2.0, 41.0),
}

SECONDS_PER_DAY = 86400
DAYS_PER_YEAR = 365.25
# `juld` is days since 1950-01-01; this is its value on 1970-01-01.
_JULD_OF_UNIX_EPOCH = 7305


def is_valid(quantity: str, value: Column) -> Column:
    """Check that a value is in the quantity's valid range. Returns false for NaN, null for null."""
    return value.between(*VALID_RANGES[quantity])


def valid_or_null(quantity: str, value: Column) -> Column:
    """Return the value if it is valid, otherwise null."""
    return when(is_valid(quantity, value), value)


def valid_values(quantity: str, values: Column) -> Column:
    """Filter an array to its valid elements, preserving order."""
    return F.filter(values, lambda value: is_valid(quantity, value))


def max_pressure(pres: Column) -> Column:
    """Return a profile's maximum valid pressure, or null if it has none."""
    return array_max(valid_values("pres", pres))


def array_sum(values: Column) -> Column:
    """Return the sum of an array of doubles."""
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def array_mean(values: Column) -> Column:
    """Return the mean of an array of doubles, or null if it is empty."""
    return try_divide(array_sum(values), size(values))


def is_valid_time(juld: Column) -> Column:
    """Check that `juld` is a valid time: not a fill value, NaN or negative."""
    return (juld >= 0) & (juld < TIME_FILL)


def observed_at(juld: Column) -> Column:
    """Convert `juld` to a timestamp rounded to the nearest second, or null if it is invalid."""
    epoch_seconds = (
        floor(juld * SECONDS_PER_DAY + 0.5) - _JULD_OF_UNIX_EPOCH * SECONDS_PER_DAY
    )
    return when(is_valid_time(juld), timestamp_seconds(epoch_seconds))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC calendar date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )
