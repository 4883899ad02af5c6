"""Expressions for stamps: 14-digit UTC timestamp strings in `yyyyMMddHHmmss` format.

Stamps are kept as strings because they sort and compare correctly in that form, and because index
files contain invalid dates (month 0, day 32) that must still be loaded in order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    day,
    floor,
    format_string,
    lit,
    lpad,
    month,
    pmod,
    try_make_timestamp,
    unix_seconds,
    when,
    year,
)

from halocline.functions.measurements import SECONDS_PER_DAY, utc_date

# A store's initial high-water mark, before anything has been loaded.
MIN_STAMP = "00000000000000"

# The 1-based start position and length of each field.
_PARTS = {
    "year": (1, 4),
    "month": (5, 2),
    "day": (7, 2),
    "hour": (9, 2),
    "minute": (11, 2),
    "second": (13, 2),
}


def is_stamp(text: Column) -> Column:
    """Check that a string is exactly 14 ASCII digits."""
    return text.rlike(r"\A[0-9]{14}\z")


def parts(stamp: Column) -> dict[str, Column]:
    """Split a stamp into six named integer fields, without calendar validation."""
    return {name: stamp.substr(*span).try_cast("int") for name, span in _PARTS.items()}


def to_time(stamp: Column) -> Column:
    """Parse a stamp into a timestamp, or null if it is not a valid 14-digit date and time."""
    # Spark's own validation would accept year 0 and leap seconds.
    is_well_formed = stamp.rlike(r"\A(?!0000)[0-9]{12}[0-5][0-9]\z")
    return when(is_well_formed, try_make_timestamp(*parts(stamp).values(), lit("UTC")))


def from_timestamp(timestamp: Column) -> Column:
    """Format a timestamp as a stamp."""
    date = utc_date(timestamp)
    seconds = pmod(unix_seconds(timestamp), lit(SECONDS_PER_DAY))
    time_parts = floor(seconds / 3600), floor(seconds / 60) % 60, seconds % 60
    date_parts = year(date), month(date), day(date)
    return format_string("%04d%02d%02d%02d%02d%02d", *date_parts, *time_parts)


def compare(left: Column, right: Column) -> Column:
    """Return -1, 0 or 1 if `left` is earlier than, equal to or later than `right`, respectively."""
    return when(left < right, -1).when(left == right, 0).when(left > right, 1)


def max_stamp(stamp: Column) -> Column:
    """Aggregate to the maximum stamp, or null if there are none. Inputs must be 14 digits.

    Comparing stamps as numbers lets Spark use a hash aggregate instead of a sort aggregate.
    """
    return _from_number(F.max(stamp.try_cast("bigint")))


def min_stamp(stamp: Column) -> Column:
    """Aggregate to the minimum stamp, or null if there are none. Inputs must be 14 digits."""
    return _from_number(F.min(stamp.try_cast("bigint")))


def _from_number(number: Column) -> Column:
    return lpad(number.cast("string"), len(MIN_STAMP), "0")
