"""Deduplicate the append-only store into current profiles and fixes, the input of every analysis.

A profile is one cycle of a float, and the store has a row for each time it was loaded. The
*current* row has the greatest `date_update`, with ties broken by the greatest `record_id`.
A *fix* is a current profile with a valid time and position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from halocline.functions import geo, measurements
from halocline.operators.relational import keep_latest

PROFILE_KEY = ["platform_number", "cycle_number"]
VERSION_KEY = [*PROFILE_KEY, "date_update"]
_RECENCY_ORDER = ["date_update", "record_id"]


def get_current_profiles(
    records: DataFrame, *columns: str, **derived_cols: Column
) -> DataFrame:
    """Return the key of each current profile, with the requested and derived columns.

    Derived columns are computed before the only shuffle to avoid shuffling the arrays they reduce.
    """
    required_cols = dict.fromkeys([*PROFILE_KEY, *_RECENCY_ORDER, *columns])
    projected = records.select(
        *required_cols, *(expr.alias(name) for name, expr in derived_cols.items())
    )
    latest = keep_latest(projected, PROFILE_KEY, _RECENCY_ORDER)
    return latest.select(*dict.fromkeys([*PROFILE_KEY, *columns, *derived_cols]))


def has_position() -> Column:
    """Return whether a row's position is valid."""
    return geo.is_valid_position(col("latitude"), col("longitude"))


def is_located() -> Column:
    """Return whether a row's time and position are both valid."""
    return measurements.is_valid_time(col("juld")) & has_position()


def get_fixes(records: DataFrame, *columns: str, **derived_cols: Column) -> DataFrame:
    """Return the key, `juld`, `latitude` and `longitude` of each fix, plus any extra columns."""
    profiles = get_current_profiles(
        records, "juld", "latitude", "longitude", *columns, **derived_cols
    )
    return profiles.filter(is_located())


def observed_at() -> Column:
    """Return a row's observation timestamp, or null if its `juld` is invalid."""
    return measurements.observed_at(col("juld"))


def observed_on() -> Column:
    """Return a row's UTC observation date, or null if its `juld` is invalid."""
    return measurements.utc_date(observed_at())
