"""Validate index entries against field rules and the files they reference."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    when,
)

from halocline.functions import geo, measurements, stamps, text
from halocline.operators.file_contents import complete_files
from halocline.operators.relational import join_lookup
from halocline.sources.archive import Archive, read_listed_files
from halocline.sources.variables import first_profile, whole_variable

# Index files round coordinates to three decimal places.
_POSITION_TOLERANCE = 0.00055


def with_validation_warnings(entries: DataFrame) -> DataFrame:
    """Add a `doubts` array of non-fatal validation warnings to the entries of large indexes."""
    key = ["index_url", "file"]
    first_position = F.min("position").alias("first_at")
    file_counts = entries.groupBy(*key).agg(first_position, count("*").alias("n"))
    duplicates = file_counts.filter(col("n") > 1).drop("n")

    date = col("date")
    latitude = col("latitude")
    longitude = col("longitude")
    measured_at = col("measured")
    updated_at = col("updated")
    has_valid_position = geo.is_valid_position(
        text.parse_decimal(latitude), text.parse_decimal(longitude)
    )
    warnings = _matching_condition_names(
        {
            "unreal_update": updated_at.isNull(),
            "bad_date": (date != "") & measured_at.isNull(),
            "date_after_update": measured_at > updated_at,
            "bad_position": ~_is_true(
                has_valid_position | ((latitude == "") & (longitude == ""))
            ),
            "repeated_file": col("position") > col("first_at"),
        }
    )
    timestamps = {
        "measured": stamps.to_time(date),
        "updated": stamps.to_time(col("date_update")),
    }
    enriched = join_lookup(entries, duplicates, key, "left").withColumns(timestamps)
    return enriched.select(*entries.columns, warnings.alias("doubts"))


def find_file_mismatches(entries: DataFrame, archive: Archive) -> DataFrame:
    """Return one row per entry and `field` that does not match the file's first profile.

    Only complete files are compared.
    """

    def extract_metadata(files: DataFrame) -> DataFrame:
        optional_fields = {
            "profiler_type": first_profile("WMO_INST_TYPE"),
            "institution": first_profile("DATA_CENTRE"),
            "date_update": whole_variable("DATE_UPDATE"),
        }
        metadata = struct("juld", "latitude", "longitude", *optional_fields)
        return complete_files(files, optional_fields).select(
            "path", metadata.alias("held")
        )

    metadata, date = col("held"), col("date")
    observed_at = measurements.observed_at(metadata.juld)
    matches = {
        "date": (stamps.to_time(date) == observed_at)
        | ((date == "") & observed_at.isNull())
    }
    for name in ("latitude", "longitude"):
        is_close = (
            F.abs(text.parse_decimal(col(name)) - metadata[name]) <= _POSITION_TOLERANCE
        )
        matches[name] = is_close | (
            (col(name) == "") & (metadata[name] == measurements.FILL)
        )
    for name in ("profiler_type", "institution", "date_update"):
        matches[name] = metadata[name].isNull() | (metadata[name] == col(name))

    checks = [
        struct(
            lit(name).alias("field"),
            col(name).alias("index_value"),
            _is_true(is_match).alias("ok"),
        )
        for name, is_match in matches.items()
    ]
    with_metadata = read_listed_files(entries, archive, extract_metadata).filter(
        metadata.isNotNull()
    )
    results = with_metadata.select(
        "index_url", "position", "path", inline(array(*checks))
    )
    mismatches = results.filter(~col("ok"))
    return mismatches.select("index_url", "position", "field", "path", "index_value")


def _is_true(condition: Column) -> Column:
    return coalesce(condition, lit(False))


def _matching_condition_names(conditions: Mapping[str, Column]) -> Column:
    names = [
        when(condition, name).otherwise("") for name, condition in conditions.items()
    ]
    return array_remove(array(*names), "")
