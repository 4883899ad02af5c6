"""Profile version history, upserts and reconciliation against the index."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    col,
    count,
    count_distinct,
    equal_null,
    greatest,
    max_by,
    regexp_extract,
    size,
    struct,
    when,
)

from halocline.functions import stamps, text
from halocline.operators import ordering
from halocline.operators.profiles import PROFILE_KEY, VERSION_KEY
from halocline.operators.relational import join_lookup
from halocline.workspace import materialize

# Profile file name format: R or D, platform number, cycle number, and a D suffix for a descent.
_FILE_NAME_PATTERN = r"\A[RD]([0-9]+)_([0-9]{1,9})D?\.nc\z"
_MEASUREMENT_COLUMNS = ("pres", "temp", "psal")


def count_versions(records: DataFrame) -> DataFrame:
    """Count the records and distinct versions of each profile."""
    return records.groupBy(*PROFILE_KEY).agg(
        count("*").alias("n_records"), count_distinct("date_update").alias("n_versions")
    )


def count_holdings_per_float(records: DataFrame) -> DataFrame:
    """Count the stored records, versions, cycles and levels for each float."""
    versions = records.groupBy(*VERSION_KEY).agg(
        count("*").alias("n_records"), F.sum(size("pres")).alias("n_levels")
    )
    return versions.groupBy("platform_number").agg(
        F.sum("n_records").alias("n_records"),
        count("*").alias("n_versions"),
        count_distinct("cycle_number").alias("n_cycles"),
        F.sum("n_levels").alias("n_levels"),
        F.max("date_update").alias("latest_update"),
    )


def history(records: DataFrame) -> DataFrame:
    """Return one row per version, with its validity period and changes from the previous version.

    Versions are sorted using only their identifiers. The arrays are then joined back on the
    evenly distributed `record_id`, and only for versions that have a predecessor.
    """
    versions = records.groupBy(*VERSION_KEY).agg(
        F.max("record_id").alias("new_id"), count("*").alias("n_copies")
    )
    ordered_versions = materialize(
        ordering.with_block_windows(
            ordering.assign_range_blocks(versions, *VERSION_KEY),
            PROFILE_KEY,
            ["date_update"],
            version_no=ordering.row_number(),
            replaced_at=ordering.lead(col("date_update")),
            old_id=ordering.lag(col("new_id")),
        )
    )

    def select_payload(side: str) -> DataFrame:
        payload = struct("latitude", "longitude", *_MEASUREMENT_COLUMNS)
        return records.select(col("record_id").alias(f"{side}_id"), payload.alias(side))

    pairs = ordered_versions.select("old_id", "new_id")
    for side in ("old", "new"):
        pairs = pairs.join(select_payload(side).hint("merge"), f"{side}_id")
    position_changed = _is_distinct_from(
        "old.latitude", "new.latitude"
    ) | _is_distinct_from("old.longitude", "new.longitude")
    changes = pairs.select(
        "new_id",
        position_changed.alias("position_changed"),
        _count_changed_levels().alias("n_changed_levels"),
    )
    return ordered_versions.join(changes, "new_id", "left").select(
        *VERSION_KEY,
        col("version_no").cast("int"),
        "replaced_at",
        "n_copies",
        "position_changed",
        "n_changed_levels",
    )


def merge(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert `incoming` into `stored`, returning one row per profile.

    `action` is inserted, updated or kept. An incoming row replaces a stored one only if it is
    strictly newer; ties between incoming rows go to the greatest path. Both sides are
    deduplicated and matched in a single aggregation, so the arrays are shuffled only once.
    """
    combined = stored.unionByName(incoming, allowMissingColumns=True)
    is_stored = col("record_id").isNotNull()
    value_columns = [name for name in combined.columns if name not in PROFILE_KEY]
    # A null record_id sorts first, so the stored row takes precedence when dates are equal.
    latest = max_by(struct(*value_columns), struct("date_update", "record_id", "path"))
    has_stored_row = bool_or(is_stored)
    merged = combined.groupBy(*PROFILE_KEY).agg(
        latest.alias("row"), has_stored_row.alias("known")
    )
    action = (
        when(~col("known"), "inserted")
        .when(col("row.record_id").isNull(), "updated")
        .otherwise("kept")
    )
    return merged.select(*PROFILE_KEY, "row.*", action.alias("action"))


def filter_newer_than_stored(incoming: DataFrame, stored: DataFrame) -> DataFrame:
    """Return incoming rows that are new profiles or strictly newer than the stored version."""
    stored_update = col("stored_update")
    joined = join_lookup(
        incoming, _get_latest_stored_updates(stored), PROFILE_KEY, "left"
    )
    return joined.filter(
        stored_update.isNull() | (stored_update < col("date_update"))
    ).drop("stored_update")


def reconcile(entries: DataFrame, stored: DataFrame) -> DataFrame:
    """Compare each profile's latest update date in the index and in the store.

    Index entries are matched to profiles by file name only.
    """
    file_name = text.file_name(col("file"))
    listed = (
        entries.filter(file_name.rlike(_FILE_NAME_PATTERN))
        .groupBy(
            regexp_extract(file_name, _FILE_NAME_PATTERN, 1).alias("platform_number"),
            regexp_extract(file_name, _FILE_NAME_PATTERN, 2)
            .try_cast("int")
            .alias("cycle_number"),
        )
        .agg(stamps.max_stamp(col("date_update")).alias("listed_update"))
    )
    listed_update = col("listed_update")
    stored_update = col("stored_update")
    state = (
        when(stored_update.isNull(), "not_loaded")
        .when(listed_update.isNull(), "unlisted")
        .when(stored_update < listed_update, "stale")
        .when(stored_update == listed_update, "current")
        .otherwise("ahead")
    )
    return listed.join(
        _get_latest_stored_updates(stored), PROFILE_KEY, "full"
    ).withColumn("state", state)


def _get_latest_stored_updates(stored: DataFrame) -> DataFrame:
    return stored.groupBy(*PROFILE_KEY).agg(F.max("date_update").alias("stored_update"))


def _is_distinct_from(left: str | Column, right: str | Column) -> Column:
    return ~equal_null(left, right)


def _count_changed_levels() -> Column:
    arrays = [
        col(side)[name].alias(f"{side}_{name}")
        for side in ("old", "new")
        for name in _MEASUREMENT_COLUMNS
    ]

    def has_changed(level: Column) -> Column:
        return greatest(
            *(
                _is_distinct_from(level[f"old_{name}"], level[f"new_{name}"])
                for name in _MEASUREMENT_COLUMNS
            )
        )

    return size(F.filter(arrays_zip(*arrays), has_changed))
