"""Store maintenance jobs: compaction, upserts and recovery of missed files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnull

from halocline.functions import stamps
from halocline.loading.store import SKIPPED_FILES, ProfileStore
from halocline.operators import index, profiles, versions
from halocline.operators.converter import get_skipped_entries
from halocline.sources.archive import Archive


def compact(store: ProfileStore) -> None:
    """Rewrite the store with only the current row of each profile.

    Readers continue to see the old rows until the rewrite is committed.
    """
    records = store.profiles()
    load = store.begin()
    load.replace(store.table, profiles.get_current_profiles(records, *records.columns))
    load.commit()


def upsert_pending(
    entries: DataFrame, archive: Archive, store: ProfileStore
) -> DataFrame:
    """Upsert entries newer than the checkpoint into the store, leaving one row per profile.

    Returns the merged table, with an `action` column recording the merge outcome for each profile.
    """
    pending = (
        index.filter_pending(entries, store.progress)
        .select("path", "date_update")
        .distinct()
    )
    load = store.begin()
    extracted = load.extract(pending, archive)
    merged = versions.merge(
        store.profiles(), store.converter.records(extracted, "path")
    )
    written = load.replace(store.table.plus("action string"), merged)
    load.append(SKIPPED_FILES, get_skipped_entries(extracted))
    load.advance_past(extracted)
    load.commit()
    return written


def reload_missed(
    entries: DataFrame, archive: Archive, store: ProfileStore
) -> DataFrame:
    """Append and return records for files at or before the checkpoint that were never stored.

    A file counts as missed unless its profile is stored with the same or a newer date, so this also
    works for legacy rows that were stored without a path. Does not advance the checkpoint.
    """
    candidates = _find_missing_versions(
        entries.filter(col("date_update") <= store.progress), store
    )
    records = store.converter.convert(candidates, archive, "path")
    missed = versions.filter_newer_than_stored(records, store.profiles())
    load = store.begin()
    appended = load.append(store.table, missed)
    load.commit()
    return appended


def retry_skipped(archive: Archive, store: ProfileStore) -> None:
    """Retry the files in the store's skipped-files report. Works with any converter.

    Afterwards the report lists only the versions that still produce no row, with their latest skip
    reasons. Files stored by a later load are not fetched again. Does not advance the checkpoint.
    """
    if store.parts(SKIPPED_FILES):
        load = store.begin()
        extracted = load.extract(
            _find_missing_versions(store.read(SKIPPED_FILES), store), archive
        )
        load.append(
            store.table, store.converter.records(extracted, "path", "date_update")
        )
        load.replace(SKIPPED_FILES, get_skipped_entries(extracted))
        load.commit()


def _find_missing_versions(entries: DataFrame, store: ProfileStore) -> DataFrame:
    """Return the distinct file versions whose path is not stored with the same or a newer date."""
    date_update = col("date_update")
    stored = (
        store.profiles()
        .groupBy("path")
        .agg(stamps.max_stamp(date_update).alias("stored"))
    )
    joined = entries.select("path", date_update).distinct().join(stored, "path", "left")
    return joined.filter(isnull("stored") | (col("stored") < date_update)).drop(
        "stored"
    )
