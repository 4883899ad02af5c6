"""Jobs that load or maintain a profile store and report the results.

The store is located at `output`. A new store is seeded with `stored_profiles` and the checkpoint
from `data_dir`. Rerunning a job with the same `output` resumes from that store's current state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, size

from halocline.functions.stamps import MIN_STAMP
from halocline.loading import maintenance, weekly
from halocline.loading.backfill import (
    DEFAULT_BUCKETS_PER_LOAD,
    backfill,
    iter_staged_loads,
)
from halocline.loading.store import SKIPPED_FILES, ProfileStore
from halocline.operators import buckets, index, versions
from halocline.operators.buckets import DEFAULT_BUCKET_SIZE
from halocline.operators.index import INDEX_KEY
from halocline.operators.oxygen import OXYGEN_CONVERTER
from halocline.operators.profiles import PROFILE_KEY, VERSION_KEY
from halocline.sources import documents
from halocline.sources.feeds import TableFeed
from halocline.sources.remote import RemoteFeed
from halocline.sources.tables import read_progress, read_table, table_path
from halocline.sources.transport import ConnectionConfig
from halocline.streaming.polls import start_snapshot_ingestion
from halocline.sync import synchronise
from halocline.workspace import join_path, new_folder_path


def global_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    buckets_per_load: int = DEFAULT_BUCKETS_PER_LOAD,
) -> DataFrame:
    """Load all entries newer than the checkpoint and return the new rows with their cutoffs.

    Entries are processed oldest first, in buckets that never split an update date, so the
    checkpoint can be saved incrementally. Rows are not deduplicated. Skipped files and rejected
    lines are recorded in the store's reports.
    """
    store = _open_seeded_store(spark, data_dir, output)
    start_version = store.version
    backfill(TableFeed(spark, data_dir), store, bucket_size, buckets_per_load)
    return store.profiles(since=start_version).select(*store.converter.names, "cutoff")


def backfill_restart(
    spark: SparkSession,
    data_dir: str,
    *,
    output: str | None = None,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
) -> DataFrame:
    """Test recovery: interrupt an initial load before its first checkpoint, resume, then rerun.

    Returns a per-bucket audit in which the stored and skipped counts must sum to the entry count.
    """
    feed = TableFeed(spark, data_dir)
    output = output or new_folder_path(spark, "store")
    next(
        iter_staged_loads(
            feed, ProfileStore(spark, output), bucket_size, buckets_per_load=1
        ),
        None,
    )
    for _ in ("resume", "run again"):
        backfill(feed, ProfileStore(spark, output), bucket_size)

    store = ProfileStore(spark, output)
    entries = index.filter_pending(feed.global_entries(), MIN_STAMP)
    tables = {
        "n_entries": entries,
        "n_stored": store.profiles(),
        "n_skipped": store.read(SKIPPED_FILES),
    }
    audit = buckets.count_per_bucket(
        buckets.assign_date_buckets(entries, bucket_size), tables
    )
    return audit.withColumn("final_progress", lit(store.progress))


def oxygen_profile_load(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill a store of quality-filtered oxygen profiles and return all its rows.

    Each row includes the profile's oxygen minimum and the pressure at which it first occurs. Files
    without oxygen data are recorded in the store's skipped files report.
    """
    store = ProfileStore(
        spark, output or new_folder_path(spark, "store"), converter=OXYGEN_CONVERTER
    )
    backfill(TableFeed(spark, data_dir), store)
    return store.profiles().select(store.converter.names)


def weekly_update(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append each weekly index's latest snapshot in full; return the new rows and checkpoint.

    Entries are not filtered by the checkpoint, so late-arriving entries are loaded too. Rows
    already in the store are appended again.
    """
    store = _open_seeded_store(spark, data_dir, output)
    start_version = store.version
    weekly.load_latest_snapshots(TableFeed(spark, data_dir), store)
    appended = store.profiles(since=start_version)
    return appended.select(
        *store.converter.names, lit(store.progress).alias("saved_progress")
    )


def follow_weekly_index(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load a snapshot into an initially empty store whenever polling detects a change.

    Returns one row per triggered snapshot with its load, entry and stored row counts. A snapshot
    is reloaded if its timestamp reappears.
    """
    store = ProfileStore(spark, output or new_folder_path(spark, "store"))
    start_snapshot_ingestion(TableFeed(spark, data_dir), store).awaitTermination()
    load_counts = (
        store.read(weekly.SNAPSHOT_LOADS)
        .groupBy(*INDEX_KEY)
        .agg(F.sum("n_loads").alias("n_loads"), F.max("n_entries").alias("n_entries"))
    )
    stored_counts = (
        store.profiles().groupBy(*INDEX_KEY).agg(count("*").alias("n_stored"))
    )
    report = load_counts.join(stored_counts, INDEX_KEY, "left").fillna({"n_stored": 0})
    return report.withColumn("final_progress", lit(store.progress))


def backfill_then_follow(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Backfill from the global indexes, process all polls and summarize the store per float.

    Runs `halocline.sync.synchronise` on the tables in `data_dir`, then reports the store's
    contents after both phases.
    """
    seeded_store = _open_seeded_store(spark, data_dir, output)
    store = synchronise(
        spark, data_dir, seeded_store.folder, seeded_store.checkpoint_folder
    )
    return versions.count_holdings_per_float(store.profiles()).withColumn(
        "final_progress", lit(store.progress)
    )


def remote_archive_load(
    spark: SparkSession,
    data_dir: str,
    *,
    global_urls: Sequence[str] = (),
    weekly_urls: Sequence[str] = (),
    access: ConnectionConfig = ConnectionConfig(),
    database: documents.DocumentDatabase | None = None,
    output: str | None = None,
) -> DataFrame:
    """Sync a document database and return its documents and checkpoint.

    Backfills from the database's checkpoint, then loads the latest weekly snapshots. Indexes and
    files are downloaded if URLs are given, and otherwise read from the tables in `data_dir`. If
    `database` is not set, documents are written to JSON directories under `output`.
    """
    output = output or new_folder_path(spark, "store")
    database = database or documents.DocumentDatabase.json_folders(
        join_path(output, "database")
    )
    if global_urls or weekly_urls:
        feed = RemoteFeed(spark, global_urls, weekly_urls, access)
    else:
        feed = TableFeed(spark, data_dir)
    store = ProfileStore(spark, output, database=database)
    store.start_from(database.load_progress(spark))
    backfill(feed, store)
    weekly.load_latest_snapshots(feed, store)
    progress = lit(database.load_progress(spark))
    return database.read_profiles(spark).withColumn("final_progress", progress)


def weekly_new_versions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Append and return the profile versions from all snapshots that are not yet in the store.

    A version is keyed by float, cycle and update date. Use this instead of the weekly loads to
    avoid duplicate rows from overlapping snapshots.
    """
    feed = TableFeed(spark, data_dir)
    store = _open_seeded_store(spark, data_dir, output)
    appended = weekly.append_new_versions(feed.snapshot_lines(), feed.archive(), store)
    return appended.select(
        *VERSION_KEY, "path", "juld", _n_levels(), "n_listings", "first_modified"
    )


def reload_missed_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Load and list the files dated at or before the checkpoint that are missing from the store.

    A backfill only reads entries newer than its checkpoint, so failed downloads and late-arriving
    entries would otherwise never be loaded.
    """
    feed = TableFeed(spark, data_dir)
    store = _open_seeded_store(spark, data_dir, output)
    appended = maintenance.reload_missed(feed.global_entries(), feed.archive(), store)
    return appended.select("path", "date_update", *PROFILE_KEY, "juld", _n_levels())


def upsert_profiles(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Upsert pending files into the current profiles and return the action taken for each.

    Intended for stores with one row per profile. An existing row is replaced only by a strictly
    newer one, and no rows are deleted.
    """
    feed = TableFeed(spark, data_dir)
    store = _open_seeded_store(spark, data_dir, output)
    merged = maintenance.upsert_pending(feed.global_entries(), feed.archive(), store)
    return _select_profile_summary(merged, "action")


def compact_store(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Deduplicate the store to one row per profile and report each profile's previous row count.

    Keeps the row with the latest update date, with ties resolved in favour of the last one stored.
    """
    store = _open_seeded_store(spark, data_dir, output)
    counts = versions.count_versions(store.profiles())
    maintenance.compact(store)
    return _select_profile_summary(store.profiles(), "record_id").join(
        counts, PROFILE_KEY
    )


def export_profile_documents(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Export the whole store as JSON documents for web clients and read the export back.

    The documents use the clients' field names. The round trip is lossless, so the result equals
    the store.
    """
    output = output or new_folder_path(spark, "documents")
    documents.write_documents(read_table(spark, data_dir, "stored_profiles"), output)
    return documents.read_documents(spark, output)


def profile_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each profile's versions with their validity periods and the changes in each.

    Shows how often and how much data centres revise a profile. Values are compared as stored,
    including fill values and NaN.
    """
    return versions.history(read_table(spark, data_dir, "stored_profiles"))


def index_store_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify profiles as current, stale, not loaded or no longer indexed.

    A cheap audit of the loader: float and cycle are parsed from file names, so no file is opened.
    """
    feed = TableFeed(spark, data_dir)
    return versions.reconcile(feed.global_entries(), feed.table("stored_profiles"))


def _open_seeded_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> ProfileStore:
    store = ProfileStore(spark, output or new_folder_path(spark, "store"))
    store.start_from(
        read_progress(spark, data_dir), table_path(data_dir, "stored_profiles")
    )
    return store


def _select_profile_summary(records: DataFrame, extra_col: str) -> DataFrame:
    fix_cols = ["juld", "latitude", "longitude"]
    return records.select(
        *PROFILE_KEY, extra_col, "date_update", *fix_cols, _n_levels()
    )


def _n_levels() -> Column:
    return size("pres").alias("n_levels")
