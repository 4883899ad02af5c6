"""The loader's main entry point: backfill from the full listings, then stream the weekly ones."""

from __future__ import annotations

from pyspark.sql import SparkSession

from halocline.loading import maintenance
from halocline.loading.backfill import DEFAULT_BUCKETS_PER_LOAD, backfill
from halocline.loading.store import ProfileStore
from halocline.operators.buckets import DEFAULT_BUCKET_SIZE
from halocline.operators.converter import PROFILE_CONVERTER, Converter
from halocline.sources.documents import DocumentDatabase
from halocline.sources.feeds import Feed, TableFeed
from halocline.streaming.polls import start_snapshot_ingestion


def synchronise(
    spark: SparkSession,
    source: Feed | str | None,
    store_folder: str | None,
    checkpoint_folder: str | None,
    *,
    interval: str | None = None,
    bucket_size: int = DEFAULT_BUCKET_SIZE,
    buckets_per_load: int = DEFAULT_BUCKETS_PER_LOAD,
    converter: Converter = PROFILE_CONVERTER,
    database: DocumentDatabase | None = None,
    retry_skipped: bool = False,
) -> ProfileStore:
    """Bring a store up to date from `source`, which is a feed or the path to a folder of tables.

    If `interval` is set (e.g. "1 day"), this keeps polling and does not return. To resume after
    an interruption in either phase, call it again with the same folders: a completed backfill is
    a no-op, and streaming resumes from the last committed batch.

    If `retry_skipped` is true, files skipped by earlier runs are retried first.
    """
    locations = {
        "source": source,
        "store": store_folder,
        "checkpoint": checkpoint_folder,
    }
    if missing := [name for name, value in locations.items() if not value]:
        raise ValueError(f"Cannot start without these locations: {', '.join(missing)}.")

    feed = TableFeed(spark, source) if isinstance(source, str) else source
    store = ProfileStore(spark, store_folder, checkpoint_folder, converter, database)
    if database:
        store.start_from(database.load_progress(spark))
        store.publish()
    if retry_skipped:
        maintenance.retry_skipped(feed.archive(), store)
    backfill(feed, store, bucket_size, buckets_per_load)
    start_snapshot_ingestion(feed, store, interval).awaitTermination()
    return store
