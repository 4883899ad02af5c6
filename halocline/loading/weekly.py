"""Loaders for the weekly index listings. Entries are not filtered by date or by the checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from halocline.loading.store import SKIPPED_FILES, Load, ProfileStore
from halocline.operators import index, index_reports
from halocline.operators.converter import get_skipped_entries
from halocline.operators.index import INDEX_KEY
from halocline.operators.profiles import VERSION_KEY
from halocline.operators.relational import join_lookup
from halocline.sources.archive import Archive
from halocline.sources.feeds import Feed
from halocline.sources.ledger import Table
from halocline.workspace import materialize

# Load outcome of each due snapshot; `problem` is missing_snapshot, no_root or null.
SNAPSHOT_LOADS = Table(
    "snapshot_loads",
    "index_url string, modified string, n_loads bigint, n_entries bigint, problem string",
)


def load_latest_snapshots(feed: Feed, store: ProfileStore) -> None:
    """Append all profiles from each listing's latest snapshot and advance the checkpoint."""
    load = store.begin()
    add_snapshots(load, feed, feed.newest_snapshots().withColumn("n_loads", lit(1)))
    load.commit()


def add_snapshots(load: Load, feed: Feed, snapshots_df: DataFrame) -> None:
    """Add each snapshot's entries to a load `n_loads` times, without deduplication."""
    lines_df = materialize(feed.snapshot_lines(snapshots_df))
    entries_df = join_lookup(index.entries(lines_df), snapshots_df, INDEX_KEY)
    repeated_df = entries_df.withColumn("turn", explode(sequence(lit(1), "n_loads")))
    extracted_df = load.extract(
        repeated_df.select(*INDEX_KEY, "path", "date_update"), feed.archive()
    )
    load.add(extracted_df)
    load.report_rejected(lines_df)
    load.append(SNAPSHOT_LOADS, _summarize_snapshot_loads(snapshots_df, lines_df))
    load.advance_past(extracted_df)


def append_new_versions(
    lines_df: DataFrame, archive: Archive, store: ProfileStore
) -> DataFrame:
    """Append and return the snapshots' profile versions that are not yet in the store.

    Versions found at several paths are deduplicated by keeping the path that sorts first. Each
    appended row records its version's listing count and earliest snapshot. The checkpoint is
    neither read nor updated.
    """
    listings_df = (
        index.entries(lines_df)
        .groupBy("path", "date_update")
        .agg(count("*").alias("n_listings"), F.min("modified").alias("first_modified"))
    )
    load = store.begin()
    extracted_df = load.extract(listings_df, archive)
    records_df = store.converter.records(
        extracted_df, "path", "n_listings", "first_modified"
    )
    value_cols = [
        name for name in [*store.converter.names, "path"] if name not in VERSION_KEY
    ]
    versions_df = records_df.groupBy(*VERSION_KEY).agg(
        min_by(struct(*value_cols), "path").alias("values"),
        F.sum("n_listings").alias("n_listings"),
        F.min("first_modified").alias("first_modified"),
    )
    new_versions_df = versions_df.join(
        store.profiles().select(*VERSION_KEY).distinct(), VERSION_KEY, "anti"
    )
    table = store.table.plus("n_listings bigint, first_modified string")
    appended_df = load.append(table, new_versions_df.select("*", "values.*"))
    load.append(SKIPPED_FILES, get_skipped_entries(extracted_df))
    load.report_rejected(lines_df)
    load.commit()
    return appended_df


def _summarize_snapshot_loads(
    snapshots_df: DataFrame, lines_df: DataFrame
) -> DataFrame:
    problem = when(col("n_entries").isNull(), "missing_snapshot").when(
        col("root").isNull(), "no_root"
    )
    summary_df = snapshots_df.join(index_reports.summarise(lines_df), INDEX_KEY, "left")
    return summary_df.withColumn("problem", problem).fillna({"n_entries": 0})
