"""Jobs that process the indexes without opening any profile files."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from halocline.functions.stamps import MIN_STAMP
from halocline.operators import buckets, index, index_changes, index_reports, validation
from halocline.operators.buckets import DEFAULT_BUCKET_SIZE
from halocline.operators.index import INDEX_KEY
from halocline.sources import text_files
from halocline.sources.feeds import TableFeed
from halocline.sources.tables import read_progress, read_table, write_table
from halocline.workspace import materialize, new_folder_path

logger = logging.getLogger(__name__)


def index_entries(
    spark: SparkSession,
    data_dir: str,
    *,
    root: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Return the full path and update date of every loadable line in every index.

    `root` overrides the root in each header, for use with a mirror. Indexes without a root
    produce no entries and are written to the `rootless_indexes` table.
    """
    output = output or new_folder_path(spark, "entries")
    lines = TableFeed(spark, data_dir, root).all_lines()
    if n_missing_root := write_table(
        index.rootless_indexes(lines), output, "rootless_indexes"
    ).count():
        logger.warning(
            "%d indexes name no root; they are listed in %s", n_missing_root, output
        )
    return index.entries(lines).select(*INDEX_KEY, "path", "date_update")


def index_line_numbers(
    spark: SparkSession, data_dir: str, *, text_path: str | None = None
) -> DataFrame:
    """Number the global index lines in file order and classify them by kind.

    If `text_path` is set, read the index files there instead of the table.
    """
    feed = TableFeed(spark, data_dir)
    lines = (
        _read_classified_lines(spark, text_path) if text_path else feed.global_lines()
    )
    return index_reports.with_line_numbers(lines)


def index_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each index's root, header size, entry count and latest update.

    Useful as a quick check for truncated downloads and missing roots.
    """
    return index_reports.summarise(TableFeed(spark, data_dir).all_lines())


def index_table(
    spark: SparkSession, data_dir: str, *, text_path: str | None = None
) -> DataFrame:
    """Parse all indexes into one table of eight string columns, matched by header name.

    If `text_path` is set, read the index files there instead of the tables.
    """
    feed = TableFeed(spark, data_dir)
    lines = _read_classified_lines(spark, text_path) if text_path else feed.all_lines()
    return index.parse_named_columns(lines).drop("position", "line")


def index_preview(spark: SparkSession, data_dir: str, *, rows: int = 3) -> DataFrame:
    """Return the first `rows` data lines of every index.

    Useful for inspecting an unfamiliar index. Malformed lines are included.
    """
    return index_reports.preview(TableFeed(spark, data_dir).all_lines(), rows)


def count_by_institution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count global index lines per institution.

    Codes are not normalized, so spelling variants appear as separate rows.
    """
    parsed = index.parse_named_columns(
        TableFeed(spark, data_dir).global_lines(), ["institution"]
    )
    return parsed.groupBy("institution").agg(count("*").alias("n_lines"))


def weekly_index_report(
    spark: SparkSession, data_dir: str, *, text_path: str | None = None
) -> DataFrame:
    """Count lines per institution in each weekly index snapshot.

    If `text_path` is set, read each index file there as a whole snapshot instead of the table.
    """
    if text_path:
        snapshots = text_files.read_snapshots(spark, text_path)
    else:
        snapshots = read_table(spark, data_dir, "weekly_indexes")
    return index_reports.count_lines_by_institution(index.classify_snapshots(snapshots))


def files_per_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count global index entries and files per data centre and float folder.

    Also reports each float's number of reviewed files and its most recently updated file.
    """
    return index_reports.summarize_float_folders(
        TableFeed(spark, data_dir).global_entries()
    )


def update_date_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the distinct update timestamps into date parts and compare them with the checkpoint.

    Reveals invalid calendar dates, as well as bulk updates that produce large buckets.
    """
    entries = TableFeed(spark, data_dir).global_entries()
    return index_reports.summarize_update_dates(entries, read_progress(spark, data_dir))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the backlog of pending entries per institution.

    An entry is pending if it is strictly newer than the checkpoint. Use this to size the next
    backfill.
    """
    entries = TableFeed(spark, data_dir).global_entries()
    return index_reports.summarize_backlog(entries, read_progress(spark, data_dir))


def update_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all global index entries by ascending update date.

    This is the backfill processing order. Ties are broken by path.
    """
    return index_reports.number_by_update_order(
        TableFeed(spark, data_dir).global_entries()
    )


def next_bucket(
    spark: SparkSession, data_dir: str, *, bucket_size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Return the oldest pending entries, which a backfill would load next.

    The cutoff is the update date of the entry after the first `bucket_size` entries. The bucket
    includes every entry with that date.
    """
    entries = TableFeed(spark, data_dir).global_entries()
    return buckets.get_next_bucket(entries, read_progress(spark, data_dir), bucket_size)


def bucket_plan(
    spark: SparkSession, data_dir: str, *, bucket_size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Plan all buckets for an initial load into an empty store.

    Each bucket starts where the previous one ended, so the load can stop and resume at any
    cutoff.
    """
    return buckets.plan(
        TableFeed(spark, data_dir).global_entries(), MIN_STAMP, bucket_size
    )


def publication_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the delay between measurement and last file update per institution.

    Real-time and reviewed files are reported separately. Quantiles are exact; negative delays
    are counted but otherwise excluded.
    """
    return index_reports.compute_publication_delays(
        TableFeed(spark, data_dir).global_entries()
    )


def index_validation(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Split global index lines into `quarantine` and `accepted`, and return all validation issues.

    A rejected line has one error that prevents it from loading. An accepted line may have
    several warnings about its dates, its position or duplicate entries.
    """
    output = output or new_folder_path(spark, "validation")
    lines = TableFeed(spark, data_dir).global_lines()
    rejected = write_table(index.get_rejected_lines(lines), output, "quarantine")
    accepted = write_table(
        validation.with_validation_warnings(index.entries(lines)), output, "accepted"
    )
    key_cols = ["index_url", col("position").alias("byte_offset")]
    errors = rejected.select(*key_cols, "problem", lit(True).alias("rejected"))
    return errors.union(accepted.select(*key_cols, explode("doubts"), lit(False)))


def weekly_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files added, removed or given a new update date in each weekly snapshot.

    Each snapshot is compared with the previous one of its index. Invalid ones are treated as empty.
    """
    return index_changes.diff_snapshots(read_table(spark, data_dir, "weekly_indexes"))


def merge_weekly_into_global(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Merge all weekly snapshots into the global indexes and write `merged_listing`.

    Avoids downloading the global indexes again. Each path keeps its latest update date, and no
    paths are removed.
    """
    feed = TableFeed(spark, data_dir)
    weekly_entries = index.entries(feed.snapshot_lines())
    merged = index_changes.merge_listings(feed.global_entries(), weekly_entries)
    return write_table(
        merged, output or new_folder_path(spark, "listing"), "merged_listing"
    )


def late_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving entries, first seen with an update date the loader has already passed.

    An incremental load that relied only on its checkpoint would miss these entries.
    """
    snapshots = read_table(spark, data_dir, "weekly_indexes")
    return index_changes.find_late_entries(snapshots, read_progress(spark, data_dir))


def _read_classified_lines(spark: SparkSession, path: str) -> DataFrame:
    return index.classify_lines(materialize(text_files.read_index_lines(spark, path)))
