"""Jobs that run a streaming query over all available rows of a table and return the result.

Rerunning a job with the same `output` processes only the files added since the previous run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, size

from halocline.operators.profiles import PROFILE_KEY
from halocline.sources.ledger import Ledger
from halocline.sources.tables import stream_table
from halocline.streaming import arrivals, live_views, polls
from halocline.workspace import new_folder_path


def stream_index_changes(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the polls that detected a change in a weekly index.

    Failed and duplicate polls are ignored. Polls are ordered by event time, so a change may be
    reattributed to a late-arriving poll with an earlier timestamp.
    """
    ledger = _open_ledger(spark, output)
    poll_stream = stream_table(spark, data_dir, "index_polls")
    polls.start_change_detection(poll_stream, ledger).awaitTermination()
    return polls.read_changes(ledger)


def stream_distinct_entries(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Build a deduplicated work queue of file versions from overlapping snapshots.

    A version is keyed by path and update date, and is enqueued only when first seen.
    """
    ledger = _open_ledger(spark, output)
    snapshots = stream_table(spark, data_dir, "weekly_indexes")
    arrivals.start_queueing(snapshots, ledger).awaitTermination()
    return ledger.read(arrivals.QUEUE)


def stream_file_arrivals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Convert profile files as they arrive in the archive and return the status of each.

    Ingests new data without waiting for an index. Files that produce no row are quarantined with
    their failure reasons.
    """
    ledger = _open_ledger(spark, output)
    files = stream_table(spark, data_dir, "archive_files")
    arrivals.start_converting(files, ledger).awaitTermination()
    converted = ledger.read(arrivals.converted_table()).select(
        "path",
        "arrived_at",
        lit("ok").alias("status"),
        *PROFILE_KEY,
        "juld",
        "latitude",
        "longitude",
        size("pres").alias("n_levels"),
    )
    quarantined = ledger.read(arrivals.QUARANTINE).drop("problems")
    return converted.unionByName(quarantined, allowMissingColumns=True)


def stream_entry_arrivals(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Report whether each indexed file version arrived in the archive on time, late or never.

    A file is on time if it arrives between one hour before and one day after the entry's update
    date. Earlier arrivals are treated as older versions.
    """
    ledger = _open_ledger(spark, output)
    snapshots = stream_table(spark, data_dir, "weekly_indexes")
    files = stream_table(spark, data_dir, "archive_files")
    arrivals.start_matching(snapshots, files, ledger).awaitTermination()
    return arrivals.classify_arrivals(ledger)


def stream_latest_positions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Return the latest position of each float.

    Intended for a live map. Late-arriving older measurements are counted but do not change the
    position.
    """
    ledger = _open_ledger(spark, output)
    records = stream_table(spark, data_dir, "stored_profiles")
    live_views.start_latest_positions(records, ledger).awaitTermination()
    return live_views.LATEST_POSITIONS.read(ledger)


def stream_weekly_activity(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Count updated records and floats per project over sliding seven-day windows.

    A window starts at each UTC midnight. Late-arriving rows are always counted.
    """
    ledger = _open_ledger(spark, output)
    records = stream_table(spark, data_dir, "stored_profiles")
    live_views.start_daily_updates(records, ledger).awaitTermination()
    return live_views.read_weekly_activity(ledger)


def stream_reporting_sessions(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Group each float's records into sessions separated by gaps of more than 30 days.

    Shows when a float stopped and resumed reporting. A late-arriving row can merge two sessions.
    """
    ledger = _open_ledger(spark, output)
    records = stream_table(spark, data_dir, "stored_profiles")
    live_views.start_reporting_slots(records, ledger).awaitTermination()
    return live_views.read_sessions(ledger)


def _open_ledger(spark: SparkSession, output: str | None) -> Ledger:
    return Ledger(spark, output or new_folder_path(spark, "stream"))
