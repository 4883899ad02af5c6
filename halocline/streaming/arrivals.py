"""Streaming ingestion of the provider's announced file versions and of the files themselves."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, size, unix_micros, when
from pyspark.sql.streaming import StreamingQuery

from halocline.functions import stamps, text
from halocline.operators import index
from halocline.operators.converter import FILE_CONVERTER, PROBLEMS_TYPE
from halocline.operators.file_contents import is_netcdf_path
from halocline.sources.ledger import Ledger, Table, Transaction
from halocline.streaming.sinks import KeyedTable, start_transactional_sink
from halocline.workspace import materialize

QUEUE = Table("queue", "path string, date_update string, file_name string")
QUARANTINE = Table(
    "quarantine",
    f"path string, arrived_at timestamp, status string, problems {PROBLEMS_TYPE}",
)
MATCHES = KeyedTable(
    Table("matches", "path string, date_update string, arrived_at timestamp"),
    ["path", "date_update"],
)


def start_queueing(
    snapshots: DataFrame, ledger: Ledger, interval: str | None = None
) -> StreamingQuery:
    """Append each file version to `QUEUE` exactly once, when a snapshot first lists it."""
    queued = _distinct_file_versions(snapshots).withColumn(
        "file_name", text.file_name(col("path"))
    )
    return start_transactional_sink(
        queued, ledger, "queue", lambda txn, batch: txn.append(QUEUE, batch), interval
    )


def converted_table() -> Table:
    """Return the table definition for files that were converted to a profile row."""
    columns = FILE_CONVERTER.schema.toDDL()
    return Table("converted", f"path string, arrived_at timestamp, {columns}")


def start_converting(
    files: DataFrame, ledger: Ledger, interval: str | None = None
) -> StreamingQuery:
    """Convert profile files as they arrive, and append conversion failures to `QUARANTINE`."""
    reason = col("problems")[0].reason
    status = when(reason.isin("absent", "unreadable"), reason).otherwise("incomplete")

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        extracted = materialize(batch)
        txn.append(
            converted_table(), FILE_CONVERTER.records(extracted, "path", "arrived_at")
        )
        failed = extracted.filter(size("problems") > 0)
        txn.append(QUARANTINE, failed.withColumn("status", status))

    extracted = FILE_CONVERTER.extract(files.filter(is_netcdf_path()))
    return start_transactional_sink(extracted, ledger, "files", write_batch, interval)


def start_matching(
    snapshots: DataFrame, files: DataFrame, ledger: Ledger, interval: str | None = None
) -> StreamingQuery:
    """Match announced versions to file arrivals, regardless of which comes first.

    A stream-stream outer join would have to expire unmatched versions eventually. Instead, a
    version is recorded as unmatched when announced, and inner join matches are upserted over it.
    """
    announced = _distinct_file_versions(snapshots).filter(
        stamps.to_time(col("date_update")).isNotNull()
    )
    arrived = files.filter(col("content").isNotNull()).select("path", "arrived_at")
    updates = announced.join(arrived, "path").unionByName(
        announced, allowMissingColumns=True
    )

    def write_batch(txn: Transaction, batch: DataFrame) -> None:
        versions = batch.groupBy(*MATCHES.keys).agg(
            F.max("arrived_at").alias("arrived_at")
        )
        MATCHES.upsert(txn, versions)

    return start_transactional_sink(updates, ledger, "matches", write_batch, interval)


def classify_arrivals(
    ledger: Ledger,
    early: timedelta = timedelta(hours=1),
    late: timedelta = timedelta(hours=24),
) -> DataFrame:
    """Classify each announced version as on time, late, missing, or having only an older copy."""
    announced_micros = unix_micros(stamps.to_time(col("date_update")))
    delay_seconds = (unix_micros("arrived_at") - announced_micros) / 1_000_000
    state = (
        when(col("arrived_at").isNull(), "missing")
        .when(delay_seconds < -early.total_seconds(), "older_copy")
        .when(delay_seconds > late.total_seconds(), "late")
        .otherwise("on_time")
    )
    return MATCHES.read(ledger).withColumn("state", state)


def _distinct_file_versions(snapshots: DataFrame) -> DataFrame:
    entries = index.entries(index.classify_snapshots(snapshots))
    return entries.select("path", "date_update").dropDuplicates()
