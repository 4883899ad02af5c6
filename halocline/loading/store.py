"""Profile storage: converted records, skipped-file and rejected-line reports, and the checkpoint."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, monotonically_increasing_id

from halocline.functions.stamps import MIN_STAMP
from halocline.operators import index
from halocline.operators.converter import (
    PROBLEMS_TYPE,
    PROFILE_CONVERTER,
    Converter,
    get_skipped_entries,
)
from halocline.sources.archive import Archive
from halocline.sources.documents import DocumentDatabase
from halocline.sources.ledger import Ledger, Table, Transaction
from halocline.workspace import WorkingTables

SKIPPED_FILES = Table(
    "skipped_files",
    f"path string, date_update string, problems {PROBLEMS_TYPE}, error string",
)
REJECTED_LINES = Table(
    "rejected_lines",
    "index_url string, modified string, position bigint, line string, problem string",
)

# Identify a stored row's source index entry and the bucket or snapshot that listed it.
_LINEAGE_COLUMNS = ("path", "date_update", "cutoff", "index_url", "modified")


class ProfileStore(Ledger):
    """A ledger that commits rows and the checkpoint atomically, keeping them consistent.

    If `database` is set, every commit is also published to that document database.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        checkpoint_folder: str | None = None,
        converter: Converter = PROFILE_CONVERTER,
        database: DocumentDatabase | None = None,
    ) -> None:
        super().__init__(spark, folder, checkpoint_folder)
        self.converter = converter
        self.database = database
        lineage_fields = [
            f"{name} string" for name in _LINEAGE_COLUMNS if name not in converter.names
        ]
        columns = ["record_id bigint", converter.schema.toDDL(), *lineage_fields]
        self.table = Table("profiles", ", ".join(columns))

    @property
    def progress(self) -> str:
        """The checkpoint: the update timestamp up to which the index is considered loaded."""
        return self.mark("progress", MIN_STAMP)

    def profiles(self, since: int = 0) -> DataFrame:
        """Return the profiles written after version `since`, or all profiles by default."""
        return self.read(self.table, since)

    def unreported(self, lines_df: DataFrame) -> DataFrame:
        """Return the rejected index lines that no previous load has reported."""
        rejected_df = index.get_rejected_lines(lines_df)
        if not self.parts(REJECTED_LINES):
            return rejected_df
        return rejected_df.subtract(self.read(REJECTED_LINES))

    def begin(self) -> Load:
        return Load(self)

    def write_ahead(
        self, extracted_df: DataFrame, partition_col: str
    ) -> Callable[[int], Load]:
        """Stage the `Load.add` output of several loads and return a function that begins each one.

        Entries must be sorted by the load number in `partition_col`, so that record IDs increase
        across loads. Staged rows become visible only when their own load is committed.
        """
        first_id = self.mark("next_record_id", 1)
        records_df = self.converter.records(
            extracted_df, *_get_lineage_columns(extracted_df), partition_col
        )
        records_df = records_df.withColumn(
            "record_id", monotonically_increasing_id() + first_id
        )
        profile_paths, staged_df = self.write_parts(
            self.table, records_df, partition_col
        )
        skipped_paths, _ = self.write_parts(
            SKIPPED_FILES,
            get_skipped_entries(extracted_df, partition_col),
            partition_col,
        )
        # Safe to collect: there is one row per load.
        id_range_rows = (
            staged_df.groupBy(partition_col)
            .agg(F.min("record_id"), F.max("record_id"))
            .collect()
        )
        id_ranges = {
            load_number: (min_id, max_id)
            for load_number, min_id, max_id in id_range_rows
        }

        def begin_load(load_number: int) -> Load:
            load = self.begin()
            if load_number in skipped_paths:
                load.include(SKIPPED_FILES, skipped_paths[load_number])
            if load_number in profile_paths:
                load.adopt(profile_paths[load_number], *id_ranges[load_number])
            return load

        return begin_load

    def start_from(self, checkpoint: str, existing_path: str | None = None) -> None:
        """Initialise a new store from a previous loader's state. No-op if the store has commits.

        `existing_path` is a Parquet table of stored rows. It is read in place and never modified.
        """
        if self.version == 0:
            load = self.begin()
            if existing_path:
                load.attach(self.table, existing_path)
            load.advance_to(checkpoint)
            load.commit()

    def publish(self) -> None:
        """Write unacknowledged rows to the document database, followed by the checkpoint.

        The database is an append-only log: rows that a compaction or upsert only rewrites are not
        resent, and deletes are not propagated.
        """
        published_version = self.mark("published", 0)
        if self.database is None or published_version == self.version:
            return
        if self.mark("store_id") is None:
            # Persist the store ID before sending anything, so that retries use the same IDs.
            self._save_marks(store_id=uuid.uuid4().hex[:16])
        unpublished_df = self.profiles(since=published_version).select(
            "record_id", *self.converter.names
        )
        if (first_unsent_id := self.mark("first_unsent_id")) is not None:
            unpublished_df = unpublished_df.filter(col("record_id") >= first_unsent_id)
        self.database.append_profiles(unpublished_df, self.mark("store_id"))
        self.database.save_progress(self.spark, self.progress)
        self._save_marks(
            published=self.version + 1, first_unsent_id=self.mark("next_record_id")
        )

    def _save_marks(self, **marks: object) -> None:
        transaction = Transaction(self)
        transaction.marks.update(marks)
        transaction.commit()


class Load(Transaction):
    """A loader transaction that commits rows, reports and the checkpoint atomically."""

    def __init__(self, store: ProfileStore) -> None:
        super().__init__(store)
        self.store = store
        self._working = WorkingTables(store.spark, "load")
        self.marks["next_record_id"] = store.mark("next_record_id", 1)

    def extract(self, entries_df: DataFrame, archive: Archive) -> DataFrame:
        """Fetch and decode the entries' files.

        The result is materialised until the commit. Otherwise, a download retried after executor
        loss could have a different outcome and leave an entry both stored and skipped, or neither.
        """
        return self._working.save(
            self.store.converter.extract_listed(entries_df, archive)
        )

    def add(self, extracted_df: DataFrame) -> None:
        """Append the entries that convert to a record, and report the rest as skipped."""
        self.append(
            self.store.table,
            self.store.converter.records(
                extracted_df, *_get_lineage_columns(extracted_df)
            ),
        )
        self.append(SKIPPED_FILES, get_skipped_entries(extracted_df))

    def adopt(self, path: str, min_id: int, max_id: int) -> None:
        """Add staged profiles to this load, reassigning their record IDs if they could collide."""
        table = self.store.table
        if min_id < self.marks["next_record_id"]:
            staged_df = self.store.spark.read.schema(table.schema).parquet(path)
            self.append(table, staged_df.drop("record_id"))
        else:
            self.include(table, path)
            self.marks["next_record_id"] = max_id + 1

    def report_rejected(self, lines_df: DataFrame) -> None:
        """Record the rejected index lines that no previous load has reported."""
        self.append(REJECTED_LINES, self.store.unreported(lines_df))

    def advance_to(self, timestamp: str | None) -> None:
        """Advance the checkpoint to `timestamp`. The checkpoint never moves backwards."""
        self.marks["progress"] = max(self.store.progress, timestamp or "")

    def advance_past(self, entries_df: DataFrame) -> None:
        """Advance the checkpoint to the latest `date_update` of any entry, stored or skipped."""
        self.advance_to(entries_df.agg(F.max("date_update")).first()[0])

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows. Profiles without a `record_id` get one greater than all previous IDs."""
        if table.name == self.store.table.name:
            existing_id = col("record_id") if "record_id" in df.columns else lit(None)
            new_id = monotonically_increasing_id() + self.marks["next_record_id"]
            df = df.withColumn("record_id", coalesce(existing_id, new_id))
        return super().append(table, df)

    def attach(self, table: Table, path: str) -> DataFrame:
        attached_df = super().attach(table, path)
        if table.name == self.store.table.name:
            max_id = attached_df.agg(F.max("record_id")).first()[0] or 0
            self.marks["next_record_id"] = max(self.marks["next_record_id"], max_id + 1)
        return attached_df

    def commit(self) -> None:
        super().commit()
        self._working.remove()
        self.store.publish()


def _get_lineage_columns(extracted_df: DataFrame) -> list[str]:
    return [name for name in _LINEAGE_COLUMNS if name in extracted_df.columns]
