"""A transaction log for atomic commits across multiple Parquet tables.

Every write goes to its own folder. A commit is one line of JSON that lists those folders and
stores metadata (`marks`), such as the loader's checkpoint. Readers see only committed folders,
so a job can stop at any point: its uncommitted output stays invisible and is written again on
retry. Nothing is ever overwritten, renamed or deleted, which also suits object stores.

A ledger supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from halocline.workspace import join_path, list_folder

# Every Nth commit includes a full state snapshot, so opening a ledger replays only recent commits.
_SUMMARY_EVERY = 16


class Table(NamedTuple):
    """A table's name and DDL schema."""

    name: str
    schema: str

    def plus(self, columns_ddl: str) -> Table:
        """Return this table with extra columns, which are null in rows written without them."""
        return Table(self.name, f"{self.schema}, {columns_ddl}")

    def conform(self, df: DataFrame, *extra_cols: str) -> DataFrame:
        """Cast `df` to the schema, filling missing columns with null and keeping `extra_cols`."""
        present = set(df.columns)
        return df.select(
            *(
                (col(f.name) if f.name in present else lit(None))
                .cast(f.dataType)
                .alias(f.name)
                for f in StructType.fromDDL(self.schema)
            ),
            *extra_cols,
        )


class Ledger:
    """Transactional tables under `folder`, with commits and stream offsets in `checkpoint_folder`.

    `version` is the number of commits so far.
    """

    def __init__(
        self, spark: SparkSession, folder: str, checkpoint_folder: str | None = None
    ) -> None:
        self.spark, self.folder = spark, folder
        self.checkpoint_folder = checkpoint_folder or join_path(folder, "checkpoint")
        self._log = join_path(self.checkpoint_folder, "commits")
        self.version = 0
        self._marks: dict[str, Any] = {}
        # Each table's folders, with the version that added them.
        self._parts: dict[str, dict[str, int]] = {}
        for commit in self._recent_commits():
            self._apply(commit)

    def mark(self, name: str, default: Any = None) -> Any:
        """Return the latest committed metadata value for `name`."""
        return self._marks.get(name, default)

    def parts(self, table: Table, since: int = 0) -> list[str]:
        """Return a table's data folders committed after version `since` (default: all)."""
        return [
            path
            for path, added in self._parts.get(table.name, {}).items()
            if added > since
        ]

    def read(self, table: Table, since: int = 0) -> DataFrame:
        """Read the rows committed after version `since` (default: all). A new table is empty."""
        if paths := self.parts(table, since):
            return self.spark.read.schema(table.schema).parquet(*paths)
        return table.conform(self.spark.range(0).limit(0).select())

    def begin(self) -> Transaction:
        """Start a transaction."""
        return Transaction(self)

    def write_parts(
        self, table: Table, df: DataFrame, partition_col: str
    ) -> tuple[dict[int, str], DataFrame]:
        """Write `df` partitioned by an integer column, for later transactions to include.

        Return the folders keyed by partition value, and all rows as written.
        """
        path = join_path(self.folder, table.name, uuid.uuid4().hex)
        prefix = f"{partition_col}="
        table.conform(df, partition_col).write.parquet(path, partitionBy=partition_col)
        names = [
            name for name in list_folder(self.spark, path) if name.startswith(prefix)
        ]
        folders = {
            int(name.removeprefix(prefix)): join_path(path, name) for name in names
        }
        return folders, self.spark.read.schema(
            table.plus(f"{partition_col} bigint").schema
        ).parquet(path)

    def record(self, transaction: Transaction) -> None:
        """Commit a transaction atomically."""
        commit = {
            "version": self.version + 1,
            "parts": transaction.parts,
            "replaced": transaction.replaced,
            "marks": transaction.marks,
        }
        if commit["version"] % _SUMMARY_EVERY == 0:
            commit["before"] = {"marks": self._marks, "parts": self._parts}
        commit_df = self.spark.range(1, numPartitions=1).select(lit(json.dumps(commit)))
        commit_df.write.text(
            join_path(self._log, f"{commit['version']:010d}-{uuid.uuid4().hex}")
        )
        self._apply(commit)

    def _apply(self, commit: dict) -> None:
        if snapshot := commit.get("before"):
            self._marks, self._parts = snapshot["marks"], snapshot["parts"]
        for name in commit["replaced"]:
            self._parts[name] = {}
        for name, paths in commit["parts"].items():
            self._parts[name] = self._parts.get(name, {}) | dict.fromkeys(
                paths, commit["version"]
            )
        self._marks |= commit["marks"]
        self.version = commit["version"]

    def _recent_commits(self) -> list[dict]:
        """Read the tail of the log, far enough back to include a snapshot or the first commit."""
        unread = sorted(
            name for name in list_folder(self.spark, self._log) if name[0].isdigit()
        )
        commits = []
        while unread and not any("before" in commit for commit in commits):
            paths = [join_path(self._log, name) for name in unread[-_SUMMARY_EVERY:]]
            commits += [
                json.loads(row.value) for row in self.spark.read.text(paths).collect()
            ]
            del unread[-_SUMMARY_EVERY:]
        commits.sort(key=lambda commit: commit["version"])
        start = commits[0]["version"] if unread else 1
        if [commit["version"] for commit in commits] != list(
            range(start, start + len(commits))
        ):
            raise RuntimeError(
                f"Commits in {self._log} are missing, or two writers ran at once."
            )
        return commits


class Transaction:
    """Staged changes that are written immediately but stay invisible until `commit`."""

    def __init__(self, ledger: Ledger) -> None:
        self.ledger = ledger
        self.parts: dict[str, list[str]] = {}
        self.replaced: list[str] = []
        self.marks: dict[str, Any] = {}

    def include(self, table: Table, path: str) -> None:
        """Add a folder from `Ledger.write_parts` to a table without reading it."""
        self.parts.setdefault(table.name, []).append(path)

    def attach(self, table: Table, path: str) -> DataFrame:
        """Add existing Parquet data to a table without copying it, and return its rows."""
        self.include(table, path)
        return self.ledger.spark.read.schema(table.schema).parquet(path)

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows conformed to the table's schema, and return them as written."""
        path = join_path(self.ledger.folder, table.name, uuid.uuid4().hex)
        table.conform(df).write.parquet(path)
        return self.attach(table, path)

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Replace the table's contents with `df`. Readers see the old data until the commit."""
        self.parts.pop(table.name, None)
        self.replaced.append(table.name)
        return self.append(table, df)

    def commit(self) -> None:
        """Commit the staged changes, making them visible to readers."""
        self.ledger.record(self)
