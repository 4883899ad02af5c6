"""Feeds that expose all of the loader's inputs from one data provider."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from halocline.operators import index
from halocline.operators.index import INDEX_KEY
from halocline.operators.relational import join_lookup
from halocline.sources.archive import Archive, TableArchive
from halocline.sources.tables import read_table, stream_table


class Feed(Protocol):
    """A source of global indexes, weekly indexes, index polls and the indexed files."""

    def archive(self) -> Archive:
        """Return the archive of profile files."""

    def global_lines(self) -> DataFrame:
        """Return the classified lines of the global indexes."""

    def polls(self) -> DataFrame:
        """Stream `poll_id`, `index_url`, `polled_at` and the observed `modified` timestamp."""

    def newest_snapshots(self) -> DataFrame:
        """Return the `index_url` and latest `modified` timestamp of each weekly index."""

    def snapshot_lines(self, wanted: DataFrame) -> DataFrame:
        """Re-read the available snapshots in `wanted` and return their classified lines."""


@dataclass(frozen=True)
class TableFeed:
    """A feed whose indexes, polls and files have been landed as tables in one folder."""

    spark: SparkSession
    data_dir: str
    root: str | None = None

    def table(self, name: str) -> DataFrame:
        """Read the named table from `data_dir`."""
        return read_table(self.spark, self.data_dir, name)

    def archive(self) -> Archive:
        return TableArchive(self.table("archive_files"))

    def global_lines(self) -> DataFrame:
        return index.classify_lines(self.table("global_index"), self.root)

    def polls(self) -> DataFrame:
        return stream_table(self.spark, self.data_dir, "index_polls")

    def newest_snapshots(self) -> DataFrame:
        snapshots_by_url = self.table("weekly_indexes").groupBy("index_url")
        return snapshots_by_url.agg(F.max("modified").alias("modified"))

    def snapshot_lines(self, wanted: DataFrame | None = None) -> DataFrame:
        """Return the classified lines of the snapshots in `wanted` (default: all snapshots)."""
        snapshots = self.table("weekly_indexes")
        if wanted is not None:
            snapshots = join_lookup(
                snapshots, wanted.select(*INDEX_KEY), INDEX_KEY, "semi"
            )
        return index.classify_snapshots(snapshots, self.root)

    def all_lines(self) -> DataFrame:
        """Return the classified lines of the global indexes and all snapshots."""
        return self.global_lines().unionByName(self.snapshot_lines())

    def global_entries(self) -> DataFrame:
        """Return the entries of the global indexes."""
        return index.entries(self.global_lines())
