"""Archive backends that fetch the files referenced by an index or a path list."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import ClassVar, Protocol

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when, xxhash64

from halocline.operators.relational import join_salted
from halocline.sources.lookup import (
    BITMAP_WORDS,
    LOCATION,
    ParquetLookup,
    union_sequentially,
)
from halocline.sources.transport import ConnectionConfig, Downloader, ServerUnavailable
from halocline.workspace import materialize

NOT_FOUND_MESSAGE = "The archive has no such file."
_NO_CONTENT_MESSAGE = "The archive's own download of this file failed."

_DOWNLOAD_BATCH_BYTES = 16 * 2**20


class Archive(Protocol):
    """A set of files that can be looked up by path.

    `read_in_bulk` is true if fetching a subset of files can cost nearly as much as a full scan.
    """

    read_in_bulk: ClassVar[bool]

    def locate(self, entries: DataFrame) -> DataFrame:
        """Return the same rows with any location metadata that speeds up fetching subsets."""

    def files(self, wanted: DataFrame) -> list[DataFrame]:
        """Return only the existing files in `wanted.path`, deduplicated, in one or more batches.

        Each row has `path`, `content` and `error`. If a download failed, `content` is null and
        `error` holds the reason. Batches should be read sequentially.
        """


@dataclass(frozen=True)
class TableArchive:
    """Files stored in a Parquet table of `path`, `arrived_at` and `content`, one row per path.

    Content is read only from data files that contain a requested path, and is never shuffled.
    """

    read_in_bulk: ClassVar[bool] = True

    table: DataFrame
    bitmap_words: int = BITMAP_WORDS

    def locate(self, entries: DataFrame) -> DataFrame:
        return self._lookup().locate(entries)

    def files(self, wanted: DataFrame) -> list[DataFrame]:
        error = when(isnull("content"), _NO_CONTENT_MESSAGE).alias("error")
        return [
            batch.select("path", "content", error)
            for batch in self._lookup().fetch(wanted)
        ]

    def _lookup(self) -> ParquetLookup:
        return ParquetLookup(self.table, ["path"], "arrived_at", self.bitmap_words)


@dataclass(frozen=True)
class UrlArchive:
    """Files fetched by path from FTP servers, web servers or a shared file system.

    `connections` is the number of download tasks; the default is one per core. A failed download
    affects only that file, but an unreachable server or a rejected login fails the job. Otherwise,
    a load would skip every file and advance its checkpoint past them all.
    """

    read_in_bulk: ClassVar[bool] = False

    access: ConnectionConfig = field(default_factory=ConnectionConfig)
    connections: int | None = None

    def locate(self, entries: DataFrame) -> DataFrame:
        return entries

    def files(self, wanted: DataFrame) -> list[DataFrame]:
        config = self.access
        schema = "path string, content binary, error string"
        n_tasks = (
            self.connections or wanted.sparkSession.sparkContext.defaultParallelism
        )
        # Repartition explicitly: paths are tiny next to their files, so Spark would under-partition.
        paths = wanted.select("path").distinct().repartition(n_tasks, xxhash64("path"))
        return [paths.mapInArrow(lambda batches: _download(batches, config), schema)]


def read_folder(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Recursively read a folder's non-empty files as `path`, `arrived_at` and `content` rows."""
    reader = spark.read.format("binaryFile")
    files = reader.load(folder, recursiveFileLookup=True, pathGlobFilter=pattern)
    return files.select("path", col("modificationTime").alias("arrived_at"), "content")


def read_listed_files(
    entries: DataFrame,
    archive: Archive,
    parse: Callable[[DataFrame], DataFrame],
    fetch_condition: Column | None = None,
) -> DataFrame:
    """Join each row to the `parse` output for its file; new columns are null for missing files.

    Each file is fetched and parsed once, even if listed repeatedly, and only the result is
    shuffled. With `fetch_condition`, a file is fetched only if at least one of its rows matches.
    """
    entries = materialize(entries)
    batches = archive.files(
        entries if fetch_condition is None else entries.filter(fetch_condition)
    )
    return join_salted(
        entries.drop(LOCATION),
        union_sequentially(map(parse, batches)),
        ["path"],
        "left",
    )


def _download(
    batches: Iterator[pa.RecordBatch], config: ConnectionConfig
) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(
        {"path": pa.string(), "content": pa.binary(), "error": pa.string()}
    )
    rows, n_bytes = [], 0
    with Downloader(config) as downloader:
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            try:
                rows.append({"path": path, "content": downloader.read(path)})
            except FileNotFoundError:
                continue
            except ServerUnavailable:
                raise
            except OSError as error:
                rows.append({"path": path, "error": str(error)})
            n_bytes += sum(map(len, rows[-1].values()))
            if n_bytes >= _DOWNLOAD_BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, schema)
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
