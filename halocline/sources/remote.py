"""A live feed from the provider: index listings and files are downloaded on the executors."""

from __future__ import annotations

import time
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    explode,
    greatest,
    lit,
    sequence,
    timestamp_micros,
    xxhash64,
)

from halocline.operators import index
from halocline.operators.index import INDEX_KEY
from halocline.sources.archive import Archive, UrlArchive
from halocline.sources.tables import SCHEMAS
from halocline.sources.transport import ConnectionConfig, Downloader
from halocline.workspace import materialize

_Batches = Iterator[pa.RecordBatch]

# Read-ahead past the end of a byte range, to complete its last line.
_OVERSHOOT_BYTES = 2**16


@dataclass(frozen=True)
class RemoteFeed:
    """A feed of listings on servers or shared file systems, and the files under their roots.

    `root` overrides the root declared in the listings, to load from a mirror.
    """

    spark: SparkSession
    global_urls: Sequence[str]
    weekly_urls: Sequence[str]
    access: ConnectionConfig = field(default_factory=ConnectionConfig)
    root: str | None = None
    connections: int | None = None
    range_bytes: int = 32 * 2**20

    def archive(self) -> Archive:
        return UrlArchive(self.access, self.connections)

    def global_lines(self) -> DataFrame:
        """Download the full listings once, in parallel byte ranges."""
        config = self.access
        range_bytes = self.range_bytes
        metadata = self._urls(self.global_urls).mapInArrow(
            lambda batches: _measure(batches, config),
            "index_url string, modified string, size bigint",
        )
        starts = sequence(lit(0), greatest(col("size") - 1, lit(0)), lit(range_bytes))
        ranges = self._spread(
            materialize(metadata).withColumn("start", explode(starts))
        )
        lines = ranges.mapInArrow(
            lambda batches: _download_ranges(batches, config, range_bytes),
            SCHEMAS["global_index"],
        )
        return index.classify_lines(materialize(lines), self.root)

    def polls(self) -> DataFrame:
        """Poll the modification time of every weekly listing in parallel, once per micro-batch."""
        ticks = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        return self._poll(self._urls(self.weekly_urls, ticks))

    def newest_snapshots(self) -> DataFrame:
        poll_results = self._poll(self._urls(self.weekly_urls))
        return materialize(
            poll_results.filter(col("modified").isNotNull()).select(*INDEX_KEY)
        )

    def snapshot_lines(self, wanted: DataFrame) -> DataFrame:
        """Download the requested snapshots, skipping any that have since been overwritten."""
        config = self.access
        snapshots = self._spread(wanted.select(*INDEX_KEY)).mapInArrow(
            lambda batches: _download_snapshots(batches, config),
            SCHEMAS["weekly_indexes"],
        )
        return index.classify_snapshots(materialize(snapshots), self.root)

    def _urls(self, urls: Sequence[str], ticks: DataFrame | None = None) -> DataFrame:
        base_df = self.spark.range(1, numPartitions=1) if ticks is None else ticks
        distinct_urls = lit(sorted(set(urls))).cast("array<string>")
        return self._spread(base_df.select(explode(distinct_urls).alias("index_url")))

    def _spread(self, df: DataFrame) -> DataFrame:
        num_partitions = self.connections or self.spark.sparkContext.defaultParallelism
        return df.repartition(num_partitions, *df.columns)

    def _poll(self, urls: DataFrame) -> DataFrame:
        config = self.access
        poll_results = urls.mapInArrow(
            lambda batches: _ask(batches, config),
            "index_url string, micros bigint, modified string",
        )
        return poll_results.select(
            xxhash64("index_url", "micros").alias("poll_id"),
            "index_url",
            timestamp_micros("micros").alias("polled_at"),
            "modified",
        )


def _rows(batches: _Batches) -> Iterator[tuple]:
    return (tuple(row.values()) for batch in batches for row in batch.to_pylist())


def _measure(batches: _Batches, config: ConnectionConfig) -> _Batches:
    with Downloader(config) as downloader:
        for (url,) in _rows(batches):
            modified, size = downloader.modified(url), downloader.size(url)
            yield pa.record_batch(
                {"index_url": [url], "modified": [modified], "size": [size]}
            )


def _ask(batches: _Batches, config: ConnectionConfig) -> _Batches:
    with Downloader(config) as downloader:
        for (url,) in _rows(batches):
            try:
                modified = downloader.modified(url)
            except OSError:
                modified = None
            now, modified_array = time.time_ns() // 1000, pa.array(
                [modified], pa.string()
            )
            yield pa.record_batch(
                {"index_url": [url], "micros": [now], "modified": modified_array}
            )


def _download_ranges(
    batches: _Batches, config: ConnectionConfig, range_bytes: int
) -> _Batches:
    with Downloader(config) as downloader:
        for url, modified, size, start in _rows(batches):
            lines = _read_lines_in_range(
                downloader, url, start, min(start + range_bytes, size)
            )
            if downloader.modified(url) != modified:
                raise OSError(
                    f"{url} changed while it was being downloaded; start again."
                )
            yield pa.record_batch(
                {
                    "index_url": pa.array([url] * len(lines), pa.string()),
                    "byte_offset": pa.array(lines.keys(), pa.int64()),
                    "line": pa.array(lines.values(), pa.string()),
                }
            )


def _read_lines_in_range(
    downloader: Downloader, url: str, start: int, end: int
) -> dict[int, str]:
    # Include the preceding byte to detect whether the range starts on a line boundary.
    read_start = max(start - 1, 0)
    data = downloader.read(url, read_start, end - read_start + _OVERSHOOT_BYTES)
    while data.find(b"\n", end - read_start - 1) < 0:
        if not (
            chunk := downloader.read(url, read_start + len(data), _OVERSHOOT_BYTES)
        ):
            break
        data += chunk
    raw_lines = data.split(b"\n")
    offsets = accumulate((len(line) + 1 for line in raw_lines), initial=read_start)
    return {
        offset: line.removesuffix(b"\r").decode(errors="replace")
        for offset, line in zip(offsets, raw_lines)
        if start <= offset < end
    }


def _download_snapshots(batches: _Batches, config: ConnectionConfig) -> _Batches:
    with Downloader(config) as downloader:
        for url, modified in _rows(batches):
            try:
                content = downloader.read(url).decode(errors="replace")
                unchanged = downloader.modified(url) == modified
            except FileNotFoundError:
                continue
            if unchanged:
                yield pa.record_batch(
                    {"index_url": [url], "modified": [modified], "content": [content]}
                )
