"""Fetch wide rows from a Parquet table by key, without shuffling them."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    getbit,
    isnull,
    lit,
    shiftright,
    struct,
    timestamp_micros,
    unix_micros,
    xxhash64,
)

from halocline.operators.relational import join_salted
from halocline.workspace import materialize

LOCATION = "_location"
BITMAP_WORDS = 2**19


@dataclass(frozen=True)
class ParquetLookup:
    """An exact-match lookup on a table read directly from Parquet files.

    A key-only join finds the data file and row index of each match. Only those files are then
    scanned, filtered by a row bitmap. Because the bitmap is broadcast, results are split into
    batches, each covering at most `bitmap_words` words (64 rows each) or a single data file.

    `arrival` names a timestamp column that increases as rows are appended. Its range across the
    matches is used to prune additional row groups.
    """

    table: DataFrame
    keys: Sequence[str]
    arrival: str | None = None
    bitmap_words: int = BITMAP_WORDS

    def locate(self, wanted: DataFrame) -> DataFrame:
        """Add the location of each row's unique match, so fetching a subset skips the key join."""
        locations = self._located().select(*self.keys, LOCATION)
        return join_salted(wanted, locations, list(self.keys), "left")

    def fetch(self, wanted: DataFrame) -> list[DataFrame]:
        """Return each table row matching a key in `wanted` once, in one or more batches."""
        if LOCATION not in wanted.columns:
            # Keys such as paths share long prefixes, so sorting by their hash first is much faster.
            key_hash = xxhash64(*self.keys).alias("_hash")
            distinct_keys = wanted.select(key_hash, *self.keys).distinct()
            locations = self._located().select(key_hash, *self.keys, LOCATION)
            wanted = locations.join(distinct_keys, distinct_keys.columns, "semi")
        bit_mask = call_function("shiftleft", lit(1).cast("bigint"), col("bit"))
        words = (
            wanted.select(f"{LOCATION}.*").dropna(subset="file").groupBy("file", "word")
        )
        bounds = F.min("micros").alias("first"), F.max("micros").alias("last")
        bitmap = materialize(words.agg(bit_or(bit_mask).alias("bits"), *bounds))
        # Collects one row per data file, comparable in size to Spark's own file index.
        bounds = F.min("first").alias("first"), F.max("last").alias("last")
        matched_files = (
            bitmap.groupBy("file").agg(count("*").alias("n_words"), *bounds).collect()
        )

        batches, remaining_words = [[]], self.bitmap_words
        for data_file in matched_files:
            if data_file.n_words > remaining_words and batches[-1]:
                batches.append([])
                remaining_words = self.bitmap_words
            batches[-1].append(data_file)
            remaining_words -= data_file.n_words
        return [self._read(batch, bitmap) for batch in batches]

    def _located(self) -> DataFrame:
        index = col("_metadata.row_index")
        arrival = self.arrival or lit(None).cast("timestamp")
        location = struct(
            xxhash64("_metadata.file_path").alias("file"),
            shiftright(index, 6).alias("word"),
            (index % 64).cast("int").alias("bit"),
            unix_micros(arrival).alias("micros"),
        )
        return self.table.withColumn(LOCATION, location)

    def _read(self, data_files: list[Row], bitmap: DataFrame) -> DataFrame:
        file_ids = [row.file for row in data_files]
        location = col(LOCATION)
        df = self._located().filter(location.file.isin(file_ids))
        if times := [
            t for row in data_files for t in (row.first, row.last) if t is not None
        ]:
            bounds = (timestamp_micros(lit(t)) for t in (min(times), max(times)))
            df = df.filter(col(self.arrival).between(*bounds) | isnull(self.arrival))
        words = bitmap.filter(col("file").isin(file_ids))
        is_set = getbit(words.bits, location.bit) == 1
        join_condition = (
            (location.file == words.file) & (location.word == words.word) & is_set
        )
        return df.join(broadcast(words), join_condition, "semi").drop(LOCATION)


def union_sequentially(batches: Iterable[DataFrame]) -> DataFrame:
    """Union the batches, materializing all but the last so they are computed sequentially."""
    *earlier, last = batches
    return reduce(DataFrame.union, [*map(materialize, earlier), last])
