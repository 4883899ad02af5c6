"""Read indexes and path lists from text files, with the same schemas as their tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
)

from halocline.functions import stamps
from halocline.operators import ordering


def read_index_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read index files of any size as rows of `index_url`, `byte_offset` and `line`.

    Files are read in parallel splits; a line's offset is the total length of the preceding lines.
    """
    raw_lines = spark.read.text(paths, lineSep="\n").select(
        col("_metadata.file_path").alias("index_url"),
        col("_metadata.file_block_start").alias(ordering.BLOCK),
        monotonically_increasing_id().alias("row"),
        "value",
    )
    length = octet_length("value") + 1
    with_offsets = ordering.with_block_windows(
        raw_lines, ["index_url"], ["row"], end=ordering.running_sum(length)
    )
    return with_offsets.select(
        "index_url",
        (col("end") - length).alias("byte_offset"),
        regexp_replace("value", r"\r\z", "").alias("line"),
    )


def read_snapshots(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read small index files as one row each, with `index_url`, `modified` and `content`."""
    return spark.read.text(paths, wholetext=True).select(
        col("_metadata.file_path").alias("index_url"),
        stamps.from_timestamp(col("_metadata.file_modification_time")).alias(
            "modified"
        ),
        col("value").alias("content"),
    )


def read_path_lists(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Read text files with one path per line as rows of `list_name` and `line`."""
    return spark.read.text(paths).select(
        col("_metadata.file_name").alias("list_name"), col("value").alias("line")
    )
