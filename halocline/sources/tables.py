"""Batch and streaming access to the Parquet tables in a data directory, with explicit schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc

from halocline.functions.stamps import MIN_STAMP
from halocline.workspace import join_path

PROFILE_SCHEMA = (
    "juld double, cycle_number int, float_serial_no string, "
    "pres array<double>, temp array<double>, psal array<double>, "
    "longitude double, latitude double, config_mission_number int, "
    "platform_type string, project_name string, platform_number string, date_update string"
)

SCHEMAS = {
    "global_index": "index_url string, byte_offset bigint, line string",
    "weekly_indexes": "index_url string, modified string, content string",
    "index_polls": "poll_id bigint, index_url string, polled_at timestamp, modified string",
    "archive_files": "path string, arrived_at timestamp, content binary",
    "path_lists": "list_name string, line string",
    "stored_profiles": f"record_id bigint, {PROFILE_SCHEMA}",
    "progress_log": "seq bigint, progress string",
}

# Micro-batch size limit, so a stream that starts with a large backlog processes it incrementally.
_BYTES_PER_BATCH = 64 * 2**30


def table_path(data_dir: str, name: str) -> str:
    """Return a table's path, which may be a single Parquet file or a directory of them."""
    return join_path(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the append-only profile store, including duplicates and superseded versions."""
    return read_table(spark, data_dir, "stored_profiles")


def write_table(df: DataFrame, output_dir: str, name: str) -> DataFrame:
    """Write a new table and read it back. An existing table is never overwritten."""
    path = table_path(output_dir, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table as a stream, picking up files as they are added."""
    # The file source only accepts a single file through a glob, which may silently match
    # nothing. A batch read first raises the usual error if the directory is wrong.
    read_table(spark, data_dir, name)
    pattern = table_path(data_dir, "{" + name + "}")
    reader = spark.readStream.schema(SCHEMAS[name]).option(
        "maxBytesPerTrigger", _BYTES_PER_BATCH
    )
    return reader.parquet(pattern)


def read_progress(spark: SparkSession, data_dir: str) -> str:
    """Return the last checkpoint saved in `progress_log`, even if an earlier one is ahead of it."""
    checkpoints = read_table(spark, data_dir, "progress_log")
    latest = checkpoints.orderBy(desc("seq")).first()
    return latest.progress if latest else MIN_STAMP
