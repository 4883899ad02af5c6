"""Text corpus table reader and column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, shiftrightunsigned, xxhash64

from halocline.sources.tables import table_path

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_corpus(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a full corpus table: `documents`, `labels`, `benchmark` or `conversations`."""
    return spark.read.parquet(table_path(data_dir, name))


def document_sort_key() -> Column:
    """Return `doc_id` as a non-null sort key. Null ids sort last, distributed by text hash."""
    fallback_key = shiftrightunsigned(xxhash64("text"), 2) + 2**62
    return coalesce(col("doc_id").cast("long"), fallback_key)


def in_fold(n_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of the `doc_id` string modulo `n_folds` is `fold`. False for a null id."""
    remainder = crc32(col("doc_id").cast("string").cast("binary")) % n_folds
    return remainder.eqNullSafe(fold)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Flatten a struct into top-level columns, replacing existing columns with the same names."""
    temp_col = unique_column_name(df, "fields")
    struct_df = df.withColumn(temp_col, struct)
    field_names = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {name: col(temp_col)[name] for name in field_names}
    ).drop(temp_col)
