"""Helpers for shuffling small fixed-size records, packed many per row.

Some operators shuffle one record per word of the corpus. As Spark rows these would take several
times the size of the text, so all records from one block to one shard are serialized into a
single binary cell. Cells use a byte-transposed layout (the first byte of every record, then the
second, and so on), which lets Spark compress low-entropy bytes efficiently.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from halocline.llm._arrays import find_runs
from halocline.llm._blocks import block_bytes

CELL_SCHEMA = "shard int, cell binary"


def estimate_shard_count(spark: SparkSession, text_bytes: int) -> int:
    """Return a shard count large enough that each shard covers at most one block of text."""
    min_shards = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(min_shards, math.ceil(text_bytes / block_bytes(spark)))


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition 64-bit hashes evenly, so that sorted hashes are also sorted by shard."""
    return (((hashes >> 32) * np.uint64(n_shards)) >> 32).astype(np.int32)


def repartition_by_shard(df: DataFrame, n_shards: int) -> DataFrame:
    """Repartition so that each `shard` value has its own partition."""
    return df.repartitionById(n_shards, "shard")


def serialize_records(records: np.ndarray) -> bytes:
    as_bytes = np.ascontiguousarray(records).view(np.uint8)
    return as_bytes.reshape(len(records), records.itemsize).T.copy().tobytes()


def deserialize_records(
    cells: pa.Array | pa.ChunkedArray, dtype: np.dtype
) -> np.ndarray:
    """Deserialize binary cells into a single record array, preserving order."""
    record_size = np.dtype(dtype).itemsize
    byte_planes = [
        np.frombuffer(cell, np.uint8).reshape(record_size, -1)
        for cell in cells.to_pylist()
    ]
    concatenated = np.concatenate(
        [np.empty((record_size, 0), np.uint8), *byte_planes], axis=1
    )
    return concatenated.T.copy().reshape(-1).view(dtype)


def scatter_to_shards(
    records: np.ndarray, shards: np.ndarray, **constants: pa.Scalar
) -> pa.RecordBatch:
    """Pack records into one row per non-empty shard: `shard`, `cell` and the constant columns."""
    if np.any(shards[1:] < shards[:-1]):
        order = np.argsort(
            shards.astype(np.min_scalar_type(shards.max())), kind="stable"
        )
        records, shards = records.take(order), shards[order]
    starts, sizes = find_runs(shards)
    cells = [
        serialize_records(records[start : start + size])
        for start, size in zip(starts, sizes)
    ]
    columns = {
        "shard": pa.array(shards[starts], pa.int32()),
        "cell": pa.array(cells, pa.binary()),
    }
    return pa.record_batch(
        columns | {k: pa.repeat(v, len(cells)) for k, v in constants.items()}
    )


def make_records(dtype: np.dtype, **fields: np.ndarray) -> np.ndarray:
    """Build a structured array from the given field values. Omitted fields default to zero."""
    records = np.zeros(len(next(iter(fields.values()))), dtype)
    for name, values in fields.items():
        records[name] = values
    return records
