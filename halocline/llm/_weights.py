"""Stores a fitted model as a Parquet table of named arrays, on any file system Spark supports.

Arrays use the NumPy `.npy` format with pickling disabled, so reading an untrusted table cannot
execute code.
"""

from __future__ import annotations

import io
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import SparkSession

_SCHEMA = "name string, content binary"


def write_arrays(
    spark: SparkSession, path: str, arrays: Mapping[str, ArrayLike]
) -> None:
    """Write a new table with one row per array. An existing table is never overwritten."""
    table = pa.table(
        {"name": list(arrays), "content": list(map(_serialize_array, arrays.values()))}
    )
    spark.createDataFrame(table, _SCHEMA).write.parquet(path)


def read_arrays(spark: SparkSession, path: str) -> dict[str, np.ndarray]:
    rows = spark.read.schema(_SCHEMA).parquet(path).collect()
    return {
        name: np.load(io.BytesIO(content), allow_pickle=False) for name, content in rows
    }


def _serialize_array(array: ArrayLike) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, array, allow_pickle=False)
    return buffer.getvalue()
