"""Batch texts into size-limited blocks for NumPy processing, regardless of partition size."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, col

from halocline.llm._arrays import slice_by_weight

# Session config for how many bytes of text a task aggregates before shuffling the result.
# A Python worker needs about 40x this much memory. Shard sizes scale with this value.
BLOCK_BYTES_CONFIG_KEY = "spark.halocline.textBlockBytes"
_DEFAULT_BLOCK_BYTES = 4 * 2**20

# When texts are processed independently, a block only has to amortise the NumPy call overhead.
SMALL_BLOCK_BYTES = 2**19
_ROW_OVERHEAD_BYTES = 64


def block_bytes(spark: SparkSession) -> int:
    return int(spark.conf.get(BLOCK_BYTES_CONFIG_KEY, str(_DEFAULT_BLOCK_BYTES)))


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], columns: str | tuple[str, ...], limit: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks with at most `limit` bytes in `columns`, or one oversized row."""
    column_names = [columns] if isinstance(columns, str) else columns
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        if batch.num_rows:
            rows = pa.concat_batches([*pending, batch]) if pending else batch
            *full_slices, last_slice = slice_by_weight(
                sum(_estimate_row_bytes(rows[name]) for name in column_names), limit
            )
            yield from (rows[row_slice] for row_slice in full_slices)
            pending = [rows[last_slice]]
    yield from pending


def iter_text_blocks(
    texts: pa.Array | pa.ChunkedArray, limit: int
) -> Iterator[pa.Array]:
    """Yield zero-copy slices of at most `limit` bytes. An oversized text gets its own slice."""
    chunks = texts.chunks if isinstance(texts, pa.ChunkedArray) else [texts]
    return (
        chunk[row_slice]
        for chunk in chunks
        for row_slice in slice_by_weight(_estimate_row_bytes(chunk), limit)
    )


def make_text_udf(
    batch_fn: Callable[[pa.Array], pa.Array],
    return_type: str,
    limit: int = SMALL_BLOCK_BYTES,
) -> Callable[[Column | str], Column]:
    """Wrap a function over an array of texts as an Arrow UDF."""

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield from map(batch_fn, iter_text_blocks(texts, limit))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    text_udf = arrow_udf(process_batches, return_type).asNondeterministic()
    return lambda text: text_udf(
        (col(text) if isinstance(text, str) else text).cast("string")
    )


def broadcast(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast a bounded-size object with its class, which may not be installed on the workers."""
    return spark.sparkContext.broadcast(_PickledByValue(value))


class _PickledByValue:
    def __init__(self, value: object):
        self.pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self.pickled,)


def _estimate_row_bytes(texts: pa.Array) -> np.ndarray:
    return pc.binary_length(texts).fill_null(0).to_numpy() + _ROW_OVERHEAD_BYTES
