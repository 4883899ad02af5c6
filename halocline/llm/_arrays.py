"""NumPy helpers for ragged arrays: variable-length lists stored contiguously in a flat array."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each list, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_parent_indices(sizes: np.ndarray) -> np.ndarray:
    """Return the index of each element's parent list."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + size)` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Return the sum of each list. Empty lists sum to zero."""
    non_empty = offsets[1:] > offsets[:-1]
    totals = np.zeros(len(non_empty), dtype)
    totals[non_empty] = np.add.reduceat(
        values[: offsets[-1]], offsets[:-1][non_empty], dtype=dtype
    )
    return totals


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask of rows that differ from the previous row. The first row is always True."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode values, returning the dictionary (in first-seen order) and the indices."""
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy()


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices with a total weight of at most `limit`. Oversized rows get their own."""
    offsets, start = sizes_to_offsets(weights), 0
    while start < len(weights):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.StructArray.from_arrays(
        [pa.array(f) for f in fields.values()], list(fields)
    )


def list_array(
    parent_indices: np.ndarray, n_lists: int, elements: pa.Array
) -> pa.ListArray:
    """Group elements into `n_lists` lists. The elements must be sorted by parent index."""
    offsets = np.searchsorted(parent_indices, np.arange(n_lists + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), elements)
