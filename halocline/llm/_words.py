"""Vectorized word tokenization that avoids creating a Python object per word."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash

from halocline.llm._arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
)

_WHITESPACE = b" \t\n\v\f\r"
_ALPHANUMERIC = bytes(byte for byte in range(256) if byte >= 128 or chr(byte).isalnum())

# Split modes. Each maps every byte to a class, and a word is a run of one nonzero class.
SPLIT_ON_WHITESPACE = bytes(byte not in _WHITESPACE for byte in range(256))
SPLIT_DROP_PUNCTUATION = bytes(byte in _ALPHANUMERIC for byte in range(256))
SPLIT_ISOLATE_PUNCTUATION = bytes(
    map(sum, zip(SPLIT_ON_WHITESPACE, SPLIT_DROP_PUNCTUATION))
)

# Hashing is vectorized for words up to this many bytes; the few longer ones are hashed one by one.
_SHORT_WORD_BYTES = 32
_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts:
    """The words of a batch of texts, stored in one flat buffer.

    A null text has no words, and `lower` lowercases ASCII letters only.

    Word i is `data[starts[i]:ends[i]]`. Text t has `counts[t]` words, starting at word `bounds[t]`,
    and its bytes, followed by one space, lie between `text_bounds[t]` and `text_bounds[t + 1]`.
    """

    def __init__(
        self, texts: pa.Array, split: bytes = SPLIT_ON_WHITESPACE, lower: bool = False
    ):
        encoded = (
            texts.cast(pa.large_binary()).fill_null(b"").to_numpy(zero_copy_only=False)
        )
        # Padding gives every word a boundary on both sides and keeps 8-byte reads in bounds.
        data = b" ".join([b"", *encoded, b" " * 8])
        self.data = data.lower() if lower else data
        self.text_bounds = 1 + sizes_to_offsets(
            np.fromiter(map(len, encoded), np.int64) + 1
        )

        byte_classes = np.frombuffer(self.data.translate(split), np.uint8)
        boundaries = np.flatnonzero(byte_classes[1:] != byte_classes[:-1]) + 1
        if max(split) == 1:
            self.starts = boundaries[0::2]
            self.ends = boundaries[1::2]
        else:
            start_idx = np.flatnonzero(byte_classes[boundaries])
            self.starts = boundaries[start_idx]
            self.ends = boundaries[start_idx + 1]
        self.bounds = np.searchsorted(self.starts, self.text_bounds)
        self.counts = np.diff(self.bounds)

    def __len__(self) -> int:
        return len(self.starts)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return sizes_to_parent_indices(self.counts)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each `width`-word n-gram within a text, and the count per text."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), counts

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `max_bytes` bytes."""
        sizes = self.ends - self.starts
        sizes = sizes if max_bytes is None else np.minimum(sizes, max_bytes)
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        first_chunk = uint64_view[self.starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]
        hashes = combine_hashes(sizes.view(np.uint64), first_chunk)
        active = np.flatnonzero(sizes > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining = sizes[active] - offset
            next_chunk = (
                uint64_view[self.starts[active] + offset]
                & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[active] = combine_hashes(hashes[active], next_chunk)
            active = active[remaining > 8]
        hashes[active] = np.fromiter(
            map(xxhash.xxh64_intdigest, self.pick(active)), np.uint64
        )
        return hashes

    def pick(self, indices: np.ndarray) -> list[bytes]:
        """Return the words at the given indices."""
        spans = zip(self.starts[indices].tolist(), self.ends[indices].tolist())
        return [self.data[start:end] for start, end in spans]

    def spaced(self) -> tuple[bytes, np.ndarray]:
        """Return a buffer of all words, each followed by one space, and their offsets in it.

        Words must be separated by at least one byte in the input.
        """
        offsets = sizes_to_offsets(self.ends - self.starts + 1)
        gap_starts = np.concatenate([[0], self.ends + 1])
        gap_sizes = np.append(self.starts, len(self.data)) - gap_starts
        gaps = np.flatnonzero(gap_sizes)
        joined = np.delete(
            np.frombuffer(self.data, np.uint8),
            concat_ranges(gap_starts[gaps], gap_sizes[gaps]),
        )
        joined[offsets[1:] - 1] = ord(" ")
        return joined.tobytes(), offsets

    def values(self) -> pa.Array:
        """Return the words as an Arrow array, each with a trailing space."""
        joined, offsets = self.spaced()
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(joined)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Hash pairs of unsigned 64-bit integers, using the SplitMix64 constants."""
    mixed = first * _GOLDEN_RATIO
    mixed += second
    mixed ^= mixed >> 30
    mixed *= 0xBF58476D1CE4E5B9
    mixed ^= mixed >> 27
    mixed *= 0x94D049BB133111EB
    mixed ^= mixed >> 31
    return mixed


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a hash for each full sliding window of `width` words."""
    if width == 1:
        return hashes
    if width % 2:
        return combine_hashes(
            window_hashes(hashes, width - 1)[:-1], hashes[width - 1 :]
        )
    half_hashes = window_hashes(hashes, width // 2)
    return combine_hashes(half_hashes[: -(width // 2)], half_hashes[width // 2 :])
