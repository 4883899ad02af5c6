"""Fuzzy matching keys for 64-bit fingerprints, based on the binary Golay code.

The Golay code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its
4,096 codewords, called the word's *home*. After a single bit flip, a word decodes to the same
codeword or to one of five others. Each word therefore has one or six *nearby* codewords, which
include the home of every word at distance 1.

A fingerprint is split into two halves of three segments each. If two fingerprints differ in three
bits, one half differs in at most one bit, so two of its segments match: an *anchor* pair.
Fingerprints with the same anchor share a *bucket*. The other four segments form two words, one of
which also differs in at most one bit. A key combines a bucket with a codeword index for one word,
giving over 30 bits. Each key belongs to a single bucket, so a fingerprint can be shuffled to its
six buckets first and its keys generated locally.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 3

# The generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The bit offset and width of each segment.
SEGMENTS = ((0, 11), (11, 11), (22, 10), (32, 11), (43, 11), (54, 10))
_SEGMENT_BITS = max(width for _, width in SEGMENTS)
_N_WORDS = 2
KEYS_PER_BUCKET = _N_WORDS * 2**_INDEX_BITS


def compute_syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ ((words >> (shift + _CHECK_BITS)) & 1) * (
            _GENERATOR_POLYNOMIAL << shift
        )
    return words


def _build_error_patterns() -> np.ndarray:
    """Map each syndrome to its error patterns of up to 4 bits, sorted by weight, padded with -1."""
    bit_combinations = (
        bits for weight in range(5) for bits in combinations(range(_WORD_BITS), weight)
    )
    patterns = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    table = np.full((2**_CHECK_BITS, 6), -1, np.int32)
    pattern_counts = [0] * 2**_CHECK_BITS
    for pattern, syndrome in zip(patterns, compute_syndromes(patterns)):
        table[syndrome, pattern_counts[syndrome]] = pattern
        pattern_counts[syndrome] += 1
    return table


_ERROR_PATTERNS = _build_error_patterns()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return each word's nearby codeword indices, home (nearest) first, padded to six with -1."""
    errors = _ERROR_PATTERNS[compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def compute_buckets(segments: list, max_distance: int) -> list:
    """Return the bucket ID for each anchor pair. Segments may be NumPy arrays or Spark columns."""
    anchors = _get_anchor_pairs(max_distance)
    return [
        (segments[first] * 2**_SEGMENT_BITS + segments[second]) * len(anchors)
        + anchor_index
        for anchor_index, (first, second) in enumerate(anchors)
    ]


def compute_fuzzy_keys(
    fingerprints: np.ndarray,
    max_distance: int,
    home_only: bool,
    buckets: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Return parallel arrays of fuzzy keys and their source fingerprints.

    Keys are generated for each fingerprint's entry in `buckets`, or for all its buckets by default.

    For any two fingerprints within `max_distance`, the keys of at least one include a home key of
    the other. By symmetry, keys smaller than a fingerprint's own home key can be omitted.
    """
    anchors = _get_anchor_pairs(max_distance)
    if buckets is None:
        buckets = np.concatenate(
            compute_buckets(_split_segments(fingerprints), max_distance)
        )
        fingerprints = np.tile(fingerprints, len(anchors))
    non_anchor_indices = np.array(
        [[n for n in range(len(SEGMENTS)) if n not in pair] for pair in anchors]
    )
    segments = np.column_stack(_split_segments(fingerprints))
    non_anchor_segments = np.take_along_axis(
        segments, non_anchor_indices[buckets % len(anchors)], axis=1
    )
    words = (
        non_anchor_segments[:, :_N_WORDS] << _SEGMENT_BITS
        | non_anchor_segments[:, _N_WORDS:]
    )

    key_chunks, fingerprint_chunks = [], []
    for word_index, word in enumerate(words.T):
        indices = find_nearby_codewords(word)[:, : 1 if home_only else None]
        keys = buckets[:, None] * KEYS_PER_BUCKET + indices * _N_WORDS + word_index
        keep_mask = indices >= indices[:, :1]
        key_chunks.append(keys[keep_mask])
        fingerprint_chunks.append(np.repeat(fingerprints, keep_mask.sum(axis=1)))
    return np.concatenate(key_chunks), np.concatenate(fingerprint_chunks)


def _get_anchor_pairs(max_distance: int) -> list[tuple[int, int]]:
    """Return segment pairs such that fingerprints within `max_distance` match on at least one."""
    if max_distance < MAX_DISTANCE:
        return [(0, 1), (2, 3), (4, 5)]
    return [*combinations((0, 1, 2), 2), *combinations((3, 4, 5), 2)]


def _split_segments(fingerprints: np.ndarray) -> list[np.ndarray]:
    return [(fingerprints >> offset) & (2**width - 1) for offset, width in SEGMENTS]
