"""Candidate filters for an exact Jaccard similarity join on token sets, with no false negatives.

With tokens sorted by ascending frequency, two similar sets must share a token in their prefixes
(prefix filter), must be of similar size (length filter), and must have enough tokens left after
the shared one (positional filter); see Xiao et al., "Efficient Similarity Joins for Near
Duplicate Detection" (2008). A parity bitmap of each set then prunes nearly all remaining false
positives, since each bit in which two bitmaps differ implies a token that only one set contains.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa

from halocline.llm._arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
)
from halocline.llm._shards import make_records
from halocline.llm._words import TokenizedTexts, combine_hashes

# A sort key packs a line's index within its block above a token (a word hash). To sort by
# frequency, the high bits of the token are replaced with its quantized frequency level.
MAX_LINES = 2**14
_TOKEN_BITS, _LEVEL_SHIFT = 50, 43

# A bitmap has one 64-bit lane for roughly every 80 tokens in its set.
_LANE_COUNTS = (1, 2, 4, 8, 16, 64)
_WORDS_PER_LANE = 80
_NO_LIMIT = 2**31 - 1
_PAIRS_PER_BATCH = 2**17


def entry_dtype(lanes: int) -> np.dtype:
    """Return the record dtype for one prefix token of one line.

    `reach` is the largest set size that passes the positional filter at this token. Entries for a
    frequent token are salted across `n_parts` partitions, and `part` is this entry's partition.
    """
    routing_fields = [
        ("token", "u4"),
        ("part", "u4"),
        ("n_parts", "u4"),
        ("indexed", "?"),
        ("probing", "?"),
    ]
    line_fields = [("doc", "i8"), ("number", "i4"), ("size", "i4"), ("reach", "i4")]
    return np.dtype([*routing_fields, *line_fields, ("bitmap", "u8", (lanes,))])


def build_token_sets(lines: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each line's distinct tokens as one flat array, and the token count per line."""
    if len(lines) > MAX_LINES:
        raise ValueError(f"At most {MAX_LINES} lines fit into one sort.")
    words = TokenizedTexts(lines, lower=True)
    keys = words.owners().view(np.uint64) << _TOKEN_BITS | words.hashes() >> (
        64 - _TOKEN_BITS
    )
    keys.sort()
    distinct_idx = np.flatnonzero(run_start_mask(keys))
    return keys[distinct_idx] & (2**_TOKEN_BITS - 1), np.diff(
        np.searchsorted(distinct_idx, words.bounds)
    )


def quantize_frequencies(counts: np.ndarray) -> np.ndarray:
    """Quantize frequencies on a log scale. Level 0 means a token occurs in at most one line."""
    return np.ceil(2 * np.log2(np.maximum(counts, 1))).astype(np.uint8)


def build_prefix_entries(
    lines: pa.RecordBatch, levels: np.ndarray, threshold: Fraction, partition_size: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield prefix entries for a batch of lines (`doc`, `number`, `line`), per bitmap width.

    A pair is compared at the width of its smaller set, so a set is also emitted at each narrower
    width where it may have matches.
    """
    tokens, sizes = build_token_sets(lines["line"])
    keys = sizes_to_parent_indices(sizes).view(np.uint64) << _TOKEN_BITS | tokens & (
        2**_LEVEL_SHIFT - 1
    )
    keys |= (
        levels[(tokens & (len(levels) - 1)).view(np.int64)].astype(np.uint64)
        << _LEVEL_SHIFT
    )
    sorted_tokens = (np.sort(keys) & (2**_TOKEN_BITS - 1)).view(np.int64)
    offsets = sizes_to_offsets(sizes)

    numerator = threshold.numerator
    denominator = threshold.denominator
    min_sizes = _min_candidate_size(sizes, threshold)
    n_parts = np.minimum(np.ceil(2 ** (np.arange(128) / 2) / partition_size), _NO_LIMIT)
    prev_max_size = 0
    for lanes in _LANE_COUNTS:
        max_size = lanes * _WORDS_PER_LANE if lanes < _LANE_COUNTS[-1] else _NO_LIMIT
        # Skip sets so small that only an identical set could match them.
        is_eligible = (
            (sizes > prev_max_size)
            & (min_sizes <= max_size)
            & (sizes * denominator // numerator > sizes)
        )
        selected = np.flatnonzero(is_eligible)
        prev_max_size = max_size
        if not len(selected):
            continue
        bitmaps = _bitmaps(
            sorted_tokens[concat_ranges(offsets[selected], sizes[selected])],
            sizes[selected],
            lanes,
        )
        prefix_lengths = (sizes - min_sizes + 1)[selected]
        token_idx = concat_ranges(offsets[selected], prefix_lengths)
        is_shared = sorted_tokens[token_idx] >> _LEVEL_SHIFT > 0
        token_idx = token_idx[is_shared]
        bitmap_idx = sizes_to_parent_indices(prefix_lengths)[is_shared]
        line_idx = selected[bitmap_idx]
        max_match_sizes = (offsets[line_idx + 1] - token_idx) * (
            denominator + numerator
        ) // numerator - sizes[line_idx]
        entries = make_records(
            entry_dtype(lanes),
            token=sorted_tokens[token_idx] & (2**32 - 1),
            n_parts=n_parts[sorted_tokens[token_idx] >> _LEVEL_SHIFT],
            indexed=True,
            probing=True,
            doc=lines["doc"].to_numpy()[line_idx],
            number=lines["number"].to_numpy()[line_idx],
            size=sizes[line_idx],
            reach=np.minimum(
                max_match_sizes,
                np.where(sizes[line_idx] > max_size, max_size, _NO_LIMIT),
            ),
            bitmap=bitmaps.take(bitmap_idx, axis=0),
        )
        salt = combine_hashes(
            entries["doc"].astype(np.uint64), entries["number"].astype(np.uint64)
        )
        entries["part"] = salt % entries["n_parts"]
        yield lanes, entries


def find_candidate_pairs(
    probes: np.ndarray, index: np.ndarray, threshold: Fraction, wanted: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find up to `wanted` earlier entries per probe that share its token and pass all filters.

    Both inputs must be sorted by `bucket_keys`. Returns the pairs as indices into `probes` and
    `index`, and a mask of the probes that may have more candidates.
    """
    keys = bucket_keys(index)
    min_sizes = _min_candidate_size(probes["size"].astype(np.int64), threshold)
    low = np.searchsorted(keys, bucket_keys(probes, min_sizes))
    high = np.searchsorted(keys, bucket_keys(probes, probes["reach"]), "right")
    probe_cols, index_cols = (
        {name: side[name].copy() for name in side.dtype.names}
        for side in (probes, index)
    )

    pairs = [np.empty((2, 0), np.int64)]
    n_found = np.zeros(len(probes), np.int64)
    batch_size = _PAIRS_PER_BATCH // probes["bitmap"].shape[1]
    active, stride = np.flatnonzero(low < high), 2
    while len(active):
        stride = max(2, min(2 * stride, batch_size // len(active)))
        steps = np.minimum(high[active] - low[active], stride)
        candidates = np.repeat(active, steps), concat_ranges(low[active], steps)
        probe, other = _filter_pairs(probe_cols, index_cols, *candidates, threshold)
        starts, counts = find_runs(probe)
        within_limit = concat_ranges(n_found[probe[starts]], counts) < wanted
        pairs.append(np.stack([probe[within_limit], other[within_limit]]))
        n_found[probe[starts]] += counts
        low[active] += steps
        active = active[(low[active] < high[active]) & (n_found[active] <= wanted)]
    return *np.hstack(pairs), n_found > wanted


def bucket_keys(entries: np.ndarray, sizes: np.ndarray | None = None) -> np.ndarray:
    """Build (token, size) sort keys, so that the length filter becomes a range lookup."""
    sizes = entries["size"] if sizes is None else sizes
    return entries["token"].astype(np.uint64) << 32 | sizes.astype(np.uint64)


def _filter_pairs(
    probe_cols: dict,
    index_cols: dict,
    probe: np.ndarray,
    other: np.ndarray,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    passes_positional = index_cols["reach"][other] >= probe_cols["size"][probe]
    valid_idx = np.flatnonzero(
        passes_positional & (index_cols["doc"][other] <= probe_cols["doc"][probe])
    )
    probe, other = probe[valid_idx], other[valid_idx]

    bitmap_xor = probe_cols["bitmap"].take(probe, axis=0) ^ index_cols["bitmap"].take(
        other, axis=0
    )
    hamming_distance = np.bitwise_count(bitmap_xor).sum(axis=1, dtype=np.int64)
    total_size = probe_cols["size"][probe].astype(np.int64) + index_cols["size"][other]
    numerator = threshold.numerator
    denominator = threshold.denominator
    valid_idx = np.flatnonzero(
        hamming_distance * (denominator + numerator)
        <= total_size * (denominator - numerator)
    )
    probe, other = probe[valid_idx], other[valid_idx]

    is_earlier = index_cols["doc"][other] < probe_cols["doc"][probe]
    is_earlier |= index_cols["number"][other] < probe_cols["number"][probe]
    return probe[is_earlier], other[is_earlier]


def _min_candidate_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    return -(-sizes * threshold.numerator // threshold.denominator)


def _bitmaps(tokens: np.ndarray, sizes: np.ndarray, lanes: int) -> np.ndarray:
    n_bits = 64 * lanes
    bits = sizes_to_parent_indices(sizes) * n_bits + (tokens >> 28 & (n_bits - 1))
    parities = np.bincount(bits, minlength=len(sizes) * n_bits).astype(np.uint8) & 1
    return np.packbits(parities).view(np.uint64).reshape(-1, lanes)
