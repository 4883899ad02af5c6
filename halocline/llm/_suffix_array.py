"""A suffix array over word ids, with vectorized construction and search."""

from __future__ import annotations

import numpy as np

from halocline.llm._arrays import find_runs


class SuffixArray:
    """The suffixes of `symbols`, sorted by their first `depth` symbols.

    Symbols are positive, and zero separates texts. Sorting uses prefix doubling; each pass
    sorts only the suffixes that are still tied.
    """

    def __init__(self, symbols: np.ndarray, depth: int):
        self.symbols = np.concatenate([symbols, np.zeros(depth, symbols.dtype)])
        self.order = np.arange(len(symbols))
        ranks = self.symbols.astype(np.int64)
        tied = np.arange(len(symbols))
        prefix_length = 1
        while len(tied):
            suffixes = self.order[tied]
            keys = ranks[suffixes] << 32 | ranks[suffixes + prefix_length]
            sort_order = np.argsort(keys)
            self.order[tied] = suffixes = suffixes[sort_order]
            starts, sizes = find_runs(keys[sort_order])
            ranks[suffixes] = np.repeat(tied[starts] + 1, sizes)
            prefix_length *= 2
            tied = tied[np.repeat((sizes > 1) & (prefix_length < depth), sizes)]

    def search(
        self, patterns: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the range of suffixes in `order` prefixed by each `patterns[start:start + length]`.

        All ranges are narrowed together, one symbol at a time, and skipped once they are empty.
        """
        low = np.zeros(len(starts), np.int64)
        high = np.full(len(starts), len(self.order))
        active, depth = np.arange(len(starts)), 0
        while len(active):
            targets = patterns[starts[active] + depth]
            low[active] = self._first_at_least(
                targets, depth, low[active], high[active]
            )
            high[active] = self._first_at_least(
                targets + 1, depth, low[active], high[active]
            )
            depth += 1
            active = active[(low[active] < high[active]) & (depth < lengths[active])]
        return low, high

    def _first_at_least(
        self, wanted: np.ndarray, depth: int, low: np.ndarray, high: np.ndarray
    ) -> np.ndarray:
        """Binary-search each range for the lower bound of `wanted` at suffix offset `depth`."""
        while len(active := np.flatnonzero(low < high)):
            mid = (low[active] + high[active]) // 2
            is_less = self.symbols[self.order[mid] + depth] < wanted[active]
            low[active[is_less]] = mid[is_less] + 1
            high[active[~is_less]] = mid[~is_less]
        return low
