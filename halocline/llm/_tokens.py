"""Batch-encodes texts to token ids, using a tokenizer definition from the `tokenizers` library."""

from __future__ import annotations

from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from halocline.llm._arrays import sizes_to_offsets, encode, concat_ranges
from halocline.llm._words import TokenizedTexts

_WORDS_PER_CALL = 512
_MAX_REMEMBERED_IDS = 2**23
_PROBE_TEXT = " It's 12 o'clock,\tÉmile!\n\nNew\r\nYork  (x) -\v- a\fb "


class TokenEncoder:
    """Encodes exactly as the tokenizer does, without adding special tokens.

    If the tokenizer encodes words independently and drops whitespace, each distinct word only
    needs encoding once. Its token ids go into a size-limited cache keyed by the word's 64-bit
    hash. Broadcast the encoder to keep the cache for as long as a worker runs the job.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.word_by_word = self._ids(_PROBE_TEXT) == [
            *chain(*map(self._ids, _PROBE_TEXT.split()))
        ]
        self._forget()

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the token ids of each text as a uint32 array, which is empty for a null text."""
        if not self.word_by_word:
            return [
                np.array(self._ids(text or ""), "<u4") for text in texts.to_pylist()
            ]
        words = TokenizedTexts(texts)
        hashes, codes = encode(words.hashes())
        word_idx = np.empty(len(hashes), np.int64)
        word_idx[codes] = np.arange(len(words))
        starts, lengths = self._look_up(hashes, word_idx, words).take(codes, axis=1)
        ids = self._known_ids[concat_ranges(starts, lengths)]
        return np.split(ids, sizes_to_offsets(lengths)[words.bounds[1:-1]])

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _forget(self) -> None:
        # The last hash is a sentinel that keeps every lookup in bounds.
        self._hashes = np.array([2**64 - 1], np.uint64)
        self._starts, self._lengths = np.zeros((2, 1), np.int32)
        self._known_ids = np.empty(0, "<u4")

    def _look_up(
        self, hashes: np.ndarray, word_idx: np.ndarray, words: TokenizedTexts
    ) -> np.ndarray:
        """Return each distinct word's cache offset and token count, encoding and caching misses."""
        if len(self._known_ids) > _MAX_REMEMBERED_IDS:
            self._forget()
        order = np.argsort(hashes)
        cache_idx = np.searchsorted(self._hashes, hashes[order])
        is_miss = self._hashes[cache_idx] != hashes[order]
        ids, lengths = self._encode_words(words.pick(word_idx[order[is_miss]]))
        starts = len(self._known_ids) + sizes_to_offsets(lengths)[:-1]

        spans = np.empty((2, len(hashes)), np.int64)
        spans[:, order] = self._starts[cache_idx], self._lengths[cache_idx]
        spans[:, order[is_miss]] = starts, lengths
        self._hashes = np.insert(
            self._hashes, cache_idx[is_miss], hashes[order[is_miss]]
        )
        self._starts = np.insert(self._starts, cache_idx[is_miss], starts)
        self._lengths = np.insert(self._lengths, cache_idx[is_miss], lengths)
        self._known_ids = np.concatenate([self._known_ids, ids])
        return spans

    def _encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [], np.zeros(len(words), np.int64)
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = [
                w.decode(errors="replace")
                for w in words[start : start + _WORDS_PER_CALL]
            ]
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoded.ids
            np.add.at(lengths, start + np.array(encoded.word_ids, np.int64), 1)
        return np.array(ids, "<u4"), lengths
