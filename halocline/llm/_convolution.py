"""A small convolutional text classifier in NumPy, based on Kim (2014).

Each word vector is the sum of two hashed embeddings, one for the word and one for its stem. Filters
of several widths are convolved over these vectors, and the activations are max-pooled over spans of
a few words. The output layer takes each filter's global maximum and its mean across spans. The mean
distinguishes a text that is toxic throughout from a long one that quotes a single insult.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from halocline.llm._arrays import (
    sizes_to_offsets,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
)
from halocline.llm._blocks import SMALL_BLOCK_BYTES, iter_text_blocks
from halocline.llm._examples import sigmoid
from halocline.llm._weights import read_arrays, write_arrays
from halocline.llm._words import SPLIT_DROP_PUNCTUATION, TokenizedTexts, window_hashes

_BATCH_SIZE = 32
_PASSES, _MIN_STEPS = 2, 300
_RATE, _EMBEDDING_RATE = 0.02, 0.02
_MOMENTUM, _SCALE_MEMORY = 0.9, 0.99

# Priors: the fraction of words that are markers (indicators of label 1), and their precision.
_MARKER_SHARE, _MARKER_RELIABILITY = 1e-3, 0.9


class Architecture(NamedTuple):
    """Network hyperparameters.

    Of the `2**bits` hash buckets, only those seen in training get an embedding.
    """

    bits: int = 23
    stem_bytes: int = 5
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 4
    span: int = 16


class ConvolutionalNetwork:
    """Binary text classifier, trained at construction on untruncated texts and their 0/1 labels."""

    def __init__(
        self,
        texts: pa.ChunkedArray,
        targets: np.ndarray,
        shape: Architecture = Architecture(),
    ):
        self.shape, rng = shape, np.random.default_rng(0)
        examples, targets = _deduplicate_by_minhash(self._each_text(texts), targets)
        self.vocabulary, marker_probs = _estimate_marker_probabilities(
            examples, targets
        )
        self._rows: np.ndarray | None = None

        # Row 0 is for padding and out-of-vocabulary words. Initialise from marker probabilities,
        # which need only a few dozen examples; random initialisation would overfit on so few.
        self.embeddings = np.zeros(
            (len(self.vocabulary) + 1, shape.dimensions), np.float32
        )
        self.embeddings[1:, 0] = marker_probs
        widths = np.repeat(shape.widths, shape.filters_per_width)
        self._within_width = np.arange(max(widths))[:, None, None] < widths
        filters = rng.normal(0, 0.1, (max(widths), shape.dimensions, len(widths)))
        filters[:, 0] += 1 / widths
        self.layers = {
            "filters": (filters * self._within_width).astype(np.float32),
            "biases": np.zeros(len(widths), np.float32),
            "output": np.repeat(np.float32([2, 0]), len(widths)),
            "intercept": np.float32([-3 if len(targets) else 0]),
        }
        for example in examples:
            example[:] = self._rows_of(example)
        if examples:
            self._fit(examples, targets, rng)

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_rows": None}

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the network as a new Parquet table, so it can score other corpora without labels."""
        embedding_arrays = {
            "vocabulary": self.vocabulary,
            "embeddings": self.embeddings,
        }
        write_arrays(spark, path, self.shape._asdict() | embedding_arrays | self.layers)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ConvolutionalNetwork:
        """Load a network written by `save`. Its scores are identical to the original's."""
        arrays = read_arrays(spark, path)
        shape = Architecture(*(arrays[name].tolist() for name in Architecture._fields))
        shape = shape._replace(widths=tuple(shape.widths))
        network = cls(pa.chunked_array([], pa.string()), np.empty(0), shape)
        network.vocabulary, network.embeddings = (
            arrays["vocabulary"],
            arrays["embeddings"],
        )
        network.layers = {name: arrays[name] for name in network.layers}
        return network

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        buckets, word_counts = self._buckets(texts)
        return sigmoid(
            self.forward(self._rows_of(buckets), word_counts)[0].astype(np.float64)
        )

    def forward(
        self, input_ids: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, Callable]:
        """Run the forward pass and return one logit per text, plus a backward function.

        `input_ids` holds the word and stem embedding indices of each word. The backward function
        takes the gradient of the logits and returns the layer and word vector gradients.
        """
        layers = self.layers
        span = self.shape.span
        max_width = max(self.shape.widths)
        # Pad each text to whole spans, with enough left padding that no filter overlaps two texts.
        n_spans = (word_counts + max_width - 1) // span + 1
        starts = sizes_to_offsets(n_spans)[:-1]
        text_indices = sizes_to_parent_indices(n_spans)
        positions = concat_ranges(starts * span + max_width - 1, word_counts)
        size = len(text_indices) * span
        padded = np.zeros((2, size + max_width), np.int32)
        padded[0, positions], padded[1, positions] = input_ids
        vectors = self.embeddings.take(padded[0], axis=0) + self.embeddings.take(
            padded[1], axis=0
        )

        conv_out = sum(
            vectors[k : k + size] @ layers["filters"][k] for k in range(max_width)
        )
        conv_out = conv_out.reshape(len(text_indices), span, -1)
        pooled = np.maximum(conv_out.max(axis=1) + layers["biases"], 0)
        means = np.add.reduceat(pooled, starts) / n_spans[:, None].astype(pooled.dtype)
        maxima = np.maximum.reduceat(pooled, starts)
        features = np.hstack([means, maxima])

        def backward(
            grad_logits: np.ndarray,
        ) -> tuple[dict[str, np.ndarray], np.ndarray]:
            grad_means, grad_maxima = np.hsplit(
                np.outer(grad_logits, layers["output"]), 2
            )
            is_max = pooled == maxima[text_indices]
            grad_maxima /= np.add.reduceat(is_max, starts, dtype=np.int64)
            grad_pooled = (grad_means / n_spans[:, None])[text_indices] + grad_maxima[
                text_indices
            ] * is_max
            grad_pooled *= pooled > 0
            grad_conv = np.zeros_like(conv_out)
            np.put_along_axis(
                grad_conv, conv_out.argmax(axis=1)[:, None], grad_pooled[:, None], 1
            )
            grad_conv, grad_vectors = grad_conv.reshape(size, -1), np.zeros_like(
                vectors
            )
            for k in range(max_width):
                grad_vectors[k : k + size] += grad_conv @ layers["filters"][k].T
            grad_filters = np.stack(
                [vectors[k : k + size].T @ grad_conv for k in range(max_width)]
            )
            gradients = {
                "filters": grad_filters * self._within_width,
                "biases": grad_pooled.sum(axis=0),
                "output": grad_logits @ features,
                "intercept": grad_logits.sum(keepdims=True),
            }
            return gradients, grad_vectors.take(positions, axis=0)

        return features @ layers["output"] + layers["intercept"], backward

    def _fit(
        self, examples: list[np.ndarray], targets: np.ndarray, rng: np.random.Generator
    ):
        """Train layers with Adam and embeddings with SGD, which keeps rare-word updates small."""
        n_steps = max(_MIN_STEPS, math.ceil(_PASSES * len(examples) / _BATCH_SIZE))
        exp_avg = dict.fromkeys(self.layers, 0)
        exp_avg_sq = dict.fromkeys(self.layers, 0)
        for step in range(1, n_steps + 1):
            batch = rng.choice(
                len(examples), min(_BATCH_SIZE, len(examples)), replace=False
            )
            input_ids = np.hstack([examples[i] for i in batch])
            logits, backward = self.forward(
                input_ids, np.array([examples[i].shape[1] for i in batch])
            )
            gradients, grad_vectors = backward(
                (sigmoid(logits) - targets[batch]) / len(batch)
            )

            lr_decay = 1 - (step - 1) / n_steps
            for name, gradient in gradients.items():
                exp_avg[name] = _MOMENTUM * exp_avg[name] + (1 - _MOMENTUM) * gradient
                exp_avg_sq[name] = (
                    _SCALE_MEMORY * exp_avg_sq[name] + (1 - _SCALE_MEMORY) * gradient**2
                )
                denom = np.sqrt(exp_avg_sq[name] / (1 - _SCALE_MEMORY**step)) + 1e-6
                self.layers[name] -= (
                    _RATE * lr_decay * exp_avg[name] / (1 - _MOMENTUM**step) / denom
                )
            flat_indices = input_ids[:, :, None] * self.shape.dimensions + np.arange(
                self.shape.dimensions
            )
            updates = np.tile(
                grad_vectors.ravel() * np.float32(-_EMBEDDING_RATE * lr_decay), 2
            )
            np.add.at(self.embeddings.reshape(-1), flat_indices.ravel(), updates)
            self.embeddings[0] = 0

    def _buckets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash buckets (words in row 0, stems in row 1) and each text's word count."""
        words = TokenizedTexts(texts, SPLIT_DROP_PUNCTUATION, lower=True)
        hashes = np.stack([words.hashes(), ~words.hashes(self.shape.stem_bytes)])
        return (hashes >> (64 - self.shape.bits)).astype(np.int32), words.counts

    def _each_text(self, texts: pa.ChunkedArray) -> list[np.ndarray]:
        examples = []
        for block in iter_text_blocks(texts, SMALL_BLOCK_BYTES):
            buckets, word_counts = self._buckets(block)
            examples += np.hsplit(buckets, sizes_to_offsets(word_counts)[1:-1])
        return examples

    def _rows_of(self, buckets: np.ndarray) -> np.ndarray:
        if self._rows is None:
            self._rows = np.zeros(2**self.shape.bits, np.int32)
            self._rows[self.vocabulary] = np.arange(1, len(self.vocabulary) + 1)
        return self._rows.take(buckets)


def _deduplicate_by_minhash(
    examples: list[np.ndarray], targets: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Keep one example per MinHash signature.

    Otherwise, the words of a heavily duplicated text would be mistaken for markers.
    """
    signatures = [
        (
            window_hashes(words.astype(np.uint64), min(len(words), 8)).min()
            if len(words)
            else 0
        )
        for words, _ in examples
    ]
    unique_indices = np.unique(np.array(signatures, np.uint64), return_index=True)[1]
    return [examples[i] for i in unique_indices], targets[unique_indices]


def _estimate_marker_probabilities(
    examples: list[np.ndarray], targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the buckets seen in at least two texts, and the probability that each is a marker.

    Each distinct word is counted once per text, so a stem may be counted several times.
    """

    def concat_and_sort(arrays: Iterable[np.ndarray]) -> np.ndarray:
        combined = np.concatenate([np.empty(0, np.int32), *arrays], axis=None)
        combined.sort()
        return combined

    distinct_pairs = [
        pairs[:, np.unique(pairs[0], return_index=True)[1]] for pairs in examples
    ]
    buckets = concat_and_sort(
        np.unique_counts(pairs).values for pairs in distinct_pairs
    )
    starts, doc_freq = find_runs(buckets)
    buckets = buckets[starts[doc_freq > 1]]
    all_occurrences = concat_and_sort(distinct_pairs)
    positive_occurrences = concat_and_sort(compress(distinct_pairs, targets))
    n_total, n_positive = (
        np.searchsorted(occurrences, buckets, "right")
        - np.searchsorted(occurrences, buckets)
        for occurrences in (all_occurrences, positive_occurrences)
    )

    base_rate = min((len(positive_occurrences) + 1) / (len(all_occurrences) + 2), 0.75)
    log_odds = (
        math.log(_MARKER_SHARE)
        + n_positive * math.log(_MARKER_RELIABILITY / base_rate)
        + (n_total - n_positive) * math.log((1 - _MARKER_RELIABILITY) / (1 - base_rate))
    )
    return buckets, sigmoid(log_odds)
