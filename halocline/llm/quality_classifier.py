"""Quality classification using logistic regression on hashed word n-grams.

The model is trained with follow-the-regularized-leader updates (FTRL-Proximal; McMahan et al., "Ad
Click Prediction: a View from the Trenches", 2013), whose L1 penalty keeps most weights at exactly
zero. Texts are scored map-side from the sparse dot product of their features and the weights.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from halocline.llm._arrays import (
    sizes_to_offsets,
    run_start_mask,
    sizes_to_parent_indices,
    find_runs,
    segment_sums,
)
from halocline.llm._blocks import SMALL_BLOCK_BYTES, make_text_udf, iter_text_blocks
from halocline.llm._examples import sample_labelled_texts, sigmoid
from halocline.llm._weights import read_arrays, write_arrays
from halocline.llm._words import (
    SPLIT_ISOLATE_PUNCTUATION,
    TokenizedTexts,
    window_hashes,
)

# Sentinel for any word that repeats the previous one, so repetition is learned once for all words.
_REPEAT_MARKER_HASH = 0x5DEECE66D1CE4E5B


@dataclass(frozen=True)
class FtrlConfig:
    """FTRL hyperparameters. Small samples get extra epochs until `min_updates` is reached."""

    rate: float = 2.0
    smoothing: float = 0.1
    l1: float = 0.02
    l2: float = 0.01
    passes: int = 3
    min_updates: int = 5_000


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted sparse model: the nonzero `weights` and their hash `buckets`, out of `2**bits`."""

    bits: int
    max_n: int
    buckets: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a `score` column with the probability of label 1, computed only from the full text.

        Null and empty texts get the intercept-only score. Every row is scored regardless of its id.
        Other columns are preserved, but an existing `score` column is overwritten.
        """
        dense_weights = np.zeros(2**self.bits, np.float32)
        dense_weights[self.buckets] = self.weights
        broadcast_weights = docs.sparkSession.sparkContext.broadcast(dense_weights)
        bits = self.bits
        max_n = self.max_n
        intercept = self.intercept

        def predict_proba(texts: pa.Array) -> pa.Array:
            buckets, values, offsets = extract_features(texts, bits, max_n)
            dot_products = segment_sums(
                broadcast_weights.value[buckets] * values, offsets, np.float64
            )
            return pa.array(sigmoid(intercept + dot_products))

        return docs.withColumn(
            "score", make_text_udf(predict_proba, "double")(col("text"))
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new Parquet table so it can later score corpora without labels."""
        write_arrays(spark, path, vars(self))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityClassifier:
        """Load a model written by `save`. The loaded model produces identical scores."""
        arrays = read_arrays(spark, path)
        return cls(**{name: a if a.ndim else a.item() for name, a in arrays.items()})


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    bits: int = 20,
    max_n: int = 2,
    max_examples: int = 10_000,
    max_bytes: int = 32 * 2**20,
    config: FtrlConfig = FtrlConfig(),
) -> QualityClassifier:
    """Fit on a sample of at most `max_examples` labelled documents and `max_bytes` of text.

    `labels` has `doc_id` and a 0/1 column named by `label_col`. Rows with a null in either are
    ignored; conflicting labels are resolved by majority vote. With no examples, all scores are 0.5.
    """
    texts, targets = sample_labelled_texts(
        docs, labels, label_col, max_examples, max_bytes
    )
    weights = _fit_ftrl(list(_rows(texts, bits, max_n)), targets, 2**bits + 1, config)
    buckets = np.flatnonzero(weights[:-1])
    return QualityClassifier(bits, max_n, buckets, weights[buckets], float(weights[-1]))


def extract_features(
    texts: pa.Array, bits: int, max_n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return L2-normalized hashed n-gram features in CSR form: buckets, values and row offsets.

    Each value is the square root of the bucket's relative frequency among the text's n-grams, so
    features are independent of text length. Punctuation runs are separate tokens; case is preserved.
    """
    words = TokenizedTexts(texts, SPLIT_ISOLATE_PUNCTUATION)
    hashes = words.hashes()
    hashes[~run_start_mask(hashes, words.owners())] = _REPEAT_MARKER_HASH
    keys, ngram_totals = [], np.zeros(len(texts))
    for n in range(1, max_n + 1):
        window_starts, counts = words.windows(n)
        buckets = (window_hashes(hashes, n)[window_starts] >> (64 - bits)).view(
            np.int64
        )
        keys.append(sizes_to_parent_indices(counts) << bits | buckets)
        ngram_totals += counts
    sorted_keys = np.sort(np.concatenate(keys))
    run_starts, counts = find_runs(sorted_keys)
    unique_keys = sorted_keys[run_starts]
    values = np.sqrt(counts / ngram_totals[unique_keys >> bits], dtype=np.float32)
    return (
        unique_keys & (2**bits - 1),
        values,
        np.searchsorted(run_starts, sizes_to_offsets(ngram_totals)),
    )


def _rows(
    texts: pa.ChunkedArray, bits: int, max_n: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's sparse feature vector, with a constant 1 appended for the intercept."""
    for block in iter_text_blocks(texts, SMALL_BLOCK_BYTES):
        buckets, values, offsets = extract_features(block, bits, max_n)
        for start, end in zip(offsets, offsets[1:]):
            feature_indices = np.append(buckets[start:end], 2**bits).astype(np.int32)
            yield feature_indices, np.append(values[start:end], np.float32(1))


def _fit_ftrl(
    rows: list[tuple[np.ndarray, np.ndarray]],
    targets: np.ndarray,
    n_features: int,
    config: FtrlConfig,
) -> np.ndarray:
    """Fit logistic regression weights using FTRL-Proximal with per-coordinate learning rates."""
    z_accum = np.zeros(n_features)
    grad_norms = np.zeros(n_features)

    def compute_weights(z: np.ndarray, grad_norm: np.ndarray) -> np.ndarray:
        soft_thresholded = np.clip(z, -config.l1, config.l1) - z
        return soft_thresholded / (
            (config.smoothing + grad_norm) / config.rate + config.l2
        )

    rng = np.random.default_rng(0)
    for _ in range(
        max(config.passes, math.ceil(config.min_updates / len(rows))) if rows else 0
    ):
        for row_idx in rng.permutation(len(rows)):
            buckets = rows[row_idx][0].astype(np.intp)
            values = rows[row_idx][1]
            z, grad_norm = z_accum[buckets], grad_norms[buckets]
            weights = compute_weights(z, grad_norm)
            gradient = (sigmoid(weights @ values) - targets[row_idx]) * values
            grad_norms[buckets] = updated_norm = np.sqrt(grad_norm**2 + gradient**2)
            z_accum[buckets] = (
                z + gradient - (updated_norm - grad_norm) / config.rate * weights
            )
    return compute_weights(z_accum, grad_norms)
