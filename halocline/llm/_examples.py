"""Sample a size-limited set of labelled texts for classifier training."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    octet_length,
    xxhash64,
)

from halocline.workspace import materialize


def resolve_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one 0/1 `label` per `doc_id` by majority vote, ignoring nulls. Ties resolve to 1."""
    non_null_df = labels.select(
        "doc_id", col(label_col).cast("double").alias("label")
    ).dropna()
    return non_null_df.groupBy("doc_id").agg(F.round(avg("label")).alias("label"))


def sample_labelled_texts(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str,
    max_examples: int,
    max_bytes: int,
) -> tuple[pa.ChunkedArray, np.ndarray]:
    """Sample untruncated texts and their labels in a deterministic pseudo-random order.

    The sample is capped at `max_examples` rows and `max_bytes` of text. Texts are deduplicated so
    that copies of one text cannot dominate training.
    """
    matched_labels_df = resolve_labels(labels, label_col).join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels_df = matched_labels_df.orderBy(xxhash64("doc_id")).limit(
        max_examples
    )
    texts_df = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    grouped_by_text = texts_df.join(broadcast(sampled_labels_df), "doc_id").groupBy(
        "text"
    )
    deduplicated_df = grouped_by_text.agg(F.round(avg("label")).alias("label"))
    examples_df = materialize(deduplicated_df.withColumn("draw", xxhash64("text")))

    selected_hashes, remaining_bytes = [], max_bytes
    sizes_df = examples_df.select("draw", octet_length("text")).orderBy("draw")
    for text_hash, size in sizes_df.take(max_examples):
        if size <= remaining_bytes:
            selected_hashes.append(text_hash)
            remaining_bytes -= size
    selected_df = docs.sparkSession.createDataFrame(
        pa.table({"draw": pa.array(selected_hashes, pa.int64())})
    )
    sample = (
        examples_df.join(broadcast(selected_df), "draw", "left_semi")
        .orderBy("draw")
        .toArrow()
    )
    return sample["text"], sample["label"].to_numpy()


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 * (1 + np.tanh(0.5 * logits))
