"""Toxicity filtering with a convolutional classifier and per-language thresholds.

A single model scores all languages using only the text. It separates the classes less well in some
languages, especially those with few labels, so the rejection threshold is calibrated per language.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    max_by,
    sequence,
    struct,
    try_divide,
)

from halocline.llm._blocks import broadcast, make_text_udf
from halocline.llm._convolution import Architecture, ConvolutionalNetwork
from halocline.llm._examples import resolve_labels, sample_labelled_texts
from halocline.llm.corpus import unique_column_name
from halocline.operators.relational import join_lookup

# Candidate thresholds are multiples of 1 / _THRESHOLD_STEPS.
_THRESHOLD_STEPS = 100


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    max_examples: int = 10_000,
    max_bytes: int = 32 * 2**20,
    architecture: Architecture = Architecture(),
) -> ConvolutionalNetwork:
    """Train on a sample of at most `max_examples` labelled documents and `max_bytes` of text.

    `labels` must contain `doc_id` and `label_col` (0 or 1). Rows with a null in either are ignored,
    and multiple labels for a document are resolved by majority vote. With no training examples,
    all scores are 0.5.
    """
    texts, targets = sample_labelled_texts(
        docs, labels, label_col, max_examples, max_bytes
    )
    return ConvolutionalNetwork(texts, targets, architecture)


def load_toxicity_model(spark: SparkSession, path: str) -> ConvolutionalNetwork:
    """Load a trained model that was written with `ConvolutionalNetwork.save`."""
    return ConvolutionalNetwork.load(spark, path)


def score_toxicity(docs: DataFrame, model: ConvolutionalNetwork) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, using the full text as the only input.

    Null and empty texts are scored like out-of-vocabulary text. Every row is scored, regardless of
    id. An existing `score` column is overwritten, and all others are preserved. The size of the
    broadcast model is bounded by its training sample.
    """
    model_bc = broadcast(docs.sparkSession, model)
    score_udf = make_text_udf(
        lambda texts: pa.array(model_bc.value.probabilities(texts)), "double"
    )
    return docs.withColumn("score", score_udf("text"))


def calibrate_thresholds(
    scored: DataFrame,
    labels: DataFrame,
    label_col: str = "toxic",
    default: float = 0.5,
    min_examples: int = 10,
) -> DataFrame:
    """Return the `threshold` for each `lang` that maximises F1 over all its labelled documents.

    Ties go to the threshold closest to `default`. Languages with fewer than `min_examples` of
    either class are omitted. A null language is treated as the empty string.
    """
    binned = scored.select(
        "doc_id", _language_key(), ceil(col("score") * _THRESHOLD_STEPS).alias("step")
    )
    examples = binned.join(resolve_labels(labels, label_col), "doc_id").groupBy(
        "lang", "step"
    )
    counts = examples.agg(F.sum("label").alias("toxic"), count("*").alias("n"))
    # Generate every step from 0, so that empty bins are also candidate thresholds.
    steps = explode(sequence(lit(0), lit(_THRESHOLD_STEPS))).alias("step")
    grid = counts.select("lang").distinct().select("lang", steps)
    histogram = grid.join(counts, ["lang", "step"], "left").fillna(0)

    lang_window = Window.partitionBy("lang")
    above = lang_window.orderBy("step").rowsBetween(1, Window.unboundedFollowing)
    n_toxic = F.sum("toxic").over(lang_window)
    n_total = F.sum("n").over(lang_window)
    candidates = histogram.select(
        "lang",
        (col("step") / _THRESHOLD_STEPS).alias("threshold"),
        try_divide(
            2 * F.sum("toxic").over(above), n_toxic + F.sum("n").over(above)
        ).alias("f1"),
        least(n_toxic, n_total - n_toxic).alias("n_rarer"),
    )
    rank_key = struct("f1", -F.abs(col("threshold") - default), "threshold")
    eligible = candidates.filter(
        (col("n_rarer") >= min_examples) & (col("threshold") > 0)
    )
    return eligible.groupBy("lang").agg(
        max_by("threshold", rank_key).alias("threshold")
    )


def flag_toxic(
    scored: DataFrame, thresholds: DataFrame, default: float = 0.5
) -> DataFrame:
    """Add `threshold` and `rejected` columns, falling back to `default` for uncalibrated languages.

    A row is rejected if its score exceeds the threshold. Existing columns with these names are
    overwritten, and all others are preserved.
    """
    temp_col = unique_column_name(scored, "calibrated")
    rows = scored.select(_language_key(), struct("*").alias("row"))
    joined = join_lookup(rows, thresholds.select("lang", "threshold"), "lang", "left")
    with_threshold = joined.select(
        "row.*", coalesce("threshold", lit(default)).alias(temp_col)
    )
    output_cols = {"threshold": col(temp_col), "rejected": col("score") > col(temp_col)}
    return with_threshold.withColumns(output_cols).drop(temp_col)


def drop_toxic(
    docs: DataFrame, labels: DataFrame, label_col: str = "toxic"
) -> DataFrame:
    """Train and calibrate on the labelled documents, then drop the rows flagged as toxic."""
    model = train_toxicity_model(docs, labels, label_col)
    wrapped = docs.select("doc_id", "lang", "text", struct("*").alias("doc"))
    scored = score_toxicity(wrapped, model)
    flagged = flag_toxic(
        scored.drop("text"), calibrate_thresholds(scored, labels, label_col)
    )
    return flagged.filter(~col("rejected")).select("doc.*")


def _language_key() -> Column:
    return coalesce(col("lang").cast("string"), lit("")).alias("lang")
