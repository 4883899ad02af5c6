"""Job entry points that each apply one operator to the full corpus in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from halocline.llm import toxicity
from halocline.llm.corpus import in_fold, read_corpus
from halocline.llm.decontamination import find_contamination
from halocline.llm.language_model import compute_backoff_scores
from halocline.llm.line_dedup import remove_duplicate_lines
from halocline.llm.packing import SequenceLimits, pack_examples
from halocline.llm.quality_classifier import train_quality_classifier
from halocline.llm.quality_rules import fit_label_model, add_text_signals
from halocline.llm.simhash import find_near_duplicate_groups
from halocline.llm.substring_dedup import remove_repeated_passages
from halocline.workspace import materialize

# Decision threshold: classifier reports predict label 1 at or above this score.
MIN_REPORTED_SCORE = 0.3

# Tokenization and sequence packing settings.
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2
SEQUENCE_LIMITS = SequenceLimits(tokens=4096, segments=128, loss_tokens=4096)
MAX_GAP = 16


def toxicity_held_out() -> Column:
    """Return a predicate for the 25% of documents held out from toxicity model training."""
    return in_fold(4, 2)


def quality_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from quality classifier training."""
    return in_fold(5, 0)


def quality_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text statistics, rule votes and quality probability.

    A document is `kept` if its probability is at least 0.5, unless it is very short or repetitive.
    """
    signals = materialize(add_text_signals(_read_texts(spark, data_dir)).drop("text"))
    n_words = col("n_words")
    base_failed = (n_words < 50) | (100 * col("n_repeat_words") > 50 * n_words)
    return (
        fit_label_model(signals)
        .judge(signals)
        .select(
            *(
                "doc_id",
                "n_words",
                "word_chars",
                "n_symbols",
                "n_dup_lines",
                "n_repeat_words",
            ),
            base_failed.alias("base_failed"),
            (~base_failed & (col("quality") >= 0.5)).alias("kept"),
            *("quality", "votes"),
        )
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity and flag rejections using per-language thresholds."""
    docs = read_corpus(spark, data_dir).select("doc_id", "lang", "text")
    labels = read_corpus(spark, data_dir, "labels").filter(~toxicity_held_out())
    model = toxicity.train_toxicity_model(docs, labels)
    scored = materialize(toxicity.score_toxicity(docs, model).drop("text"))
    flagged = toxicity.flag_toxic(scored, toxicity.calibrate_thresholds(scored, labels))
    return flagged.select(
        *_score_report_columns(toxicity_held_out()), "threshold", "rejected"
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with near-duplicates of earlier lines removed."""
    cleaned = remove_duplicate_lines(_read_texts(spark, data_dir))
    n_removed = size("removed_lines").alias("n_removed")
    return cleaned.select("doc_id", "n_lines", n_removed, "removed_lines", "text")


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate passages (20+ words) and a digest of the remaining words."""
    cleaned = remove_repeated_passages(_read_texts(spark, data_dir))
    normalized_text = trim(regexp_replace("text", r"[\x09-\x0D]\s*| \s+", " "))
    digest = sha2(coalesce(normalized_text, lit("")), 256).alias("kept_sha256")
    return cleaned.select("doc_id", "n_words", "n_removed", digest, "removed")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's score and perplexity under a leave-one-out trigram model."""
    return compute_backoff_scores(_read_texts(spark, data_dir))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id among its near-duplicates."""
    groups = find_near_duplicate_groups(_read_texts(spark, data_dir))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's matches against benchmark items and whether it is contaminated."""
    overlap = find_contamination(
        _read_texts(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    )
    item_ids = sort_array(array_distinct("matches.item_id"))
    return overlap.select(
        *("doc_id", "n_words", "n_hit"),
        size(item_ids).cast("long").alias("n_items"),
        sha2(array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
        coalesce(array_max("matches.length"), lit(0)).alias("longest_match"),
        "matches",
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_documents(_read_texts(spark, data_dir), tokenizer_dir).drop(
        "token_ids", "loss_mask"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted probability of a positive quality label."""
    docs = _read_texts(spark, data_dir)
    labels = read_corpus(spark, data_dir, "labels").filter(~quality_held_out())
    scored = train_quality_classifier(docs, labels).score(docs)
    return scored.select(*_score_report_columns(quality_held_out()))


def pack_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack plain-text documents and add a checksum of each piece's token ids.

    `tokenizer_dir` defaults to the `TOKENIZER_DIR` environment variable.
    """
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    return pack_examples(
        docs, tokenizer_path, END_ID, SEQUENCE_LIMITS, max_gap=MAX_GAP
    ).select(
        *("doc_id", "start", "length"),
        crc32("token_ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "n_loss", "token_ids", "loss_mask"),
    )


def _read_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus(spark, data_dir).select("doc_id", "text")


def _score_report_columns(held_out: Column) -> list[Column | str]:
    predicted = (col("score") >= MIN_REPORTED_SCORE).cast("int")
    return ["doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")]
