"""Stupid Backoff scoring (Brants et al., 2007), implemented as joins on n-gram count tables.

For each order, documents are exploded into hashed n-grams, which are pre-aggregated per block and
hash-partitioned. Each partition sums its counts into one shard of the count table and joins that
shard to the n-grams it received. The counts are then shuffled back to their documents, where the
scores are summed. No task holds more than a shard of the model, and no n-grams are pruned.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    exp,
    lit,
    monotonically_increasing_id,
    try_divide,
    when,
)

from halocline.llm._arrays import (
    sizes_to_offsets,
    encode,
    sizes_to_parent_indices,
    concat_ranges,
    find_runs,
    segment_sums,
)
from halocline.llm._blocks import block_bytes, rebatch_by_bytes
from halocline.llm._scratch import working_tables
from halocline.llm._shards import (
    CELL_SCHEMA,
    repartition_by_shard,
    serialize_records,
    make_records,
    scatter_to_shards,
    estimate_shard_count,
    hash_to_shard,
    deserialize_records,
)
from halocline.llm._words import SPLIT_DROP_PUNCTUATION, TokenizedTexts, window_hashes
from halocline.workspace import materialize

_NGRAM_DTYPE = np.dtype([("hash", "u8"), ("count", "u4")])
_BLOCKS_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, vocabulary binary, words binary, "
    "n_words long, n_bytes long"
)
_COUNTS_SCHEMA = "block long, shard int, counts binary"
_SCORES_SCHEMA = "doc_id long, n_words long, log_score double, n_by_order array<long>"


def compute_backoff_scores(
    docs: DataFrame,
    training_docs: DataFrame | None = None,
    order: int = 3,
    backoff: float = 0.4,
) -> DataFrame:
    """Score each document against n-gram counts from `training_docs`, or leave-one-out if omitted.

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. A word's score
    is the count of the longest known n-gram ending in it, divided by the count of that n-gram's
    context, multiplied by `backoff` for each context word dropped. An out-of-vocabulary word backs
    off once more, to 1 / (number of training words). Without `training_docs`, each row's own
    n-grams are subtracted from the counts, since it would otherwise never back off.

    Returns `doc_id`, `n_words`, `log_score` (the sum of natural logarithms), `n_by_order` (word
    counts by matched order: out-of-vocabulary, unigram, bigram, and so on) and `perplexity`. Other
    columns are dropped. A null or empty text scores 0 and has null perplexity. Ids are passed
    through and may be null; duplicate rows are separate documents and add to each other's counts.
    Empty input returns no rows. N-grams are identified by 64-bit hashes.
    """
    if order < 1 or not 0 < backoff <= 1:
        raise ValueError("order must be at least 1, and backoff above 0 and at most 1.")
    spark = docs.sparkSession
    encoded = _encode_documents(docs, scored=True, counted=training_docs is None)
    if training_docs is not None:
        training_without_ids = training_docs.withColumn("doc_id", lit(None))
        encoded = encoded.unionByName(
            _encode_documents(training_without_ids, scored=False, counted=True)
        )

    with working_tables(spark, "ngrams") as save:
        corpus = save(encoded.withColumn("block", monotonically_increasing_id()))
        totals = corpus.agg(
            F.sum("n_bytes"), F.sum(when(col("counted"), col("n_words")))
        )
        n_bytes, n_training_words = (total or 0 for total in totals.first())
        n_shards = estimate_shard_count(spark, n_bytes)
        # Process one order at a time so that only one n-gram shuffle is on disk.
        counts = [
            save(_get_corpus_counts(corpus, n, n_shards)) for n in range(1, order + 1)
        ]

        score_block = partial(
            _score_block,
            order=order,
            backoff=backoff,
            n_training_words=n_training_words,
        )
        counts_by_block = reduce(DataFrame.unionByName, counts).groupBy("block")
        cogrouped = corpus.filter("scored").groupBy("block").cogroup(counts_by_block)
        scores = materialize(
            cogrouped.applyInArrow(lambda b, c: score_block(b, c), _SCORES_SCHEMA)
        )
    return scores.withColumn("perplexity", exp(-try_divide("log_score", "n_words")))


def _encode_documents(docs: DataFrame, scored: bool, counted: bool) -> DataFrame:
    """Return one row per block of documents, with the words dictionary-encoded."""
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    blocks = texts.mapInArrow(
        partial(_encode_batches, limit=block_bytes(docs.sparkSession)), _BLOCKS_SCHEMA
    )
    return blocks.withColumns({"scored": lit(scored), "counted": lit(counted)})


def _get_corpus_counts(corpus: DataFrame, n: int, n_shards: int) -> DataFrame:
    """Return the corpus-wide counts of each scored block's distinct n-grams, ordered by hash."""
    shard_counts = partial(_shard_ngram_counts, n=n, n_shards=n_shards)
    ngrams = corpus.drop("doc_ids").mapInArrow(
        shard_counts, f"{CELL_SCHEMA}, block long, scored boolean"
    )
    return (
        repartition_by_shard(ngrams, n_shards)
        .mapInArrow(_count_and_join, _COUNTS_SCHEMA)
        .withColumn("n", lit(n))
    )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, "text", limit):
        words = TokenizedTexts(block["text"], SPLIT_DROP_PUNCTUATION, lower=True)
        vocabulary, word_ids = encode(words.hashes())
        columns = {
            "doc_ids": pa.ListArray.from_arrays([0, block.num_rows], block["doc_id"]),
            "lengths": [words.counts],
            "vocabulary": [serialize_records(vocabulary)],
            "words": [serialize_records(word_ids)],
            "n_words": [len(words)],
            "n_bytes": [len(words.data)],
        }
        yield pa.record_batch(columns)


def _decode_block(block: pa.RecordBatch | pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Decode a single block row into word hashes and document lengths."""
    hashes = deserialize_records(block["vocabulary"], np.uint64)[
        deserialize_records(block["words"], np.int32)
    ]
    return hashes, block["lengths"][0].values.to_numpy()


def _hash_ngrams(
    hashes: np.ndarray, lengths: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and last-word index of every n-gram contained in a single document."""
    starts = concat_ranges(
        sizes_to_offsets(lengths)[:-1], np.maximum(lengths - n + 1, 0)
    )
    return window_hashes(hashes, n)[starts], starts + n - 1


def _shard_ngram_counts(
    batches: Iterator[pa.RecordBatch], n: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        unique_hashes, counts = np.unique(
            _hash_ngrams(*_decode_block(block), n)[0], return_counts=True
        )
        ngrams = make_records(
            _NGRAM_DTYPE, hash=unique_hashes, count=counts * block["counted"][0].as_py()
        )
        shards = hash_to_shard(unique_hashes, n_shards)
        yield scatter_to_shards(
            ngrams, shards, block=block["block"][0], scored=block["scored"][0]
        )


def _count_and_join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Build one partition of the count table and join it to the n-grams of the scored blocks."""
    if not (input_batches := list(batches)):
        return
    cells = pa.concat_batches(input_batches)
    ngrams = deserialize_records(cells["cell"], _NGRAM_DTYPE)
    _, ngram_ids = encode(ngrams["hash"])
    count_table = np.bincount(ngram_ids, ngrams["count"]).astype(np.int64)

    sizes = pc.binary_length(cells["cell"]).to_numpy() // _NGRAM_DTYPE.itemsize
    counts_by_cell = np.split(count_table[ngram_ids], sizes_to_offsets(sizes)[1:-1])
    counts = pa.array(
        [serialize_records(cell_counts) for cell_counts in counts_by_cell], pa.binary()
    )
    yield cells.select(["block", "shard"]).append_column("counts", counts).filter(
        cells["scored"]
    )


def _score_block(
    block: pa.Table,
    returned: pa.Table,
    order: int,
    backoff: float,
    n_training_words: int,
) -> pa.Table:
    hashes, lengths = _decode_block(block)
    doc_idx = sizes_to_parent_indices(lengths)
    offsets = sizes_to_offsets(lengths)
    leave_one_out = block["counted"][0].as_py()

    # Track each word's longest matched n-gram and its frequency relative to its context.
    context_counts = np.maximum(n_training_words - lengths * leave_one_out, 1)[doc_idx]
    matched_order = np.zeros(len(hashes), np.int64)
    rel_freq = 1 / context_counts
    for n in range(1, order + 1):
        ngrams, end_idx = _hash_ngrams(hashes, lengths, n)
        _, ngram_ids = np.unique(ngrams, return_inverse=True)
        count_table = deserialize_records(
            returned.filter(pc.field("n") == n).sort_by("shard")["counts"], np.int64
        )
        counts = np.zeros(len(hashes), np.int64)
        counts[end_idx] = count_table[ngram_ids] - (
            _count_within_document(ngram_ids, doc_idx[end_idx]) if leave_one_out else 0
        )
        matched_idx = np.flatnonzero((counts > 0) & (context_counts > 0))
        matched_order[matched_idx], rel_freq[matched_idx] = (
            n,
            counts[matched_idx] / context_counts[matched_idx],
        )
        context_counts = np.roll(counts, 1)

    backoff_steps = np.minimum(concat_ranges(1, lengths), order) - matched_order
    n_by_order = np.bincount(
        doc_idx * (order + 1) + matched_order, minlength=len(lengths) * (order + 1)
    )
    columns = {
        "doc_id": block["doc_ids"][0].values,
        "n_words": lengths,
        "log_score": segment_sums(
            np.log(rel_freq) + backoff_steps * np.log(backoff), offsets, np.float64
        ),
        "n_by_order": list(n_by_order.reshape(-1, order + 1)),
    }
    return pa.table(columns)


def _count_within_document(ngram_ids: np.ndarray, doc_idx: np.ndarray) -> np.ndarray:
    """Count the occurrences of each n-gram within its own document."""
    keys = np.sort(ngram_ids << 32 | np.arange(len(ngram_ids)))
    positions = keys & (2**32 - 1)
    _, run_lengths = find_runs(keys >> 32, doc_idx[positions])
    counts = np.empty(len(ngram_ids), np.int64)
    counts[positions] = np.repeat(run_lengths, run_lengths)
    return counts
