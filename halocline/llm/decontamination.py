"""Detects benchmark contamination with suffix arrays and drops the affected training documents.

Each shard of the training text is indexed with a word-level suffix array, in the task that reads
it. Every suffix of every benchmark item is binary-searched in every shard, and the occurrences
are merged into maximal exact matches. The documents are never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    concat,
    greatest,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from halocline.llm._arrays import (
    list_array,
    sizes_to_parent_indices,
    slice_by_weight,
    concat_ranges,
    struct_array,
)
from halocline.llm._blocks import block_bytes, broadcast, make_text_udf
from halocline.llm._suffix_array import SuffixArray
from halocline.llm._words import SPLIT_DROP_PUNCTUATION, TokenizedTexts
from halocline.llm.corpus import unique_column_name, with_struct_fields
from halocline.workspace import materialize

_MATCHES_TYPE = (
    "array<struct<start long, length long, item_id string, item_start long>>"
)
_SEARCH_RESULT_TYPE = f"struct<n_words long, matches {_MATCHES_TYPE}>"
_ITEM_OVERHEAD_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 13,
    one_word_in: int = 20,
    benchmark_block_bytes: int = 8 * 2**20,
) -> DataFrame:
    """Annotate each document with its overlap with the benchmark items (`item_id`, `text`).

    Words are runs of letters, digits and non-ASCII characters, with ASCII letters lowercased. A
    match spans at least `window` words, or all of a shorter item. The added columns are:

    - `n_words`: the number of words in the document;
    - `matches`: every maximal match, as `start`, `length`, `item_id` (as a string) and
      `item_start`, with lengths and zero-based offsets measured in words;
    - `n_hit`: the number of words covered by a match;
    - `contaminated`: whether `n_hit` is positive and at least 1 / `one_word_in` of `n_words`.

    Null or empty texts on either side produce no matches, nor does an empty benchmark. Items are
    deduplicated, and a null `item_id` is treated as an empty string. Each document row is evaluated
    independently, regardless of its id. Existing columns are kept unless an added column has the
    same name.

    The benchmark is measured and broadcast in blocks of about `benchmark_block_bytes`. Each block
    requires one pass over the documents.
    """
    result_col = unique_column_name(docs, "found")
    result_df = docs.withColumn(result_col, lit(None).cast(_SEARCH_RESULT_TYPE))
    for block_idx, items in enumerate(
        _iter_benchmark_blocks(benchmark, benchmark_block_bytes)
    ):
        broadcast_block = broadcast(docs.sparkSession, _BenchmarkBlock(items, window))
        search_udf = make_text_udf(
            partial(_search_shard, items=broadcast_block),
            _SEARCH_RESULT_TYPE,
            block_bytes(docs.sparkSession),
        )
        # Checkpoint between passes so that a task holds only one block at a time.
        result_df = _merge_matches(
            materialize(result_df) if block_idx else result_df,
            result_col,
            search_udf("text"),
        )

    coverage_df = (
        with_struct_fields(result_df, col(result_col))
        .drop(result_col)
        .withColumn("n_hit", _count_covered_words())
    )
    n_hit, n_words = col("n_hit"), col("n_words")
    return coverage_df.withColumn(
        "contaminated", (n_hit > 0) & (one_word_in * n_hit >= n_words)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Drop the rows flagged by `find_contamination` and return the rest unchanged."""
    annotated_df = find_contamination(
        docs.select("text", struct("*").alias("row")), benchmark, **options
    )
    return annotated_df.filter(~col("contaminated")).select("row.*")


def _iter_benchmark_blocks(benchmark: DataFrame, limit: int) -> Iterator[pa.Table]:
    item_id = coalesce(col("item_id").cast("string"), lit("")).alias("item_id")
    items_df = benchmark.select(item_id, col("text").cast("string")).dropna().distinct()
    item_bytes = octet_length("item_id") + octet_length("text") + _ITEM_OVERHEAD_BYTES
    n_blocks = math.ceil((items_df.agg(F.sum(item_bytes)).first()[0] or 1) / limit)
    for block_idx in range(n_blocks):
        yield items_df.filter(
            pmod(xxhash64("item_id", "text"), lit(n_blocks)) == block_idx
        ).toArrow()


def _merge_matches(docs: DataFrame, result_col: str, block_result: Column) -> DataFrame:
    """Merge one block's matches into those accumulated in `result_col`."""
    block_col = unique_column_name(docs, "latest")
    existing_matches = coalesce(col(result_col)["matches"], array())
    matches = sort_array(concat(existing_matches, col(block_col)["matches"]))
    merged = col(block_col).withField("matches", matches)
    return (
        docs.withColumn(block_col, block_result)
        .withColumn(result_col, merged)
        .drop(block_col)
    )


def _count_covered_words() -> Column:
    """Count the words covered by the union of `matches`, which must be sorted by start."""

    def make_state(covered: Column, end: Column) -> Column:
        return struct(
            covered.cast("long").alias("covered"), end.cast("long").alias("end")
        )

    def add_match(acc: Column, match: Column) -> Column:
        end = greatest(acc["end"], match["start"] + match["length"])
        return make_state(
            acc["covered"] + end - greatest(acc["end"], match["start"]), end
        )

    return aggregate("matches", make_state(lit(0), lit(0)), add_match)["covered"]


class _BenchmarkBlock:
    """An encoded block of benchmark items, with the suffixes that are long enough to match."""

    def __init__(self, items: pa.Table, window: int):
        words = TokenizedTexts(
            items["text"].combine_chunks(), SPLIT_DROP_PUNCTUATION, lower=True
        )
        self.ids = items["item_id"].combine_chunks()
        self.window = window
        self.vocabulary, self.symbols, self.text_starts = _encode_words(words)
        lengths = np.minimum(words.counts, window)
        counts = np.where(lengths > 0, words.counts - lengths + 1, 0)
        self.owners, self.starts = sizes_to_parent_indices(counts), concat_ranges(
            self.text_starts, counts
        )
        self.lengths = lengths[self.owners]


def _encode_words(words: TokenizedTexts) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the vocabulary, the texts as zero-terminated 1-based word ids, and their offsets."""
    encoded = words.values().dictionary_encode()
    symbols = np.zeros(len(words) + len(words.counts), np.int32)
    symbols[np.arange(len(words)) + words.owners()] = encoded.indices.to_numpy() + 1
    return encoded.dictionary, symbols, words.bounds[:-1] + np.arange(len(words.counts))


def _search_shard(texts: pa.Array, items: Broadcast) -> pa.Array:
    """Index one shard of documents and search it for all suffixes of the benchmark items."""
    block: _BenchmarkBlock = items.value
    words = TokenizedTexts(texts, SPLIT_DROP_PUNCTUATION, lower=True)
    vocabulary, symbols, text_starts = _encode_words(words)
    index = SuffixArray(symbols, block.window)

    # Map benchmark word ids to shard word ids. Terminators and out-of-vocabulary words map to -1.
    vocab_idx = pc.index_in(vocabulary, block.vocabulary).fill_null(-1).to_numpy()
    id_mapping = np.full(len(block.vocabulary) + 1, -1, np.int32)
    id_mapping[vocab_idx[vocab_idx >= 0] + 1] = np.flatnonzero(vocab_idx >= 0) + 1
    suffixes, positions, lengths = _find_maximal_matches(
        index, id_mapping[block.symbols], block
    )

    order = np.argsort(positions)
    suffixes = suffixes[order]
    positions = positions[order]
    doc_idx = np.searchsorted(text_starts, positions, "right") - 1
    matches = struct_array(
        start=positions - text_starts[doc_idx],
        length=lengths[order],
        item_id=block.ids.take(block.owners[suffixes]),
        item_start=block.starts[suffixes] - block.text_starts[block.owners[suffixes]],
    )
    return struct_array(
        n_words=words.counts, matches=list_array(doc_idx, len(texts), matches)
    )


def _find_maximal_matches(
    index: SuffixArray, patterns: np.ndarray, block: _BenchmarkBlock
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the item suffix, shard position and length of every maximal match.

    An occurrence starts a match if the preceding words differ, and ends one if the following
    words differ. For a given alignment of item and shard, starts and ends alternate.
    """
    low, high = index.search(patterns, block.starts, block.lengths)
    match_starts = [np.empty((2, 0), np.int64)]
    match_ends = [np.empty((2, 0), np.int64)]
    for batch in slice_by_weight(high - low, len(index.order)):
        counts = high[batch] - low[batch]
        suffixes, positions = (
            batch.start + sizes_to_parent_indices(counts),
            index.order[concat_ranges(low[batch], counts)],
        )
        starts = block.starts[suffixes]
        lengths = block.lengths[suffixes]
        occurrences = np.stack([suffixes, positions])
        match_starts.append(
            occurrences[:, patterns[starts - 1] != index.symbols[positions - 1]]
        )
        is_match_end = patterns[starts + lengths] != index.symbols[positions + lengths]
        match_ends.append(occurrences[:, is_match_end])

    def sort_by_alignment(batches: list[np.ndarray]) -> np.ndarray:
        suffixes, positions = occurrences = np.hstack(batches)
        return occurrences[
            :, np.lexsort((positions, positions - block.starts[suffixes]))
        ]

    (suffixes, first_positions), (_, last_positions) = sort_by_alignment(
        match_starts
    ), sort_by_alignment(match_ends)
    return (
        suffixes,
        first_positions,
        last_positions - first_positions + block.lengths[suffixes],
    )
