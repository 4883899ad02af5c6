"""Exact substring deduplication: use Aho-Corasick to remove passages seen earlier in the corpus.

1. Hash every sliding window of words and shuffle by hash. Link each window whose hash recurs to an
   earlier occurrence.
2. Merge consecutive links into passages and extract their words from that earlier occurrence.
3. Partition the documents into shards. Each shard builds automata from the passages that its
   documents link to, then scans all its documents for matches.

Each document is only scanned by its own shard's automata, so work scales linearly with the corpus.
Only exact matches are removed, so hash collisions never cause data loss.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    inline,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    size,
    struct,
    xxhash64,
)

from halocline.llm._arrays import (
    run_start_mask,
    list_array,
    slice_by_weight,
    find_runs,
    struct_array,
)
from halocline.llm._blocks import block_bytes, rebatch_by_bytes
from halocline.llm._scratch import working_tables
from halocline.llm._shards import (
    CELL_SCHEMA,
    repartition_by_shard,
    make_records,
    scatter_to_shards,
    estimate_shard_count,
    hash_to_shard,
    deserialize_records,
)
from halocline.llm._words import TokenizedTexts, combine_hashes, window_hashes
from halocline.llm.corpus import WORD_PATTERN, document_sort_key
from halocline.operators.relational import join_lookup
from halocline.workspace import materialize

_WINDOW_DTYPE = np.dtype([("hash", "u8"), ("doc", "i8"), ("start", "i4")])
_LINK_DTYPE = np.dtype(
    [("doc", "i8"), ("start", "i4"), ("source", "i8"), ("source_start", "i4")]
)
_SPANS_SCHEMA = "doc long, source long, start int, length int"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start long, length long>>"
)

# Split longer passages at source offsets that are multiples of this, so duplicates share chunks.
_WINDOWS_PER_PASSAGE = 256
_MATCHES_PER_BATCH = 100_000


def remove_repeated_passages(docs: DataFrame, window: int = 20) -> DataFrame:
    """Remove every word covered by a sequence of `window` words that also occurs earlier.

    Words are split on whitespace. Occurrences are ordered by `doc_id`, then by start offset, and
    are matched against the original input. Each output row has `doc_id`, the remaining `text` with
    its whitespace preserved, `n_words`, `n_removed` and the `removed` spans (`start`, `length`),
    measured in words. Other columns are dropped.

    Null text stays null and has no words, and text shorter than the window is unchanged. Null ids
    sort last. Rows that share an id are ordered by start offset only, so duplicate rows get the
    same result. Empty input returns no rows.
    """
    if window < 1:
        raise ValueError("window must be at least 1.")
    spark = docs.sparkSession
    limit = block_bytes(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("long"),
        col("text").cast("string"),
        document_sort_key().alias("doc"),
    )
    n_shards = estimate_shard_count(
        spark, texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    )
    shard = pmod(xxhash64("doc"), lit(n_shards)).cast("int").alias("shard")

    with working_tables(spark, "passages") as save:
        spans = _find_repeated_spans(
            texts.select("doc", "text"), window, n_shards, limit
        )
        shard_spans = save(spans.select(shard, "source", "start", "length").distinct())
        passages = materialize(
            shard_spans.join(
                _extract_passages(texts, shard_spans), ["source", "start", "length"]
            )
        )

    rows = passages.unionByName(texts.select("*", shard), allowMissingColumns=True)
    passages_first = repartition_by_shard(rows, n_shards).sortWithinPartitions(
        col("passage").isNull()
    )
    return passages_first.mapInArrow(
        partial(_deduplicate_shard, limit=limit), _RESULT_SCHEMA
    )


def _find_repeated_spans(
    texts: DataFrame, window: int, n_shards: int, limit: int
) -> DataFrame:
    """Find candidate spans of earlier text that each `doc` repeats, based on hash matches."""
    fingerprint = partial(
        _fingerprint_windows, window=window, n_shards=n_shards, limit=limit
    )
    # Sort so that a task retried after executor loss produces the same blocks.
    sorted_texts = texts.sortWithinPartitions("doc", "text")
    windows = sorted_texts.mapInArrow(fingerprint, f"{CELL_SCHEMA}, linked boolean")
    link_windows = partial(_link_shard, n_shards=n_shards, limit=limit)
    links = repartition_by_shard(windows, n_shards).mapInArrow(
        link_windows, CELL_SCHEMA
    )
    return repartition_by_shard(links, n_shards).mapInArrow(
        partial(_merge_links_into_spans, window=window, limit=limit), _SPANS_SCHEMA
    )


def _extract_passages(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """Extract the text of each span in `wanted`.

    The number of distinct spans per source is bounded, however often the source is duplicated.
    """
    span = struct("start", "length")
    by_source = wanted.groupBy("source").agg(collect_set(span).alias("spans"))
    sources = join_lookup(
        texts.select(col("doc").alias("source"), "text"), by_source, "source"
    )
    words = regexp_extract_all("text", lit(WORD_PATTERN), 0)
    spans = sources.withColumn("words", words).select(
        "source", "words", inline("spans")
    )
    # Another row with the same id as the source may be too short to contain the span.
    in_bounds = spans.filter(col("start") + col("length") <= size("words"))
    passage = array_join(F.slice("words", col("start") + 1, col("length")), " ")
    return in_bounds.select(
        "source", "start", "length", passage.cast("binary").alias("passage")
    )


def _fingerprint_windows(
    batches: Iterator[pa.RecordBatch], window: int, n_shards: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Hash windows and link duplicates map-side, so each block shuffles a hash only once."""
    for block in rebatch_by_bytes(batches, "text", limit):
        words = TokenizedTexts(block["text"])
        starts, counts = words.windows(window)
        windows = make_records(
            _WINDOW_DTYPE,
            hash=window_hashes(words.hashes(), window)[starts],
            doc=np.repeat(block["doc"].to_numpy(), counts),
            start=starts - np.repeat(words.bounds[:-1], counts),
        )
        earliest, links = _link_to_earliest(windows)
        yield scatter_to_shards(
            earliest, hash_to_shard(earliest["hash"], n_shards), linked=pa.scalar(False)
        )
        yield scatter_to_shards(
            links, _shard_by_doc(links, n_shards), linked=pa.scalar(True)
        )


def _link_shard(
    batches: Iterator[pa.RecordBatch], n_shards: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Link duplicates across blocks, keeping only the earliest window per hash in memory."""
    earliest = np.empty(0, _WINDOW_DTYPE)
    for block in rebatch_by_bytes(batches, "cell", 4 * limit):
        is_link = block["linked"].to_numpy(zero_copy_only=False)
        new_windows = deserialize_records(block["cell"].filter(~is_link), _WINDOW_DTYPE)
        earliest, links = _link_to_earliest(np.concatenate([earliest, new_windows]))
        links = np.concatenate(
            [links, deserialize_records(block["cell"].filter(is_link), _LINK_DTYPE)]
        )
        yield scatter_to_shards(links, _shard_by_doc(links, n_shards))


def _link_to_earliest(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest window per hash, sorted by hash, and links to them from duplicates."""
    windows = windows.take(np.argsort(windows["hash"]))
    is_first = run_start_mask(windows["hash"])
    dup_idx = np.flatnonzero(~(is_first & np.roll(is_first, -1)))
    dups = windows.take(dup_idx)
    windows[dup_idx] = dups = dups.take(
        np.lexsort((dups["start"], dups["doc"], dups["hash"]))
    )
    starts, sizes = find_runs(dups["hash"])
    repeats = dups.compress(~is_first[dup_idx])
    sources = dups.take(np.repeat(starts, sizes - 1))
    links = make_records(
        _LINK_DTYPE,
        doc=repeats["doc"],
        start=repeats["start"],
        source=sources["doc"],
        source_start=sources["start"],
    )
    return windows.compress(is_first), links


def _shard_by_doc(links: np.ndarray, n_shards: int) -> np.ndarray:
    doc_keys = links["doc"].astype(np.uint64)
    return hash_to_shard(combine_hashes(doc_keys, doc_keys), n_shards)


def _merge_links_into_spans(
    batches: Iterator[pa.RecordBatch], window: int, limit: int
) -> Iterator[pa.RecordBatch]:
    """Merge runs of links that point to consecutive source windows into source spans."""
    for block in rebatch_by_bytes(batches, "cell", 4 * limit):
        links = deserialize_records(block["cell"], _LINK_DTYPE)
        links = links.take(np.lexsort((links["start"], links["doc"])))
        offsets = links["source_start"]
        run_keys = offsets - np.arange(len(links))
        starts, sizes = find_runs(
            links["doc"], links["source"], run_keys, offsets // _WINDOWS_PER_PASSAGE
        )
        columns = {name: links[name][starts] for name in ("doc", "source")}
        lengths = (sizes + window - 1).astype(np.int32)
        yield pa.record_batch(columns | {"start": offsets[starts], "length": lengths})


def _deduplicate_shard(
    batches: Iterator[pa.RecordBatch], limit: int
) -> Iterator[pa.RecordBatch]:
    """Load a shard's passages, which must come first, then remove repeats from its documents."""
    earliest: dict[bytes, tuple[int, int, int]] = {}

    def iter_documents() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n_passages = batch.num_rows - batch["passage"].null_count
            passage_rows = batch[:n_passages].select(
                ["passage", "source", "start", "length"]
            )
            for passage, *span in zip(*passage_rows.to_pydict().values()):
                earliest[passage] = min(tuple(span), earliest.get(passage, tuple(span)))
            yield batch[n_passages:].select(["doc_id", "text", "doc"])

    for block in rebatch_by_bytes(iter_documents(), "text", 2 * limit):
        words = TokenizedTexts(block["text"])
        is_repeated = _mark_repeated_words(
            words, block["doc"].to_numpy(), earliest, limit
        )
        yield _remove_repeated_words(block, words, is_repeated)


def _mark_repeated_words(
    words: TokenizedTexts,
    doc_keys: np.ndarray,
    earliest: dict[bytes, tuple[int, int, int]],
    limit: int,
) -> np.ndarray:
    """Return a mask of the words covered by any occurrence of a passage after its earliest one."""
    joined, bounds = words.spaced()
    sources, source_starts, lengths = (
        np.array([*earliest.values()], np.int64).reshape(-1, 3).T
    )
    coverage_deltas = np.zeros(len(words) + 1, np.int64)
    for byte_ends, passage_idx in _find_occurrences(list(earliest), joined, limit // 4):
        stops = np.searchsorted(bounds, byte_ends)
        starts = stops - lengths[passage_idx]
        text_idx = np.searchsorted(words.bounds, starts, "right") - 1
        starts_later = starts - words.bounds[text_idx] > source_starts[passage_idx]
        doc = doc_keys[text_idx]
        source = sources[passage_idx]
        within_text = stops <= words.bounds[text_idx + 1]
        is_duplicate = within_text & ((doc > source) | (doc == source) & starts_later)
        np.add.at(coverage_deltas, starts[is_duplicate], 1)
        np.add.at(coverage_deltas, stops[is_duplicate], -1)
    return np.cumsum(coverage_deltas[:-1]) > 0


def _find_occurrences(
    passages: list[bytes], joined: bytes, automaton_bytes: int
) -> Iterator[np.ndarray]:
    """Yield batches of whole-word matches as (byte offset of the next word, passage index)."""
    # Latin-1 decodes each byte to one character, so match positions are byte offsets.
    haystack = " " + joined.decode("latin-1")
    for chunk in slice_by_weight(
        np.fromiter(map(len, passages), np.int64), automaton_bytes
    ):
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for passage_idx in range(chunk.start, chunk.stop):
            automaton.add_word(
                f" {passages[passage_idx].decode('latin-1')} ", passage_idx
            )
        automaton.make_automaton()
        matches = chain.from_iterable(automaton.iter(haystack))
        while len(
            batch := np.fromiter(islice(matches, 2 * _MATCHES_PER_BATCH), np.int64)
        ):
            yield batch.reshape(-1, 2).T


def _remove_repeated_words(
    block: pa.RecordBatch, words: TokenizedTexts, is_repeated: np.ndarray
) -> pa.RecordBatch:
    """Remove each run of repeated words from its text, including trailing whitespace."""
    text_idx = words.owners()
    starts, lengths = find_runs(text_idx, is_repeated)
    starts, lengths = starts[is_repeated[starts]], lengths[is_repeated[starts]]
    text_idx = text_idx[starts]
    text_starts = words.text_bounds[:-1].copy()
    text_ends = words.text_bounds[1:] - 1
    byte_ends = np.append(words.starts, len(words.data))[starts + lengths]

    kept_chunks: list[list[bytes]] = [[] for _ in range(block.num_rows)]
    for row, byte_start, byte_end in zip(text_idx, words.starts[starts], byte_ends):
        kept_chunks[row].append(words.data[text_starts[row] : byte_start])
        text_starts[row] = byte_end
    texts = [
        b"".join([*chunks, words.data[start:end]])
        for chunks, start, end in zip(kept_chunks, text_starts, text_ends)
    ]
    is_null = block["text"].is_null().to_numpy(zero_copy_only=False)
    spans = struct_array(start=starts - words.bounds[text_idx], length=lengths)
    columns = {
        "doc_id": block["doc_id"],
        "text": pa.array(texts, pa.binary(), mask=is_null).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(text_idx, lengths, block.num_rows).astype(np.int64),
        "removed": list_array(text_idx, block.num_rows, spans),
    }
    return pa.record_batch(columns)
