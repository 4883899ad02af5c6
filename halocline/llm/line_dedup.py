"""Removes lines that are similar to an earlier line, found by an exact set-similarity join.

1. Lines with the same set of words are reduced to the first of them.
2. Words are counted over those lines, which orders each line's words by rarity.
3. The lines meet under their rarest words, where prefix, length and positional filters leave few
   candidates. Those are verified by the Jaccard similarity of their actual words.

One earlier match is enough to remove a line. So a line is offered only a few candidates at first,
and more each time that all of them fail, until it has none left. A large group of near copies
thus costs a few comparisons per line instead of all its pairs, and the result is still exact.
"""

from __future__ import annotations

import string
from collections import defaultdict
from collections.abc import Callable, Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_except,
    array_intersect,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    crc32,
    lit,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    struct,
    transform,
    translate,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from halocline.llm import _prefix_filter as filters
from halocline.llm._arrays import (
    sizes_to_offsets,
    concat_ranges,
    struct_array,
    segment_sums,
)
from halocline.llm._blocks import (
    SMALL_BLOCK_BYTES,
    block_bytes,
    rebatch_by_bytes,
    make_text_udf,
)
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
from halocline.llm._words import combine_hashes
from halocline.llm.corpus import (
    WORD_PATTERN,
    document_sort_key,
    unique_column_name,
    with_struct_fields,
)
from halocline.sources.lookup import ParquetLookup, union_sequentially
from halocline.workspace import materialize

_LINE = ["doc", "number"]
_OTHER_LINE = ["other_doc", "other_number"]
_ENTRIES_SCHEMA = f"{CELL_SCHEMA}, lanes int"
# What a pass finds: candidate pairs, single probes that may have more, and entries to keep.
_PROBE_RESULT_SCHEMA = pa.schema(
    {
        "doc": pa.int64(),
        "number": pa.int32(),
        "other_doc": pa.int64(),
        "other_number": pa.int32(),
    }
    | {"shard": pa.int32(), "cell": pa.binary(), "lanes": pa.int32()}
)
_COUNT_DTYPE = np.dtype([("counter", "u4"), ("count", "u4")])

# Words are counted in a hashed table of one byte per counter, which is broadcast. Words that share
# a counter look more frequent than they are; that can cost time, but never a match.
_MAX_COUNTER_BITS = 26
_MAX_COUNTER_SHARDS = 1024


def remove_duplicate_lines(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Remove from `text` each line whose Jaccard similarity to an earlier one reaches `threshold`.

    Lines end at line feeds, and count as the sets of their words between white space, with A to Z
    in lower case. Earlier means a smaller `doc_id`, or the same and a smaller line number; a line
    counts as earlier even if it is removed itself. Lines without words always stay. Adds `n_lines`
    (those with words) and `removed_lines` (their numbers among all lines, from 0).

    A null text stays null and has no lines. Rows with a null id come last. Rows that share an id
    are ordered by line numbers alone, so repeated rows get the same result. Other columns are kept,
    unless they have one of the new names. An empty table gives no rows.
    """
    if not 0.01 <= threshold <= 1:
        raise ValueError("threshold must be from 0.01 to 1.")
    with working_tables(docs.sparkSession, "lines") as save:
        lines = save(_deduplicate_by_token_set(docs))
        later = _find_near_duplicate_lines(
            lines, Fraction(threshold).limit_denominator(10_000), save
        )
        staying = lines.join(later, _LINE, "left_anti").groupBy("doc")
        kept = materialize(staying.agg(collect_list("slot")))

    doc = unique_column_name(docs, "doc")
    slots = unique_column_name(docs, "slots")
    rows = docs.withColumn(doc, document_sort_key()).join(
        kept.toDF(doc, slots), doc, "left"
    )
    # As the variable of a lambda, the text is split once, however often its lines are used.
    split = array(F.split("text", "\n"))
    cleaned = transform(
        split, lambda lines: _filter_lines(lines, coalesce(slots, array()))
    )
    return with_struct_fields(rows, cleaned[0]).drop(doc, slots)


def _line_key(number: Column, line: Column) -> Column:
    """A line's number and checksum in one. The checksum tells apart rows that share an id."""
    return shiftleft(number.cast("long"), 32) + crc32(line.cast("binary"))


def _filter_lines(lines: Column, kept_slots: Column) -> Column:
    slots = transform(
        lines, lambda line, i: when(line.rlike(WORD_PATTERN), _line_key(i, line))
    )
    with_words = coalesce(array_compact(slots), array())
    removed = transform(
        array_except(with_words, kept_slots),
        lambda slot: shiftright(slot, 32).cast("int"),
    )

    def outcome(removed: Column) -> Column:
        staying = array_except(sequence(lit(0), size(lines) - 1), removed)
        n_lines = array_size(F.filter(lines, lambda line: line.rlike(WORD_PATTERN)))
        text = array_join(transform(staying, lambda i: lines[i]), "\n")
        return struct(
            when(lines.isNotNull(), text).alias("text"),
            coalesce(n_lines, lit(0)).alias("n_lines"),
            removed.alias("removed_lines"),
        )

    return transform(array(removed), outcome)[0]


def _deduplicate_by_token_set(docs: DataFrame) -> DataFrame:
    """The earliest line with each set of words, which is known by a 128-bit digest."""
    keyed = docs.select(document_sort_key().alias("doc"), "text")
    numbered = keyed.select(
        "doc", posexplode(F.split("text", "\n")).alias("number", "line")
    )
    lines = numbered.where(col("line").rlike(WORD_PATTERN))
    digested = lines.withColumn(
        "set", make_text_udf(_hash_token_sets, "high long, low long")("line")
    )
    first = F.min(struct(*_LINE, "line")).alias("first")
    firsts = digested.groupBy("set.high", "set.low").agg(first).select("first.*")
    return firsts.withColumn("slot", _line_key(col("number"), col("line")))


def _find_near_duplicate_lines(
    lines: DataFrame, threshold: Fraction, save: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Those of the distinct lines that are similar to an earlier one."""
    spark = lines.sparkSession
    limit = block_bytes(lines.sparkSession)
    n_bytes = lines.agg(F.sum(octet_length("line"))).first()[0] or 0
    # The entries of a text are only half as large as the text itself.
    n_shards = estimate_shard_count(spark, n_bytes // 2)
    levels = spark.sparkContext.broadcast(
        _compute_frequency_levels(lines, n_bytes, n_shards, limit)
    )
    enter = partial(
        _emit_prefix_entries,
        levels=levels,
        threshold=threshold,
        n_shards=n_shards,
        limit=limit,
    )
    entries = lines.select(*_LINE, "line").mapInArrow(enter, _ENTRIES_SCHEMA)

    later, wanted = lines.select(_LINE).limit(0), 2
    while True:
        probe = partial(
            _probe_shard, threshold=threshold, wanted=wanted, n_shards=n_shards
        )
        findings = save(
            repartition_by_shard(entries, n_shards).mapInArrow(
                probe, from_arrow_schema(_PROBE_RESULT_SCHEMA)
            )
        )
        pairs = findings.select(*_LINE, *_OTHER_LINE).dropna()
        if not pairs.isEmpty():
            later = later.union(save(_verified(pairs, lines, threshold)))

        probes = (
            findings.select(*_LINE, "cell", "lanes")
            .dropna()
            .join(later, _LINE, "left_anti")
        )
        undecided = save(probes.select("cell", "lanes"))
        if undecided.isEmpty():
            return later
        index = findings.where(col("doc").isNull()).select("shard", "cell", "lanes")
        revisit = partial(_redistribute_probes, n_shards=n_shards)
        entries = index.union(undecided.mapInArrow(revisit, _ENTRIES_SCHEMA))
        wanted = wanted * 32


def _verified(pairs: DataFrame, lines: DataFrame, threshold: Fraction) -> DataFrame:
    """The lines that do match one of their candidates."""
    involved = pairs.select(_LINE).union(pairs.select(_OTHER_LINE))
    folded = translate("line", string.ascii_uppercase, string.ascii_lowercase)
    words = regexp_extract_all(folded, lit(WORD_PATTERN), 0)
    found = union_sequentially(ParquetLookup(lines, _LINE).fetch(involved))
    sets = materialize(found.select(*_LINE, array_distinct(words).alias("words")))
    both = (
        pairs.distinct()
        .join(sets.toDF(*_OTHER_LINE, "others"), _OTHER_LINE)
        .join(sets, _LINE)
    )
    shared = size(array_intersect("words", "others")).cast("long")
    together = size("words").cast("long") + size("others")
    above = threshold.numerator
    below = threshold.denominator
    return (
        both.where(shared * (below + above) >= together * above)
        .select(_LINE)
        .distinct()
    )


def _compute_frequency_levels(
    lines: DataFrame, n_bytes: int, n_shards: int, limit: int
) -> np.ndarray:
    """For each counter, how many lines have one of its words, on a logarithmic scale."""
    n_counters = 2 ** min(max((n_bytes // 128).bit_length(), 16), _MAX_COUNTER_BITS)
    layout = {"n_counters": n_counters, "n_shards": min(n_shards, _MAX_COUNTER_SHARDS)}
    counts = lines.select("line").mapInArrow(
        partial(_count_tokens, limit=limit, **layout), CELL_SCHEMA
    )
    totals = repartition_by_shard(counts, layout["n_shards"]).mapInArrow(
        partial(_merge_token_counts, **layout), CELL_SCHEMA
    )
    levels = np.zeros(n_counters, np.uint8)
    for shard, cell in totals.collect():
        share = levels[shard :: layout["n_shards"]]
        share[:] = np.frombuffer(cell, np.uint8, len(share))
    return levels


def _hash_token_sets(lines: pa.Array) -> pa.Array:
    tokens, sizes = filters.build_token_sets(lines)
    once = combine_hashes(tokens, tokens)
    high, low = (
        segment_sums(h, sizes_to_offsets(sizes), np.uint64)
        for h in (once, combine_hashes(once, tokens))
    )
    return struct_array(high=high.view(np.int64), low=low.view(np.int64))


def _count_tokens(
    batches: Iterator[pa.RecordBatch], n_counters: int, n_shards: int, limit: int
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, "line", 2 * limit):
        parts = rebatch_by_bytes([block], "line", SMALL_BLOCK_BYTES)
        tokens = [
            filters.build_token_sets(part["line"])[0].astype(np.uint32)
            for part in parts
        ]
        counters, counts = np.unique(
            np.concatenate(tokens) & (n_counters - 1), return_counts=True
        )
        yield scatter_to_shards(
            make_records(_COUNT_DTYPE, counter=counters, count=counts),
            counters % n_shards,
        )


def _merge_token_counts(
    batches: Iterator[pa.RecordBatch], n_counters: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(n_counters // n_shards + 1)
    shard = None
    for batch in batches:
        counts = deserialize_records(batch["cell"], _COUNT_DTYPE)
        shard = batch["shard"][:1]
        totals += np.bincount(
            counts["counter"] // n_shards, counts["count"], len(totals)
        )
    if shard is not None:
        yield pa.record_batch(
            {"shard": shard, "cell": [filters.quantize_frequencies(totals).tobytes()]}
        )


def _emit_prefix_entries(
    batches: Iterator[pa.RecordBatch],
    levels: Broadcast,
    threshold: Fraction,
    n_shards: int,
    limit: int,
) -> Iterator[pa.RecordBatch]:
    part_size = limit // 16
    for block in rebatch_by_bytes(batches, "line", 2 * limit):
        by_lanes = defaultdict(list)
        for part in rebatch_by_bytes([block], "line", SMALL_BLOCK_BYTES):
            for lanes, entries in filters.build_prefix_entries(
                part, levels.value, threshold, part_size
            ):
                by_lanes[lanes].append(entries)
        yield from (
            _scatter_entries(np.concatenate(parts), n_shards)
            for parts in by_lanes.values()
        )


def _probe_shard(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, wanted: int, n_shards: int
) -> Iterator[pa.RecordBatch]:
    for lanes, entries in _deserialize_entries(list(batches)):
        entries = entries.take(np.argsort(filters.bucket_keys(entries)))
        probes, index = entries.compress(entries["probing"]), entries.compress(
            entries["indexed"]
        )
        probe, other, has_more = filters.find_candidate_pairs(
            probes, index, threshold, wanted
        )
        mine = {name: probes[name][probe] for name in _LINE}
        yield _build_probe_results(
            mine | {f"other_{name}": index[name][other] for name in _LINE}
        )

        # A probe of a frequent token has so far met only one part of its entries.
        probes = probes.compress(has_more | (probes["n_parts"] > 1))
        index = index.compress(np.isin(index["token"], probes["token"], kind="sort"))
        probes["indexed"], index["probing"] = False, False
        singly = {
            "cell": [record.tobytes() for record in probes],
            "lanes": [lanes] * len(probes),
        }
        yield _build_probe_results(
            {name: probes[name].copy() for name in _LINE} | singly
        )
        yield _build_probe_results(_scatter_entries(index, n_shards).to_pydict())


def _redistribute_probes(
    batches: Iterator[pa.RecordBatch], n_shards: int
) -> Iterator[pa.RecordBatch]:
    """Send undecided probes out again, those of a frequent token now to all its parts."""
    for lanes, probes in (
        received for batch in batches for received in _deserialize_entries([batch])
    ):
        n_parts = probes["n_parts"].astype(np.int64)
        copies = np.repeat(probes, n_parts)
        copies["part"] = concat_ranges(
            np.where(n_parts > 1, 0, probes["part"]), n_parts
        )
        copies["n_parts"] = 1
        yield _scatter_entries(copies, n_shards)


def _scatter_entries(entries: np.ndarray, n_shards: int) -> pa.RecordBatch:
    places = combine_hashes(
        entries["token"].astype(np.uint64), entries["part"].astype(np.uint64)
    )
    lanes = pa.scalar(entries["bitmap"].shape[1], pa.int32())
    return scatter_to_shards(entries, hash_to_shard(places, n_shards), lanes=lanes)


def _deserialize_entries(
    batches: list[pa.RecordBatch],
) -> Iterator[tuple[int, np.ndarray]]:
    if batches:
        cells = pa.Table.from_batches(batches)
        for lanes in cells["lanes"].unique().to_pylist():
            alike = cells.filter(pc.field("lanes") == lanes)
            yield lanes, deserialize_records(alike["cell"], filters.entry_dtype(lanes))


def _build_probe_results(columns: dict) -> pa.RecordBatch:
    """Rows with these columns, and null in the others."""
    n_rows = len(next(iter(columns.values())))
    nulls = {field.name: pa.nulls(n_rows, field.type) for field in _PROBE_RESULT_SCHEMA}
    return pa.record_batch(nulls | columns, schema=_PROBE_RESULT_SCHEMA)
