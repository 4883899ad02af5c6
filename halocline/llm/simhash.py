"""Near-duplicate detection using SimHash fingerprints, blocked on Golay-code fuzzy keys.

Fingerprints are deduplicated first, so a group of exact duplicates costs one row. Each distinct
fingerprint is replicated to a few buckets, where candidates are matched on fuzzy keys and verified
by Hamming distance. The search is exact: there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    size,
    struct,
    to_json,
    xxhash64,
)

from halocline.llm import _golay
from halocline.llm._arrays import (
    list_array,
    sizes_to_parent_indices,
    slice_by_weight,
    concat_ranges,
)
from halocline.llm._blocks import make_text_udf
from halocline.llm._words import TokenizedTexts
from halocline.llm.corpus import document_sort_key
from halocline.operators.components import connected_components
from halocline.operators.relational import join_lookup
from halocline.workspace import materialize

_SEED = 42
_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)
_ROWS_PER_BATCH = 2048
_PAIRS_PER_BATCH = 2**17


def fingerprint(text: Column | str, shingle_words: int = 3) -> Column:
    """Compute a text's 64-bit SimHash: the bits set in over half of its shingles' XXH64 hashes.

    Words are split on whitespace, and only ASCII letters are lowercased. A text shorter than
    `shingle_words` forms a single shingle. Null or blank text has fingerprint zero.
    """
    return make_text_udf(partial(_compute_fingerprints, width=shingle_words), "long")(
        text
    )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, cell_size: int = 256
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`. Other columns are dropped.

    Fingerprints within Hamming distance `max_distance` are connected, and `component_id` is the
    minimum id in the connected component. Blank texts are matched like any others. Rows with a
    null id are included, and a component with only null ids has a null `component_id`. There is
    one output row per input row, including duplicates, so empty input returns no rows. `cell_size`
    only controls how hot keys are split across tasks.
    """
    hashed = docs.select(
        "doc_id", fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = _assign_groups(materialize(hashed), max_distance, cell_size)
    groups = grouped.groupBy("group").agg(
        F.min("doc_id").alias("least"), count("*").alias("n")
    )
    # Exclude singleton groups from the lookup, since they fall back to their own doc_id.
    joined = join_lookup(
        grouped, groups.filter(col("n") > 1).drop("n"), "group", "left"
    )
    component_id = coalesce("least", "doc_id").alias("component_id")
    return joined.select("doc_id", "fingerprint", component_id)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3, cell_size: int = 256
) -> DataFrame:
    """Keep exactly one row, with all its columns, per group from `find_near_duplicate_groups`.

    The row with the smallest id is kept, with nulls last. Ties, including duplicate rows, are
    broken by row content, so the result is deterministic.
    """
    key_cols = [document_sort_key().alias("doc"), xxhash64("text").alias("version")]
    hashed = docs.select(
        *key_cols, fingerprint("text", shingle_words).alias("fingerprint")
    )
    grouped = _assign_groups(materialize(hashed), max_distance, cell_size)
    min_keys = grouped.groupBy("group").agg(
        F.min(struct("doc", "version")).alias("first")
    )

    rows = docs.select(*key_cols, struct("*").alias("row"))
    window = Window.partitionBy("doc", "version").orderBy(
        to_json(col("row").dropFields("text"))
    )
    # Spark drops duplicates before the shuffle, which the window and the join then share.
    deduped = rows.withColumn("copy", row_number().over(window)).filter(
        col("copy") == 1
    )
    return deduped.join(
        min_keys.select("first.*"), ["doc", "version"], "left_semi"
    ).select("row.*")


def _assign_groups(hashed: DataFrame, max_distance: int, cell_size: int) -> DataFrame:
    """Add `group`, the representative fingerprint of each row's connected component."""
    if not 0 <= max_distance <= _golay.MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {_golay.MAX_DISTANCE}.")
    # Fingerprints explode to a row per bucket and cell, so don't coalesce partitions by size.
    n_tasks = int(hashed.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    fingerprints = hashed.select("fingerprint").distinct()
    fingerprints = materialize(
        fingerprints.repartition(n_tasks, xxhash64("fingerprint"))
    )
    blocks = _build_candidate_blocks(fingerprints, max_distance, cell_size, n_tasks)

    def find_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _reduce_to_spanning_edges(_find_neighbours(batches, max_distance))

    # The choice of edges depends on row order, so materialize them before any shuffle.
    edges = materialize(blocks.mapInArrow(find_edges, "one long, other long"))
    components = connected_components(edges)
    joined = join_lookup(
        hashed, components.toDF("fingerprint", "group"), "fingerprint", "left"
    )
    return joined.withColumn("group", coalesce("group", "fingerprint"))


def _build_candidate_blocks(
    fingerprints: DataFrame, max_distance: int, cell_size: int, n_tasks: int
) -> DataFrame:
    """Build (`bucket`, `members`) blocks so that every pair within `max_distance` shares a block.

    A bucket with a hot key is salted into cells, and each pair of cells forms its own block, so no
    single task holds the whole bucket. Every other bucket is a single block.
    """
    n_cells = coalesce("n_cells", lit(1))
    fp = col("fingerprint")
    segments = [
        shiftright(fp, low).bitwiseAND(2**width - 1) for low, width in _golay.SEGMENTS
    ]
    buckets = array(_golay.compute_buckets(segments, max_distance))
    bucketed = fingerprints.withColumn("bucket", explode(buckets))

    with_n_cells = join_lookup(
        bucketed,
        _find_skewed_buckets(bucketed, max_distance, cell_size),
        "bucket",
        "left",
    )
    replicated = with_n_cells.withColumn(
        "visited", explode(sequence(lit(0), n_cells - 1))
    )
    cell_pair = pmod(xxhash64(fp), n_cells), col("visited")
    block = (least(*cell_pair) * n_cells + greatest(*cell_pair)).alias("block")
    partitioned = replicated.select("bucket", block, fp).repartition(
        n_tasks, "bucket", "block"
    )
    blocks = partitioned.groupBy("bucket", "block").agg(
        collect_list(fp).alias("members")
    )
    return blocks.filter(size("members") > 1).drop("block")


def _find_skewed_buckets(
    bucketed: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Return each `bucket` that has a hot key, with the `n_cells` needed for its largest key."""
    # Only large buckets can contain a hot key, so skip counting keys in the rest.
    large = (
        bucketed.groupBy("bucket")
        .count()
        .filter(col("count") > cell_size)
        .select("bucket")
    )
    large_bucket_rows = join_lookup(bucketed, large, "bucket", "semi")
    emit_keys = partial(_emit_fuzzy_keys, max_distance=max_distance, home_only=True)
    key_counts = (
        large_bucket_rows.mapInArrow(emit_keys, "key long, fingerprint long")
        .groupBy("key")
        .count()
    )
    hot_keys = key_counts.filter(col("count") > cell_size)
    bucket = floor(col("key") / _golay.KEYS_PER_BUCKET).alias("bucket")
    return hot_keys.groupBy(bucket).agg(
        ceil(F.max("count") / cell_size).alias("n_cells")
    )


def _compute_fingerprints(texts: pa.Array, width: int) -> pa.Array:
    words = TokenizedTexts(texts, lower=True)
    joined, bounds = words.spaced()
    n_shingles = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    text_idx = sizes_to_parent_indices(n_shingles)
    first_words = concat_ranges(words.bounds[:-1], n_shingles)
    ends = bounds[np.minimum(first_words + width, words.bounds[1:][text_idx])] - 1
    digest = xxhash.xxh64_intdigest
    spans = zip(bounds[first_words].tolist(), ends.tolist())
    hashes = np.array([digest(joined[start:end], _SEED) for start, end in spans], "<u8")

    # Building a histogram per byte is eight times less work than counting each bit.
    histograms = [
        np.bincount(text_idx * 256 + byte, minlength=256 * len(texts)).reshape(-1, 256)
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack([hist @ _BITS_OF_BYTE for hist in histograms])
        > n_shingles[:, None]
    )
    return pa.array(
        np.packbits(majority, axis=1, bitorder="little").view("<i8").ravel()
    )


def _emit_fuzzy_keys(
    batches: Iterator[pa.RecordBatch], max_distance: int, home_only: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, _ROWS_PER_BATCH):
            rows = batch.slice(start, _ROWS_PER_BATCH)
            fingerprints = rows["fingerprint"].to_numpy()
            buckets = rows["bucket"].to_numpy()
            keys, key_fps = _golay.compute_fuzzy_keys(
                fingerprints, max_distance, home_only, buckets
            )
            yield pa.record_batch({"key": keys, "fingerprint": key_fps})


def _find_neighbours(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Expand blocks into one row per `fingerprint` and fuzzy key, with its neighbours in `near`."""
    for batch in batches:
        sizes = batch["members"].value_lengths().to_numpy().astype(np.int64)
        for chunk in slice_by_weight(sizes**2, _PAIRS_PER_BATCH):
            members = batch["members"][chunk].flatten().to_numpy()
            buckets = np.repeat(batch["bucket"][chunk].to_numpy(), sizes[chunk])
            yield from _compare_fingerprints(members, buckets, max_distance)


def _compare_fingerprints(
    members: np.ndarray, buckets: np.ndarray, max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Probe an index of home keys with each fingerprint's keys and filter by Hamming distance."""
    probe_keys, probe_fps = _golay.compute_fuzzy_keys(
        members, max_distance, False, buckets
    )
    index_keys, index_fps = _golay.compute_fuzzy_keys(
        members, max_distance, True, buckets
    )
    order = np.argsort(index_keys)
    index_keys = index_keys[order]
    index_fps = index_fps[order]
    starts = np.searchsorted(index_keys, probe_keys)
    counts = np.searchsorted(index_keys, probe_keys, "right") - starts
    for chunk in slice_by_weight(counts, _PAIRS_PER_BATCH):
        probes = probe_fps[chunk]
        probe_idx = sizes_to_parent_indices(counts[chunk])
        candidates = index_fps[concat_ranges(starts[chunk], counts[chunk])]
        distances = np.bitwise_count((probes[probe_idx] ^ candidates).astype(np.uint64))
        is_near = (distances > 0) & (distances <= max_distance)
        neighbours = list_array(
            probe_idx[is_near], len(probes), pa.array(candidates[is_near])
        )
        yield pa.record_batch({"fingerprint": probes, "near": neighbours})


def _reduce_to_spanning_edges(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Reduce each batch to at most one edge per fingerprint, preserving connected components."""
    for batch in batches:
        neighbours = batch["near"]
        sources = np.repeat(
            batch["fingerprint"].to_numpy(), neighbours.value_lengths().to_numpy()
        )
        nodes, edges = np.unique(
            [sources, neighbours.flatten().to_numpy()], return_inverse=True
        )
        roots = np.arange(len(nodes))
        edges = edges.reshape(2, -1)
        while edges.size:
            np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
            while np.any(roots[roots] != roots):
                roots = roots[roots]
            edges = roots[edges]
            edges = edges[:, edges[0] != edges[1]]
        has_parent = roots != np.arange(len(nodes))
        yield pa.record_batch(
            {"one": nodes[has_parent], "other": nodes[roots[has_parent]]}
        )
