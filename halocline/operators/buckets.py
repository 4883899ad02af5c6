"""Split entries into date-ordered buckets, the batches by which a backfill advances its checkpoint.

A bucket's cutoff is the date of its (size + 1)-th entry, and it includes every entry of that date.
A load resumes strictly after its checkpoint, so splitting a date across two buckets would skip
that date's entries in the second one.

Each boundary depends on the previous one, so the boundaries form a chain through all dates. The
chain is resolved in parallel: each block of dates computes a shortcut link from every possible
entry point to its exit, the much shorter chain of shortcuts is resolved recursively, and each
block then traverses its own dates from its actual entry point.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
)

from halocline.functions import stamps
from halocline.operators import index, ordering
from halocline.operators.relational import join_lookup
from halocline.workspace import materialize

DEFAULT_BUCKET_SIZE = 1000

# A link covers entries `first` to `last`, numbered from 0 in date order. If the current bucket's
# target entry is in that range, `closes` buckets end and the next bucket's target is `then`.
_LINK_COLUMNS = ["first", "last", "then", "closes"]
_LINK_SCHEMA = ", ".join(f"{name} bigint" for name in _LINK_COLUMNS)


def get_next_cutoff(pending: DataFrame, size: int = DEFAULT_BUCKET_SIZE) -> str | None:
    """Return the cutoff date of the first bucket, or None if nothing is pending."""
    oldest = pending.select("date_update").orderBy("date_update").limit(size + 1)
    return oldest.agg(F.max("date_update")).first()[0]


def get_next_bucket(
    entries: DataFrame, checkpoint: str, size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Return the entries a backfill would load next, with the `cutoff` it would checkpoint."""
    pending = index.filter_pending(entries, checkpoint)
    cutoff = lit(get_next_cutoff(pending, size)).cast("string")
    bucket = pending.filter(col("date_update") <= cutoff)
    return bucket.select("path", "date_update", cutoff.alias("cutoff"))


def assign_date_buckets(
    pending: DataFrame, size: int = DEFAULT_BUCKET_SIZE, dates_per_task: int = 2**17
) -> DataFrame:
    """Return one row per distinct `date_update`, with its 1-based `bucket` and bucket `cutoff`."""
    if size < 0:
        raise ValueError("The bucket size cannot be negative.")
    step = size + 1
    date_counts = pending.groupBy("date_update").agg(count("*").alias("n_entries"))
    positioned, n_entries = ordering.with_global_position(
        date_counts, ["date_update"], "first", "n_entries"
    )
    last = col("first") + col("n_entries") - 1
    closes = lit(1).cast("bigint")
    links = positioned.withColumns(
        {"last": last, "then": last + step, "closes": closes}
    )
    fan_in = max(2, dates_per_task // step)
    bucketed = _follow_chain(
        links.drop("n_entries"), step, step * fan_in, fan_in, n_entries
    )
    # A bucket has at most `step` dates.
    cutoff = F.max("date_update").over(Window.partitionBy("bucket"))
    return bucketed.select("date_update", "bucket", cutoff.alias("cutoff"))


def plan(
    entries: DataFrame, checkpoint: str, size: int = DEFAULT_BUCKET_SIZE
) -> DataFrame:
    """Return one row per bucket after a checkpoint, with its dates and entry and file counts."""
    pending = materialize(
        index.filter_pending(entries, checkpoint).select("path", "date_update")
    )
    bucketed = join_lookup(pending, assign_date_buckets(pending, size), "date_update")
    buckets = materialize(
        bucketed.groupBy("bucket", "cutoff").agg(
            stamps.min_stamp(col("date_update")).alias("first_update"),
            count("*").alias("n_entries"),
            count_distinct("path").alias("n_files"),
        )
    )
    starts = buckets.select(
        (col("bucket") + 1).alias("bucket"), col("cutoff").alias("start")
    )
    return buckets.join(starts, "bucket", "left").select(
        "bucket",
        coalesce("start", lit(checkpoint)).alias("progress"),
        "first_update",
        "cutoff",
        "n_entries",
        "n_files",
    )


def count_per_bucket(
    date_buckets: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count each named table's rows per bucket, given the output of `assign_date_buckets`."""
    tagged = (
        df.select("date_update", lit(name).alias("table"))
        for name, df in tables.items()
    )
    counts = [count_if(col("table") == name).alias(name) for name in tables]
    per_date = reduce(DataFrame.union, tagged).groupBy("date_update").agg(*counts)
    bucketed = per_date.join(date_buckets, "date_update")
    return bucketed.groupBy("bucket", "cutoff").agg(
        *(F.sum(name).alias(name) for name in tables)
    )


def _follow_chain(
    links: DataFrame, step: int, span: int, fan_in: int, n_entries: int
) -> DataFrame:
    """Add the state at the start of each link: the current `bucket` and its `target` entry.

    Links are grouped into blocks by start position, with `span` entries per block.
    """
    blocks = links.withColumn("block", floor(col("first") / span))
    if n_entries <= span:
        seeded = blocks.withColumns({"target": lit(step - 1), "bucket": lit(1)})
    else:
        shortcuts = blocks.groupBy("block").applyInArrow(
            lambda b: _build_shortcut_links(b, step), _LINK_SCHEMA
        )
        coarse_states = _follow_chain(
            materialize(shortcuts), step, span * fan_in, fan_in, n_entries
        )
        seeded = blocks.join(
            coarse_states.select("first", "target", "bucket"), "first", "left"
        )
    schema = f"{links.schema.toNullable().toDDL()}, target bigint, bucket bigint"
    return seeded.groupBy("block").applyInArrow(_traverse_block, schema)


def _build_shortcut_links(block: pa.Table, step: int) -> pa.Table:
    """Build links that map each possible entry point of a block directly to its exit."""
    first, last, next_target, closes = _link_columns(block.sort_by("first"))
    entry_points = np.flatnonzero(first < first[0] + step)
    exits = next_target[entry_points]
    n_closed = closes[entry_points]
    while (unresolved := np.flatnonzero(exits <= last[-1])).size:
        link_idx = np.searchsorted(last, exits[unresolved])
        exits[unresolved] = next_target[link_idx]
        n_closed[unresolved] += closes[link_idx]
    return pa.table(
        [first[entry_points], last[entry_points], exits, n_closed], _LINK_COLUMNS
    )


def _traverse_block(block: pa.Table) -> pa.Table:
    """Traverse the chain within a block, starting from the state seeded on its first link."""
    block = block.sort_by("first")
    first, last, next_target, closes = _link_columns(block)
    targets = [block["target"][0].as_py()]
    buckets = [block["bucket"][0].as_py()]
    while targets[-1] <= last[-1]:
        link_idx = np.searchsorted(last, targets[-1])
        targets.append(next_target[link_idx])
        buckets.append(buckets[-1] + closes[link_idx])
    state_idx = np.searchsorted(targets, first)
    links = {name: block[name] for name in block.column_names if name != "block"}
    return pa.table(
        {
            **links,
            "target": np.take(targets, state_idx),
            "bucket": np.take(buckets, state_idx),
        }
    )


def _link_columns(block: pa.Table) -> list[np.ndarray]:
    return [block[name].to_numpy() for name in _LINK_COLUMNS]
