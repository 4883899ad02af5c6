"""Backfill a store from the full listings, processing the oldest buckets first."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor, xxhash64

from halocline.functions import stamps
from halocline.loading.store import Load, ProfileStore
from halocline.operators import buckets, index
from halocline.operators.relational import join_lookup
from halocline.sources.archive import Archive
from halocline.sources.feeds import Feed
from halocline.workspace import WorkingTables, materialize

# Checkpoint interval in buckets, which bounds the downloads lost when a run is interrupted.
DEFAULT_BUCKETS_PER_LOAD = 100

_LOAD_COLUMN = "_load"
_MIN_ENTRIES_PER_TASK = 2000
_MAX_ENTRIES_PER_TASK = 40_000


def backfill(
    feed: Feed,
    store: ProfileStore,
    bucket_size: int = buckets.DEFAULT_BUCKET_SIZE,
    buckets_per_load: int = DEFAULT_BUCKETS_PER_LOAD,
) -> None:
    """Load every entry that is newer than the store's checkpoint.

    Safe to interrupt at any time. The next run resumes from the last committed cutoff, and a run
    with no pending work is a no-op.
    """
    for load in iter_staged_loads(feed, store, bucket_size, buckets_per_load):
        load.commit()


def iter_staged_loads(
    feed: Feed,
    store: ProfileStore,
    bucket_size: int = buckets.DEFAULT_BUCKET_SIZE,
    buckets_per_load: int = DEFAULT_BUCKETS_PER_LOAD,
) -> Iterator[Load]:
    """Yield the staged loads of a backfill. Commit each load before requesting the next.

    A single bucket would underutilise a cluster, so each load processes `buckets_per_load` buckets
    and checkpoints the last one's cutoff. This interval does not depend on the data volume.
    """
    if buckets_per_load < 1:
        raise ValueError("A load must take at least one bucket.")
    pending, rejected = index.split_pending_and_rejected(
        feed.global_lines(), store.progress
    )
    archive = feed.archive()
    n_pending = pending.count()
    if not n_pending and store.unreported(rejected).isEmpty():
        return

    load = store.begin()
    load.report_rejected(rejected)
    if not n_pending:
        yield load
        return

    dates = buckets.assign_date_buckets(pending, bucket_size)
    load_col = floor((col("bucket") - 1) / buckets_per_load).alias(_LOAD_COLUMN)
    dates = materialize(dates.select("date_update", "cutoff", load_col))
    # Only one row per load is collected, comparable in size to the ledger's directory list.
    cutoffs = dates.groupBy(_LOAD_COLUMN).agg(
        stamps.max_stamp(col("cutoff")).alias("cutoff")
    )
    first_cutoff, *later_cutoffs = sorted(row.cutoff for row in cutoffs.collect())

    # The first load processes only its own entries, so that every run checkpoints early.
    in_first_load = col("date_update") <= first_cutoff
    entries = join_lookup(
        pending.filter(in_first_load),
        dates.filter(in_first_load).drop(_LOAD_COLUMN),
        "date_update",
    )
    load.add(load.extract(entries, archive))
    load.advance_to(first_cutoff)
    yield load

    if later_cutoffs:
        remaining = join_lookup(pending.filter(~in_first_load), dates, "date_update")
        staging = WorkingTables(store.spark, "backfill-plan")
        if archive.read_in_bulk:
            stage_load = _prepare_bulk_loads(
                store, remaining, archive, staging, n_pending
            )
        else:
            stage_load = _prepare_lazy_loads(
                store, remaining, archive, staging, n_pending, len(later_cutoffs)
            )
        for load_number, cutoff in enumerate(later_cutoffs, 1):
            load = stage_load(load_number)
            load.advance_to(cutoff)
            yield load
        staging.remove()


def _prepare_bulk_loads(
    store: ProfileStore,
    entries: DataFrame,
    archive: Archive,
    staging: WorkingTables,
    n_entries: int,
) -> Callable[[int], Load]:
    """Decode and write the entries of all loads up front, so each load only needs to commit.

    Run separately, each load would rescan most of the archive and wait for its own Spark jobs.
    """
    extracted = staging.save(store.converter.extract_listed(entries, archive))
    n_tasks = max(
        _estimate_task_count(store, n_entries, 1),
        math.ceil(n_entries / _MAX_ENTRIES_PER_TASK),
    )
    partitioned = extracted.repartitionByRange(n_tasks, _LOAD_COLUMN, xxhash64("path"))
    return store.write_ahead(
        partitioned.sortWithinPartitions(_LOAD_COLUMN), _LOAD_COLUMN
    )


def _prepare_lazy_loads(
    store: ProfileStore,
    entries: DataFrame,
    archive: Archive,
    staging: WorkingTables,
    n_entries: int,
    n_loads: int,
) -> Callable[[int], Load]:
    """Locate all files up front, but fetch and write each load's files on demand."""
    located = staging.save(archive.locate(entries))
    partitioned = located.repartitionByRange(
        _estimate_task_count(store, n_entries, n_loads), _LOAD_COLUMN, "path"
    )
    read_entries = staging.save_by(partitioned, _LOAD_COLUMN)

    def stage_load(load_number: int) -> Load:
        load = store.begin()
        load.add(load.extract(read_entries(load_number), archive))
        return load

    return stage_load


def _estimate_task_count(store: ProfileStore, n_entries: int, n_jobs: int) -> int:
    """Return a task count that lets each job use the whole cluster, capped to avoid tiny tasks."""
    n_cores = store.spark.sparkContext.defaultParallelism
    return min(n_jobs * n_cores, math.ceil(n_entries / _MIN_ENTRIES_PER_TASK))
