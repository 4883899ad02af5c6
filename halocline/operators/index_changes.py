"""Change detection for index snapshots and polls."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    greatest,
    lit,
    posexplode,
    struct,
    substring,
    when,
)

from halocline.functions import stamps
from halocline.operators import index, index_reports, ordering
from halocline.operators.index import INDEX_KEY
from halocline.operators.relational import join_lookup, keep_latest

POLL_COLUMNS = ["poll_id", "index_url", "polled_at", "modified"]
_POLL_ORDER = ["polled_at", "poll_id"]


def diff_snapshots(snapshots: DataFrame) -> DataFrame:
    """Return the paths added, removed or updated in each snapshot relative to the previous one."""
    successors = _with_snapshot_windows(
        snapshots.select(*INDEX_KEY), successor=ordering.lead(col("modified"))
    )
    entries = index.entries(index.classify_snapshots(snapshots))
    # An entry is the new state of its own snapshot and the old state of the next one.
    entry_states = join_lookup(entries, successors, INDEX_KEY).select(
        "index_url",
        "path",
        "date_update",
        posexplode(array("modified", "successor")).alias("age", "modified"),
    )
    age = col("age")
    date_update = col("date_update")
    update_pairs = (
        entry_states.filter(col("modified").isNotNull())
        .groupBy(*INDEX_KEY, "path")
        .agg(
            stamps.max_stamp(when(age == 1, date_update)).alias("old_update"),
            stamps.max_stamp(when(age == 0, date_update)).alias("new_update"),
        )
    )
    old = col("old_update")
    new = col("new_update")
    change_type = (
        when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("updated")
    )
    changed = update_pairs.filter(~old.eqNullSafe(new))
    return changed.select(*INDEX_KEY, "path", change_type.alias("change"), old, new)


def merge_listings(global_entries: DataFrame, weekly_entries: DataFrame) -> DataFrame:
    """Upsert weekly entries into the global ones, giving each path's latest update and `action`."""
    base = global_entries.select(
        "path", "date_update", col("date_update").alias("global_update")
    )
    combined = base.unionByName(
        weekly_entries.select("path", "date_update"), allowMissingColumns=True
    )
    date_update = col("date_update")
    global_update = col("global_update")
    merged = combined.groupBy("path").agg(
        stamps.max_stamp(date_update).alias("date_update"),
        stamps.max_stamp(global_update).alias("global_update"),
    )
    action = (
        when(global_update.isNull(), "inserted")
        .when(date_update > global_update, "updated")
        .otherwise("kept")
    )
    return merged.withColumn("action", action)


def find_late_entries(snapshots: DataFrame, checkpoint: str) -> DataFrame:
    """Return file versions dated at or before the loader's high-water mark when first listed.

    A loader that only read entries newer than its checkpoint would miss them.
    """
    lines = index.classify_snapshots(snapshots)
    high_water_marks = _with_snapshot_windows(
        index_reports.summarise(lines).select(*INDEX_KEY, "latest_update"),
        earlier=ordering.max_before(col("latest_update")),
    ).select(*INDEX_KEY, greatest("earlier", lit(checkpoint)).alias("progress"))
    version_key = ["index_url", "path", "date_update"]
    first_seen = (
        index.entries(lines)
        .groupBy(*version_key)
        .agg(F.min("modified").alias("modified"))
    )
    date_update = col("date_update")
    late = join_lookup(first_seen, high_water_marks, INDEX_KEY).filter(
        date_update <= col("progress")
    )
    return late.select(
        *version_key,
        "modified",
        "progress",
        (date_update <= checkpoint).alias("before_checkpoint"),
    )


def is_change(previous_col: str = "previous_modified") -> Column:
    """Return whether `modified` differs from the previous poll's. Always true for a first poll."""
    return ~col("modified").eqNullSafe(col(previous_col))


def get_latest_polls(polls: DataFrame) -> DataFrame:
    """Return the latest poll for each listing."""
    return keep_latest(polls, ["index_url"], _POLL_ORDER)


def find_out_of_order_listings(
    latest_polls: DataFrame, new_polls: DataFrame
) -> DataFrame:
    """Return the listings with a new successful poll that predates their latest known poll."""
    sort_key = struct(*_POLL_ORDER)
    oldest = (
        new_polls.dropna(subset="modified")
        .groupBy("index_url")
        .agg(F.min(sort_key).alias("oldest"))
    )
    return (
        latest_polls.join(oldest, "index_url")
        .filter(col("oldest") < sort_key)
        .select("index_url")
    )


def link_polls(existing_polls: DataFrame, new_polls: DataFrame) -> DataFrame:
    """Merge new polls into the history of their listings, linking each to its predecessor.

    `existing_polls` holds the earlier polls with their `previous_modified` timestamps; a listing
    with no late poll needs only its latest one. Returns the new polls and any existing polls whose
    `previous_modified` was changed by a late poll. `was_change` indicates whether a poll counted
    as a change before the merge. Failed and duplicate polls are ignored.
    """
    successful = new_polls.filter(col("modified").isNotNull()).select(*POLL_COLUMNS)
    history = existing_polls.join(
        successful.select("index_url").distinct(), "index_url", "semi"
    )
    prior_state = struct("previous_modified", is_change().alias("was_change"))
    polls = (
        history.select(*POLL_COLUMNS, prior_state.alias("before"))
        .unionByName(successful, allowMissingColumns=True)
        .groupBy(*POLL_COLUMNS)
        .agg(F.max("before").alias("before"))
    )
    linked_polls = ordering.with_block_windows(
        ordering.assign_range_blocks(polls, "index_url", *_POLL_ORDER),
        ["index_url"],
        _POLL_ORDER,
        previous_modified=ordering.lag(col("modified")),
    )
    # An existing poll with no predecessor in this input keeps its stored `previous_modified`.
    previous = col("previous_modified")
    same_link = previous.isNull() | previous.eqNullSafe(col("before.previous_modified"))
    is_unchanged = col("before").isNotNull() & same_link
    was_change = coalesce("before.was_change", lit(False))
    return linked_polls.filter(~is_unchanged).select(
        *POLL_COLUMNS, "previous_modified", was_change.alias("was_change")
    )


def compute_change_deltas(linked_polls: DataFrame) -> DataFrame:
    """Return the increase in each snapshot's change count, given the result of `link_polls`.

    A late poll can replace a later one as the first to detect a change, or split a run of
    unchanged polls. It never decreases a change count, so earlier work needs no rollback.
    """
    delta = count_if(is_change()) - count_if("was_change")
    deltas = linked_polls.groupBy(*INDEX_KEY).agg(delta.alias("n_changes"))
    return deltas.filter(col("n_changes") > 0)


def _with_snapshot_windows(
    snapshots: DataFrame, **columns: ordering.BlockWindowFunction
) -> DataFrame:
    """Add window columns over each listing's snapshots, using one block per calendar day."""
    daily_blocks = snapshots.withColumn(ordering.BLOCK, substring("modified", 1, 8))
    windowed = ordering.with_block_windows(
        daily_blocks, ["index_url"], ["modified"], **columns
    )
    return windowed.drop(ordering.BLOCK)
