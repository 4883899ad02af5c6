"""Stream polls of the seven-day listings and load a snapshot whenever its timestamp changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from halocline.loading import weekly
from halocline.loading.store import Load, ProfileStore
from halocline.operators import index_changes
from halocline.sources.feeds import Feed
from halocline.sources.ledger import Ledger, Table, Transaction
from halocline.sources.tables import SCHEMAS
from halocline.streaming.sinks import KeyedTable, start_transactional_sink
from halocline.workspace import materialize

_LINKED_POLL_SCHEMA = f"{SCHEMAS['index_polls']}, previous_modified string"

# An in-order poll needs only its listing's latest poll. A late-arriving poll needs the full
# history, which is stored in a table because it would grow without bound as a state value.
LAST_POLLS = Table("last_polls", _LINKED_POLL_SCHEMA)
POLLS = KeyedTable(Table("polls", _LINKED_POLL_SCHEMA), ["index_url", "poll_id"])


def start_change_detection(
    polls: DataFrame, ledger: Ledger, interval: str | None = None
) -> StreamingQuery:
    """Maintain the poll history used by `read_changes`."""
    return start_transactional_sink(polls, ledger, "polls", _record, interval)


def read_changes(ledger: Ledger) -> DataFrame:
    """Return polls whose modified timestamp differs from the previous poll's, given data so far."""
    return POLLS.read(ledger).filter(index_changes.is_change())


def start_snapshot_ingestion(
    feed: Feed, store: ProfileStore, interval: str | None = None
) -> StreamingQuery:
    """Append a snapshot's profiles to the store once for every change to that snapshot.

    Each micro-batch's polls, rows and checkpoint are committed atomically.
    """

    def load_changed_snapshots(load: Load, arrived: DataFrame) -> None:
        change_deltas = index_changes.compute_change_deltas(_record(load, arrived))
        pending_loads = materialize(
            change_deltas.withColumnRenamed("n_changes", "n_loads")
        )
        if not pending_loads.isEmpty():
            weekly.add_snapshots(load, feed, pending_loads)

    return start_transactional_sink(
        feed.polls(), store, "polls", load_changed_snapshots, interval
    )


def _record(transaction: Transaction, arrived: DataFrame) -> DataFrame:
    ledger = transaction.ledger
    # Evaluating the batch sends the live poll requests, so it must be evaluated only once.
    arrived = materialize(arrived)
    # If the ledger has only the poll history, bootstrap the latest polls from it once.
    stored = ledger.read(LAST_POLLS) if ledger.parts(LAST_POLLS) else POLLS.read(ledger)
    existing = latest = index_changes.get_latest_polls(stored)
    out_of_order = index_changes.find_out_of_order_listings(latest, arrived)
    if needs_history := not out_of_order.isEmpty():
        history = POLLS.read(ledger).join(out_of_order, "index_url", "semi")
        existing = latest.join(out_of_order, "index_url", "anti").unionByName(history)

    linked = materialize(index_changes.link_polls(existing, arrived))
    POLLS.upsert(transaction, linked, may_rewrite=needs_history)
    merged = latest.join(linked, "poll_id", "anti").unionByName(
        linked.drop("was_change")
    )
    transaction.replace(LAST_POLLS, index_changes.get_latest_polls(merged))
    return linked
