"""Exactly-once delivery of streaming micro-batches to ledger tables."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from halocline.operators.relational import keep_latest
from halocline.session import default_settings
from halocline.sources.ledger import Ledger, Table, Transaction
from halocline.workspace import join_path

_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# The number of state partitions is fixed when a query first starts. This default applies unless
# the session sets its shuffle partitions explicitly.
_STATE_PARTITIONS = 64

# State never expires here, so use RocksDB to keep it on disk.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.shuffle.partitions": str(_STATE_PARTITIONS),
}


def start_transactional_sink(
    stream: DataFrame,
    ledger: Ledger,
    name: str,
    write_batch: Callable[[Transaction, DataFrame], None],
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Run `write_batch` on each micro-batch in a transaction that also commits the batch ID.

    Spark replays a batch if the query stopped before checkpointing its completion. The stored
    batch ID identifies such replays, which makes the sink idempotent.
    """
    last_batch_key = f"last_batch:{name}"

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= ledger.mark(last_batch_key, -1):
            # A replayed batch must still be evaluated so that stateful operators save their state.
            batch_df.write.save(format="noop", mode="append")
            return
        transaction = ledger.begin()
        write_batch(transaction, batch_df)
        transaction.marks[last_batch_key] = batch_id
        transaction.commit()

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .foreachBatch(commit_batch)
        .trigger(**trigger)
    )
    with default_settings(stream.sparkSession, _STATE_SETTINGS):
        return writer.start(
            checkpointLocation=join_path(ledger.checkpoint_folder, "streams", name)
        )


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read ledger table with one row per key.

    Upserts append rows, and reads keep the latest per key. Once the table has `max_parts` parts,
    the next upsert compacts it. More parts make upserts cheaper and reads more expensive.
    """

    table: Table
    keys: Sequence[str]
    max_parts: int = 16

    @property
    def _versioned(self) -> Table:
        return self.table.plus("written_at_version bigint")

    def read(self, ledger: Ledger) -> DataFrame:
        """Return the latest row for each key."""
        df = ledger.read(self._versioned)
        latest = self._newest(df) if len(ledger.parts(self.table)) > 1 else df
        return latest.drop("written_at_version")

    def upsert(
        self, transaction: Transaction, updates: DataFrame, may_rewrite: bool = True
    ) -> None:
        """Insert or replace rows. Keys must be unique within `updates`.

        If `may_rewrite` is false, the table is never compacted, so no existing rows are read.
        """
        ledger = transaction.ledger
        versioned_updates = updates.withColumn(
            "written_at_version", lit(ledger.version)
        )
        if may_rewrite and len(ledger.parts(self.table)) >= self.max_parts:
            existing = ledger.read(self._versioned)
            combined = versioned_updates.select(existing.columns).union(existing)
            transaction.replace(self._versioned, self._newest(combined))
        else:
            transaction.append(self._versioned, versioned_updates)

    def _newest(self, df: DataFrame) -> DataFrame:
        return keep_latest(df, self.keys, ["written_at_version"]).select(df.columns)
