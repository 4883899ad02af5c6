"""Test that streaming results are independent of arrival order, batch boundaries and restarts."""

import random
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException, StreamingQueryException

from halocline.plans import loads, streams
from halocline.sources.ledger import Ledger
from halocline.sources.tables import stream_table
from halocline.streaming import polls
from tests.support import tables
from tests.support.compare import assert_same_rows

STREAMED_TABLES = {
    streams.stream_index_changes: ["index_polls"],
    streams.stream_distinct_entries: ["weekly_indexes"],
    streams.stream_file_arrivals: ["archive_files"],
    streams.stream_entry_arrivals: ["weekly_indexes", "archive_files"],
    streams.stream_latest_positions: ["stored_profiles"],
    streams.stream_weekly_activity: ["stored_profiles"],
    streams.stream_reporting_sessions: ["stored_profiles"],
    loads.follow_weekly_index: ["index_polls"],
}


def inject_commit_failure(patch, after_commit: bool) -> None:
    original_record = Ledger.record

    def fail_commit(ledger, changes):
        if after_commit:
            original_record(ledger, changes)
        raise RuntimeError("stopped by the test")

    patch.setattr(Ledger, "record", fail_commit)


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_out_of_order_micro_batches_with_restarts_match_single_batch(
    spark, awkward, tmp_path, job
):
    rows_by_table = {name: tables.read_rows(awkward, name) for name in tables.SCHEMAS}
    stream_rows = {name: rows_by_table.pop(name) for name in STREAMED_TABLES[job]}
    for table_rows in stream_rows.values():
        random.Random(3).shuffle(table_rows)
    data_dir = tables.add_rows(tmp_path / "data", **rows_by_table)
    output_dir = str(tmp_path / "out")

    # Fail the first micro-batch just before its commit and the second just after.
    for batch_index, after_commit in enumerate([False, True]):
        tables.add_rows(
            data_dir,
            **{name: rows[batch_index::3] for name, rows in stream_rows.items()}
        )
        with pytest.MonkeyPatch.context() as patch:
            inject_commit_failure(patch, after_commit)
            with pytest.raises(StreamingQueryException, match="stopped by the test"):
                job(spark, data_dir, output=output_dir)
    job(spark, data_dir, output=output_dir)
    tables.add_rows(
        data_dir, **{name: rows[2::3] for name, rows in stream_rows.items()}
    )

    assert_same_rows(job(spark, data_dir, output=output_dir), job(spark, awkward))
    assert Ledger(spark, output_dir).version == 3


def test_missing_source_table_raises_path_not_found(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        streams.stream_latest_positions(spark, str(tmp_path))


def test_in_order_polls_do_not_read_history(spark, tmp_path):
    def ingest_polls(*rows):
        data_dir = tables.add_rows(tmp_path / "data", index_polls=list(rows))
        polls_df = stream_table(spark, data_dir, "index_polls")
        polls.start_change_detection(polls_df, ledger).awaitTermination()

    ledger = Ledger(spark, str(tmp_path / "out"))
    ingest_polls((1, "a", 10, "x"), (2, "a", 20, "x"), (3, "b", 10, "x"))
    (history_dir,) = ledger.parts(polls.POLLS.table)
    history_backup = {
        file: file.read_bytes() for file in Path(history_dir).glob("part-*")
    }
    for file in history_backup:
        file.write_text("spoilt by the test")
    ingest_polls(
        (2, "a", 20, "x"), (4, "a", 30, "x"), (5, "a", 40, "y"), (6, "b", 5, None)
    )
    ingest_polls((7, "a", 50, "y"), (8, "b", 50, "z"))

    for file, content in history_backup.items():
        file.write_bytes(content)
    changes_df = polls.read_changes(ledger).select("poll_id", "previous_modified")
    assert_same_rows(changes_df, [(1, None), (3, None), (5, "x"), (8, "x")])
