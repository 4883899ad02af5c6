"""Tests for transactional tables backed by a commit log."""

from pathlib import Path

import pytest

from halocline.sources.ledger import Ledger, Table
from halocline.streaming.sinks import KeyedTable
from tests.support.compare import assert_same_rows


def test_keyed_table_upserts_across_appends_and_compactions(spark, tmp_path):
    keyed_table = KeyedTable(
        Table("scores", "name string, score int"), ["name"], max_parts=2
    )
    ledger = Ledger(spark, str(tmp_path))
    expected = {}
    for score, names in enumerate([["a", None], ["a"], ["b", None], ["b"]]):
        txn = ledger.begin()
        rows = [(name, score) for name in names]
        keyed_table.upsert(txn, spark.createDataFrame(rows, keyed_table.table.schema))
        txn.commit()
        expected.update(rows)
        assert_same_rows(keyed_table.read(ledger), expected.items())
        assert len(ledger.parts(keyed_table.table)) <= 2


def test_ledger_reads_only_committed_rows_and_retains_old_files(spark, tmp_path):
    table = Table("numbers", "id bigint")
    ledger = Ledger(spark, str(tmp_path))
    first_txn = ledger.begin()
    first_txn.append(table, spark.range(3))
    first_txn.marks["step"] = "first"
    assert Ledger(spark, str(tmp_path)).read(table).count() == 0
    first_txn.commit()
    initial_files = set(Path(tmp_path).rglob("part-*"))

    second_txn = ledger.begin()
    second_txn.replace(table, ledger.read(table).filter("id > 1"))
    assert Ledger(spark, str(tmp_path)).read(table).count() == 3
    second_txn.commit()

    reopened = Ledger(spark, str(tmp_path))
    assert_same_rows(reopened.read(table), [(2,)])
    assert reopened.mark("step") == "first"
    assert initial_files < set(Path(tmp_path).rglob("part-*"))


def test_ledger_rejects_log_with_concurrent_commits(spark, tmp_path):
    for writer in [Ledger(spark, str(tmp_path)) for _ in range(2)]:
        writer.begin().commit()
    with pytest.raises(RuntimeError, match="two writers"):
        Ledger(spark, str(tmp_path))


def test_ledger_restores_from_snapshot_and_later_commits(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("halocline.sources.ledger._SUMMARY_EVERY", 3)
    table = Table("numbers", "id bigint")
    ledger = Ledger(spark, str(tmp_path))
    for step in range(7):
        txn = ledger.begin()
        (txn.replace if step == 1 else txn.append)(table, spark.range(step, step + 1))
        txn.marks[f"step {step % 5}"] = step
        txn.commit()
    for old_commit_file in tmp_path.glob("checkpoint/commits/000000000[1-4]-*/part-*"):
        old_commit_file.write_text("spoilt by the test")

    reopened = Ledger(spark, str(tmp_path))
    assert (reopened.version, reopened.mark("step 2"), reopened.mark("step 1")) == (
        7,
        2,
        6,
    )
    assert_same_rows(reopened.read(table), zip(range(1, 7)))
    assert_same_rows(reopened.read(table, since=3), zip(range(3, 7)))
