"""Tests for loading from remote sources: downloads, polling and the document database."""

import os
import time

import pytest

from halocline.loading import maintenance, weekly
from halocline.loading.backfill import backfill
from halocline.loading.store import SKIPPED_FILES, ProfileStore
from halocline.operators import file_catalog
from halocline.plans import loads
from halocline.sources.archive import UrlArchive
from halocline.sources.documents import DocumentDatabase
from halocline.sources.remote import RemoteFeed
from halocline.sources.transport import ConnectionConfig, Downloader, ServerUnavailable
from halocline.streaming.polls import start_snapshot_ingestion
from halocline.sync import synchronise
from tests.support import tables
from tests.support.compare import assert_same_rows
from tests.support.fake_clients import FakeFtp, FakeWeb
from tests.support.netcdf_files import make_profile_file, write

SERVER = "ftp://one.example"
# Dummy credentials, used only in tests.
LOGIN = ("reader", "not-a-real-password")


def make_index_file(**updates):
    lines = [
        tables.line(f"{name}.nc", timestamp) for name, timestamp in updates.items()
    ]
    return "\n".join([*tables.INDEX_HEADER, *lines, ""]).encode()


def test_downloader_reuses_connection_and_reconnects_on_retry():
    server = FakeFtp(
        {"/a": b"abcdef", "/b": b"b", "/c": b"c"}, failures={"/b": 2, "/c": 3}
    )
    with Downloader(ConnectionConfig(ftp_client=server, retry_seconds=0)) as downloader:
        assert downloader.read(f"{SERVER}/a", 1, 2) == b"bc"
        with pytest.raises(FileNotFoundError):
            downloader.read(f"{SERVER}/missing")
        assert (downloader.read(f"{SERVER}/a"), server.n_connections) == (b"abcdef", 1)
        assert (downloader.read(f"{SERVER}/b"), server.n_connections) == (b"b", 3)
        with pytest.raises(OSError, match="reset by the test"):
            downloader.read(f"{SERVER}/c")


@pytest.mark.parametrize("takes_ranges", [True, False])
def test_downloader_reads_from_http_server(takes_ranges):
    server = FakeWeb({"/a%20b": b"abcdef", "/busy": 503}, takes_ranges)
    url = "https://one.example/a b"
    with Downloader(ConnectionConfig(web_client=server, retry_seconds=0)) as downloader:
        chunks = [
            downloader.read(url, *span) for span in [(), (0, 2), (1, 99), (4,), (6, 1)]
        ]
        assert chunks == [b"abcdef", b"ab", b"bcdef", b"ef", b""]
        assert (downloader.size(url), downloader.modified(url)) == (6, "20220802030405")
        with pytest.raises(FileNotFoundError):
            downloader.read("https://one.example/none")
        with pytest.raises(ServerUnavailable, match="503"):
            downloader.read("https://one.example/busy")


def test_credentials_are_scoped_to_host_and_hidden_from_repr():
    config = ConnectionConfig(
        {"one.example": LOGIN}, ftp_client=FakeFtp({"/a": b"a"}, account=LOGIN)
    )
    with Downloader(config) as downloader:
        assert downloader.read(f"{SERVER}:2121/a") == b"a"
        with pytest.raises(OSError, match="530"):
            downloader.read("ftp://two.example/a")
    assert LOGIN[1] not in repr(config)
    assert LOGIN[1] not in repr(
        DocumentDatabase.mongodb(f"mongodb://u:{LOGIN[1]}@db", "d", "c")
    )


def test_url_archive_reports_fetched_failed_and_not_found_statuses(spark, tmp_path):
    (tmp_path / "a b%20.nc").write_bytes(b"abc")
    (tmp_path / "empty.nc").write_bytes(b"")
    expected = [
        (f"{tmp_path}/a b%20.nc", "fetched", 3),
        (f"file://{tmp_path}/empty.nc", "fetched", 0),
        (f"file://{tmp_path}/empty.nc", "fetched", 0),
        (f"{tmp_path}/none.nc", "not_found", None),
        (f"{SERVER}/ok", "fetched", 2),
        (f"{SERVER}/broken", "failed", None),
        ("gopher://one.example/a", "failed", None),
    ]
    entries_df = spark.createDataFrame(
        [(row[0], "") for row in expected], ["path", "date_update"]
    )
    server = FakeFtp({"/ok": b"ok", "/broken": b""}, failures={"/broken": 9})
    archive = UrlArchive(ConnectionConfig(ftp_client=server, retry_seconds=0))
    report_df = file_catalog.build_fetch_report(entries_df, archive)
    assert_same_rows(report_df.select("path", "status", "n_bytes"), expected)
    errors = dict(report_df.select("path", "error").dropna().collect())
    assert len(errors) == 2 and "reset by the test" in errors[f"{SERVER}/broken"]


@pytest.mark.parametrize(
    "fault", [{"account": LOGIN}, {"unreachable": ("one.example",)}]
)
def test_backfill_fails_without_committing_when_server_is_unavailable(
    spark, tmp_path, fault
):
    (tmp_path / "full").write_bytes(make_index_file(a="20220301000000"))
    config = ConnectionConfig(
        ftp_client=FakeFtp({"/dac/a.nc": b""}, **fault), retry_seconds=0
    )
    with pytest.raises(Exception, match="ServerUnavailable"):
        feed = RemoteFeed(spark, [f"{tmp_path}/full"], [], config)
        backfill(feed, ProfileStore(spark, str(tmp_path / "store")))
    assert ProfileStore(spark, str(tmp_path / "store")).version == 0


def test_document_ids_are_unique_across_stores_and_stable_on_retry(
    spark, tmp_path, monkeypatch
):
    server = FakeFtp(
        {f"/dac/{name}.nc": write(make_profile_file(name)) for name in "ab"}
    )
    database = DocumentDatabase.json_folders(str(tmp_path / "database"))
    options = {
        "global_urls": [f"{SERVER}/full"],
        "access": ConnectionConfig(ftp_client=server),
    }

    def run_load(store_dir):
        documents_df = loads.remote_archive_load(
            spark, "", database=database, output=store_dir, **options
        )
        return sorted(
            (row.platform_number, row.document_id) for row in documents_df.collect()
        )

    server.files["/full"] = make_index_file(a="20220301000000")
    (first_doc,) = run_load(f"{tmp_path}/first")

    # The second store's load fails after appending its row, so the retry appends it again.
    server.files["/full"] = make_index_file(a="20220301000000", b="20220302000000")
    original_append = DocumentDatabase.append_profiles
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):

        def append_then_fail(database, records, store_id):
            original_append(database, records, store_id)
            return 1 / records.isEmpty()

        patch.setattr(DocumentDatabase, "append_profiles", append_then_fail)
        run_load(f"{tmp_path}/second")
    existing_doc, second_doc, retried_doc = run_load(f"{tmp_path}/second")
    assert (
        existing_doc == first_doc
        and second_doc == retried_doc
        and second_doc[1] != first_doc[1]
    )

    maintenance.compact(ProfileStore(spark, f"{tmp_path}/second", database=database))
    assert database.read_profiles(spark).count() == 3


@pytest.mark.parametrize("range_bytes", [97, 50_000, 10**6])
@pytest.mark.parametrize("last_end", ["", "\n"])
def test_byte_range_download_returns_each_line_exactly_once(
    spark, range_bytes, last_end
):
    lines = [
        "x" * 96,
        "",
        "é" * 48,
        *tables.INDEX_HEADER,
        "long" * 40_000,
        "",
        "a\r",
        "last",
    ]
    server = FakeFtp({"/full": ("\n".join(lines) + last_end).encode(), "/empty": b""})
    urls = [f"{SERVER}/full", f"{SERVER}/empty"]
    feed = RemoteFeed(
        spark, urls, [], ConnectionConfig(ftp_client=server), range_bytes=range_bytes
    )
    expected = [
        (pos, line.removesuffix("\r"))
        for _, pos, line in tables.make_index_rows("", lines)
    ]
    assert_same_rows(feed.global_lines().select("position", "line"), expected)


def test_synchronise_with_server_and_database(spark, tmp_path, monkeypatch):
    files = {
        f"/dac/{name}.nc": write(make_profile_file(name))
        for name in ("old", "a", "b", "c")
    }
    files["/full"] = make_index_file(
        old=tables.CHECKPOINT, a="20220301000000", gone="20220302000000"
    )
    files["/week"] = make_index_file(b="20220401000000")
    server = FakeFtp(files, {"/week": "20220402000000"}, account=LOGIN)
    config = ConnectionConfig({"one.example": LOGIN}, ftp_client=server)
    feed = RemoteFeed(
        spark, [f"{SERVER}/full"], [f"{SERVER}/week", f"{SERVER}/none"], config
    )
    database = DocumentDatabase.json_folders(str(tmp_path / "database"))
    assert database.load_progress(spark) == "0" * 14
    database.save_progress(spark, tables.CHECKPOINT)

    def run_sync():
        directories = str(tmp_path / "store"), str(tmp_path / "checkpoint")
        store = synchronise(spark, feed, *directories, database=database)
        documents_df = database.read_profiles(spark).drop("document_id")
        assert_same_rows(documents_df, store.profiles().select(documents_df.columns))
        assert_same_rows(
            store.read(SKIPPED_FILES).select("path"), [(f"{tables.FTP_ROOT}/gone.nc",)]
        )
        platform_numbers = sorted(row.platform_number for row in documents_df.collect())
        return platform_numbers, database.load_progress(spark)

    assert run_sync() == (["a", "b"], "20220401000000")
    assert run_sync() == (["a", "b"], "20220401000000")

    server.files["/week"] = make_index_file(b="20220401000000", c="20220405000000")
    server.stamps["/week"] = "20220406000000"
    with monkeypatch.context() as patch:
        patch.setattr(DocumentDatabase, "append_profiles", lambda *_: 1 / 0)
        with pytest.raises(Exception, match="ZeroDivisionError"):
            run_sync()
    assert database.load_progress(spark) == "20220401000000"
    assert run_sync() == (["a", "b", "b", "c"], "20220405000000")


def test_continuous_ingestion_from_mirror_detects_overwritten_index(spark, tmp_path):
    def publish(name, seconds):
        (tmp_path / f"{name}.nc").write_bytes(write(make_profile_file(name)))
        staging_path = tmp_path / "draft"
        staging_path.write_bytes(make_index_file(**{name: f"2022040100000{seconds}"}))
        os.utime(staging_path, (seconds, seconds))
        staging_path.replace(tmp_path / "week.txt")

    feed = RemoteFeed(spark, [], [f"{tmp_path}/week.txt"], root=str(tmp_path))
    store = ProfileStore(spark, str(tmp_path / "store"))
    query = start_snapshot_ingestion(feed, store, interval="1 second")
    try:
        for seconds, name in enumerate("ab", 1):
            publish(name, seconds)
            deadline = time.monotonic() + 180
            while (
                store.progress != f"2022040100000{seconds}"
                and time.monotonic() < deadline
            ):
                query.awaitTermination(1)
    finally:
        query.stop()
    assert_same_rows(store.profiles().select("platform_number"), [("a",), ("b",)])

    batch_store = ProfileStore(spark, str(tmp_path / "once"))
    weekly.load_latest_snapshots(feed, batch_store)
    assert_same_rows(
        batch_store.profiles().select("platform_number", "modified"),
        [("b", "19700101000002")],
    )
