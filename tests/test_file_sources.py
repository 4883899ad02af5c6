"""Tests that file-based indexes, path lists and profiles match their table-backed equivalents."""

import os
from collections import Counter
from urllib.parse import unquote

import pytest

from halocline.plans import files, indexes
from halocline.sources import text_files
from halocline.sources.archive import TableArchive, read_listed_files
from halocline.sources.tables import read_table
from halocline.workspace import materialize
from tests.support import by_hand, tables
from tests.support.compare import as_dicts, assert_same_rows
from tests.support.netcdf_files import make_profile_file, write


def normalize_index_urls(df):
    rows = as_dicts(df)
    return [
        row | {"index_url": unquote(row["index_url"].rpartition("/")[2])}
        for row in rows
    ]


def test_reads_index_files_across_multiple_splits(spark, awkward, tmp_path, configure):
    rows = sorted(
        tables.read_rows(awkward, "global_index"), key=lambda row: row["byte_offset"]
    )
    for row in rows:
        with open(tmp_path / row["index_url"].rpartition("/")[2], "ab") as file:
            file.write(row["line"].encode() + b"\n")
    expected_line_numbers = normalize_index_urls(
        indexes.index_line_numbers(spark, awkward)
    )
    expected_table = normalize_index_urls(
        indexes.index_table(spark, awkward).filter("modified IS NULL")
    )

    configure(
        {
            "spark.sql.files.maxPartitionBytes": "700",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines_df = text_files.read_index_lines(spark, str(tmp_path))
    assert_same_rows(
        lines_df.drop("index_url"), [(row["byte_offset"], row["line"]) for row in rows]
    )
    options = {"text_path": str(tmp_path)}
    assert_same_rows(
        normalize_index_urls(indexes.index_line_numbers(spark, awkward, **options)),
        expected_line_numbers,
    )
    assert_same_rows(
        normalize_index_urls(indexes.index_table(spark, awkward, **options)),
        expected_table,
    )


def test_reads_index_file_with_carriage_returns(spark, tmp_path):
    (tmp_path / "index.txt").write_bytes(b"a\r\n\r\nb\rc\r\nd")
    lines_df = text_files.read_index_lines(spark, str(tmp_path)).drop("index_url")
    assert_same_rows(lines_df, [(0, "a"), (3, ""), (5, "b\rc"), (10, "d")])


def test_reads_snapshots_as_whole_files(spark, awkward, tmp_path):
    (tmp_path / "one.txt").write_bytes(
        b"# note\r\ninstitution,file\r\nVM,a\r\nVM,b\r\n,c"
    )
    (tmp_path / "two.txt").write_bytes(b"file,institution\nd,OT\n")
    for name in ("one.txt", "two.txt"):
        os.utime(tmp_path / name, (1659357296, 1659357296))
    report_df = indexes.weekly_index_report(spark, awkward, text_path=str(tmp_path))
    expected = [
        ("one.txt", "20220801123456", "VM", 2, "VM"),
        ("one.txt", "20220801123456", None, 1, None),
        ("two.txt", "20220801123456", "OT", 1, "d"),
    ]
    assert_same_rows(normalize_index_urls(report_df), expected)


def test_reads_from_directory_tree_path_list_and_mirror(spark, awkward, tmp_path):
    root_dir = tmp_path / "tree"
    valid_content = write(make_profile_file())
    profiles_dir = root_dir / "vm" / "9001" / "profiles"
    profiles_dir.mkdir(parents=True)
    valid_path = profiles_dir / "R9001_003D.nc"
    for path, content in {
        valid_path: valid_content,
        profiles_dir / "a.tmp": valid_content,
        profiles_dir / "b.nc": b"?",
    }.items():
        path.write_bytes(content)
    (tmp_path / "mine.txt").write_text(
        f" {valid_path} \n\n{profiles_dir}/b.nc\n{profiles_dir}/c.nc\n"
    )

    exported_df = files.folder_longitudes_export(
        spark, awkward, folder=str(root_dir)
    ).drop("export")
    assert_same_rows(
        exported_df,
        [(f"file:{valid_path}", 0, -18.032), (f"file:{valid_path}", 1, -19.032)] * 2,
    )

    positions_df = files.listed_longitudes_json(
        spark, awkward, text_path=str(tmp_path / "mine.txt")
    )
    json_arrays = "[-18.032,-19.032]", "[10.1234,11.1234]"
    assert_same_rows(
        positions_df, [("mine.txt", valid_path.name, 2, *json_arrays, -18.032, 11.1234)]
    )

    fetched_df = files.fetch_files(spark, awkward, mirror=str(root_dir)).filter(
        "status = 'fetched'"
    )
    assert_same_rows(
        fetched_df.select("path", "n_bytes").distinct(),
        [(str(valid_path), len(valid_content))],
    )


def test_reports_indexes_without_root_unless_mirror_is_given(spark, awkward, tmp_path):
    indexes.index_entries(spark, awkward, output=str(tmp_path))
    indexes_without_root = [
        tuple(row.values()) for row in tables.read_rows(tmp_path, "rootless_indexes")
    ]
    expected = [("no root", None), ("empty root", None), ("no colon", None)]
    expected += [
        ("week a", "20220803000000"),
        ("week a", "20220806000000"),
        ("week b", "20220801020000"),
    ]
    assert_same_rows(indexes_without_root, expected)

    mirrored_df = indexes.index_entries(spark, awkward, root="/mirror")
    assert mirrored_df.filter("path NOT LIKE '/mirror/%'").isEmpty()
    assert_same_rows(
        mirrored_df.filter("index_url = 'no root'").select("path"), [("/mirror/a",)]
    )


def test_selects_variables_by_name(spark, awkward):
    profiles_df = files.list_scan_profiles(
        spark, awkward, names=["TEMP_QC", "STATION_PARAMETERS"]
    )
    last_profile_df = profiles_df.filter("path LIKE '%_prof.nc' AND profile = 97").drop(
        "list_name", "path"
    )
    assert_same_rows(last_profile_df, [(97, list("1124 "), ["PRES", "TEMP", ""])])
    elements_df = files.extract_variables(spark, awkward, names=["TEMP"])
    first_element_df = elements_df.filter(
        "path LIKE '%_prof.nc' AND indexes = '0,0'"
    ).drop("path")
    assert_same_rows(first_element_df, [("TEMP", "0,0", None, 18.031999588012695)])


@pytest.mark.parametrize("bitmap_words, n_portions", [(1000, 1), (3, 2)])
def test_table_archive_reads_only_requested_rows_and_prunes_data_files(
    spark, tmp_path, bitmap_words, n_portions
):
    for part in "abc":
        rows = [(f"{part}{n}", n or None, f"{part}{n}".encode()) for n in range(200)]
        tables.add_rows(tmp_path, archive_files=rows)
    archive = TableArchive(
        read_table(spark, str(tmp_path), "archive_files"), bitmap_words
    )
    existing_paths = ["a0", "a63", "a64", "c1", "c199"]
    requested_df = spark.createDataFrame(zip([*existing_paths, "a0", "none"]), ["path"])
    batches = archive.files(requested_df)
    located_df = materialize(archive.locate(requested_df))

    # Deliberately corrupt the second data file so that any later read of it fails.
    pruned_file = tmp_path / "archive_files.parquet" / "part-1.parquet"
    pruned_file.write_bytes(bytes(pruned_file.stat().st_size))
    assert len(batches) == n_portions
    assert (
        sorted(row.content.decode() for batch in batches for row in batch.collect())
        == existing_paths
    )
    contents_df = read_listed_files(located_df, archive, lambda df: df.drop("error"))
    assert_same_rows(
        contents_df,
        [*((p, p.encode()) for p in [*existing_paths, "a0"]), ("none", None)],
    )


def test_failed_file_causes_cover_exactly_the_unreadable_files(spark, data_dir):
    reference = by_hand.folder(data_dir)
    entries = sorted(
        sum(reference.snapshots.values(), reference.entries),
        key=lambda e: e.date_update,
    )
    counts = Counter(e.path for e in entries)
    latest_updates = {e.path: e.date_update for e in entries}
    sizes = {
        path: len(data) for path, data in reference.contents.items() if data is not None
    }
    expected = [
        (p, counts[p], latest_updates[p], sizes.get(p))
        for p in set(counts) - set(reference.readable)
    ]
    report_df = files.failed_file_causes(spark, data_dir)
    assert_same_rows(report_df.filter("error != ''").drop("cause", "error"), expected)


def test_classifies_each_failure_by_cause(spark, tmp_path):
    # These files are deliberately corrupted.
    valid_content = write(make_profile_file())
    contents = {
        "failed": None,
        "empty": b"",
        "hdf5": bytes.fromhex("894844460D0A1A0A00"),
        "foreign": b"CDF",
        "foreign version": b"CDF\x05" + valid_content[4:],
        "bad_header": valid_content[:300],
        "bad_header tag": valid_content[:11] + b"\x63" + valid_content[12:],
        "cut_data": valid_content[:-40],
    }
    names = [*contents, "not_found"]
    data_dir = tables.add_rows(
        tmp_path,
        global_index=tables.make_index_rows(
            "full", [*tables.INDEX_HEADER, *map(tables.line, names)]
        ),
        archive_files=[
            (f"{tables.FTP_ROOT}/{name}", 0, data) for name, data in contents.items()
        ],
    )
    expected = [(f"{tables.FTP_ROOT}/{name}", name.split()[0]) for name in names]
    assert_same_rows(
        files.failed_file_causes(spark, data_dir).select("path", "cause"), expected
    )
