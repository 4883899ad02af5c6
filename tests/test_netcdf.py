"""Tests for the NetCDF scans and converters, using synthetic and corrupted files."""

import random
import tracemalloc

import pandas as pd
import pytest
from pyspark.sql.functions import pandas_udf, size, when
from pyspark.sql.types import StructType

from halocline.operators import file_catalog
from halocline.operators.converter import (
    PROFILE_CONVERTER,
    Converter,
    Field,
    from_entry,
    get_skipped_entries,
)
from halocline.sources import netcdf
from halocline.sources.feeds import TableFeed
from halocline.sources.tables import PROFILE_SCHEMA
from halocline.sources.variables import (
    DOCUMENTED_VARIABLES,
    AnyVariable,
    Variable,
    first_profile,
    whole_variable,
)
from tests.support import tables
from tests.support.compare import as_tuples, assert_same_rows
from tests.support.netcdf_files import File, Var, make_profile_file, write

# Bytes of the example file in the NetCDF specification: short vx(dim = 5) = 3, 1, 4, 1, 5.
MINIMAL_NETCDF_BYTES = bytes.fromhex(
    "43444601 00000000 0000000a 00000001 00000003 64696d00 00000005 00000000 00000000"
    "0000000b 00000001 00000002 76780000 00000001 00000000 00000000 00000000"
    "00000003 0000000c 00000050 00030001 00040001 00058001"
)

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def create_files_df(spark, contents):
    rows = [(str(i), content) for i, content in enumerate(contents)]
    return spark.createDataFrame(rows, "path string, content binary").coalesce(1)


def test_truncated_file_is_readable_only_if_all_values_are_present(spark):
    files_df = create_files_df(
        spark,
        [
            MINIMAL_NETCDF_BYTES[:length]
            for length in reversed(range(len(MINIMAL_NETCDF_BYTES) + 1))
        ],
    )
    decoded_df = netcdf.read_variables(files_df, [Variable("vx", "short", ("dim",))])
    assert (
        as_tuples(decoded_df.select("vx")) == [((3, 1, 4, 1, 5),)] * 3 + [(None,)] * 90
    )


def test_corrupted_headers_never_fail_a_scan_or_affect_other_files(spark):
    valid_bytes = write(make_profile_file())
    rng = random.Random(7)
    contents = []
    for _ in range(1500):
        corrupted_bytes = bytearray(valid_bytes)
        corrupted_bytes[rng.randrange(3600)] = rng.choice([0, 1, 2, 127, 255])
        contents += [bytes(corrupted_bytes), valid_bytes]
    files_df = create_files_df(spark, contents)
    rows = as_tuples(netcdf.read_variables(files_df, DOCUMENTED_VARIABLES).drop("path"))
    assert len(set(map(repr, rows[1::2]))) == 1
    assert 0 < sum(row[1] for row in rows[0::2]) < 1500
    assert netcdf.read_headers(files_df).count() == len(contents)
    assert netcdf.read_numbers(files_df).count() > 0


@pytest.mark.parametrize(
    "file",
    [
        File({"a": 0, "b": 0}, {}),
        File({"a": 2, "time": 1}, {"v": Var("int", ("a", "time"), 1)}, record="time"),
    ],
    ids=["two record dimensions", "record dimension not first"],
)
def test_malformed_declarations_are_unreadable(spark, file):
    assert (
        not netcdf.read_headers(create_files_df(spark, [write(file)])).first().readable
    )


def test_reads_files_of_different_shapes_in_small_batches(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "2"})
    shapes = [None, None, (1, 3), (300, 1000), None, (2, 1), (3, 2)]
    contents = [
        s and write(make_profile_file(n_profiles=s[0], n_levels=s[1])) for s in shapes
    ]
    decoded_df = netcdf.read_variables(
        create_files_df(spark, contents), ["PRES"]
    ).select("pres")
    assert [p and (len(p), len(p[-1])) for (p,) in as_tuples(decoded_df)] == shapes


def test_format_has_64_documented_variables():
    assert len(DOCUMENTED_VARIABLES) == 64
    assert whole_variable("DOXY") == AnyVariable("DOXY")
    with pytest.raises(ValueError, match="single value"):
        first_profile("DATE_UPDATE")


def test_profile_converter_matches_profile_schema(spark):
    assert PROFILE_CONVERTER.schema == StructType.fromDDL(PROFILE_SCHEMA)


@pytest.fixture
def listed(spark, tmp_path):
    oxygen_file = make_profile_file().having(
        DOXY=Var("short", ("N_PROF", "N_LEVELS"), [1, 2, 3, 4, 5])
    )
    files = [
        (str(n), 0, write(file))
        for n, file in enumerate([oxygen_file, oxygen_file, make_profile_file()])
    ]
    archive = TableFeed(spark, tables.add_rows(tmp_path, archive_files=files)).archive()
    entries = [("0", "2021"), ("1", "2020"), ("2", "2021"), ("3", "2020")]
    return spark.createDataFrame(entries, ["path", "date_update"]), archive


def test_converter_with_undocumented_variable_and_pandas_udf(listed):
    @pandas_udf("bigint")
    def sum_levels(levels: pd.Series) -> pd.Series:
        return levels.map(sum)

    oxygen = Variable("DOXY", "short", ("N_PROF", "N_LEVELS"))
    converter = Converter(
        [
            Field("total", "bigint", first_profile(oxygen), sum_levels),
            Field("n_profiles", "bigint", whole_variable(oxygen), size),
            Field(
                "recent",
                "string",
                from_entry(lambda e: when(e.date_update > "2020", e.path)),
            ),
        ]
    )
    assert_same_rows(converter.convert(*listed), [(15, 2, "0")])
    expected = [
        ("1", [("recent", "no_value")]),
        ("2", [("DOXY", "missing_variable")]),
        ("3", [("recent", "no_value")]),
    ]
    skipped_df = get_skipped_entries(converter.extract_listed(*listed))
    assert_same_rows(skipped_df.select("path", "problems"), expected)


def test_converter_rejects_type_mismatches_and_duplicate_field_names(listed):
    with pytest.raises(
        TypeError, match="juld is declared as int but its value is double"
    ):
        Converter([Field("juld", "int", first_profile("JULD"))]).convert(*listed)
    with pytest.raises(ValueError, match="must differ"):
        Converter(
            Field(name, "double", first_profile("JULD")) for name in ("juld", "JULD")
        )


@pytest.fixture
def little_memory(monkeypatch):
    """Fail a scan if a batch has over 1,024 files, or multiple files totalling over 4 MiB."""
    original_scan = netcdf._scan

    def scan_with_limits(files_df, added_fields, decode):
        def decode_with_limits(batch):
            sizes = [len(content or b"") for content in batch.contents]
            if len(sizes) > 1024 or (len(sizes) > 1 and sum(sizes) > 4 * 2**20):
                raise ValueError(f"{len(sizes)} files with {sum(sizes)} bytes at once")
            return decode(batch)

        return original_scan(files_df, added_fields, decode_with_limits)

    monkeypatch.setattr(netcdf, "_scan", scan_with_limits)


@pytest.mark.usefixtures("little_memory")
def test_variable_catalog_decodes_files_in_bounded_batches(spark):
    variables_df = file_catalog.variables(
        create_files_df(spark, [MINIMAL_NETCDF_BYTES] * 2500)
    )
    assert_same_rows(
        variables_df, [(str(n), 0, "vx", "vx(dim=5)", "short") for n in range(2500)]
    )


def test_layouts_are_pre_aggregated_before_group_by(spark, monkeypatch):
    profiles = [write(make_profile_file(version=version)) for version in (1, 2, 2)]
    files_df = create_files_df(
        spark, [None, b"", *profiles, *[MINIMAL_NETCDF_BYTES] * 2500, *[None] * 2000]
    )
    group_by_inputs = []
    original_group_by = type(files_df).groupBy

    def spy_group_by(df, *keys):
        group_by_inputs.append(df)
        return original_group_by(df, *keys)

    monkeypatch.setattr(type(files_df), "groupBy", spy_group_by)
    layout_counts_df = file_catalog.layouts(files_df).drop("layout", "n_variables")
    assert_same_rows(layout_counts_df, [(3, 3, 2, "2"), (2500, 0, 0, "10")])
    assert max(df.count() for df in group_by_inputs) < 10


@pytest.fixture
def small_deliveries(spark, configure, monkeypatch):
    """Unset the session's Arrow batch size and fail a scan that receives a batch over 3 MiB."""
    configure({ARROW_BATCH_BYTES: "64m"})
    spark.conf.unset(ARROW_BATCH_BYTES)
    split_batches = netcdf._small_batches

    def check_size(batch):
        if batch.nbytes > 3 * 2**20:
            raise ValueError(f"{batch.nbytes} bytes were sent at once")
        return batch

    monkeypatch.setattr(
        netcdf,
        "_small_batches",
        lambda batches: split_batches(map(check_size, batches)),
    )


def test_scan_preserves_configured_arrow_batch_size(spark, configure):
    configure({ARROW_BATCH_BYTES: "33554432"})
    configured_size = spark.conf.get(ARROW_BATCH_BYTES)
    netcdf.read_headers(create_files_df(spark, [MINIMAL_NETCDF_BYTES]))
    assert spark.conf.get(ARROW_BATCH_BYTES) == configured_size


@pytest.fixture
def steady_memory(configure, monkeypatch):
    """Fail a scan if its task retains over 32 MiB of Python objects after any batch."""
    configure({ARROW_BATCH_BYTES: "2m"})
    split_batches = netcdf._small_batches

    def split_with_memory_check(batches):
        tracemalloc.start()
        try:
            for batch in split_batches(batches):
                yield batch
                retained_bytes, _ = tracemalloc.get_traced_memory()
                if retained_bytes > 32 * 2**20:
                    raise ValueError(f"{retained_bytes} bytes are held between batches")
        finally:
            tracemalloc.stop()

    monkeypatch.setattr(netcdf, "_small_batches", split_with_memory_check)
