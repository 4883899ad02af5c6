"""Jobs that read profile files from index entries, user path lists or a full archive scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import inline, lit, posexplode, when

from halocline.functions import measurements, stamps, text
from halocline.operators import file_catalog, file_contents, index, validation
from halocline.operators.converter import (
    PROFILE_CONVERTER,
    Converter,
    Entry,
    Field,
    from_entry,
    get_skipped_entries,
)
from halocline.sources import exports, text_files
from halocline.sources.archive import UrlArchive, read_folder
from halocline.sources.feeds import TableFeed
from halocline.sources.tables import read_progress, read_table, write_table
from halocline.sources.variables import first_profile, whole_variable
from halocline.workspace import join_path, new_folder_path

_ZERO_CELSIUS_KELVIN = 273.15

OVERVIEW_VARIABLES = (
    "PLATFORM_NUMBER",
    "CYCLE_NUMBER",
    "DIRECTION",
    "DATA_MODE",
    "FLOAT_SERIAL_NO",
    "LATITUDE",
    "LONGITUDE",
    "PRES",
    "PSAL",
)
PROCESSING_VARIABLES = (
    "DATE_CREATION",
    "DATA_MODE",
    "CYCLE_NUMBER",
    "STATION_PARAMETERS",
    "HISTORY_START_PRES",
    "SCIENTIFIC_CALIB_DATE",
)


def _name_if_reviewed(entry: Entry) -> Column:
    return when(index.is_reviewed(entry.path), text.file_name(entry.path))


def _deepest_in_bar(pres: Column) -> Column:
    return measurements.max_pressure(pres) / 10


def _mean_in_kelvin(temp: Column) -> Column:
    return (
        measurements.array_mean(measurements.valid_values("temp", temp))
        + _ZERO_CELSIUS_KELVIN
    )


REVIEWED_SALINITY = Converter(
    [
        Field("file_name", "string", from_entry(_name_if_reviewed)),
        Field(
            "update_year",
            "int",
            from_entry(lambda e: stamps.parts(e.date_update)["year"]),
        ),
        Field("platform_number", "string", first_profile("PLATFORM_NUMBER")),
        Field("pi_name", "string", first_profile("PI_NAME")),
        Field("psal_adjusted", "array<double>", first_profile("PSAL_ADJUSTED")),
        Field(
            "psal_flags",
            "string",
            first_profile("PSAL_ADJUSTED_QC"),
            text.chars_to_text,
        ),
        Field("date_creation", "string", whole_variable("DATE_CREATION")),
    ]
)

PROFILE_DIGEST = Converter(
    [
        Field("path", "string", from_entry(lambda e: e.path)),
        Field("cycle_number", "int", first_profile("CYCLE_NUMBER")),
        Field(
            "observed_at", "timestamp", first_profile("JULD"), measurements.observed_at
        ),
        Field("max_pres_bar", "double", first_profile("PRES"), _deepest_in_bar),
        Field("mean_temp_kelvin", "double", first_profile("TEMP"), _mean_in_kelvin),
    ]
)


def fetch_files(
    spark: SparkSession, data_dir: str, *, mirror: str | None = None
) -> DataFrame:
    """Fetch the file for each global index entry and report its fetch status.

    If `mirror` is set, fetch from that directory or URL instead of the archive table.
    """
    feed = TableFeed(spark, data_dir, mirror)
    archive = UrlArchive() if mirror else feed.archive()
    return file_catalog.build_fetch_report(feed.global_entries(), archive).drop("error")


def failed_file_causes(
    spark: SparkSession,
    data_dir: str,
    *,
    mirror: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Diagnose files in any index that cannot be fetched or opened, and write `failed_files`.

    Failed downloads and empty or truncated files are retryable; files in another format are not.
    If `mirror` is set, fetch from that directory or URL.
    """
    feed = TableFeed(spark, data_dir, mirror)
    archive = UrlArchive() if mirror else feed.archive()
    failures = file_catalog.diagnose_failures(index.entries(feed.all_lines()), archive)
    return write_table(
        failures, output or new_folder_path(spark, "failed"), "failed_files"
    )


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each complete file in the global indexes to the standard 13-column schema.

    Values come from the file's first profile and are not masked. The update date comes from the
    index entry, because the date in the file can be stale.
    """
    return _convert_listed(spark, data_dir, PROFILE_CONVERTER)


def pending_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows the next backfill would store, as a dry run that writes nothing."""
    feed = TableFeed(spark, data_dir)
    pending = index.filter_pending(
        feed.global_entries(), read_progress(spark, data_dir)
    )
    return PROFILE_CONVERTER.convert(pending, feed.archive())


def custom_converter(
    spark: SparkSession, data_dir: str, *, converter: Converter = REVIEWED_SALINITY
) -> DataFrame:
    """Apply a converter to the global indexes; the default extracts salinity from reviewed files.

    The result has the converter's schema, with one row per entry that has a value for every
    field.
    """
    return _convert_listed(spark, data_dir, converter)


def custom_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each indexed profile to its observation time, maximum pressure and mean temperature.

    Demonstrates conversion functions that change units and aggregate arrays. A row is kept even
    if a conversion function returns null.
    """
    return _convert_listed(spark, data_dir, PROFILE_DIGEST)


def skipped_files(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write every skip reason for the pending files to `skipped_files`.

    A file is skipped if it is missing, is unreadable or has no profiles, or if a required variable
    is missing or has the wrong type.
    """
    feed = TableFeed(spark, data_dir)
    pending = index.filter_pending(
        feed.global_entries(), read_progress(spark, data_dir)
    )
    versions = pending.select("path", "date_update").distinct()
    skipped = get_skipped_entries(
        PROFILE_CONVERTER.extract_listed(versions, feed.archive())
    )
    reasons = skipped.select("path", "date_update", inline("problems"))
    return write_table(
        reasons, output or new_folder_path(spark, "skipped"), "skipped_files"
    )


def index_file_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find global index fields that do not match the file contents.

    Compares time, position, float model, data centre and update date to show how reliable
    index-based searches are.
    """
    feed = TableFeed(spark, data_dir)
    mismatches = validation.find_file_mismatches(feed.global_entries(), feed.archive())
    return mismatches.withColumnRenamed("position", "byte_offset")


def unlisted_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find archive files that are not in any index, along with any indexed files they duplicate.

    Identifies orphaned files that take up storage. Nothing is deleted.
    """
    entries = index.entries(TableFeed(spark, data_dir).all_lines())
    return file_catalog.find_unlisted_files(
        _read_archive_files(spark, data_dir), entries
    )


def listed_longitudes_json(
    spark: SparkSession, data_dir: str, *, text_path: str | None = None
) -> DataFrame:
    """Return all profile positions as JSON arrays for each file in the user path lists.

    If `text_path` is set, read the lists from the text files there and open their paths directly.
    """
    if text_path:
        path_lists = text_files.read_path_lists(spark, text_path)
        archive = UrlArchive()
    else:
        feed = TableFeed(spark, data_dir)
        path_lists = feed.table("path_lists")
        archive = feed.archive()
    return file_contents.positions_as_json(path_lists, archive)


def list_scan_profiles(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = OVERVIEW_VARIABLES
) -> DataFrame:
    """Extract the given variables for every profile of the files in the user path lists.

    Unlike a load, this reads all profiles, so it suits files that hold a float's full history.
    Variables missing from a file are null.
    """
    feed = TableFeed(spark, data_dir)
    return file_contents.listed_profiles(
        feed.table("path_lists"), feed.archive(), names
    )


def folder_longitudes_export(
    spark: SparkSession,
    data_dir: str,
    *,
    folder: str | None = None,
    output: str | None = None,
    single_file: bool = False,
) -> DataFrame:
    """Export every profile file's longitudes as text and as JSON Lines, and read both back.

    If `folder` is set, scan that directory recursively instead of the archive table.
    """
    files = (
        read_folder(spark, folder, "*.nc")
        if folder
        else _read_archive_files(spark, data_dir)
    )
    output = output or new_folder_path(spark, "longitudes")
    json_path = join_path(output, "json")
    text_path = join_path(output, "text")
    exports.write_json(file_contents.series(files, "LONGITUDE"), json_path)
    # Derive the text export from the JSON export so the archive is scanned only once.
    exports.write_text(exports.read_json(spark, json_path), text_path, single_file)

    def explode_longitudes(export_format: str, series: DataFrame) -> DataFrame:
        values = posexplode("values").alias("profile", "longitude")
        return series.select(lit(export_format).alias("export"), "path", values)

    text_df = explode_longitudes("text", exports.read_text(spark, text_path))
    return text_df.union(
        explode_longitudes("json", exports.read_json(spark, json_path))
    )


def variable_catalog(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] | None = None
) -> DataFrame:
    """List the variables of every readable file, with their dimensions and types.

    Shows what a converter can extract. Pass `names` to list only those variables.
    """
    return file_catalog.variables(_read_archive_files(spark, data_dir), names)


def dataset_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each file's format version, global attributes, dimensions and variable count.

    Unreadable files are included, so this also serves as an archive health check.
    """
    return file_catalog.datasets(_read_archive_files(spark, data_dir))


def file_layout_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and convertible files for each distinct set of variables.

    Shows schema drift between producers and its impact on the standard converter.
    """
    return file_catalog.layouts(_read_archive_files(spark, data_dir))


def variable_value_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report NaNs, fill values, outliers and the range of valid values per numeric variable.

    Each value is checked against the fill value and valid range declared in its own file.
    """
    return file_catalog.classify_values_by_range(_read_archive_files(spark, data_dir))


def extract_variables(
    spark: SparkSession, data_dir: str, *, names: Sequence[str] = PROCESSING_VARIABLES
) -> DataFrame:
    """Extract the given variables from every file in long format, one row per element.

    Supports variables of any rank and type, including undocumented ones. `indexes` holds an
    element's index along each dimension.
    """
    return file_contents.elements(_read_archive_files(spark, data_dir), names)


def quality_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count per-level QC flags by data centre and processing mode.

    The store does not retain flags, so this shows how much suspect data it ingests.
    """
    return file_contents.flag_counts(_read_archive_files(spark, data_dir))


def best_value_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a quality-filtered level table, using adjusted values where available.

    Covers all profiles of all files. A value must have a good QC flag and be within its valid
    range. Levels without a good pressure are dropped.
    """
    return file_contents.best_values(_read_archive_files(spark, data_dir))


def history_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the processing history from the files, one row per record and profile.

    Provides an audit trail of who did what to a profile, with which software, and when.
    """
    return file_contents.history(_read_archive_files(spark, data_dir))


def failed_test_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the runs and failures of each QC test per institution.

    The tests are decoded from the bitmasks in the files' history records.
    """
    return file_contents.quality_test_counts(_read_archive_files(spark, data_dir))


def latest_calibrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest calibration for each profile and sensor.

    Calibrations are ranked by date, with ties resolved in favour of the one added last.
    """
    return file_contents.calibrations(_read_archive_files(spark, data_dir))


def _read_archive_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "archive_files").select("path", "content")


def _convert_listed(
    spark: SparkSession, data_dir: str, converter: Converter
) -> DataFrame:
    feed = TableFeed(spark, data_dir)
    return converter.convert(feed.global_entries(), feed.archive())
