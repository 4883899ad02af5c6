"""Catalog an archive's files, their headers and their value ranges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_min,
    array_size,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    isnan,
    isnull,
    lit,
    map_entries,
    map_from_arrays,
    nanvl,
    octet_length,
    posexplode_outer,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from halocline.functions import stamps, text
from halocline.operators.converter import FILE_CONVERTER
from halocline.operators.relational import join_lookup, unnest
from halocline.sources import netcdf
from halocline.sources.archive import NOT_FOUND_MESSAGE, Archive, read_listed_files
from halocline.workspace import materialize


def fingerprints(files: DataFrame) -> DataFrame:
    """Replace each file's content with its size and SHA-256 digest to avoid shuffling the bytes."""
    return files.select(
        *files.drop("content").columns,
        when(col("content").isNull(), "failed").otherwise("fetched").alias("status"),
        octet_length("content").cast("bigint").alias("n_bytes"),
        sha2("content", 256).alias("sha256"),
    )


def build_fetch_report(entries: DataFrame, archive: Archive) -> DataFrame:
    """Report the fetch status of each entry's file: fetched, failed or not found.

    Fetched files include their fingerprint, and failed ones the `error` reported by the source.
    """
    fetched = read_listed_files(
        entries.select("path", "date_update"), archive, fingerprints
    )
    return fetched.fillna({"status": "not_found"})


def diagnose_failures(entries: DataFrame, archive: Archive) -> DataFrame:
    """Return the cause and error message for each listed path that is absent or unreadable."""

    def diagnose_files(files: DataFrame) -> DataFrame:
        n_bytes = octet_length("content").cast("bigint")
        return netcdf.read_faults(files.withColumn("n_bytes", n_bytes))

    latest_update = stamps.max_stamp(col("date_update")).alias("latest_update")
    paths = entries.groupBy("path").agg(count("*").alias("n_entries"), latest_update)
    fetch_failure = when(isnull("absent"), "not_found").when(col("absent"), "failed")
    diagnostics = read_listed_files(paths, archive, diagnose_files).select(
        "path",
        coalesce(fetch_failure, "fault.cause").alias("cause"),
        *("n_entries", "latest_update", "n_bytes"),
        coalesce("error", "fault.message", lit(NOT_FOUND_MESSAGE)).alias("error"),
    )
    return diagnostics.dropna(subset="cause")


def find_unlisted_files(files: DataFrame, entries: DataFrame) -> DataFrame:
    """Find files missing from the index and match them to listed files with identical content."""
    listed_paths = entries.select("path").distinct().withColumn("listed", lit(True))
    flagged = materialize(fingerprints(files).join(listed_paths, "path", "left"))
    listed_by_hash = (
        flagged.filter(col("listed"))
        .groupBy("sha256")
        .agg(count("*").alias("n_listed_copies"), F.min("path").alias("copy_of"))
    )
    unlisted = join_lookup(
        flagged.filter(col("listed").isNull()), listed_by_hash, "sha256", "left"
    )
    report = unlisted.select("path", "n_bytes", "n_listed_copies", "copy_of")
    return report.fillna({"n_listed_copies": 0})


def variables(files: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Return one row per readable file and variable, in header order.

    With `names`, return only those variables in the given order; missing ones have a null type.
    """
    metadata = arrays_zip("variables", "shapes")
    variable_names = col("variables.name")
    if names is not None:
        by_name = map_from_arrays(variable_names, metadata)
        variable_names = lit(list(names)).cast("array<string>")
        metadata = transform(variable_names, lambda name: try_element_at(by_name, name))

    readable = netcdf.read_declarations(files).filter("readable")
    columns = {
        "variable": variable_names,
        "declared": metadata.variables,
        "shape": metadata.shapes,
    }
    exploded = unnest(readable.withColumns(columns), list(columns), "position")
    sizes = zip_with(
        "declared.dimensions", "shape", lambda dim, n: concat_ws("=", dim, n)
    )
    shape_suffix = concat(lit("("), array_join(sizes, ", "), lit(")"))
    signature = concat_ws("", "variable", when(size("shape") > 0, shape_suffix))
    return exploded.select(
        "path",
        "position",
        "variable",
        signature.alias("name_and_dimensions"),
        "declared.data_type",
    )


def datasets(files: DataFrame) -> DataFrame:
    """Return one row per file, with a `readable` flag and, if readable, its header metadata."""
    attributes = F.filter("attributes", lambda attribute: attribute.text.isNotNull())
    return netcdf.read_headers(files).select(
        "path",
        text.file_name(col("path")).alias("dataset"),
        "readable",
        "format_version",
        array_size("variables").alias("n_variables"),
        array_size("attributes").alias("n_attributes"),
        _format_sorted_pairs(map_entries("dimensions"), "key", "=", "value", ",").alias(
            "dimensions"
        ),
        _format_sorted_pairs(attributes, "name", "=", "text", "; ").alias("attributes"),
    )


def layouts(files: DataFrame) -> DataFrame:
    """Group readable files by their variables' names and types, to show schema drift."""
    files_with_profiles = F.filter("files", lambda file: file.n_profiles > 0)
    version_2_files = F.filter("files", lambda file: file.format_version == 2)
    # Pre-aggregate files with identical declarations, so that few variable lists need sorting.
    partial_counts = netcdf.read_layouts(files).select(
        "variables",
        size("files").alias("n_files"),
        size(files_with_profiles).alias("n_with_profiles"),
        size(version_2_files).alias("n_version_2"),
        array_min("files.path").alias("example_path"),
    )
    declaration_counts = partial_counts.groupBy("variables").agg(
        *(
            F.sum(name).alias(name)
            for name in ("n_files", "n_with_profiles", "n_version_2")
        ),
        F.min("example_path").alias("example_path"),
    )
    required = [
        struct(
            lit(variable.name).alias("name"),
            lit(variable.data_type).alias("data_type"),
            lit(list(variable.dimensions)).alias("dimensions"),
        )
        for variable in (field.extractor for field in FILE_CONVERTER.fields)
    ]
    is_convertible = size(array_except(array(*required), "variables")) == 0
    return declaration_counts.groupBy(
        _format_sorted_pairs(col("variables"), "name", ":", "data_type", ",").alias(
            "layout"
        ),
        size("variables").alias("n_variables"),
    ).agg(
        F.sum("n_files").alias("n_files"),
        F.sum(when(is_convertible, col("n_with_profiles")).otherwise(0)).alias(
            "n_complete"
        ),
        F.sum("n_version_2").alias("n_version_2"),
        F.min("example_path").alias("example_path"),
    )


def classify_values_by_range(files: DataFrame) -> DataFrame:
    """Classify numeric values by their file's fill value and valid range, counting per variable."""
    value = col("value")
    # Spark sorts NaN above all numbers, so a NaN lower bound would exclude everything.
    is_below_min = value < nanvl("valid_min", lit(float("-inf")))
    classification = (
        when(isnan(value), "nan")
        .when(value == col("fill_value"), "fill")
        .when(is_below_min | (value > col("valid_max")), "outside")
        .when(value.isNotNull(), "good")
    )
    numbers = netcdf.read_numbers(files.select("content"))
    exploded = numbers.select("*", posexplode_outer("values").alias("place", "value"))
    valid_value = when(col("verdict") == "good", value)
    return (
        exploded.withColumn("verdict", classification)
        .groupBy("variable", "data_type")
        .agg(
            count_if(coalesce("place", lit(0)) == 0).alias("n_files"),
            *(
                count_if(col("verdict") == category).alias(f"n_{category}")
                for category in ("nan", "fill", "outside", "good")
            ),
            F.min(valid_value).alias("min_good"),
            F.max(valid_value).alias("max_good"),
        )
    )


def _format_sorted_pairs(
    items: Column, key: str, kv_sep: str, value: str, pair_sep: str
) -> Column:
    pairs = transform(
        sort_array(items), lambda item: concat_ws(kv_sep, item[key], item[value])
    )
    return array_join(pairs, pair_sep)
