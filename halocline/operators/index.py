"""Parse index text into entries, the input of every load.

An index is a CSV listing of profile files. Lines that start with `#` are comments and may
appear anywhere; one of them specifies the root path of the files. The first non-empty,
non-comment line is the column header and the rest are data.

Large listings are read as one row per line and seven-day snapshots as one row per file. Both
are first converted to *classified lines*, the schema that the other transformations expect:

    index_url, modified   the index key; `modified` is null for a large listing
    position              the line's byte offset, or its line number in a snapshot
    line, kind            `kind` is comment, empty, columns or data
    root, column_line     from the header of the index that contains the line
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    collect_set,
    concat_ws,
    get,
    lit,
    min_by,
    posexplode_outer,
    regexp_extract,
    regexp_substr,
    replace,
    size,
    split,
    struct,
    when,
)

from halocline.functions import stamps, text
from halocline.operators.relational import join_lookup
from halocline.workspace import materialize

INDEX_KEY = ["index_url", "modified"]

# The fields of a data line in their default order, and the marker of the root path comment.
FIELDS = (
    "file",
    "date",
    "latitude",
    "longitude",
    "ocean",
    "profiler_type",
    "institution",
    "date_update",
)
ROOT_MARKER = "# FTP root number 1"


def classify_lines(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Classify rows of `index_url`, `byte_offset` and `line`.

    `root` overrides the root in the header, so the same files can be read from a mirror.
    """
    position_cols = {
        "modified": lit(None).cast("string"),
        "position": col("byte_offset"),
    }
    return _with_line_kind(
        join_lookup(lines.withColumns(position_cols), headers(lines, root), "index_url")
    )


def headers(lines: DataFrame, root: str | None = None) -> DataFrame:
    """Return the `column_line`, its offset `columns_at`, and the `root` for each `index_url`."""
    line, offset = col("line"), col("byte_offset")
    is_comment = line.startswith("#")
    is_root_comment = is_comment & line.contains(ROOT_MARKER)
    header_lines = lines.groupBy("index_url").agg(
        F.min(when(~is_comment & (line != ""), struct(offset, line))).alias("columns"),
        min_by(line, when(is_root_comment, offset)).alias("comment"),
        # String minimums alone make Spark sort every line. collect_set forces hash aggregation.
        collect_set(when(is_root_comment, True)).alias("rooted"),
    )
    return header_lines.select(
        "index_url",
        col("columns.byte_offset").alias("columns_at"),
        col("columns.line").alias("column_line"),
        _root(when(size("rooted") > 0, col("comment")), root).alias("root"),
    )


def classify_snapshots(snapshots: DataFrame, root: str | None = None) -> DataFrame:
    """Split rows of `index_url`, `modified` and `content` into classified lines.

    Each snapshot is processed within its row, so this needs no shuffle and supports streaming.
    Every snapshot ends with an empty line, so snapshots without content still appear in reports.
    """
    content = col("content")
    # Extract the header from the raw text, where each regex search stops after a few lines.
    root_comment = regexp_substr(content, lit(f"(?dm)^(?=#).*{ROOT_MARKER}.*"))
    column_line = regexp_extract(content, r"(?dm)^(?!#|\r?$)(.*?)\r?$", 1)
    normalized = replace(concat_ws("", content, lit("\n")), lit("\r\n"), lit("\n"))
    parsed = snapshots.withColumns(
        {
            "root": _root(root_comment, root),
            "column_line": column_line,
            "lines": split(normalized, "\n"),
        }
    ).withColumn("columns_at", array_position("lines", col("column_line")) - 1)
    return _with_line_kind(
        parsed.select("*", posexplode_outer("lines").alias("position", "line"))
    )


def is_data() -> Column:
    """Return whether a classified line is a data line, even a malformed one."""
    return col("kind") == "data"


def is_entry() -> Column:
    """Return whether a line is loadable: it has a root, eight fields, a file and a timestamp."""
    return reduce(and_, _entry_validation_rules().values(), is_data())


def is_reviewed(path: Column) -> Column:
    """Return whether a file has passed scientific review, marked by a leading D in its name."""
    return text.file_name(path).startswith("D")


def entries(lines: DataFrame) -> DataFrame:
    """Return the loadable lines with their full `path` and eight fields, parsed by position."""
    line = col("line")
    file = text.first_field(line)
    fields = text.split_fields(line)
    # Loads need only the first and last fields; pruning the others also eliminates the split.
    middle_fields = [
        get(fields, i).alias(name) for i, name in enumerate(FIELDS[1:-1], 1)
    ]
    return lines.filter(is_entry()).select(
        *INDEX_KEY,
        "position",
        _entry_path().alias("path"),
        file.alias("file"),
        *middle_fields,
        text.last_field(line).alias("date_update"),
    )


def filter_pending(index_entries: DataFrame, checkpoint: str) -> DataFrame:
    """Return the entries that are strictly newer than the checkpoint."""
    return index_entries.filter(col("date_update") > checkpoint)


def split_pending_and_rejected(
    lines: DataFrame, checkpoint: str
) -> tuple[DataFrame, DataFrame]:
    """Return pending entries (`path`, `date_update`) and rejected lines using a single scan."""
    date_update = text.last_field(col("line"))
    entry = struct(_entry_path().alias("path"), date_update.alias("date_update"))
    validated = lines.filter(is_data()).withColumn("loadable", is_entry())
    pending_or_rejected = validated.filter(
        ~col("loadable") | (date_update > checkpoint)
    ).select(
        when(col("loadable"), entry).alias("entry"),
        when(~col("loadable"), struct(*lines.columns)).alias("rejected"),
    )
    materialized = materialize(pending_or_rejected)
    return tuple(
        materialized.dropna(subset=name).select(f"{name}.*")
        for name in materialized.columns
    )


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the data lines that fail validation, with the first failed rule as `problem`."""
    problem = coalesce(
        *(when(~rule, name) for name, rule in _entry_validation_rules().items())
    )
    rejected = lines.filter(is_data() & ~is_entry())
    return rejected.select(*INDEX_KEY, "position", "line", problem.alias("problem"))


def rootless_indexes(lines: DataFrame) -> DataFrame:
    """Return the indexes that have no root, so their file paths cannot be resolved."""
    return lines.filter(col("root").isNull()).select(*INDEX_KEY).distinct()


def parse_named_columns(
    lines: DataFrame, column_names: Sequence[str] = FIELDS
) -> DataFrame:
    """Parse data lines into string columns, matched by name against each index's column header.

    Lines whose field count differs from the header's are dropped. Empty fields and columns
    missing from the header are null.
    """
    fields = col("_fields")
    header = col("_header")
    parsed = lines.filter(is_data()).withColumns(
        {
            "_fields": text.split_fields(col("line")),
            "_header": text.split_fields(col("column_line")),
        }
    )

    def get_field(name: str) -> Column:
        field_index = array_position(header, name).cast("int") - 1
        return text.null_if_empty(get(fields, field_index)).alias(name)

    well_formed = parsed.filter(size(fields) == size(header))
    return well_formed.select(
        *INDEX_KEY, "position", "line", *map(get_field, column_names)
    )


def _entry_validation_rules() -> dict[str, Column]:
    """Return the conditions a data line must meet to be an entry, keyed by rejection reason."""
    line = col("line")
    return {
        "no_root": col("root").isNotNull(),
        "field_count": size(text.split_fields(line)) == len(FIELDS),
        "empty_file": ~line.startswith(","),
        "bad_update": stamps.is_stamp(text.last_field(line)),
    }


def _entry_path() -> Column:
    return concat_ws("/", "root", text.first_field(col("line")))


def _root(comment: Column, override: str | None) -> Column:
    if override:
        return lit(override)
    return text.null_if_empty(text.trimmed(get(split(comment, ": ", 2), 1)))


def _with_line_kind(lines: DataFrame) -> DataFrame:
    line = col("line")
    kind = (
        when(line == "", "empty")
        .when(line.startswith("#"), "comment")
        .when(col("position") == col("columns_at"), "columns")
        .otherwise("data")
    )
    return lines.select(
        *INDEX_KEY, "position", "line", kind.alias("kind"), "root", "column_line"
    )
