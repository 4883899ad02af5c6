"""String helpers for index lines, path lists and fixed-width NetCDF fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    btrim,
    lit,
    nullif,
    split,
    substring_index,
    to_json,
    transform,
    when,
)

# Characters treated as padding: NUL (0x00) through space (0x20).
WHITESPACE_AND_CONTROL_CHARS = "".join(map(chr, range(0x21)))


def trimmed(text: Column) -> Column:
    """Strip leading and trailing whitespace and control characters."""
    return btrim(text, lit(WHITESPACE_AND_CONTROL_CHARS))


def chars_to_text(chars: Column) -> Column:
    """Join a character array, preserving blanks so that flags stay aligned with their levels."""
    return array_join(chars, "")


def null_if_empty(text: Column) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def file_name(path: Column) -> Column:
    """Return the part of a path after the last slash."""
    return substring_index(path, "/", -1)


def split_fields(line: Column) -> Column:
    """Split a line on commas, keeping empty fields. Quoting is not supported."""
    return split(line, ",")


def first_field(line: Column) -> Column:
    """Return the text before the first comma."""
    return substring_index(line, ",", 1)


def last_field(line: Column) -> Column:
    """Return the text after the last comma."""
    return substring_index(line, ",", -1)


def parse_decimal(text: Column) -> Column:
    """Parse a plain decimal such as `-12.5` into a double. Returns null for any other format."""
    return when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))


def json_array(numbers: Column) -> Column:
    """Serialise an array of doubles to JSON. NaN and infinities are invalid JSON, so use null."""
    return to_json(transform(numbers, lambda x: when(F.abs(x) < float("inf"), x)))
