"""Export one numeric variable as plain text or JSON Lines, with one line per source file.

Both formats read and write rows of `path` and `values`. Neither overwrites an existing folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    array_remove,
    col,
    concat_ws,
    get,
    lit,
    replace,
    split,
    url_decode,
)

_SCHEMA = "path string, values array<double>"

# Characters to percent-encode in a path. The percent sign comes first to avoid double encoding.
_ESCAPED_CHARS = "%+\t\n\r"


def write_text(series: DataFrame, folder: str, single_file: bool = False) -> None:
    """Write each row as a path, a tab and comma-separated values.

    With `single_file`, only the final stage runs as one task; the scan stays parallel.
    """
    path = col("path")
    for character in _ESCAPED_CHARS:
        path = replace(path, lit(character), lit(f"%{ord(character):02X}"))
    values = array_join(col("values").cast("array<string>"), ",")
    lines = series.select(concat_ws("\t", path, values))
    (lines.repartition(1) if single_file else lines).write.text(folder)


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read a text export."""
    fields = split("value", "\t")
    values = array_remove(split(get(fields, 1), ","), "")
    lines = spark.read.schema("value string").text(folder)
    return lines.select(
        url_decode(get(fields, 0)).alias("path"),
        values.cast("array<double>").alias("values"),
    )


def write_json(series: DataFrame, folder: str) -> None:
    """Write one JSON object per line."""
    series.select("path", "values").write.json(folder)


def read_json(spark: SparkSession, folder: str) -> DataFrame:
    """Read a JSON Lines export."""
    return spark.read.json(folder, _SCHEMA, mode="FAILFAST")
