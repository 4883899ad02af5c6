"""Temporary tables in shared storage, for operators with large intermediate results."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from halocline.session import default_settings
from halocline.workspace import WorkingTables

# A step's shuffle files are no longer needed once its table is written.
_SHUFFLE_CLEANUP_CONFIG = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def working_tables(
    spark: SparkSession, purpose: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that writes a DataFrame to a new directory and reads it back.

    The tables survive executor loss. They are deleted when the context exits, so any result
    needed afterwards must be materialized inside it.
    """
    tables = WorkingTables(spark, purpose)
    try:
        with default_settings(spark, _SHUFFLE_CLEANUP_CONFIG):
            yield tables.save
    finally:
        tables.remove()
