"""Persist intermediate results in the cluster's shared folder so they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_folder = spark.conf.get(SHARED_FOLDER_SETTING, None)
    if sc.getCheckpointDir() is None:
        if not configured_folder and not sc.master.startswith("local"):
            raise ValueError(
                f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
            )
        sc.setCheckpointDir(configured_folder or tempfile.mkdtemp(prefix="halocline-"))
    return configured_folder or sc.getCheckpointDir()


def join_path(folder: str, *segments: str) -> str:
    """Append path segments to `folder`, which may be a plain path or a URI."""
    return "/".join([str(folder).rstrip("/"), *segments])


def new_folder_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    return join_path(get_shared_folder(spark), f"{prefix}-{uuid.uuid4().hex}")


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """List entry names in a folder on any Hadoop-compatible file system, or [] if it is missing."""
    fs, path = _resolve_hadoop_path(spark, folder)
    return (
        [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared folder, freezing their content, partitioning and order."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


class WorkingTables:
    """Temporary Parquet tables in a dedicated folder, for results that are read selectively.

    Unlike checkpoints, these tables support column pruning and predicate pushdown.
    """

    def __init__(self, spark: SparkSession, prefix: str) -> None:
        self._spark = spark
        self._folder = new_folder_path(spark, prefix)

    def save(self, rows: DataFrame) -> DataFrame:
        """Write `rows` to Parquet and return a DataFrame backed by the written files."""
        path = join_path(self._folder, uuid.uuid4().hex)
        rows.write.parquet(path)
        return rows.sparkSession.read.schema(rows.schema).parquet(path)

    def save_by(self, rows: DataFrame, column: str) -> Callable[[int], DataFrame]:
        """Write `rows` partitioned by the integer `column` and return a single-partition reader."""
        path = join_path(self._folder, uuid.uuid4().hex)
        schema = rows.drop(column).schema
        rows.write.parquet(path, partitionBy=column)
        return lambda n: self._spark.read.schema(schema).parquet(
            join_path(path, f"{column}={n}")
        )

    def remove(self) -> None:
        """Delete the tables written by this instance. Call only after all reads have finished."""
        fs, path = _resolve_hadoop_path(self._spark, self._folder)
        fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()), path
