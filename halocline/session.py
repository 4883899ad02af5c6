"""SparkSession configuration tuned for these jobs. All jobs also run on a user-provided session."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Static settings that cannot be changed after the session starts.
_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Every load and micro-batch runs the same plans, so reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}

# A Python worker buffers several Arrow batches, and Spark's default limit is 64 MiB per batch.
_SMALL_ARROW_BATCHES = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Defaults that apply unless overridden by the cluster or the caller.
_DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # These tables compress up to 25x, so broadcast only on runtime size statistics (AQE)
    # and split even a few megabytes on disk across several tasks.
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "10m",
    "spark.sql.files.openCostInBytes": "256k",
    "spark.sql.files.maxPartitionBytes": "64m",
    # A batch of whole files has to fit in memory, both in the scan and in a Python worker.
    "spark.sql.parquet.columnarReaderBatchSize": "1024",
    "spark.sql.execution.arrow.maxBytesPerBatch": "16m",
    # Sketches are kept per grid cell; allow this many per task before sort-based fallback.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a tuned SparkSession. `settings` override all other configuration."""
    builder = SparkSession.builder.appName("halocline")
    builder = builder.config(map={**_STARTUP_SETTINGS, **(settings or {})})
    spark = (builder.master(master) if master else builder).getOrCreate()
    _apply_missing_defaults(spark, _DEFAULT_SETTINGS)
    return spark


def limit_arrow_batches(spark: SparkSession) -> None:
    """Limit the size of Arrow batches sent to Python workers, unless already configured.

    The setting is not restored, because Spark reads it only when a DataFrame is evaluated.
    """
    _apply_missing_defaults(spark, _SMALL_ARROW_BATCHES)


@contextmanager
def default_settings(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply `defaults` for config keys that are not set on the session."""
    applied_keys = _apply_missing_defaults(spark, defaults)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def _apply_missing_defaults(
    spark: SparkSession, defaults: Mapping[str, str]
) -> list[str]:
    missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, defaults[key])
    return missing_keys
