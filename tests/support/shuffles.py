"""Counts the rows that a job shuffles, from the metrics of its executed plans."""

from __future__ import annotations

from collections.abc import Callable
from unittest import mock

from pyspark.sql import DataFrame, SparkSession

from halocline.workspace import materialize


def count_shuffled_rows(spark: SparkSession, job: Callable[[], DataFrame]) -> int:
    """Count the rows shuffled to compute a job's result and all its intermediate checkpoints."""
    df_class = type(spark.range(0))
    with mock.patch.object(
        df_class, "checkpoint", autospec=True, side_effect=df_class.checkpoint
    ) as spy:
        materialize(job())
    plans = (
        call.args[0]._jdf.queryExecution().executedPlan() for call in spy.call_args_list
    )
    return sum(map(_count_shuffle_rows_written, plans))


def _count_shuffle_rows_written(node) -> int:
    name = node.nodeName()
    if name == "AdaptiveSparkPlan":
        return _count_shuffle_rows_written(node.executedPlan())
    if name.endswith("QueryStage"):
        return _count_shuffle_rows_written(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if name == "Exchange"
        else 0
    )
    children = node.children()
    return rows_written + sum(
        _count_shuffle_rows_written(children.apply(n)) for n in range(children.size())
    )
