"""Training sets whose size is bound by the resolution of their features, not by the data.

A tree only ever splits between bins. Rows that share all their bins can therefore be merged
into one weighted example, before the shuffle, and every row still counts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, floor, log2, signum

from halocline.workspace import materialize


def linear_bin(value: Column, width: float) -> Column:
    """The number of a value's bin, among bins of equal width."""
    return floor(value / width)


def log_bin(value: Column, finest: float, per_doubling: float) -> Column:
    """The number of a value's bin, among bins that widen with their distance from zero."""
    magnitude = floor(log2(1 + F.abs(value) / finest) * per_doubling)
    return signum(value).cast("bigint") * magnitude


def feature_vector(bins: Sequence[Column | str]) -> Column:
    """Bin numbers as the `features` column that a learner or a model takes."""
    return array_to_vector(array(*bins).cast("array<double>")).alias("features")


def aggregate_weighted_examples(
    rows: DataFrame, bins: Sequence[Column], target: Column
) -> DataFrame:
    """One row per combination of bins: its `features`, its `mean` target and its `weight`."""
    names = [f"bin_{place}" for place in range(len(bins))]
    grouped = rows.select(*bins, target).toDF(*names, "target").groupBy(*names)
    merged = grouped.agg(avg("target").alias("mean"), count("*").alias("weight"))
    return materialize(merged.select(feature_vector(names), "mean", "weight"))
