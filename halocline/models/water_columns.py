"""Whole-profile analyses: water column clustering, vertical modes and surface temperature trends."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    cos,
    count,
    forall,
    hypot,
    isnotnull,
    lit,
    sin,
    stddev_pop,
    when,
)
from pyspark.sql.types import StructType

from halocline.functions import geo
from halocline.functions.measurements import DAYS_PER_YEAR
from halocline.models import least_squares
from halocline.operators import interpolation, maps, profiles
from halocline.operators.profiles import PROFILE_KEY
from halocline.workspace import materialize

_MODES_SCHEMA = (
    "mode int, pres int, loading double, variance double, variance_share double, "
    "mean_temp double, n_profiles bigint"
)


def cluster_profiles(
    records_df: DataFrame,
    n_clusters: int = 8,
    pressures: Sequence[int] = (10, 100, 200, 500),
    seed: int = 1,
) -> DataFrame:
    """Cluster profiles with k-means on standardised temperature and salinity at `pressures`.

    `distance` is the distance to the profile's cluster centroid, and `surface_temp` is the
    temperature at the first pressure.
    """
    vectors_df = materialize(
        _build_complete_vectors(records_df, pressures, ["temp", "psal"])
    )
    indices = range(2 * len(pressures))
    raw_features = [col("values")[i] for i in indices]
    means, stddevs = vectors_df.agg(
        array(*map(avg, raw_features)), array(*map(_spread, raw_features))
    ).first()
    scaled_features = [
        (x - mean) / sd if sd else lit(0.0)
        for x, mean, sd in zip(raw_features, means, stddevs)
    ]
    features_df = vectors_df.withColumn("scaled", array(*scaled_features))
    features_df = features_df.withColumn("features", array_to_vector(col("scaled")))

    if not any(stddevs):
        # K-means needs at least two distinct points.
        clustered_df = features_df.withColumn("cluster", lit(0))
    else:
        estimator = KMeans(
            k=n_clusters, seed=seed, maxIter=30, tol=0.01, predictionCol="cluster"
        )
        clustered_df = estimator.fit(features_df).transform(features_df)
    centroid = array(*(avg(col("scaled")[i]) for i in indices))
    centroids_df = clustered_df.groupBy("cluster").agg(centroid.alias("centre"))
    distance = geo.vector_length([col("scaled")[i] - col("centre")[i] for i in indices])
    # Safe to broadcast: there are at most `n_clusters` centroids.
    return clustered_df.join(broadcast(centroids_df), "cluster").select(
        *PROFILE_KEY,
        "cluster",
        distance.alias("distance"),
        raw_features[0].alias("surface_temp"),
    )


def compute_vertical_modes(
    records_df: DataFrame,
    n_modes: int = 3,
    pressures: Sequence[int] = (10, 20, 50, 100, 200, 500),
) -> DataFrame:
    """Return the principal components of temperature at `pressures`, one row per mode and pressure.

    Spark aggregates the covariance matrix; only its eigendecomposition runs on the driver.
    """
    vectors_df = _build_complete_vectors(records_df, pressures, ["temp"])
    temps = [col("values")[i] for i in range(len(pressures))]
    n, means, stddevs, upper_triangle = vectors_df.agg(
        count("*"),
        array(*map(avg, temps)),
        array(*map(_spread, temps)),
        least_squares.covariances(temps),
    ).first()

    spark = records_df.sparkSession
    if n < 2 or not any(stddevs):
        return spark.createDataFrame([], _MODES_SCHEMA)

    covariance = (
        least_squares.expand_upper_triangles(np.array(upper_triangle), len(pressures))
        * n
        / (n - 1)
    )
    eigenvalues, eigenvectors = np.linalg.eigh(covariance)
    mode_rows = []
    for mode in range(1, n_modes + 1):
        variance, eigenvector = max(eigenvalues[-mode], 0.0), eigenvectors[:, -mode]
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        mode_rows += [
            (mode, pressure, loading, variance, variance / covariance.trace(), mean, n)
            for pressure, loading, mean in zip(pressures, loadings, means)
        ]
    schema = StructType.fromDDL(_MODES_SCHEMA)
    return spark.createDataFrame(pa.table(list(zip(*mode_rows)), schema.names), schema)


def fit_temperature_trends(records_df: DataFrame, cell_degrees: int = 10) -> DataFrame:
    """Fit a linear trend and an annual cycle to each grid cell's surface temperatures.

    To separate trend from seasonality, a cell needs at least ten fixes that cover six calendar
    months and span a year. Other cells are dropped.
    """
    years = col("juld") / DAYS_PER_YEAR
    annual_phase = years * (2 * math.pi)
    fixes_df = maps.surface_fixes(records_df, cell_degrees).withColumns(
        {"years": years, "sine": sin(annual_phase), "cosine": cos(annual_phase)}
    )
    features = [col("years"), col("sine"), col("cosine")]
    month_bit = call_function("shiftleft", lit(1), col("month"))
    cells_df = fixes_df.groupBy(*maps.CELL).agg(
        count("*").alias("n_profiles"),
        bit_count(bit_or(month_bit)).alias("n_months"),
        (F.max("juld") - F.min("juld")).alias("n_days"),
        least_squares.linear_fit(features, col("surface_temp")).alias("fit"),
    )
    has_enough_data = (
        (col("n_profiles") >= 10) & (col("n_months") >= 6) & (col("n_days") >= 365)
    )
    slopes = col("fit.slopes")
    return cells_df.filter(has_enough_data).select(
        *maps.CELL,
        "n_profiles",
        slopes[0].alias("trend_per_year"),
        hypot(slopes[1], slopes[2]).alias("amplitude"),
        "fit.rmse",
    )


def _spread(value: Column) -> Column:
    """Aggregate the standard deviation, using exactly 0 for constants to avoid rounding error."""
    return when(F.min(value) < F.max(value), stddev_pop(value)).otherwise(0.0)


def _build_complete_vectors(
    records_df: DataFrame, pressures: Sequence[int], quantities: Sequence[str]
) -> DataFrame:
    """Build a `values` array for each current profile that has every quantity at every pressure."""
    current_df = profiles.get_current_profiles(records_df, "pres", *quantities)
    values = [
        F.max(when(col("pres") == p, col(q))) for q in quantities for p in pressures
    ]
    # Each profile's rows are already in one partition, so this needs no additional shuffle.
    by_profile = interpolation.to_pressures(current_df, pressures, quantities).groupBy(
        *PROFILE_KEY
    )
    return by_profile.agg(array(*values).alias("values")).filter(
        forall("values", isnotnull)
    )
