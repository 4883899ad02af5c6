"""Grouped least squares regression from moments that Spark aggregates in a single pass.

A group's rows are never collected: each task only handles one small matrix per group.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql.functions import array, avg, covar_pop, pandas_udf


def covariances(columns: Sequence[Column]) -> Column:
    """Aggregate columns into the row-major upper triangle of their population covariance matrix."""
    return array(
        *(covar_pop(a, b) for a, b in combinations_with_replacement(columns, 2))
    )


def expand_upper_triangles(triangles: np.ndarray, size: int) -> np.ndarray:
    """Expand upper triangles stored along the last axis into full symmetric matrices."""
    rows, columns = np.triu_indices(size)
    matrices = np.empty((*triangles.shape[:-1], size, size))
    matrices[..., rows, columns] = matrices[..., columns, rows] = triangles
    return matrices


def linear_fit(
    features: Sequence[Column], target: Column, ridge: float = 0.0
) -> Column:
    """Aggregate rows into a least squares fit: a struct of `intercept`, `slopes` and `rmse`.

    `ridge` is added to each feature's variance to shrink poorly constrained slopes. All results
    are zero for empty input.
    """
    columns = [*features, target]
    size = len(columns)

    @pandas_udf("intercept double, slopes array<double>, rmse double")
    def solve(means: pd.Series, triangles: pd.Series) -> pd.DataFrame:
        mean = np.nan_to_num(np.stack(means).astype(float))
        cov = expand_upper_triangles(
            np.nan_to_num(np.stack(triangles).astype(float)), size
        )
        cov_xx, cov_xy = cov[:, :-1, :-1], cov[:, :-1, -1]
        inverse = np.linalg.pinv(cov_xx + ridge * np.eye(size - 1), hermitian=True)
        slopes = np.einsum("gij,gj->gi", inverse, cov_xy)
        weights = np.c_[-slopes, np.ones(len(slopes))]
        residual_variance = np.einsum("gi,gij,gj->g", weights, cov, weights)
        return pd.DataFrame(
            {
                "intercept": (weights * mean).sum(axis=1),
                "slopes": list(slopes),
                "rmse": np.sqrt(residual_variance.clip(min=0)),
            }
        )

    return solve(array(*map(avg, columns)), covariances(columns))


def predict_linear(fit: Column, features: Sequence[Column]) -> Column:
    """Return the prediction of a `linear_fit` result for the given features."""
    return sum(
        (fit.slopes[i] * feature for i, feature in enumerate(features)), fit.intercept
    )
