"""Impute missing salinity from temperature, pressure, position and season."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, least, lit

from halocline.functions.measurements import DAYS_PER_YEAR, VALID_RANGES
from halocline.models.binning import (
    feature_vector,
    linear_bin,
    log_bin,
    aggregate_weighted_examples,
)
from halocline.operators import levels, profiles
from halocline.operators.profiles import PROFILE_KEY

_TYPICAL_SALINITY = 35.0


def extract_valid_levels(records_df: DataFrame) -> DataFrame:
    """Explode the stored fixes into levels, keeping those with a valid pressure and temperature."""
    fixes_df = profiles.get_fixes(records_df, *levels.QUANTITIES)
    levels_df = levels.explode_levels(
        fixes_df, *PROFILE_KEY, "juld", "latitude", "longitude"
    )
    return levels_df.dropna(subset=["pres", "temp"])


@dataclass(frozen=True)
class SalinityModel:
    """A decision tree regressor, suited to the sharp fronts between water masses."""

    tree: DecisionTreeRegressionModel | None

    @classmethod
    def fit(
        cls, levels_df: DataFrame, max_depth: int = 10, seed: int = 1
    ) -> SalinityModel:
        """Train the model on the valid levels that have a salinity value."""
        training_df = aggregate_weighted_examples(
            levels_df.dropna(subset="psal"), _build_feature_bins(), col("psal")
        )
        estimator = DecisionTreeRegressor(
            labelCol="mean",
            weightCol="weight",
            maxDepth=max_depth,
            maxBins=128,
            minInstancesPerNode=3,
            seed=seed,
        )
        return cls(None if training_df.isEmpty() else estimator.fit(training_df))

    def predict(self, levels_df: DataFrame) -> DataFrame:
        """Add `predicted_psal` to valid levels, using mean ocean salinity if no tree was trained."""
        if self.tree is None:
            return levels_df.withColumn("predicted_psal", lit(_TYPICAL_SALINITY))
        min_psal, max_psal = map(lit, VALID_RANGES["psal"])
        predicted_psal = greatest(min_psal, least(max_psal, "prediction")).alias(
            "predicted_psal"
        )
        scored_df = self.tree.transform(
            levels_df.select("*", feature_vector(_build_feature_bins()))
        )
        return scored_df.select(*levels_df.columns, predicted_psal)


def _build_feature_bins() -> list[Column]:
    latitude = col("latitude")
    return [
        log_bin(col("pres"), 50, 3),
        linear_bin(col("temp"), 1),
        linear_bin(latitude, 2),
        linear_bin(F.abs(latitude), 2),
        linear_bin(col("longitude"), 5),
        linear_bin(col("juld") % DAYS_PER_YEAR, DAYS_PER_YEAR / 2),
    ]
