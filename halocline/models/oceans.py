"""Predict the index's ocean code from position, to impute missing codes and detect wrong ones."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    col,
    count_if,
    get,
    lit,
    when,
)

from halocline.functions import geo, text
from halocline.operators.maps import CELL
from halocline.operators.profiles import has_position
from halocline.workspace import materialize

# Atlantic, Indian and Pacific. The Pacific is the largest, so it is the fallback prediction.
OCEANS = ["A", "I", "P"]


def filter_valid_positions(entries_df: DataFrame) -> DataFrame:
    """Parse coordinates and keep entries with a valid position. Unknown `ocean` codes become null."""
    parsed_coords = {
        name: text.parse_decimal(col(name)) for name in ("latitude", "longitude")
    }
    ocean = when(col("ocean").isin(OCEANS), col("ocean"))
    return entries_df.withColumns({**parsed_coords, "ocean": ocean}).filter(
        has_position()
    )


@dataclass(frozen=True)
class OceanModel:
    """A decision tree classifier, suited to ocean boundaries that follow meridians and parallels."""

    tree: DecisionTreeClassificationModel | None

    @classmethod
    def fit(
        cls, entries_df: DataFrame, max_depth: int = 10, seed: int = 1
    ) -> OceanModel:
        """Train the model on entries with valid positions.

        Each one-degree cell is first labelled by majority vote. This suppresses label noise and
        bounds the training set by the grid size, regardless of the size of the index.
        """
        grouped = (
            entries_df.dropna(subset="ocean")
            .withColumns(geo.map_cell(1))
            .groupBy(*CELL)
        )
        counts = array(*(count_if(col("ocean") == code) for code in OCEANS))
        cells_df = grouped.agg(
            avg("latitude").alias("latitude"),
            avg("longitude").alias("longitude"),
            (array_position(counts, array_max(counts)) - 1.0).alias("label"),
        )
        training_df = materialize(cells_df.select(_features(), "label"))
        estimator = DecisionTreeClassifier(maxDepth=max_depth, maxBins=720, seed=seed)
        return cls(None if training_df.isEmpty() else estimator.fit(training_df))

    def predict(self, entries_df: DataFrame) -> DataFrame:
        """Add `predicted_ocean` to entries with valid positions."""
        if self.tree is None:
            return entries_df.withColumn("predicted_ocean", lit(OCEANS[-1]))
        predicted_ocean = get(lit(OCEANS), col("prediction").cast("int")).alias(
            "predicted_ocean"
        )
        return self.tree.transform(entries_df.select("*", _features())).select(
            *entries_df.columns, predicted_ocean
        )


def _features() -> Column:
    return array_to_vector(array("latitude", "longitude")).alias("features")
