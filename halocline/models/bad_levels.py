"""Detect bad temperatures from measurements alone, using data centre QC flags as training labels."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    coalesce,
    col,
    get,
    greatest,
    lit,
    posexplode,
    posexplode_outer,
    signum,
    struct,
    transform,
)

from halocline.functions.measurements import is_valid
from halocline.models.binning import (
    feature_vector,
    log_bin,
    aggregate_weighted_examples,
)
from halocline.operators.file_contents import GOOD_FLAGS, complete_files
from halocline.sources.variables import first_profile

# QC flags for doubtful and bad values.
BAD_FLAGS = ("3", "4")


def extract_flagged_profiles(files_df: DataFrame) -> DataFrame:
    """Return the first profile of each complete file that has temperature QC `flags`."""
    profiles_df = complete_files(
        files_df.select("path", "content"), {"flags": first_profile("TEMP_QC")}
    )
    measurement_cols = [col(name).cast("array<double>") for name in ("pres", "temp")]
    return profiles_df.dropna(subset="flags").select(
        "path", "cycle_number", *measurement_cols, "flags"
    )


def extract_level_features(df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Return one row per level with valid `pres` and `temp`, with its binned features in `bins`.

    If the input has `flags`, each level also gets its `flag`, which is never used as a feature.
    """
    flags = col("flags") if "flags" in df.columns else array().cast("array<string>")
    indexed_levels = transform(
        "pres",
        lambda pres, level: struct(
            level.alias("level"),
            pres.alias("pres"),
            get("temp", level).alias("temp"),
            get(flags, level).alias("flag"),
        ),
    )
    valid_levels = F.filter(
        indexed_levels, lambda x: is_valid("pres", x.pres) & is_valid("temp", x.temp)
    )
    temp_range = array_max("valid.temp") - array_min("valid.temp")
    valid_df = df.select(*passthrough_cols, valid_levels.alias("valid")).withColumn(
        "spread", temp_range
    )
    exploded_df = valid_df.select("*", posexplode_outer("valid").alias("place", "here"))
    return exploded_df.dropna(subset="place").select(
        *passthrough_cols,
        "here.level",
        "here.flag",
        struct(*_build_feature_bins()).alias("bins"),
    )


def label_levels(flagged_df: DataFrame) -> DataFrame:
    """Return features and a `flagged_bad` label for each level with a good or bad QC flag."""
    levels_df = extract_level_features(flagged_df, "path").filter(
        col("flag").isin(*GOOD_FLAGS, *BAD_FLAGS)
    )
    return levels_df.withColumn("flagged_bad", col("flag").isin(*BAD_FLAGS)).drop(
        "flag"
    )


@dataclass(frozen=True)
class BadLevelModel:
    """A decision tree that classifies levels by their deviation from neighbouring levels."""

    tree: DecisionTreeClassificationModel | None
    threshold: float = 0.5

    @classmethod
    def fit(
        cls, labelled_df: DataFrame, max_depth: int = 8, seed: int = 1
    ) -> BadLevelModel:
        """Train the model on labelled levels."""
        examples_df = aggregate_weighted_examples(
            labelled_df, _get_bin_columns(labelled_df), col("flagged_bad").cast("int")
        )
        if examples_df.filter(col("mean") > 0).isEmpty():
            return cls(None)
        n_bad = F.round(col("mean") * col("weight"))
        class_counts = posexplode(array(col("weight") - n_bad, n_bad)).alias(
            "label", "n"
        )
        estimator = DecisionTreeClassifier(
            weightCol="n", maxDepth=max_depth, maxBins=64, seed=seed
        )
        return cls(
            estimator.fit(
                examples_df.select("features", class_counts).filter(col("n") > 0)
            )
        )

    def predict(self, levels_df: DataFrame) -> DataFrame:
        """Score each level, replacing `bins` with `score` and `predicted_bad`."""
        if self.tree is None:
            scored_df = levels_df.withColumn("score", lit(0.0))
        else:
            bad_probability = vector_to_array(col("probability"))[1]
            features_df = levels_df.select(
                "*", feature_vector(_get_bin_columns(levels_df))
            )
            scored_df = self.tree.transform(features_df).withColumn(
                "score", bad_probability
            )
        predicted_bad = (col("score") >= self.threshold).alias("predicted_bad")
        return scored_df.select(*levels_df.drop("bins").columns, "score", predicted_bad)


def _build_feature_bins() -> list[Column]:
    def diff_at(offset: int, quantity: str = "temp") -> Column:
        """Return the backward difference `offset` valid levels deeper, or 0 if out of bounds."""
        upper, lower = (get("valid", col("place") + n) for n in (offset - 1, offset))
        return coalesce(lower[quantity] - upper[quantity], lit(0.0))

    backward_diff = diff_at(0)
    forward_diff = diff_at(1)
    temp_features = {
        # How far the value lies outside the interval between its two neighbours.
        "spike": (
            F.abs(backward_diff)
            + F.abs(forward_diff)
            - F.abs(backward_diff + forward_diff)
        )
        / 2,
        # A spike's neighbour also has one large difference, but the next one out cancels it.
        "excess": greatest(
            F.abs(backward_diff) - F.abs(diff_at(-1)),
            F.abs(forward_diff) - F.abs(diff_at(2)),
        ),
        "into": backward_diff,
        "out": forward_diff,
    }
    return [
        *(log_bin(value, 0.1, 2).alias(name) for name, value in temp_features.items()),
        log_bin(col("spread"), 0.001, 0.25).alias("spread"),
        log_bin(col("here.pres"), 50, 1).alias("depth"),
        *(signum(diff_at(n, "pres")).alias(f"descent_{n}") for n in (0, 1)),
    ]


def _get_bin_columns(levels_df: DataFrame) -> list[Column]:
    return [col("bins")[name] for name in levels_df.select("bins.*").columns]
