"""Spatiotemporal proximity searches between position fixes and between floats."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, explode, lit

from halocline.functions import geo
from halocline.operators import interpolation, profiles
from halocline.operators.components import connected_components
from halocline.operators.grid_search import (
    SPATIAL_AXES,
    Grid,
    find_nearby_pairs,
    decisive_pairs,
)
from halocline.operators.relational import join_lookup
from halocline.workspace import materialize


def get_search_points(records: DataFrame, *columns: str) -> DataFrame:
    """Return the stored position fixes with Cartesian coordinates on the unit sphere."""
    vector = geo.unit_vector(col("latitude"), col("longitude"))
    points = profiles.get_fixes(records, *columns).withColumns(
        dict(zip(SPATIAL_AXES, vector))
    )
    return materialize(points.drop("latitude", "longitude"))


def find_encounters(
    records: DataFrame,
    radius_km: float = 50.0,
    days: float = 10.0,
    pressure: float = 500.0,
) -> DataFrame:
    """Find unique pairs of nearby fixes from different floats, with salinities at `pressure`."""
    with_salinity = interpolation.with_value_at(records, "salinity", "psal", pressure)
    points = get_search_points(with_salinity, "salinity")
    return find_nearby_pairs(points, points, Grid(radius_km, days, once=True)).select(
        col("platform_number").alias("platform_a"),
        col("cycle_number").alias("cycle_a"),
        col("other.platform_number").alias("platform_b"),
        col("other.cycle_number").alias("cycle_b"),
        "distance_km",
        "days_apart",
        col("salinity").alias("psal_a"),
        col("other.salinity").alias("psal_b"),
    )


def find_encounter_groups(
    records: DataFrame, radius_km: float = 50.0, days: float = 10.0
) -> DataFrame:
    """Assign each float to its connected component in the encounter graph."""
    points = get_search_points(records)
    pairs = decisive_pairs(
        points, points, Grid(radius_km, days, once=True), _prune_linked_boxes
    )
    endpoints = col("platform_number").alias("a"), col("choice.other_platform").alias(
        "b"
    )
    edges = materialize(pairs.select(*endpoints).distinct())

    # Union the records, edges and components to combine them per float in a single aggregation.
    sources = [
        records.select("platform_number"),
        edges.select(
            explode(array("a", "b")).alias("platform_number"), lit(1).alias("link")
        ),
        connected_components(edges).toDF("platform_number", "root"),
    ]
    floats = materialize(
        reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources)
        .groupBy("platform_number")
        .agg(
            coalesce(F.min("root"), "platform_number").alias("group_id"),
            count("link").alias("n_links"),
        )
    )
    group_sizes = floats.groupBy("group_id").agg(count("*").alias("group_size"))
    with_group_size = join_lookup(floats, group_sizes, "group_id")
    return with_group_size.select(
        "platform_number", "group_id", "group_size", "n_links"
    )


def _prune_linked_boxes(met: DataFrame) -> DataFrame:
    """Expand boxes only for float pairs with no known encounter, since one is enough for an edge."""
    pair_key = ["platform_number", "other_float"]
    met = materialize(met)
    matched = met.dropna(subset="choice")
    unresolved = join_lookup(met, matched.select(pair_key).distinct(), pair_key, "anti")
    resolved = matched.withColumn("open", lit(False))
    return resolved.unionByName(unresolved.withColumn("open", lit(True)))
