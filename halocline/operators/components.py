"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The algorithm converges in few iterations even for long chains, never increases the edge count,
and never collects a node's neighbours in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    posexplode,
)

from halocline.operators.relational import join_lookup
from halocline.workspace import materialize


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each connected `node` to `root`, the smallest node of its component. Roots are omitted.

    `edge_list` has two columns, the endpoints of each edge.
    """
    oriented = edge_list.select(
        greatest(*edge_list.columns), least(*edge_list.columns)
    ).toDF("high", "low")
    edges = materialize(oriented.filter(col("high") != col("low")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(F.min("low").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _min_neighbours(edges).withColumnRenamed("high", "low")
    joined = join_lookup(edges, min_neighbours, "low", "left")
    return joined.select("high", coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = join_lookup(edges, _min_neighbours(edges), "high")
    new_edges = joined.select(explode(array("high", "low")).alias("node"), "least")
    return new_edges.filter(col("node") != col("least")).distinct().toDF("high", "low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node with a smaller neighbour has degree 1."""
    endpoints = edges.select(posexplode(array("high", "low")).alias("side", "node"))
    degrees = endpoints.groupBy("node").agg(
        F.min("side").alias("side"), count("*").alias("degree")
    )
    return degrees.filter((col("side") == 0) & (col("degree") > 1)).isEmpty()
