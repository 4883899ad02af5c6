"""Exact nearest-neighbour search between fixes of different floats within a time window."""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    floor,
    greatest,
    lit,
    struct,
    when,
    xxhash64,
)

from halocline.functions import geo
from halocline.operators import ordering
from halocline.operators.grid_search import (
    SPATIAL_AXES,
    Grid,
    decisive_pairs,
    candidate_sort_key,
    filter_targets_in_range,
)
from halocline.operators.profiles import PROFILE_KEY
from halocline.operators.proximity import get_search_points
from halocline.operators.relational import join_lookup
from halocline.workspace import materialize

# The initial radius is chosen so that a fix shares its cell with at most this many fixes of
# other floats on average. The radius then grows by a constant factor.
_MAX_CELL_DENSITY = 16
_RADIUS_GROWTH_FACTOR = 4
_MIN_RADIUS_KM = 0.001
# Cells are sparse at the initial radius, so they are joined in tiles, which shrink as cells grow.
_FIRST_TILE_CELLS = 3
# Skip bounding boxes for cells with up to this many pairs, about the maximum for a sparse cell.
_DIRECT_PAIRS = 2**18


def find_nearest_neighbours(records: DataFrame, days: float = 10.0) -> DataFrame:
    """For each fix, find the nearest fix of another float within `days`, at any distance.

    The nearest match within a radius is also the nearest overall, so the search starts with a
    small radius and retries only unmatched fixes with larger ones until it covers the globe.
    Once few query points remain, the targets are filtered to those within their range.
    Ties are broken by lowest platform number, then lowest cycle number.
    """
    if days <= 0:
        raise ValueError("The number of days must be positive.")
    queries = points = get_search_points(records)
    results = []
    if (colocated_pairs := _find_colocated_neighbours(points, days)) is not None:
        matched, queries = _split_matched_and_unmatched(queries, colocated_pairs)
        results.append(matched)

    radius_km = _estimate_initial_radius(queries, days)
    targets = points
    tile_cells = _FIRST_TILE_CELLS
    while True:
        grid = Grid(radius_km, days, tile_cells=tile_cells, direct_pairs=_DIRECT_PAIRS)
        pairs = decisive_pairs(queries, targets, grid, _prune_boxes_by_distance)
        matched, queries = _split_matched_and_unmatched(queries, pairs)
        results.append(matched)
        if radius_km > geo.HALF_CIRCUMFERENCE_KM or queries.isEmpty():
            break
        radius_km = radius_km * _RADIUS_GROWTH_FACTOR
        tile_cells = max(tile_cells - 1, 1)
        targets = filter_targets_in_range(queries, points, Grid(radius_km, days))
    all_matched = reduce(DataFrame.union, results)
    return all_matched.unionByName(
        queries.select(*PROFILE_KEY), allowMissingColumns=True
    )


def _prune_boxes_by_distance(met: DataFrame) -> DataFrame:
    """Keep each query point's best candidate and flag boxes that could beat it for expansion."""
    best = col("best")
    with_best = met.withColumn(
        "best", F.min("choice").over(Window.partitionBy(*PROFILE_KEY))
    )
    flagged = with_best.withColumn("open", best.isNull() | (col("floor") < best))
    return flagged.filter(col("open") | (col("choice") == best)).drop("best")


def _split_matched_and_unmatched(
    queries: DataFrame, pairs: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return each query point's nearest candidate, and the query points without a candidate."""
    # Shuffle a query point's coordinates once, in a separate row, rather than with each candidate.
    coordinates = queries.select(
        *PROFILE_KEY, struct("juld", *SPATIAL_AXES).alias("place")
    )
    combined = pairs.select(*PROFILE_KEY, "choice").unionByName(
        coordinates, allowMissingColumns=True
    )
    agg_exprs = F.min("choice").alias("nearest"), F.max("place").alias("place")
    aggregated = materialize(combined.groupBy(PROFILE_KEY).agg(*agg_exprs))
    matched = aggregated.filter(col("nearest").isNotNull()).select(
        *PROFILE_KEY,
        "nearest.other_platform",
        "nearest.other_cycle",
        "nearest.distance_km",
    )
    return matched, aggregated.filter(col("nearest").isNull()).select(
        *PROFILE_KEY, "place.*"
    )


def _find_colocated_neighbours(points: DataFrame, days: float) -> DataFrame | None:
    """Return the best pairs at exact locations shared by many floats, or None if none exist.

    A smaller radius cannot separate these points, but their distances are all zero, so only the
    tie-break matters. A fix's time window spans the end of one period and the start of the next.
    Each period is swept in both directions, tracking the minimum fix of each of the two lowest
    platform numbers, and every fix looks these up at both ends of its time window.
    """
    juld = col("juld")
    direction = col("direction")
    period_days = 2 * days
    n_floats = count_distinct("platform_number").alias("n_floats")
    # Count fixes by hash first, so the distinct count of floats runs only on hot keys.
    bucket_key = [*SPATIAL_AXES, floor(juld / period_days)]
    hashed = points.withColumn("spot", xxhash64(*bucket_key))
    hot_keys = (
        hashed.groupBy("spot")
        .count()
        .filter(col("count") > _MAX_CELL_DENSITY)
        .select("spot")
    )
    float_counts = (
        join_lookup(hashed, hot_keys, "spot", "semi").groupBy(*bucket_key).agg(n_floats)
    )
    dense_buckets = float_counts.filter(col("n_floats") > _MAX_CELL_DENSITY)
    locations = materialize(dense_buckets.select(*SPATIAL_AXES).distinct())
    if locations.isEmpty():
        return None

    colocated = join_lookup(points, locations, SPATIAL_AXES).withColumn(
        "fix", struct(*PROFILE_KEY)
    )
    colocated = colocated.withColumn("direction", explode(lit([1, -1])))
    is_query, time = col("asks"), col("time")
    events = (
        colocated.withColumn("asks", explode(lit([False, True])))
        .withColumn("time", when(is_query, juld + direction * days).otherwise(juld))
        .withColumns({"period": floor(time / period_days), "turn": time * direction})
    )
    sweep_key = [*SPATIAL_AXES, "period", "direction"]
    order = ["turn", "asks", *PROFILE_KEY]
    candidate = when(~is_query, col("fix"))
    min_fix = col("least")
    blocks = ordering.assign_range_blocks(events, *sweep_key, *order)
    with_min = ordering.with_block_windows(
        blocks, sweep_key, order, least=ordering.min_before(candidate)
    )
    # The runner-up is the smallest fix that has compared greater than another float's fix.
    greater_fix = when(
        candidate.platform_number != min_fix.platform_number,
        greatest(candidate, min_fix),
    )
    ranked = ordering.with_block_windows(
        with_min, sweep_key, order, second=ordering.min_before(greater_fix)
    )
    is_same_float = min_fix.platform_number == col("platform_number")
    neighbour = when(is_same_float, col("second")).otherwise(min_fix)
    sort_key = candidate_sort_key(lit(0.0), neighbour).alias("choice")
    return ranked.filter(is_query & neighbour.isNotNull()).select(
        *points.columns, sort_key
    )


def _estimate_initial_radius(points: DataFrame, days: float) -> float:
    """Estimate a radius that keeps the first search near linear time, even for clustered points."""
    period = Grid(0.0, days).step("juld")
    n_points, n_periods = points.agg(count("*"), count_distinct(period)).first()
    radius_km = (
        2 * geo.EARTH_RADIUS_KM / math.sqrt(n_points / n_periods if n_points else 1)
    )
    while radius_km > _MIN_RADIUS_KM:
        density = _mean_cell_density(points, Grid(radius_km, days))
        if density <= _MAX_CELL_DENSITY:
            break
        radius_km /= math.sqrt(2 * density / _MAX_CELL_DENSITY)
    return radius_km


def _mean_cell_density(points: DataFrame, grid: Grid) -> float:
    """Return the mean number of fixes from other floats that share a fix's cell."""
    n_fixes = col("count").cast("double")
    fix_counts = points.groupBy(
        grid.own_cell().alias("cell"), "platform_number"
    ).count()
    cells = fix_counts.groupBy("cell").agg(
        F.sum(n_fixes).alias("n"), F.sum(n_fixes * n_fixes).alias("own")
    )
    return cells.agg(F.sum(col("n") ** 2 - col("own")) / F.sum("n")).first()[0] or 0.0
