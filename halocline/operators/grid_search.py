"""Spatiotemporal range search for other floats' position fixes within a radius and time window.

Fixes are hashed into a grid over time and the three unit-sphere coordinates, so the date line and
poles need no special handling. In a sparse cell, a query point is joined to every fix. In a dense
cell, it is first joined to *bounding boxes*, one per float in the cell, and then only to the fixes
in boxes that are in range and belong to another float. The many fixes of a tethered platform are
therefore never paired with each other.

Dense cells with many queries are salted to spread them across tasks. When only some pairs are
needed, large boxes are also split recursively, and boxes that cannot contain one are pruned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    asin,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    try_divide,
    when,
    xxhash64,
)

from halocline.functions import geo
from halocline.operators.profiles import PROFILE_KEY
from halocline.operators.relational import broadcast_if_small, join_lookup
from halocline.workspace import materialize

SPATIAL_AXES = ("x", "y", "z")
_AXES = (*SPATIAL_AXES, "juld")

# Fix counts above which a cell is dense, and a box within it is split before being joined.
_MAX_FIXES_PER_CELL = 256
_BOX_FIXES = 32
# Number of splits along a box's longest side. Splits along time use the square of this value.
_SPLIT_FACTOR = 4
# Tiles with more queries than this are salted across tasks.
_TILE_SEARCHERS = 8192
# Targets are prefiltered only if there are at least this many per query bounding box.
_TARGETS_PER_BOX = 32

# Pad search ranges and shrink box distances so that rounding cannot drop a pair on the boundary.
_SLACK, _ROUNDING = 1e-9, 1e-14


@dataclass(frozen=True)
class Grid:
    """A grid with cells wide enough that a search range overlaps at most two along each axis.

    With `once`, each pair is emitted only for the float with the smaller platform number.

    Sparse cells are joined in *tiles* of `tile_cells` cells along each axis. A query is shuffled
    once per tile it overlaps, so wider tiles mean less replication but more comparisons.
    An oversized cell is treated as sparse if its queries produce at most `direct_pairs` pairs.
    """

    radius_km: float
    days: float
    once: bool = False
    tile_cells: int = 1
    direct_pairs: int = 0

    def reach(self, axis: str) -> float:
        """Return the search radius along an axis."""
        return (
            self.days if axis == "juld" else geo.chord_length(self.radius_km)
        ) + _SLACK

    def step(self, axis: str, shift: float = 0.0, span: int = 1) -> Column:
        """Return the cell index along an axis for a row's coordinate offset by `shift`."""
        width = self.reach(axis) * (2 if axis == "juld" else 3) * span
        return floor((col(axis) + (1 + shift)) / width)

    def own_cell(self, span: int = 1) -> Column:
        """Return the key of a row's cell, merging `span` cells along each axis."""
        return xxhash64(*(self.step(axis, span=span) for axis in _AXES))

    def own_box(self) -> Column:
        """Return the key of a row's bounding box, a hash of its cell and float."""
        return xxhash64(self.own_cell(), "platform_number")

    def with_reached_cells(self, points: DataFrame, span: int = 1) -> DataFrame:
        """Explode each point into one row per cell in its search range, keyed by `parent`."""
        exploded = points
        for axis in _AXES:
            radius = self.reach(axis)
            indices = sequence(
                self.step(axis, -radius, span), self.step(axis, radius, span)
            )
            exploded = exploded.withColumn(f"{axis}_step", explode(indices))
        cell_key = xxhash64(*(f"{axis}_step" for axis in _AXES))
        return exploded.select(*points.columns, cell_key.alias("parent"))

    def reaches_box(self) -> Column:
        """Check whether a bounding box may contain a match for the query."""
        return self._reaches(col("other_float"), _axis_distance_to_box)

    def reaches_fix(self, other: Column) -> Column:
        """Check whether a fix is a candidate match for the query."""
        return self._reaches(
            other.platform_number, lambda axis: F.abs(col(axis) - other[axis])
        )

    def reaches_in_time(self, other: Column) -> Column:
        """Check whether a fix lies within the query's time window."""
        return F.abs(col("juld") - other.juld) <= self.days

    def _reaches(
        self, other_float: Column, axis_distance: Callable[[str], Column]
    ) -> Column:
        query_float = col("platform_number")
        distance = geo.vector_length([axis_distance(axis) for axis in SPATIAL_AXES])
        in_range = (axis_distance("juld") <= self.reach("juld")) & (
            distance <= self.reach("x")
        )
        return (
            query_float < other_float if self.once else query_float != other_float
        ) & in_range


def filter_targets_in_range(
    queries: DataFrame, targets: DataFrame, grid: Grid
) -> DataFrame:
    """Prefilter targets to those in range of the bounding boxes of each float's queries.

    Useful when few floats are queried against many, since no other target can be part of a pair.
    With many query floats, all targets are kept because filtering shuffles more than the search.
    """
    n_boxes = queries.agg(approx_count_distinct(grid.own_box())).first()[0]
    if n_boxes * _TARGETS_PER_BOX > targets.count():
        return targets
    query_cells = grid.with_reached_cells(queries).withColumnRenamed(
        "platform_number", "other_float"
    )
    boxes = broadcast_if_small(
        query_cells.groupBy("parent", "other_float").agg(*_bounding_box_aggs(col))
    )
    in_range = (grid.own_cell() == col("parent")) & replace(
        grid, once=False
    ).reaches_box()
    return materialize(targets.join(boxes, in_range, "semi"))


def find_nearby_pairs(queries: DataFrame, targets: DataFrame, grid: Grid) -> DataFrame:
    """Pair each query with every `other` target in range, adding `days_apart` and `distance_km`."""
    pairs, dense_members = _search_sparse_cells(queries, targets, grid)
    if dense_members is not None:
        # Salt the join key with `part` to spread each box's pairs across many tasks.
        boxes = materialize(_aggregate_boxes(dense_members))
        n_parts = ceil(col("n_fixes") / _BOX_FIXES)
        with_box_size = join_lookup(
            dense_members, boxes.select("box", "n_fixes"), "box"
        )
        salted_targets = with_box_size.select(
            "box", pmod(xxhash64("other"), n_parts).alias("part"), "other"
        )
        box_matches = _join_dense_boxes(queries, boxes, grid)
        replicated = box_matches.withColumn(
            "part", explode(sequence(lit(0), n_parts - 1))
        )
        pairs = pairs.union(
            replicated.join(salted_targets.hint("merge"), ["box", "part"]).select(
                pairs.columns
            )
        )
    nearby = (
        _with_distance(pairs, grid).filter(col("choice").isNotNull()).drop("choice")
    )
    return nearby.withColumn("days_apart", F.abs(col("juld") - col("other.juld")))


def decisive_pairs(
    queries: DataFrame,
    targets: DataFrame,
    grid: Grid,
    prune: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pair queries with an in-range `choice` (`distance_km`, `other_platform`, `other_cycle`).

    In dense cells, only the pairs requested by `prune` are generated. It receives one row per
    query and box of an `other_float`, with `floor`, a lower bound on any candidate in the box,
    and one sampled fix as `choice`, if that fix is in range. It adds `open`, a flag for
    whether to expand the box, and may drop rows that it does not need.
    """
    columns = queries.columns
    is_large = col("n_fixes") > _BOX_FIXES
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    pairs, members = _search_sparse_cells(queries, targets, grid)
    results = [_with_distance(pairs, grid)]
    if members is not None:
        boxes = materialize(_aggregate_boxes(members, sampled=True))
        box_matches = _join_dense_boxes(queries, boxes, grid)
        while True:
            pruned = materialize(prune(_evaluate_boxes(box_matches, columns, grid)))
            # A box with a single position and time is fully represented by its samples.
            to_expand = pruned.filter(col("open") & col("has_extent"))
            leaf_pairs = join_lookup(
                to_expand.filter(~is_large), members.select("box", "other"), "box"
            )
            results += [pruned, _with_distance(leaf_pairs, grid)]
            frontier = to_expand.filter(is_large).select(
                *columns, col("box").alias("parent")
            )
            if frontier.isEmpty():
                break
            members = materialize(_split_boxes(members, boxes.filter(is_large)))
            boxes = materialize(_aggregate_boxes(members, sampled=True))
            # Each row fans out to many boxes, so partitions must not be coalesced by size.
            repartitioned = frontier.repartition(n_partitions, *PROFILE_KEY)
            box_matches = join_lookup(repartitioned, boxes, "parent").filter(
                grid.reaches_box()
            )
    candidates = (
        df.select(*columns, "choice").dropna(subset="choice") for df in results
    )
    return reduce(DataFrame.union, candidates)


def candidate_sort_key(distance_km: Column, other: Column) -> Column:
    """Build a struct that orders candidates by distance, breaking ties by float and then cycle."""
    return struct(
        distance_km.alias("distance_km"),
        other.platform_number.alias("other_platform"),
        other.cycle_number.alias("other_cycle"),
    )


def _search_sparse_cells(
    queries: DataFrame, targets: DataFrame, grid: Grid
) -> tuple[DataFrame, DataFrame | None]:
    """Return the candidate pairs in sparse cells, and the targets in dense cells if any exist."""
    members = targets.select(
        grid.own_cell().alias("parent"),
        grid.own_box().alias("box"),
        struct("*").alias("other"),
    )
    dense_cells = _find_dense_cells(queries, members, grid)
    dense_members = None
    if not dense_cells.isEmpty():
        dense_members = materialize(join_lookup(members, dense_cells, "parent", "semi"))
        members = join_lookup(members, dense_cells, "parent", "anti")
    if grid.tile_cells > 1:
        joined = _join_on_tiles(queries, members.select("other.*"), grid)
    else:
        joined = grid.with_reached_cells(queries).join(members.hint("merge"), "parent")
    pairs = joined.filter(grid.reaches_fix(col("other")))
    return pairs.select(*queries.columns, "other"), dense_members


def _find_dense_cells(queries: DataFrame, members: DataFrame, grid: Grid) -> DataFrame:
    """Find cells over the fix limit, excluding moderately sized ones with few queries."""
    n_fixes = col("count")
    oversized = materialize(
        members.groupBy("parent").count().filter(n_fixes > _MAX_FIXES_PER_CELL)
    )
    if not grid.direct_pairs or oversized.isEmpty():
        return oversized.select("parent")
    moderate_cells = oversized.filter(n_fixes <= _MAX_FIXES_PER_CELL * _BOX_FIXES)
    query_cells = join_lookup(
        grid.with_reached_cells(queries), moderate_cells, "parent"
    )
    pair_counts = query_cells.groupBy("parent").agg(F.sum(n_fixes).alias("n_pairs"))
    direct_join_cells = pair_counts.filter(col("n_pairs") <= grid.direct_pairs)
    return materialize(
        oversized.join(direct_join_cells, "parent", "anti").select("parent")
    )


def _join_on_tiles(queries: DataFrame, targets: DataFrame, grid: Grid) -> DataFrame:
    """Join queries to each `other` target within their time window, in the tiles they overlap.

    Tiles have few targets because their cells are sparse. Tiles with many queries are salted.
    """
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    query_tiles = grid.with_reached_cells(queries, grid.tile_cells)
    members = targets.select(
        grid.own_cell(grid.tile_cells).alias("parent"), struct("*").alias("other")
    )
    salt_counts = query_tiles.groupBy("parent").agg(
        ceil(count("*") / _TILE_SEARCHERS).alias("n_salts")
    )
    skewed_tiles = materialize(salt_counts.filter(col("n_salts") > 1))
    n_salts = coalesce("n_salts", lit(1))

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_lookup(df, skewed_tiles, "parent", "left").withColumn(
            "salt", salt
        )
        # Few rows fan out to many pairs, so partitions must not be coalesced by size.
        return salted.drop("n_salts").repartition(n_partitions, "parent", "salt")

    salted_queries = salt_and_repartition(
        query_tiles, pmod(xxhash64(*PROFILE_KEY), n_salts)
    )
    replicated_targets = salt_and_repartition(
        members, explode(sequence(lit(0), n_salts - 1))
    )
    joined = salted_queries.join(replicated_targets.hint("merge"), ["parent", "salt"])
    return joined.filter(grid.reaches_in_time(col("other")))


def _join_dense_boxes(queries: DataFrame, boxes: DataFrame, grid: Grid) -> DataFrame:
    """Join queries to the bounding boxes in range.

    A cell's boxes are replicated for each query salt, so a cell gets many salts only if it has
    both many fixes and many queries.
    """
    cell_sizes = boxes.groupBy("parent").agg(F.sum("n_fixes").alias("n_targets"))
    query_cells = join_lookup(grid.with_reached_cells(queries), cell_sizes, "parent")
    n_salts_agg = ceil(
        least(count("*"), F.max("n_targets")) / _MAX_FIXES_PER_CELL
    ).alias("n_salts")
    salt_counts = materialize(query_cells.groupBy("parent").agg(n_salts_agg))
    n_salts = col("n_salts")
    dense_queries = join_lookup(grid.with_reached_cells(queries), salt_counts, "parent")
    salted_queries = dense_queries.withColumn(
        "salt", pmod(xxhash64(*queries.columns), n_salts)
    )
    replicated_boxes = join_lookup(boxes, salt_counts, "parent")
    replicated_boxes = replicated_boxes.withColumn(
        "salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_queries.join(
        replicated_boxes.hint("merge"), ["parent", "salt"]
    ).filter(grid.reaches_box())


def _aggregate_boxes(members: DataFrame, sampled: bool = False) -> DataFrame:
    """Aggregate fixes into one row per box, with its bounds.

    A query's time window covers one end of a cell, so it contains a fix of a box only if it
    contains the first or last one. With `sampled`, both are stored after the tie-breaking fix.
    """
    other = col("other")
    aggs = _bounding_box_aggs(other.getField)
    if sampled:
        endpoints = min_by(other, other.juld), max_by(other, other.juld)
        aggs.append(
            array(min_by(other, other.cycle_number), *endpoints).alias("samples")
        )
    grouped = members.groupBy(
        "parent", "box", other.platform_number.alias("other_float")
    )
    return grouped.agg(count("*").alias("n_fixes"), *aggs)


def _bounding_box_aggs(place: Callable[[str], Column]) -> list[Column]:
    agg_funcs = {"from": F.min, "to": F.max}
    return [
        agg_funcs[bound](place(axis)).alias(f"{axis}_{bound}")
        for bound in agg_funcs
        for axis in _AXES
    ]


def _split_boxes(members: DataFrame, boxes: DataFrame) -> DataFrame:
    """Reassign fixes to child boxes, splitting spatially, or by time if they share one position."""

    def split_index(axis: str, extent: Column, n_splits: int) -> Column:
        fraction = try_divide(col("other")[axis] - col(f"{axis}_from"), extent)
        return least(floor(fraction * n_splits), lit(n_splits - 1))

    spatial_indices = [
        split_index(axis, _max_extent(SPATIAL_AXES), _SPLIT_FACTOR)
        for axis in SPATIAL_AXES
    ]
    time_index = when(
        _max_extent(SPATIAL_AXES) == 0,
        split_index("juld", _max_extent(_AXES), _SPLIT_FACTOR**2),
    )
    return join_lookup(members, boxes.drop("parent", "samples"), "box").select(
        col("box").alias("parent"),
        xxhash64("box", *spatial_indices, time_index).alias("box"),
        "other",
    )


def _evaluate_boxes(
    box_matches: DataFrame, columns: list[str], grid: Grid
) -> DataFrame:
    """Compute a sampled candidate (`choice`) and a lower bound (`floor`) per query and box."""
    tie_winner, first, last = (col("samples")[n] for n in range(3))
    preferred_sample = when(grid.reaches_in_time(tie_winner), tie_winner)
    sample = preferred_sample.when(grid.reaches_in_time(first), first).otherwise(last)
    half_chord = least(
        greatest(_spatial_distance_to_box() - _ROUNDING, lit(0.0)) / 2, lit(1.0)
    )
    min_distance_km = when(
        _max_extent(SPATIAL_AXES) == 0, col("distance_km")
    ).otherwise(2 * geo.EARTH_RADIUS_KM * asin(half_chord))
    return _with_distance(box_matches.withColumn("other", sample), grid).select(
        *(*columns, "box", "other_float", "n_fixes", "choice"),
        (_max_extent(_AXES) > 0).alias("has_extent"),
        candidate_sort_key(min_distance_km, tie_winner).alias("floor"),
    )


def _with_distance(pairs: DataFrame, grid: Grid) -> DataFrame:
    """Add `distance_km` to the `other` fix, and its sort key as `choice` if it is in range."""
    other = col("other")
    distance = col("distance_km")
    great_circle_km = geo.great_circle_distance_km(
        [col(axis) for axis in SPATIAL_AXES], [other[axis] for axis in SPATIAL_AXES]
    )
    in_range = grid.reaches_in_time(other) & (distance <= grid.radius_km)
    candidate = when(in_range, candidate_sort_key(distance, other))
    return pairs.withColumn("distance_km", great_circle_km).withColumn(
        "choice", candidate
    )


def _axis_distance_to_box(axis: str) -> Column:
    coord = col(axis)
    return greatest(col(f"{axis}_from") - coord, coord - col(f"{axis}_to"), lit(0.0))


def _spatial_distance_to_box() -> Column:
    return geo.vector_length([_axis_distance_to_box(axis) for axis in SPATIAL_AXES])


def _max_extent(axes: tuple[str, ...]) -> Column:
    return greatest(*(col(f"{axis}_to") - col(f"{axis}_from") for axis in axes))
