"""Operators on tracks (a float's time-ordered fixes), which may be too large for a single task."""

from __future__ import annotations

import math
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    cos,
    count,
    count_distinct,
    explode,
    floor,
    get,
    greatest,
    hypot,
    least,
    lit,
    min_by,
    pandas_udf,
    radians,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
)

from halocline.functions import geo
from halocline.operators import ordering, profiles
from halocline.operators.profiles import PROFILE_KEY
from halocline.operators.relational import join_lookup
from halocline.workspace import materialize

_FLOAT = ["platform_number"]
_ORDER = ["juld", "cycle_number"]

# Higher speeds indicate a position error rather than a real current.
MAX_KM_PER_DAY = 100.0

# Distances within this tolerance of the maximum are ties, resolved by taking the earliest fix.
_TIE_TOLERANCE_DEGREES = 1e-9

# Fixes per chunk when splitting a track into overlapping chunks for neighbour comparisons.
_STRETCH_FIXES = 4096


def get_track_points(records: DataFrame) -> DataFrame:
    """Return the stored position fixes, assigned to range blocks for `with_track_windows`."""
    return ordering.assign_range_blocks(profiles.get_fixes(records), *_FLOAT, *_ORDER)


def with_track_windows(
    points: DataFrame, **columns: ordering.BlockWindowFunction
) -> DataFrame:
    """Add window columns partitioned by float and ordered by time and cycle."""
    return ordering.with_block_windows(points, _FLOAT, _ORDER, **columns)


def compute_legs(records: DataFrame) -> DataFrame:
    """Compute the distance, speed and cumulative distance for each pair of consecutive fixes."""
    legs = with_track_windows(
        _pair_consecutive_fixes(records),
        total_km=ordering.running_sum(col("distance_km")),
    )
    return legs.select(
        *PROFILE_KEY,
        col("start.cycle_number").alias("from_cycle"),
        "days",
        "distance_km",
        try_divide("distance_km", "days").alias("km_per_day"),
        "total_km",
    )


def find_position_jumps(
    records: DataFrame, tolerance_km: float = 50.0, max_run: int = 5
) -> DataFrame:
    """Find position outliers that imply impossible speeds on an otherwise valid track.

    A fix is a jump if it lies in a run of up to `max_run` fixes between two fixes that are
    reachable from each other but not from it, unless more neighbours are consistent with it than
    with the earlier of the two. Distances are reported to the nearest such pair. `tolerance_km`
    allows for position error, which matters for fixes with nearly equal timestamps.
    """
    current = col("fix")
    neighbours = col("around")
    index = col("place")

    def is_reachable(start: Column, end: Column) -> Column:
        return (
            _distance_km(start, end)
            <= tolerance_km + F.abs(end.juld - start.juld) * MAX_KM_PER_DAY
        )

    def count_reachable(fix: Column) -> Column:
        return size(
            F.filter(neighbours, lambda neighbour: is_reachable(fix, neighbour))
        )

    # Nearly all fixes are reachable from each of their predecessors and are filtered out here.
    lag_offset = col("back")
    before = col("before")
    after = col("after")
    candidates = (
        _with_neighbours(records, 2 * max_run)
        .withColumn("back", explode(sequence(lit(1), lit(max_run))))
        .withColumn("before", get(neighbours, index - lag_offset))
        .where(~is_reachable(before, current))
    )
    outliers = (
        candidates.withColumn(
            "ahead", explode(sequence(lit(1), max_run + 1 - lag_offset))
        )
        .withColumn("after", get(neighbours, index + col("ahead")))
        .where(~is_reachable(current, after) & is_reachable(before, after))
        .where(count_reachable(current) <= count_reachable(before))
    )
    distances = struct(
        _distance_km(before, current).alias("km_from_previous"),
        _distance_km(current, after).alias("km_to_next"),
    )
    group_key = [*PROFILE_KEY, "latitude", "longitude"]
    nearest = min_by(distances, struct("back", "ahead")).alias("nearest")
    return (
        outliers.select("*", "fix.*")
        .groupBy(group_key)
        .agg(nearest)
        .select(*group_key, "nearest.*")
    )


def estimate_currents(
    records: DataFrame, cell_degrees: int = 5, max_days: float = 30.0
) -> DataFrame:
    """Estimate the mean eastward and northward drift (km/day) of legs starting in each grid cell.

    Legs are weighted by duration. Those that are implausibly fast, or last too long for their
    endpoints to represent the path, are excluded.
    """
    start, days = col("start"), col("days")
    km_per_degree = math.radians(geo.EARTH_RADIUS_KM)
    cos_latitude = cos(radians((start.latitude + col("latitude")) / 2))
    east_km = (
        geo.wrap_longitude(col("longitude") - start.longitude)
        * cos_latitude
        * km_per_degree
    )
    north_km = (col("latitude") - start.latitude) * km_per_degree
    is_valid = (days <= max_days) & (col("distance_km") < days * MAX_KM_PER_DAY)
    cell_key = [
        geo.cell_latitude(start.latitude, cell_degrees).alias("cell_lat"),
        geo.cell_longitude(start.longitude, cell_degrees).alias("cell_lon"),
    ]
    return (
        _pair_consecutive_fixes(records)
        .where(is_valid)
        .groupBy(*cell_key)
        .agg(
            count("*").alias("n_legs"),
            count_distinct("platform_number").alias("n_floats"),
            (F.sum(east_km) / F.sum(days)).alias("east_km_per_day"),
            (F.sum(north_km) / F.sum(days)).alias("north_km_per_day"),
        )
    )


def simplify_tracks(
    records: DataFrame, tolerance: float = 0.25, points_per_task: int = 100_000
) -> DataFrame:
    """Simplify each track to within `tolerance` degrees using the Douglas-Peucker algorithm.

    Each pending fix stores its segment's endpoints in `left` and `right`. Segments that fit in
    a single task are simplified locally; longer ones are first split at their farthest fix
    using aggregations and joins. Both code paths retain exactly the same fixes.
    """
    point = col("point")
    left = col("left")
    right = col("right")
    points = materialize(_unwrapped_points(records))
    endpoints = points.groupBy(*_FLOAT).agg(
        F.min(point).alias("left"), F.max(point).alias("right")
    )
    with_endpoints = join_lookup(points, endpoints, _FLOAT)
    is_interior = (left.seq < point.seq) & (point.seq < right.seq)
    is_long = right.seq - left.seq > points_per_task

    retained = [with_endpoints.where(~is_interior)]
    pending = with_endpoints.where(is_interior)
    while True:
        retained.append(_simplify_short_segments(pending.where(~is_long), tolerance))
        if pending.where(is_long).isEmpty():
            break
        with_pivots = materialize(_with_split_points(pending.where(is_long), tolerance))
        pivot = col("pivot")
        retained.append(with_pivots.where(point.seq == pivot.seq))
        pending = with_pivots.where(point.seq != pivot.seq).select(
            *_FLOAT,
            point,
            when(point.seq > pivot.seq, pivot).otherwise(left).alias("left"),
            when(point.seq < pivot.seq, pivot).otherwise(right).alias("right"),
        )

    parts = [part.select(*_FLOAT, "point.*") for part in retained]
    simplified = materialize(reduce(DataFrame.union, parts))
    blocks = simplified.withColumn(ordering.BLOCK, floor(col("seq") / points_per_task))
    return ordering.with_block_windows(
        blocks, _FLOAT, ["seq"], point_no=ordering.row_number()
    ).select(
        *PROFILE_KEY,
        col("point_no").cast("int"),
        col("y").alias("latitude"),
        col("x").alias("track_longitude"),
    )


def _fix_struct() -> Column:
    return struct("cycle_number", "juld", "latitude", "longitude")


def _distance_km(start: Column, end: Column) -> Column:
    return geo.distance_km(start.latitude, start.longitude, end.latitude, end.longitude)


def _pair_consecutive_fixes(records: DataFrame) -> DataFrame:
    """Add the previous fix (`start`), `days` and `distance_km`, dropping each float's first fix."""
    start, current = col("start"), _fix_struct()
    with_previous = with_track_windows(
        get_track_points(records), start=ordering.lag(current)
    )
    return with_previous.where(start.isNotNull()).withColumns(
        {"days": current.juld - start.juld, "distance_km": _distance_km(start, current)}
    )


def _with_neighbours(records: DataFrame, reach: int) -> DataFrame:
    """Return each `fix` with a sliding window of up to `reach` fixes on either side.

    `around` holds the window as an array, and `place` is the fix's own index in it.
    """
    seq = col("seq")
    numbered = with_track_windows(get_track_points(records), seq=ordering.row_number())
    first_chunk, own_chunk, last_chunk = (
        floor((seq + offset) / _STRETCH_FIXES) for offset in (-reach, 0, reach)
    )
    replicated = numbered.withColumn(
        "stretch", explode(sequence(first_chunk, last_chunk))
    )
    window = (
        Window.partitionBy(*_FLOAT, "stretch").orderBy(seq).rowsBetween(-reach, reach)
    )
    windowed = replicated.withColumn("around", collect_list(_fix_struct()).over(window))
    index = least(seq - 1, lit(reach)).cast("int").alias("place")
    deduplicated = windowed.where(col("stretch") == own_chunk)
    return deduplicated.select(*_FLOAT, _fix_struct().alias("fix"), "around", index)


def _unwrapped_points(records: DataFrame) -> DataFrame:
    """Return numbered fixes as planar points, with longitudes unwrapped across the date line."""
    longitude = col("longitude")
    with_previous = with_track_windows(
        get_track_points(records), before=ordering.lag(longitude)
    )
    longitude_delta = longitude - col("before")
    correction = (
        when(longitude_delta > 180, -360).when(longitude_delta < -180, 360).otherwise(0)
    )
    numbered = with_track_windows(
        with_previous, seq=ordering.row_number(), shift=ordering.running_sum(correction)
    )
    x = longitude + col("shift")
    y = col("latitude")
    point = struct("seq", x.alias("x"), y.alias("y"), "cycle_number")
    return numbered.select(*_FLOAT, point.alias("point"))


def _with_split_points(pending: DataFrame, tolerance: float) -> DataFrame:
    """Return the fixes of segments that need splitting, with the farthest fix as `pivot`."""
    segment_key = [*_FLOAT, "start"]
    point = col("point")
    left = col("left")
    right = col("right")
    run, rise = right.x - left.x, right.y - left.y
    distance = _segment_distance(point.x - left.x, point.y - left.y, run, rise)
    with_distance = pending.withColumns({"start": left.seq, "offset": distance})
    max_distances = with_distance.groupBy(*segment_key).agg(
        F.max("offset").alias("greatest")
    )
    to_split = join_lookup(
        with_distance, max_distances.where(col("greatest") > tolerance), segment_key
    )
    farthest = to_split.where(col("offset") >= col("greatest") - _TIE_TOLERANCE_DEGREES)
    pivots = farthest.groupBy(*segment_key).agg(F.min(point).alias("pivot"))
    return join_lookup(with_distance, pivots, segment_key)


def _segment_distance(x: Column, y: Column, run: Column, rise: Column) -> Column:
    """Return the distance from (x, y) to the segment between the origin and (run, rise)."""
    projection = coalesce(
        try_divide(x * run + y * rise, run * run + rise * rise), lit(0.0)
    )
    projection = greatest(lit(0.0), least(lit(1.0), projection))
    return hypot(x - projection * run, y - projection * rise)


def _simplify_short_segments(short: DataFrame, tolerance: float) -> DataFrame:
    """Return the interior fixes to retain for segments known to fit in a single task."""

    @pandas_udf("array<int>")
    def get_retained_indices(xs: pd.Series, ys: pd.Series) -> pd.Series:
        return pd.Series([_douglas_peucker(x, y, tolerance) for x, y in zip(xs, ys)])

    polyline = sort_array(concat(array("left", "right"), collect_list("point")))
    segments = short.groupBy(*_FLOAT, "left", "right").agg(polyline.alias("line"))
    with_indices = segments.withColumn(
        "places", get_retained_indices("line.x", "line.y")
    )
    retained = transform("places", lambda index: get("line", index))
    return with_indices.select(*_FLOAT, explode(retained).alias("point"))


def _douglas_peucker(x: np.ndarray, y: np.ndarray, tolerance: float) -> list[int]:
    """Return the indices of the interior points to retain."""
    retained, segments = [], [(0, len(x) - 1)]
    while segments:
        left, right = segments.pop()
        if right - left < 2:
            continue
        dx = x[left + 1 : right] - x[left]
        dy = y[left + 1 : right] - y[left]
        run, rise = x[right] - x[left], y[right] - y[left]
        projection = np.clip(
            (dx * run + dy * rise) / (run * run + rise * rise or 1.0), 0.0, 1.0
        )
        distances = np.hypot(dx - projection * run, dy - projection * rise)
        if (max_distance := distances.max()) > tolerance:
            pivot = (
                left
                + 1
                + int(np.argmax(distances >= max_distance - _TIE_TOLERANCE_DEGREES))
            )
            retained.append(pivot)
            segments += [(left, pivot), (pivot, right)]
    return retained
