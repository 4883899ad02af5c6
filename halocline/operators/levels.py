"""Transformations over the depth levels of current profiles. All take rows from the store.

A profile's levels are stored in array columns, so they are processed within each row. The
only shuffle is the deduplication that selects the current profiles.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    arrays_zip,
    col,
    concat,
    get,
    greatest,
    isnan,
    lit,
    posexplode,
    size,
    struct,
    try_element_at,
    when,
)

from halocline.functions import curves, measurements, seawater
from halocline.functions.measurements import valid_or_null, valid_values
from halocline.operators import interpolation, profiles
from halocline.operators.profiles import PROFILE_KEY

QUANTITIES = ("pres", "temp", "psal")


@dataclass(frozen=True)
class Region:
    """A bounding box with time and pressure ranges.

    The box extends eastward from `west` and may cross the antimeridian. `until` is exclusive and
    all other bounds are inclusive. Datetimes must be timezone-aware.
    """

    south: float
    north: float
    west: float
    east: float
    since: datetime
    until: datetime
    min_pres: float
    max_pres: float

    def __post_init__(self) -> None:
        if self.since.tzinfo is None or self.until.tzinfo is None:
            raise ValueError("The period of a region needs times with a time zone.")

    def holds_profile(self) -> Column:
        """Return whether a row falls within the bounding box and time range."""
        longitude = col("longitude")
        time = profiles.observed_at()
        within_west = longitude >= self.west
        within_east = longitude <= self.east
        return (
            profiles.has_position()
            & col("latitude").between(self.south, self.north)
            & (
                within_west & within_east
                if self.west <= self.east
                else within_west | within_east
            )
            & (time >= self.since)
            & (time < self.until)
        )


def explode_levels(df: DataFrame, *passthrough_cols: str | Column) -> DataFrame:
    """Explode to one row per `level` (an index into `pres`), setting invalid values to null."""
    zipped = F.slice(arrays_zip(*QUANTITIES), 1, size("pres"))
    projected = df.select(*passthrough_cols, *QUANTITIES)
    exploded = projected.select("*", posexplode(zipped).alias("level", "at"))
    masked = {name: valid_or_null(name, col("at")[name]) for name in QUANTITIES}
    return exploded.withColumns(masked).drop("at")


def build_level_table(records: DataFrame) -> DataFrame:
    """Return one row per current profile and level, with timestamps and nulls for fill values."""
    return _explode_located_levels(
        profiles.get_current_profiles(
            records, "juld", "latitude", "longitude", *QUANTITIES
        )
    )


def extract(records: DataFrame, region: Region) -> DataFrame:
    """Return the levels inside a region that have a valid temperature or salinity."""
    # A row outside the region may supersede one inside, so keep it, with null values, for dedup.
    values = struct("juld", "latitude", "longitude", *QUANTITIES)
    current = profiles.get_current_profiles(
        records, inside=when(region.holds_profile(), values)
    )
    levels = _explode_located_levels(current.select(*PROFILE_KEY, "inside.*"))
    levels_in_range = levels.filter(
        col("pres").between(region.min_pres, region.max_pres)
    )
    return levels_in_range.dropna(how="all", subset=["temp", "psal"])


def interpolate_to_standard_levels(
    records: DataFrame, pressures: Sequence[int] = interpolation.STANDARD_PRESSURES
) -> DataFrame:
    """Interpolate each current profile to the given pressures, without extrapolating."""
    return interpolation.to_pressures(
        profiles.get_current_profiles(records, *QUANTITIES), pressures
    )


def compute_mixed_layer(records: DataFrame, threshold: float = 0.2) -> DataFrame:
    """Find each profile's first point more than `threshold` from its near-surface temperature."""
    surface_temp = col("surface_temp")

    def exceeds_threshold(point: Column) -> Column:
        return (point.pres > interpolation.SURFACE_PRESSURE) & (
            F.abs(point.value - surface_temp) > threshold
        )

    def summarize_layer(points: Column) -> Column:
        base = get(F.filter(points, exceeds_threshold), 0)
        deepest = try_element_at(points, lit(-1))
        return struct(
            surface_temp.alias("reference_temp"),
            base.alias("base"),
            deepest.pres.alias("deepest_pres"),
        )

    layer = when(
        surface_temp.isNotNull(),
        curves.bind_once(curves.build_curve("temp"), summarize_layer),
    )
    mixed_layers = profiles.get_current_profiles(
        interpolation.with_surface_temp(records), layer=layer
    ).dropna()
    return mixed_layers.select(
        *PROFILE_KEY,
        "layer.reference_temp",
        col("layer.base.pres").alias("base_pres"),
        col("layer.base.value").alias("base_temp"),
        "layer.deepest_pres",
    )


def run_quality_checks(records: DataFrame, spike_degrees: float = 2.0) -> DataFrame:
    """Count missing values, out-of-range values, inversions and spikes per current profile."""
    valid_cols = {f"valid_{name}": valid_values(name, col(name)) for name in QUANTITIES}
    n_values = sum(map(size, QUANTITIES))
    n_valid = sum(map(size, valid_cols))
    non_missing = F.filter(
        concat(*QUANTITIES), lambda x: ~isnan(x) & (x != measurements.FILL)
    )
    counts = profiles.get_current_profiles(
        records.withColumns(valid_cols),
        n_levels=size("pres"),
        n_values=n_values,
        n_valid=n_valid,
        n_present=when(n_valid == n_values, n_values).otherwise(size(non_missing)),
        n_inversions=_count_inversions(col("valid_pres")),
        n_temp_spikes=_count_spikes(col("valid_temp"), spike_degrees),
        stuck_psal=_is_stuck(col("valid_psal")),
    )
    return counts.select(
        *PROFILE_KEY,
        "n_levels",
        (col("n_values") - col("n_present")).alias("n_missing"),
        (col("n_present") - col("n_valid")).alias("n_out_of_range"),
        "n_inversions",
        "n_temp_spikes",
        "stuck_psal",
    )


def compute_density_and_heat(
    records: DataFrame, layers: Sequence[int] = (300, 700)
) -> DataFrame:
    """Return one row per current profile and level, with `density` and the profile's heat content.

    Density, in kg/m3, is null unless the level's pressure, temperature and salinity are valid.
    Heat content, in GJ/m2, is computed for the water above each pressure in `layers`. It is null
    unless there are valid temperatures both above and below that pressure.
    """
    heat_cols = {
        f"heat_above_{bottom}": seawater.heat_content(
            curves.integrate_curve(col("points"), bottom)
        )
        for bottom in layers
    }
    current = profiles.get_current_profiles(records, *QUANTITIES).withColumn(
        "points", curves.build_curve("temp")
    )
    density = seawater.density(col("psal"), col("temp"), col("pres"))
    levels = explode_levels(current.withColumns(heat_cols), *PROFILE_KEY, *heat_cols)
    return levels.select(
        *PROFILE_KEY, "level", *QUANTITIES, density.alias("density"), *heat_cols
    )


def _explode_located_levels(df: DataFrame) -> DataFrame:
    time = profiles.observed_at().alias("observed_at")
    has_position = profiles.has_position()
    position_cols = [
        when(has_position, col(name)).alias(name) for name in ("latitude", "longitude")
    ]
    levels = explode_levels(df, *PROFILE_KEY, time, *position_cols)
    return levels.select(
        *PROFILE_KEY, "level", "observed_at", "latitude", "longitude", *QUANTITIES
    )


def _count_inversions(pressures: Column) -> Column:
    def update_state(state: Column, pressure: Column) -> Column:
        is_inversion = (pressure <= state.deepest).cast("int")
        return struct(
            greatest(state.deepest, pressure).alias("deepest"),
            (state.n + is_inversion).alias("n"),
        )

    initial_state = struct(lit(-1.0).alias("deepest"), lit(0).alias("n"))
    return aggregate(pressures, initial_state, update_state).n


def _count_spikes(values: Column, threshold: float) -> Column:
    def is_spike(value: Column, i: Column) -> Column:
        diff_prev = value - get(values, i - 1)
        diff_next = value - get(values, i + 1)
        is_peak = (diff_prev > threshold) & (diff_next > threshold)
        is_trough = (diff_prev < -threshold) & (diff_next < -threshold)
        return is_peak | is_trough

    return size(F.filter(values, is_spike))


def _is_stuck(values: Column) -> Column:
    return (size(values) >= 2) & (array_min(values) == array_max(values))
