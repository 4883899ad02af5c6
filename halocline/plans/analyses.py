"""Jobs that analyse the stored profiles: levels, floats, tracks, encounters and maps."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from halocline.operators import fleet, levels, maps, nearest, proximity, tracks
from halocline.sources.tables import read_records, write_table
from halocline.workspace import new_folder_path

UPPER_INDO_PACIFIC = levels.Region(
    south=-60,
    north=30,
    west=60,
    east=-120,
    since=datetime(2019, 7, 1, tzinfo=UTC),
    until=datetime(2022, 1, 1, tzinfo=UTC),
    min_pres=0,
    max_pres=500,
)


def profile_levels(
    spark: SparkSession, data_dir: str, *, output: str | None = None
) -> DataFrame:
    """Write the current profiles to `levels`, one row per level, with fill values set to null.

    The flattened layout is intended for plotting tools and plain SQL.
    """
    table = levels.build_level_table(read_records(spark, data_dir))
    return write_table(table, output or new_folder_path(spark, "levels"), "levels")


def region_extract(
    spark: SparkSession,
    data_dir: str,
    *,
    region: levels.Region = UPPER_INDO_PACIFIC,
    output: str | None = None,
) -> DataFrame:
    """Write the measurements for one region, time period and depth range to `extract`.

    Intended for user downloads. The region may cross the date line, as the default one does.
    """
    extract = levels.extract(read_records(spark, data_dir), region)
    return write_table(extract, output or new_folder_path(spark, "extract"), "extract")


def standard_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate each profile to the standard pressure levels.

    Floats sample at different pressures, so profiles need common levels to be compared or
    averaged. Values are interpolated linearly between valid levels and never extrapolated.
    """
    return levels.interpolate_to_standard_levels(read_records(spark, data_dir))


def mixed_layer_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mixed layer depth of each profile.

    The layer ends at the first level below 10 decibar whose temperature differs from that at 10
    decibar by more than 0.2 degrees.
    """
    return levels.compute_mixed_layer(read_records(spark, data_dir))


def level_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check profiles for fill values, out-of-range values, inversions, spikes and stuck sensors.

    The store holds raw values without quality flags, so this is the first quality control step.
    A spike deviates from both neighbours by more than two degrees.
    """
    return levels.run_quality_checks(read_records(spark, data_dir))


def density_and_heat_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the density at each level and the upper-ocean heat content of each profile.

    Density is in kg/m3, using EOS-80. Heat content is in GJ/m2 above 300 and 700 decibar, and is
    repeated on every level of a profile.
    """
    return levels.compute_density_and_heat(read_records(spark, data_dir))


def float_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each float's lifetime, maximum depth and last known position.

    Provides the data for a fleet overview map.
    """
    return fleet.summarize_floats(read_records(spark, data_dir))


def cycle_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each float's sequence of cycle numbers.

    Gaps indicate dives that were never transmitted or never loaded.
    """
    return fleet.missing_cycles(read_records(spark, data_dir))


def mission_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods during which each float's mission configuration was unchanged.

    Sampling depends on the mission, so series are best compared within a period. Returning to an
    earlier configuration starts a new period.
    """
    return fleet.missions(read_records(spark, data_dir))


def active_floats_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, for each day, the floats that reported within a trailing 30-day window.

    Reports the active fleet size along with daily counts of profiles and newly deployed floats.
    """
    return fleet.count_daily_active_floats(read_records(spark, data_dir))


def holdings_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored data by project, float model and year, with subtotals.

    Intended for drill-down views. `depth` distinguishes subtotals from groups with a null key.
    """
    return fleet.rollup_holdings(read_records(spark, data_dir))


def float_track_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distance and speed between each float's consecutive surface positions.

    Uses great-circle distances. Implausible jumps are retained so that position errors can be
    detected by their speed.
    """
    return tracks.compute_legs(read_records(spark, data_dir))


def position_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find positions that have valid coordinates but are impossibly far from the float's track.

    These outliers pass range checks but assign a profile to the wrong cell in every map. Runs of
    up to five consecutive outliers are detected.
    """
    return tracks.find_position_jumps(read_records(spark, data_dir))


def drift_currents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the mean current in each five-degree grid cell from float drift.

    A float spends most of a cycle submerged, so this is the current at its parking depth.
    """
    return tracks.estimate_currents(read_records(spark, data_dir))


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each float's track to the points needed to plot it.

    Every dropped fix lies within 0.25 degrees of the simplified line. Longitudes are unwrapped
    across the date line.
    """
    return tracks.simplify_tracks(read_records(spark, data_dir))


def nearby_profile_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of profiles from different floats within 50 km and ten days of each other.

    Used to cross-check sensors. Each pair appears once, with both salinities at 500 decibar.
    """
    return proximity.find_encounters(read_records(spark, data_dir))


def nearest_other_float(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each profile's nearest neighbour from another float within ten days.

    The search radius is unbounded, so large distances indicate sparse coverage.
    """
    return nearest.find_nearest_neighbours(read_records(spark, data_dir))


def float_encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group floats into the connected components of their encounter graph.

    Sensors within a group can be cross-calibrated. The group ID is the minimum platform number
    in the group.
    """
    return proximity.find_encounter_groups(read_records(spark, data_dir))


def gridded_climatology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean temperature and salinity by grid cell, calendar month and standard pressure.

    Cells are five degrees wide, all years are pooled, and profiles are weighted equally.
    """
    return maps.climatology(read_records(spark, data_dir))


def surface_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute surface temperature anomalies relative to other floats in the same area and season.

    A float's own profiles are excluded from its baseline so that a faulty sensor cannot mask its
    own bias.
    """
    return maps.anomalies(read_records(spark, data_dir))


def grid_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly surface temperature grids, filling gaps from the sampled cells.

    Values propagate up to eight one-degree cells. `first_round` is a cell's distance in steps from
    a sampled cell.
    """
    return maps.gap_filled(read_records(spark, data_dir))


def map_tile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the profiles and floats per web map tile at each zoom level.

    Provides the data for a zoomable density map, from zoom 0 to 10.
    """
    return maps.tile_counts(read_records(spark, data_dir))


def map_sample(
    spark: SparkSession, data_dir: str, *, size: int = 10, seed: int = 1
) -> DataFrame:
    """Draw a reproducible random sample of profiles, stratified by grid cell.

    Prevents dense areas from dominating a plot. The same seed selects the same profiles.
    """
    return maps.sample(read_records(spark, data_dir), size, seed)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct profile and float counts per grid cell and year, with totals.

    Runs directly on the uncompacted store. The estimates have a standard error below one percent.
    """
    return maps.coverage(read_records(spark, data_dir))


def temperature_salinity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin all measured levels by temperature and salinity to identify water masses.

    Bins are 0.5 degrees by 0.125 salinity units.
    """
    return maps.water_mass_histogram(read_records(spark, data_dir))


def approx_level_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate temperature and salinity quantiles by latitude and depth.

    Intended for colour scales and plausibility limits. Counts, minima and maxima are exact; the
    three quantiles are approximate.
    """
    return maps.level_quantiles(read_records(spark, data_dir))
