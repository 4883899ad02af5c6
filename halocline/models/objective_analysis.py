"""Monthly maps with error estimates, using optimal interpolation (Bretherton et al., 1976).

1. Average profiles by month and grid cell. This bounds the size of every downstream group by
   the grid size, regardless of the number of profiles per cell.
2. Fit and subtract a smooth background field that depends on latitude and season.
3. Estimate the covariance of the resulting anomalies by distance and fit a Gaussian to it.
4. Solve each map tile independently, using the cells within the search radius.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    asin,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    cos,
    count,
    degrees,
    exp,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    month,
    pandas_udf,
    radians,
    sequence,
    sin,
    struct,
    transform,
    try_divide,
    when,
    year,
)

from halocline.functions import geo
from halocline.functions.geo import EARTH_RADIUS_KM
from halocline.models import least_squares
from halocline.operators import interpolation, levels, profiles
from halocline.operators.maps import CELL
from halocline.workspace import materialize

CELL_DEGREES, RADIUS_KM = 3, 1000.0

_FIELD_KEYS = ["variable", "pres"]
_MAP_KEYS = [*_FIELD_KEYS, "year", "month"]
_TILE_KEYS = ["tile_lat", "tile_lon"]

_TILE_DEGREES = 30
_DISTANCE_BINS = 12
_BACKGROUND_RIDGE = 0.005
# Minimum fraction of variance attributed to noise. Also keeps the linear systems well conditioned.
_MIN_NOISE_SHARE = 0.02

_ColumnArrays = dict[str, np.ndarray]


def analyse(
    records_df: DataFrame,
    pressures: Sequence[int] = interpolation.STANDARD_PRESSURES,
    cell_degrees: int = CELL_DEGREES,
    radius_km: float = RADIUS_KM,
) -> DataFrame:
    """Return one row per variable, pressure, month and cell within `radius_km` of a sampled cell.

    `value` is the estimate at the cell centre and `error` is its standard error. `n_profiles`
    counts the profiles in the cell, `scale_km` is the fitted correlation length, and `background`
    is the prediction from latitude and season alone.
    """
    if _TILE_DEGREES % cell_degrees:
        raise ValueError(f"The cell size must divide {_TILE_DEGREES} degrees.")
    cell_means_df = materialize(
        _compute_cell_means(records_df, pressures, cell_degrees)
    )
    features = _background_features(col("latitude"))
    fit = least_squares.linear_fit(features, col("value"), _BACKGROUND_RIDGE)
    # Broadcast the background and covariance tables: each has one row per variable and pressure.
    backgrounds_df = broadcast(
        materialize(cell_means_df.groupBy(*_FIELD_KEYS).agg(fit.alias("fit")))
    )
    anomaly = col("value") - least_squares.predict_linear(col("fit"), features)
    anomalies_df = (
        cell_means_df.join(backgrounds_df, _FIELD_KEYS)
        .withColumn("anomaly", anomaly)
        .drop("fit")
    )

    tiles_df = materialize(_group_into_tiles(anomalies_df, radius_km))
    covariances_df = broadcast(materialize(_fit_covariances(tiles_df, radius_km)))
    estimates_df = _apply_per_tile(
        tiles_df.join(covariances_df, _FIELD_KEYS),
        lambda tile: _solve_tile(tile, cell_degrees, radius_km),
        kept=[*_MAP_KEYS, "scale_km"],
        returns={
            "cell_lat": "int",
            "cell_lon": "int",
            "anomaly": "double",
            "error": "double",
        },
    )
    with_counts_df = estimates_df.join(
        cell_means_df.select(*_MAP_KEYS, *CELL, "n_profiles"),
        [*_MAP_KEYS, *CELL],
        "left",
    )
    centre_features = _background_features(col("cell_lat") + cell_degrees / 2)
    background = least_squares.predict_linear(col("fit"), centre_features).alias(
        "background"
    )
    value = (background + col("anomaly")).alias("value")
    grid_df = with_counts_df.fillna({"n_profiles": 0}).join(backgrounds_df, _FIELD_KEYS)
    return grid_df.select(
        *_MAP_KEYS, *CELL, value, "error", "n_profiles", "scale_km", background
    )


def _compute_cell_means(
    records_df: DataFrame, pressures: Sequence[int], cell_degrees: int
) -> DataFrame:
    observed_date = profiles.observed_on()
    fixes_df = profiles.get_fixes(records_df, *levels.QUANTITIES).withColumns(
        {
            "year": year(observed_date),
            "month": month(observed_date),
            **geo.map_cell(cell_degrees),
        }
    )
    id_cols = ["pres", "year", "month", *CELL, "latitude", "longitude"]
    interpolated_df = interpolation.to_pressures(fixes_df, pressures)
    unpivoted_df = interpolated_df.unpivot(
        id_cols, ["temp", "psal"], "variable", "value"
    )
    return (
        unpivoted_df.dropna(subset="value")
        .groupBy(*_MAP_KEYS, *CELL)
        .agg(
            avg("latitude").alias("latitude"),
            avg(geo.wrap_longitude(col("longitude"))).alias("longitude"),
            avg("value").alias("value"),
            count("*").alias("n_profiles"),
        )
    )


def _background_features(latitude: Column) -> list[Column]:
    lat_rad = radians(latitude)
    annual_phase = col("month") * (math.pi / 6)
    lat_harmonics = [cos(lat_rad * wavenumber) for wavenumber in (2, 4, 6)]
    return [
        *lat_harmonics,
        sin(lat_rad),
        sin(lat_rad) * sin(annual_phase),
        sin(lat_rad) * cos(annual_phase),
    ]


def _group_into_tiles(cells_df: DataFrame, radius_km: float) -> DataFrame:
    """Return one row per map and tile, with arrays of sampled cells that may be within the radius."""
    radius_rad = radius_km / EARTH_RADIUS_KM
    latitude = col("latitude")
    longitude = col("longitude")
    lat_buffer = math.degrees(radius_rad)
    lon_buffer = when(F.abs(latitude) + lat_buffer >= 90, 180.0).otherwise(
        degrees(asin(math.sin(radius_rad) / cos(radians(latitude))))
    )

    def get_tile_edges(centre: Column, half_width: Column | float) -> Column:
        first, last = (
            floor((centre + sign * half_width) / _TILE_DEGREES) for sign in (-1, 1)
        )
        return sequence(first * _TILE_DEGREES, last * _TILE_DEGREES, lit(_TILE_DEGREES))

    western_edges = array_distinct(
        transform(get_tile_edges(longitude, lon_buffer), geo.wrap_longitude)
    )
    lat_offset, lon_offset = (
        col(cell) - col(tile) for cell, tile in zip(CELL, _TILE_KEYS)
    )
    is_in_tile = lat_offset.between(0, _TILE_DEGREES - 1) & lon_offset.between(
        0, _TILE_DEGREES - 1
    )
    sample = struct("latitude", "longitude", "anomaly", is_in_tile.alias("inside"))
    return (
        cells_df.withColumn("tile_lat", explode(get_tile_edges(latitude, lat_buffer)))
        .where(col("tile_lat").between(-90, 89))
        .withColumn("tile_lon", explode(western_edges))
        # Tiles are small but compute-heavy, so AQE must not coalesce their partitions by size.
        .repartition(
            cells_df.sparkSession.sparkContext.defaultParallelism,
            *_MAP_KEYS,
            *_TILE_KEYS,
        )
        .groupBy(*_MAP_KEYS, *_TILE_KEYS)
        .agg(collect_list(sample).alias("at"))
        .select(
            *_MAP_KEYS,
            *_TILE_KEYS,
            "at.latitude",
            "at.longitude",
            "at.anomaly",
            "at.inside",
        )
    )


def _apply_per_tile(
    tiles_df: DataFrame,
    func: Callable[[tuple], _ColumnArrays],
    kept: list[str],
    returns: dict[str, str],
) -> DataFrame:
    """Apply `func` to each tile and explode its output into rows, preceded by the `kept` columns."""

    @pandas_udf(
        ", ".join(f"{name} array<{data_type}>" for name, data_type in returns.items())
    )
    def process_batch(batch: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(map(func, batch.itertuples()))

    results_df = tiles_df.select(
        *kept, process_batch(struct("*")).alias("result")
    ).select(*kept, "result.*")
    return results_df.select(*kept, inline(arrays_zip(*returns)))


def _fit_covariances(tiles_df: DataFrame, radius_km: float) -> DataFrame:
    """Estimate each field's total `variance`, its correlated fraction `signal`, and `scale_km`."""
    products_df = _apply_per_tile(
        tiles_df,
        lambda tile: _binned_products(tile, radius_km),
        kept=_FIELD_KEYS,
        returns={"distance": "double", "n": "bigint", "product": "double"},
    )
    bins_df = products_df.groupBy(*_FIELD_KEYS, "distance").agg(
        F.sum("n").alias("n"), F.sum("product").alias("product")
    )
    # The optimal amplitude for a given scale has a closed form, so only the scale is grid-searched.
    scales = lit(np.geomspace(radius_km / 20, radius_km * 2, 24).tolist())
    distance = col("distance")
    n = col("n")
    product = col("product")
    kernel = when(distance > 0, exp(-((distance / col("scale_km")) ** 2) / 2))
    inner_product = greatest(F.sum(kernel * product), lit(0.0))
    squared_norm = F.sum(kernel * kernel * n)
    variance = F.sum(when(distance == 0, product)) / F.sum(when(distance == 0, n))
    uncapped_amplitude = coalesce(try_divide(inner_product, squared_norm), lit(0.0))
    amplitude = least(uncapped_amplitude, variance * (1 - _MIN_NOISE_SHARE))
    candidates_df = (
        bins_df.withColumn("scale_km", explode(scales))
        .groupBy(*_FIELD_KEYS, "scale_km")
        .agg(
            variance.alias("variance"),
            coalesce(try_divide(amplitude, variance), lit(0.0)).alias("signal"),
            (amplitude * (2 * inner_product - amplitude * squared_norm)).alias(
                "explained"
            ),
        )
    )
    best_fit = F.max(struct("explained", "scale_km", "variance", "signal"))
    best_fits_df = candidates_df.groupBy(*_FIELD_KEYS).agg(best_fit.alias("choice"))
    return best_fits_df.select(*_FIELD_KEYS, "choice.*").drop("explained")


def _binned_products(tile: tuple, radius_km: float) -> _ColumnArrays:
    """Sum products of in-tile and neighbouring anomalies by distance bin; bin 0 holds the squares."""
    in_tile_idx = np.flatnonzero(tile.inside)
    distances = _chord_distances(
        tile.latitude[in_tile_idx],
        tile.longitude[in_tile_idx],
        tile.latitude,
        tile.longitude,
    )
    bins = 1 + (distances * (_DISTANCE_BINS / radius_km)).astype(int)
    bins[np.arange(len(in_tile_idx)), in_tile_idx] = 0
    within_radius = bins <= _DISTANCE_BINS
    n_bins = _DISTANCE_BINS + 1
    products = np.outer(tile.anomaly[in_tile_idx], tile.anomaly)
    return {
        "distance": (np.arange(n_bins) - 0.5).clip(min=0)
        * (radius_km / _DISTANCE_BINS),
        "n": np.bincount(bins[within_radius], minlength=n_bins),
        "product": np.bincount(
            bins[within_radius], products[within_radius], n_bins
        ).astype(float),
    }


def _solve_tile(tile: tuple, cell_degrees: int, radius_km: float) -> _ColumnArrays:
    """Estimate the anomaly and its error for each tile cell that has samples within `radius_km`."""
    cells_per_side = _TILE_DEGREES // cell_degrees
    rows, columns = np.divmod(
        np.arange(cells_per_side * cells_per_side, dtype=np.int32), cells_per_side
    )
    cell_lat = tile.tile_lat + rows * cell_degrees
    cell_lon = tile.tile_lon + columns * cell_degrees
    sample_coords = tile.latitude, tile.longitude
    cell_distances = _chord_distances(
        cell_lat + cell_degrees / 2, cell_lon + cell_degrees / 2, *sample_coords
    )
    within_radius = cell_distances.min(axis=1) <= radius_km

    def correlation(distances: np.ndarray) -> np.ndarray:
        return tile.signal * np.exp(-((distances / tile.scale_km) ** 2) / 2)

    sample_corr = correlation(_chord_distances(*sample_coords, *sample_coords))
    cross_corr = correlation(cell_distances[within_radius])
    np.fill_diagonal(sample_corr, 1.0)
    weights = np.linalg.solve(sample_corr, cross_corr.T).T
    unexplained_fraction = (1 - (weights * cross_corr).sum(axis=1)).clip(min=0)
    return {
        "cell_lat": cell_lat[within_radius],
        "cell_lon": cell_lon[within_radius],
        "anomaly": weights @ tile.anomaly,
        "error": np.sqrt(tile.variance * unexplained_fraction),
    }


def _chord_distances(
    lat_a: np.ndarray, lon_a: np.ndarray, lat_b: np.ndarray, lon_b: np.ndarray
) -> np.ndarray:
    """Return pairwise chord distances, for which a Gaussian is a valid covariance on the sphere."""
    lat_a_rad = np.radians(lat_a)[:, None]
    lat_b_rad = np.radians(lat_b)
    delta_lon = np.radians(lon_a[:, None] - lon_b)
    cosine = np.sin(lat_a_rad) * np.sin(lat_b_rad) + np.cos(lat_a_rad) * np.cos(
        lat_b_rad
    ) * np.cos(delta_lon)
    return EARTH_RADIUS_KM * np.sqrt((2 - 2 * cosine).clip(min=0))
