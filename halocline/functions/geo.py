"""Geospatial expressions on a spherical Earth: validation, distances, grid cells and map tiles."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    atan2,
    col,
    cos,
    floor,
    greatest,
    least,
    lit,
    pmod,
    radians,
    sin,
    sqrt,
    tan,
    when,
)

EARTH_RADIUS_KM = 6371.0
HALF_CIRCUMFERENCE_KM = math.pi * EARTH_RADIUS_KM
_MERCATOR_LATITUDE_LIMIT = 85.0


def is_valid_position(latitude: Column, longitude: Column) -> Column:
    """Check that latitude and longitude are in range. Fill values and NaN are invalid."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def unit_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert a position to an (x, y, z) unit vector, avoiding date line and pole edge cases."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)


def vector_length(vector: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a vector."""
    first, *rest = (component * component for component in vector)
    return sqrt(sum(rest, first))


def great_circle_distance_km(start: Sequence[Column], end: Sequence[Column]) -> Column:
    """Return the great-circle distance between two unit vectors.

    Numerically stable for all distances, from coincident to antipodal points.
    """
    diff_norm = vector_length([a - b for a, b in zip(start, end)])
    sum_norm = vector_length([a + b for a, b in zip(start, end)])
    return atan2(diff_norm, sum_norm) * (2 * EARTH_RADIUS_KM)


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two positions."""
    return great_circle_distance_km(
        unit_vector(lat_a, lon_a), unit_vector(lat_b, lon_b)
    )


def chord_length(arc_length_km: float) -> float:
    """Convert a great-circle distance in km to a chord length on the unit sphere."""
    return 2 * math.sin(
        min(arc_length_km, HALF_CIRCUMFERENCE_KM) / (2 * EARTH_RADIUS_KM)
    )


def wrap_longitude(longitude: Column) -> Column:
    """Normalise a longitude to [-180, 180)."""
    return pmod(longitude + 180, lit(360)) - 180


def cell_latitude(latitude: Column, degrees: int) -> Column:
    """Return the southern edge of a valid latitude's grid cell. 90 maps to the northernmost row."""
    return least(floor(latitude / degrees) * degrees, lit(90 - degrees)).cast("int")


def cell_longitude(longitude: Column, degrees: int) -> Column:
    """Return the western edge of a valid longitude's grid cell, treating 180 as -180."""
    return wrap_longitude(floor(longitude / degrees) * degrees).cast("int")


def map_cell(degrees: int) -> dict[str, Column]:
    """Derive `cell_lat` and `cell_lon` from the `latitude` and `longitude` columns."""
    return {
        "cell_lat": cell_latitude(col("latitude"), degrees),
        "cell_lon": cell_longitude(col("longitude"), degrees),
    }


def tile_x(longitude: Column, zoom: int) -> Column:
    """Return the Web Mercator tile x index for a valid longitude."""
    lon_offset = when(longitude == 180, 0.0).otherwise(longitude + 180)
    return floor(lon_offset / 360 * 2**zoom).cast("int")


def tile_y(latitude: Column, zoom: int) -> Column:
    """Return the Web Mercator tile y index for a valid latitude."""
    lat_limit = lit(_MERCATOR_LATITUDE_LIMIT)
    lat_rad = radians(greatest(-lat_limit, least(lat_limit, latitude)))
    return floor((1 - asinh(tan(lat_rad)) / math.pi) / 2 * 2**zoom).cast("int")
