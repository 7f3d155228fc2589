"""Geospatial helpers for distances, bounding boxes and grids."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    atan2,
    col,
    cos,
    flatten,
    floor,
    least,
    lit,
    pmod,
    radians,
    sequence,
    sin,
    sqrt,
    transform,
    when,
)

EARTH_RADIUS_KM = 6371.0088
TILE_DEGREES = 5


def distance_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column) -> Column:
    """Return the haversine great-circle distance, or null if any coordinate is null."""
    sin_half_dlat = sin(radians(lat2 - lat1) / 2)
    sin_half_dlon = sin(radians(lon2 - lon1) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat1)) * cos(radians(lat2)) * sin_half_dlon * sin_half_dlon
    )
    return 2 * EARTH_RADIUS_KM * atan2(sqrt(haversine), sqrt(F.abs(1 - haversine)))


def chord_length(km: float) -> float:
    """Convert a great-circle distance on Earth to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def unit_vector(latitude: Column, longitude: Column) -> dict[str, Column]:
    """Convert a point to Cartesian ``x``, ``y`` and ``z``, which are continuous at the antimeridian and poles."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return {
        "x": cos(lat_rad) * cos(lon_rad),
        "y": cos(lat_rad) * sin(lon_rad),
        "z": sin(lat_rad),
    }


def wrap_longitude(degrees: Column) -> Column:
    """Wrap a longitude or longitude delta into [-180, 180). Values already in range are returned unchanged."""
    return when((degrees >= -180) & (degrees < 180), degrees).otherwise(
        pmod(degrees + 180, 360.0) - 180
    )


def clamp(value: Column, low: float, high: float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def is_valid_coordinate(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are in range, without wrapping. NaN is invalid."""
    return latitude.between(-90, 90) & longitude.between(-180, 180)


def in_bounding_box(
    latitude: Column,
    longitude: Column,
    south: Column,
    north: Column,
    west: Column,
    east: Column,
) -> Column:
    """Check whether a point is within inclusive bounds. A box with ``west > east`` crosses the antimeridian."""
    in_wrapped_range = (west > east) & ((longitude >= west) | (longitude <= east))
    return latitude.between(south, north) & (
        longitude.between(west, east) | in_wrapped_range
    )


def floor_to_grid(degrees: Column, size: int) -> Column:
    """Round a coordinate down to a multiple of ``size``."""
    return (floor(degrees / size) * size).cast("int")


def grid_cell(size: int) -> dict[str, Column]:
    """Return the south-west corner of a row's grid cell. Latitude 90 is in the top row; longitude 180 maps to -180."""
    longitude = col("longitude")
    return {
        "cell_lat": floor_to_grid(least(col("latitude"), lit(90 - size / 2)), size),
        "cell_lon": floor_to_grid(
            when(longitude == 180, -180.0).otherwise(longitude), size
        ),
    }


def _tile_index(degrees: Column, limit: int, size: int) -> Column:
    return floor((clamp(degrees, -limit, limit) + limit) / size).cast("int")


def _tiles_per_row(size: int) -> int:
    return 360 // size + 1


def tile_id(latitude: Column, longitude: Column, size: int = TILE_DEGREES) -> Column:
    """Return the id of the coarse tile containing a point, used as the join key between points and bounding boxes."""
    return _tile_index(latitude, 90, size) * _tiles_per_row(size) + _tile_index(
        longitude, 180, size
    )


def covering_tile_ids(
    south: Column, north: Column, west: Column, east: Column, size: int = TILE_DEGREES
) -> Column:
    """Return the distinct ids of the tiles that intersect a bounding box."""
    width = _tiles_per_row(size)
    first = _tile_index(west, 180, size)
    last = _tile_index(east, 180, size)
    last = when(west > east, least(last + width, first + width - 1)).otherwise(last)
    rows = sequence(_tile_index(south, 90, size), _tile_index(north, 90, size))
    columns = sequence(first, last)

    def get_row_tile_ids(row: Column) -> Column:
        return transform(columns, lambda column: row * width + column % width)

    return flatten(transform(rows, get_row_tile_ids))
