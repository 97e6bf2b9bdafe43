"""Distances and grid cells on a spherical Earth."""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def distance_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Return the great-circle distance between two points given in degrees."""

    def haversine(degrees: Column) -> Column:
        return F.sin(F.radians(degrees) / 2) ** 2

    cos_lat_product = F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    half_chord = F.sqrt(
        haversine(lat_b - lat_a) + cos_lat_product * haversine(lon_b - lon_a)
    )
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))


def grid_cell(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """Return the cubic grid cell, ``2 * radius_km`` wide, that contains a point.

    The grid uses 3D Cartesian coordinates rather than a map projection, so the poles and the
    antimeridian need no special handling.
    """
    return F.array(
        *(F.floor(coord) for coord in _grid_position(latitude, longitude, radius_km))
    )


def neighbouring_cells(latitude: Column, longitude: Column, radius_km: float) -> Column:
    """Return the eight ``grid_cell`` values that cover all points within ``radius_km``."""
    corner = [
        F.floor(coord - 0.5) for coord in _grid_position(latitude, longitude, radius_km)
    ]
    cells = product(*((low, low + 1) for low in corner))
    return F.array(*(F.array(*cell) for cell in cells))


def _grid_position(
    latitude: Column, longitude: Column, radius_km: float
) -> list[Column]:
    lat = F.radians(latitude)
    lon = F.radians(longitude)
    unit_vector = (F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat))
    return [coord * (EARTH_RADIUS_KM / (2 * radius_km)) for coord in unit_vector]
