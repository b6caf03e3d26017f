"""Geospatial column expressions. Coordinates are in degrees and distances in kilometres."""

import math

from pyspark.sql import Column
from pyspark.sql.functions import asin, cos, hypot, radians, sin, sqrt, when

EARTH_RADIUS_KM = 6371.0

# Origin (the country's centre) and scale of the equirectangular projection.
CENTRE_LATITUDE = 53.5
CENTRE_LONGITUDE = -1.5
KM_PER_DEGREE = 111


def has_valid_coordinates(latitude: Column, longitude: Column) -> Column:
    """Check that both coordinates are non-null and in range. Never returns null."""
    in_range = latitude.between(-90, 90) & longitude.between(-180, 180)
    return latitude.isNotNull() & longitude.isNotNull() & in_range


def great_circle_km(
    lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column
) -> Column:
    """Compute the great-circle distance between two points using the haversine formula."""
    sin_half_dlat = sin(radians(lat_b - lat_a) / 2)
    sin_half_dlon = sin(radians(lon_b - lon_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + cos(radians(lat_a)) * cos(radians(lat_b)) * sin_half_dlon * sin_half_dlon
    )
    return (
        2 * EARTH_RADIUS_KM * asin(sqrt(when(haversine > 1, 1.0).otherwise(haversine)))
    )


def km_from_centre(latitude: Column, longitude: Column) -> Column:
    """Approximate the distance from the country's centre using an equirectangular projection."""
    km_per_degree_lon = KM_PER_DEGREE * math.cos(math.radians(CENTRE_LATITUDE))
    return hypot(
        (latitude - CENTRE_LATITUDE) * KM_PER_DEGREE,
        (longitude - CENTRE_LONGITUDE) * km_per_degree_lon,
    )


def unit_vector(latitude: Column, longitude: Column) -> tuple[Column, Column, Column]:
    """Convert to x, y, z on the unit sphere, avoiding special cases at the poles and antimeridian."""
    lat_rad = radians(latitude)
    lon_rad = radians(longitude)
    return cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
