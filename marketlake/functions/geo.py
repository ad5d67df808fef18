"""Validation and distance expressions for coordinates in degrees."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlake.functions.text import as_column

EARTH_RADIUS_KM = 6371


def is_valid_coordinate(lat: Column | str, lng: Column | str) -> Column:
    return as_column(lat).between(-90, 90) & as_column(lng).between(-180, 180)


def great_circle_km(
    lat_a: Column | str, lng_a: Column | str, lat_b: Column | str, lng_b: Column | str
) -> Column:
    """Compute the great-circle distance in km using the haversine formula (spherical Earth)."""
    lat_a, lng_a, lat_b, lng_b = (
        F.radians(angle) for angle in (lat_a, lng_a, lat_b, lng_b)
    )
    sin_half_dlat = F.sin((lat_b - lat_a) / 2)
    sin_half_dlng = F.sin((lng_b - lng_a) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(lat_a) * F.cos(lat_b) * sin_half_dlng * sin_half_dlng
    )
    # Clamp to 1: floating-point error can push the value just above it for antipodal points.
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(haversine)))
    )
