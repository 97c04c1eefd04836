"""Geospatial distance expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def great_circle_km(origin: Column, destination: Column) -> Column:
    """Return the haversine distance in km between two `(lat, lng)` structs in degrees, or null if either is null."""
    lat_from = F.radians(origin["lat"])
    lat_to = F.radians(destination["lat"])
    sin_half_dlat = F.sin((lat_to - lat_from) / 2)
    sin_half_dlng = F.sin(F.radians(destination["lng"] - origin["lng"]) / 2)
    haversine = (
        sin_half_dlat * sin_half_dlat
        + F.cos(lat_from) * F.cos(lat_to) * sin_half_dlng * sin_half_dlng
    )
    clamped = F.when(haversine > 1, 1.0).when(haversine < 0, 0.0).otherwise(haversine)
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(clamped))
