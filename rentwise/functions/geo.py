"""Great-circle distance as a column expression."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0


def _versine(degrees: Column) -> Column:
    """1 - cos, written so that small angles keep their precision."""
    return 2 * F.pow(F.sin(F.radians(degrees / 2)), 2)


def haversine_km(lat1: Column, lng1: Column, lat2: Column, lng2: Column) -> Column:
    """Distance in kilometres on a sphere of radius 6371.0 km, through the versine of the angle between the points."""
    parallels = F.cos(F.radians(lat1)) * F.cos(F.radians(lat2))
    apart = _versine(lat2 - lat1) + parallels * _versine(lng2 - lng1)
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(apart / 2), F.lit(1.0)))
