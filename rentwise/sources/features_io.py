"""Feature files per city: stations as JSON, lines and wards as GeoJSON features."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def station_features(stations: DataFrame) -> DataFrame:
    return stations.select("city_slug", "name", "lat", "lng", "lines", "is_interchange")


def line_features(lines: DataFrame) -> DataFrame:
    """One GeoJSON LineString Feature per route line."""
    return lines.select(
        "city_slug",
        F.lit("Feature").alias("type"),
        F.struct("ref", "name", "color", "status", "open_year").alias("properties"),
        F.struct(F.lit("LineString").alias("type"), F.col("coordinates")).alias("geometry"),
    )


def ward_features(wards: DataFrame) -> DataFrame:
    """One GeoJSON Feature per annotated ward; the polygon text is kept as given."""
    return wards.select(
        "city_slug",
        F.lit("Feature").alias("type"),
        F.struct("code", "flood_risk", "flood_color", "flood_label", "ward_label", "flood_notes").alias("properties"),
        F.col("geometry").alias("geometry_json"),
    )


def write_by_city(df: DataFrame, path: str) -> None:
    """Overwrite ``path`` with one JSON-lines folder per city (``city_slug=<slug>``)."""
    df.write.mode("overwrite").partitionBy("city_slug").json(path)
