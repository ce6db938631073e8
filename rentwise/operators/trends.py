"""Rents compared over time, between sources and around stations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, CleaningRules
from ..functions.dates import utc_month
from ..functions.geo import EARTH_RADIUS_KM, haversine_km
from ..functions.text import tidy_locality
from ..sources.lookups import broadcast_if_small
from .cleaning import derive_unit_price, filter_area, filter_price, filter_unit_price
from .medians import exact_medians


def priced_per_sqft(offers: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    """Offers inside the price, area and unit-price bands, with rent per sq ft and tidy localities."""
    banded = filter_unit_price(derive_unit_price(filter_area(filter_price(offers, rules), rules), rules), rules)
    return banded.withColumn("locality", tidy_locality(F.col("locality"))).filter(F.col("locality").isNotNull())


def monthly_rent_trend(raw: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    """Median rent per sq ft by city, locality and UTC month, and its change from the month before.

    A URL counts once a month, by its latest sighting; copies of a row change nothing.
    """
    rows = priced_per_sqft(raw.select("url", "seq", "scraped_at", "city", "locality", "price", "area_sqft"), rules)
    month = utc_month(F.col("scraped_at"))
    latest = (
        rows.groupBy("url", month.alias("month"))
        .agg(F.max_by(F.struct("city", "locality", "rent_per_sqft"), F.struct("scraped_at", "seq")).alias("_r"))
        .select("month", "_r.*")
    )
    months = exact_medians(latest, ["city", "locality", "month"], ["rent_per_sqft"])
    before = months.select("city", "locality", F.add_months("month", 1).alias("month"), F.col("rent_per_sqft").alias("_before"))
    return months.join(before, ["city", "locality", "month"], "left").select(
        "city", "locality", "month",
        F.col("n_rent_per_sqft").alias("n_listings"),
        F.col("rent_per_sqft").alias("median_rent_per_sqft"),
        (F.col("rent_per_sqft") - F.col("_before")).alias("change_from_prev_month"),
    )


def compare_sources(scraped: DataFrame, partner: DataFrame) -> DataFrame:
    """Listings and median rent per sq ft of each city and locality in two sources, and the gap in percent."""
    none = F.lit(None).cast("double")
    both = scraped.select("city", "locality", F.col("rent_per_sqft").alias("scraped"), none.alias("partner")).union(
        partner.select("city", "locality", none, "rent_per_sqft")
    )
    found = exact_medians(both.filter(F.col("locality").isNotNull()), ["city", "locality"], ["scraped", "partner"])
    return found.select(
        "city", "locality", "n_scraped", "n_partner",
        F.col("scraped").alias("median_scraped"), F.col("partner").alias("median_partner"),
        (100 * (F.col("partner") - F.col("scraped")) / F.col("scraped")).alias("gap_pct"),
    )


def _cube(lat: Column, lng: Column, side_km: float) -> list[Column]:
    """The cube of the given side, in a grid through the Earth, that holds a point of its surface."""
    phi, lam = F.radians(lat), F.radians(lng)
    axes = (F.cos(phi) * F.cos(lam), F.cos(phi) * F.sin(lam), F.sin(phi))
    return [F.floor(a * (EARTH_RADIUS_KM / side_km)) for a in axes]


def station_catchments(stations: DataFrame, listings: DataFrame, radius_km: float = 1.0) -> DataFrame:
    """Listings within ``radius_km`` of each station and their median rent per sq ft.

    Points that near lie in the same or in adjoining cubes of a grid of that
    size, anywhere on Earth; only those are compared.
    """
    side = radius_km * 1.001
    x, y, z = _cube(F.col("s_lat"), F.col("s_lng"), side)
    around = broadcast_if_small(
        stations.select("pos", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
        .select("*", F.explode(F.sequence(x - 1, x + 1)).alias("x"))
        .select("*", F.explode(F.sequence(y - 1, y + 1)).alias("y"))
        .select("*", F.explode(F.sequence(z - 1, z + 1)).alias("z"))
    )
    places = listings.filter("lat is not null and lng is not null")
    cubes = [c.alias(n) for c, n in zip(_cube(F.col("lat"), F.col("lng"), side), "xyz")]
    near = places.select("lat", "lng", "rent_per_sqft", *cubes).join(around, ["x", "y", "z"])
    near = near.filter(haversine_km(F.col("lat"), F.col("lng"), F.col("s_lat"), F.col("s_lng")) <= radius_km)
    found = exact_medians(near, ["pos"], ["rent_per_sqft"])
    return stations.select("pos", "city_slug", "name", "lat", "lng").join(found, "pos", "left").select(
        "pos", "city_slug", "name", "lat", "lng",
        F.coalesce("n_rent_per_sqft", F.lit(0)).alias("n_listings"),
        F.col("rent_per_sqft").alias("median_rent_per_sqft"),
    )
