"""Typing of the all-text partner listings feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import decimal_number, empty_to_null, furnish_label, parse_area, parse_bhk, parse_floor, parse_price


def normalize_listing_text(texts: DataFrame, key: str = "text_id") -> DataFrame:
    """Read price and unit, bedrooms, area, floor and total floors, furnishing from free text."""
    price, unit = parse_price(F.col("price"))
    floor, total = parse_floor(F.col("floor"))
    return texts.select(
        key,
        price.alias("price"),
        unit.alias("price_unit"),
        parse_bhk(F.col("bhk")).alias("bhk"),
        parse_area(F.col("area_sqft")).alias("area_sqft"),
        floor.alias("floor"),
        total.alias("total_floors"),
        furnish_label(F.col("furnishing")).alias("furnishing"),
    )


def _truncated(col, typ: str):
    """A decimal text truncated toward zero when it is a valid number, else null."""
    as_double = decimal_number(col)
    ok = F.abs(as_double) < F.lit(9.2e18)
    return F.when(ok, as_double.try_cast(typ))


def load_typed_listings(texts: DataFrame, key: str = "text_id") -> DataFrame:
    """Staged text to typed columns: blanks to null, numbers cast, True/False to booleans."""
    def num(c):
        return decimal_number(F.col(c))

    return texts.select(
        key,
        empty_to_null(F.col("url")).alias("url"),
        empty_to_null(F.col("locality")).alias("locality"),
        empty_to_null(F.col("city")).alias("city"),
        _truncated(F.col("bhk"), "int").alias("bhk"),
        _truncated(F.col("price"), "bigint").alias("price"),
        num("area_sqft").alias("area_sqft"),
        num("floor").alias("floor"),
        empty_to_null(F.col("furnishing")).alias("furnishing"),
        num("lat").alias("lat"),
        num("lng").alias("lng"),
        F.when(F.col("location_exact") == "True", F.lit(True))
        .when(F.col("location_exact") == "False", F.lit(False))
        .alias("location_exact"),
    )


def partner_offers(texts: DataFrame) -> DataFrame:
    """City, locality, monthly rent and area of each partner listing, the first text of every URL.

    Staged numbers are taken as they are and free text is parsed; sale prices are left out.
    """
    fields = F.struct("city", "locality", "price", "area_sqft")
    first = texts.groupBy("url").agg(F.min_by(fields, F.col("text_id")).alias("_t")).select("_t.*")
    price, unit = parse_price(F.col("price"))
    return first.filter(~unit.eqNullSafe("total")).select(
        "city",
        "locality",
        F.coalesce(_truncated(F.col("price"), "bigint"), price.cast("bigint")).alias("price"),
        F.coalesce(decimal_number(F.col("area_sqft")), parse_area(F.col("area_sqft"))).alias("area_sqft"),
    )
