"""Scoring of listings with a persisted rent model."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.numeric import round_half_even
from ..functions.text import tidy_furnishing, tidy_locality
from ..sources.lookups import broadcast_if_small
from .cleaning import inferred_bhk
from .model import fit_from_model_table
from .pricing import verdict
from .spatial import nearest_station_km


def score_listings(
    listings: DataFrame,
    model_rows: list,
    localities: DataFrame,
    stations: DataFrame,
    settings: Settings = DEFAULT,
) -> DataFrame:
    """Fair rent and verdict for any listings with a persisted model.

    Features are built as for training: labels tidied, log area, the floor
    flag and the station distance; the locality's median rent per sq ft
    stands in for the leave-one-out median; missing bedrooms are inferred from
    the area as in cleaning; every remaining gap takes the
    model's saved fill, and an unknown category level adds nothing.  The
    model table is small (one row per feature), so it becomes literals in
    one column expression.
    """
    rules = settings.model
    fit, fills = fit_from_model_table(model_rows, rules.numeric_features, rules.categorical_features)
    tiers = broadcast_if_small(localities.select(
        "locality", F.col("tier").alias("_tier"), F.col("median_rent_per_sqft").alias("_loc_rps")
    ))
    df = listings.select(
        "url", "price", "area_sqft", "bhk", "floor", "lat", "lng",
        tidy_furnishing(F.col("furnishing")).alias("furnishing"),
        tidy_locality(F.col("locality")).alias("locality"),
    )
    df = nearest_station_km(df, stations, decimals=settings.cleaning.distance_decimals, limits=settings.limits)
    df = df.join(tiers, "locality", "left")
    raw = {
        "log_area": F.log1p(F.col("area_sqft")),
        "bhk": F.coalesce("bhk", inferred_bhk(F.col("area_sqft"), settings.cleaning)).cast("double"),
        "floor": F.col("floor").cast("double"),
        "floor_missing": F.col("floor").isNull().cast("double"),
        "metro_km": F.col("metro_km").cast("double"),
        "median_rps_loo": F.col("_loc_rps").cast("double"),
    }
    feats = df.select(
        "url",
        "price",
        *[F.coalesce(raw[c], F.lit(fills[c]).cast("double")).alias(c) for c in rules.numeric_features],
        F.coalesce(F.col("furnishing"), F.lit(rules.unknown_level)).alias("furnishing"),
        F.coalesce(F.col("_tier"), F.lit(rules.unknown_level)).alias("tier"),
    )
    fair = round_half_even(F.expm1(fit.predict()), 0).cast("bigint")
    scored = feats.select("url", "price", fair.alias("fair_rent"))
    pct = F.when(
        F.col("price").isNotNull() & (F.col("price") != 0),
        round_half_even((F.col("price") - F.col("fair_rent")) / F.col("price") * 100, 1),
    )
    return scored.select(
        "url", "price", "fair_rent", pct.alias("pct_error"), verdict(pct, rules.verdict_pct).alias("pricing_flag")
    )
