"""Cleaning of deduplicated raw listings, and its audit.

The steps run in a fixed order and the order changes results: price band,
area band, bedroom inference, floor median fill, label tidying, unit price,
unit-price band, station distance.  The floor median is therefore taken over
rows that the unit-price band later removes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, CleaningRules, ScaleLimits
from ..functions.numeric import round_half_even
from ..functions.text import tidy_furnishing, tidy_locality
from .spatial import nearest_station_km

# Column order of the cleaned listings table.
CLEAN_COLUMNS = [
    "seq", "scrape_page", "scraped_at", "source", "locality", "city", "bhk", "price", "price_unit",
    "area_sqft", "floor", "furnishing", "url", "scraped_locality", "lat", "lng", "location_exact",
    "floor_missing", "rent_per_sqft", "metro_km",
]
SPARSE_COLUMNS = ("deposit", "total_floors")


def in_band(col: Column, lo: float, hi: float) -> Column:
    """Inclusive band test; null is outside."""
    return F.coalesce(col.between(lo, hi), F.lit(False))


def drop_sparse(df: DataFrame, cols=SPARSE_COLUMNS) -> DataFrame:
    return df.drop(*cols)


def filter_price(df: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    return df.filter(in_band(F.col("price"), rules.price_min, rules.price_max))


def filter_area(df: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    return df.filter(in_band(F.col("area_sqft"), rules.area_min, rules.area_max))


def inferred_bhk(area: Column, rules: CleaningRules = DEFAULT.cleaning) -> Column:
    """Bedrooms from area: area / sqft-per-bedroom rounded half to even, clipped."""
    est = F.rint(area / F.lit(rules.sqft_per_bedroom))
    clipped = F.least(F.greatest(est, F.lit(float(rules.bhk_min))), F.lit(float(rules.bhk_max)))
    return F.when(area.isNotNull(), clipped.cast("int"))


def infer_bedrooms(df: DataFrame, rules: CleaningRules = DEFAULT.cleaning, flag_col: str | None = None) -> DataFrame:
    """Fill null ``bhk`` from area; observed values are kept even outside the clip range."""
    out = df
    if flag_col:
        out = out.withColumn(flag_col, F.col("bhk").isNull() & F.col("area_sqft").isNotNull())
    return out.withColumn("bhk", F.coalesce(F.col("bhk"), inferred_bhk(F.col("area_sqft"), rules)))


def impute_floor(df: DataFrame) -> DataFrame:
    """Flag missing floors and fill them with the exact median floor of ``df``.

    The median is one global aggregate (its buffer holds one counter per
    distinct floor value) joined back as a one-row broadcast.
    """
    med = df.agg(F.median("floor").alias("_floor_fill"))
    return (
        df.crossJoin(F.broadcast(med))
        .withColumn("floor_missing", F.col("floor").isNull().cast("int"))
        .withColumn("floor", F.coalesce(F.col("floor"), F.col("_floor_fill")))
        .drop("_floor_fill")
    )


def normalize_labels(df: DataFrame) -> DataFrame:
    """Strip and lower-case furnishing; strip and title-case locality letter runs."""
    return df.withColumn("furnishing", tidy_furnishing(F.col("furnishing"))).withColumn(
        "locality", tidy_locality(F.col("locality"))
    )


def unit_price(price: Column, area: Column, decimals: int = 1) -> Column:
    """Rent per square foot rounded half to even; null when either side is null or area is 0."""
    return round_half_even(F.try_divide(price.cast("double"), area), decimals)


def derive_unit_price(df: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    return df.withColumn(
        "rent_per_sqft", unit_price(F.col("price"), F.col("area_sqft"), rules.unit_price_decimals)
    )


def filter_unit_price(df: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    return df.filter(in_band(F.col("rent_per_sqft"), rules.unit_price_min, rules.unit_price_max))


def clean_listings(
    deduped: DataFrame,
    stations: DataFrame,
    rules: CleaningRules = DEFAULT.cleaning,
    limits: ScaleLimits = DEFAULT.limits,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Run every cleaning step on deduplicated listings and add the station distance.

    The floor median is a second pass over the banded rows; ``materialize``
    (for instance a checkpoint) stores them once so that pass does not redo
    the deduplication shuffle.
    """
    df = drop_sparse(deduped)
    df = filter_price(df, rules)
    df = filter_area(df, rules)
    if materialize is not None:
        df = materialize(df)
    df = infer_bedrooms(df, rules)
    df = impute_floor(df)
    df = normalize_labels(df)
    df = derive_unit_price(df, rules)
    df = filter_unit_price(df, rules)
    df = nearest_station_km(df, stations, decimals=rules.distance_decimals, limits=limits)
    return df.select(*CLEAN_COLUMNS)


def cleaning_audit(deduped: DataFrame, rules: CleaningRules = DEFAULT.cleaning) -> DataFrame:
    """Per-step audit of ``clean_listings`` from one conditional aggregate.

    Each row records rows entering and leaving a step, rows out of band, rows
    imputed, the observed range of the step's value and the fill value.
    """
    price, area, bhk, floor = F.col("price"), F.col("area_sqft"), F.col("bhk"), F.col("floor")
    p_ok = in_band(price, rules.price_min, rules.price_max)
    a_ok = p_ok & in_band(area, rules.area_min, rules.area_max)
    rps = unit_price(price, area, rules.unit_price_decimals)
    u_ok = a_ok & in_band(rps, rules.unit_price_min, rules.unit_price_max)

    def n_if(cond: Column) -> Column:
        return F.count_if(cond)

    agg = deduped.agg(
        F.count(F.lit(1)).alias("n0"),
        n_if(price.isNotNull() & ~p_ok).alias("p_oob"),
        n_if(p_ok).alias("n1"),
        F.min(price).cast("double").alias("p_min"),
        F.max(price).cast("double").alias("p_max"),
        n_if(p_ok & area.isNotNull() & ~in_band(area, rules.area_min, rules.area_max)).alias("a_oob"),
        n_if(a_ok).alias("n2"),
        F.min(F.when(p_ok, area)).alias("a_min"),
        F.max(F.when(p_ok, area)).alias("a_max"),
        n_if(a_ok & bhk.isNull()).alias("b_imp"),
        F.min(F.when(a_ok, bhk)).cast("double").alias("b_min"),
        F.max(F.when(a_ok, bhk)).cast("double").alias("b_max"),
        n_if(a_ok & floor.isNull()).alias("f_imp"),
        F.min(F.when(a_ok, floor)).alias("f_min"),
        F.max(F.when(a_ok, floor)).alias("f_max"),
        F.median(F.when(a_ok, floor)).alias("f_fill"),
        n_if(a_ok & rps.isNotNull() & ~in_band(rps, rules.unit_price_min, rules.unit_price_max)).alias("u_oob"),
        n_if(u_ok).alias("n5"),
        F.min(F.when(a_ok, rps)).alias("u_min"),
        F.max(F.when(a_ok, rps)).alias("u_max"),
    )
    null_d = F.lit(None).cast("double")
    zero = F.lit(0).cast("bigint")

    def step(no, name, n_in, oob, imputed, n_out, lo, hi, fill):
        return F.struct(
            F.lit(no).cast("int").alias("step_no"),
            F.lit(name).alias("step"),
            F.col(n_in).cast("bigint").alias("rows_in"),
            oob.cast("bigint").alias("out_of_band"),
            (F.col(n_in) - F.col(n_out)).cast("bigint").alias("removed"),
            imputed.cast("bigint").alias("imputed"),
            F.col(n_out).cast("bigint").alias("rows_out"),
            F.col(lo).cast("double").alias("min_seen"),
            F.col(hi).cast("double").alias("max_seen"),
            fill.alias("fill_value"),
        )

    steps = F.array(
        step(1, "price", "n0", F.col("p_oob"), zero, "n1", "p_min", "p_max", null_d),
        step(2, "area", "n1", F.col("a_oob"), zero, "n2", "a_min", "a_max", null_d),
        step(3, "bhk", "n2", zero, F.col("b_imp"), "n2", "b_min", "b_max", null_d),
        step(4, "floor", "n2", zero, F.col("f_imp"), "n2", "f_min", "f_max", F.col("f_fill").cast("double")),
        step(5, "unit_price", "n2", F.col("u_oob"), zero, "n5", "u_min", "u_max", null_d),
    )
    return agg.select(F.inline(steps))
