"""Market analyses over listings and localities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, TierRules
from ..functions.numeric import round_half_away, scaled_long
from ..session import materialize
from ..sources.lookups import broadcast_if_small
from .ordering import dense_index


def tier_ordinal(col, rules: TierRules = DEFAULT.tiers):
    budget, mid, premium = rules.labels
    return F.when(col == budget, 0).when(col == mid, 1).when(col == premium, 2).otherwise(3)


def rent_by_tier_and_bedrooms(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Average rent (whole rupees) and rent per sqft (1 decimal) per tier and bedrooms.

    Listings are first summed per (locality, bhk) on the map side, so only one
    row per locality and bedroom count meets the locality table; unit prices
    are summed as exact tenths so the mean does not depend on row order.
    """
    per_locality = (
        listings.filter(F.col("locality").isNotNull())
        .groupBy("locality", "bhk")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.sum("price").alias("_price"),
            F.sum(scaled_long(F.col("rent_per_sqft"), 1)).alias("_rps10"),
            F.count("rent_per_sqft").alias("_n_rps"),
        )
    )
    tiers = localities.filter(F.col("tier").isNotNull()).select("locality", "tier")
    out = (
        per_locality.join(tiers, "locality")
        .groupBy("tier", "bhk")
        .agg(
            F.sum("_n").alias("n"),
            F.sum("_price").alias("_price"),
            F.sum("_rps10").alias("_rps10"),
            F.sum("_n_rps").alias("_n_rps"),
        )
        .select(
            "tier",
            "bhk",
            F.col("n").cast("bigint").alias("n"),
            round_half_away(F.col("_price") / F.col("n"), 0).cast("double").alias("avg_rent"),
            round_half_away(F.col("_rps10") / F.col("_n_rps") / 10, 1).cast("double").alias("avg_rent_psf"),
        )
    )
    return out.orderBy(tier_ordinal(F.col("tier")), F.col("bhk").asc_nulls_first())


def locality_rank_gap(localities: DataFrame, min_listings: int = 2, top: int = 15) -> DataFrame:
    """Rank localities with enough listings by median rent per sqft; gap to their mean.

    The filter comes first, so the mean and the ranks only cover kept
    localities.  Ranks share ties (1 plus the count of strictly greater
    medians); every row that could rank above a top-k row is itself in the
    top k, so ranks are computed on the k rows a distributed top-k returns.
    """
    kept = localities.filter(F.col("n_listings") >= min_listings)
    mean = kept.agg(F.avg("median_rent_per_sqft").alias("_mean"))
    top_rows = kept.orderBy(F.col("median_rent_per_sqft").desc(), F.col("locality").asc()).limit(top)
    w = Window.orderBy(F.col("median_rent_per_sqft").desc())
    return (
        top_rows.crossJoin(F.broadcast(mean))
        .select(
            "locality",
            "tier",
            "n_listings",
            "median_rent_per_sqft",
            F.rank().over(w).cast("int").alias("psf_rank"),
            round_half_away(F.col("median_rent_per_sqft") - F.col("_mean"), 1).alias("gap_to_city_avg"),
        )
        .orderBy("psf_rank", "locality")
    )


def transit_premium(localities: DataFrame, near_km: float = 1.5) -> DataFrame:
    """Mean locality rent per sqft near (<= near_km) and far from a station; null distances excluded."""
    return (
        localities.filter(F.col("avg_metro_km").isNotNull())
        .withColumn("band", F.when(F.col("avg_metro_km") <= near_km, "near_metro").otherwise("far_metro"))
        .groupBy("band")
        .agg(
            F.count(F.lit(1)).alias("n_localities"),
            round_half_away(F.avg("median_rent_per_sqft"), 1).alias("avg_rent_psf"),
        )
        .orderBy(F.col("avg_rent_psf").desc(), "band")
    )


def locality_ranking(localities: DataFrame) -> DataFrame:
    """Number every locality 1..n by median rent per sqft descending, ties by name."""
    ranked = dense_index(
        localities, [F.col("median_rent_per_sqft").desc(), F.col("locality").asc()], "psf_rank"
    )
    return ranked.select(
        F.col("psf_rank").cast("bigint"), "locality", "n_listings", "median_rent", "median_rent_per_sqft",
        "avg_metro_km", "tier",
    )


def top_localities(ranking: DataFrame, min_listings: int = 2, top: int = 15) -> DataFrame:
    """The dearest localities with enough listings (a distributed top-k)."""
    return (
        ranking.filter(F.col("n_listings") >= min_listings)
        .orderBy(F.col("median_rent_per_sqft").desc(), F.col("locality").asc())
        .limit(top)
        .select("locality", "median_rent_per_sqft", "tier")
    )


def flag_solo_localities(listings: DataFrame, out_col: str = "solo_locality") -> DataFrame:
    """1 where exactly one listing has the row's locality text, else 0 (null locality: 0).

    Counts per locality are aggregated map-side and joined back; the count
    table has one row per locality.
    """
    named = listings.filter(F.col("locality").isNotNull())
    counts = broadcast_if_small(materialize(named.groupBy("locality").agg(F.count(F.lit(1)).alias("_loc_n"))))
    return (
        listings.join(counts, "locality", "left")
        .withColumn(out_col, F.coalesce((F.col("_loc_n") == 1).cast("int"), F.lit(0)))
        .drop("_loc_n")
    )


def table_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Labelled row counts of several tables as one union."""
    parts = [
        df.agg(F.count(F.lit(1)).cast("bigint").alias("n_rows")).select(F.lit(name).alias("table_name"), "n_rows")
        for name, df in tables.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_constraints(listings: DataFrame, localities: DataFrame, rules: TierRules = DEFAULT.tiers) -> DataFrame:
    """Violations of the analysis tables' keys, not-null, tier domain and locality foreign key."""
    l_stats = listings.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("url").alias("n_url"),
        F.count_if(F.col("url").isNull()).alias("null_url"),
        F.count_if(F.col("price").isNull()).alias("null_price"),
    )
    loc_stats = localities.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct("locality").alias("n_loc"),
        F.count_if(F.col("locality").isNull()).alias("null_loc"),
        F.count_if(~F.coalesce(F.col("tier").isin(*rules.labels), F.lit(False))).alias("bad_tier"),
    )
    orphans = (
        listings.filter(F.col("locality").isNotNull())
        .groupBy("locality")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(localities.select("locality"), "locality", "left_anti")
        .agg(F.coalesce(F.sum("_n"), F.lit(0)).alias("fk"))
    )
    row = l_stats.crossJoin(loc_stats.withColumnsRenamed({"n": "loc_n"})).crossJoin(orphans)
    checks = F.array(
        F.struct(F.lit("listings_url_key").alias("check"), (F.col("n") - F.col("n_url") + F.col("null_url")).alias("violations")),
        F.struct(F.lit("listings_price_not_null").alias("check"), F.col("null_price").alias("violations")),
        F.struct(F.lit("localities_key").alias("check"), (F.col("loc_n") - F.col("n_loc") + F.col("null_loc")).alias("violations")),
        F.struct(F.lit("localities_tier_domain").alias("check"), F.col("bad_tier").alias("violations")),
        F.struct(F.lit("listings_locality_fk").alias("check"), F.col("fk").alias("violations")),
    )
    return row.select(F.inline(checks)).select("check", F.col("violations").cast("bigint"))


def rent_by_furnishing(listings: DataFrame, localities: DataFrame) -> DataFrame:
    """Listings and mean rent per furnishing, tier and bedrooms; null furnishing and tier are ``unknown``.

    Listings are summed per locality before they meet the tiers.
    """
    sums = listings.groupBy("locality", "furnishing", "bhk").agg(
        F.count(F.lit(1)).alias("n"), F.sum("price").alias("total"), F.count("price").alias("priced")
    )
    tiers = localities.select("locality", "tier")
    return (
        sums.join(tiers, "locality", "left")
        .groupBy(F.coalesce("furnishing", F.lit("unknown")).alias("furnishing"), F.coalesce("tier", F.lit("unknown")).alias("tier"), "bhk")
        .agg(F.sum("n").alias("n"), F.try_divide(F.sum("total"), F.sum("priced")).cast("double").alias("mean_rent"))
    )


def bedroom_mix(listings: DataFrame) -> DataFrame:
    """Listings per city and bedroom count as text; null and 0 are shown as ``?``."""
    bedrooms = F.when(F.col("bhk") != 0, F.col("bhk").cast("string")).otherwise("?")
    return listings.groupBy("city", bedrooms.alias("bedrooms")).agg(F.count(F.lit(1)).alias("n"))
