"""Locality profiles and price tiers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, TierRules
from ..functions.numeric import exact_mean_half_even, round_half_even
from .medians import exact_medians, regrouped

LOCALITY_COLUMNS = ["locality", "n_listings", "median_rent", "median_rent_per_sqft", "avg_metro_km", "tier"]


def locality_profile(
    listings: DataFrame, by: tuple[str, ...] = (), groups: Mapping[str, Column] | None = None
) -> DataFrame:
    """Per non-null locality: listings, exact median rent and rent per sqft, mean distance.

    Distances carry two decimals, so their mean is taken over exact integer
    hundredths and rounded half to even without float summation noise.

    Medians come from counts of equal values, so a very large locality is
    spread over many tasks.  ``groups`` repeats listings for several values of
    a key in ``by`` (see ``regrouped``).
    """
    keys = [*by, "locality"]
    named = listings.filter(F.col("locality").isNotNull())
    totals = regrouped(named, groups or {}).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n_listings"), exact_mean_half_even(F.col("metro_km"), 2).alias("avg_metro_km")
    )
    medians = exact_medians(named, keys, ["price", "rent_per_sqft"], groups)
    return totals.join(medians, keys, "left").select(
        *keys, "n_listings", F.col("price").alias("median_rent"), F.col("rent_per_sqft").alias("median_rent_per_sqft"), "avg_metro_km"
    )


def tier_of(value: Column, t1: Column, t2: Column, rules: TierRules = DEFAULT.tiers) -> Column:
    """Lowest tier whose upper edge is at least the value (both rounded to compare)."""
    d = rules.compare_decimals
    v, e1, e2 = round_half_even(value, d), round_half_even(t1, d), round_half_even(t2, d)
    budget, mid, premium = rules.labels
    return F.when(value.isNull(), F.lit(None).cast("string")).when(v <= e1, budget).when(v <= e2, mid).otherwise(premium)


def assign_tiers(localities: DataFrame, rules: TierRules = DEFAULT.tiers, by: tuple[str, ...] = ()) -> DataFrame:
    """Cut locality medians at their interpolated terciles into budget, mid and premium.

    Equal medians share a tier.  The two edges come from one exact global
    percentile aggregate over the (already aggregated) locality table and are
    joined back as a one-row broadcast.
    """
    edges = localities.groupBy(*by).agg(
        F.percentile(F.col("median_rent_per_sqft"), F.array(F.lit(1 / 3), F.lit(2 / 3))).alias("_edges")
    )
    joined = localities.join(edges, list(by)) if by else localities.crossJoin(F.broadcast(edges))
    return (
        joined
        .withColumn(
            "tier", tier_of(F.col("median_rent_per_sqft"), F.col("_edges")[0], F.col("_edges")[1], rules)
        )
        .drop("_edges")
    )


def locality_tiers(listings: DataFrame, rules: TierRules = DEFAULT.tiers) -> DataFrame:
    """The localities table: profile plus tier."""
    return assign_tiers(locality_profile(listings), rules).select(*LOCALITY_COLUMNS)


def locality_tiers_by_city(listings: DataFrame, rules: TierRules = DEFAULT.tiers) -> DataFrame:
    """The localities table per city: each market's localities cut at that market's own terciles."""
    return assign_tiers(locality_profile(listings, ("city",)), rules, ("city",)).select("city", *LOCALITY_COLUMNS)
