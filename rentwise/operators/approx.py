"""Approximate aggregates for dashboards over the whole scrape log."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .dedupe import distinct_deliveries


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def approx_locality_rent_quantiles(raw: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """p10, p50 and p90 of rent per sq ft per city and locality, from mergeable sketches.

    ``percentile_approx`` keeps a bounded quantile summary per group (rank
    error about n / accuracy) that combines on the map side, so a locality
    with a third of all rows costs no more memory than a small one.
    """
    # Copies of a delivery are identical, so filtering before dropping them is the same and
    # lets the filter reach the scan.
    rows = distinct_deliveries(
        raw.select("seq", "city", "locality", "price", "area_sqft").filter(
            (F.col("price") > 0) & (F.col("area_sqft") > 0) & F.col("price").isNotNull() & F.col("area_sqft").isNotNull()
        )
    )
    v = F.col("price").cast("double") / F.col("area_sqft")
    return rows.groupBy("city", "locality").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.percentile_approx(v, [0.1, 0.5, 0.9], accuracy).alias("_q"),
    ).select("city", "locality", "n", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p90"))


def approx_distinct_listings(raw: DataFrame, rsd: float = 0.005) -> DataFrame:
    """Rows and approximate distinct URLs per city and UTC month (HyperLogLog++ sketches)."""
    month = F.trunc(utc_day(F.col("scraped_at")), "month")
    return raw.groupBy("city", month.alias("month")).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_rows"),
        F.approx_count_distinct("url", rsd).cast("bigint").alias("approx_urls"),
    )
