"""Data-quality profiles of the raw scrape: nulls, label values and ingest progress."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .dedupe import distinct_deliveries
from .ordering import dense_index, running_total


def null_profile(df: DataFrame) -> DataFrame:
    """Null count and share of every column, worst first (one aggregate pass)."""
    counts = df.agg(
        F.count(F.lit(1)).alias("_total"),
        *[F.count_if(F.col(c).isNull()).alias(f"_n_{i}") for i, c in enumerate(df.columns)],
    )
    rows = F.array(
        *[
            F.struct(F.lit(c).alias("column_name"), F.col(f"_n_{i}").cast("bigint").alias("n_null"))
            for i, c in enumerate(df.columns)
        ]
    )
    return (
        counts.select("_total", F.inline(rows))
        .select(
            "column_name",
            "n_null",
            F.try_divide(F.col("n_null").cast("double"), F.col("_total").cast("double")).alias("null_share"),
        )
        .orderBy(F.col("n_null").desc(), F.col("column_name").asc())
    )


def category_profile(df: DataFrame, cols: Sequence[str] = ("furnishing", "locality")) -> DataFrame:
    """Value counts of label columns, compared exactly, with each column's distinct count."""
    stacked = df.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in cols])).alias("_kv")
    ).select("_kv.*")
    counts = (
        stacked.filter(F.col("value").isNotNull())
        .groupBy("column_name", "value")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    distinct = counts.groupBy("column_name").agg(F.count(F.lit(1)).alias("n_distinct"))
    return counts.join(F.broadcast(distinct), "column_name").select(
        "column_name", "value", F.col("n").cast("bigint"), F.col("n_distinct").cast("bigint")
    )


def ingest_summary(raw: DataFrame) -> DataFrame:
    """Per scrape page: URLs first seen on it, running total in page order, price figures.

    A URL is new on the least page where it appears.  Price figures cover the
    page's non-null, non-zero prices; the mean is floored.  The running total
    is a range-partitioned prefix sum, not a single-task window.
    """
    rows = distinct_deliveries(raw)
    first_page = rows.groupBy("url").agg(F.min("scrape_page").alias("scrape_page"))
    new_per_page = first_page.groupBy("scrape_page").agg(F.count(F.lit(1)).alias("n_new"))
    priced = F.when(F.col("price").isNotNull() & (F.col("price") != 0), F.col("price"))
    page_stats = rows.groupBy("scrape_page").agg(
        F.min(priced).alias("min_price"),
        F.max(priced).alias("max_price"),
        F.sum(priced).alias("_sum"),
        F.count(priced).alias("_cnt"),
    )
    q = F.expr("_sum div _cnt")
    mean_floor = F.when(
        F.col("_cnt") > 0,
        F.when((F.col("_sum") < 0) & (F.col("_sum") % F.col("_cnt") != 0), q - 1).otherwise(q),
    )
    pages = page_stats.join(new_per_page, "scrape_page", "left").select(
        "scrape_page",
        F.coalesce(F.col("n_new"), F.lit(0)).cast("bigint").alias("n_new"),
        F.col("min_price").cast("bigint"),
        F.col("max_price").cast("bigint"),
        mean_floor.cast("bigint").alias("mean_price_floor"),
    )
    out = running_total(pages, [F.col("scrape_page")], "n_new", "running_total")
    return out.select(
        "scrape_page", "n_new", F.col("running_total").cast("bigint"), "min_price", "max_price", "mean_price_floor"
    )


def assign_listing_ids(df: DataFrame, order_col: str = "seq", id_col: str = "listing_id") -> DataFrame:
    """Dense ids 1..n in ``order_col`` order (which must be unique)."""
    return dense_index(df, [F.col(order_col).asc()], id_col).withColumn(id_col, F.col(id_col).cast("bigint"))


def duplicate_url_variants(listings: DataFrame) -> DataFrame:
    """Flats listed under several URLs that differ only by their query string.

    The base URL is the text before the first ``?``.  One row per base URL
    seen under more than one exact URL: how many variants, how many rows and
    the first and last scrape time, aggregated map-side per (base, URL) first.
    """
    base = F.substring_index(F.col("url"), "?", 1)
    per_url = listings.groupBy(base.alias("base_url"), "url").agg(
        F.count(F.lit(1)).alias("_n"), F.min("scraped_at").alias("_first"), F.max("scraped_at").alias("_last")
    )
    return (
        per_url.groupBy("base_url")
        .agg(
            F.count(F.lit(1)).cast("bigint").alias("n_variants"),
            F.sum("_n").cast("bigint").alias("n_rows"),
            F.min("_first").alias("first_seen"),
            F.max("_last").alias("last_seen"),
        )
        .filter(F.col("n_variants") > 1)
    )
