"""One row per listing URL from the raw scrape log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedupe_listings(raw: DataFrame, key: str = "url") -> DataFrame:
    """Keep one row per ``key``: the first page wins across pages, the last row within a page.

    Among a key's rows with the least ``scrape_page`` the one with the greatest
    ``seq`` is kept; re-delivered copies share a ``seq`` and are identical, so
    they collapse.  This is a grouped ``max_by`` rather than a window: Spark
    combines partial winners on the map side, so a URL seen millions of times
    ships one row per map task instead of all its rows to one reducer.
    """
    cols = raw.columns
    rank = F.struct((-F.col("scrape_page")).alias("p"), F.col("seq").alias("s"))
    return (
        raw.groupBy(key)
        .agg(F.max_by(F.struct(*[F.col(c) for c in cols]), rank).alias("_kept"))
        .select(*[F.col(f"_kept.{c}").alias(c) for c in cols])
    )


def distinct_deliveries(raw: DataFrame) -> DataFrame:
    """One row per ``seq``: re-delivered copies of a row are dropped.

    Copies are identical, so any of them may be kept; ``dropDuplicates`` on the
    key aggregates partially on the map side.
    """
    return raw.dropDuplicates(["seq"])
