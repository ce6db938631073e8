"""Current-state and price-history tables keyed by listing URL, merged batch by batch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import storage
from .dedupe import distinct_deliveries
from .ordering import with_positions

LATEST_VALUES = ["locality", "city", "bhk", "price", "area_sqft", "floor", "furnishing", "lat", "lng"]
LATEST_COLUMNS = ["url", "seq", "scraped_at", "first_seen", "n_sightings", *LATEST_VALUES]


def latest_state(rows: DataFrame) -> DataFrame:
    """Per URL: the newest sighting (greatest scraped_at, then seq), first sighting time, sightings."""
    rows = distinct_deliveries(rows)
    return rows.groupBy("url").agg(
        F.max_by(F.struct("seq", "scraped_at", *LATEST_VALUES), F.struct("scraped_at", "seq")).alias("_w"),
        F.min("scraped_at").alias("first_seen"),
        F.count(F.lit(1)).alias("n_sightings"),
    ).select("url", "_w.seq", "_w.scraped_at", "first_seen", F.col("n_sightings").cast("bigint"),
             *[F.col(f"_w.{c}").alias(c) for c in LATEST_VALUES])


def combine_states(a: DataFrame, b: DataFrame) -> DataFrame:
    """Merge two current-state tables of disjoint batches (commutative and associative)."""
    both = a.select(*LATEST_COLUMNS).unionByName(b.select(*LATEST_COLUMNS))
    return both.groupBy("url").agg(
        F.max_by(F.struct("seq", "scraped_at", *LATEST_VALUES), F.struct("scraped_at", "seq")).alias("_w"),
        F.min("first_seen").alias("first_seen"),
        F.sum("n_sightings").alias("n_sightings"),
    ).select("url", "_w.seq", "_w.scraped_at", "first_seen", F.col("n_sightings").cast("bigint"),
             *[F.col(f"_w.{c}").alias(c) for c in LATEST_VALUES])


def upsert_latest(spark: SparkSession, table_dir: str, batch: DataFrame) -> DataFrame:
    """Merge scraped rows into the persistent current-state table at ``table_dir``.

    Rows are recognised by ``seq``: those merged before are skipped, so a page
    may arrive whole, in parts, repeated and in any order.  Each merge writes
    a new committed version that holds the state and the merged numbers.
    """
    cur = storage.current_version(spark, table_dir)
    if cur is None:
        state, done = None, None
        fresh = batch
    else:
        base = storage.version_path(table_dir, cur)
        state = spark.read.parquet(f"{base}/state")
        done = spark.read.parquet(f"{base}/merged")
        fresh = batch.join(done, "seq", "left_anti")
    delta = latest_state(fresh)
    new_state = delta if state is None else combine_states(state, delta)
    merged = fresh.select("seq").distinct()
    merged = merged if done is None else done.unionByName(merged)
    nxt = 0 if cur is None else cur + 1
    out = storage.version_path(table_dir, nxt)
    new_state.write.mode("overwrite").parquet(f"{out}/state")
    merged.write.mode("overwrite").parquet(f"{out}/merged")
    storage.commit(spark, table_dir, nxt)
    return spark.read.parquet(f"{out}/state").select(*LATEST_COLUMNS)


PERIOD_COLUMNS = ["url", "valid_from", "valid_to", "price", "n_rows", "is_current"]


def price_periods(rows: DataFrame) -> DataFrame:
    """Periods of unchanged asked price per URL (gaps and islands, nulls equal).

    Rows are ordered per URL by (scraped_at, seq).  A row's position within
    its URL minus its position within (URL, price) is constant along a run of
    equal prices, so each run is one group.  Both positions come from range
    partitionings, which split even a URL with a huge share of the rows over
    many tasks; the next period's start is found by an equi-join on position.
    """
    r = distinct_deliveries(rows).select("url", "seq", "scraped_at", "price")
    r = r.withColumn("_pnull", F.col("price").isNull())
    order = [F.col("scraped_at"), F.col("seq")]
    r = with_positions(r, order, ["url"], "_pu", "_nu")
    r = with_positions(r, order, ["url", "_pnull", "price"], "_pp", "_np")
    islands = r.groupBy("url", "_pnull", "price", (F.col("_pu") - F.col("_pp")).alias("_isl")).agg(
        F.min("_pu").alias("_start"),
        F.count(F.lit(1)).alias("n_rows"),
        F.min_by(F.col("scraped_at"), F.col("_pu")).alias("valid_from"),
        F.first("_nu").alias("_nu"),
    )
    nxt = islands.select(F.col("url").alias("_u2"), F.col("_start").alias("_s2"), F.col("valid_from").alias("valid_to"))
    j = islands.join(nxt, (F.col("url") == F.col("_u2")) & (F.col("_start") + F.col("n_rows") == F.col("_s2")), "left")
    return j.select(
        "url", "valid_from", "valid_to", "price", F.col("n_rows").cast("bigint"),
        (F.col("_start") + F.col("n_rows") - 1 == F.col("_nu")).alias("is_current"),
    )


def merge_price_history(spark: SparkSession, table_dir: str, new_rows: DataFrame) -> DataFrame:
    """Merge new scrape rows into the price-history table, closing superseded periods.

    The table keeps the sighting rows (url, seq, scraped_at, price) next to
    the periods.  URLs touched by the new rows get their periods rebuilt from
    all their rows, so late rows land in the right place; other URLs' periods
    are carried over unchanged.  Re-merging the same rows changes nothing.
    """
    cols = ["url", "seq", "scraped_at", "price"]
    fresh = distinct_deliveries(new_rows.select(*cols))
    cur = storage.current_version(spark, table_dir)
    if cur is None:
        all_rows = fresh
        periods = price_periods(all_rows)
    else:
        base = storage.version_path(table_dir, cur)
        old_rows = spark.read.parquet(f"{base}/rows")
        old_periods = spark.read.parquet(f"{base}/periods")
        fresh = fresh.join(old_rows.select("seq"), "seq", "left_anti")
        all_rows = old_rows.unionByName(fresh)
        touched = fresh.select("url").distinct()
        rebuilt = price_periods(all_rows.join(touched, "url", "left_semi"))
        periods = old_periods.join(touched, "url", "left_anti").unionByName(rebuilt.select(*PERIOD_COLUMNS))
    nxt = 0 if cur is None else cur + 1
    out = storage.version_path(table_dir, nxt)
    all_rows.write.mode("overwrite").parquet(f"{out}/rows")
    periods.select(*PERIOD_COLUMNS).write.mode("overwrite").parquet(f"{out}/periods")
    storage.commit(spark, table_dir, nxt)
    return spark.read.parquet(f"{out}/periods").select(*PERIOD_COLUMNS)
