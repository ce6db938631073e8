"""Checkpointed streaming jobs: first sightings, per-row cleaning, card extraction, daily counts.

Each job reads a landing location as a file stream, keeps its progress in a
checkpoint folder and writes to an output table, so a stop at any point and
a restart from the same checkpoint neither loses nor repeats rows.  Sinks
that must not repeat keys use ``foreachBatch`` writes that are idempotent per
batch id: a replayed batch overwrites its own folder and is checked only
against earlier batches.  ``run_available`` processes what has landed and
stops (trigger ``availableNow``), the mode for scheduled runs and tests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..operators.approx import utc_day
from ..operators.cleaning import in_band, unit_price
from ..operators.extract import extract_cards
from ..operators.spatial import nearest_station_km
from ..sources import schemas, storage

FIRST_SEEN_COLUMNS = ["url", "seq", "scraped_at", "locality", "city", "bhk", "price", "area_sqft"]
ENRICHED_COLUMNS = ["seq", "url", "scraped_at", "price", "area_sqft", "rent_per_sqft", "metro_km"]


def stream_source_path(spark: SparkSession, path: str) -> str:
    """A path the file stream source can list: folders as they are, a single file as a one-file glob."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_stream(spark: SparkSession, path: str, ddl: str, max_files: int | None = None) -> DataFrame:
    reader = spark.readStream.schema(ddl)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(stream_source_path(spark, path))


def run_available(df: DataFrame, checkpoint: str, sink: Callable | str, out_path: str | None = None,
                  output_mode: str = "append") -> None:
    """Process everything that has landed, then stop."""
    w = df.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode).trigger(availableNow=True)
    if callable(sink):
        q = w.foreachBatch(sink).start()
    else:
        q = w.format(sink).start(out_path)
    q.awaitTermination()


def _earlier_batches(spark: SparkSession, out_dir: str, batch_id: int, columns: str) -> DataFrame | None:
    """What earlier batches wrote of ``columns``; a folder left empty by a stopped first batch has no rows."""
    if not storage.exists(spark, out_dir):
        return None
    df = spark.read.schema(f"{columns}, batch_id bigint").parquet(out_dir)
    return df.filter(F.col("batch_id") < batch_id)


def append_new_keys(out_dir: str, keys: list[str]):
    """foreachBatch sink appending only rows whose key no earlier batch wrote."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        kinds = dict(batch.dtypes)
        prior = _earlier_batches(spark, out_dir, batch_id, ", ".join(f"{k} {kinds[k]}" for k in keys))
        fresh = batch if prior is None else batch.join(prior.select(*keys), keys, "left_anti")
        fresh.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    return handle


def first_seen(spark: SparkSession, source: str, checkpoint: str, out_dir: str) -> DataFrame:
    """Emit each URL once, at its first sighting (least seq); copies add nothing.

    A sighting that arrives late with a smaller seq is appended as well, and
    replaces the earlier one when the table is read.
    """
    stream = read_stream(spark, source, schemas.RAW_LISTINGS)
    cols = [c for c in FIRST_SEEN_COLUMNS if c != "url"]

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        firsts = batch.groupBy("url").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_r")).select("url", "_r.*")
        prior = _earlier_batches(batch.sparkSession, out_dir, batch_id, "url string, seq bigint")
        if prior is not None:
            known = prior.groupBy("url").agg(F.min("seq").alias("_known"))
            firsts = firsts.join(known, "url", "left").where("_known IS NULL OR seq < _known").drop("_known")
        firsts.write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    run_available(stream, checkpoint, per_batch)
    seen = spark.read.parquet(out_dir).groupBy("url").agg(F.min_by(F.struct(*cols), F.col("seq")).alias("_r"))
    return seen.select("url", "_r.*").select(*FIRST_SEEN_COLUMNS)


def enrich(spark: SparkSession, source: str, stations: DataFrame, checkpoint: str, out_dir: str,
           settings: Settings = DEFAULT) -> DataFrame:
    """Per-row cleaning as rows land: bands, unit price and station distance; one row per seq."""
    rules = settings.cleaning
    stream = read_stream(spark, source, schemas.RAW_LISTINGS)
    rps = unit_price(F.col("price"), F.col("area_sqft"), rules.unit_price_decimals)
    banded = stream.withColumn("rent_per_sqft", rps).filter(
        in_band(F.col("price"), rules.price_min, rules.price_max)
        & in_band(F.col("area_sqft"), rules.area_min, rules.area_max)
        & in_band(F.col("rent_per_sqft"), rules.unit_price_min, rules.unit_price_max)
    )
    enriched = nearest_station_km(banded, stations, decimals=rules.distance_decimals, limits=settings.limits)
    enriched = enriched.select(*ENRICHED_COLUMNS)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        append_new_keys(out_dir, ["seq"])(batch.dropDuplicates(["seq"]), batch_id)

    run_available(enriched, checkpoint, per_batch)
    return spark.read.parquet(out_dir).select(*ENRICHED_COLUMNS)


def card_extraction(spark: SparkSession, source: str, checkpoint: str, out_dir: str) -> DataFrame:
    """Listing cards of pages as they land, through the exactly-once file sink."""
    stream = read_stream(spark, source, schemas.LISTING_PAGES)
    run_available(extract_cards(stream), checkpoint, "parquet", out_dir)
    return spark.read.parquet(out_dir)


def daily_city_counts(spark: SparkSession, source: str, checkpoint: str, out_dir: str,
                      lateness: str = "6 days") -> DataFrame:
    """Rows, distinct URLs and mean asked rent per city and UTC day of scrape time.

    Re-delivered copies are dropped by ``seq`` within the watermark (copies
    share their event time).  The stream aggregates per (city, day, url) in
    update mode; every micro-batch appends the updated groups under its batch
    id, and the final table keeps each group's latest update before counting
    URLs per day.  Rows later than the watermark allows are the only ones not
    counted, so the lateness bound must exceed the source's delay (five days).
    """
    stream = read_stream(spark, source, schemas.RAW_LISTINGS).withWatermark("scraped_at", lateness)
    rows = stream.dropDuplicatesWithinWatermark(["seq"])
    priced = F.when(F.col("price").isNotNull() & (F.col("price") > 0), F.col("price"))
    per_url = rows.groupBy("city", F.window("scraped_at", "1 day").alias("w"), "url").agg(
        F.count(F.lit(1)).alias("n"), F.sum(priced).alias("p_sum"), F.count(priced).alias("p_cnt")
    )

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "city", utc_day(F.col("w.start")).alias("day"), "url", "n", "p_sum", "p_cnt",
            F.lit(batch_id).alias("_b"),
        ).write.mode("overwrite").parquet(f"{out_dir}/batch_id={batch_id}")

    run_available(per_url, checkpoint, per_batch, output_mode="update")
    return compact_daily_counts(spark.read.parquet(out_dir))


def compact_daily_counts(updates: DataFrame) -> DataFrame:
    latest = updates.groupBy("city", "day", "url").agg(
        F.max_by(F.struct("n", "p_sum", "p_cnt"), F.col("batch_id")).alias("_v")
    )
    return latest.groupBy("city", "day").agg(
        F.sum("_v.n").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).cast("bigint").alias("n_urls"),
        F.try_divide(F.sum("_v.p_sum").cast("double"), F.sum("_v.p_cnt").cast("double")).alias("avg_price"),
    )
