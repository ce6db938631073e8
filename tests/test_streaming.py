"""Streaming jobs stopped and restarted over a landing folder give the batch answers."""

import datetime

from pyspark.sql import functions as F
from rentwise.streaming import jobs

from .builders import raw_rows, stations

T0 = datetime.datetime(2026, 3, 1)


def _batches(spark):
    rows = []
    for i in range(60):
        late = datetime.timedelta(days=-4) if i % 11 == 0 else datetime.timedelta(0)
        rows.append({
            "seq": i + 1, "url": f"u{i % 23}", "city": "A" if i % 2 else "B",
            "price": None if i % 13 == 0 else (0 if i % 17 == 0 else 20000 + 1000 * i),
            "area_sqft": 500.0 + 10 * i, "scraped_at": T0 + datetime.timedelta(hours=7 * i) + late,
        })
    raw = raw_rows(spark, rows)
    copies = raw.filter(F.col("seq") % 9 == 0)
    return [raw.filter(F.col("seq") <= 25), raw.filter(F.col("seq") > 25).unionByName(copies)], raw


def _land(parts, folder, start=0):
    """Land new files only; files already landed are never rewritten."""
    for i, p in enumerate(parts, start):
        p.coalesce(1).write.parquet(f"{folder}/part-{i}")


def _as_set(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_first_seen_survives_restart(spark, tmp_path):
    parts, raw = _batches(spark)
    land = str(tmp_path / "land")
    _land(parts[:1], land)
    ck, out = str(tmp_path / "ck"), str(tmp_path / "out")
    jobs.first_seen(spark, f"{land}/*", ck, out)
    _land(parts[1:], land, 1)
    got = jobs.first_seen(spark, f"{land}/*", ck, out)
    want = raw.groupBy("url").agg(F.min("seq").alias("seq"))
    assert _as_set(got, ["url", "seq"]) == _as_set(want, ["url", "seq"])


def test_enrichment_and_daily_counts_survive_restart(spark, tmp_path):
    parts, raw = _batches(spark)
    st = stations(spark, [(18.5, 73.5)])
    land = str(tmp_path / "land")
    _land(parts[:1], land)
    jobs.enrich(spark, f"{land}/*", st, str(tmp_path / "ck1"), str(tmp_path / "o1"))
    jobs.daily_city_counts(spark, f"{land}/*", str(tmp_path / "ck2"), str(tmp_path / "o2"))
    _land(parts[1:], land, 1)
    enriched = jobs.enrich(spark, f"{land}/*", st, str(tmp_path / "ck1"), str(tmp_path / "o1"))
    counts = jobs.daily_city_counts(spark, f"{land}/*", str(tmp_path / "ck2"), str(tmp_path / "o2"))
    banded = raw.filter("price between 5000 and 1000000 and area_sqft between 150 and 10000")
    assert _as_set(enriched, ["seq"]) == _as_set(banded.filter("round(price / area_sqft, 1) between 20 and 600"), ["seq"])
    day = F.to_date(F.col("scraped_at"))
    pos = F.when(F.col("price") > 0, F.col("price"))
    want = raw.groupBy("city", day.alias("day")).agg(
        F.count("*").alias("n_rows"), F.count_distinct("url").alias("n_urls"), F.avg(pos).alias("avg_price"))
    assert _as_set(counts, ["city", "day", "n_rows", "n_urls", "avg_price"]) == _as_set(
        want, ["city", "day", "n_rows", "n_urls", "avg_price"])
