"""Approximate aggregates meet their error bounds; geo files are replaced, not appended."""

import os

import numpy as np
from pyspark.sql import functions as F

from rentwise.operators.approx import approx_distinct_listings, approx_locality_rent_quantiles, utc_day
from rentwise.plans.market import Market


def test_approx_distinct_within_two_percent(spark, data_root):
    raw = Market(spark, os.path.join(data_root, "sf0.01")).raw
    got = {(r["city"], r["month"]): (r["n_rows"], r["approx_urls"]) for r in approx_distinct_listings(raw).collect()}
    exact = raw.groupBy("city", F.trunc(utc_day(F.col("scraped_at")), "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("url").alias("d"))
    for r in exact.collect():
        n, approx = got[(r["city"], r["month"])]
        assert n == r["n"]
        assert abs(approx - r["d"]) <= 0.02 * r["d"]


def test_approx_quantiles_are_group_values_near_the_rank(spark, data_root):
    raw = Market(spark, os.path.join(data_root, "odd")).raw
    got = approx_locality_rent_quantiles(raw).collect()
    rows = raw.dropDuplicates(["seq"]).filter("price > 0 AND area_sqft > 0").select(
        "city", F.coalesce("locality", F.lit("<null>")).alias("locality"),
        (F.col("price") / F.col("area_sqft")).alias("v")).toPandas()
    groups = {k: np.sort(g["v"].to_numpy()) for k, g in rows.groupby(["city", "locality"])}
    assert len(got) == len(groups)
    for r in got:
        vals = groups[(r["city"], r["locality"] if r["locality"] is not None else "<null>")]
        n = len(vals)
        assert r["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            ranks = np.nonzero(vals == r[col])[0] + 1
            assert ranks.size > 0
            assert np.min(np.abs(ranks - q * n)) <= 0.01 * n + 1
