"""Cleaning, distances, locality tiers and the market analyses on hand-built rows."""

import pytest
from pyspark.sql import functions as F

from rentwise.operators import analysis, cleaning, dedupe, localities, spatial
from rentwise.operators.features import leave_one_out_median
from rentwise.operators.pricing import verdict

from .builders import raw_rows, stations


def test_dedupe_keeps_last_row_of_first_page(spark):
    raw = raw_rows(spark, [
        {"url": "u", "scrape_page": 1, "price": 10000},
        {"url": "u", "scrape_page": 1, "price": 20000},
        {"url": "u", "scrape_page": 2, "price": 30000},
        {"url": "v", "scrape_page": 5, "price": None},
    ])
    raw = raw.unionByName(raw.filter(F.col("seq") == 2))  # a re-delivered copy
    got = {r["url"]: (r["seq"], r["price"]) for r in dedupe.dedupe_listings(raw).collect()}
    assert got == {"u": (2, 20000), "v": (4, None)}


def test_price_band_is_inclusive_and_drops_nulls(spark):
    raw = raw_rows(spark, [{"price": p} for p in (4999, 5000, 1000000, 1000001, None)])
    kept = sorted(r["price"] for r in cleaning.filter_price(raw).collect())
    assert kept == [5000, 1000000]


def test_bedroom_inference(spark):
    raw = raw_rows(spark, [{"bhk": None, "area_sqft": a} for a in (150.0, 675.0, 1125.0, 9000.0)]
                   + [{"bhk": 8, "area_sqft": 900.0}, {"bhk": None, "area_sqft": None}])
    got = [r["bhk"] for r in cleaning.infer_bedrooms(raw).orderBy("seq").collect()]
    assert got == [1, 2, 2, 6, 8, None]


def test_floor_median_fill(spark):
    raw = raw_rows(spark, [{"floor": 2.0}, {"floor": 5.0}, {"floor": None}])
    got = [(r["floor"], r["floor_missing"]) for r in cleaning.impute_floor(raw).orderBy("seq").collect()]
    assert got == [(2.0, 0), (5.0, 0), (3.5, 1)]


def test_unit_price_rounds_before_band(spark):
    raw = raw_rows(spark, [{"price": 19960, "area_sqft": 1000.0}, {"price": 19940, "area_sqft": 1000.0}])
    df = cleaning.derive_unit_price(raw)
    assert [r["rent_per_sqft"] for r in df.orderBy("seq").collect()] == [20.0, 19.9]
    assert [r["seq"] for r in cleaning.filter_unit_price(df).collect()] == [1]


def test_nearest_station(spark):
    pts = raw_rows(spark, [{"lat": 19.0, "lng": 72.8}, {"lat": 20.0, "lng": 72.8}, {"lat": None, "lng": 72.8}])
    st = stations(spark, [(19.0, 72.8), (None, 72.0), (0.0, 0.0)])
    got = [r["metro_km"] for r in spatial.nearest_station_km(pts, st).orderBy("seq").collect()]
    assert got == [0.0, 111.19, None]
    none = spatial.nearest_station_km(pts, st.filter(F.lit(False))).collect()
    assert all(r["metro_km"] is None for r in none)


def test_nearest_station_chunked_path_agrees(spark):
    from rentwise.config import ScaleLimits

    pts = raw_rows(spark, [{"lat": 18.0 + i * 0.01, "lng": 73.0 + i * 0.02} for i in range(20)])
    st = stations(spark, [(18.05 + i * 0.003, 73.1 + i * 0.001) for i in range(30)])
    whole = spatial.nearest_station_km(pts, st).orderBy("seq").collect()
    small = ScaleLimits(max_broadcast_stations=5)
    chunked = spatial.nearest_station_km(pts, st, limits=small).orderBy("seq").collect()
    assert [r["metro_km"] for r in whole] == [r["metro_km"] for r in chunked]


def _localities(spark, medians):
    rows = [(f"L{i}", 3, 1000.0, float(m), 1.0) for i, m in enumerate(medians)]
    return spark.createDataFrame(rows, "locality string, n_listings bigint, median_rent double, median_rent_per_sqft double, avg_metro_km double")


def test_tiers_are_value_cuts(spark):
    tiers = [r["tier"] for r in localities.assign_tiers(_localities(spark, [10, 20, 20, 20, 50, 60])).orderBy("locality").collect()]
    assert tiers == ["budget"] * 4 + ["premium"] * 2


def test_transit_bands(spark):
    locs = spark.createDataFrame(
        [("a", 2, 1.0, 100.0, 1.5), ("b", 2, 1.0, 50.0, 1.51), ("c", 2, 1.0, 70.0, None)],
        "locality string, n_listings bigint, median_rent double, median_rent_per_sqft double, avg_metro_km double",
    )
    got = {r["band"]: (r["n_localities"], r["avg_rent_psf"]) for r in analysis.transit_premium(locs).collect()}
    assert got == {"near_metro": (1, 100.0), "far_metro": (1, 50.0)}


def test_rank_gap_and_ranking(spark):
    locs = _localities(spark, [30, 30, 10]).withColumn("tier", F.lit("mid"))
    gap = analysis.locality_rank_gap(locs).collect()
    assert [r["psf_rank"] for r in gap] == [1, 1, 3]
    assert [r["gap_to_city_avg"] for r in gap] == [6.7, 6.7, -13.3]
    ranking = analysis.locality_ranking(locs).orderBy("psf_rank").collect()
    assert [(r["psf_rank"], r["locality"]) for r in ranking] == [(1, "L0"), (2, "L1"), (3, "L2")]


def test_leave_one_out_median_examples(spark):
    rows = [("a", v) for v in (10.0, 20.0, 30.0, 100.0)] + [("b", 5.0), ("b", 9.0), ("c", 7.0), (None, 3.0)]
    df = spark.createDataFrame([(i, k, v) for i, (k, v) in enumerate(rows)], "id int, locality string, rent_per_sqft double")
    got = [r["median_rps_loo"] for r in leave_one_out_median(df).orderBy("id").collect()]
    assert got == [30.0, 30.0, 20.0, 20.0, 9.0, 5.0, None, None]


@pytest.mark.parametrize("predicted,flag", [
    (85040, "Listed above model (check overpricing)"),
    (85060, "In line with model"),
    (115000, "Listed below model (possible underpricing)"),
])
def test_verdict_boundaries(spark, predicted, flag):
    from rentwise.functions.numeric import round_half_even

    df = spark.createDataFrame([(100000, predicted)], "actual long, predicted long")
    pct = round_half_even((F.col("actual") - F.col("predicted")) / F.col("actual") * 100, 1)
    assert df.select(verdict(pct).alias("v")).first()["v"] == flag


def test_cleaning_audit_adds_up(spark):
    raw = raw_rows(spark, [
        {"price": 4000}, {"price": None}, {"price": 2_000_000}, {"area_sqft": 100.0}, {"area_sqft": None},
        {"bhk": None, "area_sqft": 900.0}, {"floor": None}, {"price": 5000, "area_sqft": 1000.0}, {},
    ])
    steps = cleaning.cleaning_audit(raw).orderBy("step_no").collect()
    for a, b in zip(steps, steps[1:]):
        assert a["rows_out"] == b["rows_in"]
    for s in steps:
        assert s["removed"] == s["rows_in"] - s["rows_out"]
    assert [s["rows_out"] for s in steps] == [6, 4, 4, 4, 3]
    assert steps[0]["out_of_band"] == 2 and steps[0]["removed"] == 3
    assert steps[2]["imputed"] == 1 and steps[3]["imputed"] == 1 and steps[3]["fill_value"] == 3.0


def test_rent_by_tier_and_bedrooms_worked_by_hand(spark):
    flats = [("A", 2, 30000, 50.0), ("A", 2, 40001, 61.5), ("B", 2, 20000, None), ("B", None, 9000, 20.0),
             ("C", 1, 7000, 30.0), (None, 2, 1, 1.0)]
    listings = spark.createDataFrame(flats, "locality string, bhk int, price bigint, rent_per_sqft double")
    tiers = spark.createDataFrame([("A", "Premium"), ("B", "Premium"), ("C", None)], "locality string, tier string")
    rows = [tuple(r) for r in analysis.rent_by_tier_and_bedrooms(listings, tiers).collect()]
    # (50.0 + 61.5) / 2 = 55.75; a flat without a unit price still counts for the rent.
    assert rows == [("Premium", None, 1, 9000.0, 20.0), ("Premium", 2, 3, 30000.0, 55.8)]
