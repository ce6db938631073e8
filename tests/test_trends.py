"""Medians from value counts, monthly trends, source comparison, station catchments and CSV exports."""

import datetime
import math
import random
import statistics

import pytest

from rentwise.operators import partner_text, trends
from rentwise.operators.medians import exact_medians
from rentwise.sources import schemas

from .builders import raw_rows


def test_medians_of_skewed_groups_equal_a_sort(spark):
    rng = random.Random(1)
    rows = [("hot" if i % 3 else f"k{i % 7}", rng.choice([None, 1.5, 2.0, 9.0]), float(i % 11)) for i in range(2000)]
    rows += [("empty", None, None), ("half", None, 4.0)]
    got = exact_medians(spark.createDataFrame(rows, "k string, a double, b double"), ["k"], ["a", "b"]).collect()
    found = {r["k"]: r for r in got}
    assert "empty" not in found
    assert (found["half"]["a"], found["half"]["n_a"], found["half"]["b"], found["half"]["n_b"]) == (None, 0, 4.0, 1)
    for key in {r[0] for r in rows} - {"empty", "half"}:
        for at, column in ((1, "a"), (2, "b")):
            values = [r[at] for r in rows if r[0] == key and r[at] is not None]
            assert found[key][column] == statistics.median(values) and found[key][f"n_{column}"] == len(values)


def test_monthly_trend_counts_a_url_once_a_month(spark):
    def at(month, day):
        return datetime.datetime(2026, month, day, 12)

    rows = [
        {"seq": 1, "url": "a", "scraped_at": at(1, 5), "price": 40000},
        {"seq": 2, "url": "a", "scraped_at": at(1, 9), "price": 50000, "locality": " ZONE A "},
        {"seq": 2, "url": "a", "scraped_at": at(1, 9), "price": 50000, "locality": " ZONE A "},
        {"seq": 3, "url": "b", "scraped_at": at(1, 9), "price": 60000},
        {"seq": 4, "url": "a", "scraped_at": at(2, 1), "price": 70000},
        {"seq": 5, "url": "a", "scraped_at": at(4, 1), "price": 30000},
        {"seq": 6, "url": "c", "scraped_at": at(4, 1), "price": 1},
        {"seq": 7, "url": "d", "scraped_at": at(4, 1), "locality": None},
    ]
    got = trends.monthly_rent_trend(raw_rows(spark, rows)).orderBy("month").collect()
    assert [(r["locality"], r["month"].month, r["n_listings"], r["median_rent_per_sqft"], r["change_from_prev_month"]) for r in got] == [
        ("Zone A", 1, 2, 55.0, None), ("Zone A", 2, 1, 70.0, 15.0), ("Zone A", 4, 1, 30.0, None),
    ]


def test_sources_are_compared_by_locality(spark):
    names = [f.strip().split(" ")[0] for f in schemas.LISTING_TEXTS.split(",")]

    def text(**values):
        return tuple(values.get(n) for n in names)

    texts = spark.createDataFrame([
        text(text_id=2, url="u", city="C", locality="zone a", price="99000", area_sqft="1000"),
        text(text_id=1, url="u", city="C", locality="zone a", price="56k", area_sqft="1,000 Sq.Ft."),
        text(text_id=3, url="v", city="C", locality="", price="30000.0", area_sqft="1000.0"),
        text(text_id=4, url="w", city="C", locality="zone a", price="0.45 Cr", area_sqft="100000"),
    ], schemas.LISTING_TEXTS)
    partner = trends.priced_per_sqft(partner_text.partner_offers(texts))
    scraped = spark.createDataFrame([("C", "Zone A", 50.0), ("C", "Zone A", 30.0), ("C", None, 1.0)], "city string, locality string, rent_per_sqft double")
    got = {r["locality"]: tuple(r)[2:] for r in trends.compare_sources(scraped, partner).collect()}
    assert got["Zone A"] == (2, 1, 40.0, 56.0, pytest.approx(40.0))
    assert got[""] == (0, 1, None, 30.0, None) and len(got) == 2


def _km(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in x] for x in (a, b)]
    return 2 * 6371 * math.asin(math.sqrt(math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2))


def test_catchments_equal_brute_force_anywhere_on_earth(spark):
    rng = random.Random(2)
    centres = [(0.0, 0.0), (19.1, 72.9), (-45.0, 179.9999), (89.995, 10.0)]
    stations = [(i, "c", f"S{i}", *centres[i]) for i in range(4)] + [(9, "c", "far", 50.0, 50.0)]
    places = []
    for lat, lng in centres * 60:
        lng += rng.uniform(-0.02, 0.02) * (50 if lat > 80 else 1)
        places.append((min(lat + rng.uniform(-0.02, 0.02), 90.0), (lng + 180) % 360 - 180, float(rng.randint(20, 60))))
    found = trends.station_catchments(
        spark.createDataFrame(stations, "pos bigint, city_slug string, name string, lat double, lng double"),
        spark.createDataFrame([*places, (None, 1.0, 20.0)], "lat double, lng double, rent_per_sqft double"),
    ).collect()
    for r in found:
        near = [p[2] for p in places if _km((r["lat"], r["lng"]), p[:2]) <= 1.0]
        assert (r["n_listings"], r["median_rent_per_sqft"]) == (len(near), statistics.median(near) if near else None)
    assert len(found) == 5 and sum(r["n_listings"] for r in found) > 20
