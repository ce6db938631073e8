"""Nearest neighbours, comparable flats and wards by boundary, against brute force."""

import json
import math
import random

import numpy as np
import pandas as pd
import pytest

from rentwise.config import ScaleLimits
from rentwise.operators import neighbours
from rentwise.operators.neighbours import nearest_neighbours
from rentwise.operators.spatial import _vectorised_nearest, nearest_station_km

from .builders import stations


def _km(a, b):
    (p, q), (r, s) = [[math.radians(v) for v in x] for x in (a, b)]
    h = math.sin((r - p) / 2) ** 2 + math.cos(p) * math.cos(r) * math.sin((s - q) / 2) ** 2
    return 2 * 6371.0 * math.asin(math.sqrt(min(h, 1.0)))


def _places(rng, n):
    """Crowded, spread and far-off places, some of them on both sides of the 180th meridian."""
    out = []
    for i in range(n):
        lat, lng = rng.choice([(19.0, 72.9), (0.01, 179.9999), (-89.99, 5.0), (60.0, -30.0)])
        far = rng.choice([0.0, 0.001, 0.05, 3.0])
        lng = (lng + rng.uniform(-far, far) + 180) % 360 - 180
        out.append((max(-90.0, lat + rng.uniform(-far, far)), lng or 1.0))
    return out


def test_neighbours_equal_brute_force_anywhere_on_earth(spark):
    rng = random.Random(4)
    candidates = [(rng.choice("aab"), *p, f"i{n:03}") for n, p in enumerate(_places(rng, 250))] + [("c", 10.0, 10.0, "lone")]
    points = [(rng.choice("abc"), *p) for p in _places(rng, 60)] + [("none", 1.0, 1.0)]
    got = nearest_neighbours(
        spark.createDataFrame(points, "k string, lat double, lng double"),
        spark.createDataFrame(candidates, "k string, lat double, lng double, item string"), 4, ["k"],
    ).collect()
    found = {}
    for r in got:
        found.setdefault((r["k"], r["lat"], r["lng"]), []).append(r["distance_km"])
    for k, lat, lng in set(points):
        want = sorted(_km((lat, lng), c[1:3]) for c in candidates if c[0] == k)[:4]
        assert sorted(found.get((k, lat, lng), [])) == pytest.approx(want, abs=1e-6)


def test_many_stations_give_the_same_distances_as_few(spark):
    rng = random.Random(5)
    many = stations(spark, _places(rng, 120))
    points = spark.createDataFrame([(i, *p) for i, p in enumerate(_places(rng, 80))] + [(99, None, 1.0)], "id int, lat double, lng double")
    few = {r["id"]: r["metro_km"] for r in nearest_station_km(points, many).collect()}
    grid = {r["id"]: r["metro_km"] for r in nearest_station_km(points, many, limits=ScaleLimits(max_broadcast_stations=10)).collect()}
    assert grid == pytest.approx(few, abs=0.0101) and few[99] is None and len(grid) == 81


def test_crowded_places_are_compared_with_few_others(spark, monkeypatch):
    rng = random.Random(7)
    flats = [(19.0 + rng.uniform(0, 0.002), 72.9 + rng.uniform(0, 0.002), n) for n in range(3000)]
    compared = []

    def counted(*args):
        pairs = search(*args)
        compared.append(pairs.count())
        return pairs

    search = neighbours._candidates_in
    monkeypatch.setattr(neighbours, "_candidates_in", counted)
    crowd = spark.createDataFrame(flats, "lat double, lng double, item int")
    assert nearest_neighbours(crowd.filter("item < 100"), crowd, 3).count() == 300
    assert sum(compared) < 100 * 150  # all lie within 250 m


def test_far_stations_are_left_out_before_distances(spark, monkeypatch):
    rng = np.random.default_rng(5)
    towns = np.array([[10.0, 20.0], [40.0, -70.0], [-89.9, 179.9]])
    stations = towns[rng.integers(0, 3, 900)] + rng.uniform(-0.1, 0.1, (900, 2))
    points = towns[rng.integers(0, 3, 6000)] + rng.uniform(-0.1, 0.1, (6000, 2))
    kernel = _vectorised_nearest(stations[:, 0], stations[:, 1]).func
    compared = []
    real = np.nonzero
    monkeypatch.setattr(np, "nonzero", lambda x: compared.append(x.size) or real(x))
    got = kernel(pd.Series(points[:, 0]), pd.Series(points[:, 1]))
    monkeypatch.undo()
    phi, lam = np.radians(points).T[:, :, None]
    s_phi, s_lam = np.radians(stations).T[:, None, :]
    a = np.sin((s_phi - phi) / 2) ** 2 + np.cos(phi) * np.cos(s_phi) * np.sin((s_lam - lam) / 2) ** 2
    assert np.allclose(got, (2 * 6371.0 * np.arcsin(np.sqrt(a))).min(axis=1), rtol=1e-9, atol=1e-9)
    assert sum(compared) < 0.5 * len(points) * len(stations)
