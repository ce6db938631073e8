"""The monthly backtest equals a fit by NumPy on the earlier months alone."""

import datetime
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.operators.backtest import monthly_backtest
from rentwise.operators.features import middle_values
from rentwise.operators.medians import exact_medians

SCHEMA = (
    "url string, scraped_at timestamp, locality string, price bigint, rent_per_sqft double, area_sqft double, bhk int, "
    "floor double, floor_missing int, metro_km double, furnishing string"
)
PLACES = {"A": 30.0, "B": 60.0, "C": 90.0}


def _rows(n):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        place = rng.choice("ABC")
        area = float(rng.randint(300, 2000))
        price = int(area * PLACES[place] * rng.uniform(0.8, 1.2))
        rows.append((
            f"u{i}", datetime.datetime(2025, 11, 1) + datetime.timedelta(days=rng.choice([3, 33, 95])), place, price, round(price / area, 1),
            area, rng.randint(1, 4), float(rng.randint(0, 9)), rng.randint(0, 1), rng.uniform(0, 3), rng.choice(["furnished", "bare", None]),
        ))
    return rows


def _by_numpy(train, test):
    """Squared log error and mean rupee error of least squares with all indicators."""
    unit = {p: [r[4] for r in train if r[2] == p] for p in PLACES}
    order = sorted(PLACES, key=lambda p: statistics.median(unit[p]))

    def features(r, around):
        row = [np.log1p(r[5]), r[6], r[7], r[8], r[9], around]
        return row + [r[10] == v for v in ("furnished", "bare", None)] + [r[2] == p for p in order] + [1.0]

    x = []
    for r in train:
        others = list(unit[r[2]])
        others.remove(r[4])
        x.append(features(r, statistics.median(others)))
    y = np.log1p([r[3] for r in train])
    solution = np.linalg.lstsq(np.array(x, float), y, rcond=None)[0]
    p = np.array([features(r, statistics.median(unit[r[2]])) for r in test], float) @ solution
    true = np.array([r[3] for r in test])
    t = np.log1p(true)
    return 1 - ((t - p) ** 2).sum() / ((t - t.mean()) ** 2).sum(), np.abs(true - np.expm1(p)).mean()


def test_each_month_is_priced_from_earlier_months(spark):
    rows = _rows(240)
    got = monthly_backtest(spark.createDataFrame(rows, SCHEMA)).orderBy("month").collect()
    months = sorted({r[1].date().replace(day=1) for r in rows})
    assert [r["month"] for r in got] == months[1:] and len(got) == 2
    for r in got:
        train = [x for x in rows if x[1].date() < r["month"]]
        test = [x for x in rows if x[1].date().replace(day=1) == r["month"]]
        assert (r["n_train"], r["n_test"]) == (len(train), len(test))
        assert (r["r2_log"], r["mae_rupees"]) == pytest.approx(_by_numpy(train, test), rel=1e-6)


def test_one_listing_is_enough_to_learn_from(spark):
    first, second = _rows(2)
    first = (first[0], datetime.datetime(2025, 1, 5), *first[2:])
    table = spark.createDataFrame([first, second], SCHEMA)
    (row,) = monthly_backtest(table).collect()
    assert (row["n_train"], row["n_test"], row["r2_log"]) == (1, 1, None)
    assert row["mae_rupees"] == pytest.approx(abs(first[3] - second[3]))
    assert monthly_backtest(table.filter("url = 'u0'")).collect() == []


def test_values_are_counted_before_listings_are_repeated(spark):
    rows = [(m, place, float(v)) for m in range(4) for place in "AB" for v in range(m + 2)]
    table = spark.createDataFrame(rows, "fold int, place string, value double")
    later = {"fold": F.filter(F.array(*map(F.lit, range(4))), lambda m: m > F.col("fold"))}
    got = exact_medians(table, ["fold", "place"], ["value"], later).collect()
    known = {(m, p): [v for seen, place, v in rows if seen < m and place == p] for m in range(1, 4) for p in "AB"}
    assert {(r["fold"], r["place"]): (r["value"], r["n_value"]) for r in got} == {
        k: (statistics.median(v), len(v)) for k, v in known.items()
    }
    middle = {(r["fold"], r["place"]): tuple(r)[2:] for r in middle_values(table, ["fold", "place"], "value", later).collect()}
    for k, v in known.items():
        ordered = [None, *sorted(v), None, None]
        assert middle[k] == (len(v), *ordered[len(v) // 2 : len(v) // 2 + 3])
