"""Current-state upserts and price history: order-free, idempotent, equal to a one-shot build."""

import datetime

import pandas as pd
from pyspark.sql import functions as F

from rentwise.operators.history import merge_price_history, price_periods, upsert_latest

from .builders import raw_rows

T0 = datetime.datetime(2026, 1, 1)


def _scrapes(spark):
    rows = []
    prices = {"a": [100, 100, 200, 200, 100, None, None], "b": [50], "c": [70, 70, 80]}
    seq = 0
    for url, ps in prices.items():
        for k, p in enumerate(ps):
            seq += 1
            rows.append({"seq": seq, "url": url, "price": p, "scrape_page": 1 + k % 3,
                         "scraped_at": T0 + datetime.timedelta(days=k, hours=seq % 5)})
    # a late row for "c" that sorts first by time, and a re-delivered copy
    rows.append({"seq": 99, "url": "c", "price": 70, "scrape_page": 3, "scraped_at": T0 - datetime.timedelta(days=1)})
    raw = raw_rows(spark, rows)
    return raw.unionByName(raw.filter(F.col("seq") == 2))


def _sorted(df, keys):
    return sorted((tuple(r) for r in df.collect()), key=lambda r: tuple(str(r[k]) for k in keys))


def test_upsert_is_order_free_and_idempotent(spark, tmp_path):
    raw = _scrapes(spark)
    one_shot = upsert_latest(spark, str(tmp_path / "a"), raw)
    stepwise = None
    for page in (3, 1, 2, 1):
        stepwise = upsert_latest(spark, str(tmp_path / "b"), raw.filter(F.col("scrape_page") == page))
    assert _sorted(one_shot, [0]) == _sorted(stepwise, [0])
    got = {r["url"]: r for r in one_shot.collect()}
    assert got["a"]["n_sightings"] == 7 and got["a"]["price"] is None
    assert got["c"]["first_seen"] == T0 - datetime.timedelta(days=1)


def test_price_periods_against_pandas(spark):
    raw = _scrapes(spark)
    got = {(r["url"], r["valid_from"]): r for r in price_periods(raw).collect()}
    pdf = raw.dropDuplicates(["seq"]).select("url", "seq", "scraped_at", "price").toPandas()
    pdf = pdf.sort_values(["url", "scraped_at", "seq"])
    want = []
    for url, g in pdf.groupby("url"):
        prev = object()
        for _, r in g.iterrows():
            p = None if pd.isna(r["price"]) else int(r["price"])
            if p != prev:
                want.append([url, r["scraped_at"], None, p, 0])
                prev = p
            want[-1][4] += 1
        starts = [w for w in want if w[0] == url]
        for a, b in zip(starts, starts[1:]):
            a[2] = b[1]
    assert len(got) == len(want)
    for url, start, end, price, n in want:
        r = got[(url, start.to_pydatetime())]
        assert (r["price"], r["n_rows"]) == (price, n)
        assert (r["valid_to"] is None) == (end is None) and r["is_current"] == (end is None)


def test_history_merge_in_steps_equals_one_shot(spark, tmp_path):
    raw = _scrapes(spark)
    one = merge_price_history(spark, str(tmp_path / "one"), raw)
    merge_price_history(spark, str(tmp_path / "steps"), raw.filter(F.col("scrape_page") != 2))
    merge_price_history(spark, str(tmp_path / "steps"), raw.filter(F.col("scrape_page") == 2))
    again = merge_price_history(spark, str(tmp_path / "steps"), raw.filter(F.col("scrape_page") == 2))
    assert _sorted(one, [0, 1]) == _sorted(again, [0, 1])
