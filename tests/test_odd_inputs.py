"""Inputs that are almost right: numbers with suffixes, trailing text, late and partial deliveries."""

import numpy as np

from rentwise.config import ModelRules
from rentwise.operators.analysis import bedroom_mix, rent_by_furnishing
from rentwise.operators.history import upsert_latest
from rentwise.operators.model import cell_sums, solve
from rentwise.operators.pricing import error_by_segment, fold_error_spread
from rentwise.session import OUTPUT_KEY, output_path
from rentwise.streaming import jobs

from .builders import raw_rows


def test_a_page_merged_in_parts_equals_one_merge(spark, tmp_path):
    rows = raw_rows(spark, [{"url": f"u{k % 7}", "price": k, "scrape_page": 1} for k in range(20)])
    whole = upsert_latest(spark, str(tmp_path / "whole"), rows)
    for part in (rows.where("seq > 12"), rows.where("seq <= 12"), rows.where("seq > 5")):
        merged = upsert_latest(spark, str(tmp_path / "parts"), part)
    assert sorted(map(str, merged.collect())) == sorted(map(str, whole.collect()))


def test_first_sighting_that_arrives_late_wins_after_a_stopped_batch(spark, tmp_path):
    source, out = tmp_path / "in", tmp_path / "out"
    (out / "batch_id=0" / "_temporary").mkdir(parents=True)  # as a first batch leaves it when it is stopped
    raw_rows(spark, [{"seq": 100, "url": "a"}]).write.parquet(str(source / "1"))
    jobs.append_new_keys(str(out), ["url"])(raw_rows(spark, [{"seq": 1, "url": "z"}]).select("url"), 7)
    assert jobs._earlier_batches(spark, str(out), 3, "url string").count() == 0
    paths = str(source / "*"), str(tmp_path / "checkpoint"), str(tmp_path / "seen")
    assert [r.seq for r in jobs.first_seen(spark, *paths).collect()] == [100]
    raw_rows(spark, [{"seq": 5, "url": "a"}]).write.parquet(str(source / "2"))
    assert [r.seq for r in jobs.first_seen(spark, *paths).collect()] == [5]


def test_constant_column_has_scale_one_and_no_effect(spark):
    x = np.random.default_rng(0).normal(size=500)
    rows = [(float(v), 0.1, "one", float(2 * v + 1)) for v in x]
    rules = ModelRules(numeric_features=("x", "c"), categorical_features=("kind",))
    fit = solve(*cell_sums(spark.createDataFrame(rows, "x double, c double, kind string, t double"), rules, "t"), rules, "t")
    assert fit.scales["c"] == 1.0 and fit.coef["c"] == 0.0
    assert np.isclose(fit.coef["x"] / fit.scales["x"], 2.0)


def test_outputs_have_a_lasting_place_when_one_is_set(spark, tmp_path):
    assert output_path(spark, "/in/a", "t") != output_path(spark, "/in/a", "t")
    spark.conf.set(OUTPUT_KEY, str(tmp_path))
    try:
        assert output_path(spark, "/in/a", "t") == output_path(spark, "/in/a/", "t") != output_path(spark, "/other/a", "t")
    finally:
        spark.conf.unset(OUTPUT_KEY)


def test_segment_reports(spark):
    listings = spark.createDataFrame(
        [("x", "furnished", 2, 10, "p"), ("x", None, 2, 30, "p"), ("y", None, 2, 50, "p"), ("z", "", 0, 5, "q"), ("x", "", None, 7, "q")],
        "locality string, furnishing string, bhk int, price long, city string",
    )
    tiers = spark.createDataFrame([("x", "mid"), ("y", "mid")], "locality string, tier string")
    found = {(r.furnishing, r.tier, r.bhk): (r.n, r.mean_rent) for r in rent_by_furnishing(listings, tiers).collect()}
    assert found == {("furnished", "mid", 2): (1, 10.0), ("unknown", "mid", 2): (2, 40.0), ("", "unknown", 0): (1, 5.0), ("", "mid", None): (1, 7.0)}
    assert {(r.city, r.bedrooms): r.n for r in bedroom_mix(listings).collect()} == {("p", "2"): 3, ("q", "?"): 2}
    folds = spark.createDataFrame([(0, 2.0), (1, 4.0)], "fold int, mae_rupees double")
    assert tuple(fold_error_spread(folds).first()) == (2, 3.0, 1.0)
    errors = spark.createDataFrame([(2, 0, -10, 1.0), (2, 0, 30, 4.0)], "bhk int, solo_locality int, error long, abs_pct_error double")
    assert tuple(error_by_segment(errors).first()) == (2, 0, 2, 20.0, 2.5, 10.0)
