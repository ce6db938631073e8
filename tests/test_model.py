"""The moment-sum least-squares fit against NumPy, fold handling and scoring."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from rentwise.config import DEFAULT
from rentwise.operators import model
from rentwise.plans.market import Market
from rentwise.plans.modeling import ModelRun

NUM = list(DEFAULT.model.numeric_features)


def _design(rows, levels, fit_rows):
    """Centred, scaled design from the training rows' statistics, as the pipeline defines it."""
    x = np.array([[r[c] for c in NUM] for r in fit_rows], dtype=float)
    mu, sd = x.mean(axis=0), x.std(axis=0)
    sd[sd == 0] = 1.0
    present = [lv for lv in levels if any(r[lv[0]] == lv[1] for r in fit_rows)]

    def build(rs):
        z = (np.array([[r[c] for c in NUM] for r in rs], dtype=float) - mu) / sd
        d = np.array([[1.0 if r[c] == v else 0.0 for c, v in present] for r in rs], dtype=float).reshape(len(rs), -1)
        return np.hstack([z, d])

    return build, present


@pytest.fixture(scope="module")
def run(spark, data_root):
    return ModelRun(Market(spark, os.path.join(data_root, "sf0.001")))


def test_all_rows_fit_matches_numpy_min_norm(run):
    rows = run.frame.collect()
    build, present = _design(rows, run.levels, rows)
    x = build(rows)
    y = np.array([r["log_price"] for r in rows])
    xc, yc = x - x.mean(axis=0), y - y.mean()
    beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
    fit = run.full_fit
    ours = np.array([fit.coef[c] for c in NUM] + [fit.level_coef[lv] for lv in present])
    assert np.allclose(ours, beta, rtol=1e-6, atol=1e-8)
    pred_np = y.mean() + xc @ beta
    pred_ours = np.array([r["fit_log"] for r in run.scored.orderBy("url").collect()])
    order = np.argsort([r["url"] for r in rows])
    assert np.allclose(pred_ours, pred_np[order], rtol=1e-9, atol=1e-7)


def test_indicator_blocks_sum_to_zero(run):
    fit = run.full_fit
    for col in DEFAULT.model.categorical_features:
        block = [b for (c, _), b in fit.level_coef.items() if c == col]
        assert abs(sum(block)) < 1e-8


def test_out_of_fold_predictions_match_numpy(run):
    rows = run.frame.collect()
    scored = {r["url"]: r["pred_log"] for r in run.scored.collect()}
    for f in sorted({r["fold"] for r in rows}):
        train = [r for r in rows if r["fold"] != f]
        test = [r for r in rows if r["fold"] == f]
        build, _ = _design(rows, run.levels, train)
        xt = build(train)
        y = np.array([r["log_price"] for r in train])
        beta = np.linalg.lstsq(xt - xt.mean(axis=0), y - y.mean(), rcond=None)[0]
        pred = y.mean() + (build(test) - xt.mean(axis=0)) @ beta
        assert np.allclose([scored[r["url"]] for r in test], pred, rtol=1e-9, atol=1e-7)


def test_level_seen_in_one_fold_adds_nothing_there(spark):
    rows = []
    for i in range(40):
        fold = i % 2
        furn = "rare" if (fold == 1 and i < 10) else ("a" if i % 3 else "b")
        rows.append((f"u{i}", fold, 10 + (i % 7) * 0.1, *[float((i * (k + 3)) % 11) for k in range(6)], furn, "mid"))
    schema = "url string, fold int, log_price double, " + ", ".join(f"{c} double" for c in NUM) + ", furnishing string, tier string"
    df = spark.createDataFrame(rows, schema)
    fits, _ = model.fit_per_fold(df)
    assert ("furnishing", "rare") not in fits[1].level_coef
    with_rare = df.filter(F.col("furnishing") == "rare").select(fits[1].predict().alias("p")).collect()
    as_if_unknown = (
        df.filter(F.col("furnishing") == "rare").withColumn("furnishing", F.lit("zzz")).select(fits[1].predict().alias("p")).collect()
    )
    assert [r["p"] for r in with_rare] == [r["p"] for r in as_if_unknown]


def test_saved_model_reproduces_predictions(run, spark):
    table = run.model_table().collect()
    fit, fills = model.fit_from_model_table(table, NUM, DEFAULT.model.categorical_features)
    a = run.frame.select("url", run.full_fit.predict().alias("p")).orderBy("url").collect()
    b = run.frame.select("url", fit.predict().alias("p")).orderBy("url").collect()
    assert np.allclose([r["p"] for r in a], [r["p"] for r in b])
    assert set(fills) == set(NUM)


SCHEMA = "url string, fold int, log_price double, " + ", ".join(f"{c} double" for c in NUM) + ", furnishing string, tier string"


def test_more_than_a_thousand_levels_fit(spark):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(4400):
        x = rng.normal(size=6)
        level = i % 1100
        price = 10 + 0.3 * x[0] - 0.2 * x[4] + 0.001 * level
        rows.append((f"u{i}", i // 1100 % 2, float(price), *map(float, x), f"kind {level}", ("mid", "budget")[i // 2200]))
    df = spark.createDataFrame(rows, SCHEMA)
    fits, full = model.fit_per_fold(df)
    assert len([lv for lv in full.level_coef if lv[0] == "furnishing"]) == 1100
    assert full.level_coef["furnishing", "kind 1099"] - full.level_coef["furnishing", "kind 99"] == pytest.approx(1.0)
    got = df.select("log_price", full.predict().alias("all"), model.predict_by_fold(fits).alias("other")).toPandas()
    assert np.allclose(got["all"], got.log_price) and np.allclose(got["other"], got.log_price)


def test_rare_level_keeps_its_effect_beside_very_many_rows(spark):
    rng = np.random.default_rng(5)
    effect = {"a": 0.0, "b": 0.1, "rare": 0.5}
    rows = []
    for i in range(600):
        x = rng.normal(size=6)
        level = "rare" if i < 20 else "ab"[i % 2]
        tier = ("mid", "budget", "premium")[i % 3]
        price = 10 + 0.3 * x[0] + effect[level] + (0.2 if tier == "premium" else 0.0)
        rows.append((f"u{i}", 0, float(price), *map(float, x), level, tier))
    cells, shift = model.cell_sums(spark.createDataFrame(rows, SCHEMA))
    many = cells["furnishing"] != "rare"
    summed = [c for c in cells.columns if c == "n" or c[:2] in ("s_", "m_")]
    cells[summed] = cells[summed].astype(float)
    cells.loc[many, summed] *= 2e12 / 580
    fit = model.solve(cells, shift)
    assert fit.level_coef["furnishing", "rare"] - fit.level_coef["furnishing", "a"] == pytest.approx(0.5, abs=1e-6)
    assert fit.level_coef["tier", "premium"] - fit.level_coef["tier", "mid"] == pytest.approx(0.2, abs=1e-6)


def test_column_constant_in_the_training_folds_has_no_effect(spark):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(60):
        x = [float(v) for v in rng.normal(size=6)]
        x[3] = 0.1 if i % 2 else float(i)
        rows.append((f"u{i}", i % 2, 10 + x[0], *x, "ab"[i % 3 == 0], "mid"))
    fits, _ = model.fit_per_fold(spark.createDataFrame(rows, SCHEMA))
    assert fits[0].scales[NUM[3]] == 1.0 and fits[0].coef[NUM[3]] == 0.0
    assert fits[1].scales[NUM[3]] > 1.0
