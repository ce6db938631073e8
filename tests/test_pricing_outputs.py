"""Dashboard and pricing tables derived from the model, checked against their definitions."""

import math
import os

import pandas as pd
import pytest

from rentwise.config import VERDICT_ABOVE, VERDICT_BELOW, VERDICT_IN_LINE
from rentwise.operators import pricing
from rentwise.plans.market import Market
from rentwise.plans.modeling import ModelRun

from .builders import stations


@pytest.fixture(scope="module")
def run(spark, data_root):
    return ModelRun(Market(spark, os.path.join(data_root, "sf0.001")))


@pytest.fixture(scope="module")
def priced(run):
    return run.priced().toPandas()


def test_priced_ids_and_flags(priced):
    assert sorted(priced["listing_id"]) == list(range(1, len(priced) + 1))
    assert priced["url"].is_unique
    for _, r in priced.iterrows():
        want = VERDICT_ABOVE if r["pct_error"] >= 15 else VERDICT_BELOW if r["pct_error"] <= -15 else VERDICT_IN_LINE
        assert r["pricing_flag"] == want
        assert r["error"] == r["actual_rent"] - r["predicted_rent"]


def test_segment_summary_adds_up(run, priced):
    seg = pricing.segment_summary(run.priced()).toPandas()
    assert (seg["n_above"] + seg["n_below"] + seg["n_in_line"] == seg["n"]).all()
    assert seg["n"].sum() == len(priced)


def test_triage_follows_the_rule(run, priced):
    tri = pricing.pricing_triage(run.priced(), run.m.localities).toPandas().set_index("url")
    sizes = run.m.localities.select("locality", "n_listings").toPandas().set_index("locality")["n_listings"]
    for _, r in priced.iterrows():
        n = int(sizes.get(r["locality"], 0)) if isinstance(r["locality"], str) else 0
        manual = r["bhk"] >= 4 or r["solo_locality"] == 1 or n < 5
        want = "manual" if manual else ("review" if abs(r["error"]) > 29000 else "auto")
        assert tri.loc[r["url"], "route"] == want and tri.loc[r["url"], "n_listings"] == n


def test_comparison_axis_bound(run, priced):
    comp = pricing.comparison_series(run.priced()).toPandas()
    top = max(priced["actual_rent"].max(), priced["predicted_rent"].max())
    assert (comp["axis_max"] == math.trunc(top * 1.02)).all() and len(comp) == len(priced)


def test_drivers_and_worst_predictions(run):
    drivers = run.drivers().toPandas()
    top = pricing.top_drivers(run.drivers()).toPandas()
    ranked = drivers.assign(a=drivers["coef_log"].abs()).sort_values(["a", "feature"], ascending=[False, True])
    assert set(top["feature"]) == set(ranked["feature"].head(10))
    assert list(top["effect_pct"]) == sorted(top["effect_pct"])
    scored = run.scored.select("url", "actual_rent", "predicted_rent").toPandas()
    scored["abs_error"] = (scored["actual_rent"] - scored["predicted_rent"]).abs()
    want = scored.sort_values(["abs_error", "url"], ascending=[False, True]).head(5)
    got = pricing.worst_predictions(run.scored).toPandas()
    assert list(got["url"]) == list(want["url"])
    assert pd.Series(got["abs_error"]).is_monotonic_decreasing


def test_fold_and_pooled_metrics_match_pandas(run):
    s = run.scored.select("fold", "log_price", "pred_log", "fit_log", "actual_rent", "predicted_rent").toPandas()
    folds = run.fold_metrics().toPandas().set_index("fold")
    for f, g in s.groupby("fold"):
        sse = ((g["log_price"] - g["pred_log"]) ** 2).sum()
        sst = ((g["log_price"] - g["log_price"].mean()) ** 2).sum()
        assert folds.loc[f, "n"] == len(g)
        assert math.isclose(folds.loc[f, "r2_log"], 1 - sse / sst, rel_tol=1e-9)
        assert math.isclose(folds.loc[f, "mae_rupees"], (g["actual_rent"] - g["predicted_rent"]).abs().mean(), rel_tol=1e-9)
    pooled = run.pooled_metrics().first()
    var = s["log_price"].var(ddof=0)
    oof = 1 - ((s["log_price"] - s["pred_log"]) ** 2).mean() / var
    ins = 1 - ((s["log_price"] - s["fit_log"]) ** 2).mean() / var
    assert math.isclose(pooled["oof_r2"], oof, rel_tol=1e-9) and math.isclose(pooled["in_sample_r2"], ins, rel_tol=1e-9)
    assert math.isclose(pooled["rmse_rupees"], math.sqrt(((s["actual_rent"] - s["predicted_rent"]) ** 2).mean()), rel_tol=1e-9)
    kpis = {r["metric"]: r["value"] for r in run.kpis().collect()}
    assert kpis["n_listings"] == len(s) and math.isclose(kpis["oof_r2"], round(oof, 3), abs_tol=1e-9)


def test_scoring_covers_every_deduplicated_listing(run):
    from rentwise.operators.scoring import score_listings

    m = run.m
    scored = score_listings(m.deduped, run.model_table().collect(), m.localities, m.stations, m.settings).toPandas()
    assert scored["url"].is_unique and len(scored) == m.deduped.count()
    no_price = scored[scored["price"].isna() | (scored["price"] == 0)]
    assert no_price["pct_error"].isna().all() and no_price["pricing_flag"].isna().all()
    assert (scored["fair_rent"] > 0).all()
