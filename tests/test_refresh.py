"""The end-to-end refresh resumes after a failed stage instead of starting over."""

import os

import pytest

from rentwise.plans import jobs
from rentwise.plans.market import Market
from rentwise.plans.refresh import end_to_end_refresh

from .builders import raw_rows, stations


def test_refresh_resumes_after_failure(spark, data_root, tmp_path, monkeypatch):
    out = str(tmp_path / "refresh")
    real = jobs.run_model

    def broken(m, path):
        raise RuntimeError("model stage failed")

    monkeypatch.setattr(jobs, "run_model", broken)
    with pytest.raises(RuntimeError):
        end_to_end_refresh(Market(spark, os.path.join(data_root, "sf0.001")), out)
    monkeypatch.setattr(jobs, "run_model", real)
    summary = end_to_end_refresh(Market(spark, os.path.join(data_root, "sf0.001")), out).collect()
    status = {r["stage"]: r["status"] for r in summary}
    assert status["01_scrape"] == "reused" and status["02_clean"] == "reused" and status["04_analyses"] == "reused"
    assert status["05_model"] == "built" and status["06_geo"] == "built"
    rows = {r["table_name"]: r["n_rows"] for r in summary}
    assert rows["listings"] > 0 and rows["priced_listings"] == rows["features"]
    again = end_to_end_refresh(Market(spark, os.path.join(data_root, "sf0.001")), out).collect()
    assert {r["status"] for r in again} == {"reused"}
    assert {r["table_name"]: r["n_rows"] for r in again} == rows


def test_cleaned_listings_are_written_without_a_checkpoint_before(spark, tmp_path):
    market = Market(spark, "").use(raw=raw_rows(spark, [{}, {"price": 10}, {}]), stations=stations(spark, [(18.5, 73.5)]))
    written = jobs.run_cleaning(market, str(tmp_path))
    assert [r["metro_km"] for r in written["listings"].collect()] == [0.0, 0.0]
    assert "clean" not in vars(market)
