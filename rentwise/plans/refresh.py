"""End-to-end refresh: every stage in order, resumable after a failed stage.

Stages write under one output folder; a stage is done once its marker file
exists.  A re-run skips finished stages and reads their stored tables, so a
failure in, say, the model stage resumes there instead of re-scraping.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame

from ..operators import analysis
from ..sources import storage
from . import jobs, scraping
from .geo_jobs import write_geo_by_city
from .market import Market

_DONE = "_STAGE_DONE"


def _stage(m: Market, out_dir: str, name: str, build: Callable[[str], dict[str, DataFrame]],
           status: dict[str, str]) -> dict[str, DataFrame]:
    path = os.path.join(out_dir, name)
    marker = os.path.join(path, _DONE)
    if storage.exists(m.spark, marker):
        status[name] = "reused"
        return {t: m.spark.read.parquet(os.path.join(path, t)) for t in _tables_of(m, path)}
    written = build(path)
    storage.touch(m.spark, marker)
    status[name] = "built"
    return written


def _tables_of(m: Market, path: str) -> list[str]:
    jvm = m.spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(m.spark.sparkContext._jsc.hadoopConfiguration())
    return sorted(st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory())


def end_to_end_refresh(m: Market, out_dir: str) -> DataFrame:
    """Rebuild raw listings, clean listings, localities, analyses, model outputs and geo files."""
    status: dict[str, str] = {}
    spark = m.spark
    written: dict[str, DataFrame] = {}

    def raw_stage(path):
        raw = scraping.scrape_raw_listings(m.table("listing_pages"), m.table("cities"))
        return {"raw_listings": jobs.write_and_read(raw, os.path.join(path, "raw_listings"))}

    written.update(_stage(m, out_dir, "01_scrape", raw_stage, status))
    cleaned = _stage(m, out_dir, "02_clean", lambda p: jobs.run_cleaning(m, p), status)
    written.update(cleaned)
    m.use(clean=cleaned["listings"])
    locs = _stage(m, out_dir, "03_localities", lambda p: jobs.run_localities(m, p), status)
    written.update(locs)
    m.use(localities=locs["localities"])

    def analyses(path):
        return {
            "rent_by_tier_and_bedrooms": jobs.write_and_read(
                analysis.rent_by_tier_and_bedrooms(m.clean, m.localities), os.path.join(path, "rent_by_tier_and_bedrooms")),
            "locality_rank_gap": jobs.write_and_read(
                analysis.locality_rank_gap(m.localities), os.path.join(path, "locality_rank_gap")),
            "transit_premium": jobs.write_and_read(
                analysis.transit_premium(m.localities), os.path.join(path, "transit_premium")),
        }

    written.update(_stage(m, out_dir, "04_analyses", analyses, status))
    written.update(_stage(m, out_dir, "05_model", lambda p: jobs.run_model(m, p), status))

    def geo_stage(path):
        counts = write_geo_by_city(m, os.path.join(out_dir, "geo_files"))
        return {"geo_counts": jobs.write_and_read(counts, os.path.join(path, "geo_counts"))}

    written.update(_stage(m, out_dir, "06_geo", geo_stage, status))
    stage_of = {}
    for stage in ("01_scrape", "02_clean", "03_localities", "04_analyses", "05_model", "06_geo"):
        for t in _tables_of(m, os.path.join(out_dir, stage)):
            stage_of[t] = stage
    rows = [
        (i + 1, stage_of.get(name, ""), name, int(df.count()), status.get(stage_of.get(name, ""), "built"))
        for i, (name, df) in enumerate(written.items())
    ]
    return spark.createDataFrame(rows, "step int, stage string, table_name string, n_rows bigint, status string")
