"""Jobs that write tables: cleaning, localities and the stages built on them.

A job writes each output as Parquet under ``out_dir`` and returns the written
tables read back, so later stages start from stored data instead of
recomputing the lineage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from ..operators import cleaning
from .market import Market


def write_and_read(df: DataFrame, path: str) -> DataFrame:
    """Overwrite ``path`` with ``df`` as Parquet and return the stored table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def run_cleaning(m: Market, out_dir: str) -> dict[str, DataFrame]:
    """Write the cleaned listings table and the cleaning audit."""
    listings = write_and_read(m.cleaned(), os.path.join(out_dir, "listings"))
    audit = write_and_read(
        cleaning.cleaning_audit(m.deduped_columns("price", "area_sqft", "bhk", "floor"), m.settings.cleaning),
        os.path.join(out_dir, "cleaning_audit"),
    )
    return {"listings": listings, "cleaning_audit": audit}


def run_localities(m: Market, out_dir: str) -> dict[str, DataFrame]:
    """Write the localities table."""
    return {"localities": write_and_read(m.localities, os.path.join(out_dir, "localities"))}


def run_model(m: Market, out_dir: str) -> dict[str, DataFrame]:
    """The modelling job: features, validation, all-rows fit, pricing tables, ranking, KPIs, model."""
    from ..operators import analysis
    from .modeling import ModelRun

    run = ModelRun(m)
    tables = {
        "features": run.feature_table(),
        "fold_metrics": run.fold_metrics(),
        "predictions": run.residuals(),
        "priced_listings": run.priced(),
        "coefficients": run.drivers(),
        "locality_ranking": analysis.locality_ranking(m.localities),
        "model_metrics": run.kpis(),
        "model": run.model_table(),
    }
    return {name: write_and_read(df, os.path.join(out_dir, name)) for name, df in tables.items()}


def summary(spark, written: dict[str, DataFrame], status: dict[str, str] | None = None) -> DataFrame:
    rows = [(i + 1, name, int(df.count()), (status or {}).get(name, "built")) for i, (name, df) in enumerate(written.items())]
    return spark.createDataFrame(rows, "stage_no int, table_name string, n_rows bigint, status string")
