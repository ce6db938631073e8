"""Backtest of the rent model in time: each month is priced by a model of the months before it."""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, Settings
from ..functions.dates import utc_month
from ..session import materialize
from ..sources.lookups import broadcast_if_small
from .features import median_of_others, middle_values
from .localities import assign_tiers, locality_profile
from .medians import exact_medians, regrouped
from .model import cell_sums, predict_by_fold, solve
from .pricing import fold_metrics

RESULT = "month date, n_train bigint, n_test bigint, r2_log double, mae_rupees double"


def _model_rows(rows: DataFrame, around: Column, settings: Settings) -> DataFrame:
    """Model columns with gaps in the numbers; ``around`` is the unit price of the locality's other listings."""
    values = {
        "log_area": F.log1p("area_sqft"), "bhk": F.col("bhk"), "floor": F.col("floor"),
        "floor_missing": F.col("floor_missing"), "metro_km": F.col("metro_km"), "median_rps_loo": around,
    }
    return rows.select(
        "fold", "price", F.log1p(F.col("price").cast("double")).alias("log_price"),
        *[values[c].cast("double").alias(c) for c in settings.model.numeric_features],
        *[F.coalesce(c, F.lit(settings.model.unknown_level)).alias(c) for c in settings.model.categorical_features],
    )


def monthly_backtest(clean: DataFrame, settings: Settings = DEFAULT) -> DataFrame:
    """Error of the rent model per UTC month, fitted on all earlier months alone.

    Localities, tiers, leave-one-out medians, fill values and the fit are
    made anew for every month from its own training rows.  All months are
    worked on together: a listing is repeated for every later month, numbered
    ``fold``.  Medians need only counts of equal values, which are taken before
    anything is repeated.  The first month has nothing to learn from and is
    left out.  A number that no training row has counts as 0.
    """
    spark, numeric = clean.sparkSession, settings.model.numeric_features
    rows = clean.select(
        "locality", "price", "rent_per_sqft", "area_sqft", "bhk", "floor", "floor_missing", "metro_km", "furnishing",
        utc_month(F.col("scraped_at")).alias("month"),
    ).withColumn("fold", F.year("month") * 12 + F.month("month") - 1)
    months = sorted(r["fold"] for r in rows.select("fold").distinct().collect())
    if len(months) < 2:
        return spark.createDataFrame([], RESULT)

    later = {"fold": F.filter(F.array(*map(F.lit, months)), lambda m: m > F.col("fold"))}
    keys = ["fold", "locality"]
    localities = assign_tiers(locality_profile(rows, ("fold",), later), settings.tiers, ("fold",))
    middle = middle_values(rows, keys, "rent_per_sqft", later)
    localities = materialize(localities.select(*keys, "tier", "median_rent_per_sqft").join(middle, keys, "left"))
    localities = broadcast_if_small(localities)

    others = median_of_others(regrouped(rows, later), localities, keys, "rent_per_sqft", "median_rps_loo")
    known = materialize(_model_rows(others, F.col("median_rps_loo"), settings))
    fills = F.broadcast(  # one row per month
        materialize(exact_medians(known, ["fold"], numeric)).select("fold", *[F.col(c).alias(f"_{c}") for c in numeric])
    )

    def filled(df: DataFrame) -> DataFrame:
        values = {c: F.coalesce(c, f"_{c}", F.lit(0.0)) for c in numeric}
        return df.join(fills, "fold").withColumns(values).drop(*[f"_{c}" for c in numeric])

    cells, shift = cell_sums(filled(known), settings.model, by="fold")
    fits = {int(m): solve(part, shift, settings.model) for m, part in cells.groupby("grp")}
    sizes = [(int(m), datetime.date(int(m) // 12, int(m) % 12 + 1, 1), int(n)) for m, n in cells.groupby("grp")["n"].sum().items()]

    tested = rows.filter(F.col("fold") > months[0]).join(localities, ["fold", "locality"], "left")
    scored = filled(_model_rows(tested, F.col("median_rent_per_sqft"), settings)).withColumn("pred_log", predict_by_fold(fits))
    errors = fold_metrics(scored.withColumns({"actual_rent": F.col("price"), "predicted_rent": F.expm1("pred_log")}))
    return errors.join(F.broadcast(spark.createDataFrame(sizes, "fold int, month date, n_train bigint")), "fold").select(
        "month", "n_train", F.col("n").alias("n_test"), "r2_log", "mae_rupees"
    )
