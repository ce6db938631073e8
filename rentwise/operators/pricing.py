"""Validation metrics, per-listing predictions, pricing verdicts and dashboard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, VERDICT_ABOVE, VERDICT_BELOW, VERDICT_IN_LINE, ModelRules, TriageRules
from ..functions.numeric import round_half_even
from ..sources.lookups import broadcast_if_small
from .ordering import dense_index


def fold_metrics(scored: DataFrame) -> DataFrame:
    """Per fold: rows, R^2 of log rent around the fold mean, mean absolute rupee error."""
    err2 = (F.col("log_price") - F.col("pred_log")) ** 2
    return (
        scored.groupBy("fold")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum(err2).alias("_sse"),
            (F.var_pop("log_price") * F.count(F.lit(1))).alias("_sst"),
            F.avg(F.abs(F.col("actual_rent") - F.col("predicted_rent"))).alias("mae_rupees"),
        )
        .select(
            F.col("fold").cast("int"),
            F.col("n").cast("bigint"),
            (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_sst"))).alias("r2_log"),
            "mae_rupees",
        )
        .orderBy("fold")
    )


def pooled_metrics(scored: DataFrame) -> DataFrame:
    """Pooled out-of-fold R^2 (log), MAE and RMSE (rupees), in-sample R^2 and the gap."""
    oof = F.lit(1.0) - F.try_divide(F.avg((F.col("log_price") - F.col("pred_log")) ** 2), F.var_pop("log_price"))
    ins = F.lit(1.0) - F.try_divide(F.avg((F.col("log_price") - F.col("fit_log")) ** 2), F.var_pop("log_price"))
    diff = F.col("actual_rent") - F.col("predicted_rent")
    return scored.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_listings"),
        oof.alias("oof_r2"),
        F.avg(F.abs(diff)).alias("mae_rupees"),
        F.sqrt(F.avg(diff * diff)).alias("rmse_rupees"),
        ins.alias("in_sample_r2"),
    ).withColumn("gap", F.col("in_sample_r2") - F.col("oof_r2")).select(
        "n_listings", "oof_r2", "mae_rupees", "rmse_rupees", "in_sample_r2", "gap"
    )


def residuals(scored: DataFrame) -> DataFrame:
    """Rounded actual and predicted rent, error, absolute percent error and the solo flag."""
    pred = round_half_even(F.col("predicted_rent"), 0).cast("bigint")
    err = F.col("actual_rent") - F.col("predicted_rent_r")
    return (
        scored.withColumn("predicted_rent_r", pred)
        .select(
            "url",
            "locality",
            F.col("tier"),
            F.col("clean_bhk").alias("bhk"),
            "area_sqft",
            F.col("clean_metro_km").alias("metro_km"),
            F.col("actual_rent").cast("bigint"),
            F.col("predicted_rent_r").alias("predicted_rent"),
            err.cast("bigint").alias("error"),
            round_half_even(F.abs(err) / F.col("actual_rent") * 100, 1).alias("abs_pct_error"),
            F.col("solo_locality").cast("int"),
        )
    )


def verdict(pct_error, pct: float = DEFAULT.model.verdict_pct):
    return (
        F.when(pct_error.isNull(), F.lit(None).cast("string"))
        .when(pct_error >= pct, F.lit(VERDICT_ABOVE))
        .when(pct_error <= -pct, F.lit(VERDICT_BELOW))
        .otherwise(F.lit(VERDICT_IN_LINE))
    )


PRICED_COLUMNS = [
    "listing_id", "url", "locality", "tier", "bhk", "area_sqft", "furnishing", "floor", "metro_km", "lat", "lng",
    "actual_rent", "predicted_rent", "error", "pct_error", "abs_pct_error", "solo_locality", "pricing_flag",
    "median_rent", "median_rent_per_sqft",
]


def priced_listings(scored: DataFrame, localities: DataFrame, rules: ModelRules = DEFAULT.model) -> DataFrame:
    """Per-listing verdict at +/- the verdict band, with ids, geo and locality medians.

    Everything comes from the scored rows in one projection; only the
    locality medians are joined (one row per locality), and ids are dense
    positions in seq order.
    """
    pred = round_half_even(F.col("predicted_rent"), 0).cast("bigint")
    err = F.col("actual_rent") - F.col("_pred_r")
    pct = round_half_even(F.col("error") / F.col("actual_rent") * 100, 1)
    meds = broadcast_if_small(localities.select("locality", "median_rent", "median_rent_per_sqft"))
    base = scored.select(
        "url", "seq", "locality", "tier", F.col("clean_bhk").alias("bhk"), "area_sqft", "furnishing", "floor",
        round_half_even(F.col("clean_metro_km"), 2).alias("metro_km"), "lat", "lng",
        F.col("actual_rent").cast("bigint"), "predicted_rent", F.col("solo_locality").cast("int"),
    ).withColumn("_pred_r", pred).withColumn("error", err.cast("bigint"))
    joined = dense_index(base.join(meds, "locality", "left"), [F.col("seq").asc()], "listing_id")
    return joined.select(
        F.col("listing_id").cast("bigint"),
        "url", "locality", "tier", "bhk", "area_sqft", "furnishing", "floor", "metro_km", "lat", "lng",
        "actual_rent", F.col("_pred_r").alias("predicted_rent"), "error",
        pct.alias("pct_error"),
        F.abs(pct).alias("abs_pct_error"),
        "solo_locality",
        verdict(pct, rules.verdict_pct).alias("pricing_flag"),
        "median_rent", "median_rent_per_sqft",
    )


def worst_predictions(scored: DataFrame, top: int = 5) -> DataFrame:
    """Largest absolute out-of-fold errors (unrounded), ties by URL (a distributed top-k)."""
    return (
        scored.select(
            "url", "locality", F.col("clean_bhk").alias("bhk"), F.col("actual_rent").cast("bigint"),
            "predicted_rent",
            F.abs(F.col("actual_rent") - F.col("predicted_rent")).alias("abs_error"),
            F.col("solo_locality").cast("int"),
        )
        .orderBy(F.col("abs_error").desc(), F.col("url").asc())
        .limit(top)
    )


def price_drivers(coefficients: DataFrame) -> DataFrame:
    """Coefficients as percent effects on rent, largest absolute effect first."""
    return (
        coefficients.filter(F.col("feature") != "intercept")
        .select(
            "feature",
            "coef_log",
            round_half_even(F.expm1(F.col("coef_log")) * 100, 1).alias("effect_pct"),
        )
        .orderBy(F.abs(F.col("coef_log")).desc(), F.col("feature").asc())
    )


def top_drivers(drivers: DataFrame, top: int = 10) -> DataFrame:
    """The features with the largest absolute coefficients, shown from most negative effect up."""
    picked = drivers.orderBy(F.abs(F.col("coef_log")).desc(), F.col("feature").asc()).limit(top)
    return picked.select("feature", "effect_pct").orderBy(F.col("effect_pct").asc(), F.col("feature").asc())


def comparison_series(priced: DataFrame) -> DataFrame:
    """Points of the predicted-against-actual chart plus the shared axis bound."""
    bound = priced.agg(
        F.max(F.greatest(F.col("actual_rent"), F.col("predicted_rent"))).alias("_mx")
    ).select((F.col("_mx") * F.lit(1.02)).cast("bigint").alias("axis_max"))
    return priced.crossJoin(F.broadcast(bound)).select(
        "listing_id", "actual_rent", "predicted_rent", "pricing_flag", "area_sqft", "tier", "lat", "lng", "axis_max"
    )


def segment_summary(priced: DataFrame) -> DataFrame:
    """Counts, mean rent, furnishing mix and verdict mix per tier and bedrooms."""
    f, v = F.col("furnishing"), F.col("pricing_flag")
    return priced.groupBy("tier", "bhk").agg(
        F.count(F.lit(1)).cast("bigint").alias("n"),
        F.avg("actual_rent").alias("mean_rent"),
        F.count_if(f == "furnished").cast("bigint").alias("n_furnished"),
        F.count_if(f == "semi-furnished").cast("bigint").alias("n_semi_furnished"),
        F.count_if(f == "unfurnished").cast("bigint").alias("n_unfurnished"),
        F.count_if(v == VERDICT_ABOVE).cast("bigint").alias("n_above"),
        F.count_if(v == VERDICT_BELOW).cast("bigint").alias("n_below"),
        F.count_if(v == VERDICT_IN_LINE).cast("bigint").alias("n_in_line"),
    )


def pricing_triage(priced: DataFrame, localities: DataFrame, rules: TriageRules = DEFAULT.triage) -> DataFrame:
    """Route listings: manual pricing for large flats, solo or thin localities; else review or auto."""
    counts = broadcast_if_small(localities.select("locality", "n_listings"))
    df = priced.join(counts, "locality", "left").withColumn(
        "n_listings", F.coalesce(F.col("n_listings"), F.lit(0)).cast("bigint")
    )
    manual = (
        (F.col("bhk") > rules.max_auto_bhk)
        | (F.col("solo_locality") == 1)
        | (F.col("n_listings") < rules.min_locality_listings)
    )
    route = (
        F.when(F.coalesce(manual, F.lit(False)), F.lit("manual"))
        .when(F.abs(F.col("error")) > rules.review_gap_rupees, F.lit("review"))
        .otherwise(F.lit("auto"))
    )
    return df.select("listing_id", "url", "bhk", "n_listings", "error", route.alias("route"))


def model_kpis(folds: DataFrame, pooled: DataFrame, clean: DataFrame) -> DataFrame:
    """Headline figures as a long metric/value table."""
    f = folds.agg(F.avg("r2_log").alias("cv_r2"), F.stddev_pop("r2_log").alias("cv_r2_std"))
    loc = (
        clean.filter(F.col("locality").isNotNull())
        .groupBy("locality")
        .agg(F.count(F.lit(1)).alias("_n"))
        .agg(F.count(F.lit(1)).alias("n_localities"), F.count_if(F.col("_n") == 1).alias("n_solo"))
    )
    row = f.crossJoin(pooled).crossJoin(loc)
    metrics = F.array(
        *[
            F.struct(F.lit(name).alias("metric"), expr.cast("double").alias("value"))
            for name, expr in [
                ("cv_r2", round_half_even(F.col("cv_r2"), 3)),
                ("cv_r2_std", round_half_even(F.col("cv_r2_std"), 3)),
                ("oof_r2", round_half_even(F.col("oof_r2"), 3)),
                ("mae_rupees", round_half_even(F.col("mae_rupees"), 0)),
                ("rmse_rupees", round_half_even(F.col("rmse_rupees"), 0)),
                ("n_listings", F.col("n_listings")),
                ("n_localities", F.col("n_localities")),
                ("n_solo", F.col("n_solo")),
            ]
        ]
    )
    return row.select(F.inline(metrics))


def fold_error_spread(folds: DataFrame) -> DataFrame:
    """Mean and population deviation of the folds' mean errors in rupees."""
    return folds.agg(
        F.count("mae_rupees").alias("n_folds"), F.avg("mae_rupees").alias("mae_mean"), F.stddev_pop("mae_rupees").alias("mae_std")
    )


def error_by_segment(residuals: DataFrame) -> DataFrame:
    """Size, typical error and bias of the predictions per bedroom count and single-listing flag."""
    return residuals.groupBy("bhk", "solo_locality").agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.abs("error")).alias("mae_rupees"),
        F.median("abs_pct_error").alias("median_abs_pct_error"),
        F.avg("error").alias("bias_rupees"),
    )
