"""The rent model run: features, folds, fits, out-of-fold scores and pricing tables."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators import analysis, features, model, pricing
from ..session import materialize
from .market import Market


class ModelRun:
    """One modelling run over a market's cleaned listings.

    The model rows feed the fill values, level discovery, the model's sums
    and every output, so they are checkpointed once (written to the
    session's checkpoint folder), which also cuts their lineage back to the
    raw scan; the median fills are a projection over the stored rows.
    """

    def __init__(self, market: Market):
        self.m = market
        self.rules = market.settings.model

    @cached_property
    def _frame_and_fills(self):
        def prepare(rows):
            return analysis.flag_solo_localities(features.assign_folds(rows, "url", self.rules))

        return features.model_frame(self.m.clean, self.m.localities, self.rules, materialize, prepare)

    @property
    def frame(self) -> DataFrame:
        return self._frame_and_fills[0]

    @property
    def fills(self) -> dict[str, float]:
        return self._frame_and_fills[1]

    @cached_property
    def levels(self) -> list[tuple[str, str]]:
        return features.category_levels(self.frame, self.rules.categorical_features)

    @cached_property
    def _fits(self):
        return model.fit_per_fold(self.frame, self.rules)

    @property
    def fold_fits(self) -> dict[int, model.LinearFit]:
        return self._fits[0]

    @property
    def full_fit(self) -> model.LinearFit:
        return self._fits[1]

    @cached_property
    def scored(self) -> DataFrame:
        """Model rows with out-of-fold and in-sample predictions."""
        pred = model.predict_by_fold(self.fold_fits)
        return self.frame.select(
            "*",
            pred.alias("pred_log"),
            self.full_fit.predict().alias("fit_log"),
            F.col("price").cast("bigint").alias("actual_rent"),
        ).withColumn("predicted_rent", F.expm1("pred_log"))

    # ---- tables

    def feature_table(self) -> DataFrame:
        return self.frame.select(*features.FEATURE_COLUMNS)

    def coefficients(self) -> DataFrame:
        return model.coefficient_table(self.m.spark, self.full_fit)

    def cross_val_predictions(self) -> DataFrame:
        return self.scored.select(
            "url", "fold", "log_price", "pred_log", "actual_rent", "predicted_rent"
        )

    def fold_metrics(self) -> DataFrame:
        return pricing.fold_metrics(self.scored)

    def pooled_metrics(self) -> DataFrame:
        return pricing.pooled_metrics(self.scored)

    def residuals(self) -> DataFrame:
        return pricing.residuals(self.scored)

    def priced(self) -> DataFrame:
        return pricing.priced_listings(self.scored, self.m.localities, self.rules)

    def drivers(self) -> DataFrame:
        return pricing.price_drivers(self.coefficients())

    def kpis(self) -> DataFrame:
        return pricing.model_kpis(self.fold_metrics(), self.pooled_metrics(), self.m.clean)

    def model_table(self) -> DataFrame:
        return model.model_table(self.m.spark, self.full_fit, self.fills)
