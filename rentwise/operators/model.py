"""Least-squares rent model fitted from distributed sums.

The model regresses ``log_price`` on z-scored numeric features and on every
indicator of every category level, with an intercept.  Keeping all levels
makes the design rank-deficient; the fit is the minimum-norm least-squares
solution, so each block of indicator coefficients sums to zero.

Spark adds up, in one aggregate over (fold, category levels), the row count
and the sums and products of the numerics and the target, shifted by their
global mean for accuracy.  A training set is the cells of the other folds.  The category with the most
levels is solved for level by level, which leaves a system of a few columns:
any number of levels can be fitted, and a rare one keeps its effect beside
any number of other rows.  The driver holds one row per cell.  Predictions are
a column expression with the coefficients as literals, so scoring needs
neither a join nor a Python worker.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ModelRules
from .features import indicator_name


@dataclass
class LinearFit:
    """One fitted model: standardization, coefficients and intercept."""

    numeric: list[str]
    means: dict[str, float]
    scales: dict[str, float]
    coef: dict[str, float]  # numeric feature -> coefficient on its z-score
    level_coef: dict[tuple[str, str], float] = field(default_factory=dict)
    intercept: float = 0.0

    def coefficient_rows(self) -> list[tuple[str, float]]:
        rows = [(c, self.coef[c]) for c in self.numeric]
        rows += [(indicator_name(c, v), b) for (c, v), b in self.level_coef.items()]
        rows.append(("intercept", self.intercept))
        return rows

    def predict(self) -> Column:
        """Predicted log rent as a column expression over the raw feature columns."""
        const = self.intercept - sum(self.coef[c] * self.means[c] / self.scales[c] for c in self.numeric)
        expr = F.lit(float(const))
        for c in self.numeric:
            expr = expr + F.col(c) * F.lit(float(self.coef[c] / self.scales[c]))
        by_col: dict[str, dict[str, float]] = {}
        for (c, v), b in self.level_coef.items():
            by_col.setdefault(c, {})[v] = float(b)
        for c, effects in by_col.items():
            known = F.map_from_arrays(F.lit(list(effects)), F.lit(list(effects.values())))
            expr = expr + F.coalesce(F.try_element_at(known, F.col(c)), F.lit(0.0))
        return expr


def cell_sums(
    frame: DataFrame, rules: ModelRules = DEFAULT.model, target: str = "log_price", by: str | None = None
) -> tuple[pd.DataFrame, dict[str, float]]:
    """Sums per ``by`` value and combination of category levels, and the shift of each summed column.

    Column ``n`` counts rows, ``s_i`` sums column i, ``m_i_j`` the products of
    columns i and j, and ``lo_i`` and ``hi_i`` bound the numeric columns.
    """
    cols = [*rules.numeric_features, target]
    centre = frame.agg(*[F.avg(c).alias(c) for c in cols]).first()
    shift = {c: float(centre[c] or 0.0) for c in cols}
    x = [F.col(c).cast("double") - F.lit(shift[c]) for c in cols]
    group = F.lit(0) if by is None else F.col(by)
    cells = frame.groupBy(group.alias("grp"), *rules.categorical_features).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(v).alias(f"s_{i}") for i, v in enumerate(x)],
        *[F.sum(x[i] * x[j]).alias(f"m_{i}_{j}") for i in range(len(x)) for j in range(i, len(x))],
        *[F.min(v).alias(f"lo_{i}") for i, v in enumerate(x[:-1])],
        *[F.max(v).alias(f"hi_{i}") for i, v in enumerate(x[:-1])],
    )
    return cells.toPandas(), shift


def _level_sums(codes: np.ndarray, levels: int, values: np.ndarray) -> np.ndarray:
    """Rows of ``values`` added up per level code."""
    out = np.zeros((levels, values.shape[1]))
    np.add.at(out, codes, values)
    return out


def solve(
    cells: pd.DataFrame, shift: dict[str, float], rules: ModelRules = DEFAULT.model, target: str = "log_price"
) -> LinearFit:
    """Minimum-norm least squares over the rows that ``cells`` sum up.

    A numeric column that is constant in these rows gets scale 1 and
    coefficient 0; a level without rows gets no coefficient.
    """
    numeric = list(rules.numeric_features)
    k = len(numeric)
    count = cells["n"].to_numpy(float)
    n = count.sum()
    sums = cells[[f"s_{i}" for i in range(k + 1)]].to_numpy(float)
    mean = sums.sum(axis=0) / n
    products = np.zeros((k + 1, k + 1))
    for i in range(k + 1):
        for j in range(i, k + 1):
            products[i, j] = products[j, i] = cells[f"m_{i}_{j}"].sum()
    products -= n * np.outer(mean, mean)
    constant = np.array([cells[f"lo_{i}"].min() == cells[f"hi_{i}"].max() for i in range(k)])
    deviation = np.sqrt(np.maximum(np.diag(products)[:k] / n, 0.0))
    scale = np.where(constant | (deviation == 0), 1.0, deviation)
    varying = np.flatnonzero(~constant)

    # The category with the most levels is absorbed: its effects follow from the others'.
    coded = {c: pd.factorize(cells[c], sort=True) for c in rules.categorical_features}
    absorbed = max(coded, key=lambda c: len(coded[c][1]))
    dense = [c for c in coded if c != absorbed]
    marks = np.hstack([np.zeros((len(cells), 0)), *[np.eye(len(coded[c][1]))[coded[c][0]] for c in dense]])

    # Sums of the design's columns per cell: z-scores, then indicators; the target is centred.
    z = ((sums[:, :k] - np.outer(count, mean[:k])) / scale)[:, varying]
    y = sums[:, k] - count * mean[k]
    x = np.hstack([z, marks * count[:, None]])
    gram = np.zeros((x.shape[1], x.shape[1]))
    v = len(varying)
    gram[:v, :v] = products[np.ix_(varying, varying)] / np.outer(scale[varying], scale[varying])
    gram[:v, v:] = z.T @ marks
    gram[v:, :v] = gram[:v, v:].T
    gram[v:, v:] = marks.T @ (marks * count[:, None])
    right = np.concatenate([products[varying, k] / scale[varying], marks.T @ y])

    codes, names = coded[absorbed]
    held = _level_sums(codes, len(names), np.column_stack([count, y, x]))
    rows, level_y, level_x = held[:, 0], held[:, 1], held[:, 2:]
    level_mean = level_x / rows[:, None]
    within = gram - level_x.T @ level_mean
    right = right - level_mean.T @ level_y

    # Columns of unit length, so that a rare level counts as much as a common one.
    share = marks.T @ count / n
    length = np.sqrt(np.concatenate([np.full(v, n), np.maximum(n * share * (1 - share), 0.5)]))
    values, vectors = np.linalg.eigh(within / np.outer(length, length))
    kept = values > rules.pinv_rcond
    basis = vectors / length[:, None]
    theta = basis[:, kept] @ ((basis[:, kept].T @ right) / values[kept])
    effects = level_y / rows - level_mean @ theta

    # All solutions differ by these directions; the one without any part in them has the least norm.
    free = np.hstack([
        np.vstack([basis[:, ~kept], -level_mean @ basis[:, ~kept]]),
        np.concatenate([np.zeros(len(theta)), np.ones(len(effects))])[:, None],
    ])
    free /= np.linalg.norm(free, axis=0)
    solution = np.concatenate([theta, effects])
    solution -= free @ np.linalg.lstsq(free, solution, rcond=None)[0]
    theta, effects = solution[: len(theta)], solution[len(theta) :]

    coef = dict.fromkeys(numeric, 0.0) | {numeric[i]: float(b) for i, b in zip(varying, theta)}
    dense_levels = [(c, level) for c in dense for level in coded[c][1]]
    level_coef = dict(zip(dense_levels, theta[v:].tolist())) | {(absorbed, a): float(b) for a, b in zip(names, effects)}
    intercept = mean[k] + shift[target] - share @ theta[v:] - rows @ effects / n
    return LinearFit(
        numeric,
        {c: float(mean[i] + shift[c]) for i, c in enumerate(numeric)},
        {c: float(scale[i]) for i, c in enumerate(numeric)},
        coef,
        dict(sorted(level_coef.items())),
        float(intercept),
    )


def fit_per_fold(
    frame: DataFrame, rules: ModelRules = DEFAULT.model, target: str = "log_price", fold_col: str = "fold"
) -> tuple[dict[int, LinearFit], LinearFit]:
    """Fits that each exclude one fold, plus the all-rows fit, from one pass of per-fold sums."""
    cells, shift = cell_sums(frame, rules, target, by=fold_col)
    folds = sorted(cells["grp"].unique())
    fits = {int(f): solve(cells[cells["grp"] != f], shift, rules, target) for f in folds}
    return fits, solve(cells, shift, rules, target)


def predict_by_fold(fits: dict[int, LinearFit], fold_col: str = "fold") -> Column:
    """Out-of-fold prediction: each row is scored by the fit that excluded its fold."""
    expr = None
    for f in sorted(fits):
        cond = F.col(fold_col) == F.lit(f)
        expr = F.when(cond, fits[f].predict()) if expr is None else expr.when(cond, fits[f].predict())
    return expr


def coefficient_table(spark, fit: LinearFit) -> DataFrame:
    return spark.createDataFrame(fit.coefficient_rows(), "feature string, coef_log double")


def model_table(spark, fit: LinearFit, fills: dict[str, float]) -> DataFrame:
    """The persisted model: fill, mean, scale and coefficient per feature, plus the intercept."""
    rows = [(c, float(fills[c]) if fills.get(c) is not None else None, fit.means[c], fit.scales[c], fit.coef[c])
            for c in fit.numeric]
    rows += [(indicator_name(c, v), None, None, None, b) for (c, v), b in fit.level_coef.items()]
    rows.append(("intercept", None, None, None, fit.intercept))
    return spark.createDataFrame(rows, "feature string, fill double, mean double, scale double, coef_log double")


def fit_from_model_table(rows: list, numeric: Sequence[str], categorical: Sequence[str]) -> tuple[LinearFit, dict]:
    """Rebuild a fit and its fill values from the rows of a persisted model table."""
    by_name = {r["feature"]: r for r in rows}
    means = {c: by_name[c]["mean"] for c in numeric}
    scales = {c: by_name[c]["scale"] for c in numeric}
    coef = {c: by_name[c]["coef_log"] for c in numeric}
    fills = {c: by_name[c]["fill"] for c in numeric}
    level_coef = {}
    for name, r in by_name.items():
        for c in categorical:
            if name.startswith(c + "_") and name not in numeric:
                level_coef[(c, name[len(c) + 1:])] = r["coef_log"]
    return LinearFit(list(numeric), means, scales, coef, level_coef, by_name["intercept"]["coef_log"]), fills
