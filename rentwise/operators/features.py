"""Model inputs: leave-one-out locality medians, median fills, z-scores, indicators, folds."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ModelRules
from ..functions.hashing import hash_fold
from ..session import materialize
from ..sources.lookups import broadcast_if_small
from .medians import exact_medians, regrouped


def leave_one_out_median(
    df: DataFrame, key: str | Sequence[str] = "locality", value: str = "rent_per_sqft", out_col: str = "median_rps_loo"
) -> DataFrame:
    """Median of ``value`` over the *other* rows with the same ``key``; null for a lone row.

    Sorting a group as v[1..n] and removing one row with value x, the answer
    is (g(a) + g(b)) / 2 with a = n div 2, b = (n + 1) div 2 and g(j) = v[j]
    for x > v[j], else v[j + 1].  So only v[a], v[a+1] and v[a+2] of each group
    are needed.  They come from counts of equal values and are joined back, so
    the rows themselves are neither sorted nor moved.  Rows with a null key or
    value get null.
    """
    keys = [key] if isinstance(key, str) else list(key)
    return median_of_others(df, broadcast_if_small(materialize(middle_values(df, keys, value))), keys, value, out_col)


def median_of_others(df: DataFrame, middle: DataFrame, keys: Sequence[str], value: str, out_col: str) -> DataFrame:
    """Add the leave-one-out median to rows of the groups that ``middle_values`` describes."""
    a, b, x = F.floor(F.col("_n") / 2), F.floor((F.col("_n") + 1) / 2), F.col(value)
    g_a = F.when(x > F.col("_va"), F.col("_va")).otherwise(F.col("_va1"))
    g_b = F.when(b == a, g_a).otherwise(F.when(x > F.col("_va1"), F.col("_va1")).otherwise(F.col("_va2")))
    others = F.when((F.col("_n") > 1) & x.isNotNull(), (g_a + g_b) / 2)
    return df.join(middle, list(keys), "left").withColumn(out_col, others).drop("_n", "_va", "_va1", "_va2")


def middle_values(
    df: DataFrame, keys: Sequence[str], value: str, groups: Mapping[str, Column] | None = None
) -> DataFrame:
    """Per group: its rows as ``_n``, and its sorted values at ``_n`` div 2 and the two places after.

    ``groups`` repeats rows for several values of a key (see ``regrouped``).
    """
    whole = Window.partitionBy(*keys)
    counts = df.dropna(subset=[*keys, value]).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rows"))
    if groups:
        counts = regrouped(counts, groups).groupBy(*keys, value).agg(F.sum("_rows").alias("_rows"))
    places = counts.withColumn("_last", F.sum("_rows").over(whole.orderBy(value))).withColumn("_n", F.sum("_rows").over(whole))

    def value_at(place: Column) -> Column:
        return F.max(F.when(place.between(F.col("_last") - F.col("_rows") + 1, F.col("_last")), F.col(value)))

    a = F.floor(F.col("_n") / 2)
    return places.groupBy(*keys).agg(
        F.max("_n").alias("_n"), value_at(a).alias("_va"), value_at(a + 1).alias("_va1"), value_at(a + 2).alias("_va2")
    )


# Columns every model row carries besides the features, for the pricing outputs.
CARRIED = ["url", "seq", "locality", "lat", "lng", "price", "area_sqft", "clean_bhk", "clean_metro_km", "clean_tier"]


def model_frame(
    clean: DataFrame,
    localities: DataFrame,
    rules: ModelRules = DEFAULT.model,
    materialize: Callable[[DataFrame], DataFrame] | None = None,
    prepare: Callable[[DataFrame], DataFrame] | None = None,
) -> tuple[DataFrame, dict[str, float]]:
    """Model rows from cleaned listings: target, numeric features with median fills, categories.

    Tier comes from the localities table by exact locality text; the
    leave-one-out median is computed over all cleaned rows.  Rows with null
    price or area are dropped; ``log_price`` and ``log_area`` are ln(1 + x).
    Each numeric feature's nulls become the exact median of its non-null
    values; furnishing and tier nulls become
    ``unknown``.  Returns the frame and the fill values.  ``prepare`` may add
    row-level columns (folds, flags) first; ``materialize`` (for instance a
    checkpoint) then stores the unfilled rows once, since the fill values are
    a separate pass over them and the fills themselves are a cheap projection.
    """
    tiers = broadcast_if_small(localities.select("locality", F.col("tier").alias("clean_tier")))
    base = leave_one_out_median(clean.join(tiers, "locality", "left"))
    base = base.filter(F.col("price").isNotNull() & F.col("area_sqft").isNotNull())
    raw = base.select(
        "url", "seq", "locality", "lat", "lng", "price", "area_sqft",
        F.col("bhk").alias("clean_bhk"), F.col("metro_km").alias("clean_metro_km"), "clean_tier",
        F.log1p(F.col("price").cast("double")).alias("log_price"),
        F.log1p(F.col("area_sqft")).alias("log_area"),
        F.col("bhk").cast("double").alias("bhk"),
        F.col("floor").cast("double").alias("floor"),
        F.col("floor_missing").cast("double").alias("floor_missing"),
        F.col("metro_km").cast("double").alias("metro_km"),
        F.col("median_rps_loo").cast("double").alias("median_rps_loo"),
        F.col("furnishing"),
        F.col("clean_tier").alias("tier"),
    )
    if prepare is not None:
        raw = prepare(raw)
    if materialize is not None:
        raw = materialize(raw)
    numeric = list(rules.numeric_features)
    medians = exact_medians(raw, [], numeric).first()
    fills = {c: medians[c] for c in numeric}
    extra = [c for c in raw.columns if c not in CARRIED and c not in numeric and c != "log_price"
             and c not in rules.categorical_features]
    filled = raw.select(
        *CARRIED,
        *extra,
        "log_price",
        *[F.coalesce(F.col(c), F.lit(fills[c]).cast("double")).alias(c) for c in numeric],
        *[F.coalesce(F.col(c), F.lit(rules.unknown_level)).alias(c) for c in rules.categorical_features],
    )
    return filled, fills


FEATURE_COLUMNS = [
    "url", "log_price", "log_area", "bhk", "floor", "floor_missing", "metro_km", "median_rps_loo",
    "furnishing", "tier",
]


def standardize(df: DataFrame, cols: Sequence[str], prefix: str = "z_") -> DataFrame:
    """Z-scores with the mean and population deviation of all rows; a zero deviation divides by 1."""
    stats = df.agg(
        *[F.avg(c).alias(f"_m_{c}") for c in cols], *[F.stddev_pop(c).alias(f"_s_{c}") for c in cols]
    )
    out = df.crossJoin(F.broadcast(stats))
    for c in cols:
        scale = F.when(F.col(f"_s_{c}") > 0, F.col(f"_s_{c}")).otherwise(F.lit(1.0))
        out = out.withColumn(f"{prefix}{c}", (F.col(c) - F.col(f"_m_{c}")) / scale)
    return out.drop(*[f"_m_{c}" for c in cols], *[f"_s_{c}" for c in cols])


def category_levels(df: DataFrame, cols: Sequence[str]) -> list[tuple[str, str]]:
    """Distinct (column, level) pairs, sorted."""
    pairs = F.array(*[F.struct(F.lit(c).alias("c"), F.col(c).alias("v")) for c in cols])
    return sorted((r["c"], r["v"]) for r in df.select(F.inline(pairs)).distinct().collect())


def indicator_name(col: str, level: str | None) -> str:
    return f"{col}_{level}"


def one_hot_long(df: DataFrame, key: str, levels: list[tuple[str, str]]) -> DataFrame:
    """One row per key and level: indicator name and 0/1 value (no level dropped).

    The levels are known, so this is a projection and an explode; no join.
    """
    pairs = F.array(
        *[
            F.struct(
                F.lit(indicator_name(c, v)).alias("indicator"),
                F.coalesce((F.col(c) == F.lit(v)).cast("int"), F.lit(0)).alias("value"),
            )
            for c, v in levels
        ]
    )
    return df.select(key, F.inline(pairs))


def assign_folds(df: DataFrame, key: str = "url", rules: ModelRules = DEFAULT.model, out_col: str = "fold") -> DataFrame:
    return df.withColumn(out_col, hash_fold(F.col(key), rules.n_folds, rules.seed))
