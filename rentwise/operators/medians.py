"""Exact medians of large groups, taken from counts of equal values."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def regrouped(df: DataFrame, groups: Mapping[str, Column]) -> DataFrame:
    """Each row once for every group in the array that ``groups`` has for a key, which then names that group."""
    for key, members in groups.items():
        df = df.withColumn(key, F.explode(members))
    return df


def exact_medians(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], groups: Mapping[str, Column] | None = None
) -> DataFrame:
    """Per group of ``keys``: the median of each of ``columns`` and, as ``n_<column>``, its number of non-null values.

    Rows are first counted per group and value, which spreads a large group
    over many tasks; its median then needs only its distinct values.  A column
    without values in a group has a null median.  Groups without any value are
    left out.

    Where rows belong to several groups at once, ``groups`` lists them per
    value of a key (see ``regrouped``); only the counts are then repeated.
    """
    pairs = [F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in columns]
    values = df.select(*keys, F.inline(F.array(*pairs))).filter("_value is not null")
    counted = values.groupBy(*keys, "_column", "_value").agg(F.count(F.lit(1)).alias("_n"))
    found = regrouped(counted, groups or {}).groupBy(*keys, "_column").agg(
        F.percentile("_value", F.lit(0.5), F.col("_n")).alias("_median"), F.sum("_n").alias("_rows")
    )
    of = {c: F.col("_column") == c for c in columns}
    return found.groupBy(*keys).agg(
        *[F.max(F.when(of[c], F.col("_median"))).alias(c) for c in columns],
        *[F.coalesce(F.max(F.when(of[c], F.col("_rows"))), F.lit(0)).alias(f"n_{c}") for c in columns],
    )
