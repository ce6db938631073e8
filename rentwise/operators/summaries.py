"""Distribution summaries behind the charts: histograms, density, box plots, correlations."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from ..sources.lookups import broadcast_if_small


def histogram(df: DataFrame, col: str, bins: int, series: str | None = None) -> DataFrame:
    """Equal-width counts over [min, max]; the last bin also holds the maximum; empty bins kept.

    Bin b holds lo + (b-1)w <= v < lo + bw.  The bin is computed from the
    quotient and corrected against those exact edges, so float rounding of the
    quotient cannot put a value on the wrong side of an edge.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    rng = vals.agg(F.min("v").alias("lo"), F.max("v").alias("hi"))
    w = (F.col("hi") - F.col("lo")) / bins
    guess = F.floor((F.col("v") - F.col("lo")) / w).cast("int") + 1

    def edge_lo(b):
        return F.col("lo") + (b - 1) * w

    fixed = (
        F.when(F.col("hi") == F.col("lo"), F.lit(1))
        .otherwise(
            F.when(F.col("v") < edge_lo(guess), guess - 1)
            .when(F.col("v") >= edge_lo(guess + 1), guess + 1)
            .otherwise(guess)
        )
    )
    binned = vals.crossJoin(F.broadcast(rng)).select(F.least(F.greatest(fixed, F.lit(1)), F.lit(bins)).alias("bin"))
    counts = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    spark = df.sparkSession
    grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin")).crossJoin(F.broadcast(rng))
    out = grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * w).alias("bin_lo"),
        (F.col("lo") + F.col("bin") * w).alias("bin_hi"),
        F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n"),
    )
    if series is not None:
        out = out.select(F.lit(series).alias("series"), "*")
    return out


def density_curve(df: DataFrame, col: str, points: int = 200, hist_bins: int = 30) -> DataFrame:
    """Gaussian kernel density on an evenly spaced grid, Scott's bandwidth, scaled to counts.

    Values are first collapsed to (value, count) pairs; each pair then adds
    its kernel to every grid point inside the aggregation, so partial sums
    combine on the map side and only ``points`` rows are shuffled.
    """
    vals = df.select(F.col(col).cast("double").alias("v")).filter(F.col("v").isNotNull())
    stats = vals.agg(
        F.count(F.lit(1)).alias("n"), F.stddev_samp("v").alias("s"), F.min("v").alias("lo"), F.max("v").alias("hi")
    ).withColumn("h", F.col("s") * F.pow(F.col("n").cast("double"), F.lit(-0.2)))
    stats = stats.filter((F.col("n") >= 2) & (F.col("s") > 0))
    weighted = vals.groupBy("v").agg(F.count(F.lit(1)).alias("c"))
    step = (F.col("hi") - F.col("lo")) / (points - 1)
    j = weighted.crossJoin(F.broadcast(stats)).select(
        "v", "c", "n", "h", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(points))).alias("point")
    )
    x = F.when(F.col("point") == points, F.col("hi")).otherwise(F.col("lo") + (F.col("point") - 1) * step)
    z = (x - F.col("v")) / F.col("h")
    kern = F.col("c") * F.exp(-0.5 * z * z) / math.sqrt(2 * math.pi)
    sums = j.groupBy("point").agg(
        F.sum(kern).alias("_k"), F.first("n").alias("n"), F.first("h").alias("h"),
        F.first("lo").alias("lo"), F.first("hi").alias("hi"),
    )
    density = F.col("_k") / (F.col("n") * F.col("h"))
    return sums.select(
        F.col("point").cast("int"),
        F.when(F.col("point") == points, F.col("hi")).otherwise(
            F.col("lo") + (F.col("point") - 1) * ((F.col("hi") - F.col("lo")) / (points - 1))
        ).alias("x"),
        density.alias("density"),
        (density * F.col("n") * ((F.col("hi") - F.col("lo")) / hist_bins)).alias("count_scale"),
    ).orderBy("point")


def box_stats(df: DataFrame, by: str, col: str) -> DataFrame:
    """Quartiles (linear interpolation), 1.5 IQR whiskers and outlier counts per group.

    Rows are counted once per group and value, which spreads a large group
    over many tasks.  The quartiles, whiskers and outliers all follow from
    these counts.  A null group is left out.
    """
    counts = df.select(by, F.col(col).cast("double").alias("v")).dropna().groupBy(by, "v").agg(F.count(F.lit(1)).alias("k"))
    counts = materialize(counts)
    quartiles = counts.groupBy(by).agg(F.percentile("v", F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75)), F.col("k")).alias("q"))
    q1, q3 = F.col("q")[0], F.col("q")[2]
    reach = 1.5 * (q3 - q1)
    inside = F.col("v").between(q1 - reach, q3 + reach)
    return (
        counts.join(broadcast_if_small(quartiles), by)
        .groupBy(by)
        .agg(
            F.sum("k").alias("n"),
            *[F.first(F.col("q")[i]).alias(name) for i, name in enumerate(("q1", "median", "q3"))],
            F.min(F.when(inside, F.col("v"))).alias("whisker_lo"),
            F.max(F.when(inside, F.col("v"))).alias("whisker_hi"),
            F.sum(F.when(inside, 0).otherwise(F.col("k"))).alias("n_outliers"),
        )
        .orderBy(by)
    )


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows complete in all columns.

    One aggregate of sample covariances and deviations; a constant column or
    fewer than two rows gives null (``try_divide``), the diagonal is 1 where
    defined and the matrix is symmetric by construction.
    """
    complete = df.select(*[F.col(c).cast("double").alias(c) for c in cols]).dropna()
    aggs = [F.count(F.lit(1)).alias("_n")]
    for i, a in enumerate(cols):
        aggs.append(F.stddev_samp(a).alias(f"_sd{i}"))
        for j in range(i + 1, len(cols)):
            aggs.append(F.covar_samp(a, cols[j]).alias(f"_cv{i}_{j}"))
    stats = complete.agg(*aggs)
    entries = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            defined = (F.col("_n") >= 2) & (F.col(f"_sd{i}") > 0) & (F.col(f"_sd{j}") > 0)
            if i == j:
                r = F.when(defined, F.lit(1.0))
            else:
                lo, hi = min(i, j), max(i, j)
                r = F.when(defined, F.try_divide(F.col(f"_cv{lo}_{hi}"), F.col(f"_sd{lo}") * F.col(f"_sd{hi}")))
            entries.append(F.struct(F.lit(a).alias("col_a"), F.lit(b).alias("col_b"), r.cast("double").alias("r")))
    return stats.select(F.inline(F.array(*entries)))

