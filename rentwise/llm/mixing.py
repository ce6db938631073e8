"""Mixing sources to target weights by Pareto order sampling.

A source's share of the mix fixes how many copies of each of its documents are
expected.  The whole part of that number is taken for certain.  For the rest,
documents are ranked by their random odds divided by their inclusion odds
(Rosén's Pareto sampling), and the first ones are taken until the source's
target size is reached.  The random numbers come from the ids, so the mix is
the same on every run.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import running_total
from ..session import materialize
from ..sources.lookups import broadcast_if_small
from .tables import row_key, whole_text, word_count


@dataclass(frozen=True)
class MixRules:
    """``weights`` repeat over the sources in code point order, a null source last.

    Longer documents are likelier to be taken: by up to ``length_tilt`` above the
    average, and the shortest by as much below it; one of ``typical_size`` is average.
    """

    weights: tuple[int, ...] = (1, 2, 3)
    length_tilt: float = 0.15
    typical_size: int = 200
    max_copies: int = 3
    fill_passes: int = 3
    seed: int = 17


def source_targets(sizes: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """Target size of every source: (source, source_size, target), one row per source.

    ``sizes`` has ``source`` and ``size``.  All sizes together are shared by
    weight; no source gets more than ``max_copies`` times its own size, and
    what is above goes to the others by weight.  Sorted by how soon a source
    is full, the full ones come first, and one pass over the running sums finds
    the level that the others share.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    nth = (F.row_number().over(ordered) - 1) % len(rules.weights)
    table = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("weight", F.element_at(F.array(*map(F.lit, rules.weights)), (nth + 1).cast("int")))
        .withColumn("most", F.col("source_size") * rules.max_copies)
    )
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before = before.rowsBetween(Window.unboundedPreceding, -1)
    total, weights = F.sum("source_size").over(everything), F.sum("weight").over(everything)
    table = table.withColumn(
        "level",
        (total - F.coalesce(F.sum("most").over(before), F.lit(0)))
        / (weights - F.coalesce(F.sum("weight").over(before), F.lit(0))),
    ).withColumn("full", F.col("most") <= F.col("level") * F.col("weight"))
    shared = F.max(F.when(~F.col("full"), F.col("level"))).over(everything)
    target = F.when(F.col("full"), F.col("most").cast("double")).otherwise(F.col("weight") * shared)
    return table.select("source", "source_size", target.alias("target"))


def _with_source_values(rows: DataFrame, values: DataFrame) -> DataFrame:
    """Attach one row of values per source, leaving the rows of a large source spread out as they are."""
    return rows.join(broadcast_if_small(materialize(values)), "_source")


def plan_mix(
    docs: DataFrame,
    rules: MixRules = MixRules(),
    size: Column | None = None,
    preference: Column | None = None,
) -> DataFrame:
    """Copies of each document in the mix: (doc_id, size, source_size, target, copies).

    ``size`` is the number of words by default.  ``preference`` (positive,
    null counts as 1) makes some documents of a source likelier than others; by
    default the longer ones are.
    A document without words takes no space: it gets the copies that are
    certain and is never drawn.  Equal ranks are taken in order of doc_id.
    """
    rows = docs.select(
        "doc_id",
        "source",
        (word_count(whole_text()) if size is None else size).alias("size"),
        (F.lit(None) if preference is None else F.coalesce(preference, F.lit(1))).cast("double").alias("preference"),
    )
    long = F.col("size") / (F.col("size") + rules.typical_size)
    rows = rows.withColumn("preference", F.coalesce("preference", 1 + rules.length_tilt * (2 * long - 1)))
    rows = materialize(rows.withColumn("_source", F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))))
    liked = rows.groupBy("_source").agg(F.sum(F.col("preference") * F.col("size")).alias("_liked"))
    targets = source_targets(rows, rules)
    targets = targets.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("_source"), "source_size", "target"
    )
    expected = F.coalesce(F.try_divide(F.col("target") * F.col("preference"), F.col("_liked")), F.lit(0.0))
    chance = F.xxhash64(F.col("doc_id"), F.lit(rules.seed)).bitwiseAND((1 << 52) - 1) / float(1 << 52)
    share = F.greatest(F.col("_expected") - F.col("copies"), F.lit(1e-9))
    rows = (
        _with_source_values(rows, targets.join(liked, "_source"))
        .withColumn("_expected", F.least(expected, F.lit(float(rules.max_copies))))
        .withColumn("copies", F.floor("_expected"))
        .withColumn("_rank", (chance / (1 - chance)) / (share / (1 - share)))
        .withColumn("_drawn", F.lit(False))
        .select("doc_id", "_source", "size", "source_size", "target", "copies", "_rank", "_drawn")
    )
    for _ in range(rules.fill_passes):
        rows = _draw(rows, rules.max_copies)
    return rows.select("doc_id", "size", "source_size", "target", "copies")


def _draw(rows: DataFrame, max_copies: int) -> DataFrame:
    """Give one more copy to the first documents in rank order that fit in what their source lacks.

    The first pass ends at a document that would exceed the target; later
    passes fill the rest with the next documents that are small enough.
    """
    lacks = rows.groupBy("_source").agg((F.first("target") - F.sum(F.col("copies") * F.col("size"))).alias("_lack"))
    free = ~F.col("_drawn") & (F.col("copies") < max_copies) & (F.col("size") > 0) & (F.col("size") <= F.col("_lack"))
    rows = _with_source_values(rows, lacks).withColumn("_fits", F.when(free, F.col("size")).otherwise(0))
    rows = running_total(rows, ["_source", "_rank", "doc_id"], "_fits", "_sum")
    starts = rows.groupBy("_source").agg(F.min(F.col("_sum") - F.col("_fits")).alias("_start"))
    drawn = (F.col("_fits") > 0) & (F.col("_sum") - F.col("_start") <= F.col("_lack"))
    return (
        _with_source_values(rows, starts)
        .withColumn("copies", F.col("copies") + drawn.cast("long"))
        .withColumn("_drawn", F.col("_drawn") | drawn)
        .drop("_lack", "_fits", "_sum", "_start")
    )


def mix_documents(docs: DataFrame, rules: MixRules = MixRules()) -> DataFrame:
    """The mixed corpus itself: each document as many times as planned, with its own columns.

    Different texts with the same doc_id are planned apart; rows that repeat a
    whole document are each taken as often as the luckiest of them.
    """
    keyed = docs.select(row_key().alias("key"), F.struct(*docs.columns).alias("doc"))
    plan = plan_mix(docs.select(row_key().alias("doc_id"), "source", "text"), rules)
    plan = plan.where("copies > 0").groupBy(F.col("doc_id").alias("key")).agg(F.max("copies").alias("copies"))
    copy = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies"))).alias("copy")
    return keyed.join(plan, "key").select("doc", copy).select("doc.*")
