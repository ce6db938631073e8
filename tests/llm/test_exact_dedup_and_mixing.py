import hashlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F
from rentwise.llm.exact_dedup import drop_exact_copies, exact_groups
from rentwise.llm.mixing import MixRules, mix_documents, plan_mix, source_targets

from .rows import SCHEMA, documents, varied_texts


def lowered(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")


@pytest.mark.parametrize("keep_largest", [False, True])
def test_exact_groups_equal_brute_force(spark, keep_largest):
    texts = varied_texts(seed=5)
    groups = defaultdict(list)
    for number, text in enumerate(texts, 1):
        groups[lowered(text)].append(number)
    docs = documents(spark, texts).repartition(40)
    for row in exact_groups(docs, keep_largest=keep_largest).collect():
        same = groups[lowered(texts[row.doc_id - 1])]
        keep = max(same) if keep_largest else min(same)
        digest = hashlib.sha256(lowered(texts[row.doc_id - 1]).encode()).hexdigest()
        assert (row.keep_id, row.group_size, row.kept, row.digest) == (keep, len(same), row.doc_id == keep, digest)


def test_repeated_rows_and_null_ids_leave_one_row(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "b"), (None, "c"), (2, "B")], "doc_id long, text string")
    assert sorted(r.text for r in drop_exact_copies(docs).collect()) == ["B", "a", "c"]


def test_targets_stop_at_three_times_a_source_and_go_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1), ("c", 10), (None, 50)], "source string, size long")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    # Weights are 1, 2, 3, 1: b and c are full at 3 and 30, the other 128 are shared evenly.
    assert targets == pytest.approx({"a": 64.0, "b": 3.0, "c": 30.0, None: 64.0})


def test_mix_meets_targets_and_repeats(spark):
    texts = ["word " * (1 + k * 7 % 90) for k in range(600)] + [None, ""]
    docs = documents(spark, texts)
    plan = plan_mix(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    taken, target = Counter(), {}
    for row in plan:
        assert 0 <= row.copies <= 3
        taken[row.source] += row.copies * row.size
        target[row.source] = row.target
    assert {s: taken[s] for s in target} == pytest.approx(target, rel=0.01)
    again = {r.doc_id: r.copies for r in plan_mix(docs.repartition(5)).collect()}
    assert again == {r.doc_id: r.copies for r in plan}


def test_preferred_documents_are_drawn_more_often(spark):
    docs = documents(spark, [f"one two {k}" for k in range(900)], ["a", "b", "c"])
    liked = F.when(F.col("doc_id") % 2 == 0, 3.0).otherwise(1.0)
    plan = plan_mix(docs, MixRules(weights=(1,)), preference=liked)
    copies = {r.even: r.n for r in plan.groupBy((F.col("doc_id") % 2 == 0).alias("even")).agg(F.sum("copies").alias("n")).collect()}
    assert copies[True] > 2 * copies[False] and sum(copies.values()) == pytest.approx(900, abs=3)


def test_mixed_corpus_repeats_rows_with_their_columns(spark):
    docs = documents(spark, ["a b", "c d", "e f g h i j k l"], ["s", "s", "t"])
    planned = {r.doc_id: r.copies for r in plan_mix(docs).collect()}
    mixed = mix_documents(docs)
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == Counter({k: n for k, n in planned.items() if n})


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert exact_groups(empty).count() == plan_mix(empty).count() == 0


def test_columns_with_clashing_names_are_kept(spark):
    docs = documents(spark, ["a b c", "A b c", "d e", None])
    for name in ("_copies", "_digest", "_id", "_doc", "copies", "key", "doc", "_text"):
        docs = docs.withColumn(name, F.lit("kept"))
    for result in (mix_documents(docs), drop_exact_copies(docs)):
        assert result.columns == docs.columns and {r["_digest"] for r in result.collect()} == {"kept"}


def test_texts_that_share_an_id_are_planned_apart(spark):
    rows = [(1 + k // 2, f"one two {k}", "en", "ab"[k % 2], 1) for k in range(400)]
    docs = spark.createDataFrame(rows, SCHEMA)
    # Sources a and b have equal sizes and weights 1 and 2, so a gives two thirds of its words.
    taken = Counter(r.source for r in mix_documents(docs).collect())
    assert taken["a"] == pytest.approx(400 / 3, abs=2) and taken["b"] == pytest.approx(800 / 3, abs=2)


def test_longer_documents_are_likelier_by_default(spark):
    docs = documents(spark, ["w " * (10 if k % 2 else 2_000) for k in range(2_000)], ["a", "b", "b", "a"])
    plan = plan_mix(docs, MixRules(length_tilt=0.5))
    copies = {r.size: r.n for r in plan.groupBy("size").agg(F.avg("copies").alias("n")).collect()}
    assert copies[2_000] > 1.5 * copies[10]
