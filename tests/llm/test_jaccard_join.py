import re
from itertools import combinations

import pytest
from rentwise.llm.components import connected_components
from rentwise.llm.jaccard_join import JaccardRules, drop_near_copies, near_duplicate_groups, size_boundary

from .rows import SCHEMA, documents, varied_texts


def smallest_linked(texts, percent=75):
    """Component of each id by comparing all pairs of shingle sets."""
    sets = {}
    for number, text in enumerate(texts, 1):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[number] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    found = {k: k for k in sets}
    links = [(a, b) for a, b in combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed := [(a, b) for a, b in links if found[a] != found[b]]:
        for a, b in changed:
            found[a] = found[b] = min(found[a], found[b])
    return {k: (len(sets[k]), found[k]) for k in sets}


@pytest.mark.parametrize("largest_small_set", [0, 12])
def test_groups_equal_brute_force(spark, largest_small_set):
    texts = varied_texts(seed=3)
    rules = JaccardRules(largest_small_set=largest_small_set, block_shingles=700)
    groups = near_duplicate_groups(documents(spark, texts).withColumnRenamed("lang", "size"), rules)
    assert {r.doc_id: (r.size, r.component_id) for r in groups.collect()} == smallest_linked(texts)


def test_large_group_of_copies_that_are_not_all_alike(spark):
    base = [f"t{k}" for k in range(60)]
    texts = []
    for k in range(80):
        words = list(base)
        for step in range(k % 4):
            words[(k * 7 + step * 13) % 60] = f"own{k}-{step}"
        texts.append(" ".join(words))
    groups = near_duplicate_groups(documents(spark, texts), JaccardRules(block_shingles=500))
    assert {r.doc_id: (r.size, r.component_id) for r in groups.collect()} == smallest_linked(texts)


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ["a b c d e f", "A b c d e f", "x", None, ""])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4, 5]


def test_the_row_that_stays_with_repeated_and_missing_ids(spark):
    rows = [
        (1, "a b c d e f"), (1, "a b c d e f"), (1, "A b c d e f"), (2, "a b c d e f"), (None, "a b c d e f"),
        (2, "q r s t u v"), (None, "k l m n o p"), (None, "K l m n o p"), (None, "k l m n o p"), (None, None), (3, ""),
    ]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, (r.text or "").lower()) for r in kept) == [
        (0, ""), (0, "k l m n o p"), (1, "a b c d e f"), (2, "q r s t u v"), (3, "")
    ]


def test_empty_table(spark):
    assert near_duplicate_groups(spark.createDataFrame([], SCHEMA)).count() == 0


def test_subsets_are_used_only_where_they_cost_less():
    rules = JaccardRules()
    assert size_boundary({4: (10, 1_000_000.0)}, rules) >= 4
    assert size_boundary({12: (1_000_000, 1.0)}, rules) == 11


def test_components_of_a_chain_and_a_ring(spark):
    links = [(k, k + 1) for k in range(1, 40)] + [(101, 102), (102, 103), (103, 101), (200, 200)]
    found = {r.id: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{k: 1 for k in range(1, 41)}, 101: 101, 102: 101, 103: 101}
