import random

import numpy as np
import pytest
from pyspark.sql import functions as F
from rentwise.llm.impact_index import SearchRules, build_index, integer_vectors, search

SCHEMA = "vec_id long, vector array<float>"


def brute_force(rows, asked, k):
    """Best rows of other ids by inner product of the integers, ties by vec_id."""
    sound = []
    for number, vector in rows:
        if number is not None and vector is not None and all(x is not None and abs(x) < float("inf") for x in vector):
            sound.append((number, [int(float(np.float32(x)) * 256 // 1) for x in vector]))
    results = []
    for query, vector in sound:
        if query in asked:
            scores = sorted((-sum(a * b for a, b in zip(vector, other)), number) for number, other in sound if number != query)
            results += [(query, rank, number, -score) for rank, (score, number) in enumerate(scores[:k], 1)]
    return sorted(results)


def found(spark, rows, asked, rules):
    vectors = integer_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), "vector")
    queries = vectors.where(F.col("vec_id").isin(*asked))
    return sorted(tuple(r) for r in search(build_index(vectors, rules), queries, rules).collect())


@pytest.mark.parametrize("rules", [SearchRules(), SearchRules(k=3, block_vectors=100, batch=7, queries_per_task=20, rescored=1000)])
def test_results_equal_brute_force(spark, rules):
    rng = random.Random(4)
    rows = [(n, [rng.gauss(0, 0.2) for _ in range(16)]) for n in range(900)]
    # Equal vectors tie, and large components leave the exact range of 32-bit floats.
    rows += [(n, rows[3][1]) for n in range(900, 930)] + [(2000 + n, [3000.0 * rng.random()] * 16) for n in range(10)]
    asked = set(range(0, 930, 30)) | {3, 2004}
    assert found(spark, rows, asked, rules) == brute_force(rows, asked, rules.k)


def test_unusable_vectors_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 2.0]), (2, None), (3, [1.0, None]), (4, [nan, 1.0]), (5, [1.0, -inf]), (None, [9.0, 9.0]), (6, [0.5, -1.0]), (7, [2.0])]
    assert found(spark, rows, {1, 2, 3, 4, 5, 6, 7}, SearchRules()) == brute_force(rows, {1, 6, 7}, 5)


def test_single_row_and_empty_table(spark):
    assert found(spark, [(1, [1.0])], {1}, SearchRules()) == []
    assert found(spark, [], {1}, SearchRules()) == []
