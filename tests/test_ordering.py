"""Range-partitioned positions agree with a plain sort, also with one very hot key."""

import random

import pandas as pd
from pyspark.sql import functions as F

from rentwise.operators.ordering import dense_index, running_total, with_positions


def _skewed(spark, n=3000):
    rnd = random.Random(7)
    rows = []
    for i in range(n):
        key = "hot" if i % 3 == 0 else (None if i % 97 == 0 else f"k{rnd.randint(0, 40)}")
        rows.append((i, key, float(rnd.randint(0, 50))))
    return spark.createDataFrame(rows, "id int, key string, v double").repartition(7)


def test_positions_match_sorted_order(spark):
    df = _skewed(spark)
    got = with_positions(df, [F.col("v"), F.col("id")], ["key"], "pos", "n", num_partitions=13).toPandas()
    pdf = df.toPandas()
    pdf["key2"] = pdf["key"].fillna("<null>")
    pdf = pdf.sort_values(["key2", "v", "id"])
    pdf["pos"] = pdf.groupby("key2").cumcount() + 1
    pdf["n"] = pdf.groupby("key2")["id"].transform("count")
    merged = got.merge(pdf[["id", "pos", "n"]], on="id", suffixes=("", "_want"))
    assert len(merged) == len(pdf)
    assert (merged["pos"] == merged["pos_want"]).all() and (merged["n"] == merged["n_want"]).all()


def test_dense_index_and_running_total(spark):
    df = _skewed(spark)
    idx = dense_index(df, [F.col("id").desc()], "ix").toPandas().sort_values("id", ascending=False)
    assert list(idx["ix"]) == list(range(1, len(idx) + 1))
    rt = running_total(df.withColumn("one", F.lit(2)), [F.col("id")], "one", "cum").toPandas().sort_values("id")
    assert list(rt["cum"]) == [2 * (i + 1) for i in range(len(rt))]


def test_leave_one_out_median_brute_force(spark):
    from rentwise.operators.features import leave_one_out_median

    rnd = random.Random(3)
    rows = [(i, f"g{rnd.randint(0, 25)}" if i % 4 else "big", float(rnd.randint(1, 30))) for i in range(1500)]
    df = spark.createDataFrame(rows, "id int, locality string, rent_per_sqft double").repartition(5)
    got = {r["id"]: r["median_rps_loo"] for r in leave_one_out_median(df).collect()}
    pdf = pd.DataFrame(rows, columns=["id", "locality", "v"])
    for key, grp in pdf.groupby("locality"):
        vals = list(grp["v"])
        for j, (i, v) in enumerate(zip(grp["id"], vals)):
            others = vals[:j] + vals[j + 1:]
            want = float(pd.Series(others).median()) if others else None
            assert got[i] == want, (key, i)


def test_leave_one_out_median_leaves_the_rows_where_they_are(spark, capsys):
    from rentwise.operators.features import leave_one_out_median

    rows = [(i, "ab"[i % 2], float(i % 5)) for i in range(40)]
    leave_one_out_median(spark.createDataFrame(rows, "id int, locality string, rent_per_sqft double")).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan
