"""Readers of saved pages, map responses, boundary files and listing CSVs, on files made up for the tests."""

import csv
import datetime
import gzip
import json
import random

import pytest
from rentwise.sources.listing_csv import load_csv


@pytest.fixture
def small_blocks(spark):
    spark.conf.set("spark.sql.files.maxPartitionBytes", "97")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def _value(rng, depth=0):
    """A random JSON value whose texts hold braces, quotes, commas and backslashes."""
    kind = rng.randrange(6 if depth < 3 else 3)
    if kind < 2:
        return "".join(rng.choice('{}[]",\\:\n aé') for _ in range(rng.randrange(9)))
    if kind == 2:
        return rng.choice([None, True, 1, -2.5, 1e300])
    if kind == 3:
        return [_value(rng, depth + 1) for _ in range(rng.randrange(4))]
    return {_value(rng, 3) if rng.random() < 0.3 else f"k{i}": _value(rng, depth + 1) for i in range(rng.randrange(4))}


def test_csv_records_are_accepted_or_set_aside(spark, tmp_path):
    ddl = "id BIGINT, label STRING, n INT, v DOUBLE, ok BOOLEAN"
    good = [["1", ' a, "b"\r\nc\n', "75000.0", "-1.50", "True"], ["2", "", "", "", ""], ["3", "x", "-7", "12", "False"]]
    bad = [["4", "x", "2 BHK", "1e5", "true"], ["5", "y", "3000000000", "9" * 400, ""], ["6", "z", "1.5", ".5", ""], ["7", "q", "1\n", "NaN", ""]]
    (tmp_path / "in").mkdir()
    with open(tmp_path / "in" / "a.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([["id", "label", "n", "v", "ok"], good[0], bad[0], good[1], bad[1], bad[2]])
    with open(tmp_path / "in" / "b.csv", "w", newline="") as f:
        csv.writer(f, lineterminator="\n").writerows([["id", "label", "n", "v", "ok"], good[2], bad[3], ["8", "short"], ["9", "long", "1", "1", "True", "more"]])
    loaded = load_csv(spark, str(tmp_path / "in"), str(tmp_path / "out"), ddl)
    assert [tuple(r) for r in loaded.accepted.orderBy("id").collect()] == [
        (1, ' a, "b"\r\nc\n', 75000, -1.5, True), (2, None, None, None, None), (3, "x", -7, 12.0, False)
    ]
    aside = {r["id"]: r for r in loaded.rejected.collect()}
    assert {i: r["bad_columns"] for i, r in aside.items()} == {4: ["n", "v", "ok"], 5: ["n", "v"], 6: ["n", "v"], 7: ["n", "v"], 8: [], 9: []}
    assert {i: (r["source_file"][-5:], r["record_no"]) for i, r in aside.items()} == {
        4: ("a.csv", 2), 5: ("a.csv", 4), 6: ("a.csv", 5), 7: ("b.csv", 2), 8: ("b.csv", 3), 9: ("b.csv", 4)
    }
    assert aside[4]["record"] == "4,x,2 BHK,1e5,true" and aside[9]["record"] == "9,long,1,1,True,more"
    assert aside[8]["reason"] == "wrong number of fields" and aside[5]["reason"] == "unreadable: n, v"
