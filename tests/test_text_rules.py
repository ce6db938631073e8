"""Free-text parsing, label tidying and typed loading of partner listings."""

import pytest
from pyspark.sql import functions as F
from rentwise.operators.partner_text import load_typed_listings, normalize_listing_text


def one_col(spark, values, fn):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i int, t string")
    out = df.select("i", *fn(F.col("t"))).orderBy("i").collect()
    return [tuple(r)[1:] for r in out]


def test_normalize_listing_text_columns(spark):
    df = spark.createDataFrame(
        [(1, "₹45,000", "2 BHK", "1,250 Sq.Ft.", "4 of 12", "Semi Furnished")],
        "text_id bigint, price string, bhk string, area_sqft string, floor string, furnishing string",
    )
    row = normalize_listing_text(df).first()
    assert tuple(row) == (1, 45000, "per_month", 2, 1250.0, 4, 12, "semi-furnished")


@pytest.mark.parametrize(
    "value,expected",
    [("75000.0", 75000), ("", None), ("56k", None), ("  120 ", 120), ("-5.7", -5)],
)
def test_load_typed_numbers(spark, value, expected):
    cols = ["url", "locality", "city", "bhk", "price", "area_sqft", "floor", "furnishing", "lat", "lng", "location_exact"]
    row = (1, "u", "", "c", "2", value, "", "", "", "", "", "True")
    df = spark.createDataFrame([row], "text_id bigint, " + ", ".join(f"{c} string" for c in cols))
    out = load_typed_listings(df).first()
    assert out["price"] == expected
    assert out["locality"] is None and out["location_exact"] is True and out["bhk"] == 2
