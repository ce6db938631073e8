"""Day and month grouping use UTC calendar days whatever the session time zone."""

import datetime

from pyspark.sql import functions as F

from rentwise.operators.approx import utc_day


def test_utc_day_ignores_session_zone(spark):
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        df = spark.createDataFrame(
            [(datetime.datetime(2026, 3, 1, 23, 30),), (datetime.datetime(2026, 3, 2, 0, 30),)], "ts timestamp"
        ).withColumn("epoch", F.unix_seconds("ts"))
        rows = df.select("epoch").collect()
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        again = spark.createDataFrame(rows, "epoch long").select(utc_day(F.timestamp_seconds("epoch")).alias("d"))
        assert [r["d"] for r in again.collect()] == [datetime.date(2026, 3, 1), datetime.date(2026, 3, 2)]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Kolkata")
        again = spark.createDataFrame(rows, "epoch long").select(
            F.trunc(utc_day(F.timestamp_seconds("epoch")), "month").alias("m"))
        assert {r["m"] for r in again.collect()} == {datetime.date(2026, 3, 1)}
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
