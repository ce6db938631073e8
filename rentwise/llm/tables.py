"""Reading the text tables, and column expressions that several operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
SPACED_WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return F.coalesce(F.col(column), F.lit(""))


def row_key() -> Column:
    """Tells documents apart where doc_ids repeat or are missing, by a 64-bit hash of the text.

    Keys are ordered by doc_id, those without one last, and compare missing ids as equal.
    """
    return F.struct(F.col("doc_id").isNull().alias("missing"), "doc_id", F.xxhash64(whole_text()).alias("text_hash"))


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only; every other letter keeps its case."""
    return F.translate(text, UPPER, UPPER.lower())


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space."""
    return F.regexp_count(text, F.lit(SPACED_WORD)).cast("long")


def is_held_out(key: Column) -> Column:
    """A fixed quarter of the documents, kept out of every training set."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def sample_of_each(df: DataFrame, keys: list[str], kind: str, max_rows: int) -> DataFrame:
    """About ``max_rows`` rows (all of a smaller table) with some of every ``kind``, the same ones on every run.

    Half of the rows are shared out by the size of the kinds and half equally.
    Rows are kept by a hash of their keys, and the row with a kind's smallest
    hash always stays.  Of more than ``max_rows / 2`` kinds only the largest are
    sampled.  Rows without a kind are left out of larger tables.
    """
    span = 1 << 48
    place = F.pmod(F.xxhash64(*keys, F.lit("sample")), F.lit(span))
    total = df.count()
    if total <= max_rows:
        return df
    sizes = df.where(F.col(kind).isNotNull()).groupBy(kind).agg(F.count(F.lit(1)).alias("rows"), F.min(place).alias("first"))
    kinds = sizes.orderBy(F.desc("rows"), kind).limit(max_rows // 2).collect()
    limits = []
    for k in kinds:
        wanted = max_rows / 2 * (k.rows / total + 1 / len(kinds))
        limits.append((k[kind], max(k.first, int(span * min(1, wanted / k.rows)))))
    # At most half as many rows as the sample itself.
    table = df.sparkSession.createDataFrame(limits, f"{kind} {df.schema[kind].dataType.simpleString()}, _limit long")
    return df.join(F.broadcast(table), kind).where(place <= F.col("_limit")).select(*df.columns)


def attach(rows: DataFrame, values: DataFrame, key: str, share: int = 1000) -> DataFrame:
    """Inner join of stored ``rows`` with one row of ``values`` per ``key``, leaving common keys spread out.

    A key that holds more than one in ``share`` rows would gather them all in
    one task.  There are fewer than ``share`` such keys, so their values go to every
    task instead; all other keys are shuffled.
    """
    most = rows.count() // share
    common = rows.groupBy(key).count().where((F.col("count") > most) & F.col(key).isNotNull()).select(key)
    found = common.collect()
    if not found:
        return rows.join(values, key)
    common = F.broadcast(rows.sparkSession.createDataFrame(found, common.schema))
    known = F.broadcast(values.join(common, key, "left_semi"))
    others = rows.join(common, key, "left_anti").join(values.join(common, key, "left_anti"), key)
    return rows.join(known, key).unionByName(others)
