"""Exact duplicates by merging sorted runs of text digests in a tree.

Every input partition is a run of (digest, smallest or largest id, copies),
sorted by digest.  In each round ``fan_in`` neighbouring runs are merged into
one: equal neighbours in a run become one entry before it is sent on, and again
where the runs meet.  So a text that occurs in every partition shrinks at each
level and no task ever receives all of its copies.  Entries merge only when
both the SHA-256 digest and the length in bytes agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .tables import ascii_lower, whole_text

_KEY = ["_digest", "_bytes"]


def _keyed(docs: DataFrame, text: Column) -> DataFrame:
    data = text.cast("binary")
    return docs.withColumn("_digest", F.unhex(F.sha2(data, 256))).withColumn("_bytes", F.octet_length(data))


def merge_digest_runs(runs: DataFrame, keep_largest: bool = False, fan_in: int = 16) -> DataFrame:
    """One row per digest from ``runs`` (_run, _digest, _bytes, _id, _copies), merged level by level.

    The id that stays travels as a struct, for which Spark merges sorted rows and does not hash them.
    """
    best = F.max if keep_largest else F.min
    # A missing id comes after all others, in whichever direction ids are compared.
    entry = F.struct((F.col("_id").isNotNull() if keep_largest else F.col("_id").isNull()).alias("rank"), "_id")
    runs = runs.withColumn("_entry", entry)
    last = runs.agg(F.max("_run")).first()[0] or 0
    while True:
        last //= fan_in
        merged = [best("_entry").alias("_entry"), F.sum("_copies").alias("_copies")]
        runs = runs.groupBy(F.floor(F.col("_run") / fan_in).alias("_run"), *_KEY).agg(*merged)
        if last == 0:
            return runs.select(*_KEY, "_entry._id", "_copies")


def exact_groups(
    docs: DataFrame, id_col: str = "doc_id", text: Column | None = None, keep_largest: bool = False
) -> DataFrame:
    """Per row: its id, the id of the row that stays, the number of equal texts and the text's digest.

    ``text`` is the form in which texts are compared; by default A-Z are
    lower-cased and null is empty.  Returns ``id_col``, ``keep_id``,
    ``group_size``, ``kept`` and ``digest``.  A null id never wins over another
    id; rows that repeat the kept id are all marked as kept.
    """
    text = ascii_lower(whole_text()) if text is None else text
    rows = _keyed(docs.select(F.col(id_col).alias("_id"), text.alias("_text")), F.col("_text")).drop("_text")
    rows = materialize(rows.withColumn("_run", F.spark_partition_id()))
    groups = merge_digest_runs(rows.withColumn("_copies", F.lit(1)), keep_largest)
    groups = groups.withColumnRenamed("_id", "keep_id")
    return rows.join(groups, _KEY).select(
        F.col("_id").alias(id_col),
        "keep_id",
        F.col("_copies").alias("group_size"),
        F.col("_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("_digest")).alias("digest"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", keep_largest: bool = False) -> DataFrame:
    """``docs`` with one row of each group of equal texts; repeated rows leave one as well."""
    kept = exact_groups(docs, id_col, keep_largest=keep_largest).where("kept")
    kept = kept.select(F.col(id_col).alias("_id"), F.unhex("digest").alias("_digest")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("_doc"), F.col(id_col).alias("_row_id"), ascii_lower(whole_text()).alias("_text"))
    rows = _keyed(rows, F.col("_text")).drop("_text")
    same = rows["_row_id"].eqNullSafe(kept["_id"]) & (rows["_digest"] == kept["_digest"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["_row_id", "_digest"]).select("_doc.*")
