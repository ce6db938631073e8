"""Typed loading of CSV files that sets unreadable records aside."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

LISTING_CSV = (
    "text_id BIGINT, url STRING, locality STRING, city STRING, bhk INT, price BIGINT, area_sqft DOUBLE, "
    "floor DOUBLE, furnishing STRING, lat DOUBLE, lng DOUBLE, location_exact BOOLEAN"
)
_QUOTING = {"escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


@dataclass(frozen=True)
class LoadedCsv:
    """The two tables that a load writes."""

    accepted: DataFrame
    rejected: DataFrame


def _typed(text: Column, dtype) -> Column:
    """The value of a field, or null where it has another form or does not fit its type.

    Whole numbers may end in a dot and zeros; decimal numbers have no exponent.
    """
    if isinstance(dtype, StringType):
        return text
    if isinstance(dtype, BooleanType):
        return F.when(text == "True", True).when(text == "False", False)
    if isinstance(dtype, DoubleType):
        value = F.when(text.rlike(r"\A-?[0-9]+(\.[0-9]+)?\z"), text.try_cast("double"))
        return F.when(F.abs(value) < float("inf"), value)
    return F.nullif(F.regexp_extract(text, r"\A(-?[0-9]+)(\.0+)?\z", 1), F.lit("")).try_cast(dtype)


def load_csv(spark: SparkSession, path: str, out: str, ddl: str = LISTING_CSV) -> LoadedCsv:
    """Load CSV files with a header line and the columns of ``ddl`` into two tables under ``out``.

    An empty field is null; text keeps its outer white space and line breaks.
    A record with a field in another form than its column's type, or with too
    few or too many fields, is rejected.  Rejected records keep the values that
    could be read, ``bad_columns``, the record's text, the reason, its file and
    its place there (1 is the first record after the header).  Every record is
    in exactly one of the tables.
    """
    fields = StructType.fromDDL(ddl).fields
    names = [f.name for f in fields]
    texts = ", ".join(f"`{n}` STRING" for n in names)
    reader = spark.read.schema(f"{texts}, _broken STRING").options(header=True, multiLine=True, columnNameOfCorruptRecord="_broken", **_QUOTING)
    scan = reader.csv(path).select(
        *[F.nullif(F.col(n), F.lit("")).alias(n) for n in names],
        "_broken",
        F.col("_metadata.file_path").alias("source_file"),
        F.monotonically_increasing_id().alias("source_row"),
    )
    typed = {f.name: _typed(F.col(f.name), f.dataType) for f in fields}
    bad = [F.when(F.col(n).isNotNull() & value.isNull(), F.lit(n)) for n, value in typed.items()]
    record = F.coalesce("_broken", F.to_csv(F.struct(*names), {k: str(v) for k, v in _QUOTING.items()}))
    rows = scan.withColumn("bad_columns", F.array_compact(F.array(*bad)))
    rejected = (F.size("bad_columns") > 0) | F.col("_broken").isNotNull()
    reason = F.when(F.col("_broken").isNotNull(), "wrong number of fields").when(
        rejected, F.concat(F.lit("unreadable: "), F.array_join("bad_columns", ", "))
    )
    read = rows.select(
        *[value.alias(n) for n, value in typed.items()],
        "bad_columns", reason.alias("reason"), F.when(rejected, record).alias("record"), "source_file", "source_row", rejected.alias("rejected"),
    )
    # One scan writes both kinds.  A file with line breaks in its values is
    # read by one task, so its rows are numbered in a row.
    read.write.mode("overwrite").partitionBy("rejected").parquet(f"{out}/records")
    stored = spark.read.schema(read.schema).parquet(f"{out}/records")
    first = stored.groupBy("source_file").agg(F.min("source_row").alias("first_row"))
    aside = stored.where("rejected").join(first, "source_file")
    aside = aside.select(*names, "bad_columns", "reason", "record", "source_file", (F.col("source_row") - F.col("first_row") + 1).alias("record_no"))
    aside.write.mode("overwrite").parquet(f"{out}/rejected")
    return LoadedCsv(stored.where("not rejected").select(*names), spark.read.schema(aside.schema).parquet(f"{out}/rejected"))
