"""Scans of the Parquet tables and of station files."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from . import schemas


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Project to the declared columns and types, in declared order.

    Casts to the type a column already has are removed by the optimizer, so
    column pruning and filter pushdown still reach the Parquet scan.
    """
    schema = StructType.fromDDL(ddl)
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table stored as ``<data_dir>/<name>.parquet`` with its declared schema."""
    df = spark.read.parquet(table_path(data_dir, name))
    ddl = schemas.BY_NAME.get(name)
    return conform(df, ddl) if ddl else df


def usable_stations(stations: DataFrame) -> DataFrame:
    """Stations usable for distances: both coordinates present and neither is 0."""
    return stations.filter(
        F.col("lat").isNotNull() & F.col("lng").isNotNull() & (F.col("lat") != 0) & (F.col("lng") != 0)
    )


def read_stations(spark: SparkSession, path: str, fmt: str = "parquet") -> DataFrame:
    """Read a station file (Parquet, or a JSON array per file) and keep usable stations."""
    if fmt == "json":
        df = spark.read.schema(schemas.METRO_STATIONS).option("multiLine", True).json(path)
    else:
        df = conform(spark.read.parquet(path), schemas.METRO_STATIONS)
    return usable_stations(df)
