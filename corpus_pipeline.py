"""From raw documents to packed training sequences.

Each stage takes (spark, docs, data_dir) and returns a table that is written
and read again as the next stage's ``docs``.  All stages but the last return
documents with their columns as they were; a document that the mix takes more
than once is repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentwise.llm.exact_dedup import drop_exact_copies
from rentwise.llm.jaccard_join import drop_near_copies
from rentwise.llm.mixing import mix_documents
from rentwise.llm.packing import pack_documents
from rentwise.llm.queries import fitted_toxicity, tokenizer_path
from rentwise.llm.tables import read_table
from rentwise.llm.toxicity import drop_toxic
from rentwise.session import scratch_path


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that the toxicity model rejects."""
    return drop_toxic(docs, fitted_toxicity(spark, data_dir))


def without_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the newest of equal texts."""
    return drop_exact_copies(docs, keep_largest=True)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return drop_near_copies(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Bring the sources to their target weights."""
    return mix_documents(docs)


def packed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack the documents' tokens into training sequences."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_exact_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``; every stage's table stays in the run's folder."""
    folder = scratch_path(spark, "corpus")
    docs = read_table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
