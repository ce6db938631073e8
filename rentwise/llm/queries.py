"""The text operators applied to whole tables: each takes (spark, data_dir)."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_path
from . import (
    exact_dedup,
    impact_index,
    jaccard_join,
    language,
    licenses,
    mixing,
    packing,
    secrets,
    toxicity,
    warc,
)
from .tables import is_held_out, read_table, row_key


def tokenizer_path() -> str:
    """The ranks of the byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def fitted_toxicity(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """The model learned from the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").select("doc_id", F.col("toxic").alias("label"))
    return toxicity.fit_toxicity(read_table(spark, data_dir, "documents"), labels.where(~is_held_out(F.col("doc_id"))))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score, and whether it was kept out of training."""
    rules = toxicity.ToxicityRules()
    model = fitted_toxicity(spark, data_dir)
    scored = read_table(spark, data_dir, "documents").select(
        "doc_id", is_held_out(F.col("doc_id")).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= rules.threshold).cast("int"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that a weighted mix of the sources takes from every document."""
    plan = mixing.plan_mix(read_table(spark, data_dir, "documents"))
    return plan.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licenses that each document cites or quotes, and where the citations stand."""
    documents = read_table(spark, data_dir, "documents").select(row_key().alias("doc_id"), "text")
    words = licenses.word_statistics(documents)
    blocks = licenses.find_license_blocks(documents, statistics=words)
    # Repeated rows find the same blocks again.
    blocks = blocks.withColumnRenamed("doc_id", "row").dropDuplicates(["row", "label", "exact", "first_word"])
    cited = F.col("exact")

    def listed(label: Column) -> Column:
        return F.array_join(F.sort_array(F.collect_set(label)), ",")

    found = blocks.groupBy("row").agg(
        F.count_if(cited).alias("n_base"),
        F.min(F.when(cited, F.col("first_word"))).alias("first_word"),
        F.max(F.when(cited, F.col("first_word"))).alias("last_word"),
        listed(F.when(cited, F.col("label"))).alias("base_labels"),
        listed(F.col("label")).alias("labels"),
        F.max("containment").alias("score"),
    )
    words = words.select(F.col("doc_id").alias("row"), "doc_id.doc_id", "n_words")
    return words.join(found, "row", "left").drop("row").na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to compressed web archives and list the records that are read back."""
    archives = warc.write_archives(read_table(spark, data_dir, "pages"), scratch_path(spark, "archives"))
    records = warc.read_archives(archives, with_payload=False)

    def page(urn: str) -> Column:
        return F.regexp_extract(urn, r"<urn:page:(-?\d+)>", 1).cast("long")

    return records.select(
        page("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", page("refers_to").alias("refers_to")
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by similar word shingles."""
    groups = jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.col("size").alias("n_shingles"), "component_id")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of equal texts; the newest document of each stays."""
    groups = exact_dedup.exact_groups(read_table(spark, data_dir, "documents"), keep_largest=True)
    return groups.withColumnRenamed("digest", "text_sha256")


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, scanned into a new ledger."""
    found = secrets.scan_secrets(read_table(spark, data_dir, "documents"), scratch_path(spark, "secret-ledger"))
    kinds = [r.kind for r in secrets.BASE_RULES + secrets.MORE_RULES]
    base = kinds[: len(secrets.BASE_RULES)]
    order = F.array(*map(F.lit, kinds))

    def joined(spans: Column) -> Column:
        placed = F.transform(
            spans, lambda s: F.struct(s["start"].alias("start"), F.array_position(order, s["kind"]).alias("nth"), s["end"].alias("end"))
        )
        parts = F.transform(
            F.sort_array(placed), lambda s: F.concat_ws(":", F.element_at(order, s["nth"].cast("int")), s["start"], s["end"])
        )
        return F.array_join(parts, ",")

    found_kinds = F.col("spans")["kind"]
    counts = [(F.size("spans") - F.size(F.array_remove(found_kinds, k))).cast("long").alias(f"n_{k}") for k in base]
    of_base = joined(F.filter("spans", lambda s: s["kind"].isin(base)))
    return found.select("doc_id", *counts, F.sha2(of_base.cast("binary"), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_path())


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned from those that are not held out."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    held_out = is_held_out(F.col("doc_id"))
    model = language.fit_language(documents.where(~held_out))
    found = language.identify_language(documents.drop("lang"), model)
    return found.select("doc_id", held_out.alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five best matches, by inner product, of every fiftieth embedding."""
    vectors = impact_index.integer_vectors(read_table(spark, data_dir, "embeddings"), "embedding")
    return impact_index.search(impact_index.build_index(vectors), vectors.where(F.col("vec_id") % 50 == 0))
