import random
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from rentwise.llm.fingerprints import _GEAR as GEAR
from rentwise.llm.fingerprints import ChunkRules, chunk_sets, containment, fingerprint_documents, from_text, to_text
from rentwise.llm.language import LanguageRules, fit_language, identify_language
from rentwise.llm.queries import document_languages, toxicity_scores
from rentwise.llm.tables import is_held_out, sample_of_each
from rentwise.llm.toxicity import ToxicityRules, drop_toxic, fit_toxicity, toxicity_score

from .rows import documents, varied_texts


def test_toxicity_on_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.1"
    scored = toxicity_scores(spark, folder).join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id").where("held_out")
    right = scored.agg(F.avg((F.col("predicted") == F.col("toxic")).cast("int"))).first()[0]
    caught = scored.where("toxic = 1").agg(F.avg("predicted")).first()[0]
    assert right > 0.97 and caught > 0.8


def test_toxicity_of_odd_texts(spark):
    # Invented training texts with one marked word.
    texts = [f"a b {'zork' if k % 2 else 'fine'} c{k}" for k in range(200)]
    labelled = documents(spark, texts).withColumn("label", F.when(F.col("doc_id") % 2 == 0, 1).otherwise(0))
    model = fit_toxicity(labelled, labelled)
    docs = documents(spark, ["you zork", "all fine", None, "", "fine " * 50_000])
    scores = [r.s for r in docs.orderBy("doc_id").select(toxicity_score(F.col("text"), model).alias("s")).collect()]
    assert scores[0] > 0.5 > scores[1] and scores[2] == scores[3] and all(0 <= s <= 1 for s in scores)
    kept = drop_toxic(docs, model, threshold=max(0.5, scores[2] + 0.01))
    assert kept.columns == docs.columns and 1 not in [r.doc_id for r in kept.collect()]
    untrained = fit_toxicity(labelled, labelled.limit(0))
    assert docs.select(toxicity_score(F.col("text"), untrained).alias("s")).first().s == 0.5


def test_languages_of_held_out_documents(spark, data_root):
    folder = f"{data_root}/sf0.01"
    found = document_languages(spark, folder).join(spark.read.parquet(f"{folder}/documents.parquet"), "doc_id")
    right = found.where("held_out").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.97


def test_very_long_texts_keep_their_language(spark):
    # Invented languages: the same letters, each with words of its own.
    rng = random.Random(5)
    words = {lang: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(3_000)] for lang in ("xa", "xb", "xc")}
    rows = [(k, " ".join(rng.choices(words[lang], k=200)), lang) for k, lang in enumerate([*words] * 60)]
    model = fit_language(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    long_texts = [(k, " ".join(rng.choices(words[lang], k=500_000)), lang) for k, lang in enumerate(words)]
    found = identify_language(spark.createDataFrame(long_texts, "doc_id long, text string, lang string"), model)
    assert [(r.lang, r.language.lang) for r in found.collect()] == [(lang, lang) for lang in words]


def test_rare_languages_are_learned_from_a_bounded_sample(spark):
    # Invented languages, each with words of its own: two common ones and five with 8 rows in 4,040.
    rng = random.Random(6)
    langs = ["ca", "cb"] * 2_000 + ["ra", "rb", "rc", "rd", "re"] * 8
    words = {lang: ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8))) for _ in range(100)] for lang in sorted(set(langs))}
    schema = "doc_id long, text string, lang string"
    rows = [(k, " ".join(rng.choices(words[lang], k=60)), lang) for k, lang in enumerate(langs)]
    model = fit_language(spark.createDataFrame(rows, schema), LanguageRules(max_training_rows=300))
    new = spark.createDataFrame([(k, " ".join(rng.choices(words[lang], k=60)), lang) for k, lang in enumerate(words)], schema)
    assert {r.lang: r.language.lang for r in identify_language(new, model).collect()} == {lang: lang for lang in words}


def test_texts_without_letters_are_undetermined(spark):
    docs = documents(spark, ["the cat", "123 !?", None, ""]).withColumn("lang", F.when(F.col("doc_id") < 9, "en"))
    found = identify_language(docs, fit_language(docs)).orderBy("doc_id").select("language.*").collect()
    assert [r.lang for r in found] == ["en", "und", "und", "und"]
    nothing = fit_language(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {r.lang for r in identify_language(docs, nothing).select("language.*").collect()} == {"und"}


def test_held_out_share_follows_the_checksum(spark):
    rows = spark.range(-50, 500).select("id", is_held_out(F.col("id")).alias("h")).collect()
    assert all(r.h == (zlib.crc32(str(r.id).encode()) % 4 == 2) for r in rows)


def test_an_insertion_changes_few_chunks():
    rng = random.Random(1)
    text = "".join(rng.choices("abcdefgh ", k=20_000))
    whole, longer, other = chunk_sets(pa.array([text, text[:9_000] + "INSERTED" + text[9_000:], text[::-1]]))
    assert containment(whole, longer) > 0.95 and containment(whole, other) < 0.05
    assert np.array_equal(from_text(to_text(whole)), whole)
    assert int((whole & np.uint64(0xFFF)).sum()) == len(text)


def test_documents_have_the_fingerprint_of_their_chunks(spark):
    texts = varied_texts(seed=7)
    rows = {r.doc_id: r.fingerprint for r in fingerprint_documents(documents(spark, texts).repartition(3)).collect()}
    assert [rows[k + 1] for k in range(len(texts))] == [to_text(c) for c in chunk_sets(pa.array([t or "" for t in texts]))]


def plain_cuts(data, rules):
    """Boundaries found byte by byte: the hash of the last 32 bytes must have its top bits clear."""
    cuts, start = [], 0
    while len(data) - start > rules.least:
        for end in range(start + rules.least, len(data) + 1):
            value = sum(int(GEAR[data[end - 1 - k]]) << k for k in range(32)) % 2**32
            bits = rules.strict_bits if end - start < rules.expected else rules.loose_bits
            if value >> (32 - bits) == 0 or end - start == rules.most:
                break
        cuts.append(end)
        start = end
    return cuts if cuts and cuts[-1] == len(data) else [*cuts, len(data)]


def test_chunk_boundaries_equal_a_plain_scan():
    rules = ChunkRules(least=32, expected=64, most=200)
    for seed in range(8):
        text = "".join(random.Random(seed).choices("abcdefgh ", k=1_500 + seed))
        ends = plain_cuts(text.encode(), rules)
        lengths = [b - a for a, b in zip([0, *ends], ends)]
        (chunks,) = chunk_sets(pa.array([text]), rules)
        assert sorted(int(c) & 0xFFF for c in chunks) == sorted(lengths)


def test_rare_toxic_rows_are_learned_from_a_bounded_sample(spark):
    # Invented texts: one in 500 has the marked word and the label.
    rng = random.Random(2)
    words = [f"w{k}" for k in range(300)]
    rows = [(k, " ".join(rng.choices(words, k=20) + (["zork", "vile", "zork"] if k % 500 == 0 else [])), float(k % 500 == 0)) for k in range(10_000)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, label double")
    model = fit_toxicity(labelled, labelled, ToxicityRules(max_training_rows=600))
    new = documents(spark, [" ".join(rng.choices(words, k=20) + end) for end in (["zork", "vile", "zork"], [])])
    toxic, clean = [r.s for r in new.orderBy("doc_id").select(toxicity_score(F.col("text"), model).alias("s")).collect()]
    assert toxic > 0.5 and clean < 0.1


def test_a_sample_keeps_its_bound_with_many_kinds(spark):
    rows = spark.range(8_000).select(F.col("id"), (F.col("id") % 4_000).cast("string").alias("kind"))
    assert 100 < sample_of_each(rows, ["id"], "kind", 300).count() < 450
