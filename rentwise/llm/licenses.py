"""License notices by exact set-similarity join between text blocks and templates.

A block is a run of as many words as the template has.  It matches when it
holds at least the threshold share of the template's distinct words.  Words are
ordered by their frequency in the whole corpus, rarest first; a matching block
must hold one of the first few words of the template in that order (prefix
filter), so only the surroundings of these rare words are looked at.  Of these,
texts that are too short (length filter) and surroundings that hold too few of
the template's words within reach (positional filter) are dropped before any
block is compared.
"""

from __future__ import annotations

import math
import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .tables import ascii_lower, whole_text

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


@dataclass(frozen=True)
class Template:
    """``exact`` templates match only where their words stand one after another."""

    label: str
    text: str
    exact: bool = False

    @property
    def words(self) -> list[str]:
        return re.findall(WORD, self.text)


# Names of licenses as they are cited.
NAMES = (
    Template("gpl", "gnu general public license", exact=True),
    Template("apache", "apache license", exact=True),
    Template("cc-by", "cc by", exact=True),
    Template("mit", "mit license", exact=True),
)

# Opening sentences of the license texts themselves.
NOTICES = (
    Template("gpl-text", "this program is free software you can redistribute it and or modify it under the terms of the gnu"),
    Template("mit-text", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    Template("bsd-text", "redistribution and use in source and binary forms with or without modification are permitted"),
    Template("apache-text", "you may not use this file except in compliance with the license you may obtain a copy"),
    Template("cc-by-text", "this work is licensed under a creative commons attribution 4 0 international license"),
)


def license_words(text: Column | None = None) -> Column:
    """Words of the lower-cased text: runs of letters, digits and non-ASCII characters."""
    return F.regexp_extract_all(ascii_lower(whole_text() if text is None else text), F.lit(WORD), F.lit(0))


def word_statistics(docs: DataFrame, templates: tuple[Template, ...] = NAMES + NOTICES) -> DataFrame:
    """Per document its number of words and which words of the templates it has: doc_id, n_words, known."""
    known = sorted({w for t in templates for w in t.words})
    words = docs.select("doc_id", license_words().alias("words"))
    found = F.array_intersect("words", F.array(*map(F.lit, known)))
    return materialize(words.select("doc_id", F.size("words").cast("long").alias("n_words"), found.alias("known")))


def _template_table(statistics: DataFrame, templates: tuple[Template, ...], threshold: float) -> DataFrame:
    """One row per template and prefix word, words in corpus frequency order."""
    found = statistics.select(F.explode("known").alias("word"))
    frequency = {r.word: r["count"] for r in found.groupBy("word").count().collect()}
    rows = []
    for t in templates:
        ordered = sorted(set(t.words), key=lambda w: (frequency.get(w, 0), w))
        needed = len(ordered) if t.exact else math.ceil(threshold * len(ordered))
        for word in ordered[: len(ordered) - needed + 1]:
            rows.append((word, t.label, t.exact, t.words, ordered, needed))
    schema = "word string, label string, exact boolean, sequence array<string>, ordered array<string>, needed int"
    return statistics.sparkSession.createDataFrame(rows, schema)


def find_license_blocks(
    docs: DataFrame,
    templates: tuple[Template, ...] = NAMES + NOTICES,
    threshold: float = 0.8,
    statistics: DataFrame | None = None,
) -> DataFrame:
    """Every block that matches a template: (doc_id, label, exact, first_word, containment).

    ``first_word`` counts from 0.  Null and empty texts have no blocks; a text
    shorter than a template is one block.  The templates are a short fixed
    list, so their table is sent to every task.  ``statistics`` are the documents'
    word statistics, where they are known already.
    """
    statistics = word_statistics(docs, templates) if statistics is None else statistics
    table = _template_table(statistics, templates, threshold)
    rare = sorted({w for (w,) in table.select("word").distinct().collect()})
    reach = max(len(t.words) for t in templates)

    def surroundings(word: Column, at: Column) -> Column:
        first = F.greatest(at - (reach - 1), F.lit(0))
        near = F.slice("words", first + 1, F.lit(2 * reach - 1))
        return F.when(word.isin(rare), F.struct(at.alias("at"), word.alias("word"), first.alias("first"), near.alias("near")))

    # Only texts with a rare word are split into words again.
    letter = WORD.removesuffix("+")
    with_rare = ascii_lower(whole_text()).rlike(f"(?<!{letter})(?:{'|'.join(rare)})(?!{letter})")
    hits = (
        docs.where(with_rare)
        .select("doc_id", license_words().alias("words"))
        .select(
            "doc_id",
            F.size("words").alias("total"),
            F.explode(F.filter(F.transform("words", surroundings), lambda hit: hit.isNotNull())).alias("hit"),
        )
        .select("doc_id", "total", "hit.*")
    )
    length = F.size("sequence")
    earliest = F.greatest(F.col("at") - length + 1, F.lit(0))
    latest = F.greatest(earliest, F.least(F.col("at"), F.col("total") - length))
    cited_at = F.col("at") - F.array_position("sequence", F.col("word")).cast("int") + 1
    starts = F.when(F.col("exact"), F.array(cited_at)).otherwise(F.sequence(earliest, latest))
    block = F.slice("near", F.col("start") - F.col("first") + 1, length)
    # The block is compared from its first rare word only, so it is found once.
    return (
        hits.join(F.broadcast(table), "word")
        .where(F.least(F.col("total"), length) >= F.col("needed"))
        .where(F.size(F.array_intersect("ordered", "near")) >= F.col("needed"))
        .withColumn("start", F.explode(starts))
        .where("start >= first")
        .withColumn("block", block)
        .withColumn("common", F.array_intersect("ordered", "block"))
        .where(F.size("common") >= F.col("needed"))
        .where(F.element_at("common", 1) == F.col("word"))
        .where(F.array_position("block", F.col("word")) == F.col("at") - F.col("start") + 1)
        .where(~F.col("exact") | (F.col("block") == F.col("sequence")))
        .select(
            "doc_id",
            "label",
            "exact",
            F.col("start").cast("long").alias("first_word"),
            (F.size("common") / F.size("ordered")).alias("containment"),
        )
    )
