"""Language identification with a string kernel.

Two texts are alike in so far as they hold the same byte n-grams of one to
four bytes (a blended-spectrum presence kernel, scaled by the texts' own
n-gram counts).  A bounded set of landmark texts stands for the whole kernel
matrix (Nyström), and one ridge regression per language is solved over the
landmark coordinates.  Because the kernel is an inner product of presence
vectors, landmarks and regressions fold into one matrix, and a batch of texts
is scored by a single matrix product.

A long text would hold almost every hashed n-gram, whatever its language.  It
is therefore read in pieces of bounded length, and its vector is the mean of
theirs, which makes its score the mean of the pieces' scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tables import sample_of_each
from .wordhash import _LOWER, text_slices

UNDETERMINED = "und"
_ODD = np.uint32(0x9E3779B1)


@dataclass(frozen=True)
class LanguageRules:
    """``max_training_rows`` bounds the labelled rows that one fitting task reads.

    Texts of more than ``piece_bytes`` are read in equal pieces of at most that length.
    """

    max_training_rows: int = 3_000
    landmarks: int = 400
    orders: tuple[int, ...] = (1, 2, 3, 4)
    feature_bits: int = 13
    piece_bytes: int = 16_000
    ridge: float = 1e-3
    sharpness: float = 8.0


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: np.ndarray


def _presence(data: np.ndarray, offsets: np.ndarray, rules: LanguageRules) -> np.ndarray:
    """One row per piece: 1 for each hashed n-gram that occurs, scaled to unit length."""
    data = _LOWER[data].astype(np.uint32)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    found = np.zeros((len(offsets) - 1, 1 << rules.feature_bits), dtype=np.float32)
    code = np.zeros(len(data), dtype=np.uint32)
    for order in range(1, max(rules.orders) + 1):
        if len(data) < order:
            break
        code = code[: len(data) - order + 1] * np.uint32(257) + data[order - 1 :] + np.uint32(1)
        if order in rules.orders:
            whole = row[: len(code)] == row[order - 1 :]
            slot = (code * _ODD) >> np.uint32(32 - rules.feature_bits)
            found[row[: len(code)][whole], slot[whole]] = 1
    norm = np.sqrt(found.sum(axis=1, keepdims=True))
    return found / np.maximum(norm, 1)


def _mean_presence(data: np.ndarray, offsets: np.ndarray, rules: LanguageRules) -> np.ndarray:
    """One row per text: the mean of its pieces' rows, some pieces at a time."""
    lengths = np.diff(offsets)
    pieces = np.maximum(1, -(-lengths // rules.piece_bytes))
    text = np.repeat(np.arange(len(lengths)), pieces)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    cuts = np.append(offsets[text] + nth * lengths[text] // pieces[text], offsets[-1])
    mean = np.zeros((len(lengths), 1 << rules.feature_bits), dtype=np.float32)
    for start in range(0, len(text), 256):
        part, owner = cuts[start : start + 257], text[start : start + 256]
        found = _presence(data[part[0] : part[-1]], part - part[0], rules)
        firsts = np.flatnonzero(np.diff(owner, prepend=-1))
        mean[owner[firsts]] += np.add.reduceat(found, firsts, axis=0)
    return mean / pieces[:, None].astype(np.float32)


def _presence_batches(texts: pa.Array, rules: LanguageRules) -> Iterator[tuple[int, np.ndarray]]:
    for first, data, offsets in text_slices(texts, 500_000):
        for start in range(0, len(offsets) - 1, 256):
            part = offsets[start : start + 257]
            yield first + start, _mean_presence(data[part[0] : part[-1]], part - part[0], rules)


def fit_language(labelled: DataFrame, rules: LanguageRules = LanguageRules()) -> LanguageModel:
    """Learn from ``labelled`` (doc_id, text, lang); rows without text or language are ignored.

    One task fits on at most about ``max_training_rows`` rows, some of every
    language; the matrix that comes back has one column per language.  Without usable rows the model
    knows no language, and every text is undetermined.
    """
    usable = F.col("lang").isNotNull() & has_letter(F.col("text"))
    usable_rows = labelled.where(usable).select("doc_id", "text", "lang")
    rows = sample_of_each(usable_rows, ["doc_id", "text"], "lang", rules.max_training_rows)
    place = F.xxhash64("doc_id", F.lit("landmark")).alias("place")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        languages, vectors = [], []
        for batch in batches:
            languages += batch.column("lang").to_pylist()
            vectors += [x for _, x in _presence_batches(batch.column("text"), rules)]
        if not languages:
            return
        known = sorted(set(languages))
        x = np.concatenate(vectors).astype(np.float64)
        target = np.where(np.array(languages)[:, None] == np.array(known)[None, :], 1.0, -1.0)
        # Languages take turns as landmarks, so that a rare one has some too.
        turn = np.where(target > 0, np.cumsum(target > 0, axis=0), 0).max(axis=1)
        marks = x[np.argsort(turn, kind="stable")[: max(rules.landmarks, len(known))]]
        size, vector = np.linalg.eigh(marks @ marks.T)
        kept = size > size[-1] * 1e-9
        to_coordinates = marks.T @ (vector[:, kept] / np.sqrt(size[kept]))
        coordinates = x @ to_coordinates
        gram = coordinates.T @ coordinates + rules.ridge * len(x) * np.eye(kept.sum())
        weights = to_coordinates @ np.linalg.solve(gram, coordinates.T @ target)
        yield pa.RecordBatch.from_pydict({"lang": known, "weights": [w.astype(np.float32).tobytes() for w in weights.T]})

    one_task = rows.select(place, "text", "lang").repartition(1).sortWithinPartitions("place", "text")
    learned = one_task.mapInArrow(fit, "lang string, weights binary").collect()
    matrix = [np.frombuffer(r.weights, dtype=np.float32) for r in learned]
    return LanguageModel(tuple(r.lang for r in learned), np.array(matrix, dtype=np.float32).T)


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify_language(docs: DataFrame, model: LanguageModel, rules: LanguageRules = LanguageRules()) -> DataFrame:
    """Add ``language`` (struct of lang and score, 0 to 1) to every document.

    A null text, or one without any letter, is ``und`` with score 0.
    """
    unknown = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn("language", unknown)

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        best, score = np.zeros(len(texts), dtype=np.int64), np.zeros(len(texts))
        for first, x in _presence_batches(texts, rules):
            value = rules.sharpness * (x @ model.weights).astype(np.float64)
            share = np.exp(value - value.max(axis=1, keepdims=True))
            share /= share.sum(axis=1, keepdims=True)
            best[first : first + len(x)] = share.argmax(axis=1)
            score[first : first + len(x)] = share.max(axis=1)
        return pa.StructArray.from_arrays([pa.array(model.languages).take(pa.array(best)), pa.array(score)], ["lang", "score"])

    return docs.withColumn("language", F.when(has_letter(F.col("text")), predict(F.col("text"))).otherwise(unknown))
