"""Toxicity scores from a sparse logistic regression over hashed word n-grams.

The features of a text are its distinct words and word stems, pairs of
neighbouring words and pairs with one word between them, hashed into a fixed
number of slots.  Stems let an inflected insult count although the training
texts hold other forms of it.  The
weights are learned by follow-the-regularised-leader (FTRL-proximal): each slot
has its own learning rate, and the L1 term leaves most weights at exactly
zero, so the model that every task receives is a short list whose size does
not depend on the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .tables import sample_of_each
from .wordhash import ALPHANUMERIC, mix, stem_hashes, text_slices

_PAIR, _SKIP = np.uint64(0x8CB92BA72F3D8DD7), np.uint64(0xA0761D6478BD642F)
_STEM_BYTES = (4, 7)


@dataclass(frozen=True)
class ToxicityRules:
    """``max_training_rows`` bounds the labelled rows that one fitting task reads."""

    max_training_rows: int = 12_000
    feature_bits: int = 20
    epochs: int = 5
    alpha: float = 0.3
    beta: float = 1.0
    l1: float = 5.0
    l2: float = 1.0
    threshold: float = 0.3


@dataclass(frozen=True)
class ToxicityModel:
    slots: np.ndarray
    weights: np.ndarray
    bias: float
    feature_bits: int


def _features(data: np.ndarray, rows: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Slots and row numbers of all features of a slice, with repeats."""
    (words, *stems), offsets = stem_hashes(data, rows, ALPHANUMERIC, (0, *_STEM_BYTES))
    row = np.repeat(np.arange(len(rows) - 1), np.diff(offsets))
    near, far = row[1:] == row[:-1], row[2:] == row[:-2]
    hashes = np.concatenate([
        words,
        *stems,
        mix(words[:-1] * _PAIR + words[1:])[near],
        mix(words[:-2] * _SKIP + words[2:])[far],
    ])
    return (hashes >> np.uint64(64 - bits)).astype(np.int64), np.concatenate([row] * (1 + len(stems)) + [row[:-1][near], row[:-2][far]])


def _ftrl(examples: list[tuple[np.ndarray, float, float]], rules: ToxicityRules) -> tuple[np.ndarray, float]:
    """Weights after ``epochs`` passes over (slots, label, rows it stands for); the last slot is the bias, which is not regularised."""
    size = (1 << rules.feature_bits) + 1
    z, n = np.zeros(size), np.zeros(size)

    def weights(at: np.ndarray | slice) -> np.ndarray:
        pull = np.sign(z[at]) * np.maximum(np.abs(z[at]) - rules.l1, 0)
        return -pull / ((rules.beta + np.sqrt(n[at])) / rules.alpha + rules.l2)

    for _ in range(rules.epochs):
        for slots, label, many in examples:
            w = weights(slots)
            error = many * (1 / (1 + np.exp(-np.clip(w.sum(), -35, 35))) - label)
            rate = (np.sqrt(n[slots] + error * error) - np.sqrt(n[slots])) / rules.alpha
            z[slots] += error - rate * w
            n[slots] += error * error
    learned = weights(slice(None))
    return learned[:-1], float(learned[-1])


def fit_toxicity(docs: DataFrame, labels: DataFrame, rules: ToxicityRules = ToxicityRules()) -> ToxicityModel:
    """Learn from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0/1) marks.

    Missing labels are ignored, and an id labelled more than once has its
    highest label.  One task fits the weights on at most about
    ``max_training_rows`` rows; only the non-zero weights come back.  The sample
    holds a rare label more often than the table does, so each row counts for as
    many rows as it stands for.  Without labelled rows every score is 0.5.
    """
    # The sample is drawn from ids and labels alone and is small, so no text but its own is moved.
    known = labels.where(F.col("label").isNotNull()).groupBy("doc_id").agg(F.max("label").cast("double").alias("label"))
    chosen = materialize(sample_of_each(known, ["doc_id"], "label", rules.max_training_rows))
    all_rows, sampled = ({r.label: r["count"] for r in table.groupBy("label").count().collect()} for table in (known, chosen))
    stands_for = {label: all_rows[label] / count for label, count in sampled.items()}
    order = F.xxhash64("doc_id", F.lit("order"))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(order.alias("place"), "text", "label")

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        examples = []
        for batch in batches:
            labels = batch.column("label").to_pylist()
            for first, data, offsets in text_slices(batch.column("text")):
                slots, row = _features(data, offsets, rules.feature_bits)
                seen = np.unique((row << rules.feature_bits) | slots)
                ends = np.searchsorted(seen, np.arange(1, len(offsets)) << rules.feature_bits)
                for k, part in enumerate(np.split(seen & ((1 << rules.feature_bits) - 1), ends[:-1])):
                    label = labels[first + k]
                    examples.append((np.append(part, 1 << rules.feature_bits), label, stands_for[label]))
        weights, bias = _ftrl(examples, rules)
        kept = np.flatnonzero(weights)
        yield pa.RecordBatch.from_pydict({
            "slot": pa.array(np.append(kept, -1), pa.int64()),
            "weight": pa.array(np.append(weights[kept], bias), pa.float64()),
        })

    one_task = sample.repartition(1).sortWithinPartitions("place", "text")
    learned = one_task.mapInArrow(fit, "slot long, weight double").toPandas()
    bias = float(learned.loc[learned.slot < 0, "weight"].sum())
    learned = learned[learned.slot >= 0].sort_values("slot")
    return ToxicityModel(learned.slot.to_numpy(), learned.weight.to_numpy(), bias, rules.feature_bits)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """Probability that a text is toxic; a null or empty text has the bias alone."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        weights = np.zeros(1 << model.feature_bits)
        weights[model.slots] = model.weights
        totals = np.full(len(texts), model.bias)
        for first, data, offsets in text_slices(texts):
            slots, row = _features(data, offsets, model.feature_bits)
            known = weights[slots] != 0
            seen = np.unique((row[known] << model.feature_bits) | slots[known])
            sums = np.bincount(
                seen >> model.feature_bits,
                weights[seen & ((1 << model.feature_bits) - 1)],
                minlength=len(offsets) - 1,
            )
            totals[first : first + len(sums)] += sums
        return pa.array(1 / (1 + np.exp(-np.clip(totals, -35, 35))))

    return score(text)


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = ToxicityRules.threshold) -> DataFrame:
    """The documents whose score stays under the threshold, with their columns as they were."""
    return docs.where(toxicity_score(F.col("text"), model) < threshold)
