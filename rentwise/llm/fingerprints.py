"""Document fingerprints from content-defined chunks.

A gear hash over the last 32 bytes decides where a text is cut, so an insertion
or deletion changes only the chunks around it.  Cutting is normalised: a
boundary is harder to find before the expected chunk size than after it.  The
fingerprint lists the distinct chunks with their lengths; two texts are as
alike as the share of bytes that the smaller one has in common with the other.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import whole_text
from .wordhash import mix, text_slices

_RNG = np.random.Generator(np.random.PCG64(7_919))
_GEAR = _RNG.integers(0, 2**32, 256, dtype=np.uint32)
_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_WINDOW = 32
_HEX_PER_CHUNK = 14


@dataclass(frozen=True)
class ChunkRules:
    """Sizes in bytes; the smallest chunk is at least as long as the hash window."""

    least: int = 32
    expected: int = 64
    most: int = 4_000
    strict_bits: int = 7
    loose_bits: int = 5

    def __post_init__(self) -> None:
        if not _WINDOW <= self.least <= self.expected <= self.most < 4_096:
            raise ValueError("chunk sizes must satisfy 32 <= least <= expected <= most < 4096")


def _gear(data: np.ndarray) -> np.ndarray:
    """Rolling hash at each byte over the window that ends there."""
    value, reach = _GEAR[data], 1
    while reach < _WINDOW:
        value[reach:] += value[:-reach] << np.uint32(reach)
        reach *= 2
    return value


def _cuts(start: int, end: int, strict: list[int], loose: list[int], rules: ChunkRules) -> Iterator[int]:
    """Ends of the chunks of one text that lies at start..end."""
    while end - start > rules.least:
        stop = start + rules.expected
        k = bisect_left(strict, start + rules.least)
        if k < len(strict) and strict[k] < stop:
            cut = strict[k]
        else:
            k = bisect_left(loose, stop)
            cut = min(loose[k] if k < len(loose) else end, start + rules.most)
        if cut >= end:
            break
        yield cut
        start = cut
    yield end


def chunk_sets(texts: pa.Array, rules: ChunkRules = ChunkRules()) -> list[np.ndarray]:
    """Sorted distinct chunks of each text: 44 bits of digest, then 12 bits of length."""
    sets = []
    for _, data, offsets in text_slices(texts):
        value = _gear(data)
        strict = (np.flatnonzero(value >> np.uint32(32 - rules.strict_bits) == 0) + 1).tolist()
        loose = (np.flatnonzero(value >> np.uint32(32 - rules.loose_bits) == 0) + 1).tolist()
        ends, counts = [], []
        for start, end in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
            before = len(ends)
            if end > start:
                ends.extend(_cuts(start, end, strict, loose, rules))
            counts.append(len(ends) - before)
        starts = np.array([0, *ends[:-1]], dtype=np.int64)[: len(ends)]
        lengths = np.array(ends, dtype=np.int64) - starts
        if len(ends):
            powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
            place = np.arange(len(data)) - np.repeat(starts, lengths)
            digests = mix(np.add.reduceat(_VALUES[data] * powers[place], starts))
            chunks = (digests >> np.uint64(20) << np.uint64(12)) | lengths.astype(np.uint64)
        else:
            chunks = np.empty(0, np.uint64)
        sets += [np.unique(part) for part in np.split(chunks, np.cumsum(counts)[:-1])]
    return sets


def to_text(chunks: np.ndarray) -> str:
    """A fingerprint as text: 14 hexadecimal digits per chunk."""
    return chunks.astype(">u8").view(np.uint8).reshape(-1, 8)[:, 1:].tobytes().hex()


def from_text(fingerprint: str) -> np.ndarray:
    parts = range(0, len(fingerprint), _HEX_PER_CHUNK)
    return np.array([int(fingerprint[k : k + _HEX_PER_CHUNK], 16) for k in parts], dtype=np.uint64)


def containment(a: np.ndarray, b: np.ndarray) -> float:
    """Bytes in common chunks, as a share of the smaller text's; two empty texts are alike."""

    def size(chunks: np.ndarray) -> int:
        return int((chunks & np.uint64(0xFFF)).sum())

    smaller = min(size(a), size(b))
    if not smaller:
        return float(len(a) == len(b))
    return size(np.intersect1d(a, b, assume_unique=True)) / smaller


def fingerprint_documents(docs: DataFrame, rules: ChunkRules = ChunkRules()) -> DataFrame:
    """Add ``fingerprint`` to every document; a null or empty text has an empty one."""

    @F.arrow_udf("string")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return pa.array([to_text(c) for c in chunk_sets(texts, rules)], pa.string())

    return docs.withColumn("fingerprint", fingerprint(whole_text()))
