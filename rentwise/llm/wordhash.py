"""Vectorised 64-bit hashes of the words and word n-grams of Arrow text batches.

All texts of a batch are hashed in one pass over their UTF-8 bytes, so the
cost per word does not include a Python call.  Hashes depend on the bytes of a
word alone: they are the same in every task, run and machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_RNG = np.random.Generator(np.random.PCG64(20_260_101))
_BYTE_VALUES = _RNG.integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)
_FOLD = np.array([0xD6E8FEB86659FD93, 0xCA5A826395121157], dtype=np.uint64)
_SLICE_BYTES = 2_000_000


def _byte_classes(separators: list[tuple[int, int]]) -> np.ndarray:
    table = np.ones(256, dtype=bool)
    for first, last in separators:
        table[first : last + 1] = False
    return table


# Words between ASCII white space, and words of letters, digits and non-ASCII characters.
SPACED = _byte_classes([(0x20, 0x20), (0x09, 0x0D)])
ALPHANUMERIC = _byte_classes([(0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)])

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    values = (values ^ (values >> np.uint64(32))) * _FOLD[0]
    values = (values ^ (values >> np.uint64(29))) * _FOLD[1]
    return values ^ (values >> np.uint64(32))


def text_slices(column: pa.ChunkedArray | pa.Array, limit: int = _SLICE_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows of about ``limit`` bytes.

    Yields (first row, bytes of these rows, row offsets into the bytes).  Nulls
    are empty texts; a text longer than the limit is a slice of its own.
    """
    chunks = column.chunks if isinstance(column, pa.ChunkedArray) else [column]
    first = 0
    for chunk in chunks:
        chunk = chunk.cast(pa.large_string()).fill_null("")
        if len(chunk) == 0:
            continue
        offsets = np.frombuffer(chunk.buffers()[1], dtype=np.int64)[chunk.offset : chunk.offset + len(chunk) + 1]
        data = np.frombuffer(chunk.buffers()[2] or b"", dtype=np.uint8)
        row = 0
        while row < len(chunk):
            end = max(row + 1, int(np.searchsorted(offsets, offsets[row] + limit, side="right")) - 1)
            yield first + row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
            row = end
        first += len(chunk)


def word_hashes(data: np.ndarray, rows: np.ndarray, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word, A-Z lower-cased: (hashes in text order, row offsets into them)."""
    hashes, offsets = stem_hashes(data, rows, word_bytes, (0,))
    return hashes[0], offsets


def stem_hashes(
    data: np.ndarray, rows: np.ndarray, word_bytes: np.ndarray, sizes: tuple[int, ...]
) -> tuple[list[np.ndarray], np.ndarray]:
    """Hash the first ``size`` bytes of each word, for every size; size 0 is the whole word.

    A word of at most ``size`` bytes has the hash of the whole word.
    """
    data = _LOWER[data]
    inside = word_bytes[data]
    before = np.zeros(len(data), dtype=bool)
    before[1:] = inside[:-1]
    before[rows[:-1][rows[:-1] < len(data)]] = False
    starts = np.flatnonzero(inside & ~before)
    if not len(starts):
        return [np.empty(0, np.uint64) for _ in sizes], np.zeros(len(rows), np.int64)
    places = np.flatnonzero(inside)
    firsts = np.searchsorted(places, starts)
    lengths = np.diff(firsts, append=len(places))
    nth = np.arange(len(places)) - np.repeat(firsts, lengths)
    powers = np.multiply.accumulate(np.full(int(lengths.max()), _STEP, dtype=np.uint64))
    terms = _BYTE_VALUES[data[places]] * powers[nth]
    hashes = []
    for size in sizes:
        sums = np.add.reduceat(np.where(nth < size, terms, np.uint64(0)) if size else terms, firsts)
        hashes.append(mix(sums + (np.minimum(lengths, size) if size else lengths).astype(np.uint64)))
    return hashes, np.searchsorted(starts, rows)


def shingle_hashes(words: np.ndarray, rows: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash every run of ``width`` words: (hashes, row offsets).

    A row with fewer words gives one hash of its whole sequence, an empty row none.
    """
    counts = np.diff(rows)
    made = np.where(counts >= width, counts - width + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(made)])
    row = np.repeat(np.arange(len(counts)), made)
    start = rows[:-1][row] + np.arange(offsets[-1]) - offsets[:-1][row]
    end = rows[1:][row]
    total = np.minimum(counts, width)[row].astype(np.uint64)
    for _ in range(width):
        there = start < end
        word = np.where(there, words[np.minimum(start, max(len(words) - 1, 0))], np.uint64(0)) if len(words) else total
        total = mix(total * _STEP + word)
        start = start + 1
    return total, offsets
