"""Best-fit packing of tokenised documents into training sequences.

The plan is made from the histogram of piece lengths, which has at most as many
rows as a sequence has tokens: best-fit decreasing places whole counts of equal
pieces at a time.  Each planned slot range names the ranks, within a length,
of the pieces that fill it; every piece then finds its slot by its own length
and rank.
"""

from __future__ import annotations

import base64
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize
from .tables import whole_text

PIECES = "doc_id {id}, piece int, start bigint, length bigint, ids_crc32 bigint"
# How the byte-level vocabulary splits a text before merging: endings, letters, digits, signs and white space.
_SPLIT = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
_TEXT_END = "<|endoftext|>"


@dataclass(frozen=True)
class PackingRules:
    sequence_tokens: int = 1024
    end_token: int = 2


@lru_cache(maxsize=1)
def shared_tokenizer(path: str) -> tiktoken.Encoding:
    """The tokenizer of this Python worker, which later tasks find loaded.

    ``path`` names a file of ranks: on each line a token's bytes in base 64 and
    its id.  The id after the last one is that of the end-of-text mark.
    """
    with open(path, "rb") as file:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
    return tiktoken.Encoding("ranks", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={_TEXT_END: max(ranks.values()) + 1})


def token_ids(tokenizer: tiktoken.Encoding, text: str) -> bytes:
    """Ids of a text as little-endian 32-bit numbers."""
    return tokenizer.encode_to_numpy(text, allowed_special="all").astype("<u4", copy=False).tobytes()


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, rules: PackingRules = PackingRules(), keep_ids: bool = False) -> DataFrame:
    """Documents as pieces of at most one sequence: doc_id, piece, start, length, ids_crc32 (and ids).

    Each document ends with the end token; a null text has this token alone.
    Only a document longer than a sequence is cut, and then its first piece is
    the short one.
    """
    capacity = rules.sequence_tokens
    schema = PIECES.format(id=docs.schema["doc_id"].dataType.simpleString()) + (", ids array<int>" if keep_ids else "")
    end = np.array([rules.end_token], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = shared_tokenizer(tokenizer_path)
        for batch in batches:
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                data = token_ids(tokenizer, text.as_py()) + end
                total = len(data) // 4
                short = total % capacity if total > capacity else total
                cuts = [0, *range(short or capacity, total + 1, capacity)]
                for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
                    part = data[4 * a : 4 * b]
                    rows.append(row)
                    piece.append(k)
                    start.append(a)
                    length.append(b - a)
                    crc.append(zlib.crc32(part))
                    if keep_ids:
                        ids.append(np.frombuffer(part, dtype="<i4"))
            columns = [
                batch.column("doc_id").take(pa.array(rows, pa.int64())),
                pa.array(piece, pa.int32()),
                *[pa.array(x, pa.int64()) for x in (start, length, crc)],
            ]
            names = ["doc_id", "piece", "start", "length", "ids_crc32"]
            if keep_ids:
                columns.append(pa.array(ids, pa.list_(pa.int32())))
                names.append("ids")
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(cut, schema)


@dataclass(frozen=True)
class SlotRange:
    """Pieces of one length from rank ``first_rank`` on, ``each`` to a sequence, from ``offset``."""

    length: int
    first_rank: int
    first_sequence: int
    each: int
    offset: int


def plan_sequences(counts: dict[int, int], capacity: int) -> list[SlotRange]:
    """Best-fit decreasing over a histogram of lengths.

    Equal open sequences are kept as ranges, so the work depends on the number
    of different lengths and fillings, not on the number of pieces.
    """
    plan: list[SlotRange] = []
    open_ranges: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]
    sequences = 0
    for length in sorted(counts, reverse=True):
        left, rank, room = counts[length], 0, length
        while left:
            while room <= capacity and not open_ranges[room]:
                room += 1
            if room > capacity:
                fresh = -(-left // (capacity // length))
                open_ranges[capacity].append((sequences, fresh))
                sequences += fresh
                room = capacity
            first, many = open_ranges[room].pop()
            each = min(room // length, left)
            used = min(many, left // each)
            plan.append(SlotRange(length, rank, first, each, capacity - room))
            open_ranges[room - each * length].append((first, used))
            if used < many:
                open_ranges[room].append((first + used, many - used))
            rank += used * each
            left -= used * each
    return plan


def _ranked(pieces: DataFrame) -> DataFrame:
    """Add ``rank`` (from 0) within equal lengths, from the row counts of the stored partitions."""
    counts = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("many"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.select("part", "length", F.coalesce(F.sum("many").over(earlier), F.lit(0)).alias("before"))
    local = F.row_number().over(Window.partitionBy("part", "length").orderBy("doc_id", "piece"))
    ranked = pieces.withColumn("local", local).join(counts, ["part", "length"])
    return ranked.withColumn("rank", F.col("before") + F.col("local") - 1).drop("part", "local", "before")


def pack_pieces(pieces: DataFrame, capacity: int = PackingRules.sequence_tokens) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces (doc_id, piece, length, ...).

    Sequences are filled from 0 without gaps.  The slot table that tasks
    receive is bounded by the capacity, not by the data.
    """
    pieces = materialize(pieces.withColumn("part", F.spark_partition_id()))
    histogram = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    plan = sorted(plan_sequences(histogram, capacity), key=lambda s: (s.length, s.first_rank))
    table = np.array([[s.length, s.first_rank, s.first_sequence, s.each, s.offset] for s in plan], dtype=np.int64)
    table = table.reshape(-1, 5).T

    @F.arrow_udf("struct<sequence_id: bigint, offset: bigint>")
    def slot(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length, rank = lengths.to_numpy(), ranks.to_numpy()
        slot_length, first_rank, first_sequence, each, offset = table
        starts, ends = np.searchsorted(slot_length, length), np.searchsorted(slot_length, length, side="right")
        while (wide := ends - starts > 1).any():
            middle = (starts + ends) // 2
            later = wide & (first_rank[middle % len(first_rank)] <= rank)
            starts, ends = np.where(later, middle, starts), np.where(wide & ~later, middle, ends)
        nth = rank - first_rank[starts]
        sequence = first_sequence[starts] + nth // each[starts]
        return pa.StructArray.from_arrays(
            [pa.array(sequence), pa.array(offset[starts] + nth % each[starts] * length)], ["sequence_id", "offset"]
        )

    placed = _ranked(pieces).withColumn("slot", slot("length", "rank"))
    return placed.select(*[c for c in pieces.columns if c != "part"], "slot.sequence_id", "slot.offset")


def pack_documents(docs: DataFrame, tokenizer_path: str, rules: PackingRules = PackingRules(), keep_ids: bool = False) -> DataFrame:
    """Tokenise ``docs`` and place every piece; ``keep_ids`` adds the token ids for writing training files."""
    return pack_pieces(tokenized_pieces(docs, tokenizer_path, rules, keep_ids), rules.sequence_tokens)
