"""Exact top-k search by inner product over an impact-ordered index.

Vectors are indexed in blocks.  A posting is one component of one vector, and
its impact is the component's size, quantised to powers of two.  Queries read
the segments of equal impact from the highest on and add them to their scores.
What the unread segments can still add to a vector is bounded, so after every
segment most vectors are proven not to be among the best.  Once few are left,
only these are scored exactly; no result is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import materialize

INDEX = "block long, ids binary, vectors binary, postings binary, ends binary"
FOUND = "query_id long, vec_id long, score long"


@dataclass(frozen=True)
class SearchRules:
    """``batch`` queries read the index together; a task gets ``queries_per_task`` queries of a block.

    A query stops reading once at most one in ``rescored`` vectors can be among its best.
    """

    k: int = 5
    block_vectors: int = 16_384
    batch: int = 256
    queries_per_task: int = 2_048
    rescored: int = 64


def integer_vectors(vectors: DataFrame, column: str, scale: int = 256) -> DataFrame:
    """(vec_id, vector): components times ``scale``, rounded down, as little-endian 32-bit integers.

    Vectors that are null or hold null or non-finite components are left out,
    and so are rows without a vec_id.  Larger values are held at the ends of
    the 32-bit range.
    """

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("vector")
            flat = lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
            ends = np.cumsum(pa.compute.list_value_length(lists).to_numpy())
            ends = np.append(0, ends).astype(np.int64)
            bad = np.append(0, np.cumsum(~np.isfinite(flat)))
            sound = np.flatnonzero(bad[ends[1:]] == bad[ends[:-1]])
            with np.errstate(invalid="ignore"):
                data = np.clip(np.floor(flat * scale), -(2**31), 2**31 - 1).astype("<i4")
            vectors = [data[a:b].tobytes() for a, b in zip(ends[:-1][sound], ends[1:][sound])]
            ids = batch.column("vec_id").take(pa.array(sound))
            yield pa.RecordBatch.from_arrays([ids, pa.array(vectors, pa.binary())], ["vec_id", "vector"])

    rows = vectors.where(F.col("vec_id").isNotNull() & F.col(column).isNotNull())
    rows = rows.select(F.col("vec_id").cast("long").alias("vec_id"), F.col(column).cast("array<double>").alias("vector"))
    return rows.mapInArrow(convert, "vec_id long, vector binary")


def _matrix(vectors: list[bytes]) -> np.ndarray:
    """Vectors as rows; shorter ones end in zeros."""
    width = max((len(v) for v in vectors), default=0)
    data = b"".join(v.ljust(width, b"\0") for v in vectors)
    return np.frombuffer(data, dtype="<i4").reshape(len(vectors), width // 4)


def build_index(vectors: DataFrame, rules: SearchRules = SearchRules()) -> DataFrame:
    """The index: one row per block of ``vectors`` (vec_id, vector), which can be stored and searched again.

    ``postings`` holds the places of all components in the block, by descending
    impact; ``ends`` tells where each segment of equal impact ends.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches, schema=pa.schema([("vec_id", pa.int64()), ("vector", pa.binary())]))
        if rows.num_rows:
            matrix = _matrix(rows["vector"].to_pylist())
            impact = np.frexp(matrix.ravel())[1]
            order = np.argsort(-impact, kind="stable")
            ends = np.append(np.flatnonzero(np.diff(impact[order])) + 1, len(order))
            block = [rows["vec_id"].to_numpy().astype("<i8"), matrix, order.astype("<u4"), ends.astype("<i8")]
            number = pa.array([TaskContext.get().partitionId()], pa.int64())
            columns = [number, *[pa.array([part.tobytes()], pa.binary()) for part in block]]
            yield pa.RecordBatch.from_arrays(columns, ["block", "ids", "vectors", "postings", "ends"])

    blocks = -(-vectors.count() // rules.block_vectors)
    return vectors.repartition(max(1, blocks)).mapInArrow(build, INDEX)


class IndexBlock:
    """One block of the index, ready for queries."""

    def __init__(self, ids: bytes, vectors: bytes, postings: bytes, ends: bytes):
        self.ids = np.frombuffer(ids, dtype="<i8")
        self.vectors = np.frombuffer(vectors, dtype="<i4").reshape(len(self.ids), -1)
        self.postings = np.frombuffer(postings, dtype="<u4")
        self.ends = np.frombuffer(ends, dtype="<i8")

    def _segments(self, dtype: type) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Components by descending impact, each time with the length of what is unread in every vector."""
        values = self.vectors.ravel()
        unread = np.square(self.vectors.astype(np.float64)).sum(axis=1)
        start = 0
        for end in self.ends:
            segment = np.zeros(self.vectors.shape, dtype)
            places = self.postings[start:end]
            segment.ravel()[places] = values[places]
            unread = np.maximum(unread - np.square(segment.astype(np.float64)).sum(axis=1), 0)
            yield segment, np.sqrt(unread)
            start = end

    def _best(self, query_id: int, query: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Exact scores of the k best of ``rows``, and their places."""
        rows = rows[self.ids[rows] != query_id]
        scores = self.vectors[rows].astype(np.int64) @ query
        first = np.lexsort((self.ids[rows], -scores))[:k]
        return rows[first], scores[first]

    def search(self, query_ids: np.ndarray, queries: np.ndarray, rules: SearchRules) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query its vec_id, and the vec_ids and scores of its best rows in this block."""
        width = self.vectors.shape[1]
        queries = np.pad(queries[:, :width], ((0, 0), (0, max(0, width - queries.shape[1])))).astype(np.int64)
        lengths = np.sqrt(np.square(queries.astype(np.float64)).sum(axis=1))
        largest = max(1, width) * float(np.abs(self.vectors).max(initial=0)) * float(np.abs(queries).max(initial=0))
        dtype = np.float32 if largest < 2**24 else np.float64
        # Sums beyond the exact range of the type are bounded with room for rounding.
        room = 1 + largest * (2.0**-40 if dtype is np.float64 else 0)
        waiting = np.arange(len(queries))
        scores = np.zeros((len(queries), len(self.ids)), dtype)
        least = 4 * rules.k + 1
        for segment, unread in self._segments(dtype):
            scores += queries[waiting].astype(dtype) @ segment.T
            going_on = []
            for place, number in enumerate(waiting):
                query, score = queries[number], scores[place]
                leading = np.argpartition(-score, least)[:least] if len(score) > least else np.arange(len(score))
                _, exact = self._best(query_ids[number], query, leading, rules.k)
                proven = exact[-1] if len(exact) == rules.k else -np.inf
                possible = np.flatnonzero(score + (unread * lengths[number] + room) >= proven)
                if len(possible) <= max(least, len(self.ids) // rules.rescored) or not unread.any():
                    rows, exact = self._best(query_ids[number], query, possible, rules.k)
                    yield query_ids[number], self.ids[rows], exact
                else:
                    going_on.append(place)
            waiting, scores = waiting[going_on], scores[going_on]
            if not len(waiting):
                return


def search(index: DataFrame, queries: DataFrame, rules: SearchRules = SearchRules()) -> DataFrame:
    """The ``k`` highest scores of every query (vec_id, vector): query_id, rank from 1, vec_id, score.

    The score is the inner product of the integers; the shorter of two vectors
    counts as ending in zeros.  Rows with the query's own vec_id are no
    candidates, every other row is one, and of equal scores the smaller vec_id
    comes first.  A vec_id that is asked for twice is searched once, with its
    smallest vector.  Each block goes to as many tasks as its queries need and is followed there
    by the queries, so a task holds one block and one batch of queries.
    """
    index = materialize(index)
    queries = materialize(queries.groupBy("vec_id").agg(F.min("vector").alias("vector")))
    blocks = (index.agg(F.max("block")).first()[0] or 0) + 1
    shares = max(1, -(-queries.count() // rules.queries_per_task))
    parts = ["ids", "vectors", "postings", "ends"]
    sent = index.select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), F.lit(None).cast("long").alias("query_id"), F.array(*parts).alias("data")
    )
    asked = queries.withColumn("share", F.pmod(F.xxhash64("vec_id"), F.lit(shares)).cast("int")).select(
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))).alias("block"), "share", F.col("vec_id").alias("query_id"), F.array("vector").alias("data")
    )
    keys = ["block", "share"]
    stream = sent.unionByName(asked).repartition(*keys).sortWithinPartitions(*keys, "query_id")

    def answer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, block, waiting = None, None, []
        for batch in batches:
            for number, share, query_id, data in zip(*(batch.column(c) for c in [*keys, "query_id", "data"])):
                key = number.as_py(), share.as_py()
                if key != held or len(waiting) == rules.batch:
                    yield from _answers(block, waiting, rules)
                    held, block, waiting = key, block if key == held else None, []
                if query_id.is_valid:
                    waiting.append((query_id.as_py(), data[0].as_py()))
                else:
                    block = IndexBlock(*data.as_py())
        yield from _answers(block, waiting, rules)

    best = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    found = stream.select(*keys, "query_id", "data").mapInArrow(answer, FOUND)
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= rules.k).select("query_id", "rank", "vec_id", "score")


def _answers(block: IndexBlock | None, queries: list[tuple[int, bytes]], rules: SearchRules) -> Iterator[pa.RecordBatch]:
    if block and queries:
        found = list(block.search(np.array([q for q, _ in queries]), _matrix([v for _, v in queries]), rules))
        ids = np.repeat([q for q, _, _ in found], [len(rows) for _, rows, _ in found])
        columns = [ids, *(np.concatenate([f[k] for f in found]) for k in (1, 2))]
        yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], ["query_id", "vec_id", "score"])
