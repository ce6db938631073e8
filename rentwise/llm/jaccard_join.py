"""Exact similarity join of documents by the Jaccard index of their word shingles.

The join is aware of set sizes.  Small sets are linked through subsets of a
fixed size: two sets are similar exactly when they have a common subset of the
required size, so equal subsets are links without further comparison.  Large
sets are found through inverted lists of their rarest shingles.  The boundary
between the two is where the estimated cost of both together is least.

Only sets that can have a partner get that far: a set needs most of its
shingles to occur elsewhere too.  To find that out, shingles are counted in
blocks of sorted numbers.  Groups of near copies are linked through one central
member per list first; only sets that this leaves apart are then compared with
the other members.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .components import connected_components
from .tables import row_key, whole_text
from .wordhash import SPACED, mix, shingle_hashes, text_slices, word_hashes


@dataclass(frozen=True)
class JaccardRules:
    """Links need ``100 * common >= percent * union``.

    Shingles that at least ``frequent_share`` of a batch's documents hold are
    counted apart; there are at most (mean set size / frequent_share) of them,
    whatever the size of the corpus.  ``block_shingles`` is the number of
    shingles that one counting task takes.
    """

    shingle_words: int = 5
    percent: int = 75
    frequent_share: float = 0.005
    block_shingles: int = 1_500_000
    largest_small_set: int = 12

    def common_needed(self, a: int, b: int) -> int:
        """Shingles that sets of a and b shingles must have in common."""
        return -(-self.percent * (a + b) // (100 + self.percent))

    def least_common(self, size: int) -> int:
        """Shingles that a set must have in common with any partner."""
        return -(-self.percent * size // 100)

    def partner_sizes(self, size: int) -> range:
        return range(self.least_common(size), size * 100 // self.percent + 1)


def _batch_sets(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The set of each text as sorted distinct hashes."""
    for _, data, offsets in text_slices(batch.column("text")):
        hashes, rows = shingle_hashes(*word_hashes(data, offsets, SPACED), width)
        for start, end in zip(rows[:-1], rows[1:]):
            yield np.unique(hashes[start:end])


def _short_batches(batches: Iterator[pa.RecordBatch], rows: int = 2_000) -> Iterator[pa.RecordBatch]:
    """The same rows in shorter batches, which bounds the memory for their shingles."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def _set_id(shingles: np.ndarray) -> int:
    return xxhash.xxh3_64_intdigest(shingles.tobytes()) - (1 << 63) if len(shingles) else 0


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64), pa.int64())


def describe_sets(docs: DataFrame, rules: JaccardRules = JaccardRules()) -> DataFrame:
    """Each document's set (doc_id, size, set_id), and frequent shingles as (null, -count, shingle)."""
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, size bigint, set_id bigint"

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _short_batches(batches):
            sets = list(_batch_sets(batch, rules.shingle_words))
            ids = [_set_id(s) for s in sets]
            sizes = pa.array([len(s) for s in sets], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), sizes, pa.array(ids, pa.int64())], ["doc_id", "size", "set_id"])
            distinct = dict(zip(ids, sets))
            shingles, counts = np.unique(np.concatenate([*distinct.values(), np.empty(0, np.uint64)]), return_counts=True)
            often = counts >= max(2, rules.frequent_share * len(distinct))
            nobody = pa.nulls(int(often.sum()), batch.schema.field("doc_id").type)
            yield pa.RecordBatch.from_arrays([nobody, pa.array(-counts[often]), _signed(shingles[often])], ["doc_id", "size", "set_id"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(describe, schema)


_BLOCKS = "block int, counted boolean, set_ids binary, sizes binary, counts binary, shingles binary"


def _shingle_blocks(docs: DataFrame, frequent: np.ndarray, blocks: int, rules: JaccardRules) -> DataFrame:
    """Shingles dealt into blocks by value, packed as binary numbers; frequent ones need no counting."""

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in _short_batches(batches):
            fresh = {i: s for s in _batch_sets(batch, rules.shingle_words) if len(s) and (i := _set_id(s)) not in seen}
            seen.update(fresh)
            if not fresh:
                continue
            ids, sizes = np.array(list(fresh), np.int64), np.array([len(s) for s in fresh.values()], np.int64)
            shingles, owner = np.concatenate(list(fresh.values())), np.repeat(np.arange(len(ids)), sizes)
            often = np.isin(shingles, frequent)
            block = np.where(often, owner % blocks, (shingles >> np.uint64(20)).astype(np.int64) % blocks)
            part = block * 2 + ~often
            order = np.argsort(part, kind="stable")
            cuts = np.flatnonzero(np.diff(part[order])) + 1
            rows = []
            for chosen in np.split(order, cuts):
                held, counts = np.unique(owner[chosen], return_counts=True)
                rows.append({
                    "block": int(block[chosen[0]]),
                    "counted": not often[chosen[0]],
                    "set_ids": ids[held].tobytes(),
                    "sizes": sizes[held].astype(np.int32).tobytes(),
                    "counts": counts.astype(np.int32).tobytes(),
                    "shingles": shingles[chosen].tobytes(),
                })
            yield pa.RecordBatch.from_pylist(rows, _BLOCK_SCHEMA)

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(deal, _BLOCKS)


_BLOCK_SCHEMA = pa.schema([
    ("block", pa.int32()), ("counted", pa.bool_()), ("set_ids", pa.binary()),
    ("sizes", pa.binary()), ("counts", pa.binary()), ("shingles", pa.binary()),
])


def _numbers(column: pa.ChunkedArray, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


_SHARED = "part int, set_ids binary, sizes binary, counts binary, shingles binary, holders binary"


def _shared_shingles(blocks: DataFrame, frequent: np.ndarray, often: np.ndarray, parts: int) -> DataFrame:
    """Shingles that more than one set holds, with their numbers of holders, dealt into parts by set."""

    def pack(table: pa.Table, holders_of) -> list[dict]:
        shingles = _numbers(table["shingles"], np.uint64)
        ids, sizes, held = _numbers(table["set_ids"], np.int64), _numbers(table["sizes"], np.int32), _numbers(table["counts"], np.int32)
        holders = holders_of(shingles)
        common = holders > 1
        owner, shingles, holders = np.repeat(np.arange(len(ids)), held)[common], shingles[common], holders[common]
        part = (mix(ids.view(np.uint64)) % np.uint64(parts)).astype(np.int32)[owner]
        order = np.argsort(part, kind="stable")
        rows = []
        for chosen in np.split(order, np.flatnonzero(np.diff(part[order])) + 1) if len(order) else []:
            own, counts = np.unique(owner[chosen], return_counts=True)
            rows.append({
                "part": int(part[chosen[0]]),
                "set_ids": ids[own].tobytes(),
                "sizes": sizes[own].tobytes(),
                "counts": counts.astype(np.int32).tobytes(),
                "shingles": shingles[chosen].tobytes(),
                "holders": np.minimum(holders[chosen], 2**31 - 1).astype(np.int32).tobytes(),
            })
        return rows

    def count(shingles: np.ndarray) -> np.ndarray:
        _, place, holders = np.unique(shingles, return_inverse=True, return_counts=True)
        return holders[place]

    def known(shingles: np.ndarray) -> np.ndarray:
        return often[np.searchsorted(frequent, shingles)] if len(frequent) else np.zeros(0, np.int64)

    def merge(table: pa.Table) -> pa.Table:
        counted = table["counted"]
        rows = pack(table.filter(counted), count) + pack(table.filter(pa.compute.invert(counted)), known)
        return pa.Table.from_pylist(rows, _SHARED_SCHEMA)

    return blocks.groupBy("block").applyInArrow(merge, _SHARED)


_SHARED_SCHEMA = pa.schema([("part", pa.int32()), *((n, pa.binary()) for n in ("set_ids", "sizes", "counts", "shingles", "holders"))])
_CANDIDATES = "set_id bigint, size bigint, shingles binary, own_share double, cost double, rare array<bigint>"


def _candidates(shared: DataFrame, rules: JaccardRules) -> DataFrame:
    """Sets that can have a partner, with their shared shingles and the rarest ones to be looked up.

    A link needs a common shingle among the first (size - least_common + 1) of
    each set in order of rarity.  Shingles that nobody else holds come first.
    """

    def join_sets(table: pa.Table) -> pa.Table:
        counts = _numbers(table["counts"], np.int32)
        ids = np.repeat(_numbers(table["set_ids"], np.int64), counts)
        sizes = np.repeat(_numbers(table["sizes"], np.int32), counts)
        shingles, holders = _numbers(table["shingles"], np.uint64), _numbers(table["holders"], np.int32)
        order = np.lexsort((shingles, ids))
        ids, shingles = ids[order], shingles[order]
        # Copies of a set come from several tasks; each shingle counts once.
        fresh = np.append(True, (ids[1:] != ids[:-1]) | (shingles[1:] != shingles[:-1]))[: len(ids)]
        ids, sizes, shingles, holders = ids[fresh], sizes[order][fresh], shingles[fresh], holders[order][fresh]
        starts = np.flatnonzero(np.append(True, ids[1:] != ids[:-1])[: len(ids)])
        rows = []
        for start, end in zip(starts.tolist(), [*starts[1:].tolist(), len(ids)]):
            size = int(sizes[start])
            own = size - (end - start)
            looked_up = size - rules.least_common(size) + 1 - own
            if looked_up <= 0:
                continue
            rarest = start + np.lexsort((shingles[start:end], holders[start:end]))[:looked_up]
            rows.append({
                "set_id": int(ids[start]), "size": size, "shingles": shingles[start:end].tobytes(), "own_share": own / size,
                "cost": float(holders[rarest].sum()), "rare": shingles[rarest].view(np.int64),
            })
        return pa.Table.from_pylist(rows, _CANDIDATE_SCHEMA)

    return shared.groupBy("part").applyInArrow(join_sets, _CANDIDATES)


_CANDIDATE_SCHEMA = pa.schema([
    ("set_id", pa.int64()), ("size", pa.int64()), ("shingles", pa.binary()), ("own_share", pa.float64()),
    ("cost", pa.float64()), ("rare", pa.list_(pa.int64())),
])


def size_boundary(costs: dict[int, tuple[int, float]], rules: JaccardRules) -> int:
    """Largest set size that is handled by subsets, for ``costs`` by size: (sets, cost of their lists)."""

    def subsets(size: int) -> int:
        return sum(math.comb(size, rules.common_needed(size, other)) for other in rules.partner_sizes(size))

    best, saved, boundary = 0.0, 0.0, 0
    for size in range(1, rules.largest_small_set + 1):
        many, lists = costs.get(size, (0, 0.0))
        saved += lists - many * subsets(size)
        if saved >= best:
            best, boundary = saved, size
    return boundary


def _subset_links(sets: DataFrame, boundary: int, rules: JaccardRules) -> DataFrame:
    """Links of pairs whose smaller set has at most ``boundary`` shingles.

    Sets of sizes a <= b are similar exactly when they share a subset of
    ``common_needed(a, b)`` shingles.  All holders of such a subset are similar
    to each of its holders of size a, so one of these links them all.
    """

    def enumerate_subsets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, ids, smaller = [], [], []
            for set_id, size, data in zip(*(batch.column(c).to_pylist() for c in ("set_id", "size", "shingles"))):
                shingles = [data[k : k + 8] for k in range(0, len(data), 8)]
                for other in rules.partner_sizes(size):
                    if min(size, other) > boundary:
                        continue
                    kind = b"%d:%d:" % (min(size, other), max(size, other))
                    for subset in combinations(shingles, rules.common_needed(size, other)):
                        keys.append(xxhash.xxh3_128_digest(kind + b"".join(subset)))
                        ids.append(set_id)
                        smaller.append(size <= other)
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), pa.array(ids, pa.int64()), pa.array(smaller, pa.bool_())], ["subset", "b", "smaller"])

    largest = boundary * 100 // rules.percent
    held = sets.where(F.col("size") <= largest).select("set_id", "size", "shingles")
    held = held.mapInArrow(enumerate_subsets, "subset binary, b bigint, smaller boolean")
    centres = held.where("smaller").groupBy("subset").agg(F.min("b").alias("a"))
    return held.join(centres, "subset").where("a != b").select("a", "b").distinct()


def _links_within(members: DataFrame, sets: DataFrame, rules: JaccardRules) -> DataFrame:
    """Similar pairs (a, b) inside clusters of sets, for ``members`` (cluster, set_id, component, asks).

    Each set that ``asks`` is looked up in inverted lists of its cluster's sets.
    One link to each other component is enough.  Large clusters are cut into
    blocks of sets and of asking sets, small ones share a task.
    """
    sized = materialize(members.join(sets.select("set_id", "size"), "set_id"))
    weights = sized.groupBy("cluster").agg(F.sum("size").alias("held"), F.sum(F.when(F.col("asks"), F.col("size"))).alias("asked"))
    total = sized.agg(F.sum("size")).first()[0] or 0
    tasks = 1 + total // rules.block_shingles
    cut = [(1 + F.floor(F.col(c) / rules.block_shingles)).alias(n) for c, n in (("held", "blocks"), ("asked", "turns"))]
    placed = sized.join(weights.select("cluster", *cut), "cluster")
    part = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    turn = F.pmod(F.xxhash64("set_id", F.lit("turn")), F.col("turns"))
    held = placed.select("*", F.lit(False).alias("query"), part.alias("block"), F.explode(F.sequence(F.lit(0), F.col("turns") - 1)).alias("turn"))
    asking = placed.where("asks").select("*", F.lit(True).alias("query"), F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"), turn.alias("turn"))
    rows = held.union(asking).join(sets.select("set_id", "shingles"), "set_id")
    rows = rows.select(
        F.pmod(F.xxhash64("cluster"), F.lit(tasks)).alias("task"), "block", "turn", "cluster", "set_id", "component", "size", "query", "shingles"
    )

    def scan(table: pa.Table) -> pa.Table:
        asks = table["query"].to_numpy()
        ids, sizes, clusters, components = (table[c].to_numpy() for c in ("set_id", "size", "cluster", "component"))
        # Shingles of different clusters are told apart by the cluster's own hash.
        marks = mix(clusters.view(np.uint64))
        sets_of = [np.frombuffer(x, np.uint64) ^ m for x, m in zip(table["shingles"].to_pylist(), marks)]
        members = np.flatnonzero(~asks)
        shingles = np.concatenate([*(sets_of[k] for k in members), np.empty(0, np.uint64)])
        holder = np.repeat(members, [len(sets_of[k]) for k in members])
        order = np.argsort(shingles)
        shingles, holder = shingles[order], holder[order]
        found_a, found_b = [], []
        for k in np.flatnonzero(asks):
            first, last = np.searchsorted(shingles, sets_of[k]), np.searchsorted(shingles, sets_of[k], side="right")
            lengths = last - first
            at = np.repeat(first - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
            other, common = np.unique(holder[at], return_counts=True)
            union = sizes[other] + sizes[k] - common
            other = other[(100 * common >= rules.percent * union) & (components[other] != components[k])]
            other = other[np.unique(components[other], return_index=True)[1]]
            found_a += [ids[k]] * len(other)
            found_b += ids[other].tolist()
        return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})

    return rows.groupBy("task", "block", "turn").applyInArrow(scan, "a bigint, b bigint")


def _list_links(sets: DataFrame, boundary: int, rules: JaccardRules) -> DataFrame:
    """Links that join up all similar pairs of sets larger than ``boundary``.

    The most typical holder of each listed shingle (the one with the fewest
    shingles of its own) is compared with all others.  After that, only sets
    outside a list's largest component are compared with its members.
    """
    lists = materialize(
        sets.where(F.col("size") > boundary).select("set_id", "size", "own_share", F.explode("rare").alias("shingle"))
    )
    centres = lists.groupBy("shingle").agg(
        F.min(F.struct("own_share", F.col("set_id").alias("cluster"), F.col("size").alias("centre_size"))).alias("centre"),
        F.count(F.lit(1)).alias("holders"),
    )
    starred = lists.join(centres.where("holders > 1").select("shingle", "centre.cluster", "centre.centre_size"), "shingle")
    fits = 100 * F.least("size", "centre_size") >= rules.percent * F.greatest("size", "centre_size")
    starred = starred.where(fits).select("cluster", "set_id", F.col("set_id").alias("component")).distinct()
    first = materialize(_links_within(starred.withColumn("asks", F.col("set_id") == F.col("cluster")), sets, rules))

    found = connected_components(first).toDF("set_id", "component")
    named = lists.join(found, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    named = materialize(named.select("shingle", "set_id", "component"))
    largest = (
        named.groupBy("shingle", "component")
        .agg(F.count(F.lit(1)).alias("members"))
        .groupBy("shingle")
        .agg(F.max(F.struct("members", "component")).alias("most"), F.count(F.lit(1)).alias("components"))
        .where("components > 1")
        .select("shingle", F.col("most.component").alias("cluster"))
    )
    apart = named.join(largest, "shingle").select("cluster", "set_id", "component").distinct()
    return first.union(_links_within(apart.withColumn("asks", F.col("component") != F.col("cluster")), sets, rules))


def near_duplicate_groups(docs: DataFrame, rules: JaccardRules = JaccardRules()) -> DataFrame:
    """Per row: doc_id, its set size and the smallest doc_id that links reach from it.

    Words are runs of characters other than ASCII white space, A-Z
    lower-cased.  A text with fewer words than a shingle has one shingle.  A null or
    empty text has none and is linked with nothing: its component is itself.
    Sets are told apart by 64-bit hashes.
    """
    described = materialize(describe_sets(docs, rules))
    rows = described.where("size >= 0")
    totals = rows.agg(F.count(F.lit(1)), F.coalesce(F.sum("size"), F.lit(0))).first()
    often = described.where("size < 0").groupBy("set_id").agg((-F.sum("size")).alias("holders"))
    often = often.where(F.col("holders") >= rules.frequent_share * totals[0]).toPandas()
    shingles, holders = often.set_id.to_numpy(np.int64).view(np.uint64), often.holders.to_numpy(np.int64)
    order = np.argsort(shingles)
    frequent, counts = shingles[order], holders[order]

    many = 1 + totals[1] // rules.block_shingles
    blocks = _shingle_blocks(docs, frequent, many, rules)
    sets = materialize(_candidates(_shared_shingles(blocks, frequent, counts, 1 + many // 4), rules))
    costs = sets.where(F.col("size") <= rules.largest_small_set).groupBy("size").agg(F.count(F.lit(1)), F.sum("cost")).collect()
    boundary = size_boundary({size: (many, cost) for size, many, cost in costs}, rules)
    links = _subset_links(sets, boundary, rules).union(_list_links(sets, boundary, rules))

    components = connected_components(links).toDF("set_id", "component")
    firsts = rows.where("size > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    named = firsts.join(components, "set_id", "left").withColumn("component", F.coalesce("component", "set_id"))
    smallest = named.groupBy("component").agg(F.min("first").alias("component_id"))
    classes = named.join(smallest, "component").select("set_id", "component_id")
    linked = rows.where("size > 0").join(classes, "set_id").select("doc_id", "size", "component_id")
    return linked.union(rows.where("size = 0").select("doc_id", "size", "doc_id"))


def drop_near_copies(docs: DataFrame, rules: JaccardRules = JaccardRules()) -> DataFrame:
    """``docs`` with one row of each group: the one with the smallest doc_id.

    Rows without a doc_id stay only where no other row of the group has one.
    Of different texts with the same doc_id, each is judged by its own group.
    Null and empty texts all stay.
    """
    keyed = docs.withColumn("_row", row_key())
    groups = near_duplicate_groups(keyed.select(F.col("_row").alias("doc_id"), "text"), rules).where("size > 0")
    rows = groups.groupBy(F.col("doc_id").alias("_row")).agg(
        F.first(F.col("doc_id") == F.col("component_id")).alias("stays"), F.count(F.lit(1)).alias("copies")
    )
    # Only repeated rows are shuffled to leave one of them; all other rows that stay are passed on.
    marked = materialize(rows.where("not stays or copies > 1").select("_row", "stays"))
    single = keyed.join(marked, "_row", "left_anti")
    repeated = keyed.join(marked.where("stays"), "_row", "left_semi").dropDuplicates(["_row"])
    return single.unionByName(repeated).select(*docs.columns)
