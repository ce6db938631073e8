"""Prefix trie of conversations, with sums over every subtree by parallel tree contraction.

Conversations that begin with the same turns share the nodes of these turns.
A node is known by a hash that sums up its turns and their places, so prefixes
of any length come from running sums.  Sums over subtrees take rounds of joins
whose number grows with the logarithm of the trie: every unary chain is
compressed by doubling jumps, then all leaves are raked into their parents.
Nodes compressed away are expanded again, last round first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ordering import with_positions
from ..session import materialize
from .tables import attach, whole_text

_STRETCH = 1024
_IDS_PER_PART = 4096
_STATE = ["depth", "high", "low"]
_LOW_BITS = (1 << 32) - 1


def _prefix_states(turns: DataFrame) -> DataFrame:
    """One row per conversation and prefix: conv_id, its number of turns, depth, bytes, and two states.

    ``high`` and ``low`` identify the prefix, ``high_before`` and ``low_before`` the one without the last turn.
    Running sums are taken within stretches of a conversation, to which the
    sums of its earlier stretches are added.
    """
    role, text = whole_text("role"), whole_text()
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    described = materialize(turns.select("conv_id", "turn", digest.alias("digest"), F.octet_length(text).cast("long").alias("bytes")))
    placed = with_positions(described, ["turn", "digest"], ["conv_id"], pos_col="depth", size_col="turns")
    lanes = []
    for seed in (1, 2):
        value = F.xxhash64(F.lit(seed), "depth", "digest")
        lanes += [F.shiftrightunsigned(value, 33), value.bitwiseAND(_LOW_BITS)]
    names = [f"lane{k}" for k in range(len(lanes))]
    placed = placed.select(
        "conv_id", "turns", "depth", "bytes", F.floor((F.col("depth") - 1) / _STRETCH).alias("stretch"),
        *[lane.alias(name) for lane, name in zip(lanes, names)],
    )
    sums = placed.where(F.col("turns") > _STRETCH).groupBy("conv_id", "stretch").agg(*[F.sum(n).alias(n) for n in names])
    earlier = Window.partitionBy("conv_id").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("conv_id", "stretch", *[F.sum(n).over(earlier).alias(f"{n}_first") for n in names])
    so_far = Window.partitionBy("conv_id", "stretch").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    summed = placed.select("*", *[F.sum(n).over(so_far).alias(f"{n}_sum") for n in names])
    summed = summed.join(sums, ["conv_id", "stretch"], "left")

    def state(first: int, with_last: bool) -> Column:
        upper, lower = (
            F.col(f"{n}_sum") + F.coalesce(f"{n}_first", F.lit(0)) - (F.lit(0) if with_last else F.col(n))
            for n in names[first : first + 2]
        )
        return F.shiftleft(upper % (1 << 31), 32) + lower % (1 << 32)

    return summed.select(
        "conv_id", "turns", "depth", "bytes",
        state(0, True).alias("high"), state(2, True).alias("low"),
        state(0, False).alias("high_before"), state(2, False).alias("low_before"),
    )


def _merged(left: DataFrame, right: DataFrame, key: str | list[str], how: str = "inner") -> DataFrame:
    """Join by shuffle only: a broadcast in each of many rounds would pile up in the driver's memory."""
    return left.join(right.hint("merge"), key, how)


def _jumped(chain: DataFrame, values: list[str]) -> DataFrame:
    """Lead every node of the unary chains to the node below its chain, by jumps that double.

    ``chain`` has node, parent, kid and values.  Returns them with ``kid`` at the end of the chain,
    ``length``, and values summed over the nodes passed.
    """
    summed = [*values, "length"]
    chain = chain.withColumn("length", F.lit(1).cast("long")).withColumn("arrived", F.lit(False))
    while True:
        onward = chain.select(
            F.col("node").alias("kid"), F.col("kid").alias("further"), F.col("arrived").alias("done"), *[F.col(v).alias(f"{v}_on") for v in summed]
        )
        jumped = _merged(chain.where("not arrived"), onward, "kid", "left").select(
            "node", "parent", F.coalesce("further", "kid").alias("kid"),
            *[(F.col(v) + F.coalesce(f"{v}_on", F.lit(0))).alias(v) for v in summed],
            F.coalesce("done", F.lit(True)).alias("arrived"),
        )
        chain = materialize(jumped.unionByName(chain.where("arrived")))
        if chain.where("not arrived").isEmpty():
            return chain.drop("arrived")


def subtree_sums(tree: DataFrame, value: str) -> DataFrame:
    """For each node its ``n_children``, and over its subtree ``n_leaves`` and the sum of ``value``.

    ``tree`` has node, parent (numbers; null for a root) and the value.  A node
    is part of its subtree.
    """
    values = ["n_leaves", value]
    below = F.col("parent").alias("node")
    kids = tree.where("parent is not null").groupBy(below).agg(F.count(F.lit(1)).alias("kids"), F.min("node").alias("kid"))
    alive = _merged(tree, kids, "node", "left").na.fill({"kids": 0})
    alive = first = materialize(alive.withColumn("n_leaves", (F.col("kids") == 0).cast("long")))
    sums, chains = [], []
    while True:
        unary = (F.col("kids") == 1) & F.col("parent").isNotNull()
        kept = alive.where(~unary).withColumn("passed", F.struct(*[F.lit(0).cast("long").alias(v) for v in values]))
        if not alive.where(unary).isEmpty():
            chain = _jumped(alive.where(unary).select("node", "parent", "kid", *values), values)
            tops = chain.groupBy(F.col("kid").alias("node")).agg(F.max_by(F.struct("parent", F.struct(*values).alias("passed")), "length").alias("top"))
            kept = _merged(kept, tops, "node", "left")
            kept = kept.withColumn("parent", F.coalesce("top.parent", "parent")).withColumn("passed", F.coalesce("top.passed", "passed")).drop("top")
            chains.append(chain)
        leaf = F.col("kids") == 0
        sums.append(kept.where(leaf).select("node", *values))
        if kept.where(~leaf).isEmpty():
            break
        # Parents take over what their chains passed and their leaves hold.
        gains = kept.where("parent is not null").groupBy(below).agg(
            F.count_if(~leaf).alias("kids"),
            F.min(F.when(~leaf, F.col("node"))).alias("kid"),
            *[F.sum(F.col(f"passed.{v}") + F.when(leaf, F.col(v)).otherwise(0)).alias(f"{v}_gain") for v in values],
        )
        grown = [(F.col(v) + F.col(f"{v}_gain")).alias(v) for v in values]
        rest = _merged(kept.where(~leaf).select("node", "parent", *values), gains, "node")
        alive = materialize(rest.select("node", "parent", "kids", "kid", *grown))

    total = materialize(reduce(DataFrame.unionByName, sums))
    for chain in reversed(chains):
        ends = total.select(F.col("node").alias("kid"), *[F.col(v).alias(f"{v}_below") for v in values])
        expanded = attach(chain, ends, "kid").select("node", *[(F.col(v) + F.col(f"{v}_below")).alias(v) for v in values])
        total = total.unionByName(materialize(expanded))
    return _merged(first.select("node", F.col("kids").alias("n_children")), total, "node")


def _joined_ids_hash(ends: DataFrame) -> DataFrame:
    """SHA-256 of the ascending, comma-joined conv_ids of each prefix (depth, high, low).

    Ids are joined in parts of bounded size, which are then hashed in order one by one.
    """
    part = F.floor(F.col("conv_id") / _IDS_PER_PART).alias("part")
    ids = F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids")
    parts = ends.groupBy(*_STATE, part).agg(ids).repartition(*_STATE).sortWithinPartitions(*_STATE, "part")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, running = None, None
        for batch in batches:
            found = []
            for *state, ids in zip(*(batch.column(c).to_pylist() for c in [*_STATE, "ids"])):
                if state == current:
                    running.update(f",{ids}".encode())
                    continue
                if current:
                    found.append((*current, running.hexdigest()))
                current, running = state, hashlib.sha256(ids.encode())
            yield _hash_rows(found)
        if current:
            yield _hash_rows([(*current, running.hexdigest())])

    return parts.select(*_STATE, "ids").mapInArrow(hashed, "depth long, high long, low long, ends_sha256 string")


def _hash_rows(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * 4
    types = [pa.int64()] * 3 + [pa.string()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], [*_STATE, "ends_sha256"])


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per distinct prefix of the conversations, the empty one included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may name more conv_ids,
    which have no turns.  Returns conv_id (the smallest member), depth, parent_conv_id, n_convs, n_children,
    n_leaves and saved_tokens (over the subtree; a prefix saves the bytes of its
    last text for each member but one) and ends_sha256 (of the members that end here).
    Null roles and texts are empty.  Turns without a number come first and equal numbers are
    ordered by content; each repeated row is a turn.  Rows without a conv_id are left out.
    No conversations give no nodes.
    """
    states = materialize(_prefix_states(turns.where("conv_id is not null")))
    known = states.where("depth = 1").select("conv_id", "turns")
    if conversations is not None:
        known = known.unionByName(conversations.where("conv_id is not null").select("conv_id", F.lit(0).cast("long").alias("turns")))
    zero = F.lit(0).cast("long")
    roots = known.groupBy("conv_id").agg(F.max("turns").alias("turns")).select("*", *[zero.alias(c) for c in states.columns[2:]])
    members = states.unionByName(roots)

    nodes = members.groupBy(*_STATE).agg(
        F.count(F.lit(1)).alias("n_convs"), *[F.min(c).alias(c) for c in ("conv_id", "bytes", "high_before", "low_before")]
    )
    above = F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("high_before").alias("high"), F.col("low_before").alias("low")))
    nodes = materialize(nodes.withColumn("node", F.monotonically_increasing_id()).withColumn("above", above))
    parents = nodes.select(F.struct(*_STATE).alias("above"), F.struct("node", "conv_id").alias("parent"))
    linked = attach(nodes.where("depth > 0"), parents, "above").unionByName(nodes.where("depth = 0"), allowMissingColumns=True)
    linked = materialize(
        linked.select(
            *_STATE, "node", "parent.node", "conv_id", F.col("parent.conv_id").alias("parent_conv_id"), "n_convs",
            ((F.col("n_convs") - 1) * F.col("bytes")).alias("saved_tokens"),
        ).toDF(*_STATE, "node", "parent", "conv_id", "parent_conv_id", "n_convs", "saved_tokens")
    )
    ends = _joined_ids_hash(members.where("depth = turns").select(*_STATE, "conv_id"))
    sums = subtree_sums(linked.select("node", "parent", "saved_tokens"), "saved_tokens")
    return (
        _merged(_merged(linked.drop("saved_tokens"), sums, "node"), ends, _STATE, "left")
        .select(
            "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
            F.coalesce("ends_sha256", F.lit(hashlib.sha256(b"").hexdigest())).alias("ends_sha256"),
        )
    )
