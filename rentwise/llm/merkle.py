"""Merkle manifest of a dataset, with an inclusion proof for every document.

The documents of a source are the leaves of the source's tree, and the roots of
all sources are the leaves of one more tree.  A node is the SHA-256 of up to
sixteen children.  A leaf's rank in its tree, written with base-16 digits, names
its place on every level: grouping by all digits but the last nests sixteen
leaves in their node, and so on within blocks of bounded size.  The blocks'
nodes are far fewer and are grouped in the same way.  On the way back, every
block is unfolded in place, and each leaf comes out with the hashes beside its path.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.ordering import with_positions
from ..session import materialize

FANOUT = 16
BLOCK_LEVELS = 2
DOCUMENT_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
_HASH_CHARS = 64
_NO_STEPS = "array<struct<before: string, after: string>>"


def record_hash(values: Sequence[Column]) -> Column:
    """Lowercase hex SHA-256 of a record: each value after its length in bytes, nulls as a dash."""

    def framed(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(framed, values)), 256)


def _nested_blocks(nodes: DataFrame) -> DataFrame:
    """One row per block of a tree: its top node, with all nodes below nested in it.

    ``nodes`` has tree, rank (from 0), many (nodes of the tree), hash and item.
    A level of a tree that has a single node left is passed on unchanged.
    """
    digits = [f"digit{k}" for k in range(BLOCK_LEVELS)]
    rank = F.col("rank")
    keys = ["tree", F.floor(rank / FANOUT**BLOCK_LEVELS).alias("block"), "many"]
    places = [(F.floor(rank / FANOUT**k) % FANOUT).cast("int").alias(d) for k, d in enumerate(digits)]
    rows = nodes.select(*keys, *places, F.struct("hash", "item").alias("node")).repartition("tree", "block")
    for level, digit in enumerate(digits):
        rows = rows.groupBy("tree", "block", "many", *digits[level + 1 :]).agg(
            F.sort_array(F.collect_list(F.struct(digit, "node"))).getField("node").alias("children")
        )
        hashes, merged = F.col("children.hash"), F.col("many") > FANOUT**level
        top = F.when(merged, F.sha2(F.array_join(hashes, ""), 256)).otherwise(hashes[0])
        rows = rows.withColumn("node", F.struct(top.alias("hash"), merged.alias("merged"), "children")).drop("children")
    return rows.withColumn("many", F.ceil(F.col("many") / FANOUT**BLOCK_LEVELS))


def _unfolded(blocks: DataFrame, carried: list[str]) -> DataFrame:
    """Each item of the blocks with its hash and the steps from it to the root."""
    for _ in range(BLOCK_LEVELS):
        beside = F.when(F.col("node.merged"), F.array_join("node.children.hash", "")).alias("beside")
        blocks = blocks.select(*carried, "steps", beside, F.posexplode("node.children").alias("place", "node"))
        place = F.col("place") * _HASH_CHARS
        step = F.struct(
            F.substring("beside", F.lit(1), place).alias("before"),
            F.substring("beside", place + _HASH_CHARS + 1, F.lit(FANOUT * _HASH_CHARS)).alias("after"),
        )
        steps = F.when(F.col("beside").isNull(), F.col("steps")).otherwise(F.concat(F.array(step), "steps"))
        blocks = blocks.select(*carried, steps.alias("steps"), "node")
    return blocks.select(*carried, "steps", "node.hash", "node.item")


def _proven(nodes: DataFrame, above: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Items with their steps; ``above`` tells what lies over the top of each tree (tree, hash)."""
    blocks = materialize(_nested_blocks(nodes))
    if blocks.where("many > 1").isEmpty():
        over = above(blocks.select("tree", "node.hash"))
    else:
        parts = blocks.select("tree", F.col("block").alias("rank"), "many", "node.hash", F.struct("tree", "block").alias("item"))
        over = _proven(parts, above).select("item.*", "*").drop("item", "hash")
    carried = [c for c in over.columns if c not in ("tree", "block", "steps")]
    return _unfolded(blocks.join(over, ["tree", "block"]), carried)


def _root(tops: DataFrame) -> DataFrame:
    return tops.select("tree", F.lit(0).cast("long").alias("block"), F.col("hash").alias("root"), F.array().cast(_NO_STEPS).alias("steps"))


def _sources(tops: DataFrame) -> DataFrame:
    """The tree over the roots of all sources."""
    ranked = with_positions(tops.withColumn("item", F.col("tree")), ["tree"], pos_col="rank", size_col="many")
    proven = _proven(ranked.withColumn("tree", F.lit("")).withColumn("rank", F.col("rank") - 1), _root)
    return proven.select(F.col("item").alias("tree"), F.lit(0).cast("long").alias("block"), F.col("hash").alias("subroot"), "root", "steps")


def prove_inclusion(leaves: DataFrame) -> DataFrame:
    """Attach to every leaf the root of its source, the root of all, and the steps between.

    ``leaves`` has doc_id, source, leaf (a hash) and any other columns, which are returned with
    ``subroot``, ``root`` and ``steps``: for each level from the leaf up, the joined hashes
    ``before`` and ``after`` the node among its siblings.  Leaves of a source
    follow each other by doc_id, missing ids first and equal ones by hash;
    sources by their UTF-8 bytes, a missing source first.  An empty table has
    no root.
    """
    tree = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    placed = leaves.select(tree.alias("tree"), "doc_id", F.col("leaf").alias("hash"), F.struct(*leaves.columns).alias("item"))
    # Stored first, so that sampling the order does not hash the texts again.
    ranked = with_positions(materialize(placed), ["doc_id", "hash"], ["tree"], pos_col="rank", size_col="many")
    return _proven(ranked.withColumn("rank", F.col("rank") - 1), _sources).select("item.*", "subroot", "root", "steps")


def folded_root(leaf: Column, steps: Column | str = "steps") -> Column:
    """The root that ``leaf`` leads to by its steps; equal to the manifest's root if the record is unchanged."""
    return F.aggregate(steps, leaf, lambda node, step: F.sha2(F.concat(step["before"], node, step["after"]), 256))


def proof_hash(steps: Column | str = "steps") -> Column:
    """Digest of a whole proof: all sibling hashes, from the leaf up."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def manifest(docs: DataFrame, fields: Sequence[str] = DOCUMENT_FIELDS) -> DataFrame:
    """The manifest of ``docs``: doc_id, source, leaf, subroot, root and steps per row."""
    return prove_inclusion(docs.select("doc_id", "source", record_hash([F.col(f) for f in fields]).alias("leaf")))
