import hashlib
from collections import defaultdict

from pyspark.sql import functions as F
from rentwise.llm.merkle import DOCUMENT_FIELDS, folded_root, manifest, proof_hash, record_hash

from .rows import SCHEMA


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return sha("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (row[f] for f in DOCUMENT_FIELDS)))


def tree(leaves):
    """Root, and for each leaf the hashes before and after its path on every level."""
    nodes, paths = [(h, [k]) for k, h in enumerate(leaves)], [[] for _ in leaves]
    while len(nodes) > 1:
        merged = []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            hashes = [h for h, _ in run]
            for k, (_, members) in enumerate(run):
                for member in members:
                    paths[member].append(("".join(hashes[:k]), "".join(hashes[k + 1 :])))
            merged.append((sha("".join(hashes)), [m for _, members in run for m in members]))
        nodes = merged
    return nodes[0][0], paths


def expected(rows):
    sources = defaultdict(list)
    for row in rows:
        sources[row.source].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        sources[name].sort(key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r)))
        trees[name] = tree([leaf(r) for r in sources[name]])
    root, over = tree([trees[name][0] for name in names])
    return sorted(
        (str(row.doc_id), leaf(row), trees[name][0], root, sha("".join(a + b for a, b in path + upper)))
        for name, upper in zip(names, over)
        for row, path in zip(sources[name], trees[name][1])
    )


def proofs(docs):
    rows = manifest(docs).select("doc_id", "leaf", "subroot", "root", proof_hash().alias("proof")).collect()
    return sorted((str(r.doc_id), *r[1:]) for r in rows)


def test_proofs_equal_a_plain_tree(spark):
    # Made-up rows: trees of 1, 16, 17, 257 and 300 leaves, odd source names, null and repeated ids.
    sizes = {"one": 1, "": 16, None: 17, "ünder": 257, "=": 300, "z": 2}
    rows, number = [], 0
    for source, many in sizes.items():
        for _ in range(many):
            number += 1
            rows.append((number, None if number % 9 == 0 else f"Text {number} é", "en", source, number % 7 or None))
    rows += [(None, "a", None, "z", 1), (None, "b", None, "z", 1), (5, "again", "en", "one", 5), (5, "again", "en", "one", 5)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    assert proofs(docs) == expected(docs.collect())


def test_more_sources_than_a_block_holds(spark):
    docs = spark.createDataFrame([(k, "t", "en", f"s{k}", 1) for k in range(300)], SCHEMA)
    assert proofs(docs) == expected(docs.collect())


def test_a_changed_record_does_not_lead_to_the_root(spark):
    docs = spark.createDataFrame([(k, f"Text {k}", "en", "s", 6) for k in range(40)], SCHEMA)
    proven = manifest(docs).join(docs.drop("source"), "doc_id")
    fields = [F.lit("s") if f == "source" else F.col(f) for f in DOCUMENT_FIELDS]
    kept = folded_root(record_hash(fields)) == F.col("root")
    changed = folded_root(record_hash([*fields[:-1], F.lower("text")])) == F.col("root")
    assert {tuple(r) for r in proven.select(kept, changed).collect()} == {(True, False)}


def test_empty_table(spark):
    assert manifest(spark.createDataFrame([], SCHEMA)).count() == 0
