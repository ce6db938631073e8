import hashlib
import random
from collections import Counter, defaultdict

from rentwise.llm.prefix_trie import prefix_trie
from rentwise.llm.tables import attach

SCHEMA = "conv_id long, turn long, role string, text string"


def brute_force(rows, more=()):
    conversations = defaultdict(list, {c: [] for c in more})
    for conv, turn, role, text in rows:
        if conv is not None:
            conversations[conv].append((turn is not None, turn or 0, role or "", text or ""))
    members = defaultdict(list)
    for conv, turns in conversations.items():
        path = tuple(t[2:] for t in sorted(turns))
        for depth in range(len(path) + 1):
            members[path[:depth]].append((conv, depth == len(path)))
    children = Counter(p[:-1] for p in members if p)
    leaves, saved = Counter(), Counter()
    for path, convs in members.items():
        for depth in range(len(path) + 1):
            leaves[path[:depth]] += path not in children
            saved[path[:depth]] += (len(convs) - 1) * len(path[-1][1].encode()) if path else 0
    return Counter(
        (
            min(convs)[0],
            len(path),
            min(members[path[:-1]])[0] if path else None,
            len(convs),
            children[path],
            leaves[path],
            saved[path],
            hashlib.sha256(",".join(str(c) for c, ends in sorted(convs) if ends).encode()).hexdigest(),
        )
        for path, convs in members.items()
    )


def trie(spark, rows, more=None):
    known = None if more is None else spark.createDataFrame([(c,) for c in more], "conv_id long")
    return Counter(tuple(r) for r in prefix_trie(spark.createDataFrame(rows, SCHEMA).repartition(6), known).collect())


def test_trie_equals_brute_force(spark):
    # Made-up turns: shared and branching openings, nulls, one long chain and a popular conversation.
    rng = random.Random(9)
    rows = []
    for conv in range(120):
        for turn in range(rng.randint(1, 7)):
            rows.append((conv, turn, rng.choice(["user", "assistant"]), rng.choice(["yes", "nö", "why"])))
    rows += [(200, turn, "user", f"{turn % 3}") for turn in range(1500)] + [(201, turn, "user", f"{turn % 3}") for turn in range(1490)]
    rows += [(conv, 0, "system", "Be kind") for conv in range(4000, 4300)]
    rows += [(300, None, None, "first"), (300, 1, "user", None), (None, 1, "user", "lost"), (301, 1, "ab", "c"), (302, 1, "a", "bc")]
    # Only short paths go through the quadratic brute force; the long ones are checked by their sums.
    short = [r for r in rows if r[0] not in (200, 201)]
    assert trie(spark, short, [-5, 200]) == brute_force(short, [-5, 200])
    long = trie(spark, [r for r in rows if r[0] in (200, 201)])
    assert len(long) == 1501
    assert {r[:7] for r in long if r[1] in (0, 1490, 1491, 1500)} == {
        (200, 0, None, 2, 1, 1, 1490),
        (200, 1490, 200, 2, 1, 1, 1),
        (200, 1491, 200, 1, 1, 1, 0),
        (200, 1500, 200, 1, 0, 1, 0),
    }


def test_no_conversations(spark):
    assert trie(spark, []) == Counter()
    assert trie(spark, [], [7]) == brute_force([], [7])


def test_common_keys_keep_all_their_rows(spark):
    rows = spark.createDataFrame([(k % 3 and k, k) for k in range(3000)] + [(None, -1)], "key long, row long")
    values = spark.createDataFrame([(k, f"v{k}") for k in range(3100)], "key long, value string")
    joined = {tuple(r) for r in attach(rows, values, "key").select("key", "row", "value").collect()}
    assert joined == {(k % 3 and k, k, f"v{k % 3 and k}") for k in range(3000)}
