"""Small document tables made up for the tests, with odd rows among them."""

import random

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def documents(spark, texts, sources=None):
    """Texts with ids from 1 on; sources repeat over the rows."""
    sources = sources or ["a", "b", None]
    rows = [(k + 1, t, "en", sources[k % len(sources)], len(t or "")) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def varied_texts(seed=1, many=60):
    """Random texts, near and exact copies, nulls, empty, short, repeated and very long ones."""
    rng = random.Random(seed)
    words = [f"w{k}" for k in range(400)] + ["naïve", "Ünder", "日本", "x,y"]
    texts = [" ".join(rng.choices(words, k=rng.randint(1, 60))) for _ in range(many)]
    for text in texts[:20]:
        parts = text.split()
        for _ in range(3):
            copy = list(parts)
            copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    short = ["a b c d e f g", "a b c d e f g h", "a b c d e f g h i", "z a b c d e f g", "one two", "One  TWO\n", "one"]
    return [*texts, *texts[:5], *[t.upper() for t in texts[:3]], *short, None, "", "   \n", None, "a " * 30_000, "!!!", "\U0001f600 ok"]
