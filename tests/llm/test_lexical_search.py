"""Ranked documents against scores computed term by term."""

import math
import random
import re
from collections import Counter

from cohortml.llm.lexical_search import search_documents


def terms(text):
    found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found]


def plain(docs, items, k):
    counts = {i: Counter(terms(t)) for i, t in docs if terms(t)}
    n_docs, n_terms = len(counts), sum(c.total() for c in counts.values())
    df = Counter(t for c in counts.values() for t in c)
    out = []
    for item, text in items:
        scored = []
        for i, c in counts.items():
            m = 100 - 75 + (75 * c.total() * n_docs) // n_terms
            gain = lambda t: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
            if score := sum(gain(t) for t in terms(text) if c[t]):
                scored.append((-score, i))
        out += [(item, r + 1, i, -s) for r, (s, i) in enumerate(sorted(scored)[:k])]
    return sorted(out)


def test_matches_plain_scores(spark, monkeypatch):
    monkeypatch.setattr("cohortml.llm.lexical_search.BLOCK_ITEMS", 7)
    monkeypatch.setattr("cohortml.llm.lexical_search.CHUNK_TERMS", 500)
    rng = random.Random(6)
    words = [f"w{int(rng.expovariate(0.05))}" for _ in range(400)] + ["Été", "été", "naïve x", "a", "A", "日本", "x_y", "w1w2"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", "\n", ", ", "--", "\x7f"]) for _ in range(n))
    docs = [(i, text(rng.randint(0, 60))) for i in range(300)]
    docs += [(400 + i, docs[5][1]) for i in range(40)]  # copies tie
    docs += [(500, None), (501, ""), (502, "?!"), (503, text(30_000))]
    items = [(i, text(rng.randint(1, 15))) for i in range(20)] + [(30, None), (31, ""), (32, "nowhere"), (33, "a a a A"), (34, docs[5][1])]
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(5)
    asked = spark.createDataFrame([*items, items[0], (None, "w1")], "item_id long, text string")
    assert sorted(map(tuple, search_documents(df, asked, 10).collect())) == plain(docs, items, 10)


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert search_documents(docs.limit(0), items).collect() == []
    assert search_documents(docs, items.limit(0)).collect() == []
    assert [r.doc_id for r in search_documents(docs, items).collect()] == [1]
