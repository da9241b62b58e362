"""Near-copy groups against comparisons of all pairs."""

import random

import pyarrow as pa
import pytest

from cohortml.llm.components import components
from cohortml.llm.near_copies import _links_in_cells, _signatures, near_copies

SPACE = " \t\n\r\x0b\x0c"


def shingles(text, size):
    plain = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    for s in SPACE:
        plain = plain.replace(s, " ")
    w = [x for x in plain.split(" ") if x]
    return {tuple(w[i : i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def brute_force(docs, size, percent):
    sets = {d: shingles(t, size) for d, t in docs}
    group = {d: d for d, _ in docs}
    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[:i]:
            both = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * both >= percent * (len(sets[a]) + len(sets[b]) - both):
                low, high = sorted((group[a], group[b]))
                group = {d: low if g == high else g for d, g in group.items()}
    return {d: (len(sets[d]), group[d], group[d] == d) for d in ids}


def made_up_documents():
    rng = random.Random(11)
    word = lambda: "".join(rng.choice("abcdefghÉ") for _ in range(rng.randint(1, 4)))
    texts = []
    for _ in range(25):
        base = [word() for _ in range(rng.randint(3, 150))]
        for _ in range(rng.choice([1, 2, 12])):
            own = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 25))):
                own[rng.randrange(len(own))] = word()
            texts.append(rng.choice(SPACE).join(own))
    texts += [None, "", "  \n", "one", "One", "one two", "ONE\ttwo", "one two three", texts[0], texts[0].upper()]
    ids = rng.sample(range(10_000), len(texts))
    return list(zip(ids, texts))


@pytest.mark.parametrize(("size", "percent", "cell_bytes"), [(3, 85, 8 << 20), (5, 80, 3000)])
def test_matches_all_pairs(spark, monkeypatch, size, percent, cell_bytes):
    monkeypatch.setattr("cohortml.llm.near_copies.CELL_BYTES", cell_bytes)
    docs = made_up_documents()
    df = spark.createDataFrame([(d, t, 1, "x") for d, t in docs], "doc_id long, text string, component_id int, digest string")
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in near_copies(df, size, percent).collect()}
    assert got == brute_force(docs, size, percent)


def test_large_group_matches_all_pairs():
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = []
    for _ in range(250):
        own = list(base)
        for _ in range(rng.randint(0, 4)):
            own[rng.randrange(60)] = f"x{rng.randrange(10**6)}"
        texts.append(" ".join(own))
    ids = pa.array(range(len(texts)))
    signed = next(_signatures(3)([pa.RecordBatch.from_pydict({"doc_id": ids, "text": texts})]))
    cell = {"cell": [1] * len(texts), "side": [-1] * len(texts), "doc_id": ids, "signature": signed["signature"], "text": texts}
    group = {i: i for i in range(len(texts))}
    for links in _links_in_cells(3, 85)([pa.RecordBatch.from_pydict(cell)]):
        for a, b in zip(links["a"].to_pylist(), links["b"].to_pylist()):
            low, high = sorted((group[a], group[b]))
            assert low != high
            group = {d: low if g == high else g for d, g in group.items()}
    assert group == {d: g for d, (_, g, _) in brute_force(list(enumerate(texts)), 3, 85).items()}


def test_empty_table(spark):
    assert near_copies(spark.createDataFrame([], "doc_id long, text string")).collect() == []


def test_components_of_a_long_chain(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (101, 100), (7, 7)]
    got = {r.node: r.component for r in components(spark.createDataFrame(chain, "a long, b long"), "a", "b").collect()}
    assert got == {i: 0 for i in range(61)} | {100: 100, 101: 100}
