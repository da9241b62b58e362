"""Exact products by residues, and mined rows against all scores."""

import numpy as np
import pytest

from cohortml.llm.hard_negatives import exact_products, hard_negatives, residues, small_primes


@pytest.mark.parametrize(("width", "top"), [(1, 10), (64, 300), (64, 2**27), (5000, 9000), (3, 10**9)])
def test_products_are_exact(width, top):
    rng = np.random.default_rng(width)
    a, b = (rng.integers(-top, top + 1, (40, width)) for _ in range(2))
    a[0], b[0], b[1] = top, top, -top
    want = a.astype(object) @ b.T.astype(object)
    primes = small_primes(width, float(width) * top**2)
    assert (exact_products(residues(a, primes), residues(b, primes), primes) == want.astype(np.int64)).all()


def plain(rows, anchors, k, n, low, high):
    out = []
    for a, label, x in anchors:
        scored = sorted((-sum(p * q for p, q in zip(x, y)), i, other) for i, other, y in rows if i != a)
        for s, i, _ in [r for r in scored if r[2] == label][:k]:
            fits = [r for r in scored if r[2] != label and -low * s <= -100 * r[0] <= -high * s]
            out += [(a, i, rank + 1, j, -s, -t) for rank, (t, j, _) in enumerate(fits[:n])]
    return sorted(out)


def test_matches_all_scores(spark, monkeypatch):
    monkeypatch.setattr("cohortml.llm.hard_negatives.BLOCK_ANCHORS", 15)
    monkeypatch.setattr("cohortml.llm.hard_negatives.CHUNK_SCORES", 400)
    rng = np.random.default_rng(9)
    centres = rng.normal(0, 60, (4, 10))
    rows = [(i, int(rng.integers(0, 3)), np.floor(centres[i % 4] + rng.normal(0, 20, 10)).astype(int).tolist()) for i in range(500)]
    rows += [(600 + i, i % 2, rows[0][2]) for i in range(60)]  # equal vectors tie
    rows += [(700, 1, [0] * 10), (701, 1, [5]), (702, 9, rows[1][2])]  # the last one has no positive
    odd = [(800, None, rows[0][2], 0), (801, 1, None, 0)]
    df = spark.createDataFrame([(*r, 0) for r in rows] + odd, "vec_id long, label int, v array<long>, rank int").repartition(5)
    asked = [r for r in rows if r[0] % 20 == 0 or r[0] > 700]
    got = hard_negatives(df, df.where("vec_id % 20 = 0 OR vec_id > 700"), 5, 4, 80, 100).collect()
    assert sorted(map(tuple, got)) == plain(rows, asked, 5, 4, 80, 100)
    assert len(got) > 200


def test_empty_table(spark):
    df = spark.createDataFrame([], "vec_id long, label int, v array<long>")
    assert hard_negatives(df, df).collect() == []
