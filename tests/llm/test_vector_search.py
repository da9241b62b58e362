"""Exact top products against all products."""

import numpy as np

from cohortml.llm.vector_search import scaled_vectors, top_products


def brute_force(rows, queries, k):
    out = []
    for q, x in queries:
        scores = sorted((-sum(a * b for a, b in zip(x, y)), v) for v, y in rows if v != q)
        out += [(q, i + 1, v, -s) for i, (s, v) in enumerate(scores[:k])]
    return sorted(out)


def test_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr("cohortml.llm.vector_search.PAGE_ROWS", 90)
    monkeypatch.setattr("cohortml.llm.vector_search.PIVOTS", 6)
    rng = np.random.default_rng(4)
    centres = rng.normal(0, 0.4, (5, 12))
    rows = [(i, (centres[i % 5] + rng.normal(0, 0.1, 12)).tolist()) for i in range(700)]
    rows += [(1000 + i, rows[3][1]) for i in range(200)]  # equal vectors tie
    rows += [(2000, None), (2001, [float("nan")] * 12), (2002, [None] * 12), (2003, [float("inf")] * 12), (2004, [0.0] * 12), (2005, [])]
    df = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<float>, score int")
    vectors = scaled_vectors(df)
    plain = [(r.vec_id, r.v) for r in vectors.collect()]
    assert len(plain) == 902
    assert dict(plain)[0] == [int(np.floor(256 * float(np.float32(x)))) for x in rows[0][1]]
    got = top_products(vectors, vectors.where("vec_id % 50 = 0"), 5).collect()
    assert sorted(map(tuple, got)) == brute_force(plain, [r for r in plain if r[0] % 50 == 0], 5)


def test_few_rows(spark):
    df = spark.createDataFrame([(0, [0.5]), (1, [0.25]), (2, [-1.0])], "vec_id long, embedding array<float>")
    v = scaled_vectors(df)
    assert sorted(map(tuple, top_products(v, v.where("vec_id = 0")).collect())) == [(0, 1, 1, 8192), (0, 2, 2, -32768)]
    assert top_products(v.limit(0), v.limit(0)).collect() == []
