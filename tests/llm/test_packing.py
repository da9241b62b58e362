"""Bucket limits against all choices, and whole, bounded batches."""

import itertools
import random
from collections import defaultdict

from cohortml.llm.packing import bucket_limits, pack


def test_limits_are_optimal():
    rng = random.Random(1)
    for _ in range(30):
        lengths = [rng.randint(1, 200) for _ in range(40)]
        counts = {}
        for n in lengths:
            edge = -(-n // 20) * 20
            rows, tokens = counts.get(edge, (0, 0))
            counts[edge] = (rows + 1, tokens + n)
        padding = lambda limits: sum(min(x for x in limits if x >= n) - n for n in lengths)
        best = min(padding((*some, max(counts))) for k in range(3) for some in itertools.combinations(sorted(counts)[:-1], k))
        assert padding(bucket_limits(counts, 3)) == best


def test_batches_hold_everything_within_budget(spark, monkeypatch):
    monkeypatch.setattr("cohortml.llm.packing.SHARD_ROWS", 50)
    rng = random.Random(2)
    texts = ["x" * int(rng.expovariate(1 / 300)) for _ in range(400)] + [None, "", "y" * 5000, "é" * 700]
    df = spark.createDataFrame([(i, t, "b") for i, t in enumerate(texts)], "doc_id long, text string, bucket string")
    rows = pack(df, max_tokens=1024, batch_tokens=4096, buckets=4).collect()
    seen, batches = defaultdict(list), defaultdict(int)
    for r in rows:
        assert 1 <= r.length <= r.bucket <= 1024
        seen[r.doc_id].append((r.piece, r.start, r.length))
        batches[r.bucket, r.shard, r.batch] += r.bucket
    assert max(batches.values()) <= 4096
    for i, text in enumerate(texts):
        pieces = sorted(seen[i])
        assert sum(n for _, _, n in pieces) == len((text or "").encode()) + 1
        assert all(a[1] + a[2] == b[1] for a, b in itertools.pairwise(pieces))


def test_empty_table(spark):
    assert pack(spark.createDataFrame([], "doc_id long, text string")).collect() == []
