"""Shared lines against a plain count over all documents."""

import random
import re
from collections import defaultdict

import pytest

from cohortml.llm.common_lines import drop_common_lines


def plain(docs, min_chars, min_docs):
    key = lambda line: re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))
    holders = defaultdict(set)
    for i, text in docs:
        for line in (text or "").split("\n"):
            holders[key(line)].add(i)
    out = []
    for i, text in docs:
        lines = (text or "").split("\n")
        goes = lambda k: len(k) >= min_chars and len(holders[k]) >= min_docs and i != max(holders[k])
        kept = [x for x in lines if not goes(key(x))]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def test_matches_plain_count(spark):
    rng = random.Random(3)
    # Made-up lines: 40 characters, 39, beyond ASCII, and spaces or capitals that do not count.
    shared = ["n" * 40, "n" * 39, "é" * 40, "é" * 39, "É" * 40, "\tMenu | Home | About us | Contact | Imprint | Terms  ", "menu | home | about us | contact | imprint | terms\r"]
    docs = []
    for i in range(300):
        lines = [rng.choice(shared) if rng.random() < 0.3 else f"line {rng.randrange(2000)} " * rng.randint(0, 9) for _ in range(rng.randint(0, 12))]
        docs.append((i * 3, "\n".join(lines)))
    docs += [(1000, None), (1001, ""), (1002, "\n"), (1003, ("x" * 50 + "\n") * 20_000)] + [(1100 + i, "x" * 50) for i in range(4)]
    df = spark.createDataFrame([(i, t, "k") for i, t in docs], "doc_id long, text string, key string").repartition(7)
    got = sorted(map(tuple, drop_common_lines(df).collect()))
    assert got == plain(docs, 40, 5)
    assert sum(r[2] for r in got) > 20_000


@pytest.mark.parametrize("copies", [4, 5])
def test_least_number_of_documents(spark, copies):
    df = spark.createDataFrame([(i, "a line that stands in every one of these documents\nown") for i in range(copies)], "doc_id long, text string")
    assert sorted(r.n_dropped for r in drop_common_lines(df).collect()) == ([0] * 4 if copies == 4 else [0, 1, 1, 1, 1])


def test_full_filter_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr("cohortml.llm.common_lines.MIN_PIECES", 1)
    monkeypatch.setattr("cohortml.llm.common_lines.MAX_PIECES", 1)
    docs = [(i, "\n".join(f"{n % 9000:060d}" for n in range(i * 700, i * 700 + 1500))) for i in range(60)]
    got = drop_common_lines(spark.createDataFrame(docs, "doc_id long, text string"), min_docs=3).collect()
    assert sorted(map(tuple, got)) == plain(docs, 40, 3)


def test_empty_table(spark):
    assert drop_common_lines(spark.createDataFrame([], "doc_id long, text string")).collect() == []
