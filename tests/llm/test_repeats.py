"""Removal of repeated strings against a comparison of every string of every document."""

import random
import tracemalloc

import numpy as np

from cohortml.llm.repeats import _within_block, remove_repeats


def brute_force(docs, length):
    first = {}
    for doc, text in sorted(docs):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            first.setdefault(data[i : i + length], doc)
    out = {}
    for doc, text in docs:
        data = (text or "").encode()
        gone = set()
        for i in range(len(data) - length + 1):
            if first[data[i : i + length]] < doc:
                gone.update(range(i, i + length))
        out[doc] = bytes(b for i, b in enumerate(data) if i not in gone)
    return out


def made_up_documents():
    rng = random.Random(5)
    word = lambda: "".join(rng.choice("abcdeéß") for _ in range(rng.randint(1, 7)))
    texts = [" ".join(word() for _ in range(rng.randint(5, 120))) for _ in range(60)]
    for _ in range(60):  # copies, joined halves and shared passages
        a, b = rng.choice(texts), rng.choice(texts)
        cut = rng.randint(0, len(a))
        texts.append(a[cut:] + b[: rng.randint(0, len(b))])
    texts += ["", None, "a" * 49, "a" * 50, "a" * 51, "a" * 400, "b" * 90 + "a" * 60, texts[3], texts[3], "x " * 3000]
    return [(i * 7 % 1009, t) for i, t in enumerate(texts)]


def test_matches_brute_force(spark):
    docs = made_up_documents()
    df = spark.createDataFrame([(d, t, "x", 1, 2) for d, t in docs], "doc_id long, text string, block string, start int, kept int")
    got = {r.doc_id: r for r in remove_repeats(df.repartition(5)).collect()}
    want = brute_force(docs, 50)
    assert {k: bytes(r.kept) for k, r in got.items()} == want
    for doc, text in docs:
        spans = got[doc].spans
        assert sum(s.stop - s.start for s in spans) == got[doc].n_bytes - len(want[doc])
        assert all(a.stop < b.start for a, b in zip(spans, spans[1:]))


def test_blocks_and_whole_characters(spark, monkeypatch):
    monkeypatch.setattr("cohortml.llm.repeats.BLOCK_BYTES", 2000)
    docs = made_up_documents()
    df = spark.createDataFrame(docs, "doc_id long, text string")
    want = brute_force(docs, 50)
    assert {r.doc_id: bytes(r.kept) for r in remove_repeats(df).collect()} == want
    for r in remove_repeats(df, whole_characters=True).collect():
        assert len(r.kept.decode("utf-8").encode()) >= len(want[r.doc_id])


def test_passage_twice_in_a_later_document_of_another_block(spark, monkeypatch):
    monkeypatch.setattr("cohortml.llm.repeats.BLOCK_BYTES", 1000)
    rng = random.Random(3)
    prose = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    passage = prose(400)
    docs = [(i, prose(300)) for i in range(20)] + [(20, prose(90) + passage)]
    docs += [(i, prose(70) + passage + prose(80) + passage + prose(60)) for i in range(21, 27)]
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == brute_force(docs, 50)
    assert all(len(got[i]) < 230 for i in range(21, 27))


def test_strings_sorted_some_groups_at_a_time(spark, monkeypatch):
    monkeypatch.setattr("cohortml.llm.repeats.SORTED_STRINGS", 100)
    docs = made_up_documents()
    got = {r.doc_id: bytes(r.kept) for r in remove_repeats(spark.createDataFrame(docs, "doc_id long, text string")).collect()}
    assert got == brute_force(docs, 50)


def test_memory_of_a_block_of_near_copies():
    # 2000 texts of 1000 bytes that differ from each other in one place only.
    texts = np.tile(np.random.default_rng(1).integers(97, 123, 1000, dtype=np.uint8), (2000, 1))
    texts[np.arange(2000), np.arange(2000) % 1000] = 65
    tracemalloc.start()
    begins, stops = _within_block(texts.reshape(-1), np.arange(2001) * 1000, 50)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert begins.min() >= 1000 and (stops - begins).min() >= 50
    assert peak < 40 * texts.size


def test_empty_table(spark):
    assert remove_repeats(spark.createDataFrame([], "doc_id long, text string")).collect() == []
