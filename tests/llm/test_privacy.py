"""Personal data against the plain patterns, and words that reveal a value."""

import math
import random
import re

from cohortml.llm.privacy import find_personal_data, find_values, remove_personal_data


def plain_patterns(text):
    luhn = lambda d: sum(int(x) if i % 2 == 0 else sum(divmod(2 * int(x), 10)) for i, x in enumerate(d[::-1])) % 10 == 0
    digits = lambda m: re.sub("[^0-9]", "", m)
    rules = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [(kind, *m.span()) for kind, pattern, holds in rules for m in re.finditer(pattern, text) if holds(m[0])]


def test_values_match_plain_patterns():
    rng = random.Random(8)
    # Values made up for the test.
    parts = ["a.b@x-y.org", "@", ".", "1.2.3.4", "256.1.1.1", "0010.2.3.4", "4111 1111 1111 1111", "4111-1111 11111111", "+1 (377) 555-0100"]
    parts += ["+49", " ", "-", "é", "12", "b@c", "..", "9" * 18, "+", "%", "\n", "٣"]
    for _ in range(20_000):
        text = "".join(rng.choice(parts) for _ in range(rng.randint(1, 9)))
        assert find_values(text) == plain_patterns(text), text


def test_long_runs_take_no_quadratic_time():
    for run in ("a" * 300_000, "1" * 300_000, "1." * 150_000, "a." * 150_000 + "@", "+1" * 100_000, "a@" * 100_000):
        find_values(run)


def test_revealing_terms_and_replacement(spark):
    rng = random.Random(9)
    filler = lambda: " ".join(rng.choice(["the", "a", "of", "river", "stone", "green", "walks"]) for _ in range(9))
    # Made up: the nickname appears only with this address.
    rows = [(i, f"{filler()} Zorblax writes from kim@mail.example.com {filler()}") for i in range(6)]
    rows += [(10 + i, filler()) for i in range(300)]
    rows += [(900, None), (901, ""), (902, "1.2.3.4")]
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in rows], "doc_id long, text string, spans int, term string")
    got = {r.doc_id: [(s.kind, s.start, s.stop) for s in r.spans] for r in find_personal_data(df).collect()}
    assert len(got) == len(rows)
    for doc, text in rows:
        assert [s for s in got[doc] if s[0] != "term"] == find_values(text or "")
    for doc, text in rows[:6]:
        marked = {text[a:b] for kind, a, b in got[doc] if kind == "term"}
        assert "Zorblax" in marked and not marked & {"the", "a", "of", "river"}
    clean = {r.doc_id: r.text for r in remove_personal_data(df).collect()}
    assert "[email]" in clean[0] and "[term]" in clean[0] and "Zorblax" not in clean[0]
    assert clean[10] == rows[6][1] and clean[900] is None and clean[901] == "" and clean[902] == "[ip]"


def test_revealing_terms_far_from_the_value(spark):
    rng = random.Random(10)
    filler = lambda n: " ".join(rng.choice(["the", "a", "of", "river", "stone", "green", "walks"]) for _ in range(n))
    # Made up: the nickname stands far from the address, and once without it.
    rows = [(i, f"é {filler(9)} kim@mail.example.com {filler(60)} Zorblax {filler(5)} zorblax") for i in range(8)]
    rows += [(10, f"{filler(20)} Zorblax {filler(4)}")] + [(20 + i, "é " + filler(30)) for i in range(300)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    clean = {r.doc_id: r.text for r in remove_personal_data(df).collect()}
    assert not any("zorblax" in t.lower() for t in clean.values())
    assert all(clean[i].count("[term]") == 2 for i in range(8)) and clean[10] == rows[8][1].replace("Zorblax", "[term]")
    assert all(clean[i] == t for i, t in rows[9:])


def test_copies_and_punctuation_hide_no_revealing_term(spark):
    rng = random.Random(11)
    filler = lambda n: " ".join(rng.choice(["the", "a", "of", "river", "stone", "green", "walks"]) for _ in range(n))
    # Made up: one of the texts with the nickname has 20 copies, and marks stand around the nickname.
    rows = [(i, f'{filler(9)} "Zorblax," kim@mail.example.com {filler(9)}', 0) for i in range(6)]
    rows += [(100 + i, rows[0][1], 0) for i in range(20)] + [(200 + i, filler(20), 0) for i in range(600)]
    rows += [(900, "(Zorblax)... zorblax! -- ???", 0)]
    df = spark.createDataFrame(rows, "doc_id long, text string, found_spans int").repartition(6)
    clean = {r.doc_id: (r.text, r.found_spans) for r in remove_personal_data(df).collect()}
    assert clean[900] == ("([term])... [term]! -- ???", 0)
    assert all('"[term],"' in clean[i][0] for i in [*range(6), *range(100, 120)])
    assert all(clean[i] == (t, 0) for i, t, _ in rows[26:626])


def test_terms_equal_a_plain_count(spark):
    rng = random.Random(12)
    # Made up: some words lean towards one of the addresses, more or less.
    texts = []
    for _ in range(400):
        k = rng.randrange(8)
        words = [f"w{rng.randrange(60)}" for _ in range(12)] + [f"v{k if rng.random() < 0.9 else rng.randrange(8)}" for _ in range(2)]
        texts.append(" ".join([*words, f"u{k}@mail.example.com"] if k < 4 else words))
    texts += texts[:50]
    held, words_of = {}, {}
    for text in set(texts):
        words_of[text] = {w for w in text.split() if "@" not in w}
        for m in re.finditer(r"\S+@\S+", text):
            held.setdefault(m[0], {}).setdefault(text[max(0, m.start() - 80) : m.start()], set()).add(text)
    n, marked = len(words_of), set()
    for contexts in held.values():
        for word in set().union(*words_of.values()):
            both = sum(any(word in words_of[t] for t in same) for same in contexts.values())
            docs = sum(word in own for own in words_of.values())
            if both >= 3 and math.log(both * n / (len(contexts) * docs)) / math.log((n + 1) / len(contexts)) > 0.8:
                marked.add(word)
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(5)
    for r in find_personal_data(df).collect():
        text = texts[r.doc_id]
        want = [m.span() for m in re.finditer(r"\S+", text) if m[0] in marked]
        assert [(s.start, s.stop) for s in r.spans if s.kind == "term"] == want
    assert marked


def test_empty_table(spark):
    assert find_personal_data(spark.createDataFrame([], "doc_id long, text string")).collect() == []
