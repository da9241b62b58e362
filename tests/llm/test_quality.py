"""Document measures against a plain count, and limits that follow the group."""

import random

from cohortml.llm.quality import judge_quality, thresholds

SCHEMA = "doc_id long, text string, lang string, source string, kept int"


def plain_counts(text):
    text = text or ""
    for s in "\t\r\x0b\x0c":
        text = text.replace(s, " ")
    words = [w for w in text.replace("\n", " ").split(" ") if w]
    lines = [x for x in text.split("\n") if x.strip(" ")]
    seen = {}
    for i in range(len(words) - 7):
        seen.setdefault(tuple(words[i : i + 8]), []).append(i)
    covered = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(8)}
    return len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(covered)


def test_counts_and_limits(spark):
    rng = random.Random(2)
    word = lambda: "".join(rng.choice("abcdéß") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, prose(rng.randint(30, 80)), "en", "a", 0) for i in range(300)]
    rows += [(400 + i, " | ".join(word() for _ in range(60)), "en", "a", 0) for i in range(5)]
    # In this source tables are the rule, so they pass there.
    rows += [(500 + i, " | ".join(word() for _ in range(60)), "en", "tables", 0) for i in range(250)]
    odd = [None, "", "\n\n", "short", prose(12) + "\n" + prose(30), ("x y z " * 40), "a line\nb\na line\n" + prose(40), prose(20_000)]
    rows += [(900 + i, t, None, None, 0) for i, t in enumerate(odd)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert len(got) == len(rows)
    for doc, text, *_ in rows:
        r = got[doc]
        counts = plain_counts(text)
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 20 or 100 * counts[4] > 30 * counts[0])
        assert not (r.base_failed and r.kept)
    assert all(got[i].kept for i in range(300))
    assert not any(got[400 + i].kept for i in range(5))
    assert all(got[500 + i].kept for i in range(250))


def test_repeated_words_below_the_fixed_limit(spark):
    rng = random.Random(6)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 9)))
    prose = lambda n: " ".join(word() for _ in range(n))
    phrase = prose(8)
    rows = [(i, prose(64), "en", "a", 0) for i in range(300)] + [(900, f"{phrase} {prose(24)} {phrase} {prose(24)}", "en", "a", 0)]
    got = {r.doc_id: r for r in judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got[900].n_repeat_words == 16 and not got[900].base_failed and not got[900].kept
    assert all(got[i].kept for i in range(300))


def test_empty_table(spark):
    assert judge_quality(spark.createDataFrame([], SCHEMA)).collect() == []


def test_limits_follow_the_size_of_a_group(spark):
    columns = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_echoes"]
    # Made-up measures: the small source has longer words than the rest of its language.
    measured = lambda source, n, size: [("en", source, False, 100, round(100 * (size + 0.1 * i / n)), 0, 0, 0, 1, 0, 0) for i in range(n)]
    large = measured("large", 4000, 5)
    schema = "lang string, source string, base_failed boolean, " + ", ".join(f"{c} long" for c in columns)
    highs = []
    for n in (1, 19, 20, 21, 400):
        small = measured("small", n, 9)
        limits = thresholds(spark.createDataFrame(large + small, schema)).where("measure = 'word_length'").collect()
        highs.append(next(r.high for r in limits if r.source == "small"))
        lengths = sorted(r[4] / 100 for r in large)
        q1, q3 = lengths[999], lengths[2999]
        high = next(r.high for r in limits if r.source == "large")
        assert abs(high - (q3 + 6 * max(q3 - q1, 0.5))) < 0.6
    assert highs == sorted(highs) and highs[3] - highs[1] < 0.3 and highs[4] - highs[0] > 2
