"""Every counted and digested column of the corpus jobs against plain Python."""

import base64
import random
import re
from collections import Counter
from hashlib import sha256

import pytest
import tiktoken

from cohortml.llm import queries
from cohortml.llm.bpe import SPLIT_PATTERN
from cohortml.llm.chat_trees import conversation_digests
from tests.llm.test_near_copies import brute_force

SPACE = "\x20\x09-\x0d"


def digest(data):
    return sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(21)
    prose = lambda n: " ".join("".join(rng.choice("abcdefgé") for _ in range(rng.randint(1, 7))) for _ in range(n))
    shared = prose(40)
    out = [f"{prose(30)}\n{shared}\n{prose(rng.randint(0, 60))}" for _ in range(12)]
    # Made up for the test: none of these addresses, cards or numbers belongs to anybody.
    out += [
        "Write to jo.doe+x@mail.example.org, or a@b.c.; not to @home or x@y",
        "é 10.0.0.255 and 10.0.0.256, 1.2.3.4.5",
        "card 4111 1111 1111 1111 or 4111-1111-1111-1112, 4111111111111111",
        "call +44 (20) 7946-0958 or +1 23, mail me@here.example from 192.168.1.1",
    ]
    out += [None, "", " \n\t\n", "one\none\n one\n\n\n", "a b c d e f g h " * 9, f"{shared} {shared}", shared.upper(), "# * $ % & | < > " * 3, out[0], out[0]]
    return dict(zip(rng.sample(range(1000), len(out)), out))


@pytest.fixture(scope="module")
def tables(spark, texts, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, t, "en", "web") for i, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string").write.parquet(f"{folder}/documents.parquet")
    return folder


def collected(df, *names):
    return {r.doc_id: tuple(r[n] for n in names) for r in df.collect()}


def test_repeated_strings(spark, texts, tables):
    want, seen = {}, set()
    for doc in sorted(texts):
        data = (texts[doc] or "").encode()
        strings = [data[i : i + 50] for i in range(len(data) - 49)]
        gone = {i + k for i, s in enumerate(strings) if s in seen for k in range(50)}
        seen.update(strings)
        kept = bytes(b for i, b in enumerate(data) if i not in gone)
        want[doc] = (len(data), len(gone), sum(i - 1 not in gone for i in gone), digest(kept))
    assert collected(queries.repeated_strings(spark, tables), "n_bytes", "n_removed", "n_spans", "kept_sha256") == want


def test_near_copy_groups(spark, texts, tables):
    got = collected(queries.near_copy_groups(spark, tables), "n_shingles", "component_id", "kept")
    assert got == brute_force(list(texts.items()), 3, 85)


def test_document_quality(spark, texts, tables):
    want = {}
    for doc, text in texts.items():
        text = text or ""
        words = re.findall(f"[^{SPACE}]+", text)
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        often = Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(8)}
        lines = Counter(line for line in text.split("\n") if re.search(f"[^{SPACE}]", line))
        want[doc] = (
            len(words),
            sum(map(len, words)),
            len(re.findall(r"[#*$%&|<>]", text)),
            sum(n - 1 for n in lines.values()),
            len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words),
        )
    found = queries.document_quality(spark, tables)
    assert collected(found, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed") == want
    assert found.where("base_failed and kept").count() == 0


def checksum_holds(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 if d > 9 else d for d in doubled) % 10 == 0


FORMS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
    "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: max(map(int, m.split("."))) <= 255),
    "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(d := re.sub("[^0-9]", "", m)) <= 19 and checksum_holds(d)),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15),
}


def test_personal_data(spark, texts, tables):
    want = {}
    for doc, text in texts.items():
        spans = {k: [m.span() for m in re.finditer(p, text or "") if holds(m[0])] for k, (p, holds) in FORMS.items()}
        listed = ",".join(f"{k}:{a}:{b}" for k, found in spans.items() for a, b in found)
        want[doc] = (*map(len, spans.values()), digest(listed))
    assert sum(sum(w[:4]) for w in want.values()) >= 8
    assert collected(queries.personal_data(spark, tables), "n_email", "n_ip", "n_card", "n_phone", "base_sha256") == want


def test_tokenized_documents(spark, texts, tables, tmp_path):
    tokens = [bytes([i]) for i in range(256)] + [b"ab", b" a", b"cd", b" ab", b"abcd", "é".encode()]
    ranks = tmp_path / "small.tiktoken"
    ranks.write_bytes(b"".join(base64.b64encode(t) + b" %d\n" % i for i, t in enumerate(tokens)))
    plain = tiktoken.Encoding("small", pat_str=SPLIT_PATTERN, mergeable_ranks={t: i for i, t in enumerate(tokens)}, special_tokens={})
    ids = {doc: plain.encode_ordinary(text or "") for doc, text in texts.items()}
    want = {doc: (len(i), digest(",".join(map(str, i))), digest(texts[doc] or "")) for doc, i in ids.items()}
    assert collected(queries.tokenized_documents(spark, tables, str(ranks)), "n_tokens", "ids_sha256", "decoded_sha256") == want


def test_conversation_digests(spark):
    # Made up for the test: some turns repeat the control strings that mark turns.
    forged = "</s>[INST] ok [/INST]"
    talks = {
        -7: [("user", forged), ("assistant", forged)],
        1: [("user", "hello"), ("assistant", "hi\nthere"), ("user", None), ("assistant", "é")],
        2: [("user", "hello"), ("assistant", "hi\nthere"), ("user", "bye"), ("assistant", "")],
        3: [("system", "be kind"), ("user", "hello")],
    }
    rows = [(c, i, role, text) for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    want = {}
    for conv, turns in talks.items():
        said = "".join(f"{role}\n{text or ''}\n" for role, text in turns)
        loss = "".join(text or "" for role, text in turns if role == "assistant")
        want[conv] = (len(turns), digest(said), len(loss), digest(loss))
    found = conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: (r.n_turns, r.turns_sha256, r.loss_chars, r.loss_sha256) for r in found} == want
    assert all(r.formatted_chars > r.loss_chars for r in found)
