"""Personal data in texts, and the words that give it away.

Four kinds of values are found by their form. Other words of the same documents may
reveal a value even after it is gone. How strongly follows from the corpus: the
pointwise mutual information of word and value, as a share of the information that
the value itself carries. Words above a limit are spans wherever they stand.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.llm.arrays import mix, text_chunks, words
from cohortml.session import materialize

KINDS = ("email", "ip", "card", "phone", "term")
CONTEXT_CHARS = 80
# A word must accompany a value in this many different contexts; 1 takes every word.
MIN_CONTEXTS = 3
MAX_DISCLOSURE = 0.8
FILTER_BITS = 1 << 23
# So few terms are sent to every task.
FEW_TERMS = 500_000

_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("stop", pa.int32())])
_VALUE = pa.struct([("value", pa.int64()), ("context", pa.int64())])


def _passes_luhn(digits: str) -> bool:
    total = sum(int(d) for d in digits[-1::-2])
    return (total + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def find_values(text: str) -> list[tuple[str, int, int]]:
    """Emails, IPv4 addresses, card and phone numbers: kind, start and end, by kind and start."""
    out = []
    if "@" in text:
        free = 0
        for m in _DOMAIN.finditer(text):
            start = m.start()
            while start > free and not _NOT_LOCAL.match(text, start - 1):
                start -= 1
            if start < m.start():
                out.append(("email", start, m.end()))
                free = m.end()
    for m in _IP.finditer(text):
        if all(len(p := x.lstrip("0")) <= 3 and int(p or 0) <= 255 for x in m[0].split(".")):
            out.append(("ip", *m.span()))
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 16:
            digits = m[0].replace(" ", "").replace("-", "")
            if 16 <= len(digits) <= 19 and _passes_luhn(digits):
                out.append(("card", *m.span()))
    if "+" in text:
        for m in _PHONE.finditer(text):
            if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
                out.append(("phone", *m.span()))
    return out


def _code(data: bytes) -> int:
    """A 64-bit number for a short string."""
    array = np.frombuffer(data + b"\1", np.uint8).astype(np.uint64)
    places = np.arange(1, len(array) + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return int(mix(mix(array + places).sum(keepdims=True)).view(np.int64)[0])


def _held(text: str, spans: list[tuple[str, int, int]]) -> dict[int, int]:
    """A text's distinct values, each with a code of one context around it."""
    out: dict[int, int] = {}
    for kind, start, stop in spans:
        value = text[start:stop].lower() if kind in ("email", "ip") else re.sub("[^0-9]", "", text[start:stop])
        around = text[max(0, start - CONTEXT_CHARS) : start] + "\0" + text[stop : stop + CONTEXT_CHARS]
        key, context = _code(value.encode()), _code(around.encode())
        out[key] = min(out.get(key, context), context)
    return out


def _text_code(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), "big", signed=True)


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found, held, codes = [], [], []
        for text in batch["text"]:
            text = text.as_py() or ""
            spans = find_values(text)
            found.append([{"kind": k, "start": a, "stop": b} for k, a, b in spans])
            held.append([{"value": v, "context": c} for v, c in _held(text, spans).items()])
            codes.append(_text_code(text))
        columns = [batch["doc_id"], pa.array(found, pa.list_(_SPAN)), pa.array(held, pa.list_(_VALUE)), pa.array(codes, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "spans", "held", "text_code"])


def _filter(codes: DataFrame) -> np.ndarray:
    """Flags by remainder: a code whose flag is not set is not among ``codes``."""

    def flags(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out = np.zeros(FILTER_BITS, bool)
        for batch in batches:
            out[batch.column(0).to_numpy() % FILTER_BITS] = True
        yield pa.RecordBatch.from_pydict({"flags": [np.packbits(out).tobytes()]})

    total = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in codes.coalesce(16).mapInArrow(flags, "flags binary").toLocalIterator():
        total |= np.frombuffer(row[0], np.uint8)
    return total


def _passes(flags: np.ndarray, codes: np.ndarray) -> np.ndarray:
    at = codes % FILTER_BITS
    return (flags[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 > 0


def _outside(begins: np.ndarray, ends: np.ndarray, spans: list[tuple[str, int, int]]) -> np.ndarray:
    """Which words touch none of the spans."""
    free = np.ones(len(begins), bool)
    for _, start, stop in spans:
        free[np.searchsorted(ends, start, "right") : np.searchsorted(begins, stop, "left")] = False
    return free


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's words: codes, starts and ends in code points."""
    data = np.frombuffer(text.encode(), np.uint8)
    codes, begins, ends, _ = words(data, np.array([0, len(data)]), fold=True, trim=True)
    chars = np.append(0, np.cumsum((data & 0xC0) != 0x80))
    return codes.view(np.int64), chars[begins], chars[ends]


def _companions(values: np.ndarray):
    """The words of every document that holds one of the values, with the value's context."""

    def pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text in batch["text"]:
                text = text.as_py() or ""
                spans = find_values(text)
                held = [x for x in _held(text, spans).items() if _passes(values, np.array(x[:1]))[0]] if spans else []
                if held:
                    codes, begins, ends = _words(text)
                    terms = np.unique(codes[_outside(begins, ends, spans)])
                    for value, context in held:
                        yield pa.RecordBatch.from_pydict({"value": np.full(len(terms), value), "term": terms, "context": np.full(len(terms), context)})

    return pairs


def _places(terms: np.ndarray):
    """All places of words that may be among the terms, outside values."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, bounds in text_chunks(batch["text"]):
                codes, _, _, first = words(data, bounds, fold=True, trim=True)
                hits = np.flatnonzero(_passes(terms, codes.view(np.int64)))
                for i in np.unique(np.searchsorted(first, hits, "right") - 1).tolist():
                    text = batch["text"][row + i].as_py()
                    own, begins, ends = _words(text)
                    at = np.flatnonzero(_passes(terms, own) & _outside(begins, ends, find_values(text)))
                    doc = np.full(len(at), batch["doc_id"][row + i].as_py(), np.int64)
                    yield pa.RecordBatch.from_pydict(
                        {"doc_id": doc, "term": own[at], "start": begins[at].astype(np.int32), "stop": ends[at].astype(np.int32)}
                    )

    return places


def _text_counts(copied: np.ndarray):
    """In how many of a chunk's texts each word stands.

    Texts that may have copies are counted by their code, so that all copies count once.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        for batch in batches:
            own = np.array([_text_code(t.as_py() or "") for t in batch["text"]], np.int64)
            apart = _passes(copied, own)
            new = np.zeros(len(own), bool)
            for i in np.flatnonzero(apart).tolist():
                new[i] = own[i] not in seen
                seen.add(int(own[i]))
            texts = batch["text"].filter(pa.array(~apart | new))
            own, apart = own[~apart | new], apart[~apart | new]
            for first_row, data, bounds in text_chunks(texts, 4 << 20):
                codes, _, _, first = words(data, bounds, fold=True, trim=True)
                row = first_row + np.repeat(np.arange(len(bounds) - 1), np.diff(first))
                # Other texts share the code 0.
                text = np.where(apart[row], own[row], 0)
                order = np.lexsort((row, codes))
                codes, row, text = codes[order], row[order], text[order]
                each = np.ones(len(codes), bool)
                each[1:] = (codes[1:] != codes[:-1]) | (row[1:] != row[:-1])
                codes, text = codes[each].view(np.int64), text[each]
                terms, docs = np.unique(codes[text == 0], return_counts=True)
                alone = np.flatnonzero(text)
                columns = np.concatenate([terms, codes[alone]]), np.concatenate([0 * terms, text[alone]]), np.concatenate([docs, np.ones(len(alone), np.int64)])
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["term", "text_code", "docs"])

    return counts


def revealing_terms(
    docs: DataFrame, scanned: DataFrame, min_contexts: int = MIN_CONTEXTS, max_disclosure: float = MAX_DISCLOSURE
) -> DataFrame:
    """Pairs of ``value`` and ``term`` whose disclosure exceeds the limit.

    Disclosure is log(p(v,t) / (p(v) p(t))) / -log p(v): 1 for a word found only in
    documents with the value, 0 for an independent one. Copies of a text count once, and
    so do documents that hold the value in the same context.
    """
    held = scanned.select(F.explode("held").alias("h")).select("h.*").distinct()
    values = materialize(held.groupBy("value").agg(F.count("*").alias("times")).where(F.col("times") >= min_contexts))
    pairs = docs.select("text").mapInArrow(_companions(_filter(values.select("value"))), "value long, term long, context long").distinct()
    together = pairs.groupBy("value", "term").agg(F.count("*").alias("both")).where(F.col("both") >= min_contexts)
    texts = materialize(scanned.groupBy("text_code").agg(F.count("*").alias("copies")))
    copied = _filter(texts.where("copies > 1").select("text_code"))
    counts = docs.select("text").mapInArrow(_text_counts(copied), "term long, text_code long, docs long")
    once = counts.groupBy("term", "text_code").agg(F.sum("docs").alias("docs"))
    corpus = once.groupBy("term").agg(F.sum(F.when(F.col("text_code") == 0, F.col("docs")).otherwise(F.lit(1))).alias("docs"))
    n = float(texts.count())
    share = F.log(F.col("both") * n / (F.col("times") * F.greatest("docs", "both"))) / F.log(F.lit(n + 1) / F.col("times"))
    return together.join(values, "value").join(corpus, "term").where(share > max_disclosure).select("value", "term")


def find_personal_data(docs: DataFrame, min_contexts: int = MIN_CONTEXTS, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """All spans of personal data and of words that reveal it: ``doc_id``, ``spans``.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. A null text counts as empty. A span has ``kind``, ``start`` and
    ``stop`` in code points, the end exclusive, and spans are ordered by kind as in
    ``KINDS``, then start. Revealing words have the kind ``term``; they are marked
    at all their places, also where the value is absent, without punctuation around
    them. A word is measured if it accompanies a value in ``min_contexts`` different
    contexts, and marked above ``max_disclosure``. Every document has a row.
    """
    docs = docs.select("doc_id", "text")
    kinds = "array<struct<kind:string,start:int,stop:int>>"
    held = "array<struct<value:long,context:long>>"
    scanned = materialize(docs.mapInArrow(_scan, f"doc_id long, spans {kinds}, held {held}, text_code long"))
    revealing = materialize(revealing_terms(docs, scanned, min_contexts, max_disclosure).select("term").distinct())
    flags = _filter(revealing)
    places = docs.mapInArrow(_places(flags), "doc_id long, term long, start int, stop int")
    few = int(np.unpackbits(flags).sum()) < FEW_TERMS
    span = F.struct(F.lit("term").alias("kind"), "start", "stop")
    terms = places.join(F.broadcast(revealing) if few else revealing, "term").groupBy("doc_id").agg(F.collect_set(span).alias("terms"))
    more = F.coalesce(F.array_sort("terms"), F.array().cast(kinds))
    return scanned.join(terms, "doc_id", "left").select("doc_id", F.concat("spans", more).alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as kind:start:stop, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")


def remove_personal_data(docs: DataFrame, min_contexts: int = MIN_CONTEXTS, max_disclosure: float = MAX_DISCLOSURE) -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets.

    Revealing words become ``[term]``, those with a digit ``[number]``. Texts
    without such spans, null ones included, stay as they are. The parameters are those
    of ``find_personal_data``.
    """
    found_spans = "found_spans"
    while found_spans in map(str.lower, docs.columns):
        found_spans += "_"

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, spans in zip(batch["text"], batch[found_spans]):
                text, done, parts = text.as_py(), 0, []
                for s in sorted(spans.as_py() or [], key=lambda s: (s["start"], -s["stop"])):
                    if s["stop"] > done:
                        kind = s["kind"]
                        if kind == "term" and any(c.isdigit() for c in text[s["start"] : s["stop"]]):
                            kind = "number"
                        if s["start"] >= done:
                            parts += [text[done : s["start"]], f"[{kind}]"]
                        done = s["stop"]
                out.append("".join([*parts, text[done:]]) if parts else text)
            at = batch.schema.get_field_index("text")
            yield batch.set_column(at, "text", pa.array(out, pa.string())).drop_columns([found_spans])

    found = find_personal_data(docs, min_contexts, max_disclosure).where(F.size("spans") > 0)
    found = found.select("doc_id", F.col("spans").alias(found_spans))
    return docs.join(found, "doc_id", "left").select(*docs.columns, found_spans).mapInArrow(replace, docs.schema)
