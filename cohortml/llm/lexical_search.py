"""Ranked search of all documents for the words of given items, without an index.

The items' terms form one Aho-Corasick automaton, with a separator at both ends of
every term so that only whole words match. One scan of the texts gives the corpus
statistics, a second one the scores: the automaton counts every term in a text, and
each term leads to the items that hold it.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from cohortml.session import materialize

# Items whose terms are searched in one scan.
BLOCK_ITEMS = 2000
# Found terms that are scored at once.
CHUNK_TERMS = 1 << 19

# ASCII letters and digits and every byte beyond ASCII form terms; A-Z count as a-z.
_FOLDED = "".join(chr(b).lower() if chr(b).isalnum() else " " for b in range(128)).encode() + bytes(range(128, 256))


def folded(text: str | None) -> bytes:
    """A text's terms with one space or more around each."""
    return b" " + (text or "").encode().translate(_FOLDED) + b" "


class _Items:
    """A block of items: their terms, the automaton, and the items of every term."""

    def __init__(self, rows: list[Row]):
        counts = [Counter(folded(r.text).split()) for r in rows]
        self.ids = np.array([r.item_id for r in rows], np.int64)
        self.terms = {t: i for i, t in enumerate(dict.fromkeys(t for c in counts for t in c))}
        postings = sorted((self.terms[t], i, n) for i, c in enumerate(counts) for t, n in c.items())
        term, self.items, self.times = np.array(postings, np.int64).reshape(-1, 3).T
        self.first = np.searchsorted(term, np.arange(len(self.terms) + 1))
        self.automaton = ahocorasick.Automaton()
        for term, i in self.terms.items():
            self.automaton.add_word(f" {term.decode('latin-1')} ", i)
        self.automaton.make_automaton()

    def found(self, text: bytes) -> Iterator[int]:
        """The number of every item term in a folded text, repeats included."""
        return map(itemgetter(1), self.automaton.iter(text.decode("latin-1")))


def _statistics(block: _Items):
    """Documents by term; the last two rows are all documents with a term and all terms."""

    def statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(block.terms) + 2, np.int64)
        for batch in batches:
            for text in batch["text"]:
                text = folded(text.as_py())
                if words := len(text.split()):
                    total[list(set(block.found(text)))] += 1
                    total[-2:] += 1, words
        yield pa.RecordBatch.from_pydict({"term": np.arange(len(total)), "n": total})

    return statistics


def _search(block: _Items, weights: np.ndarray, documents: int, words: int, k: int):
    """The ``k`` best documents of every item among one task's documents."""

    def scores(ids: list[int], lengths: list[int], found: list[np.ndarray]) -> np.ndarray:
        """Scores by document and item."""
        doc = np.repeat(np.arange(len(ids)), [len(f) for f in found])
        key, tf = np.unique(doc * len(block.terms) + np.concatenate(found), return_counts=True)
        doc, term = np.divmod(key, len(block.terms))
        m = 25 + 75 * np.array(lengths, np.int64) * documents // words
        gain = weights[term] * (1_000_000_000 * tf // (1000 * tf + 8 * m[doc]))
        size = block.first[term + 1] - block.first[term]
        place = np.repeat(block.first[term] - (np.cumsum(size) - size), size) + np.arange(size.sum())
        out = np.zeros((len(ids), len(block.ids)), np.int64)
        np.add.at(out, (np.repeat(doc, size), block.items[place]), np.repeat(gain, size) * block.times[place])
        return out

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = np.zeros((3, 0), np.int64)  # item, document, score
        floor = np.zeros(len(block.ids), np.int64)

        def merge(ids, lengths, found):
            nonlocal best
            if not ids:
                return
            score = scores(ids, lengths, found)
            doc, item = np.nonzero((score >= floor) & (score > 0))
            new = np.stack([item, np.array(ids, np.int64)[doc], score[doc, item]])
            best = np.concatenate([best, new], axis=1)
            best = best[:, np.lexsort((best[1], -best[2], best[0]))]
            first = np.searchsorted(best[0], np.arange(len(floor)))
            place = np.arange(best.shape[1]) - first[best[0]]
            last = place == k - 1
            floor[best[0, last]] = best[2, last]
            best = best[:, place < k]

        held: tuple[list, list, list] = ([], [], [])
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = folded(text.as_py())
                terms = np.fromiter(block.found(text), np.int64)
                if len(terms):
                    for column, value in zip(held, (doc_id, len(text.split()), terms)):
                        column.append(value)
                    size += len(terms) + len(block.ids)
                    if size >= CHUNK_TERMS:
                        merge(*held)
                        held, size = ([], [], []), 0
        merge(*held)
        yield pa.RecordBatch.from_pydict({"item_id": block.ids[best[0]], "doc_id": best[1], "score": best[2]})

    return search


def _blocks(items: DataFrame) -> Iterator[_Items]:
    rows: list[Row] = []
    for row in items.toLocalIterator():
        rows.append(row)
        if len(rows) == BLOCK_ITEMS:
            yield _Items(rows)
            rows = []
    if rows:
        yield _Items(rows)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` documents that match the text of every item best.

    ``docs`` needs ``doc_id`` (unique, not null), ``items`` needs ``item_id``, both need
    ``text``; other columns are ignored. Terms are runs of ASCII letters, digits and all
    characters beyond ASCII, with A-Z as a-z. A null or empty text has none. Rows of
    ``items`` without an id are left out and exact repeats count once; with several texts
    under an id, the best ``k`` documents of any of them are returned.

    With N documents that hold a term, L terms in all and n in the document, a term in
    df documents weighs w = floor(1000 ln((2N + 2) / (2df + 1))). A document that holds
    it tf times gains w * (10^9 tf div (1000 tf + 8m)), m = 25 + 75 n N div L, for each
    time the item does. Ties go to the smaller ``doc_id``; documents without a gain are
    not returned. Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Items are searched in blocks of ``BLOCK_ITEMS``, each with two scans of the texts.
    """
    docs = docs.select("doc_id", "text")
    out = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    for block in _blocks(items.select("item_id", "text").where("item_id IS NOT NULL").distinct()):
        if not block.terms:
            continue
        counted = docs.mapInArrow(_statistics(block), "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
        counts = dict(counted.collect())
        documents, words = (counts.get(len(block.terms) + i, 0) for i in (0, 1))
        if not documents:
            continue
        weights = [math.floor(1000 * math.log((2 * documents + 2) / (2 * counts[t] + 1))) for t in range(len(block.terms))]
        search = _search(block, np.array(weights, np.int64), documents, words, k)
        out = out.unionByName(materialize(docs.mapInArrow(search, "item_id long, doc_id long, score long")))
    best = out.groupBy("item_id", "doc_id").agg(F.max("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id"))
    return best.withColumn("rank", rank).where(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")
