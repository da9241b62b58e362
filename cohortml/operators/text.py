"""Note text to terms, a frequency-ordered vocabulary, counts and TF-IDF vectors.

A document is a note with text (neither NULL nor ``''``), once per ``note_id``.
Terms are the maximal runs of Unicode letters and digits in the lower-cased
text; everything else separates them. The vocabulary numbers every distinct
term from 0 by descending total occurrences, ties by term in code-point order.

Plan shape: one shuffle deduplicates documents by id, in tasks of bounded size;
each document's terms are then counted within its row. The vocabulary is a partial aggregation by term followed by a
distributed rank; indices and weights are attached in one equi-join on term,
with the few common terms, of which every document has a row, broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.operators.cleaning import kept_notes
from cohortml.operators.ordering import global_rank, partition_count

# Maximal runs of Unicode letters and digits.
TERM_PATTERN = r"[\p{L}\p{N}]+"
# A term with over one part in this many of all rows is common; there are fewer of them than this.
COMMON_PART = 5000
# Text that one task sorts to find repeated notes.
TASK_BYTES = 64 << 20
# Rows of term counts that one task joins or groups.
TASK_ROWS = 2_000_000


def spread(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``df`` of about ``rows`` rows, dealt by ``keys`` so that no task gets more as the table grows.

    Where the session's partitions are small enough already, ``df`` is left as it is.
    """
    tasks = rows // TASK_ROWS
    return df.repartition(tasks, *keys) if tasks > partition_count(df) else df


def distinct_notes(notes: DataFrame, key: str = "note_id") -> DataFrame:
    """One row per note id.

    The number of tasks follows the amount of text, so that none has to sort more as
    the table grows.
    """
    size = notes.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    return notes.repartition(size // TASK_BYTES + partition_count(notes), key).dropDuplicates([key])


def note_documents(raw_notes: DataFrame) -> DataFrame:
    """``(doc_id, patient_id, text)``: kept notes, one row per note id."""
    docs = kept_notes(raw_notes).select(
        F.col("note_id").cast("bigint").alias("doc_id"),
        F.coalesce(F.col("subject_id"), F.lit("")).alias("patient_id"),
        F.col("text"),
    )
    return distinct_notes(docs, "doc_id")


def terms_of(text: Column) -> Column:
    """The array of lower-cased terms of a text column."""
    return F.regexp_extract_all(F.lower(text), F.lit(TERM_PATTERN), 0)


def term_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """``(columns..., pos, term)``: one row per term occurrence, ``pos`` 0-based.

    A plain ``explode`` also filters out empty arrays first, which would split every
    text twice; here rows without a term are dropped afterwards.
    """
    rows = docs.select(*columns, F.posexplode_outer(terms_of(F.col("text"))).alias("pos", "term"))
    return rows.where(F.col("term").isNotNull())


def tokenize(docs: DataFrame) -> DataFrame:
    """``(doc_id, pos, term)``: one row per term occurrence, ``pos`` 0-based."""
    return term_rows(docs, "doc_id").select("doc_id", F.col("pos").cast("int").alias("pos"), "term")


def document_term_counts(docs: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, extra..., term, cnt)``: occurrences of each term in each document.

    ``docs`` has one row per document. Its sorted terms form runs of equal ones, which
    are counted without grouping rows.
    """
    rows = docs.select("doc_id", *extra, F.sort_array(terms_of(F.col("text"))).alias("t"))
    begins = lambda i: (i == 0) | (i == F.size("t")) | (F.get("t", i) != F.get("t", i - 1))
    # The last entry is the end of the last run.
    rows = rows.select("*", F.filter(F.sequence(F.lit(0), F.size("t")), begins).alias("runs"))
    count = lambda at, i: F.struct(F.get("t", at).alias("term"), (F.get("runs", i + 1) - at).cast("long").alias("cnt"))
    counts = F.transform(F.slice("runs", F.lit(1), F.size("runs") - 1), count)
    return rows.select("doc_id", *extra, F.explode_outer(counts).alias("e")).select("doc_id", *extra, "e.*").where(F.col("term").isNotNull())


def term_frequencies(doc_terms: DataFrame) -> DataFrame:
    """``(term, occurrences, documents)`` from per-document counts."""
    return doc_terms.groupBy("term").agg(
        F.sum("cnt").alias("occurrences"), F.count(F.lit(1)).alias("documents")
    )


def term_index(frequencies: DataFrame) -> DataFrame:
    """``(term, term_index, occurrences, documents)``: 0-based, most frequent first."""
    ranked = global_rank(
        frequencies, [F.col("occurrences").desc(), F.col("term").asc()], name="term_index"
    )
    return ranked.select(
        "term", F.col("term_index").cast("int").alias("term_index"), "occurrences", "documents"
    )


def join_terms(rows: DataFrame, terms: DataFrame, key: str = "term", rows_of: str = "documents") -> DataFrame:
    """Inner join of ``rows`` with a table that has one row per ``key``.

    Common terms would fill single join partitions, so they are joined by broadcast
    and the others by shuffle. ``rows_of`` says how many rows a term has, at least in
    proportion.
    """
    total = terms.agg(F.sum(rows_of)).first()[0] or 0
    is_common = F.col(rows_of) > total / COMMON_PART
    common = F.broadcast(terms.where(is_common))
    rest = spread(rows.join(common.select(key), key, "left_anti"), total, key).join(terms.where(~is_common), key)
    return rows.join(common, key).unionByName(rest)


def indexed_counts(doc_terms: DataFrame, index: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """``(doc_id, extra..., term_index, cnt)`` with ``cnt`` a double.

    ``extra`` may name columns of either input.
    """
    return join_terms(doc_terms, index).select("doc_id", *extra, "term_index", F.col("cnt").cast("double").alias("cnt"))


def vocabulary_stats(doc_terms: DataFrame) -> tuple[int, int]:
    """``(terms, documents)``: vocabulary size and the number of documents with a term."""
    return tuple(doc_terms.select(c).distinct().count() for c in ("term", "doc_id"))


def idf(documents: int) -> Column:
    """``ln((D + 1) / (documents + 1))`` of an index row; a term in every document gets 0."""
    return F.log((F.lit(float(documents)) + 1.0) / (F.col("documents").cast("double") + 1.0))


def sparse_vectors(entries: DataFrame, key: str, size: int, value: str = "cnt", rows: int = 0) -> DataFrame:
    """``(key, size, indices, values)``: one sparse vector per key, indices ascending.

    Collects the key's (index, value) pairs, bounded by the vocabulary size. ``rows``
    tells about how many entries there are, if they may be too many for the session's
    partitions.
    """
    grouped = spread(entries, rows, key).groupBy(key).agg(
        F.sort_array(F.collect_list(F.struct(F.col("term_index"), F.col(value).alias("v")))).alias("e")
    )
    return grouped.select(
        F.col(key),
        F.lit(int(size)).cast("int").alias("size"),
        F.transform("e", lambda s: s["term_index"]).alias("indices"),
        F.transform("e", lambda s: s["v"].cast("double")).alias("values"),
    )
