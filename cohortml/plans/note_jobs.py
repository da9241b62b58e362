"""Jobs over clinical note text: terms, vocabulary, counts, TF-IDF and sparse vectors."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.functions.encoding import outcome_label
from cohortml.operators import text
from cohortml.operators.cleaning import kept_notes, typed_notes
from cohortml.operators.cohort import cohort
from cohortml.operators.ordering import partition_count
from cohortml.plans._io import write_table
from cohortml.session import materialize
from cohortml.sources.csv import read_csv_text
from cohortml.sources.tables import raw_notes, raw_stays

# Notes charted later than this after admission may already tell the outcome.
EARLY_HOURS = 24


class _Corpus:
    """Documents, their per-document term counts and the term frequencies of one run."""

    def __init__(self, spark: SparkSession, tables_dir: str, by_patient: bool = False):
        docs = text.note_documents(raw_notes(spark, tables_dir))
        extra = ("patient_id",) if by_patient else ()
        self.extra = extra
        # Written once and read by the vocabulary, the counts and the sizes.
        self.doc_terms = materialize(text.document_term_counts(docs, extra))

    @cached_property
    def index(self) -> DataFrame:
        return text.term_index(text.term_frequencies(self.doc_terms))

    def counts(self) -> DataFrame:
        return text.indexed_counts(self.doc_terms, self.index, self.extra)

    @cached_property
    def sizes(self) -> tuple[int, int]:
        return text.vocabulary_stats(self.doc_terms)

    @cached_property
    def rows(self) -> int:
        return self.doc_terms.count()


def tokenize_notes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per term occurrence: (doc_id, pos, term)."""
    return text.tokenize(text.note_documents(raw_notes(spark, tables_dir)))


def term_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct term with its frequency rank and total occurrences."""
    return _Corpus(spark, tables_dir).index.select("term", "term_index", "occurrences")


def term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences of each indexed term in each note."""
    return _Corpus(spark, tables_dir).counts()


def vocabulary_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct terms and documents with at least one term."""
    notes = kept_notes(raw_notes(spark, tables_dir)).select("note_id", "text")
    # Repeated rows change neither count, so no text is shuffled to remove them.
    documents = notes.where(F.col("text").rlike(text.TERM_PATTERN)).select("note_id").distinct().count()
    terms = text.term_rows(notes).select("term").distinct().count()
    return spark.createDataFrame([(int(terms), int(documents))], "terms int, documents bigint")


def _tfidf(corpus: _Corpus) -> DataFrame:
    _, documents = corpus.sizes
    weighted = text.indexed_counts(corpus.doc_terms, corpus.index.withColumn("idf", text.idf(documents)), ("idf",))
    return weighted.select("doc_id", "term_index", "cnt", "idf", (F.col("cnt") * F.col("idf")).alias("weight"))


def tfidf_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts weighted by inverse document frequency."""
    return _tfidf(_Corpus(spark, tables_dir))


def note_term_vectors(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """A sparse term-count vector per note, written as a table."""
    corpus = _Corpus(spark, tables_dir)
    terms, _ = corpus.sizes
    vectors = text.sparse_vectors(corpus.counts(), "doc_id", terms, rows=corpus.rows)
    return write_table(spark, vectors, "note_term_vectors", output)


def note_tfidf_vectors(spark: SparkSession, tables_dir: str, output: str | None = None) -> DataFrame:
    """A sparse TF-IDF vector per note, written as a table."""
    corpus = _Corpus(spark, tables_dir)
    terms, _ = corpus.sizes
    vectors = text.sparse_vectors(_tfidf(corpus), "doc_id", terms, value="weight", rows=corpus.rows)
    return write_table(spark, vectors, "note_tfidf_vectors", output)


def patient_note_term_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A sparse term-count vector per patient, summed over the patient's notes.

    Counts are summed per (patient, term) first -- a partial aggregation, so a
    patient who writes a tenth of all notes is spread over many tasks by term
    -- and only then collected into one vector per patient.
    """
    corpus = _Corpus(spark, tables_dir, by_patient=True)
    terms, _ = corpus.sizes
    counts = text.spread(corpus.counts(), corpus.rows, "patient_id", "term_index")
    per_patient = counts.groupBy("patient_id", "term_index").agg(F.sum("cnt").alias("cnt"))
    return text.sparse_vectors(per_patient, "patient_id", terms, rows=corpus.rows)


def note_length_by_outcome(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Notes and terms per cohort patient, by outcome label.

    ``(label, patients, patients_with_notes, notes, terms, notes_per_patient,
    terms_per_note)`` over cohort patients; notes are the documents (kept,
    once per note id). Notes are reduced to one row per patient before the
    join with the cohort, so a patient with a tenth of all notes is
    aggregated across many tasks and joins as a single row.
    """
    # Terms are counted before repeated notes are removed, so no text is shuffled.
    lengths = kept_notes(raw_notes(spark, tables_dir)).select(
        "note_id", F.coalesce("subject_id", F.lit("")).alias("patient_id"), F.size(text.terms_of(F.col("text"))).alias("terms")
    )
    per_patient = lengths.dropDuplicates(["note_id"]).groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("notes"), F.sum("terms").alias("terms")
    )
    labels = cohort(raw_stays(spark, tables_dir)).select("patient_id", outcome_label("expire_flag").alias("label"))
    joined = labels.join(per_patient, "patient_id", "left")
    return joined.groupBy("label").agg(
        F.count(F.lit(1)).alias("patients"),
        F.count("notes").alias("patients_with_notes"),
        F.coalesce(F.sum("notes"), F.lit(0)).cast("long").alias("notes"),
        F.coalesce(F.sum("terms"), F.lit(0)).cast("long").alias("terms"),
    ).select(
        "label",
        "patients",
        "patients_with_notes",
        "notes",
        "terms",
        (F.col("notes") / F.col("patients")).alias("notes_per_patient"),
        F.when(F.col("notes") > 0, F.col("terms") / F.col("notes")).alias("terms_per_note"),
    )


def notes_csv_ingest(spark: SparkSession, csv_path: str, output: str | None = None) -> DataFrame:
    """Type a notes export without note ids, a headered CSV, and write it as a table.

    Columns are picked by name: ``subject_id``, ``hadm_id``, ``charttime`` and
    ``text``, which may span lines. Every note with text gives one row, repeats
    included; an unreadable chart time on one of them fails the job.
    """
    raw = read_csv_text(spark, csv_path, multi_line=True).select("subject_id", "hadm_id", "charttime", "text")
    return write_table(spark, typed_notes(raw), "notes_csv_ingest", output)


def mortality_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How strongly each term of early notes goes with death in hospital.

    ``(term, deaths, survivors, log_odds, z)``: cohort patients by outcome with
    the term in a note charted at most ``EARLY_HOURS`` after admission, the log
    odds ratio (0.5 added to each count) and the ratio over its standard error.
    """
    notes = typed_notes(raw_notes(spark, tables_dir))
    # Patient and chart time tell whether a note is early, before its text becomes terms.
    # All notes take part, as their chart times are checked too.
    times = materialize(notes.groupBy("patient_id", "charttime").agg(F.sum(F.octet_length("text")).alias("size")))
    patients = cohort(raw_stays(spark, tables_dir)).select(
        "patient_id", outcome_label("expire_flag").alias("label"), (F.col("intime") + F.make_dt_interval(hours=F.lit(EARLY_HOURS))).alias("until")
    )
    early_times = times.join(patients, "patient_id").where("charttime <= until").select("patient_id", "charttime", "label")
    # Dealt by time as well, a patient with very many notes fills no task. Counts of tasks are
    # given, so that none gets more as the notes grow and small ones are not put together.
    size = times.agg(F.sum("size")).first()[0] or 0
    texts = notes.select("patient_id", "charttime", "text")
    texts = texts.repartition(size // text.TASK_BYTES + partition_count(notes), "patient_id", "charttime")
    terms = texts.join(early_times, ["patient_id", "charttime"]).select(
        "patient_id", "label", F.explode_outer(F.array_distinct(text.terms_of(F.col("text")))).alias("term")
    )
    terms = materialize(terms.where("term IS NOT NULL"))
    terms = terms.repartition(terms.count() // text.TASK_ROWS + partition_count(terms), "patient_id", "term")
    early = materialize(terms.distinct())
    died, lived = F.count_if(F.col("label") == 1.0), F.count_if(F.col("label") == 0.0)
    all_died, all_lived = early.select("patient_id", "label").distinct().agg(died, lived).first()
    a, b = F.col("deaths") + 0.5, F.col("survivors") + 0.5
    c, d = F.lit(all_died + 0.5) - F.col("deaths"), F.lit(all_lived + 0.5) - F.col("survivors")
    return (
        early.groupBy("term")
        .agg(died.alias("deaths"), lived.alias("survivors"))
        .withColumn("log_odds", F.log(a * d / (b * c)))
        .withColumn("z", F.col("log_odds") / F.sqrt(1 / a + 1 / b + 1 / c + 1 / d))
    )


def note_vocabulary_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much each term's share of all text changes between admission years.

    ``(term, occurrences, drift, high_year, high_share, low_year, low_share)``.
    A note belongs to the year of its admission's first note, or to its own year
    without an admission. ``drift`` sums, over the years, how far the term's
    occurrences are from those at a constant share, divided by all occurrences of
    all terms. The high and low years are those furthest above and below it.
    """
    notes = typed_notes(raw_notes(spark, tables_dir)).dropDuplicates(["note_id"])
    own_year = F.when(F.col("admission_id") == "", F.year("charttime")).alias("own_year")
    # Counts per admission, not notes, are joined with the years, so a long
    # admission has at most one row for each term. Notes without terms still date it.
    counts = materialize(
        notes.select("admission_id", "charttime", own_year, F.explode_outer(text.terms_of(F.col("text"))).alias("term"))
        .groupBy("admission_id", "own_year", "term")
        .agg(F.count("term").alias("cnt"), F.min("charttime").alias("first"))
    )
    admitted = counts.where("admission_id <> ''")
    years = admitted.groupBy("admission_id").agg(F.year(F.min("first")).alias("year"))
    dated = admitted.join(years, "admission_id").select("term", "year", "cnt").unionByName(
        counts.where("admission_id = ''").select("term", F.col("own_year").alias("year"), "cnt")
    )
    by_year = materialize(dated.where("term IS NOT NULL").groupBy("term", "year").agg(F.sum("cnt").alias("cnt")))
    # One row for each calendar year.
    sizes = by_year.groupBy("year").agg(F.sum("cnt").alias("n")).orderBy("year").collect()
    total = sum(r.n for r in sizes)
    exact = lambda c: c.cast("decimal(18,0)")
    year_sizes = F.array(*[F.struct(F.lit(r.year).alias("year"), F.lit(r.n).cast("long").alias("n")) for r in sizes])
    if not sizes:
        year_sizes = year_sizes.cast("array<struct<year:int,n:bigint>>")

    def gap(y):
        """The year's occurrences less those at a constant share, times ``total``."""
        own = F.coalesce(F.col("own")[y["year"]], F.lit(0))
        above = exact(own) * exact(F.lit(total)) - exact(y["n"]) * exact(F.col("occurrences"))
        return F.struct(above.alias("above"), y["year"].alias("year"), (own / y["n"]).alias("share"))

    terms = by_year.groupBy("term").agg(
        F.sum("cnt").alias("occurrences"), F.map_from_entries(F.collect_list(F.struct("year", "cnt"))).alias("own")
    )
    gaps = terms.select("term", "occurrences", F.transform(year_sizes, gap).alias("gaps"))
    low = F.array_min("gaps")
    high = F.array_min(F.transform("gaps", lambda g: F.struct((-g["above"]).alias("below"), g["year"].alias("year"), g["share"].alias("share"))))
    apart = F.aggregate("gaps", F.lit(0.0), lambda s, g: s + F.abs(g["above"]).cast("double"))
    return gaps.select(
        "term",
        "occurrences",
        (apart / float(total or 1) / float(total or 1)).alias("drift"),
        high["year"].alias("high_year"),
        high["share"].alias("high_share"),
        low["year"].alias("low_year"),
        low["share"].alias("low_share"),
    )
