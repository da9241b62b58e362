"""Early notes as model input, alone and beside the severity scores.

Early notes of a cohort patient are those charted at most ``EARLY_HOURS`` after the
admission of the cohort stay, so that their text cannot tell the outcome.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.operators import features as feat
from cohortml.operators import text
from cohortml.operators.cleaning import typed_notes
from cohortml.operators.cohort import cohort
from cohortml.operators.linear import ITERATIONS, LOGISTIC, SVM
from cohortml.operators.metrics import curve_areas
from cohortml.operators.sampling import train_test_split
from cohortml.operators.sparse_linear import SparseModel, fit_sparse, margins
from cohortml.plans._io import write_table
from cohortml.plans.note_jobs import EARLY_HOURS
from cohortml.session import materialize
from cohortml.sources.tables import raw_notes, raw_stays

SCORES = len(feat.FEATURE_NAMES)


@dataclass(frozen=True)
class EarlyTerms:
    """Cohort patients and the terms of their early notes, over the vocabulary of all notes."""

    patients: DataFrame  # patient_id, label, features (unscaled), until
    counts: DataFrame  # patient_id, term, cnt
    index: DataFrame  # term, term_index, occurrences, documents
    documents: int  # notes with a term


def early_terms(spark: SparkSession, tables_dir: str) -> EarlyTerms:
    """Count the terms of early notes; fails on an unreadable age, stay time or kept chart time."""
    until = (F.col("intime") + F.make_dt_interval(hours=F.lit(EARLY_HOURS))).alias("until")
    stays = cohort(raw_stays(spark, tables_dir))
    patients = materialize(feat.cohort_vectors(stays, until))
    # The filter reads every note's chart time, also where there is no term to count.
    notes = typed_notes(raw_notes(spark, tables_dir)).where(F.col("charttime").isNotNull())
    # Notes meet the patients without their text and before they become terms, so a patient
    # with very many notes fills no task. A note whose copies differ goes by the copy that is kept.
    copy = F.struct("patient_id", "charttime")
    early = notes.select("note_id", "patient_id", "charttime").join(patients, "patient_id").where("charttime <= until")
    early = early.groupBy("note_id").agg(F.collect_set(copy).alias("early"))
    # One row per note is already dealt by note id, so only the early ids are shuffled here.
    docs = text.distinct_notes(notes).join(early, "note_id", "left").select(
        F.col("note_id").alias("doc_id"), "patient_id", "text", F.coalesce(F.array_contains("early", copy), F.lit(False)).alias("early")
    )
    doc_terms = materialize(text.document_term_counts(docs, ("patient_id", "early")))
    counts = text.spread(doc_terms.where("early"), doc_terms.count(), "patient_id", "term")
    counts = counts.groupBy("patient_id", "term").agg(F.sum("cnt").cast("double").alias("cnt"))
    index = text.term_index(text.term_frequencies(doc_terms))
    _, documents = text.vocabulary_stats(doc_terms)
    return EarlyTerms(patients, materialize(counts), index, documents)


def _scaled_to_one(values: str):
    """An array's values divided by their length as a vector; zeros stay zeros."""
    length = F.sqrt(F.aggregate(values, F.lit(0.0), lambda s, v: s + v * v))
    return F.when(length > 0.0, F.transform(values, lambda v: v / length)).otherwise(F.col(values))


def patient_text_vectors(early: EarlyTerms) -> DataFrame:
    """``(patient_id, label, indices, values)`` of patients with a term in an early note.

    Positions 0 to 7 hold the standardized features, position 8 + ``term_index`` the
    term's count times its inverse document frequency, with the text part scaled to
    length 1.
    """
    weighted = text.join_terms(early.counts, early.index.withColumn("idf", text.idf(early.documents)))
    weighted = weighted.select("patient_id", (F.col("term_index") + SCORES).alias("term_index"), (F.col("cnt") * F.col("idf")).alias("cnt"))
    notes = text.sparse_vectors(weighted, "patient_id", 0, rows=early.counts.count()).withColumn("values", _scaled_to_one("values"))
    scaled = feat.scaler_transform(early.patients, feat.scaler_fit(early.patients, size=SCORES))
    places = F.array(*[F.lit(i) for i in range(SCORES)])
    return scaled.join(notes, "patient_id").select(
        "patient_id", "label", F.concat(places, "indices").alias("indices"), F.concat("features", "values").alias("values")
    )


def note_mortality_report(
    spark: SparkSession, tables_dir: str, output: str | None = None, iterations: int = ITERATIONS
) -> DataFrame:
    """Held-out AUROC and AUPR of linear models on scores, early notes, and both (6 rows).

    ``(features, model, patients, deaths, auroc, aupr)``, written as a table. All six
    models train in one descent on the study's split by patient.
    """
    early = early_terms(spark, tables_dir)
    rows = materialize(train_test_split(patient_text_vectors(early)))
    patients, deaths = rows.agg(F.count(F.lit(1)), F.count_if(F.col("label") == 1.0)).first()
    size = SCORES + early.index.count()
    seen = {"scores": (0, SCORES), "notes": (SCORES, size), "both": (0, size)}
    models = {(name, m.kind): SparseModel(m, *part) for name, part in seen.items() for m in (SVM, LOGISTIC)}
    weights = fit_sparse(rows.where("part = 'train'"), list(models.values()), size, iterations)
    test = rows.where("part = 'test'")
    scored = []
    for j, (name, kind) in enumerate(models):
        margin = F.col("margins")[j]
        score = margin if kind == SVM.kind else 1.0 / (1.0 + F.exp(-margin))
        # Sums in another order differ in the last digits; rounded, equal scores tie.
        scored.append(F.struct(F.lit(name).alias("features"), F.lit(kind).alias("model"), F.round(score, 9).alias("score")))
    scores = margins(test, weights, len(models)).join(test.select("patient_id", "label"), "patient_id")
    scores = scores.select("label", F.explode(F.array(*scored)).alias("s")).select("s.*", "label")
    frame = spark.createDataFrame([(*m, patients, deaths) for m in models], "features string, model string, patients long, deaths long")
    report = frame.join(curve_areas(scores, by=("features", "model")), ["features", "model"], "left")
    return write_table(spark, report, "note_mortality_report", output)


def combined_patient_vectors(
    spark: SparkSession, tables_dir: str, output: str | None = None, statistics: str | None = None
) -> DataFrame:
    """One standardized sparse vector per cohort patient: eight features and all early terms.

    Position 8 + ``term_index`` counts the term in the patient's early notes. Every
    position is standardized over all patients, zeros included. A vector lists only
    positions whose unscaled value is not 0; what the others hold is the same for
    everyone and stands as ``zero`` in the table of ``position``, ``mean``, ``std`` and
    ``zero`` written to ``statistics``. No plan grows with the number of positions.
    """
    early = early_terms(spark, tables_dir)
    terms = text.join_terms(early.counts, early.index)
    scores = early.patients.select("patient_id", F.posexplode("features").alias("position", "x")).where("x <> 0")
    entries = materialize(scores.unionByName(terms.select("patient_id", (F.col("term_index") + SCORES).alias("position"), F.col("cnt").alias("x"))))
    positions = spark.range(SCORES + early.index.count()).select(F.col("id").cast("int").alias("position"))
    stats = write_table(spark, feat.sparse_moments(entries, positions, early.patients.count()), "vector_statistics", statistics)
    scaled = text.join_terms(entries, stats, "position", "filled").select(
        "patient_id", F.col("position").alias("term_index"), feat.standard_score(F.col("x")).alias("v")
    )
    vectors = text.sparse_vectors(scaled, "patient_id", positions.count(), value="v", rows=entries.count())
    none = lambda kind: F.array().cast(f"array<{kind}>")
    whole = early.patients.join(vectors, "patient_id", "left").select(
        "patient_id",
        "label",
        F.lit(positions.count()).cast("int").alias("size"),
        F.coalesce("indices", none("int")).alias("indices"),
        F.coalesce("values", none("double")).alias("values"),
    )
    return write_table(spark, whole, "combined_patient_vectors", output)
