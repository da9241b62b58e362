"""Sparse training against dense training, and early-note vectors against plain Python."""

from __future__ import annotations

import datetime
import math
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from cohortml.operators.linear import LOGISTIC, SVM, fit_linear
from cohortml.operators.sparse_linear import SparseModel, fit_sparse, margins
from cohortml.plans import cohort_jobs, note_jobs, note_study
from cohortml.session import materialize


@pytest.mark.parametrize("limit", [1 << 24, 0])
def test_sparse_weights_equal_dense_ones(spark, monkeypatch, limit):
    monkeypatch.setattr("cohortml.operators.sparse_linear.MAX_WEIGHTS", limit)
    monkeypatch.setattr("cohortml.operators.sparse_linear.BLOCK", 5)
    rng = np.random.default_rng(2)
    x = np.where(rng.random((60, 12)) < 0.3, rng.normal(0, 1, (60, 12)), 0.0)
    x[0] = 0.0
    rows = [(str(i), float(i % 3 == 0), v.tolist()) for i, v in enumerate(x)]
    dense = spark.createDataFrame(rows, "patient_id string, label double, features array<double>")
    pairs = [(k, y, np.flatnonzero(v).tolist(), [a for a in v if a]) for k, y, v in rows]
    sparse = spark.createDataFrame(pairs, "patient_id string, label double, indices array<int>, values array<double>")
    models = [SparseModel(SVM, 0, 12), SparseModel(LOGISTIC, 0, 12), SparseModel(LOGISTIC, 4, 12)]
    weights = fit_sparse(sparse, models, 12, iterations=4)
    got = np.zeros((3, 12))
    for r in weights.collect():
        got[:, r.position] = r.weights
    whole = fit_linear(dense, size=12, iterations=4)
    assert got[0] == pytest.approx(whole[None, "svm"])
    assert got[1] == pytest.approx(whole[None, "logistic"])
    part = spark.createDataFrame([(k, y, v[4:]) for k, y, v in rows], dense.schema)
    assert got[2] == pytest.approx([0.0] * 4 + fit_linear(part, [LOGISTIC], 8, 4)[None, "logistic"])
    scored = {r.patient_id: r.margins for r in margins(sparse, weights, 3).collect()}
    assert [scored[str(i)] for i in range(60)] == [pytest.approx(m) for m in (x @ got.T).tolist()]


def early_counts(spark, tables_dir):
    """Term counts of every cohort patient's early notes, and of all notes, in plain Python."""
    stays = {r.patient_id: r.intime for r in cohort_jobs.latest_stay_job(spark, tables_dir).collect()}
    notes = {r.note_id: r for r in cohort_jobs.notes_typed_ingest(spark, tables_dir).collect()}
    terms = {i: Counter(re.findall(r"[^\W_]+", r.text.lower())) for i, r in notes.items()}
    early = defaultdict(Counter)
    for i, r in notes.items():
        if r.patient_id in stays and r.charttime <= stays[r.patient_id] + datetime.timedelta(hours=24):
            early[r.patient_id] += terms[i]
    return stays, {p: c for p, c in early.items() if c}, [c for c in terms.values() if c]


def test_text_vectors_and_report(spark, sf001):
    _, early, documents = early_counts(spark, sf001)
    found = note_study.early_terms(spark, sf001)
    places = {r.term: r.term_index + 8 for r in found.index.collect()}
    holders = Counter(t for c in documents for t in c)
    rows = {r.patient_id: r for r in note_study.patient_text_vectors(found).collect()}
    assert rows.keys() == early.keys()
    scores = {r.patient_id: r for r in cohort_jobs.cohort_labeled_vectors(spark, sf001).collect()}
    for patient, counts in early.items():
        want = {places[t]: n * math.log((len(documents) + 1) / (holders[t] + 1)) for t, n in counts.items()}
        length = math.sqrt(sum(v * v for v in want.values())) or 1.0
        r = rows[patient]
        assert r.indices == [*range(8), *sorted(want)]
        assert r["values"] == pytest.approx([*scores[patient].features, *(want[i] / length for i in sorted(want))])
        assert r.label == scores[patient].label
    report = note_study.note_mortality_report(spark, sf001, iterations=3).collect()
    assert len({(r.features, r.model) for r in report}) == 6
    assert {(r.patients, r.deaths) for r in report} == {(len(rows), sum(r.label for r in rows.values()))}


def test_combined_vectors(spark, sf001, tmp_path):
    stays, early, _ = early_counts(spark, sf001)
    places = {r.term: r.term_index + 8 for r in note_jobs.term_index(spark, sf001).collect()}
    patients = sorted(stays)
    x = np.zeros((len(patients), 8 + len(places)))
    for r in cohort_jobs.feature_tuples_job(spark, sf001).collect():
        x[patients.index(r.patient_id), ("age", "gender", "sapadm", "sapmin", "sapmax", "sofaadm", "sofamin", "sofamax").index(r.feature)] = r.value
    for patient, counts in early.items():
        for term, n in counts.items():
            x[patients.index(patient), places[term]] = n
    std = x.std(axis=0, ddof=1)
    scaled = np.where(std > 1e-12, (x - x.mean(axis=0)) / np.where(std > 1e-12, std, 1.0), 0.0)
    side = str(tmp_path / "statistics")
    rows = note_study.combined_patient_vectors(spark, sf001, statistics=side).collect()
    assert sorted(r.patient_id for r in rows) == patients
    for r in rows:
        i = patients.index(r.patient_id)
        assert r.indices == np.flatnonzero(x[i]).tolist() and r.size == x.shape[1]
        assert r["values"] == pytest.approx(scaled[i, r.indices].tolist(), abs=1e-9)
    stats = spark.read.parquet(side).orderBy("position").collect()
    assert [r["mean"] for r in stats] == pytest.approx(x.mean(axis=0).tolist())
    zeros = np.where(std > 1e-12, -x.mean(axis=0) / np.where(std > 1e-12, std, 1.0), 0.0)
    assert [r["zero"] for r in stats] == pytest.approx(zeros.tolist(), abs=1e-9)


def test_terms_of_early_notes_are_picked_without_a_join(spark, sf001, tmp_path, monkeypatch):
    first = cohort_jobs.latest_stay_job(spark, sf001).orderBy("patient_id").first()
    at = lambda hours: (first.intime + datetime.timedelta(hours=hours)).strftime("%Y/%m/%d %H:%M")
    patient, soon, late = first.patient_id, at(2), at(50)
    # Notes made up for the test: repeated, late, without terms, without a cohort patient.
    notes = [(1, patient, soon, "a b a"), (1, patient, soon, "a b a"), (2, patient, soon, "b"), (3, patient, late, "a c"),
             (4, patient, soon, " - "), (5, None, soon, "d"), (6, "nobody", soon, "a"), (7, patient, None, None), (8, patient, late, "e")]
    notes += [(9, patient, soon, "f"), (9, "nobody", soon, "f")]
    rows = [(i, p, None, when, text) for i, p, when, text in notes]
    spark.createDataFrame(rows, "note_id long, subject_id string, hadm_id string, charttime string, text string").write.parquet(f"{tmp_path}/note_events.parquet")
    spark.read.parquet(f"{sf001}/icu_stays.parquet").write.parquet(f"{tmp_path}/icu_stays.parquet")
    plans = []

    def kept(df):
        plans.append(df._jdf.queryExecution().optimizedPlan().toString())
        return materialize(df)

    monkeypatch.setattr(note_study, "materialize", kept)
    found = note_study.early_terms(spark, str(tmp_path))
    got = {(r.patient_id, r.term): r.cnt for r in found.counts.collect()}
    # Of copies that name different patients any one may be kept.
    assert got.pop((patient, "f"), 1.0) == 1.0
    assert got == {(patient, "a"): 2.0, (patient, "b"): 2.0}
    assert {r.term: r.occurrences for r in found.index.collect()} == {"a": 4, "b": 2, "c": 1, "d": 1, "e": 1, "f": 1}
    assert found.documents == 7
    assert "Join" not in plans[-1]
