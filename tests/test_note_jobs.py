"""Note text jobs against their expected-result SQL, and the tokenizer on hand-made text."""

from __future__ import annotations

import datetime

import pytest

from cohortml.operators import text
from cohortml.plans import note_jobs as nj
from cohortml.plans import note_sql as sql
from cohortml.plans.cohort_jobs import latest_stay_job
from cohortml.session import materialize
from tests.conftest import assert_same, duckdb_rows

CASES = [
    ("tokenize_notes", nj.tokenize_notes, sql.TOKENIZE_NOTES_SQL),
    ("term_index", nj.term_index, sql.TERM_INDEX_SQL),
    ("term_counts", nj.term_counts, sql.TERM_COUNTS_SQL),
    ("vocabulary_size", nj.vocabulary_size, sql.VOCABULARY_SIZE_SQL),
    ("tfidf_weights", nj.tfidf_weights, sql.TFIDF_WEIGHTS_SQL),
    ("note_term_vectors", nj.note_term_vectors, sql.NOTE_TERM_VECTORS_SQL),
    ("note_tfidf_vectors", nj.note_tfidf_vectors, sql.NOTE_TFIDF_VECTORS_SQL),
    ("patient_note_term_vectors", nj.patient_note_term_vectors, sql.PATIENT_NOTE_TERM_VECTORS_SQL),
    ("note_length_by_outcome", nj.note_length_by_outcome, sql.NOTE_LENGTH_BY_OUTCOME_SQL),
    ("mortality_terms", nj.mortality_terms, sql.MORTALITY_TERMS_SQL),
    ("note_vocabulary_drift", nj.note_vocabulary_drift, sql.NOTE_VOCABULARY_DRIFT_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, sf01, name, job, query):
    assert_same(job(spark, sf01), duckdb_rows(sf01, query))


def test_terms_split_on_everything_but_letters_and_digits(spark):
    df = spark.createDataFrame([(1, 'Pain, "ache" 2L\t°C µg–ïx ≥3')], "doc_id long, text string")
    got = [r["term"] for r in text.tokenize(df).orderBy("pos").collect()]
    assert got == ["pain", "ache", "2l", "c", "µg", "ïx", "3"]


def test_notes_without_ids_count_once_per_content(spark, sf001, tmp_path):
    notes = spark.read.parquet(f"{sf001}/note_events.parquet")
    notes.drop("note_id").write.parquet(f"{tmp_path}/note_events.parquet")
    distinct = notes.where("text <> ''").drop("note_id").distinct().count()
    assert nj.tokenize_notes(spark, str(tmp_path)).select("doc_id").distinct().count() <= distinct
    assert nj.vocabulary_size(spark, str(tmp_path)).first().terms == nj.vocabulary_size(spark, sf001).first().terms


def test_notes_csv_keeps_texts_and_names_unreadable_times(spark, tmp_path):
    # Texts made up for the test, with every character that CSV treats specially.
    texts = [' "a", b\r\nc\n\td\\ ', "x\ry", '""', " ", "\\"]
    quoted = "".join('2101/3/4 05:06,"%s",7,,x\n' % t.replace('"', '""') for t in texts)
    path = tmp_path / "notes.csv"
    path.write_bytes(("charttime,text,subject_id,hadm_id,more\n" + quoted + "never,,7,,x\n").encode())
    got = nj.notes_csv_ingest(spark, str(path)).collect()
    assert sorted(r.text for r in got) == sorted(texts)
    assert {(r.patient_id, r.admission_id, str(r.charttime)) for r in got} == {("7", "", "2101-03-04 05:06:00")}
    path.write_text("charttime,text,subject_id,hadm_id\nnever,words,7,\n")
    with pytest.raises(Exception, match="charttime"):
        nj.notes_csv_ingest(spark, str(path))


@pytest.mark.parametrize("job", [nj.mortality_terms, nj.note_vocabulary_drift])
def test_unreadable_chart_time_of_a_note_without_terms_fails(spark, sf001, tmp_path, job):
    spark.read.parquet(f"{sf001}/icu_stays.parquet").write.parquet(f"{tmp_path}/icu_stays.parquet")
    notes = spark.createDataFrame(
        [(1, "1", "5", "2101/01/01 00:00", "pain"), (2, "1", "5", "never", " - ")],
        "note_id long, subject_id string, hadm_id string, charttime string, text string",
    )
    notes.write.parquet(f"{tmp_path}/note_events.parquet")
    with pytest.raises(Exception, match="charttime"):
        job(spark, str(tmp_path)).collect()


def test_tasks_sort_no_more_text_as_notes_grow(spark, monkeypatch):
    monkeypatch.setattr(text, "TASK_BYTES", 1000)
    few, many = (spark.createDataFrame([(i % n, "a b " * 50) for i in range(2 * n)], "doc_id long, text string") for n in (10, 100))
    parts = [text.distinct_notes(df, "doc_id").rdd.getNumPartitions() for df in (few, many)]
    assert parts[1] - parts[0] == 36
    assert text.distinct_notes(many, "doc_id").count() == 100


def test_terms_are_counted_within_their_row(spark):
    notes = {1: "b a B c a b", 2: "x", 3: ". ,", 4: "", 5: "é e É", 6: None}
    df = spark.createDataFrame(list(notes.items()), "doc_id long, text string")
    counts = text.document_term_counts(df)
    assert "Aggregate" not in counts._jdf.queryExecution().executedPlan().toString()
    got = {(r.doc_id, r.term): r.cnt for r in counts.collect()}
    assert got == {(1, "a"): 2, (1, "b"): 3, (1, "c"): 1, (2, "x"): 1, (5, "e"): 1, (5, "é"): 2}


def test_tasks_group_no_more_terms_as_notes_grow(spark, monkeypatch):
    monkeypatch.setattr(text, "TASK_ROWS", 100)
    entries = spark.range(4000).selectExpr("id % 500 AS doc_id", "cast(id AS int) AS term_index", "1d AS cnt")
    vectors = text.sparse_vectors(entries, "doc_id", 4000, rows=4000)
    assert vectors.rdd.getNumPartitions() == 40
    assert vectors.count() == 500


@pytest.mark.parametrize("name,job,query", [c for c in CASES if c[0] in ("tfidf_weights", "patient_note_term_vectors")])
def test_spread_terms_match_expected_sql(spark, sf001, monkeypatch, name, job, query):
    monkeypatch.setattr(text, "TASK_ROWS", 300)
    assert_same(job(spark, sf001), duckdb_rows(sf001, query))


def test_early_terms_are_dealt_to_more_tasks_as_notes_grow(spark, sf001, monkeypatch):
    monkeypatch.setattr(text, "TASK_ROWS", 100)
    parts = []

    def kept(df):
        out = materialize(df)
        parts.append(out.rdd.getNumPartitions())
        return out

    monkeypatch.setattr(nj, "materialize", kept)
    assert_same(nj.mortality_terms(spark, sf001), duckdb_rows(sf001, sql.MORTALITY_TERMS_SQL))
    assert parts[-1] > 100


def test_mortality_terms_of_odd_notes(spark, sf001, tmp_path):
    stay = latest_stay_job(spark, sf001).orderBy("patient_id").first()
    at = lambda hours: (stay.intime + datetime.timedelta(hours=hours)).strftime("%Y/%m/%d %H:%M")
    patient = stay.patient_id
    # Notes made up for the test: one id for different notes, none, no text, terms or patient.
    notes = [(1, patient, at(1), "a A b"), (1, patient, at(1), "a A b"), (1, patient, at(30), "late"), (1, patient, at(1), "c"),
             (None, patient, at(24), "d"), (2, patient, None, None), (3, patient, at(1), "- "), (4, None, at(1), "e"), (5, "nobody", at(1), "f")]
    rows = [(i, p, None, when, words) for i, p, when, words in notes]
    schema = "note_id long, subject_id string, hadm_id string, charttime string, text string"
    spark.read.parquet(f"{sf001}/icu_stays.parquet").write.parquet(f"{tmp_path}/icu_stays.parquet")
    for name, some in (("some", rows), ("none", [])):
        (tmp_path / name).mkdir()
        (tmp_path / name / "icu_stays.parquet").symlink_to(tmp_path / "icu_stays.parquet")
        spark.createDataFrame(some, schema).write.parquet(f"{tmp_path}/{name}/note_events.parquet")
    died = int(stay.expire_flag == "Y")
    got = {r.term: (r.deaths, r.survivors) for r in nj.mortality_terms(spark, f"{tmp_path}/some").collect()}
    assert got == dict.fromkeys("abcd", (died, 1 - died))
    assert nj.mortality_terms(spark, f"{tmp_path}/none").collect() == []
