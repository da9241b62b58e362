"""Streaming jobs equal their batch counterparts whatever the batch cut, and after a restart."""

from __future__ import annotations

import math
import os
import tempfile
import time

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortml.operators.cleaning import filter_scored_stays, typed_stays
from cohortml.operators.cohort import cohort
from cohortml.operators.features import cohort_vectors, scaler_transform
from cohortml.operators.risk import death_risk, fit_risk_model, load_risk_model, save_risk_model
from cohortml.plans import cohort_jobs
from cohortml.sources.tables import raw_stays
from cohortml.streaming import jobs
from cohortml.streaming.merge import merge_delivery, read_cohort
from tests.conftest import assert_same, rows_of


def _split(table_path: str, parts: int) -> list:
    table = pq.read_table(table_path)
    size = -(-table.num_rows // parts)
    return [table.slice(i * size, size) for i in range(parts)]


def _write_chunks(folder: str, chunks, start: int = 0) -> None:
    for i, chunk in enumerate(chunks, start):
        pq.write_table(chunk, os.path.join(folder, f"part-{i:03d}.parquet"))
        time.sleep(0.02)


def test_note_term_counts_equal_batch_after_restart(spark, sf001):
    chunks = _split(os.path.join(sf001, "note_events.parquet"), 4)
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_chunks(src, chunks[:2])
    ckpt, table = os.path.join(out, "ckpt"), os.path.join(out, "table")
    jobs.stream_note_term_counts(spark, src, table, ckpt, max_files_per_trigger=1)
    _write_chunks(src, chunks[2:], start=2)
    streamed = jobs.stream_note_term_counts(spark, src, table, ckpt, max_files_per_trigger=1)
    from cohortml.operators import text
    from cohortml.sources.tables import raw_notes

    docs = text.note_documents(raw_notes(spark, sf001))
    batch = text.term_frequencies(text.document_term_counts(docs))
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_notes_typed_exactly_once_across_restart(spark, sf001):
    chunks = _split(os.path.join(sf001, "note_events.parquet"), 3)
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_chunks(src, chunks[:1])
    ckpt, table = os.path.join(out, "ckpt"), os.path.join(out, "table")
    jobs.stream_notes_typed(spark, src, table, ckpt)
    jobs.stream_notes_typed(spark, src, table, ckpt)
    _write_chunks(src, chunks[1:], start=1)
    streamed = jobs.stream_notes_typed(spark, src, table, ckpt, max_files_per_trigger=1)
    batch = cohort_jobs.notes_typed_ingest(spark, sf001)
    assert rows_of(streamed.collect()) == rows_of(batch.collect())


def test_latest_scored_stay_stream_equals_batch_cohort(spark, sf001):
    # Reversed file order delivers later stays first, so late rows must not win.
    chunks = list(reversed(_split(os.path.join(sf001, "icu_stays.parquet"), 5)))
    src = tempfile.mkdtemp()
    _write_chunks(src, chunks)
    streamed = jobs.stream_latest_scored_stay(spark, src, max_files_per_trigger=2)
    batch = cohort(raw_stays(spark, sf001))
    assert rows_of(streamed.collect()) == rows_of(batch.select(*streamed.columns).collect())


def test_cohort_counts_stream_equals_batch(spark, sf001):
    stays, notes = tempfile.mkdtemp(), tempfile.mkdtemp()
    _write_chunks(stays, _split(os.path.join(sf001, "icu_stays.parquet"), 3))
    _write_chunks(notes, _split(os.path.join(sf001, "note_events.parquet"), 3))
    out = tempfile.mkdtemp()
    table, ckpt = os.path.join(out, "table"), os.path.join(out, "ckpt")
    expected = cohort_jobs.cohort_counts(spark, sf001).collect()
    for runs in (1, 2):
        assert_same(jobs.stream_cohort_counts(spark, stays, notes, table, ckpt, max_files_per_trigger=1), expected)
        assert spark.read.parquet(f"{table}/counts").count() == runs


def test_merging_deliveries_equals_batch_cohort_and_repeats_are_harmless(spark, sf001):
    raw = raw_stays(spark, sf001)
    parts = raw.randomSplit([0.3, 0.3, 0.4], seed=3)
    table = os.path.join(tempfile.mkdtemp(), "cohort")
    for part in parts:
        merge_delivery(spark, table, part)
    once = rows_of(read_cohort(spark, table).collect())
    merge_delivery(spark, table, parts[1])
    assert rows_of(read_cohort(spark, table).collect()) == once
    batch = cohort(raw)
    assert once == rows_of(batch.collect())


def test_merge_rewrites_only_the_patients_buckets(spark, sf001):
    raw = raw_stays(spark, sf001)
    table = os.path.join(tempfile.mkdtemp(), "cohort")
    before = rows_of(merge_delivery(spark, table, raw, buckets=4).collect())
    folders = set(os.listdir(table))
    patient = cohort(raw).first().patient_id
    assert rows_of(merge_delivery(spark, table, raw.where(raw.subject_id == patient)).collect()) == before
    (new,) = set(os.listdir(table)) - folders
    assert sum(name.startswith("bucket=") for name in os.listdir(os.path.join(table, new))) == 1


def test_risk_stream_scores_every_stay_once(spark, sf001):
    raw = raw_stays(spark, sf001)
    model = fit_risk_model(cohort(raw), iterations=3)
    out = tempfile.mkdtemp()
    path, table, ckpt = (os.path.join(out, name) for name in ("model", "table", "ckpt"))
    save_risk_model(spark, model, path)
    assert load_risk_model(spark, path) == model
    chunks = _split(os.path.join(sf001, "icu_stays.parquet"), 4)
    src = tempfile.mkdtemp()
    _write_chunks(src, chunks[:2])
    jobs.stream_mortality_risk(spark, src, path, table, ckpt, max_files_per_trigger=1)
    # After a restart, an old delivery comes again beside the new ones.
    _write_chunks(src, [chunks[0], *chunks[2:]], start=2)
    streamed = jobs.stream_mortality_risk(spark, src, path, table, ckpt)
    batch = death_risk(filter_scored_stays(typed_stays(raw)), model).distinct()
    assert rows_of(streamed.collect()) == rows_of(batch.collect())
    x = {r.patient_id: r for r in scaler_transform(cohort_vectors(cohort(raw)), model.scaling).collect()}
    latest = {r.stay_id: r.patient_id for r in cohort(raw).collect()}
    for r in batch.where(batch.stay_id.isin(list(latest)[:20])).collect():
        margin = sum(a * b for a, b in zip(x[latest[r.stay_id]].features, model.weights))
        assert abs(r.risk - 1 / (1 + math.exp(-margin))) < 1e-9


def test_risk_stream_stops_on_an_unreadable_age(spark, sf001):
    raw = raw_stays(spark, sf001)
    out = tempfile.mkdtemp()
    save_risk_model(spark, fit_risk_model(cohort(raw), iterations=1), f"{out}/model")
    raw.limit(5).withColumn("icustay_admit_age", F.lit("unknown")).write.parquet(f"{out}/stays")
    with pytest.raises(Exception, match="icustay_admit_age"):
        jobs.stream_mortality_risk(spark, f"{out}/stays", f"{out}/model").collect()


def test_folding_keeps_tables_whole_and_small(spark, sf001, monkeypatch):
    chunks = _split(os.path.join(sf001, "icu_stays.parquet"), 5)
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    ckpt, path = os.path.join(out, "ckpt"), os.path.join(out, "table")
    _write_chunks(src, chunks[:3])
    jobs.stream_latest_scored_stay(spark, src, path, ckpt, max_files_per_trigger=1, fold_every=2)
    table = jobs.cohort_table(spark, path)
    before = rows_of(table.read().collect())
    assert table.stored_rows().count() == len(before)
    table.fold(2)  # again: nothing changes
    assert rows_of(table.read().collect()) == before

    # The next fold stops after its base is written; the stream goes on without it.
    with monkeypatch.context() as m:
        m.setattr("cohortml.streaming.changes.ChangeTable.fold", lambda self, last: None)
        _write_chunks(src, chunks[3:4], start=3)
        jobs.stream_latest_scored_stay(spark, src, path, ckpt, fold_every=1)
    table.read().write.parquet(f"{path}/bases/unfinished")
    assert table.stored_rows().count() > table.read().count()
    _write_chunks(src, chunks[4:], start=4)
    streamed = jobs.stream_latest_scored_stay(spark, src, path, ckpt)
    expected = rows_of(cohort(raw_stays(spark, sf001)).select(*streamed.columns).collect())
    assert rows_of(streamed.collect()) == expected
    table.fold(4)
    assert table.stored_rows().count() == len(expected)
    assert rows_of(table.read().select(*streamed.columns).collect()) == expected


def test_late_batch_of_an_earlier_fold_counts(spark):
    table = jobs.term_count_table(spark, os.path.join(tempfile.mkdtemp(), "t"))
    write = table.writer()
    rows = lambda n: spark.createDataFrame([("a", n, 1), (f"b{n}", n, 1)], "term string, occurrences long, documents long")
    assert table.read().collect() == []
    for i in range(3):
        write(rows(i + 1), i)
    table.fold(1)  # batch 2 was written beside the folded ones
    assert {r.term: r.occurrences for r in table.read().collect()} == {"a": 3, "b1": 1, "b2": 2, "b3": 3}
    write(rows(4), 3)
    write(rows(4), 3)  # retried
    table.fold(3)
    write(rows(5), 4)
    assert {r.term: r.occurrences for r in table.read().collect()} == {"a": 5, **{f"b{n}": n for n in range(1, 6)}}


def test_a_folded_table_is_read_without_merging_it_again(spark):
    table = jobs.term_count_table(spark, os.path.join(tempfile.mkdtemp(), "t"))
    write = table.writer(fold_every=2)
    merges = lambda: "Aggregate" in table.read()._jdf.queryExecution().optimizedPlan().toString()
    for i in range(4):
        write(spark.createDataFrame([("a", i, 1), (None, i, 1), (f"b{i}", i, 1)], "term string, occurrences long, documents long"), i)
        assert merges() == (i % 2 == 0)
        assert {r.term: r.occurrences for r in table.read().collect()} == {"a": i, None: i, **{f"b{n}": n for n in range(i + 1)}}
    assert table.read().columns == ["term", "occurrences", "documents"]
