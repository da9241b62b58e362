"""Ingest that sets bad rows aside, and notes linked to the stay that they follow."""

from __future__ import annotations

from pyspark.sql import functions as F

from cohortml.plans import cohort_jobs
from cohortml.sources.tables import raw_notes, raw_stays
from tests.conftest import assert_same, duckdb_rows, rows_of


def test_bad_rows_are_set_aside_and_others_typed(spark, sf001, tmp_path):
    # Deliberately corrupted: some ages and times of both exports.
    stays, notes = raw_stays(spark, sf001), raw_notes(spark, sf001)
    spoilt = F.col("icustay_id").cast("long") % 50
    stays = stays.withColumn("icustay_admit_age", F.when(spoilt.isin(0, 1), F.lit(" old ")).otherwise(F.col("icustay_admit_age")))
    stays = stays.withColumn("icustay_outtime", F.when(spoilt == 1, F.lit("999999999999-01-01 00:00:00")).otherwise(F.col("icustay_outtime")))
    notes = notes.withColumn("charttime", F.when(F.col("note_id") % 40 == 0, F.lit("yesterday")).otherwise(F.col("charttime")))
    source, out = str(tmp_path / "in"), str(tmp_path / "out")
    stays.write.parquet(f"{source}/icu_stays.parquet")
    notes.write.parquet(f"{source}/note_events.parquet")
    report = {r.source: r for r in cohort_jobs.quarantine_ingest(spark, source, out).collect()}
    for r in report.values():
        assert r.rows_read == r.dropped + r.typed + r.set_aside and r.set_aside > 0
    bad = spark.read.parquet(f"{out}/stays_set_aside")
    assert rows_of(bad.drop("unreadable").collect()) == rows_of(stays.where(spoilt.isin(0, 1)).collect())
    assert {tuple(r.unreadable) for r in bad.collect()} == {("icustay_admit_age",), ("icustay_outtime", "icustay_admit_age")}
    good = cohort_jobs.stays_typed_ingest(spark, sf001).where(~(F.col("stay_id").cast("long") % 50).isin(0, 1))
    assert rows_of(spark.read.parquet(f"{out}/stays_typed").collect()) == rows_of(good.collect())
    good = cohort_jobs.notes_typed_ingest(spark, sf001).where("note_id % 40 <> 0")
    assert rows_of(spark.read.parquet(f"{out}/notes_typed").collect()) == rows_of(good.collect())
    assert report["note_events"].dropped == notes.where("text IS NULL OR text = ''").count()


def test_notes_follow_their_stay(spark, sf001, tmp_path):
    cohort_jobs.stays_typed_ingest(spark, sf001).coalesce(1).write.parquet(str(tmp_path / "s"))
    cohort_jobs.notes_typed_ingest(spark, sf001).coalesce(1).write.parquet(str(tmp_path / "n"))
    expected = duckdb_rows(
        sf001,
        f"""
WITH s AS (SELECT DISTINCT patient_id, stay_id, intime, outtime FROM read_parquet('{tmp_path}/s/*.parquet')),
n AS (SELECT DISTINCT note_id, patient_id, charttime FROM read_parquet('{tmp_path}/n/*.parquet'))
SELECT n.note_id, n.patient_id, s.stay_id, date_diff('second', s.intime, n.charttime) / 3600.0, n.charttime <= s.outtime
FROM n LEFT JOIN s ON s.patient_id = n.patient_id AND s.intime <= n.charttime
QUALIFY row_number() OVER (PARTITION BY n.note_id ORDER BY s.intime DESC NULLS LAST, s.stay_id DESC) = 1
""",
    )
    got = cohort_jobs.notes_by_stay(spark, sf001)
    assert_same(got, expected)
    assert got.where("stay_id IS NULL").count() > 0 and got.where("during_stay").count() > 0
