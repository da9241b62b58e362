"""Cohort and profiling jobs against their expected-result SQL, on generated tables."""

from __future__ import annotations

import pytest

from cohortml.plans import cohort_jobs as jobs
from cohortml.plans import cohort_sql as sql
from tests.conftest import assert_same, duckdb_rows

CASES = [
    ("cohort_counts", jobs.cohort_counts, sql.COHORT_COUNTS_SQL),
    ("cohort_summary_by_gender", jobs.cohort_summary_by_gender, sql.COHORT_SUMMARY_BY_GENDER_SQL),
    ("score_missing_profile", jobs.score_missing_profile, sql.SCORE_MISSING_PROFILE_SQL),
    ("cohort_feature_stats", jobs.cohort_feature_stats, sql.COHORT_FEATURE_STATS_SQL),
    ("severity_score_discrimination", jobs.severity_score_discrimination, sql.SEVERITY_SCORE_DISCRIMINATION_SQL),
    ("filter_scored_stays", jobs.filter_scored_stays_job, sql.FILTER_SCORED_STAYS_SQL),
    ("latest_stay", jobs.latest_stay_job, sql.LATEST_STAY_SQL),
    ("feature_tuples", jobs.feature_tuples_job, sql.FEATURE_TUPLES_SQL),
    ("encode_gender", jobs.encode_gender, sql.ENCODE_GENDER_SQL),
    ("stays_by_admission_year", jobs.stays_by_admission_year, sql.STAYS_BY_ADMISSION_YEAR_SQL),
    ("encode_label", jobs.encode_label, sql.ENCODE_LABEL_SQL),
    ("stays_typed_ingest", jobs.stays_typed_ingest, sql.STAYS_TYPED_INGEST_SQL),
    ("notes_typed_ingest", jobs.notes_typed_ingest, sql.NOTES_TYPED_INGEST_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, sf01, name, job, query):
    assert_same(job(spark, sf01), duckdb_rows(sf01, query))


def test_cohort_size_is_one_row_per_patient(spark, sf01):
    c = jobs.latest_stay_job(spark, sf01)
    assert c.count() == c.select("patient_id").distinct().count()


def test_note_patient_links(spark, sf01):
    assert_same(jobs.note_patient_links(spark, sf01), duckdb_rows(sf01, sql.NOTE_PATIENT_LINKS_SQL))


def test_cohort_stay_length(spark, sf01):
    got = jobs.cohort_stay_length(spark, sf01).drop("approx_median_hours")
    assert_same(got, duckdb_rows(sf01, sql.COHORT_STAY_LENGTH_EXACT_SQL))
    medians = jobs.cohort_stay_length(spark, sf01).collect()
    assert all(r["min_hours"] <= r["approx_median_hours"] <= r["max_hours"] for r in medians)
