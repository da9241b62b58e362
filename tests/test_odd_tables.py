"""The small copy of the tables with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cohortml.plans import cohort_jobs, example_jobs, example_sql, feature_jobs, metric_jobs, note_jobs, note_sql
from cohortml.plans import cohort_sql
from tests.conftest import assert_same, duckdb_rows

CASES = [
    (cohort_jobs.latest_stay_job, cohort_sql.LATEST_STAY_SQL),
    (cohort_jobs.score_missing_profile, cohort_sql.SCORE_MISSING_PROFILE_SQL),
    (cohort_jobs.cohort_summary_by_gender, cohort_sql.COHORT_SUMMARY_BY_GENDER_SQL),
    (cohort_jobs.cohort_feature_stats, cohort_sql.COHORT_FEATURE_STATS_SQL),
    (feature_jobs.assemble_vectors, example_sql.ASSEMBLE_VECTORS_SQL),
    (feature_jobs.scaler_fit, example_sql.SCALER_FIT_SQL),
    (example_jobs.balance_classes, example_sql.BALANCE_CLASSES_SQL),
    (metric_jobs.area_under_roc, example_sql.AREA_UNDER_ROC_SQL),
    (metric_jobs.area_under_pr, example_sql.AREA_UNDER_PR_SQL),
    (note_jobs.term_index, note_sql.TERM_INDEX_SQL),
    (note_jobs.patient_note_term_vectors, note_sql.PATIENT_NOTE_TERM_VECTORS_SQL),
]


@pytest.fixture(scope="module")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.mark.parametrize("job,query", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_rows_match_expected_sql(spark, odd, job, query):
    assert_same(job(spark, odd), duckdb_rows(odd, query), digits=5)


def test_kept_note_without_readable_time_fails_naming_the_column(spark, odd):
    with pytest.raises(Exception) as err:
        cohort_jobs.notes_typed_ingest(spark, odd)
    assert "charttime" in str(err.value)
