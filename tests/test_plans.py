"""Physical plan shape of the core jobs: no Python on the hot path, filters and
columns pushed to the scan, partial aggregation before shuffles."""

from __future__ import annotations

import contextlib
import io

from cohortml.operators import text
from cohortml.plans import cohort_jobs
from cohortml.sources.tables import raw_notes


def _plan(df, mode: str = "simple") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode=mode)
    return out.getvalue()


def test_cohort_is_one_shuffle_with_partial_aggregation_and_no_python(spark, sf01):
    plan = _plan(cohort_jobs.latest_stay_job(spark, sf01))
    assert "Python" not in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "partial_max" in plan


def test_profiles_stay_in_the_jvm(spark, sf01):
    for job in (cohort_jobs.cohort_counts, cohort_jobs.cohort_summary_by_gender, cohort_jobs.score_missing_profile):
        assert "Python" not in _plan(job(spark, sf01))


def test_note_terms_push_the_text_filter_and_shuffle_once(spark, sf01):
    docs = text.note_documents(raw_notes(spark, sf01))
    df = text.document_term_counts(docs)
    formatted = _plan(df)
    assert "PushedFilters: [IsNotNull(text), Not(EqualTo(text,))]" in formatted
    assert "ReadSchema: struct<note_id:bigint,text:string>" in formatted
    assert formatted.count("Exchange") == 1
    assert "Python" not in formatted
