"""The streaming jobs run over the tables of one folder, from an empty checkpoint."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortml.operators.cohort import cohort
from cohortml.operators.risk import fit_risk_model, save_risk_model
from cohortml.session import scratch_path
from cohortml.sources.tables import raw_stays, table_path
from cohortml.streaming import jobs


def stream_cohort_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Note, stay and patient counts kept current by streams over both exports."""
    return jobs.stream_cohort_counts(
        spark, table_path(tables_dir, "icu_stays"), table_path(tables_dir, "note_events")
    )


def stream_latest_scored_stay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cohort table maintained from a stream of stays."""
    return jobs.stream_latest_scored_stay(spark, table_path(tables_dir, "icu_stays"))


def stream_note_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term occurrence and document counts maintained from a stream of notes."""
    return jobs.stream_note_term_counts(spark, table_path(tables_dir, "note_events"))


def stream_notes_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed notes appended exactly once from a stream of raw notes."""
    return jobs.stream_notes_typed(spark, table_path(tables_dir, "note_events"))


def stream_mortality_risk(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every stay's risk of death, by a model fitted on the cohort and saved first."""
    model = scratch_path(spark, "risk_model")
    save_risk_model(spark, fit_risk_model(cohort(raw_stays(spark, tables_dir))), model)
    return jobs.stream_mortality_risk(spark, table_path(tables_dir, "icu_stays"), model)
