"""Approximate jobs stay within their stated error of the exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cohortml.operators import metrics
from cohortml.plans import cohort_jobs, metric_jobs
from tests.conftest import duckdb_rows


def test_approx_areas_within_two_percent_on_continuous_scores(spark):
    # Made-up scores: a noisy continuous function of the label, many near-ties.
    df = spark.range(0, 20000).select(
        F.lit("r").alias("run_id"),
        ((F.col("id") % 7 == 0).cast("double")).alias("label"),
        F.col("id"),
    ).withColumn("score", F.col("label") * 0.3 + F.rand(5) + F.lit(1e-9) * F.col("id"))
    exact = metrics.curve_areas(df).collect()[0]
    approx = metrics.approx_curve_areas(df).collect()[0]
    assert approx["auroc"] == pytest.approx(exact["auroc"], rel=0.02)
    assert approx["aupr"] == pytest.approx(exact["aupr"], rel=0.02)


def test_approx_curve_areas_on_model_scores(spark, sf01):
    exact = {r["run_id"]: r for r in metrics.curve_areas(spark.read.parquet(f"{sf01}/model_scores.parquet")).collect()}
    for r in metric_jobs.approx_curve_areas(spark, sf01).collect():
        assert r["auroc"] == pytest.approx(exact[r["run_id"]]["auroc"], rel=0.02)
        assert r["aupr"] == pytest.approx(exact[r["run_id"]]["aupr"], rel=0.02)


def test_approx_distinct_patients_within_five_percent(spark, sf01):
    got = cohort_jobs.approx_distinct_patients(spark, sf01).collect()[0]
    notes = duckdb_rows(
        sf01, "SELECT count(DISTINCT subject_id) FROM note_events WHERE text IS NOT NULL AND text <> ''"
    )[0][0]
    score_ok = (
        "regexp_matches(trim(coalesce({c}, '')), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$') "
        "AND CAST(trim({c}) AS DOUBLE) <> -999999"
    )
    stays = duckdb_rows(
        sf01,
        f"SELECT count(DISTINCT coalesce(subject_id, '')) FROM icu_stays WHERE {score_ok.format(c='sapsi_first')} "
        f"AND {score_ok.format(c='sofa_first')}",
    )[0][0]
    assert got["note_patients"] == pytest.approx(notes, rel=0.05)
    assert got["stay_patients"] == pytest.approx(stays, rel=0.05)


@pytest.mark.parametrize("scale", ["1 - 0.00001 * s", "1000 + 0.001 * s", "pow(10, 30 * s - 15)", "-pow(10, 8 * s)"])
def test_approx_areas_at_any_scale(spark, scale):
    made_up = spark.range(20000).select(F.lit("r").alias("run_id"), (F.col("id") % 7 == 0).cast("double").alias("label"), F.rand(5).alias("u"))
    df = made_up.withColumn("s", F.col("label") * 0.3 + F.col("u")).withColumn("score", F.expr(scale))
    exact, approx = metrics.curve_areas(df).first(), metrics.approx_curve_areas(df).first()
    assert approx["auroc"] == pytest.approx(exact["auroc"], rel=0.02)
    assert approx["aupr"] == pytest.approx(exact["aupr"], rel=0.02)
