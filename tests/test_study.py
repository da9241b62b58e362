"""Study jobs against expected-result SQL and their own invariants."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from cohortml.operators import features, sampling
from cohortml.operators.cohort import cohort
from cohortml.operators.linear import fit_linear
from cohortml.plans import cohort_jobs, study
from cohortml.plans import study_sql as sql
from cohortml.sources.tables import raw_stays
from tests.conftest import assert_same, duckdb_rows


def test_cohort_labeled_vectors(spark, sf01):
    assert_same(cohort_jobs.cohort_labeled_vectors(spark, sf01), duckdb_rows(sf01, sql.COHORT_LABELED_VECTORS_SQL))


def test_split_sizes(spark, sf01):
    assert_same(study.split_sizes(spark, sf01), duckdb_rows(sf01, sql.SPLIT_SIZES_SQL))


def test_linear_model_report(spark, sf01):
    assert_same(study.linear_model_report(spark, sf01), duckdb_rows(sf01, sql.LINEAR_MODEL_REPORT_SQL), digits=5)


def test_imputed_score_report(spark, sf01):
    assert_same(study.imputed_score_report(spark, sf01), duckdb_rows(sf01, sql.IMPUTED_SCORE_REPORT_SQL), digits=5)


def test_mortality_report_has_six_rows_and_matches_linear_areas(spark, sf001):
    report = {(r["regime"], r["model"]): r for r in study.mortality_model_report(spark, sf001).collect()}
    assert set(report) == {(r, m) for r in ("imbalanced", "balanced") for m in ("svm", "logistic", "forest")}
    for r in report.values():
        for v in (r["auroc"], r["aupr"]):
            assert v is None or 0.0 <= v <= 1.0
    linear = {(r["regime"], r["model"]): r for r in study.linear_model_report(spark, sf001).collect()}
    for key, r in linear.items():
        assert report[key]["auroc"] == pytest.approx(r["auroc"])
        assert report[key]["aupr"] == pytest.approx(r["aupr"])


def test_leak_free_report_scales_on_training_rows(spark, sf001):
    rows = study.leak_free_linear_report(spark, sf001).where("regime = 'imbalanced'").collect()
    vectors = sampling.train_test_split(features.cohort_vectors(cohort(raw_stays(spark, sf001))))
    train = vectors.where("part = 'train'").select("patient_id", "label", "features").toPandas()
    x = np.array(train["features"].tolist())
    train["features"] = list(((x - x.mean(0)) / x.std(0, ddof=1)).tolist())
    weights = fit_linear(spark.createDataFrame(train), size=8)
    assert len(rows) == 2
    for r in rows:
        assert r["weights"] == pytest.approx(list(weights[(None, r["model"])]), abs=1e-6)


def test_experiments_match_the_linear_report(spark, sf001):
    linear = {(r["regime"], r["model"]): r for r in study.linear_model_report(spark, sf001, iterations=5).collect()}
    for job in (study.experiment_imbalanced, study.experiment_balanced):
        rows = [r for r in job(spark, sf001, iterations=5, trees=3).collect() if r["model"] != "forest"]
        assert len(rows) == 2
        for r in rows:
            want = linear[(r["regime"], r["model"])]
            assert (r["auroc"], r["aupr"]) == pytest.approx((want["auroc"], want["aupr"]))


def test_feature_importance_sums_to_one_per_regime(spark, sf001):
    rows = study.cohort_feature_importance(spark, sf001).collect()
    for regime in ("imbalanced", "balanced"):
        values = [r["importance"] for r in rows if r["regime"] == regime]
        assert len(values) == 8
        assert all(v >= 0.0 for v in values)
        assert sum(values) == pytest.approx(1.0)


def _area(scores, labels):
    """Share of (death, survivor) pairs in the right order, ties counting half."""
    dead, alive = scores[labels == 1.0][:, None], scores[labels == 0.0][None, :]
    return ((dead > alive) + 0.5 * (dead == alive)).mean()


def test_cross_validation_trains_on_the_other_folds(spark, sf001):
    rows = features.cohort_vectors(cohort(raw_stays(spark, sf001))).collect()
    x, y = np.array([r.features for r in rows]), np.array([r.label for r in rows])
    fold = np.array([int(3 * int(hashlib.md5(f"11:{r.patient_id}".encode()).hexdigest()[:8], 16) / 2**32) for r in rows])
    areas = {t: [] for t in (2, 5)}
    for f in range(3):
        own = x[fold != f]
        scale = lambda v: (v - own.mean(0)) / own.std(0, ddof=1)
        w = np.zeros(8)
        for t in range(1, 6):
            g = (1 / (1 + np.exp(-scale(own) @ w)) - y[fold != f]) @ scale(own) / len(own)
            w = w - g / np.sqrt(t)
            if t in areas:
                areas[t].append(_area(scale(x[fold == f]) @ w, y[fold == f]))
    got = study.linear_cross_validation(spark, sf001, folds=3, iterations=(2, 5)).collect()
    assert {(r.model, r.iterations) for r in got} == {(m, t) for m in ("svm", "logistic") for t in (2, 5)}
    for r in got:
        if r.model == "logistic":
            known = [a for a in areas[r.iterations] if not np.isnan(a)]
            assert r.folds == len(known)
            assert (r.auroc_mean, r.auroc_std) == pytest.approx((np.mean(known), np.std(known, ddof=1)), abs=1e-6)


def test_forest_sizes_share_the_test_rows(spark, sf001):
    rows = study.forest_size_report(spark, sf001, trees=(1, 4)).collect()
    assert {(r.regime, r.trees) for r in rows} == {(g, t) for g in ("imbalanced", "balanced") for t in (1, 4)}
    sizes = {r.regime: (r.rows, r.deaths) for r in study.split_sizes(spark, sf001).where("part = 'test'").collect()}
    for r in rows:
        assert (r.test_rows, r.test_deaths) == sizes[r.regime]
        assert r.auroc is None or 0.0 <= r.auroc <= 1.0
