"""Feature, example, model and metric jobs against their expected-result SQL."""

from __future__ import annotations

import pytest

from cohortml.plans import example_jobs as ex
from cohortml.plans import example_sql as sql
from cohortml.plans import feature_jobs as fj
from cohortml.plans import metric_jobs as mj
from tests.conftest import assert_same, duckdb_rows

CASES = [
    ("feature_dictionary", fj.feature_dictionary, sql.FEATURE_DICTIONARY_SQL),
    ("assemble_vectors", fj.assemble_vectors, sql.ASSEMBLE_VECTORS_SQL),
    ("scaler_fit", fj.scaler_fit, sql.SCALER_FIT_SQL),
    ("scaler_transform", fj.scaler_transform, sql.SCALER_TRANSFORM_SQL),
    ("patient_feature_vectors", fj.patient_feature_vectors, sql.PATIENT_FEATURE_VECTORS_SQL),
    ("join_labels", fj.join_labels, sql.JOIN_LABELS_SQL),
    ("class_counts", ex.class_counts, sql.CLASS_COUNTS_SQL),
    ("filter_by_class", ex.filter_by_class, sql.FILTER_BY_CLASS_SQL),
    ("train_test_split", ex.train_test_split, sql.TRAIN_TEST_SPLIT_SQL),
    ("sample_with_replacement", ex.sample_with_replacement, sql.SAMPLE_WITH_REPLACEMENT_SQL),
    ("balance_classes", ex.balance_classes, sql.BALANCE_CLASSES_SQL),
    ("balanced_train_test_split", ex.balanced_train_test_split, sql.BALANCED_TRAIN_TEST_SPLIT_SQL),
    ("svm_train", ex.svm_train, sql.SVM_TRAIN_SQL),
    ("logistic_train", ex.logistic_train, sql.LOGISTIC_TRAIN_SQL),
    ("svm_score", ex.svm_score, sql.SVM_SCORE_SQL),
    ("logistic_score", ex.logistic_score, sql.LOGISTIC_SCORE_SQL),
    ("area_under_roc", mj.area_under_roc, sql.AREA_UNDER_ROC_SQL),
    ("area_under_pr", mj.area_under_pr, sql.AREA_UNDER_PR_SQL),
    ("score_calibration", mj.score_calibration, sql.SCORE_CALIBRATION_SQL),
    ("operating_points", mj.operating_points, sql.OPERATING_POINTS_SQL),
]


@pytest.mark.parametrize("name,job,query", CASES, ids=[c[0] for c in CASES])
def test_job_matches_expected_sql(spark, sf01, name, job, query):
    assert_same(job(spark, sf01), duckdb_rows(sf01, query), digits=5)
