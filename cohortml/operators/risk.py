"""A risk model that outlives its training run: fitted, saved, loaded and applied to stays.

Weights only mean something together with the statistics that standardized the
training rows, so both are kept in one small table, a row per feature.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.operators.features import (
    FEATURE_NAMES,
    ScalerStats,
    cohort_vectors,
    scaler_fit,
    scaler_transform,
    stay_features,
)
from cohortml.operators.linear import ITERATIONS, LOGISTIC, fit_linear, linear_score
from cohortml.session import materialize

_SCHEMA = "position int, feature string, mean double, std double, weight double, patients long"


@dataclass(frozen=True)
class RiskModel:
    """Logistic weights over the eight stay features and their standardization."""

    weights: tuple[float, ...]
    scaling: ScalerStats


def fit_risk_model(cohort: DataFrame, iterations: int = ITERATIONS) -> RiskModel:
    """Fit the study's logistic model on every patient of a cohort."""
    vectors = materialize(cohort_vectors(cohort))
    scaling = scaler_fit(vectors, size=len(FEATURE_NAMES))
    weights = fit_linear(scaler_transform(vectors, scaling), [LOGISTIC], len(FEATURE_NAMES), iterations)
    return RiskModel(tuple(weights[None, LOGISTIC.kind]), scaling)


def save_risk_model(spark: SparkSession, model: RiskModel, path: str) -> None:
    """Write the model as a new table at ``path``."""
    scaling = model.scaling.to_rows(FEATURE_NAMES)
    rows = [(*r, w, model.scaling.count) for r, w in zip(scaling, model.weights)]
    spark.createDataFrame(rows, _SCHEMA).coalesce(1).write.parquet(path)


def load_risk_model(spark: SparkSession, path: str) -> RiskModel:
    """Read a saved model; fails if its features are not the ones that stays have."""
    rows = spark.read.schema(_SCHEMA).parquet(path).orderBy("position").collect()
    if tuple(r.feature for r in rows) != FEATURE_NAMES:
        raise ValueError(f"the model at {path} has other features than {', '.join(FEATURE_NAMES)}")
    scaling = ScalerStats(tuple(r["mean"] for r in rows), tuple(r["std"] for r in rows), rows[0].patients)
    return RiskModel(tuple(r.weight for r in rows), scaling)


def death_risk(stays: DataFrame, model: RiskModel) -> DataFrame:
    """``(stay_id, patient_id, risk)`` of typed stays, batch or streaming."""
    vectors = stays.select("stay_id", "patient_id", stay_features().alias("features"))
    risk: Column = linear_score(LOGISTIC, model.weights)
    return scaler_transform(vectors, model.scaling).select("stay_id", "patient_id", risk.alias("risk"))
