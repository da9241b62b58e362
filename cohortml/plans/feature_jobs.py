"""Jobs over long feature tuples (``patient_features``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortml.operators import features as feat
from cohortml.operators.cohort import cohort
from cohortml.functions.encoding import outcome_label
from cohortml.sources.tables import raw_stays, read_table


def _tuples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "patient_features").select("patient_id", "feature", "value")


def feature_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct feature names with their 0-based code-point-order position."""
    return feat.feature_dictionary(_tuples(spark, tables_dir))


def assemble_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One dense, unscaled vector per patient, 0.0 where a feature is absent."""
    return feat.assemble_vectors(_tuples(spark, tables_dir))


def scaler_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean and sample standard deviation of every vector position."""
    tuples = _tuples(spark, tables_dir)
    names = feat.feature_names(tuples)
    stats = feat.scaler_fit(feat.assemble_vectors(tuples, names), size=len(names))
    return feat.scaler_stats_frame(spark, stats, names)


def scaler_transform(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vectors standardized with statistics fitted on the same vectors."""
    tuples = _tuples(spark, tables_dir)
    names = feat.feature_names(tuples)
    vectors = feat.assemble_vectors(tuples, names)
    return feat.scaler_transform(vectors, feat.scaler_fit(vectors, size=len(names)))


def patient_feature_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Long tuples assembled and standardized into one dense vector per patient."""
    return scaler_transform(spark, tables_dir)


def join_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cohort outcome labels joined to the assembled vectors of ``patient_features``."""
    labels = cohort(raw_stays(spark, tables_dir)).select(
        "patient_id", outcome_label("expire_flag").alias("label")
    )
    vectors = feat.assemble_vectors(_tuples(spark, tables_dir))
    return feat.join_labels(labels, vectors).select("patient_id", "label", "features")


__all__ = [
    "assemble_vectors",
    "feature_dictionary",
    "join_labels",
    "patient_feature_vectors",
    "scaler_fit",
    "scaler_transform",
]
