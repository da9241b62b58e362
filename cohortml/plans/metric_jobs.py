"""Jobs over scored examples (``model_scores``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortml.operators import metrics
from cohortml.sources.tables import read_table


def _scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_scores").select("run_id", "score", "label")


def area_under_roc(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUROC of each model run, tied scores as one point."""
    return metrics.curve_areas(_scores(spark, tables_dir)).select("run_id", "auroc")


def area_under_pr(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact AUPR of each model run, starting at recall 0, precision 1."""
    return metrics.curve_areas(_scores(spark, tables_dir)).select("run_id", "aupr")


def approx_curve_areas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Histogram estimates of AUROC and AUPR per model run."""
    return metrics.approx_curve_areas(_scores(spark, tables_dir))


def operating_points(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths caught and false alarms of each model run at every possible alarm threshold."""
    return metrics.operating_points(_scores(spark, tables_dir))


def score_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per model run and score decile: rows, deaths, mean score and observed death rate."""
    return metrics.score_deciles(_scores(spark, tables_dir))
