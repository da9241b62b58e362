"""Jobs over labelled examples (``labeled_points``): classes, splits, draws, models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.operators import forest as rf
from cohortml.operators import sampling
from cohortml.operators.linear import LOGISTIC, SVM, fit_linear, score_linear, weights_frame
from cohortml.sources.tables import read_table


def _examples(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labeled_points").select("patient_id", "label", "features")


def _vector_size(examples: DataFrame) -> int:
    first = examples.select(F.size("features").alias("n")).head(1)
    return int(first[0]["n"]) if first else 0


def _train_test(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    tagged = sampling.train_test_split(_examples(spark, tables_dir))
    train = tagged.where(F.col("part") == "train").drop("part")
    test = tagged.where(F.col("part") == "test").drop("part")
    return train, test


def class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Examples per label value."""
    return sampling.class_counts(_examples(spark, tables_dir))


def filter_by_class(spark: SparkSession, tables_dir: str, value: float = 1.0) -> DataFrame:
    """The examples of one class (deaths by default)."""
    return sampling.filter_by_class(_examples(spark, tables_dir), value)


def train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every example tagged ``train`` or ``test`` by the seeded patient hash."""
    return sampling.train_test_split(_examples(spark, tables_dir))


def sample_with_replacement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As many survivors as deaths, drawn with replacement by seeded hashes."""
    return sampling.sample_with_replacement(_examples(spark, tables_dir))


def balance_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All deaths plus the drawn survivors."""
    return sampling.balance_classes(_examples(spark, tables_dir))


def balanced_train_test_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The balanced set split on ``'<patient_id>:<draw_id>'``."""
    balanced = sampling.balance_classes(_examples(spark, tables_dir))
    return sampling.train_test_split(balanced, key=sampling.draw_key())


def _train_all(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    examples = _examples(spark, tables_dir)
    size = _vector_size(examples)
    weights = fit_linear(examples, models=(model,), size=size)
    return weights_frame(spark, weights[(None, model.kind)])


def svm_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SVM weights after 100 full-batch steps on every example."""
    return _train_all(spark, tables_dir, SVM)


def logistic_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Logistic weights after 100 full-batch steps on every example."""
    return _train_all(spark, tables_dir, LOGISTIC)


def _score_held_out(spark: SparkSession, tables_dir: str, model) -> DataFrame:
    train, test = _train_test(spark, tables_dir)
    size = _vector_size(train)
    weights = fit_linear(train, models=(model,), size=size)[(None, model.kind)]
    return score_linear(test, model, weights)


def svm_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out SVM margins of a model trained on the training part."""
    return _score_held_out(spark, tables_dir, SVM)


def logistic_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out logistic probabilities of a model trained on the training part."""
    return _score_held_out(spark, tables_dir, LOGISTIC)


def forest_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A 500-tree forest fitted on every example, described tree by tree."""
    return rf.tree_summary(spark, rf.train_forest(read_table(spark, tables_dir, "labeled_points")))


def forest_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out majority votes and mean probabilities of a forest trained on the training part."""
    train, test = _train_test(spark, tables_dir)
    model = rf.train_forest(train)
    return rf.score_forest(model, test)
