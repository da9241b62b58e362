"""The study end to end: two regimes, three classifiers, two curve areas.

Cohort vectors are standardized once over the whole cohort. The
``imbalanced`` regime splits them 70/30 by patient hash; the ``balanced``
regime first adds survivors drawn with replacement until the classes are 1:1
and then splits on ``'<patient_id>:<draw_id>'``, so a survivor drawn twice may
sit in both parts. Both choices leak information from the test rows into
training (scaling statistics, repeated survivors); they are kept because they
define the study's reported numbers, and :func:`leak_free_linear_report`
shows the same models without them.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.functions.hashing import unit_interval_hash
from cohortml.functions.vectors import array_dot, literal_array, standardized
from cohortml.operators import features as feat
from cohortml.operators import forest as rf
from cohortml.operators import sampling
from cohortml.operators.cohort import cohort
from cohortml.operators.linear import ITERATIONS, LOGISTIC, SVM, fit_linear, fit_linear_folds, linear_score
from cohortml.operators.metrics import curve_areas
from cohortml.plans._io import write_table
from cohortml.session import materialize
from cohortml.sources.tables import raw_stays

REGIMES = ("imbalanced", "balanced")
LINEAR_MODELS = (SVM, LOGISTIC)
SIZE = len(feat.FEATURE_NAMES)


def _labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The unscaled vectors are written once: the scaler fit, the split, the
    # draw, training and scoring all read them, and a lost executor then
    # recomputes from the written copy, not from raw text.
    return feat.standardized_cohort_vectors(cohort(raw_stays(spark, tables_dir)), keep=materialize)


def study_sets(labeled: DataFrame, regimes=REGIMES) -> DataFrame:
    """The regimes' rows tagged ``regime`` and ``part``.

    Columns: regime, part, patient_id, draw_id, label, features. Imbalanced
    rows have draw_id NULL.
    """
    parts = []
    imbalanced = sampling.train_test_split(labeled).select(
        F.lit("imbalanced").alias("regime"),
        "part",
        "patient_id",
        F.lit(None).cast("bigint").alias("draw_id"),
        "label",
        "features",
    )
    if "imbalanced" in regimes:
        parts.append(imbalanced)
    if "balanced" in regimes:
        balanced = sampling.train_test_split(
            sampling.balance_classes(labeled), key=sampling.draw_key()
        ).select(F.lit("balanced").alias("regime"), "part", "patient_id", "draw_id", "label", "features")
        parts.append(balanced)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _linear_rows(sets: DataFrame, regimes=REGIMES, iterations: int = ITERATIONS) -> tuple[DataFrame, dict]:
    """Test scores of all linear models, from one pass over the test rows, and the weights."""
    train = sets.where(F.col("part") == "train")
    weights = fit_linear(train, LINEAR_MODELS, size=SIZE, iterations=iterations, group="regime", groups=regimes)
    scores = []
    for m in LINEAR_MODELS:
        own = [F.when(F.col("regime") == r, linear_score(m, weights[(r, m.kind)])) for r in regimes]
        scores.append(F.struct(F.lit(m.kind).alias("model"), F.coalesce(*own).alias("score")))
    test = sets.where(F.col("part") == "test").select("regime", "label", F.explode(F.array(*scores)).alias("s"))
    return test.select("regime", "s.model", "s.score", "label"), weights


def _forest_rows(sets: DataFrame, regimes=REGIMES, trees: int = rf.NUM_TREES) -> DataFrame:
    """Forest scores of every regime's test rows.

    The regimes' forests are independent, so they are fitted as concurrent
    Spark jobs from separate driver threads; each fit alone leaves most task
    slots idle while its driver-side tree bookkeeping runs.
    """
    from concurrent.futures import ThreadPoolExecutor

    def fit(regime):
        train = sets.where((F.col("regime") == regime) & (F.col("part") == "train"))
        if not train.head(1):
            return regime, None
        return regime, rf.train_forest(train, num_trees=trees)

    with ThreadPoolExecutor(max_workers=max(1, len(regimes))) as pool:
        models = dict(pool.map(fit, regimes))
    scored = None
    for regime in regimes:
        if models[regime] is None:
            continue
        test = sets.where((F.col("regime") == regime) & (F.col("part") == "test"))
        part = rf.score_forest(models[regime], test).select(
            F.lit(regime).alias("regime"), F.lit("forest").alias("model"), "score", "label"
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored


def _all_model_rows(sets: DataFrame, regimes, iterations: int, trees: int) -> tuple[DataFrame, DataFrame | None]:
    """Linear and forest test scores; the linear descent (many small jobs) runs
    in its own driver thread while the forests are fitted."""
    from concurrent.futures import ThreadPoolExecutor

    with ThreadPoolExecutor(max_workers=1) as pool:
        linear = pool.submit(_linear_rows, sets, regimes, iterations)
        forest_scores = _forest_rows(sets, regimes, trees)
        linear_scores, _ = linear.result()
    return linear_scores, forest_scores


def _report(
    spark: SparkSession, scores: DataFrame, models: list[str], weights: dict | None = None, regimes=REGIMES
) -> DataFrame:
    keys = [(r, m) for r in regimes for m in models]
    frame = spark.createDataFrame(keys, "regime string, model string")
    areas = curve_areas(scores, by=("regime", "model"))
    report = frame.join(areas, ["regime", "model"], "left")
    if weights is not None:
        w = None
        for (r, m), values in weights.items():
            cond = (F.col("regime") == r) & (F.col("model") == m)
            w = F.when(cond, literal_array(values)) if w is None else w.when(cond, literal_array(values))
        report = report.withColumn("weights", w)
        return report.select("regime", "model", "weights", "auroc", "aupr")
    return report.select("regime", "model", "auroc", "aupr")


def linear_model_report(spark: SparkSession, tables_dir: str, iterations: int = ITERATIONS) -> DataFrame:
    """SVM and logistic weights and held-out AUROC and AUPR in both regimes (4 rows)."""
    sets = materialize(study_sets(_labeled(spark, tables_dir)))
    scores, weights = _linear_rows(sets, iterations=iterations)
    return _report(spark, scores, [m.kind for m in LINEAR_MODELS], weights)


def imputed_score_report(
    spark: SparkSession, tables_dir: str, output: str | None = None, iterations: int = ITERATIONS
) -> DataFrame:
    """The linear report with missing scores filled in, not scaled as numbers (4 rows).

    Each feature is standardized over the patients who have it; a missing one then
    becomes 0.0, the mean. The filled vectors are written as a table.
    """
    vectors = materialize(feat.cohort_vectors(cohort(raw_stays(spark, tables_dir), marker=None)))
    scaled = feat.scaler_transform(vectors, feat.scaler_fit(vectors, size=SIZE))
    filled = scaled.withColumn("features", F.transform("features", lambda x: F.coalesce(x, F.lit(0.0))))
    sets = materialize(study_sets(write_table(spark, filled, "imputed_vectors", output)))
    scores, weights = _linear_rows(sets, iterations=iterations)
    return _report(spark, scores, [m.kind for m in LINEAR_MODELS], weights)


def mortality_model_report(
    spark: SparkSession,
    tables_dir: str,
    output: str | None = None,
    iterations: int = ITERATIONS,
    trees: int = rf.NUM_TREES,
) -> DataFrame:
    """The study's six-row report: (regime, model, auroc, aupr) for SVM, logistic and forest.

    Written as a table. Forest values depend on bootstrap randomness.
    """
    sets = study_sets(_labeled(spark, tables_dir)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        linear_scores, forest_scores = _all_model_rows(sets, REGIMES, iterations, trees)
        scores = linear_scores if forest_scores is None else linear_scores.unionByName(forest_scores)
        report = _report(spark, scores, [m.kind for m in LINEAR_MODELS] + ["forest"])
        return write_table(spark, report, "mortality_model_report", output)
    finally:
        sets.unpersist()


def _experiment(spark: SparkSession, tables_dir: str, regime: str, iterations: int, trees: int) -> DataFrame:
    regimes = (regime,)
    sets = materialize(study_sets(_labeled(spark, tables_dir), regimes))
    linear_scores, forest_scores = _all_model_rows(sets, regimes, iterations, trees)
    scores = linear_scores if forest_scores is None else linear_scores.unionByName(forest_scores)
    return _report(spark, scores, [m.kind for m in LINEAR_MODELS] + ["forest"], regimes=regimes)


def experiment_imbalanced(
    spark: SparkSession, tables_dir: str, iterations: int = ITERATIONS, trees: int = rf.NUM_TREES
) -> DataFrame:
    """The three models on one split at the natural class ratio (three rows)."""
    return _experiment(spark, tables_dir, "imbalanced", iterations, trees)


def experiment_balanced(
    spark: SparkSession, tables_dir: str, iterations: int = ITERATIONS, trees: int = rf.NUM_TREES
) -> DataFrame:
    """The three models after 1:1 balancing by drawn survivors; the test part is balanced too."""
    return _experiment(spark, tables_dir, "balanced", iterations, trees)


def split_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows, deaths and distinct patients of each (regime, part)."""
    sets = study_sets(_labeled(spark, tables_dir))
    return sets.groupBy("regime", "part").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("label") == 1.0, F.lit(1))).alias("deaths"),
        F.count_distinct("patient_id").alias("patients"),
    )


def leak_free_linear_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The linear models with scaling fitted on training rows and balancing inside training.

    Both regimes split the cohort by patient. ``balanced`` trains on the
    training deaths plus as many training survivors drawn with replacement and
    tests on every held-out row, unbalanced. Each regime's scaler is fitted on
    its own training rows and applied to its train and test rows.
    """
    vectors = feat.cohort_vectors(cohort(raw_stays(spark, tables_dir)))
    tagged = materialize(sampling.train_test_split(vectors))
    train = tagged.where(F.col("part") == "train").drop("part")
    test = tagged.where(F.col("part") == "test").drop("part")
    balanced_train = sampling.balance_classes(train).drop("draw_id")
    sets = None
    for regime, regime_train in (("imbalanced", train), ("balanced", balanced_train)):
        stats = feat.scaler_fit(regime_train, size=SIZE)
        for part, rows in (("train", regime_train), ("test", test)):
            scaled = feat.scaler_transform(rows, stats).select(
                F.lit(regime).alias("regime"), F.lit(part).alias("part"), "patient_id", "label", "features"
            )
            sets = scaled if sets is None else sets.unionByName(scaled)
    scores, weights = _linear_rows(materialize(sets))
    return _report(spark, scores, [m.kind for m in LINEAR_MODELS], weights)


def cohort_feature_importance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split importance of each of the eight features in each regime's forest.

    ``(regime, position, feature, importance)``: Spark ML's impurity-based
    importances of the forest fitted on the regime's training rows, summing
    to 1 per regime. Forest randomness moves the values between fits.
    """
    sets = materialize(study_sets(_labeled(spark, tables_dir)))
    rows = []
    for regime in REGIMES:
        train = sets.where((F.col("regime") == regime) & (F.col("part") == "train"))
        if not train.head(1):
            continue
        importances = rf.train_forest(train).featureImportances.toArray()
        rows += [
            (regime, k, name, float(importances[k])) for k, name in enumerate(feat.FEATURE_NAMES)
        ]
    return spark.createDataFrame(rows, "regime string, position int, feature string, importance double")


def linear_cross_validation(
    spark: SparkSession, tables_dir: str, folds: int = 5, iterations: tuple[int, ...] = (25, 50, 100, 200)
) -> DataFrame:
    """Cross-validated AUROC and AUPR of the linear models after each number of iterations.

    ``(model, iterations, folds, auroc_mean, auroc_std, aupr_mean, aupr_std)``, means and
    sample deviations over the folds that hold both classes. A patient's fold follows
    from a seeded hash; each fold is scored by models that saw only the others, with
    features standardized on those rows. All models train in one descent, so the
    greatest number of iterations is also the number of passes.
    """
    fold = F.floor(F.lit(float(folds)) * unit_interval_hash(F.col("patient_id"), sampling.SEED)).cast("int")
    rows = materialize(feat.cohort_vectors(cohort(raw_stays(spark, tables_dir)), fold.alias("fold")))
    scaling = [feat.scaler_fit(rows.where(F.col("fold") != f), size=SIZE) for f in range(folds)]
    weights = fit_linear_folds(rows, scaling, LINEAR_MODELS, iterations)
    fitted = spark.createDataFrame(
        [(f, kind, t, w, list(scaling[f].means), list(scaling[f].stds)) for (f, kind, t), w in weights.items()],
        "fold int, model string, iterations int, weights array<double>, means array<double>, stds array<double>",
    )
    margin = array_dot(standardized(F.col("features"), F.col("means"), F.col("stds")), F.col("weights"))
    # One row for each fold, model and number of iterations.
    scores = rows.join(F.broadcast(fitted), "fold").select("model", "iterations", "fold", "label", margin.alias("margin"))
    score = F.when(F.col("model") == SVM.kind, F.col("margin")).otherwise(1.0 / (1.0 + F.exp(-F.col("margin"))))
    areas = curve_areas(scores.withColumn("score", score), by=("model", "iterations", "fold")).where("auroc IS NOT NULL")
    spread = [f(c).alias(f"{c}_{name}") for c in ("auroc", "aupr") for name, f in (("mean", F.avg), ("std", F.stddev_samp))]
    report = fitted.select("model", "iterations").distinct().join(areas, ["model", "iterations"], "left")
    return report.groupBy("model", "iterations").agg(F.count("fold").cast("int").alias("folds"), *spread)


def forest_size_report(spark: SparkSession, tables_dir: str, trees: tuple[int, ...] = (10, 100, 500)) -> DataFrame:
    """Held-out AUROC and AUPR of the study's forest by number of trees.

    ``(regime, trees, test_rows, test_deaths, auroc, aupr)``. Each regime has one forest
    of the greatest size; a smaller one is its first trees, which were grown in the same
    way, so no forest is fitted twice.
    """
    sets = materialize(study_sets(_labeled(spark, tables_dir)))
    test = sets.where(F.col("part") == "test")
    scores = spark.createDataFrame([], "regime string, trees int, score double, label double")
    for regime in REGIMES:
        train = sets.where((F.col("regime") == regime) & (F.col("part") == "train"))
        if train.head(1):
            scored = rf.score_forest(rf.train_forest(train, num_trees=max(trees)), test.where(F.col("regime") == regime), sizes=trees)
            each = F.arrays_zip(F.array(*map(F.lit, trees)).alias("trees"), F.col("scores").alias("score"))
            scores = scores.unionByName(scored.select(F.lit(regime).alias("regime"), F.explode(each).alias("s"), "label").select("regime", "s.trees", "s.score", "label"))
    frame = spark.createDataFrame([(r, t) for r in REGIMES for t in trees], "regime string, trees int")
    sizes = test.groupBy("regime").agg(F.count(F.lit(1)).alias("test_rows"), F.count_if(F.col("label") == 1.0).alias("test_deaths"))
    report = frame.join(sizes, "regime", "left").join(curve_areas(scores, by=("regime", "trees")), ["regime", "trees"], "left")
    counts = [F.coalesce(c, F.lit(0)).alias(c) for c in ("test_rows", "test_deaths")]
    return report.select("regime", "trees", *counts, "auroc", "aupr")
