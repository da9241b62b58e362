"""Linear SVM and logistic regression by full-batch gradient descent.

The study trains both models with a fixed recurrence: weights start at zero,
no intercept, and for t = 1..T

    w <- w * (1 - r / sqrt(t)) - g / sqrt(t)

with ``g`` the mean gradient over all training rows. The SVM uses hinge loss
(r = 0.01; gradient ``-y x`` where ``y (w.x) < 1``, y = 2 label - 1); logistic
regression uses log loss without penalty (gradient ``(sigmoid(w.x) - label) x``).

Each step is one pass over the cached training rows in which every model of
every group (say both regimes of the study) advances, so T steps cost T jobs
however many models train. The only data that reaches the driver per step is
one gradient sum per partition, model, group and position.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.functions.vectors import dot
from cohortml.operators.features import ScalerStats


@dataclass(frozen=True)
class LinearModel:
    """A model family of the recurrence: ``kind`` is ``'svm'`` or ``'logistic'``."""

    kind: str
    reg: float


SVM = LinearModel("svm", 0.01)
LOGISTIC = LinearModel("logistic", 0.0)
ITERATIONS = 100


def _descend(
    rows: DataFrame,
    members: np.ndarray,
    models: Sequence[LinearModel],
    size: int,
    steps: Sequence[int],
    means: np.ndarray,
    stds: np.ndarray,
) -> dict[int, np.ndarray]:
    """Weights by set, model and position after each of ``steps``.

    ``rows`` has the features ``x``, the label ``y`` and a tag ``g``; set ``i`` trains
    on the rows whose tag ``members[i]`` marks, standardized by ``means[i]`` and ``stds[i]``.

    Each step is one pass over the cached rows: ``mapInArrow`` computes every
    model's partial gradient sums per partition with vectorized numpy (feature
    arrays are read from Arrow without copying), and the driver adds the
    per-partition sums in partition order, so a fit is repeatable. Compiling a
    new SQL expression for every step's weights would cost more than the pass.
    """
    kinds = [m.kind for m in models]
    regs = np.array([m.reg for m in models])
    n_sets = len(members)

    def partial_gradients(batches, weights):
        # Gradient sums of every (set, model) over one partition's Arrow batches;
        # nested so that it ships with the task and executors need no package.
        import numpy as np
        import pyarrow as pa

        total = np.zeros(weights.shape)
        for batch in batches:
            if batch.num_rows == 0:
                continue
            xs = batch.column("x")
            flat = xs.flatten().to_numpy(zero_copy_only=False)
            if len(flat) != batch.num_rows * size:
                raise ValueError(f"every feature vector must hold {size} values")
            x = flat.reshape(batch.num_rows, size)
            y = batch.column("y").to_numpy(zero_copy_only=False)
            g = batch.column("g").to_numpy(zero_copy_only=False)
            for i in range(n_sets):
                member = members[i][g]
                if not member.any():
                    continue
                xi, yi = (x[member] - means[i]) / stds[i], y[member]
                for j, kind in enumerate(kinds):
                    margin = xi @ weights[i, j]
                    if kind == "svm":
                        sign = 2.0 * yi - 1.0
                        coef = np.where(sign * margin < 1.0, -sign, 0.0)
                    else:
                        coef = 1.0 / (1.0 + np.exp(-margin)) - yi
                    total[i, j] += coef @ xi
        yield pa.RecordBatch.from_pylist([{"s": total.ravel().tolist()}])

    # One task for each core: a step is a short pass, and more tasks only add overhead.
    cores = rows.sparkSession.sparkContext.defaultParallelism
    rows = rows.where(F.col("g") >= 0).coalesce(cores).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = np.zeros(members.shape[1])
        for r in rows.groupBy("g").agg(F.count(F.lit(1)).alias("n")).collect():
            counts[r["g"]] = r["n"]
        n = (members @ counts)[:, None, None]
        w = np.zeros((n_sets, len(models), size))
        kept = {}
        for t in range(1, max(steps) + 1):
            current = w.copy()

            def step_sums(batches, current=current):
                return partial_gradients(batches, current)

            parts = rows.mapInArrow(step_sums, "s array<double>").collect()
            total = np.zeros_like(w)
            for part in parts:
                total += np.array(part["s"]).reshape(w.shape)
            step = 1.0 / math.sqrt(t)
            mean = np.divide(total, n, out=np.zeros_like(total), where=n > 0)
            w = w * (1.0 - regs[None, :, None] * step) - mean * step
            if t in steps:
                kept[t] = w
        return kept
    finally:
        rows.unpersist()


def _tagged(rows: DataFrame, features: str, label: str, tag: Column) -> DataFrame:
    return rows.select(F.col(features).alias("x"), F.col(label).cast("double").alias("y"), tag.cast("int").alias("g"))


def fit_linear(
    train: DataFrame,
    models: Sequence[LinearModel] = (SVM, LOGISTIC),
    size: int = 8,
    iterations: int = ITERATIONS,
    group: str | None = None,
    groups: Sequence[str] = (None,),
    features: str = "features",
    label: str = "label",
) -> dict[tuple[str | None, str], list[float]]:
    """Run the recurrence for every (group, model) and return the final weights.

    ``group`` names a column that tags rows with the training set they belong
    to (``groups`` lists its values); without it all rows form one set.
    Repeated rows count each time. A set without rows keeps zero weights.
    """
    groups = list(groups)
    tag = F.lit(0)
    if group is not None:
        tag = F.lit(-1)
        for i, g in enumerate(groups):
            tag = F.when(F.col(group) == F.lit(g), F.lit(i)).otherwise(tag)
    own, plain = np.eye(len(groups), dtype=bool), (len(groups), size)
    rows = _tagged(train, features, label, tag)
    w = _descend(rows, own, models, size, [iterations], np.zeros(plain), np.ones(plain))[iterations]
    return {(g, m.kind): w[i, j].tolist() for i, g in enumerate(groups) for j, m in enumerate(models)}


def fit_linear_folds(
    rows: DataFrame,
    scaling: Sequence[ScalerStats],
    models: Sequence[LinearModel] = (SVM, LOGISTIC),
    steps: Sequence[int] = (ITERATIONS,),
    fold: str = "fold",
) -> dict[tuple[int, str, int], list[float]]:
    """Weights by (fold, model, steps taken), trained on the rows of all other folds.

    ``scaling`` holds the statistics that standardize each fold's training rows. All
    folds and all numbers of steps share one descent, so a row is read once a step.
    """
    size = len(scaling[0].means)
    means = np.array([[m or 0.0 for m in s.means] for s in scaling])
    # Dividing by infinity gives 0.0 where there is no deviation.
    stds = np.array([[d or math.inf for d in s.stds] for s in scaling])
    others = ~np.eye(len(scaling), dtype=bool)
    kept = _descend(_tagged(rows, "features", "label", F.col(fold)), others, models, size, steps, means, stds)
    return {
        (f, m.kind, t): w[f, j].tolist() for t, w in kept.items() for f in range(len(scaling)) for j, m in enumerate(models)
    }


def linear_score(model: LinearModel, weights: Sequence[float], features: str = "features") -> Column:
    """The model's score: the raw margin ``w.x`` for the SVM, ``sigmoid(w.x)`` for logistic."""
    margin = dot(F.col(features), weights)
    if model.kind == "svm":
        return margin
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-margin))


def score_linear(
    examples: DataFrame, model: LinearModel, weights: Sequence[float], key: str = "patient_id"
) -> DataFrame:
    """``(key, score, label)`` for every example."""
    return examples.select(
        F.col(key), linear_score(model, weights).alias("score"), F.col("label").cast("double")
    )


def weights_frame(spark, weights: Sequence[float]) -> DataFrame:
    """Weights as ``(position, weight)`` rows."""
    return spark.createDataFrame(
        [(i, float(w)) for i, w in enumerate(weights)], "position int, weight double"
    )
