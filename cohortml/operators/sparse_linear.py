"""The linear models' descent over sparse vectors, however wide they are.

The recurrence is that of :mod:`cohortml.operators.linear`. Rows hold the positions
and values of their non-zero features, and no dense row is ever built. Up to
``MAX_WEIGHTS`` the weights go to every task, and gradients are added up in blocks of
positions before they return. Wider models keep their weights in a table that is
joined with the features in every step.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.operators.linear import ITERATIONS, LinearModel
from cohortml.session import materialize

# Weights of all models together that are sent to every task: 128 MB.
MAX_WEIGHTS = 1 << 24
BLOCK = 1 << 14


@dataclass(frozen=True)
class SparseModel:
    """A linear model that sees only the positions from ``start`` up to, without, ``stop``."""

    family: LinearModel
    start: int
    stop: int


def _partial_gradients(models: Sequence[SparseModel], size: int, weights: np.ndarray):
    """Every model's gradient sum over one partition, in blocks of positions."""
    kinds = [(m.family.kind, m.start, m.stop) for m in models]
    block = BLOCK

    def gradients(batches):
        import numpy as np
        import pyarrow as pa

        total = np.zeros((len(kinds), size))
        for batch in batches:
            y = batch["label"].to_numpy(zero_copy_only=False)
            row = np.repeat(np.arange(len(y)), batch["indices"].value_lengths().to_numpy())
            at, x = (batch[c].flatten().to_numpy() for c in ("indices", "values"))
            for j, (kind, start, stop) in enumerate(kinds):
                own = (at >= start) & (at < stop)
                own_at, own_x, own_row = at[own], x[own], row[own]
                margin = np.bincount(own_row, own_x * weights[j, own_at], len(y))
                if kind == "svm":
                    sign = 2.0 * y - 1.0
                    coef = np.where(sign * margin < 1.0, -sign, 0.0)
                else:
                    coef = 1.0 / (1.0 + np.exp(-margin)) - y
                np.add.at(total[j], own_at, own_x * coef[own_row])
        for first in range(0, size, block):
            part = total[:, first : first + block]
            if part.any():
                yield pa.RecordBatch.from_pydict({"first": [first], "sums": [part.tobytes()]})

    return gradients


def _block_sums():
    """One sum for every block of positions."""

    def add(batches):
        import numpy as np
        import pyarrow as pa

        sums = {}
        for batch in batches:
            for first, part in zip(batch["first"].to_pylist(), batch["sums"].to_pylist()):
                sums[first] = sums.get(first, 0) + np.frombuffer(part)
        columns = [pa.array(list(sums), pa.int64()), pa.array([s.tobytes() for s in sums.values()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, ["first", "sums"])

    return add


def _fit_in_tasks(train: DataFrame, models: Sequence[SparseModel], size: int, iterations: int) -> DataFrame:
    cores = train.sparkSession.sparkContext.defaultParallelism
    rows = train.select(F.col("label").cast("double").alias("label"), "indices", "values")
    rows = rows.coalesce(cores).persist(StorageLevel.MEMORY_AND_DISK)
    regs = np.array([[m.family.reg] for m in models])
    w = np.zeros((len(models), size))
    schema = "first long, sums binary"
    try:
        n = rows.count()
        for t in range(1, iterations + 1 if n else 1):
            parts = rows.mapInArrow(_partial_gradients(models, size, w), schema)
            total = np.zeros_like(w)
            for part in parts.repartition("first").mapInArrow(_block_sums(), schema).collect():
                total[:, part["first"] : part["first"] + BLOCK] = np.frombuffer(part["sums"]).reshape(len(models), -1)
            step = 1.0 / math.sqrt(t)
            w = w * (1.0 - regs * step) - total / n * step
    finally:
        rows.unpersist()
    used = np.flatnonzero(w.any(axis=0))
    frame = list(zip(used.tolist(), w[:, used].T.tolist()))
    return train.sparkSession.createDataFrame(frame, "position long, weights array<double>")


def _entries(rows: DataFrame, key: str) -> DataFrame:
    """``(key, position, x)``: one row per non-zero feature."""
    pair = F.explode(F.arrays_zip("indices", "values")).alias("e")
    return rows.select(key, pair).select(key, F.col("e.indices").cast("long").alias("position"), F.col("e.values").alias("x"))


def _sums(value: Column, n: int) -> Column:
    """Element-wise sums of an array column with ``n`` elements."""
    return F.array(*[F.sum(value[i]) for i in range(n)])


def margins(rows: DataFrame, weights: DataFrame, n_models: int, key: str = "patient_id") -> DataFrame:
    """``(key, margins)``: each model's ``w.x``, 0.0 for a row without weighted features."""
    products = F.transform("weights", lambda w: w * F.col("x"))
    found = _entries(rows, key).join(weights, "position").groupBy(key).agg(_sums(products, n_models).alias("margins"))
    none = F.array_repeat(F.lit(0.0), n_models)
    return rows.select(key).join(found, key, "left").select(key, F.coalesce("margins", none).alias("margins"))


def _fit_by_joins(train: DataFrame, models: Sequence[SparseModel], iterations: int, key: str) -> DataFrame:
    train = materialize(train.select(key, F.col("label").cast("double").alias("label"), "indices", "values"))
    n = train.count()
    entries = _entries(train, key).persist(StorageLevel.MEMORY_AND_DISK)
    weights = train.sparkSession.createDataFrame([], "position long, weights array<double>")
    try:
        for t in range(1, iterations + 1 if n else 1):
            step = 1.0 / math.sqrt(t)
            scored = margins(train, weights, len(models), key).join(train.select(key, "label"), key)
            coefs, updated = [], []
            for j, m in enumerate(models):
                margin, y = F.col("margins")[j], F.col("label")
                sign = 2.0 * y - 1.0
                hinge = F.when(sign * margin < 1.0, -sign).otherwise(F.lit(0.0))
                coefs.append(hinge if m.family.kind == "svm" else 1.0 / (1.0 + F.exp(-margin)) - y)
                seen = F.col("position").between(m.start, m.stop - 1)
                old = F.coalesce(F.col("weights")[j], F.lit(0.0)) * (1.0 - m.family.reg * step)
                updated.append(F.when(seen, old - F.col("g")[j] / float(n) * step).otherwise(F.lit(0.0)))
            products = F.transform("coefs", lambda c: c * F.col("x"))
            slopes = entries.join(scored.select(key, F.array(*coefs).alias("coefs")), key)
            gradient = slopes.groupBy("position").agg(_sums(products, len(models)).alias("g"))
            # Every position of the training rows has a gradient, so no weight is lost.
            weights = materialize(gradient.join(weights, "position", "left").select("position", F.array(*updated).alias("weights")))
    finally:
        entries.unpersist()
    return weights


def fit_sparse(
    train: DataFrame, models: Sequence[SparseModel], size: int, iterations: int = ITERATIONS, key: str = "patient_id"
) -> DataFrame:
    """Train all models in one descent; ``(position, weights)`` with a weight per model.

    ``train`` needs a unique ``key``, ``label``, ``indices`` (below ``size``, each once
    a row) and ``values``. Positions without a row have zero weights.
    """
    if size * len(models) > MAX_WEIGHTS:
        return _fit_by_joins(train, models, iterations, key)
    return F.broadcast(_fit_in_tasks(train, models, size, iterations))
