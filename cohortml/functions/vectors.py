"""Dense vector arithmetic on ``array<double>`` columns, kept inside Catalyst."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def literal_array(values: Sequence[float]) -> Column:
    """A constant ``array<double>``."""
    return F.array(*[F.lit(float(v)) for v in values])


def dot(features: Column, weights: Sequence[float]) -> Column:
    """``sum_k features[k] * weights[k]`` as an unrolled expression over known weights."""
    total = F.lit(0.0)
    for k, w in enumerate(weights):
        total = total + features.getItem(k) * F.lit(float(w))
    return total


def array_dot(a: Column, b: Column) -> Column:
    """``sum_k a[k] * b[k]`` of two array columns of equal length."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)


def standardized(features: Column, means: Column, stds: Column) -> Column:
    """``(x - mean) / std`` at each position of array columns; 0.0 where std is 0 or NULL."""
    centred = F.zip_with(features, means, lambda x, m: x - m)
    return F.zip_with(centred, stds, lambda x, s: F.when(s != 0.0, x / s).otherwise(F.lit(0.0)))
