"""The study's two categorical encodings. Both are exact, case- and space-sensitive."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def gender_code(c: Column | str) -> Column:
    """0.0 for a gender recorded exactly as ``F``; 1.0 for anything else, NULL included."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(c, F.lit("")) == F.lit("F"), F.lit(0.0)).otherwise(F.lit(1.0))


def outcome_label(c: Column | str) -> Column:
    """1.0 for an in-hospital death flag exactly ``Y``; 0.0 (survival) for anything else."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(c, F.lit("")) == F.lit("Y"), F.lit(1.0)).otherwise(F.lit(0.0))
