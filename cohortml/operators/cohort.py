"""The study cohort: each patient's latest scored stay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.functions.parsing import MISSING_SCORE
from cohortml.operators.cleaning import filter_scored_stays, typed_stays


def latest_stay(stays: DataFrame, key: str = "patient_id", order=("intime", "stay_id")) -> DataFrame:
    """One row per ``key``: the whole row with the greatest ``order`` tuple.

    Ties on admission time go to the greatest stay id compared as text, so the
    result depends on neither row order nor partitioning, and exact repeated
    rows change nothing. Written as ``max(struct(...))`` grouped by patient:
    Spark reduces each partition to one candidate per patient before the
    shuffle, so a patient with many stays never gathers them in one task, and
    the same expression runs as a stateful streaming aggregation.
    """
    order = list(order)
    rest = [c for c in stays.columns if c not in order and c != key]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("_best")
    picked = stays.groupBy(key).agg(best)
    return picked.select(F.col(key), *[F.col(f"_best.{c}").alias(c) for c in order + rest]).select(
        *stays.columns
    )


def cohort(raw_stays: DataFrame, marker: float | None = MISSING_SCORE) -> DataFrame:
    """Raw stays to the cohort: typed, score-filtered, latest stay per patient.

    The score filter runs first, so a patient whose last stay is unscored is
    represented by an earlier scored stay, and by that stay's outcome.
    """
    return latest_stay(filter_scored_stays(typed_stays(raw_stays, marker), marker))
