"""Areas under the ROC and precision-recall curves, per group of scores.

Scores are grouped by distinct value, best first; with ``p, n`` a group's
positives and negatives, ``tp, fp`` their running sums including the group
and ``P, N`` the totals:

    AUROC = sum(n * (tp - p / 2)) / (P * N)
    AUPR  = sum(p * (precision + previous precision) / 2) / P,  precision = tp / (tp + fp)

with the first previous precision 1 (the curve starts at recall 0,
precision 1). Tied scores form one point. Both are NULL when a class they need
is absent.

The exact version first aggregates rows to one row per (group, score) --
with map-side partial counts, so a run holding a third of all rows, or a score
held by millions of rows, never sits in one task -- then takes distributed
running sums. The approximate version quantizes scores to a fixed relative
precision first, so the running sums see a bounded number of points per run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortml.operators.ordering import running_totals


def score_counts(scores: DataFrame, by: Sequence[str], score: Column, label: str = "label") -> DataFrame:
    """``(by..., score, p, n)``: positives and negatives per distinct score."""
    y = F.col(label).cast("double")
    return scores.groupBy(*[F.col(c) for c in by], score.alias("score")).agg(
        F.count(F.when(y == 1.0, F.lit(1))).cast("long").alias("p"),
        F.count(F.when(y == 0.0, F.lit(1))).cast("long").alias("n"),
    )


def areas_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Exact curve areas from ``(by..., score, p, n)`` with one row per distinct score."""
    by = list(by)
    cum = running_totals(counts, [F.col("score").desc()], ["p", "n"], partition_by=by)
    tp, fp = F.col("cum_p"), F.col("cum_n")
    p, n = F.col("p").cast("double"), F.col("n").cast("double")
    prev_tp, prev_fp = tp - F.col("p"), fp - F.col("n")
    precision = tp / (tp + fp)
    prev_precision = F.when(prev_tp + prev_fp == 0, F.lit(1.0)).otherwise(prev_tp / (prev_tp + prev_fp))
    terms = cum.select(
        *by,
        p.alias("p"),
        n.alias("n"),
        (n * (tp - p / 2.0)).alias("roc_term"),
        F.when(F.col("p") > 0, p * (precision + prev_precision) / 2.0).otherwise(F.lit(0.0)).alias("pr_term"),
    )
    totals = terms.groupBy(*by).agg(
        F.sum("p").alias("P"),
        F.sum("n").alias("N"),
        F.sum("roc_term").alias("roc"),
        F.sum("pr_term").alias("pr"),
    )
    return totals.select(
        *by,
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("roc") / (F.col("P") * F.col("N"))).alias("auroc"),
        F.when(F.col("P") > 0, F.col("pr") / F.col("P")).alias("aupr"),
    )


def curve_areas(
    scores: DataFrame, by: Sequence[str] = ("run_id",), score: str = "score", label: str = "label"
) -> DataFrame:
    """Exact ``(by..., auroc, aupr)`` over every row of ``scores``, repeats included."""
    return areas_from_counts(score_counts(scores, by, F.col(score).cast("double"), label), by)


def operating_points(
    scores: DataFrame, by: Sequence[str] = ("run_id",), score: str = "score", label: str = "label"
) -> DataFrame:
    """Outcomes of an alarm at every distinct score of a run: ``(by..., threshold,
    tp, fp, fn, tn, recall, false_alarm_rate, precision)``.

    Rows with ``score >= threshold`` raise the alarm. A rate whose denominator is
    0 is NULL.
    """
    by = list(by)
    counts = score_counts(scores, by, F.col(score).cast("double"), label)
    cum = running_totals(counts, [F.col("score").desc()], ["p", "n"], partition_by=by)
    totals = cum.groupBy(*by).agg(F.max("cum_p").alias("_p"), F.max("cum_n").alias("_n"))
    tp, fp = F.col("cum_p"), F.col("cum_n")
    return cum.join(totals, by).select(
        *by,
        F.col("score").alias("threshold"),
        tp.alias("tp"),
        fp.alias("fp"),
        (F.col("_p") - tp).alias("fn"),
        (F.col("_n") - fp).alias("tn"),
        F.try_divide(tp, F.col("_p")).alias("recall"),
        F.try_divide(fp, F.col("_n")).alias("false_alarm_rate"),
        F.try_divide(tp, tp + fp).alias("precision"),
    )


# Quantiles that stand for each class of a run; a multiple of 1 to 10, so that classes of
# so few rows are exact. With the sketches' size parameter, ranks are within about 0.1 %.
CURVE_QUANTILES = 2520
SKETCH_SIZE = 4096


def approx_curve_areas(
    scores: DataFrame, by: Sequence[str] = ("run_id",), score: str = "score", label: str = "label"
) -> DataFrame:
    """Approximate ``(by..., auroc, aupr)`` from one pass over the scores.

    Each class of a run is kept as a quantile sketch of bounded size. Evenly spaced
    quantiles then stand for equal parts of the class, and the areas are exact for them.
    Exact for runs with a single distinct score; NULL exactly where the exact value is.
    """
    by = list(by)
    value, y = F.col(score).cast("double"), F.col(label).cast("double")
    classes = {"p": y == 1.0, "n": y == 0.0}
    sketches = scores.groupBy(*by).agg(
        *[F.count_if(c).cast("double").alias(name) for name, c in classes.items()],
        *[F.kll_sketch_agg_double(F.when(c, value), F.lit(SKETCH_SIZE)).alias(f"s{name}") for name, c in classes.items()],
    )
    middles = F.array(*[F.lit((i + 0.5) / CURVE_QUANTILES) for i in range(CURVE_QUANTILES)])
    zero, none = F.lit(0.0), F.array().cast("array<struct<score:double,p:double,n:double>>")

    def parts(name: str) -> Column:
        part = F.col(name) / float(CURVE_QUANTILES)
        own = lambda s: F.struct(s.alias("score"), *[(part if c == name else zero).alias(c) for c in classes])
        # An empty sketch has no quantiles.
        return F.when(F.col(name) > 0, F.transform(F.kll_sketch_get_quantile_double(f"s{name}", middles), own)).otherwise(none)

    points = sketches.select(*by, F.explode_outer(F.concat(parts("p"), parts("n"))).alias("e"))
    points = points.groupBy(*by, "e.score").agg(*[F.coalesce(F.sum(f"e.{c}"), zero).alias(c) for c in classes])
    # A run has at most 2 * CURVE_QUANTILES points.
    upto = Window.partitionBy(*by).orderBy(F.desc("score"))
    points = points.select("*", F.sum("p").over(upto).alias("tp"), F.sum("n").over(upto).alias("fp"))
    precision = lambda tp, fp: F.when(tp + fp > 1e-9, tp / (tp + fp)).otherwise(F.lit(1.0))
    p, n, tp, fp = map(F.col, ("p", "n", "tp", "fp"))
    total = points.groupBy(*by).agg(
        F.sum("p").alias("P"),
        F.sum("n").alias("N"),
        F.sum(n * (tp - p / 2.0)).alias("roc"),
        F.sum(p * (precision(tp, fp) + precision(tp - p, fp - n)) / 2.0).alias("pr"),
    )
    return total.select(*by, F.try_divide("roc", F.col("P") * F.col("N")).alias("auroc"), F.try_divide("pr", "P").alias("aupr"))


def score_deciles(
    scores: DataFrame, by: Sequence[str] = ("run_id",), score: str = "score", label: str = "label", bins: int = 10
) -> DataFrame:
    """Calibration table: ``(by..., decile, rows, deaths, mean_score, observed_rate)``.

    Within each group, rows are ordered by ascending score and a distinct
    score's rows all go to the decile ``floor(bins * lower / N)``, with
    ``lower`` the rows of strictly lower score and ``N`` the group's rows, so
    tied scores never straddle two deciles.
    """
    by = list(by)
    y = F.col(label).cast("double")
    counts = scores.groupBy(*[F.col(c) for c in by], F.col(score).cast("double").alias("score")).agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(y == 1.0, F.lit(1))).cast("long").alias("deaths"),
    )
    cum = running_totals(counts, [F.col("score").asc()], ["rows"], partition_by=by)
    totals = counts.groupBy(*by).agg(F.sum("rows").alias("_n"))
    placed = cum.join(totals, by, "inner").select(
        *by,
        F.floor(F.lit(float(bins)) * (F.col("cum_rows") - F.col("rows")) / F.col("_n")).cast("int").alias("decile"),
        "rows",
        "deaths",
        (F.col("score") * F.col("rows")).alias("_weighted"),
    )
    return placed.groupBy(*by, "decile").agg(
        F.sum("rows").alias("rows"),
        F.sum("deaths").alias("deaths"),
        (F.sum("_weighted") / F.sum("rows")).alias("mean_score"),
        (F.sum("deaths") / F.sum("rows")).alias("observed_rate"),
    )
