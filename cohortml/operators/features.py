"""Feature construction: long tuples, dense vectors and standardization.

Two paths lead to vectors. The cohort already holds its eight features in
columns, so :func:`cohort_vectors` builds them in one projection. Long
``(patient_id, feature, value)`` tuples from any source go through
:func:`feature_dictionary` and :func:`assemble_vectors`, one aggregation per
patient. Both feed :func:`scaler_fit`, one aggregation that returns the
per-position mean and sample standard deviation, and :func:`scaler_transform`,
a projection with those statistics as constants.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortml.functions.encoding import gender_code, outcome_label

# The eight cohort features, in vector order, and the stay column each comes from.
COHORT_FEATURES = (
    ("age", "age"),
    ("gender", "gender"),
    ("sapadm", "sapsi_first"),
    ("sapmin", "sapsi_min"),
    ("sapmax", "sapsi_max"),
    ("sofaadm", "sofa_first"),
    ("sofamin", "sofa_min"),
    ("sofamax", "sofa_max"),
)
FEATURE_NAMES = tuple(name for name, _ in COHORT_FEATURES)


def _feature_column(source: str):
    return gender_code(source) if source == "gender" else F.col(source).cast("double")


def stay_features() -> Column:
    """A typed stay's eight features, unscaled."""
    return F.array(*[_feature_column(src) for _, src in COHORT_FEATURES])


def cohort_vectors(cohort: DataFrame, *extra: Column) -> DataFrame:
    """Cohort stays to ``(patient_id, label, features, extra...)``, features unscaled."""
    return cohort.select(
        F.col("patient_id"), outcome_label("expire_flag").alias("label"), stay_features().alias("features"), *extra
    )


def feature_tuples(cohort: DataFrame) -> DataFrame:
    """Melt cohort stays into ``(patient_id, feature, value)``, eight rows each.

    One ``unpivot`` (a single ``Expand`` over one scan); values are unscaled
    and the missing-score marker is kept.
    """
    wide = cohort.select(
        F.col("patient_id"), *[_feature_column(src).alias(name) for name, src in COHORT_FEATURES]
    )
    return wide.unpivot("patient_id", list(FEATURE_NAMES), "feature", "value")


def feature_dictionary(tuples: DataFrame) -> DataFrame:
    """Distinct feature names with a 0-based ``position`` in code-point order.

    Names whose values are all NULL are included. The distinct step is a
    partial aggregation, so the shuffle carries one row per name and partition.
    """
    names = tuples.select("feature").distinct()
    # The dictionary has one row per distinct name, far fewer than the tuples;
    # a global rank over it runs in one small task.
    w = Window.orderBy(F.col("feature"))
    return names.select("feature", (F.row_number().over(w) - 1).cast("int").alias("position"))


def feature_names(tuples: DataFrame) -> list[str]:
    """The dictionary's names in position order, on the driver (one per feature)."""
    return [r["feature"] for r in feature_dictionary(tuples).orderBy("position").collect()]


def assemble_vectors(tuples: DataFrame, names: list[str] | None = None) -> DataFrame:
    """Long tuples to one dense, unscaled vector per patient.

    Position ``i`` holds feature ``names[i]`` (default: the dictionary order);
    an absent pair or a NULL value gives 0.0, and exact repeated rows count
    once. One grouped aggregation over the known names, with map-side partial
    aggregation.
    """
    if names is None:
        names = feature_names(tuples)
    if not names:
        return tuples.select("patient_id").distinct().select(
            "patient_id", F.array().cast("array<double>").alias("features")
        )
    # Columns are named by position: names may differ only in case or hold any character.
    values = [F.max(F.when(F.col("feature") == F.lit(n), F.col("value"))).alias(f"p{i}") for i, n in enumerate(names)]
    wide = tuples.groupBy("patient_id").agg(*values)
    cols = [F.coalesce(F.col(f"p{i}"), F.lit(0.0)) for i in range(len(names))]
    return wide.select("patient_id", F.array(*cols).alias("features"))


@dataclass(frozen=True)
class ScalerStats:
    """Per-position mean and sample standard deviation (None when undefined)."""

    means: tuple[float | None, ...]
    stds: tuple[float | None, ...]
    count: int

    def to_rows(self, names=None):
        names = list(names) if names is not None else [None] * len(self.means)
        return [
            (i, names[i], self.means[i], self.stds[i]) for i in range(len(self.means))
        ]


def scaler_fit(vectors: DataFrame, features: str = "features", size: int | None = None) -> ScalerStats:
    """Mean and sample standard deviation (divisor n - 1) of every position.

    One global aggregation; only 2 x size numbers come back to the driver.
    ``size`` defaults to the length of the first vector.
    """
    if size is None:
        first = vectors.select(F.size(features).alias("n")).head(1)
        size = int(first[0]["n"]) if first else 0
    aggs = [F.count(F.lit(1)).alias("n")]
    for k in range(size):
        x = F.col(features).getItem(k)
        aggs += [F.avg(x).alias(f"m{k}"), F.stddev_samp(x).alias(f"s{k}"), (F.min(x) == F.max(x)).alias(f"c{k}")]
    row = vectors.agg(*aggs).collect()[0]
    means = tuple(row[f"m{k}"] for k in range(size))
    # Merged partial sums leave a constant feature a tiny deviation; it has none.
    stds = tuple((0.0 if row[f"c{k}"] else row[f"s{k}"]) if row["n"] > 1 else None for k in range(size))
    return ScalerStats(means, stds, int(row["n"]))


def scaler_transform(vectors: DataFrame, stats: ScalerStats, features: str = "features") -> DataFrame:
    """``(x - mean) / std`` at each position; 0.0 where std is 0 or undefined, NULL where ``x`` is."""
    scaled = []
    for k, (m, s) in enumerate(zip(stats.means, stats.stds)):
        x = F.col(features).getItem(k)
        if s is None or s == 0.0 or m is None:
            scaled.append(F.lit(0.0))
        else:
            scaled.append((x - F.lit(float(m))) / F.lit(float(s)))
    out = F.array(*scaled) if scaled else F.array().cast("array<double>")
    return vectors.withColumn(features, out)


def standard_score(x: Column) -> Column:
    """``x`` standardized by the columns ``mean`` and ``std``; 0.0 where std is 0 or NULL."""
    return F.when(F.col("std") != 0.0, (x - F.col("mean")) / F.col("std")).otherwise(F.lit(0.0))


def sparse_moments(entries: DataFrame, positions: DataFrame, rows: int) -> DataFrame:
    """Statistics of every position of sparse vectors, absent values counting as zeros.

    ``entries`` has a row ``(position, x)`` for each non-zero value of ``rows`` vectors.
    Returns ``position``, ``filled`` (its entries), ``mean``, ``std`` (sample deviation,
    NULL for a single vector) and ``zero``, what 0 becomes when standardized. Means and
    squared deviations of the entries are merged with those of the zeros, so neither
    precision nor the plan depends on how many positions there are.
    """
    filled, mean, squares = F.coalesce("k", F.lit(0)), F.coalesce("m", F.lit(0.0)), F.coalesce("q", F.lit(0.0))
    own = entries.groupBy("position").agg(
        F.count("x").alias("k"), F.avg("x").alias("m"), F.var_pop("x").alias("v"), (F.min("x") == F.max("x")).alias("same")
    )
    # Merged partial sums leave equal values a tiny deviation; they have none.
    own = own.select("position", "k", "m", F.when(F.col("same"), 0.0).otherwise(F.col("v") * F.col("k")).alias("q"))
    total = squares + mean * mean * filled * (F.lit(rows) - filled) / float(max(rows, 1))
    merged = positions.join(own, "position", "left").select(
        "position",
        filled.alias("filled"),
        (mean * filled / float(max(rows, 1))).alias("mean"),
        (F.sqrt(total / float(rows - 1)) if rows > 1 else F.lit(None).cast("double")).alias("std"),
    )
    return merged.withColumn("zero", standard_score(F.lit(0.0)))


def scaler_stats_frame(spark, stats: ScalerStats, names=None) -> DataFrame:
    """The statistics as a table ``(position, feature, mean, std)``."""
    return spark.createDataFrame(
        stats.to_rows(names), "position int, feature string, mean double, std double"
    )


def join_labels(labels: DataFrame, vectors: DataFrame, key: str = "patient_id") -> DataFrame:
    """Inner join of ``(key, label)`` with ``(key, features)`` on exact key text."""
    return labels.select(key, "label").join(vectors.select(key, "features"), key, "inner")


def standardized_cohort_vectors(cohort: DataFrame, keep=None) -> DataFrame:
    """Cohort to labelled vectors standardized over the whole cohort.

    The statistics are fitted on every cohort row before any split, as the
    study does; a held-out row therefore influences its own scaling. ``keep``
    (for example :func:`cohortml.session.materialize`) may store the unscaled
    vectors once, so the fit and the transform read them instead of
    computing the cohort twice.
    """
    vectors = cohort_vectors(cohort)
    if keep is not None:
        vectors = keep(vectors)
    stats = scaler_fit(vectors, size=len(COHORT_FEATURES))
    return scaler_transform(vectors, stats)
