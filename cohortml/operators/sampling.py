"""Class counts, repeatable splits and the exact-size balancing draw."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.functions.hashing import draw_number, unit_interval_hash
from cohortml.operators.ordering import global_rank

SEED = 11
TRAIN_SHARE = 0.7


def class_counts(examples: DataFrame, label: str = "label") -> DataFrame:
    """``(label, examples)``: rows per distinct label value, compared as numbers."""
    return examples.groupBy(F.col(label).cast("double").alias("label")).agg(
        F.count(F.lit(1)).alias("examples")
    )


def filter_by_class(examples: DataFrame, value: float = 1.0, label: str = "label") -> DataFrame:
    """Rows whose label equals ``value`` (1.0, the deaths, by default)."""
    return examples.where(F.col(label) == F.lit(float(value)))


def split_part(key: Column, seed: int = SEED, share: float = TRAIN_SHARE) -> Column:
    """``'train'`` when the key's seeded hash is below ``share``, else ``'test'``."""
    return F.when(unit_interval_hash(key, seed) < F.lit(share), F.lit("train")).otherwise(
        F.lit("test")
    )


def train_test_split(
    examples: DataFrame, key: Column | str = "patient_id", seed: int = SEED, share: float = TRAIN_SHARE
) -> DataFrame:
    """Tag every row with ``part`` = ``'train'`` or ``'test'`` by a seeded key hash.

    About ``share`` of the keys train. The part depends only on the key and the
    seed, never on row order or partitioning, and needs no shuffle.
    """
    key = F.col(key) if isinstance(key, str) else key
    return examples.withColumn("part", split_part(key, seed, share))


def _positive_negative_sizes(examples: DataFrame, label: str) -> tuple[int, int]:
    counts = {float(r["label"]): int(r["examples"]) for r in class_counts(examples, label).collect()}
    return counts.get(1.0, 0), counts.get(0.0, 0)


def sample_with_replacement(
    examples: DataFrame,
    seed: int = SEED,
    key: str = "patient_id",
    label: str = "label",
    draws: int | None = None,
    sizes: tuple[int, int] | None = None,
) -> DataFrame:
    """Draw as many negatives as there are positives, with replacement, repeatably.

    Negatives are numbered 0..N-1 by ``key`` in code-point order (a distributed
    global rank over the keys alone, which must be unique among negatives);
    draw ``i`` takes the negative numbered ``h(i) mod N`` with ``h(i)`` the
    first 15 hex digits of ``md5('<seed>:draw:<i>')``. The draws are generated
    by ``spark.range``, matched to ranked keys by an equi-join and only then
    joined to the full rows by key, so the ranking moves keys, not feature
    vectors, and nothing passes through the driver but the two class sizes.
    Returns ``draw_id`` and the drawn rows; empty when either class is empty.
    """
    positives, negatives = sizes if sizes is not None else _positive_negative_sizes(examples, label)
    n_draws = positives if draws is None else draws
    spark = examples.sparkSession
    negative_rows = filter_by_class(examples, 0.0, label)
    columns = [c for c in examples.columns]
    if n_draws == 0 or negatives == 0:
        return negative_rows.limit(0).select(F.lit(0).cast("bigint").alias("draw_id"), *columns)
    ranked = global_rank(negative_rows.select(key), [F.col(key)], name="_rank")
    picks = spark.range(n_draws).select(
        F.col("id").alias("draw_id"),
        F.pmod(draw_number(F.col("id"), seed), F.lit(negatives)).alias("_rank"),
    )
    chosen = picks.join(ranked, "_rank", "inner").select("draw_id", key)
    drawn = chosen.join(negative_rows, key, "inner")
    return drawn.select("draw_id", *columns)


def balance_classes(
    examples: DataFrame, seed: int = SEED, key: str = "patient_id", label: str = "label"
) -> DataFrame:
    """All positives (``draw_id`` -1) plus the drawn negatives, duplicates kept.

    2P rows, half of each class; empty when there are no negatives. The draw
    comes before any split, so a survivor drawn twice may land in both train
    and test -- the study's own leak, kept here and avoided by the leak-free
    report.
    """
    positives, negatives = _positive_negative_sizes(examples, label)
    drawn = sample_with_replacement(examples, seed, key, label, sizes=(positives, negatives))
    if negatives == 0:
        return drawn
    pos = filter_by_class(examples, 1.0, label).select(
        F.lit(-1).cast("bigint").alias("draw_id"), *examples.columns
    )
    return pos.unionByName(drawn)


def draw_key(key: str = "patient_id") -> Column:
    """The split key of a balanced row: ``'<key>:<draw_id>'``."""
    return F.concat(F.col(key).cast("string"), F.lit(":"), F.col("draw_id").cast("string"))
