"""Patients with notes but no stay, followed over deliveries by stored summaries.

A delivery is summed up by two sketches of its patients, those with notes and those
with stays. Sketches have a bounded size, however many patients they stand for, and
they can be united and subtracted, so no row of an earlier delivery is read again. A
patient who appears again, in the same delivery or a later one, changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.functions.parsing import decimal_or_marker, text_or_empty
from cohortml.operators.cleaning import is_scored, kept_notes

# 2^14 hashes a sketch: distinct counts are within about 1 % in two of three cases.
SKETCH_BITS = 14
_SCHEMA = "delivery int, noted binary, stayed binary"


def summarize_deliveries(notes: DataFrame, stays: DataFrame) -> DataFrame:
    """``(delivery, noted, stayed)``: sketches of the patients in every delivery.

    Both inputs are raw exports with a column ``delivery``. Notes count if they have
    text, stays if both admission scores are recorded; ages and times are not read.
    """
    scored = stays.select("delivery", "subject_id", *[decimal_or_marker(c).alias(c) for c in ("sapsi_first", "sofa_first")])
    patient = text_or_empty("subject_id")
    rows = kept_notes(notes).select("delivery", patient.alias("noted"), F.lit(None).cast("string").alias("stayed")).unionByName(
        scored.where(is_scored()).select("delivery", F.lit(None).cast("string").alias("noted"), patient.alias("stayed"))
    )
    sketches = [F.theta_sketch_agg(c, SKETCH_BITS).alias(c) for c in ("noted", "stayed")]
    return rows.groupBy(F.col("delivery").cast("int").alias("delivery")).agg(*sketches)


def add_summaries(summaries: DataFrame, path: str) -> None:
    """Append summaries to the table at ``path``; adding one again changes no result."""
    summaries.coalesce(1).write.mode("append").parquet(path)


def patient_links(spark: SparkSession, path: str, deliveries: int) -> DataFrame:
    """``(delivery, note_patients, stay_patients, unlinked_patients)`` after each delivery.

    A row stands for all deliveries from 1 up to its own, empty ones included. The
    numbers are estimates; ``unlinked_patients`` have notes but no stay so far.
    """
    stored = spark.read.schema(_SCHEMA).parquet(path).withColumnRenamed("delivery", "of")
    each = spark.range(1, deliveries + 1).select(F.col("id").cast("int").alias("delivery"))
    # Only summaries are joined, at most one pair for every two deliveries.
    so_far = each.join(F.broadcast(stored), F.col("of") <= F.col("delivery"), "left").groupBy("delivery").agg(
        *[F.theta_union_agg(c, SKETCH_BITS).alias(c) for c in ("noted", "stayed")]
    )
    count = lambda sketch, name: F.coalesce(F.theta_sketch_estimate(sketch), F.lit(0)).cast("long").alias(name)
    return so_far.select(
        "delivery",
        count("noted", "note_patients"),
        count("stayed", "stay_patients"),
        count(F.theta_difference("noted", "stayed"), "unlinked_patients"),
    )
