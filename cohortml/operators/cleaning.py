"""Typing and filtering of raw stays and notes.

Typing comes before filtering for stays: an unreadable age or stay time fails
the job even on a stay the score filter would drop, because the study cannot
trust an export with such rows. Notes are the other way round: notes without
text are dropped first and only the kept notes' chart times are checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortml.functions.parsing import (
    MISSING_SCORE,
    decimal_or_marker,
    lenient_chart_time,
    lenient_stay_time,
    strict_decimal,
    text_or_empty,
)

# Score columns of a stay, in the export's order.
SCORE_COLUMNS = ("sapsi_first", "sapsi_min", "sapsi_max", "sofa_first", "sofa_min", "sofa_max")

# Columns of a typed stay, in table order.
TYPED_STAY_COLUMNS = (
    "stay_id",
    "patient_id",
    "gender",
    "expire_flag",
    "intime",
    "outtime",
    "age",
    *SCORE_COLUMNS,
)

TYPED_NOTE_COLUMNS = ("note_id", "patient_id", "admission_id", "charttime", "text")


def typed_stays(raw: DataFrame, marker: float | None = MISSING_SCORE) -> DataFrame:
    """Raw stay text to typed stays, one row per input row.

    Ids, gender and the outcome flag stay text (NULL becomes ``''``); times
    become wall-clock ``TIMESTAMP_NTZ``; age a double; a score that is not a
    decimal number becomes ``marker`` (None: NULL). An unreadable age or time raises an
    error naming the raw column when the row is evaluated.
    """
    return raw.select(
        text_or_empty("icustay_id").alias("stay_id"),
        text_or_empty("subject_id").alias("patient_id"),
        text_or_empty("gender").alias("gender"),
        text_or_empty("hospital_expire_flg").alias("expire_flag"),
        lenient_stay_time("icustay_intime", "icustay_intime").alias("intime"),
        lenient_stay_time("icustay_outtime", "icustay_outtime").alias("outtime"),
        strict_decimal("icustay_admit_age", "icustay_admit_age").alias("age"),
        *[decimal_or_marker(c, marker).alias(c) for c in SCORE_COLUMNS],
    )


def strict_fields_checked(typed: DataFrame) -> Column:
    """A predicate that is true on every typed stay but forces its strict fields
    (age and both times) to be evaluated, so a filter that uses it checks every
    row it sees, including rows that the rest of the filter drops."""
    return F.col("age").isNotNull() & F.col("intime").isNotNull() & F.col("outtime").isNotNull()


def is_scored(marker: float | None = MISSING_SCORE) -> Column:
    """Both admission scores, SAPS-I and SOFA, are recorded."""
    if marker is None:
        return F.col("sapsi_first").isNotNull() & F.col("sofa_first").isNotNull()
    return (F.col("sapsi_first") != F.lit(marker)) & (F.col("sofa_first") != F.lit(marker))


def filter_scored_stays(typed: DataFrame, marker: float | None = MISSING_SCORE) -> DataFrame:
    """Keep typed stays whose ``sapsi_first`` and ``sofa_first`` are both recorded.

    Minimum and maximum scores pass unchanged even when they hold the marker;
    the study scales them like real values (a known bias that the
    standardization statistics make visible). Repeated rows stay repeated.
    """
    return typed.where(strict_fields_checked(typed) & is_scored(marker))


def kept_notes(raw: DataFrame) -> DataFrame:
    """Raw notes whose text is neither NULL nor ``''``; whitespace-only text stays."""
    return raw.where(F.col("text").isNotNull() & (F.col("text") != F.lit("")))


def typed_notes(raw: DataFrame) -> DataFrame:
    """Drop notes without text, then type the rest.

    ``admission_id`` NULL becomes ``''``; the text is kept byte for byte; an
    unreadable chart time on a kept note raises an error naming ``charttime``.
    The result has a ``note_id`` only if ``raw`` has one.
    """
    ids = [F.col("note_id").cast("bigint").alias("note_id")] if "note_id" in raw.columns else []
    return kept_notes(raw).select(
        *ids,
        text_or_empty("subject_id").alias("patient_id"),
        text_or_empty("hadm_id").alias("admission_id"),
        lenient_chart_time("charttime", "charttime").alias("charttime"),
        F.col("text"),
    )


def checked_stays(raw: DataFrame, marker: float = MISSING_SCORE) -> DataFrame:
    """Typed stays with every row's age and times checked, even when later
    steps read neither: the study fails on an export it cannot fully read."""
    typed = typed_stays(raw, marker)
    return typed.where(strict_fields_checked(typed))
