"""The study's raw and derived tables, found by name in a tables folder.

A table ``name`` is ``<tables_dir>/<name>.parquet`` or, for the two raw
exports, a headered CSV ``<tables_dir>/<name>.csv``. Raw tables are returned
all-text, the shape a CSV reader produces.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.sources.csv import read_csv_text

# Columns of the raw stay export the study reads; others are ignored.
STAY_COLUMNS = (
    "icustay_id",
    "subject_id",
    "gender",
    "hospital_expire_flg",
    "icustay_intime",
    "icustay_outtime",
    "icustay_admit_age",
    "sapsi_first",
    "sapsi_min",
    "sapsi_max",
    "sofa_first",
    "sofa_min",
    "sofa_max",
)

# Columns of the raw note export.
NOTE_COLUMNS = ("note_id", "subject_id", "hadm_id", "charttime", "text")


def _path(tables_dir: str, name: str, ext: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.{ext}"


def table_path(tables_dir: str, name: str) -> str:
    """The Parquet path of table ``name`` in ``tables_dir``."""
    return _path(tables_dir, name, "parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table ``name`` from ``tables_dir`` (Parquet)."""
    return spark.read.parquet(_path(tables_dir, name, "parquet"))


def _raw(spark: SparkSession, tables_dir: str, name: str, multi_line: bool) -> DataFrame:
    try:
        return read_table(spark, tables_dir, name)
    except AnalysisException:
        # No Parquet table of that name: read the headered CSV export instead.
        return read_csv_text(spark, _path(tables_dir, name, "csv"), multi_line=multi_line)


def raw_stays(spark: SparkSession, tables_dir: str, name: str = "icu_stays") -> DataFrame:
    """The raw stay export, all text."""
    df = _raw(spark, tables_dir, name, multi_line=False)
    return df.select([F.col(c).cast("string").alias(c) for c in STAY_COLUMNS])


def raw_notes(spark: SparkSession, tables_dir: str, name: str = "note_events") -> DataFrame:
    """The raw note export; ``note_id`` is a bigint, the rest text.

    An export without note ids gets them from a 64-bit hash of each note's
    columns, so that a note delivered twice still counts once.
    """
    df = _raw(spark, tables_dir, name, multi_line=True)
    if "note_id" not in df.columns:
        df = df.withColumn("note_id", F.xxhash64(*NOTE_COLUMNS[1:]))
    return df.select(
        F.col("note_id").cast("bigint").alias("note_id"),
        *[F.col(c).cast("string").alias(c) for c in NOTE_COLUMNS[1:]],
    )
