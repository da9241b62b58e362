"""Merging deliveries of stays into a stored cohort table.

Patients are spread over hash buckets. A merge reads only the buckets that the
delivery touches, adds its typed and score-filtered stays, keeps each patient's
latest stay and writes those buckets into a folder of its own. One file in
``commits``, written last, makes them the newest. A failed merge therefore leaves
the table as it was, and merging the same delivery again changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cohortml.operators.cleaning import TYPED_STAY_COLUMNS, filter_scored_stays, typed_stays
from cohortml.operators.cohort import latest_stay
from cohortml.session import materialize

_TYPED_SCHEMA = (
    "stay_id string, patient_id string, gender string, expire_flag string, intime timestamp_ntz, "
    "outtime timestamp_ntz, age double, sapsi_first double, sapsi_min double, sapsi_max double, "
    "sofa_first double, sofa_min double, sofa_max double"
)
_COMMIT_SCHEMA = "version int, buckets int, bucket int, folder string"
# Buckets of a new table; an existing one keeps its number.
BUCKETS = 32


def _newest(spark: SparkSession, table_path: str) -> list[Row]:
    """The newest committed folder of every bucket; none before the first merge."""
    try:
        commits = spark.read.schema(_COMMIT_SCHEMA).parquet(f"{table_path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return []
    newest = F.max(F.struct("version", "buckets", "folder")).alias("newest")
    return commits.groupBy("bucket").agg(newest).select("bucket", "newest.*").collect()


def _read(spark: SparkSession, table_path: str, buckets: list[Row]) -> DataFrame:
    paths = [f"{table_path}/{b.folder}/bucket={b.bucket}" for b in buckets]
    if not paths:
        return spark.createDataFrame([], _TYPED_SCHEMA)
    return spark.read.schema(_TYPED_SCHEMA).parquet(*paths).select(*TYPED_STAY_COLUMNS)


def read_cohort(spark: SparkSession, table_path: str) -> DataFrame:
    """The newest version of the stored cohort table (empty before the first merge)."""
    return _read(spark, table_path, _newest(spark, table_path))


def merge_delivery(spark: SparkSession, table_path: str, raw_delivery: DataFrame, buckets: int = BUCKETS) -> DataFrame:
    """Merge one delivery of raw stays into the cohort table and return the new version.

    A stay replaces the stored one for its patient only if it is later by
    admission time, ties going to the greater stay id. ``buckets`` counts for a
    new table only. One merge may run at a time.
    """
    newest = _newest(spark, table_path)
    version = max((b.version for b in newest), default=0) + 1
    buckets = newest[0].buckets if newest else buckets
    bucket = F.pmod(F.xxhash64("patient_id"), F.lit(buckets)).cast("int").alias("bucket")
    incoming = materialize(latest_stay(filter_scored_stays(typed_stays(raw_delivery)).select(*TYPED_STAY_COLUMNS)))
    touched = {r.bucket for r in incoming.select(bucket).distinct().collect()}
    if touched:
        stored = _read(spark, table_path, [b for b in newest if b.bucket in touched])
        merged = latest_stay(stored.unionByName(incoming)).select("*", bucket)
        folder = f"version-{version}-{uuid.uuid4().hex}"
        merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{table_path}/{folder}")
        commit = spark.createDataFrame([(version, buckets, b, folder) for b in sorted(touched)], _COMMIT_SCHEMA)
        commit.coalesce(1).write.mode("append").parquet(f"{table_path}/commits")
    return read_cohort(spark, table_path)
