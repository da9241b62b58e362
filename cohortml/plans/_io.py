"""Writing a job's result table and handing it back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortml.session import scratch_path


def write_table(spark: SparkSession, df: DataFrame, name: str, output: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to ``output`` (default: a new scratch folder) and read it back."""
    path = output or scratch_path(spark, name)
    df.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)
