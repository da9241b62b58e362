"""Headered CSV files as all-text tables registered for SQL.

Every column is read as text: no type inference, which would need an extra
pass over the file and could silently change ids such as ``007``. Empty fields,
quoted or not, come back as ``''`` rather than NULL, so empty ids still join
and count. Quoted fields may hold commas, doubled quotes and, with
``multi_line=True``, line breaks; finding the records then takes a second pass over
the file, so it is opt-in.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortml.sources.csv_records import csv_records


def table_name_from_path(path: str) -> str:
    """The view name for a CSV path: the word characters before a final ``.csv``, or
    at the very end; the path itself when it ends otherwise.

    ``data/icustay_detail.csv`` gives ``icustay_detail``, ``my-file.csv`` gives
    ``file``, ``a.csv.gz`` gives ``gz`` and ``dir/`` stays ``dir/``.
    """
    match = re.search(r"([A-Za-z0-9_]+)(\.csv)?\Z", path)
    return match[1] if match else path


def read_csv_text(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read a headered CSV with every column as text and empty fields as ``''``.

    All files at ``path`` must have the same columns in the same order.
    """
    options = {"quote": '"', "escape": '"', "mode": "FAILFAST"}
    df = spark.read.options(header=True, inferSchema=False, multiLine=multi_line, **options).csv(path)
    if multi_line:
        # Spark's own reader gives a file with line breaks in fields to one task. It
        # only names the columns here.
        names = df.columns
        schema = ", ".join(f"c{i} string" for i in range(len(names)))
        fields = csv_records(spark, path).select(F.from_csv("record", schema, options).alias("r"))
        df = fields.select([F.col(f"r.c{i}").alias(c) for i, c in enumerate(names)])
    return df.select([F.coalesce(F.col(f"`{c}`"), F.lit("")).alias(c) for c in df.columns])


def load_csv_table(
    spark: SparkSession, path: str, name: str | None = None, multi_line: bool = False
) -> DataFrame:
    """Read a headered CSV as text and register it as a temporary view.

    ``name`` defaults to :func:`table_name_from_path`. Returns the DataFrame,
    which is also queryable as ``spark.table(name)``.
    """
    view = name if name is not None else table_name_from_path(path)
    df = read_csv_text(spark, path, multi_line=multi_line)
    df.createOrReplaceTempView(f"`{view}`")
    return df
