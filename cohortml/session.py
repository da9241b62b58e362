"""Where jobs keep intermediate and output tables.

Jobs that must cut lineage or write a table use the shared folder named by
``spark.checkpoint.dir``. The setting is read from the session; only a local
session without one gets a fresh private folder, so tests and laptops work
without configuration while a cluster must name a shared location.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint folder, setting it only when unset."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        try:
            configured = spark.conf.get("spark.checkpoint.dir")
        except Exception:
            configured = None
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir()
    if sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="cohortml-checkpoints-"))
        return sc.getCheckpointDir()
    raise RuntimeError(
        "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
    )


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one job run."""
    return f"{checkpoint_root(spark).rstrip('/')}/cohortml/{name}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder and return a DataFrame reading it back.

    Used where later steps must see exactly the same partitions and rows as an
    earlier pass (partition-local numbering), and to cut long lineages, so a
    lost executor recomputes from the written copy instead of the whole plan.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
