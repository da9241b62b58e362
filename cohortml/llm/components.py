"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.session import materialize


def _toward_least(edges: DataFrame, source: str, target: str) -> DataFrame:
    """Every edge with the smallest neighbour of its ``source`` as ``least``."""
    least = edges.groupBy(source).agg(F.min(target).alias("least"))
    return edges.join(least, source)


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component``, the smallest node it is connected with.

    Nodes appear if an edge names them. Alternates two steps until nothing
    changes: every node ties its larger neighbours, then its smaller ones, to
    the smallest. The number of edges never grows and falls to one per node.
    """
    links = edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where("u > v").distinct()
    before = None
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _toward_least(both, "u", "v").where("v > u")
        links = larger.select(F.col("v").alias("u"), F.least("least", "u").alias("v")).distinct()
        smaller = _toward_least(links, "u", "v")
        links = smaller.select(F.explode(F.array(F.struct("u", F.col("least").alias("v")), F.struct(F.col("v").alias("u"), F.col("least").alias("v")))).alias("e"))
        links = materialize(links.select("e.u", "e.v").where("u > v").distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
