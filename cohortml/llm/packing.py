"""Batches of similar lengths with the least padding that a few buckets allow.

The lengths of all texts form one small histogram. Dynamic programming over it
finds the bucket limits with the least padding in total; inside each bucket,
batches are filled up to a token budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SHARD_ROWS = 16_384


def bucket_limits(counts: dict[int, tuple[int, int]], buckets: int) -> list[int]:
    """The limits that minimise padding.

    ``counts`` maps an upper length to the number of texts counted under it and
    the sum of their lengths. Every text is padded to the first limit that holds it.
    """
    edges = sorted(counts)
    n = len(edges)
    rows = np.concatenate([[0.0], np.cumsum([float(counts[e][0]) for e in edges])])
    tokens = np.concatenate([[0.0], np.cumsum([float(counts[e][1]) for e in edges])])
    cost = np.full(n + 1, np.inf)
    cost[0] = 0
    choices = []
    for _ in range(min(buckets, n)):
        # The padding if the last bucket ends at j and begins after i.
        total = [cost[:j] + edges[j - 1] * (rows[j] - rows[:j]) - (tokens[j] - tokens[:j]) for j in range(1, n + 1)]
        choices.append([0, *(int(t.argmin()) for t in total)])
        cost = np.array([np.inf, *(t.min() for t in total)])
    limits, at = [], n
    for choice in reversed(choices):
        limits.append(edges[at - 1])
        at = choice[at]
    return limits[::-1]


def byte_tokens() -> Column:
    """Tokens of a text under a byte vocabulary, with one that ends the text."""
    return F.coalesce(F.octet_length("text"), F.lit(0)) + 1


def pack(
    docs: DataFrame,
    length: Column | None = None,
    max_tokens: int = 8192,
    batch_tokens: int = 65_536,
    buckets: int = 12,
    step: int = 64,
) -> DataFrame:
    """Assign every text to batches of at most ``batch_tokens`` padded tokens.

    ``docs`` needs ``doc_id``; ``length`` gives a text's tokens (by default those of
    ``byte_tokens`` over ``text``) and counts as one if null or less. Texts over
    ``max_tokens`` are cut into consecutive pieces; nothing is dropped. Bucket
    limits are multiples of ``step``. Returns a row per piece: ``doc_id``,
    ``piece``, ``start`` and ``length`` in tokens, ``bucket`` (the padded length),
    and ``shard`` and ``batch``, which with the bucket name its batch.
    """
    if max_tokens % step or batch_tokens < max_tokens:
        raise ValueError("max_tokens must be a multiple of step and at most batch_tokens")
    tokens = F.greatest(F.coalesce(length if length is not None else byte_tokens(), F.lit(1)), F.lit(1)).cast("long")
    whole = docs.select("doc_id", tokens.alias("tokens"))
    pieces = whole.select("doc_id", "tokens", F.explode(F.sequence(F.lit(0), ((F.col("tokens") - 1) / max_tokens).cast("int"))).alias("piece"))
    start = F.col("piece").cast("long") * max_tokens
    pieces = pieces.select("doc_id", "piece", start.alias("start"), F.least(F.col("tokens") - start, F.lit(max_tokens)).alias("length"))
    edge = (F.ceil(F.col("length") / step) * step).alias("edge")
    # At most max_tokens / step rows.
    histogram = pieces.groupBy(edge).agg(F.count("*").alias("n"), F.sum("length").alias("tokens")).collect()
    counts = {r.edge: (r.n, r.tokens) for r in histogram}
    bucket, shards = F.lit(max_tokens), F.lit(1)
    limits = bucket_limits(counts, buckets) if counts else []
    for limit in reversed(limits):
        held = sum(n for e, (n, _) in counts.items() if e <= limit and not any(e <= x < limit for x in limits))
        bucket = F.when(F.col("length") <= limit, limit).otherwise(bucket)
        shards = F.when(F.col("length") <= limit, held // SHARD_ROWS + 1).otherwise(shards)
    placed = pieces.withColumn("bucket", bucket).withColumn("shard", F.pmod(F.xxhash64("doc_id", "piece"), shards).cast("int"))
    number = F.row_number().over(Window.partitionBy("bucket", "shard").orderBy(F.xxhash64("doc_id", "piece"), "doc_id", "piece"))
    batch = F.floor((number - 1) / F.floor(F.lit(batch_tokens) / F.col("bucket")))
    return placed.withColumn("batch", batch)
