"""Seeded hashes that make splits and draws repeatable.

A random split or sample in Spark depends on how the rows happen to be
partitioned. Hashing a key with a seed instead gives the same answer on any
cluster, any partitioning and any engine that has MD5.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _hex_prefix_value(text: Column, digits: int) -> Column:
    return F.conv(F.substring(F.md5(text), 1, digits), 16, 10).cast("bigint")


def unit_interval_hash(key: Column, seed: int = 11) -> Column:
    """First 8 hex digits of ``md5('<seed>:' || key)`` as an integer, divided by 2^32.

    A value in [0, 1) that depends only on the seed and the key.
    """
    text = F.concat(F.lit(f"{seed}:"), key.cast("string"))
    return _hex_prefix_value(text, 8) / F.lit(4294967296.0)


def draw_number(draw_id: Column, seed: int = 11) -> Column:
    """First 15 hex digits of ``md5('<seed>:draw:' || draw_id)`` as a non-negative bigint."""
    text = F.concat(F.lit(f"{seed}:draw:"), draw_id.cast("string"))
    return _hex_prefix_value(text, 15)
