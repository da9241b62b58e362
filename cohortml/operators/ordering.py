"""Running totals and global ranks without a single-partition window.

A window ordered over a whole table (``Window.orderBy`` with no partition) runs
in one task. Curve areas, term ranks and the balancing draw all need such
running totals, and one model run or one class may hold a third of all rows,
so a window partitioned by that key is no better. This helper spreads the work:

1. range-partition the rows on (groups, order) -- Spark samples the keys to
   pick balanced boundaries -- and sort within each partition;
2. in each partition, compute running totals per group in one pass
   (``mapInPandas`` over Arrow batches, vectorized ``cumsum``);
3. write that result once to the checkpoint folder, so every later read sees
   identical partitions;
4. total each (partition, group) -- at most partitions + groups rows -- and
   turn them into offsets with a small window;
5. join the offsets back and add them.

Every row keeps its own values; nothing is sampled or capped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from cohortml.session import materialize

PART = "_part"


def partition_count(df: DataFrame) -> int:
    """The session's number of shuffle partitions."""
    spark = df.sparkSession
    try:
        return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    except Exception:
        return 200


def running_totals(
    df: DataFrame,
    order_by: Sequence[Column],
    sums: Sequence[str],
    partition_by: Sequence[str] = (),
    prefix: str = "cum_",
    num_partitions: int | None = None,
) -> DataFrame:
    """Add inclusive running totals of the long columns ``sums``.

    Rows are ordered by ``order_by`` within each ``partition_by`` group; the
    total of a row includes itself and every earlier row of its group. Rows
    that tie on the ordering are taken in an arbitrary but fixed order, so
    pass a unique ordering when ties matter. Group keys must not be NULL.
    Returns the input columns plus ``<prefix><name>`` for each sum column.
    """
    groups = list(partition_by)
    sums = list(sums)
    keys = [F.col(c) for c in groups] + list(order_by)
    n = num_partitions or partition_count(df)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)

    base_fields = list(ranged.schema.fields)
    out_schema = StructType(
        base_fields
        + [StructField(f"{prefix}{c}", LongType(), False) for c in sums]
        + [StructField(PART, IntegerType(), False)]
    )
    out_names = [f.name for f in out_schema.fields]

    def local_totals(batches):
        import numpy as np
        from pyspark import TaskContext

        part = TaskContext.get().partitionId()
        carry_key = None
        carry = np.zeros(len(sums), dtype=np.int64)
        for pdf in batches:
            if len(pdf) == 0:
                continue
            values = pdf[sums].to_numpy(dtype=np.int64)
            if groups:
                key_frame = pdf[groups]
                # Rows arrive sorted by group, so each group is one contiguous run.
                change = np.ones(len(pdf), dtype=bool)
                same = np.ones(len(pdf) - 1, dtype=bool)
                for g in groups:
                    col = key_frame[g].to_numpy()
                    same &= col[1:] == col[:-1]
                change[1:] = ~same
                run_id = np.cumsum(change) - 1
                totals = np.cumsum(values, axis=0)
                starts = np.flatnonzero(change)
                before = np.zeros((len(starts), len(sums)), dtype=np.int64)
                before[1:] = totals[starts[1:] - 1]
                totals = totals - before[run_id]
                first_key = tuple(key_frame.iloc[0].tolist())
                if carry_key is not None and first_key == carry_key:
                    totals[run_id == 0] += carry
                carry_key = tuple(key_frame.iloc[-1].tolist())
                carry = totals[-1].copy()
            else:
                totals = np.cumsum(values, axis=0) + carry
                carry = totals[-1].copy()
            out = pdf.copy()
            for j, c in enumerate(sums):
                out[f"{prefix}{c}"] = totals[:, j]
            out[PART] = np.int32(part)
            yield out[out_names]

    local = materialize(ranged.mapInPandas(local_totals, out_schema))

    part_totals = local.groupBy(PART, *groups).agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    w = Window.orderBy(F.col(PART)).rowsBetween(Window.unboundedPreceding, -1)
    if groups:
        w = Window.partitionBy(*groups).orderBy(F.col(PART)).rowsBetween(
            Window.unboundedPreceding, -1
        )
    offsets = part_totals.select(
        PART,
        *groups,
        *[F.coalesce(F.sum(f"_tot_{c}").over(w), F.lit(0)).alias(f"_off_{c}") for c in sums],
    )
    # Only a partition's first group can have begun before it, so at most one
    # offset per partition is not zero: a table of bounded size.
    begun = F.lit(False)
    for c in sums:
        begun = begun | (F.col(f"_off_{c}") != 0)
    joined = local.join(F.broadcast(offsets.where(begun)), [PART, *groups], "left")
    return joined.select(
        *[F.col(f"`{f.name}`") for f in base_fields],
        *[(F.col(f"{prefix}{c}") + F.coalesce(F.col(f"_off_{c}"), F.lit(0))).alias(f"{prefix}{c}") for c in sums],
    )


def global_rank(df: DataFrame, order_by: Sequence[Column], name: str = "rank") -> DataFrame:
    """Add a 0-based position of every row in the total order ``order_by``."""
    counted = df.withColumn("_one", F.lit(1).cast("long"))
    ranked = running_totals(counted, order_by, ["_one"], prefix="_cum")
    return ranked.withColumn(name, F.col("_cum_one") - 1).drop("_one", "_cum_one")
