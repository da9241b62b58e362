"""Tables kept as changes: every batch of a stream adds the rows of the keys it changed.

The current table is what ``merge`` makes of all rows ever added. It must give the same
result when rows come again or in another order, so a retried batch is harmless. To
keep reads cheap, batches are folded: their merged rows become the table's new base,
and reads take that base and the batches after it.

A fold first writes the base and then one small file whose name says how far the base
reaches. Until that file exists the fold does not count; after a stop at any moment the
earlier base and its batches still give the whole table. Folded batches stay on disk,
in folders that reads no longer list.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class _Fold(NamedTuple):
    upto: int  # the last batch in the base
    since: int  # where the batches before this fold were written
    base: str


class ChangeTable:
    """One such table: its folder, the columns of its rows and how rows are merged."""

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: Callable[[DataFrame], DataFrame]):
        self.spark, self.path, self.schema, self.merge = spark, path.rstrip("/"), schema, merge

    def _rows(self, folder: str) -> DataFrame | None:
        try:
            return self.spark.read.schema(f"{self.schema}, batch int").parquet(folder)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def _newest(self) -> _Fold | None:
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True)
        try:
            paths = [r.path for r in files.load(f"{self.path}/folds").select("path").collect()]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None
        names = [p.rsplit("/", 2)[-2].split("-") for p in paths]
        folds = [_Fold(int(upto), int(since), f"{self.path}/bases/{base}") for upto, since, base in names]
        return max(folds, default=None)

    def _stored(self, last: int | None = None) -> tuple[DataFrame | None, list[DataFrame]]:
        """The base, if there is one, and the batches after it, up to ``last`` if it is given."""
        fold = self._newest()
        upto = fold.upto if fold else -1
        # A batch that began during the last fold may stand with the batches before it.
        starts = {fold.since, upto + 1} if fold else {0}
        later = [self._rows(f"{self.path}/changes/{s}") for s in sorted(starts)]
        later = [rows.where(F.col("batch") > upto) for rows in later if rows is not None]
        if last is not None:
            later = [rows.where(F.col("batch") <= last) for rows in later]
        base = self.spark.read.schema(self.schema).parquet(fold.base) if fold else None
        return base, [rows.drop("batch") for rows in later]

    def _together(self, base: DataFrame | None, later: list[DataFrame]) -> DataFrame:
        rows = self.spark.createDataFrame([], self.schema) if base is None else base
        for more in later:
            rows = rows.unionByName(more)
        return rows

    def stored_rows(self, last: int | None = None) -> DataFrame:
        """What a read merges: the base and all later batches, up to ``last`` if it is given."""
        return self._together(*self._stored(last))

    def read(self) -> DataFrame:
        """The table as of the last finished batch."""
        base, later = self._stored()
        # A base is merged already, so without later rows it is the table.
        if base is not None and all(rows.isEmpty() for rows in later):
            return base
        return self.merge(self._together(base, later))

    def fold(self, last: int) -> None:
        """Make the merged rows of all batches up to ``last``, which must be finished, the new base."""
        fold = self._newest()
        if fold and fold.upto >= last:
            return
        name = uuid.uuid4().hex
        self.merge(self.stored_rows(last)).write.parquet(f"{self.path}/bases/{name}")
        since = fold.upto + 1 if fold else 0
        marker = self.spark.range(1).coalesce(1)
        marker.write.parquet(f"{self.path}/folds/{last}-{since}-{name}")

    def writer(self, fold_every: int | None = None) -> Callable[[DataFrame, int], None]:
        """A function for ``foreachBatch`` that adds each batch, and folds after every so many."""

        def write(batch: DataFrame, batch_id: int) -> None:
            fold = self._newest()
            batch.write.mode("append").parquet(f"{self.path}/changes/{fold.upto + 1 if fold else 0}/batch={batch_id}")
            if fold_every and (batch_id + 1) % fold_every == 0:
                self.fold(batch_id)

        return write
