"""Large CSV files whose quoted fields hold line breaks, read by many tasks.

Where a record ends depends on whether a line break lies inside quotes, that is on
the number of quotes before it, back to the start of the file. One pass over the lines
counts the quotes of every split. It also keeps what stands before the first and after
the last record end, for both an even and an odd number of quotes before the split,
because that number is known only when all splits are counted. A second pass then cuts
each split into whole records, and the few records that cross splits are put together
from the kept pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortml.session import materialize

_ENDS_SCHEMA = "file string, start long, odd boolean, ends array<boolean>, head string, tails array<string>"


def _split_runs():
    """A function that cuts batches of lines into runs of one split each.

    Everything that runs inside tasks is nested, so that executors need no package.
    """

    def runs(batches):
        import numpy as np

        for batch in batches:
            if batch.num_rows == 0:
                continue
            file, start = (batch[c].to_numpy(zero_copy_only=False) for c in ("file", "start"))
            cuts = np.flatnonzero((file[1:] != file[:-1]) | (start[1:] != start[:-1])) + 1
            for a, b in zip([0, *cuts.tolist()], [*cuts.tolist(), batch.num_rows]):
                yield (file[a], int(start[a])), batch.slice(a, b - a)

    return runs


def _split_ends():
    """What each split holds before its first and after its last record end."""
    runs = _split_runs()

    def ends(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        def row(key):
            text = lambda lines: "\n".join(lines) if lines else None
            return {"file": key[0], "start": key[1], "odd": bool(odd), "ends": seen, "head": text(head), "tails": [text(t) for t in tails]}

        out, last = [], None
        for key, part in runs(batches):
            if key != last:
                if last is not None:
                    out.append(row(last))
                # Indexed by whether the quotes before the split are odd.
                last, odd, seen, head, tails = key, 0, [False, False], [], [[], []]
            quotes = pc.count_substring(part["value"], '"').to_numpy(zero_copy_only=False)
            after = (odd + np.cumsum(quotes)) % 2
            lines = part["value"]
            for before in (0, 1):
                closing = np.flatnonzero(after == before)
                if before and not seen[1]:
                    head += lines[: closing[0] + 1 if len(closing) else None].to_pylist()
                if len(closing):
                    seen[before], tails[before] = True, []
                tails[before] += lines[closing[-1] + 1 if len(closing) else 0 :].to_pylist()
            odd = after[-1]
        if last is not None:
            out.append(row(last))
        schema = pa.schema(
            [("file", pa.string()), ("start", pa.int64()), ("odd", pa.bool_()), ("ends", pa.list_(pa.bool_())), ("head", pa.string()), ("tails", pa.list_(pa.string()))]
        )
        yield from pa.Table.from_pylist(out, schema).to_batches()

    return ends


def _whole_records():
    """The records that begin and end in one split; the first one of a file is its header."""
    runs = _split_runs()

    def records(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        last = None
        for key, part in runs(batches):
            if key != last:
                last, odd = key, part["before"][0].as_py()
                # Lines up to the first record end belong to an earlier split, or to the header.
                held, skip = [], odd or key[1] == 0
            lines = pa.concat_arrays([pa.array(held, part["value"].type), part["value"]])
            quotes = pc.count_substring(part["value"], '"').to_numpy(zero_copy_only=False)
            closing = np.flatnonzero((odd + np.cumsum(quotes)) % 2 == 0) + len(held)
            odd = (odd + int(quotes.sum())) % 2
            end = int(closing[-1]) + 1 if len(closing) else 0
            held = lines[end:].to_pylist()
            bounds = pa.array(np.concatenate([[0], closing + 1]), pa.int32())
            whole = pc.binary_join(pa.ListArray.from_arrays(bounds, lines[:end]), "\n")
            if skip and len(whole):
                whole, skip = whole[1:], False
            yield pa.RecordBatch.from_arrays([whole], ["record"])

    return records


def csv_records(spark: SparkSession, path: str) -> DataFrame:
    """``record``: the text of every record of the CSV files at ``path``, without headers.

    Quotes may stand only around fields and, doubled, inside quoted ones. Line ends may
    be LF or CR LF; those inside quotes are kept as they are.
    """
    lines = spark.read.option("lineSep", "\n").text(path).select(
        "value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start")
    )
    ends = materialize(lines.mapInArrow(_split_ends(), _ENDS_SCHEMA))
    # One row per split of a file.
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum(F.col("odd").cast("int")).over(earlier), F.lit(0)) % 2
    splits = materialize(ends.withColumn("before", before.cast("int")))
    # Both passes cut files alike unless the session's settings changed in between.
    counted = F.coalesce("before", F.raise_error(F.lit("files were split differently in two passes over the CSV")))
    told = lines.join(F.broadcast(splits.select("file", "start", "before")), ["file", "start"], "left")
    whole = told.select("value", "file", "start", counted.cast("int").alias("before")).mapInArrow(_whole_records(), "record string")

    odd = F.col("before") == 1
    closed = F.element_at("ends", F.col("before") + 1)
    pieces = F.array(
        F.struct(F.lit(0).alias("place"), F.lit(0).alias("begins"), F.when(odd, F.col("head")).alias("text")),
        F.struct(F.lit(1).alias("place"), F.lit(1).alias("begins"), F.when(~odd | closed, F.element_at("tails", F.col("before") + 1)).alias("text")),
    )
    is_header = (F.col("start") == 0) & ~closed
    parts = splits.select("file", "start", is_header.alias("header"), F.explode(pieces).alias("p")).where("p.text IS NOT NULL")
    so_far = Window.partitionBy("file").orderBy("start", "p.place")
    parts = parts.select("file", "start", "header", "p.*", F.sum("p.begins").over(so_far).alias("number"))
    crossing = parts.groupBy("file", "number").agg(
        F.array_sort(F.collect_list(F.struct("start", "place", "text"))).alias("parts"), F.max(F.col("header") & (F.col("begins") == 1)).alias("header")
    )
    joined = crossing.where(~F.col("header")).select(F.array_join("parts.text", "\n").alias("record"))
    record = F.when(F.endswith("record", F.lit("\r")), F.expr("left(record, length(record) - 1)")).otherwise(F.col("record"))
    return whole.unionByName(joined).select(record.alias("record")).where("record <> ''")
