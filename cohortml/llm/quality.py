"""Quality rules whose limits follow from each source's own texts.

Every document is measured once. Quantile sketches, counts of logarithmic bins
that add up across tasks, describe each measure per language and source. A
document fails when a measure lies far outside the middle half of its group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortml.llm.arrays import text_chunks, word_runs, words
from cohortml.session import materialize

WINDOW_WORDS = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30
# A bin's values differ by at most 2 %.
BIN_RATIO = 1.02
# A group's quartiles count as its documents, its language's as so many more; a
# language's are weighted in the same way against those of all texts.
WIDER_WEIGHT = 20
# How many times the middle half's width a measure may lie beyond it, and the
# least width assumed, so that a measure that hardly varies rejects nothing.
FENCE = 6.0
MEASURES = {
    "symbols": ("n_symbols", "n_words", 0.05),
    "capitals": ("n_capitals", "word_chars", 0.04),
    "word_length": ("word_chars", "n_words", 0.5),
    "repeated_lines": ("n_dup_lines", "n_lines", 0.06),
    # Narrow enough for a limit below MAX_REPEATED_PERCENT.
    "repeated_words": ("n_repeat_words", "n_words", 0.03),
    "echoed_words": ("n_echoes", "n_words", 0.05),
}

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_capitals", "n_echoes")


def _repeated_words(codes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Per row, the words inside a window that its text holds more than once."""
    runs = word_runs(codes, WINDOW_WORDS)
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(row[: len(runs)] == row[WINDOW_WORDS - 1 :]) if len(runs) else np.zeros(0, np.int64)
    order = np.lexsort((runs[at], row[at]))
    run, own = runs[at][order], row[at][order]
    same = (run[1:] == run[:-1]) & (own[1:] == own[:-1])
    twice = np.zeros(len(at), bool)
    twice[1:] |= same
    twice[:-1] |= same
    change = np.zeros(len(codes) + 1, np.int64)
    hit = at[order][twice]
    change[hit] += 1
    change[hit + WINDOW_WORDS] -= 1
    covered = np.cumsum(change[:-1]) > 0
    return np.bincount(row[covered], minlength=len(first) - 1)


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts: list[np.ndarray] = [np.zeros((0, len(_COUNTS)), np.int64)]
        for _, data, bounds in text_chunks(batch["text"]):
            codes, starts, ends, first = words(data, bounds)
            rows = len(bounds) - 1
            total = lambda flags: np.diff(np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])[bounds])
            letters = (data & 0xC0) != 0x80
            inside = np.zeros(len(data) + 1, np.int8)
            inside[starts] += 1
            inside[ends] -= 1
            letters &= np.cumsum(inside[:-1], dtype=np.int8) > 0
            lines, again = np.zeros(rows, np.int64), np.zeros(rows, np.int64)
            raw = data.tobytes()
            for i in range(rows):
                own = [x for x in raw[bounds[i] : bounds[i + 1]].split(b"\n") if x and not x.isspace()]
                lines[i], again[i] = len(own), len(own) - len(set(own))
            echo = np.append(codes[1:] == codes[:-1], False)
            echo[first[1:-1][first[1:-1] > 0] - 1] = False
            parts.append(
                np.column_stack(
                    [
                        np.diff(first),
                        total(letters),
                        total(_SYMBOL[data]),
                        again,
                        _repeated_words(codes, first),
                        lines,
                        total((data >= 65) & (data <= 90)),
                        np.diff(np.concatenate([[0], np.cumsum(echo[: len(codes)])])[first]),
                    ]
                )
            )
        counts = np.concatenate(parts)
        yield pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["lang"], batch["source"], *(pa.array(c) for c in counts.T.copy())],
            ["doc_id", "lang", "source", *_COUNTS],
        )


def _quantile(at: float) -> Column:
    """The first bin at which the running count reaches the share ``at``."""
    return F.min(F.when(F.col("upto") >= at * F.col("total"), F.col("value")))


def thresholds(measured: DataFrame) -> DataFrame:
    """``lang``, ``source``, ``measure``, ``low`` and ``high`` from merged sketches."""
    ratios = [
        F.struct(F.lit(name).alias("measure"), (F.col(part) / F.greatest(F.col(whole), F.lit(1))).alias("x"))
        for name, (part, whole, _) in MEASURES.items()
    ]
    bin_ = F.when(F.col("m.x") > 0, F.ceil(F.log(BIN_RATIO, F.col("m.x")))).cast("int")
    sketch = (
        measured.where(~F.col("base_failed"))
        .select("lang", "source", F.explode(F.array(*ratios)).alias("m"))
        .groupBy("lang", "source", "m.measure", bin_.alias("bin"))
        .agg(F.count("*").alias("docs"))
    )
    groups = sketch.select("lang", "source").distinct()
    # Every sketch counts for its source, its language and all texts.
    levels = F.array(
        F.struct(F.lit(2).alias("level"), "lang", "source"),
        F.struct(F.lit(1).alias("level"), "lang", F.lit("").alias("source")),
        F.struct(F.lit(0).alias("level"), F.lit("").alias("lang"), F.lit("").alias("source")),
    )
    merged = (
        sketch.select(F.explode(levels).alias("g"), "measure", "bin", "docs")
        .groupBy("g", "measure", "bin")
        .agg(F.sum("docs").alias("docs"))
    )
    whole = Window.partitionBy("g", "measure")
    upto = F.sum("docs").over(whole.orderBy(F.col("bin").asc_nulls_first()))
    quartiles = (
        merged.withColumn("upto", upto)
        .withColumn("total", F.sum("docs").over(whole))
        .withColumn("value", F.coalesce(F.pow(F.lit(BIN_RATIO), F.col("bin")), F.lit(0.0)))
        .groupBy("g", "measure")
        .agg(_quantile(0.25).alias("q1"), _quantile(0.75).alias("q3"), F.max("total").alias("docs"))
    )
    by_level = groups.select("lang", "source", F.explode(levels).alias("g")).join(quartiles, "g")
    own = lambda level: F.max(F.when(F.col("g.level") == level, F.struct("q1", "q3", "docs"))).alias(f"level{level}")
    choice = by_level.groupBy("lang", "source", "measure").agg(own(0), own(1), own(2))
    width, blended = F.lit(0.0), []
    for name, (_, _, least) in MEASURES.items():
        width = F.when(F.col("measure") == name, F.lit(least)).otherwise(width)
    for q in ("q1", "q3"):
        value = F.col(f"level0.{q}")
        for level in ("level1", "level2"):
            docs = F.col(f"{level}.docs")
            value = (F.col(f"{level}.{q}") * docs + value * WIDER_WEIGHT) / (docs + WIDER_WEIGHT)
        blended.append(value.alias(q))
    limits = choice.select("lang", "source", "measure", *blended)
    reach = F.lit(FENCE) * F.greatest(F.col("q3") - F.col("q1"), width)
    return limits.select("lang", "source", "measure", (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high"))


def judge_quality(docs: DataFrame) -> DataFrame:
    """Measure every document and say whether it passes the quality rules.

    ``docs`` needs ``doc_id``, ``text``, ``lang`` and ``source``; other columns are
    ignored. A null text has no words; a null language or source is a group of its
    own. ``base_failed`` marks texts under 20 words or with over 30 % of their words
    in repeated windows; they fail, and they do not shape the limits. The rest is
    ``kept`` if every measure lies within its group's limits. Small groups lean on their
    language and on all texts (see ``WIDER_WEIGHT``), less with every document.
    """
    docs = docs.select("doc_id", "text", *(F.coalesce(F.col(c).cast("string"), F.lit("?")).alias(c) for c in ("lang", "source")))
    counts = docs.mapInArrow(_measure, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in _COUNTS))
    short = F.col("n_words") < MIN_WORDS
    repetitive = 100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    measured = materialize(counts.withColumn("base_failed", short | repetitive))
    limits = thresholds(measured).groupBy("lang", "source").agg(
        F.map_from_entries(F.collect_list(F.struct("measure", F.struct("low", "high")))).alias("limits")
    )
    fits = F.lit(True)
    for name, (part, whole, _) in MEASURES.items():
        value, limit = F.col(part) / F.greatest(F.col(whole), F.lit(1)), F.element_at("limits", name)
        fits = fits & value.between(limit["low"], limit["high"])
    judged = measured.join(limits, ["lang", "source"], "left")
    kept = ~F.col("base_failed") & F.coalesce(fits, F.lit(True))
    return judged.select("doc_id", *_COUNTS, "base_failed", kept.alias("kept"))
