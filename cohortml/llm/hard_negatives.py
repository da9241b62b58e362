"""Hard negatives: for an anchor and a positive, the best scores of other labels just below.

Scores are inner products of whole-numbered vectors and must be exact. Fast matrix
products work on floats, which hold whole numbers only up to a limit, so vectors are
reduced modulo several small primes. Every product modulo a prime fits a 32-bit float,
and the Chinese remainder theorem gives the signed score back.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortml.llm.arrays import joined
from cohortml.llm.vector_search import matrix
from cohortml.session import materialize

# Anchors sent to every task at once, and scores held at once.
BLOCK_ANCHORS = 8192
CHUNK_SCORES = 1 << 21
# Components multiplied in one product.
SLICE = 4096
_NONE = -(1 << 62)


def small_primes(width: int, largest: float) -> list[int]:
    """Primes whose products of ``width`` components stay exact and that tell scores up to ``largest`` apart."""
    half = int(((2**24 - 1) / min(max(width, 1), SLICE)) ** 0.5)
    chosen, product, p = [], 1, 2 * half + 1
    # Twice the needed range, so that rounding never meets its border.
    while product <= 4 * largest + 4:
        if all(p % q for q in range(3, int(p**0.5) + 1, 2)):
            chosen.append(p)
            product *= p
        p -= 2
    return chosen


def _balanced(x: np.ndarray, p: int) -> np.ndarray:
    """Whole numbers modulo ``p``, between -p/2 and p/2."""
    return x - np.float32(p) * np.rint(x * np.float32(1 / p))


def residues(m: np.ndarray, primes: list[int]) -> list[np.ndarray]:
    """A matrix of whole numbers modulo every prime, as floats."""
    return [((m + p // 2) % p - p // 2).astype(np.float32) for p in primes]


def exact_products(a: list[np.ndarray], b: list[np.ndarray], primes: list[int]) -> np.ndarray:
    """Inner products of all rows of two matrices, from their residues."""
    digits: list[np.ndarray] = []
    for i, p in enumerate(primes):
        width = a[i].shape[1]
        rest = np.zeros((len(a[i]), len(b[i])), np.float32)
        for at in range(0, width, SLICE):
            rest = _balanced(rest + _balanced(a[i][:, at : at + SLICE] @ b[i][:, at : at + SLICE].T, p), p)
        for q, digit in zip(primes, digits):
            rest = _balanced((rest - digit) * np.float32(_signed_inverse(q, p)), p)
        digits.append(rest)
    total = digits[-1].astype(np.int64)
    for p, digit in zip(primes[-2::-1], digits[-2::-1]):
        total = total * p + digit.astype(np.int64)
    return total


def _signed_inverse(q: int, p: int) -> int:
    inverse = pow(q, -1, p)
    return inverse - p if inverse > p // 2 else inverse


class _Best:
    """The ``k`` highest scores of every anchor; rows must come by ascending id."""

    def __init__(self, anchors: int, k: int):
        self.scores, self.ids = np.full((anchors, k), _NONE), np.zeros((anchors, k), np.int64)

    @property
    def floor(self) -> np.ndarray:
        """What a later row must exceed."""
        return self.scores[:, -1:]

    def add(self, fits: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        anchor, row = np.nonzero(fits)
        if not len(anchor):
            return
        k = self.scores.shape[1]
        touched = np.unique(anchor)
        anchor, ids, scores = (
            np.concatenate([np.repeat(touched, k), anchor]),
            np.concatenate([self.ids[touched].ravel(), ids[row]]),
            np.concatenate([self.scores[touched].ravel(), scores[anchor, row]]),
        )
        order = np.lexsort((ids, -scores, anchor))
        first = np.searchsorted(anchor[order], touched)
        picked = order[first[:, None] + np.arange(k)]
        self.scores[touched], self.ids[touched] = scores[picked], ids[picked]


def _scan(anchors: pa.Table, width: int, primes: list[int], choose: Callable):
    """Score a task's rows against all anchors of a block and keep what ``choose`` picks.

    ``choose`` makes a function that takes scores, which pairs share a label, and ids;
    its attribute ``found`` lists (anchor, positive, row, score) columns at the end.
    """
    own = residues(matrix(joined(anchors["v"]), width), primes)
    own_ids, own_labels = (anchors[c].to_numpy()[:, None] for c in ("vec_id", "label"))
    step = max(1, CHUNK_SCORES // len(own_ids))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pick, result = choose()
        for batch in batches:
            for at in range(0, batch.num_rows, step):
                part = batch.slice(at, step)
                ids = part["vec_id"].to_numpy()
                scores = exact_products(own, residues(matrix(part["v"], width), primes), primes)
                scores[own_ids == ids] = _NONE
                pick(scores, own_labels == part["label"].to_numpy(), ids)
        columns = result()
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor", "positive", "vec_id", "score"])

    return scan


def _same_label(anchors: int, k: int):
    """Keep the highest scores of each anchor's own label."""

    def choose():
        best = _Best(anchors, k)

        def result():
            anchor, place = np.nonzero(best.scores > _NONE)
            return anchor, np.zeros(len(anchor), np.int64), best.ids[anchor, place], best.scores[anchor, place]

        return lambda scores, same, ids: best.add(same & (scores > best.floor), scores, ids), result

    return choose


def _in_windows(lows: np.ndarray, highs: np.ndarray, k: int):
    """Keep the highest scores of other labels within every positive's window."""

    def choose():
        best = [_Best(len(lows), k) for _ in lows.T]

        def pick(scores, same, ids):
            scores = np.where(same, _NONE, scores)
            for b, low, high in zip(best, lows.T[:, :, None], highs.T[:, :, None]):
                b.add((scores >= np.maximum(low, b.floor + 1)) & (scores <= high), scores, ids)

        def result():
            found = [(*np.nonzero(b.scores > _NONE), i, b) for i, b in enumerate(best)]
            columns = [(a, np.full(len(a), i), b.ids[a, place], b.scores[a, place]) for a, place, i, b in found]
            return [np.concatenate(c) for c in zip(*columns)]

        return pick, result

    return choose


def hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, low: int = 80, high: int = 100
) -> DataFrame:
    """The hardest rows of other labels for every anchor and each of its best positives.

    Both inputs need ``vec_id`` (unique), ``label`` and whole-numbered ``v``, as
    ``scaled_vectors`` gives; rows with a null in any of them take no part, other columns
    are ignored, and shorter vectors count as filled up with zeros. Scores are inner
    products and must fit 62 bits. Ties go to the smaller ``vec_id``.

    An anchor's positives are the first ``positives`` other rows of its label. A negative
    has another label and scores between ``low`` and ``high`` percent of the positive.
    Returns the first ``negatives`` of them, or all if fewer: ``anchor_id``,
    ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``. Anchors without a positive or negative have no rows.

    Anchors go to all tasks in blocks of about ``BLOCK_ANCHORS``; every block scans the
    vectors twice, so the work grows with anchors times vectors.
    """
    usable = lambda df: df.select("vec_id", F.col("label").cast("long").alias("label"), "v").dropna()
    vectors, anchors = materialize(usable(vectors)), usable(anchors)
    square = F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c)
    width, longest = vectors.agg(F.max(F.size("v")), F.max(square)).first()
    asked, widest, most = anchors.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
    out = vectors.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    )
    if not asked or not width:
        return out
    width = max(width, widest)
    primes = small_primes(width, (longest * most) ** 0.5)
    # Tasks see their rows by ascending id, so that a later equal score never wins.
    rows = vectors.sortWithinPartitions("vec_id")
    schema = "anchor long, positive long, vec_id long, score long"
    best = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "vec_id")
    first = lambda found, k: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
    blocks = -(-asked // BLOCK_ANCHORS)
    for b in range(blocks):
        block = anchors.where(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)) == b).toArrow()
        if not block.num_rows:
            continue
        scan = _scan(block, width, primes, _same_label(block.num_rows, positives))
        near = first(rows.mapInArrow(scan, schema), positives).toArrow()
        at = near["anchor"].to_numpy(), near["rank"].to_numpy() - 1
        ids, scores, lows, highs = (np.full((block.num_rows, positives), x) for x in (0, 0, 1, 0))
        ids[at], scores[at] = near["vec_id"].to_numpy(), near["score"].to_numpy()
        # The lowest and highest whole scores within the percentages.
        lows[at], highs[at] = -(-low * scores[at] // 100), high * scores[at] // 100
        scan = _scan(block, width, primes, _in_windows(lows, highs, negatives))
        found = materialize(first(rows.mapInArrow(scan, schema), negatives))
        names = pa.table(
            {
                "anchor": np.repeat(np.arange(block.num_rows), positives),
                "positive": np.tile(np.arange(positives), block.num_rows),
                "anchor_id": np.repeat(block["vec_id"].to_numpy(), positives),
                "positive_id": ids.ravel(),
                "positive_score": scores.ravel(),
            }
        )
        named = found.join(F.broadcast(vectors.sparkSession.createDataFrame(names)), ["anchor", "positive"])
        out = out.unionByName(
            named.select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
        )
    return out
