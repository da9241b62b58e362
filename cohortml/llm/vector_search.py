"""Exact search for the highest inner products with an M-tree.

An M-tree needs distances. One more component, sqrt(M² - |x|²) with M the largest
norm, gives all vectors the same length; the highest inner product is then the
nearest vector. Rows are dealt to the nearest of a few pivots and cut into pages.
A page holds nodes around routing objects, each with a covering radius and its
entries' distances to the router, from which most products need not be computed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortml.llm.arrays import joined
from cohortml.session import materialize

PIVOTS = 64
PAGE_ROWS = 4096
NODE_ROWS = 64
QUERY_BLOCK = 1024
_NONE = -(1 << 62)


def scaled_vectors(vectors: DataFrame, scale: int = 256, keep: tuple[str, ...] = ()) -> DataFrame:
    """``vec_id``, the columns in ``keep`` and ``v``, the components as floor(scale * x).

    Leaves out vectors that are null or hold a null or non-finite component.
    """
    x = F.transform("embedding", lambda c: c.cast("double"))
    finite = F.forall("x", lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    return vectors.select("vec_id", *keep, x.alias("x")).where(F.col("x").isNotNull() & finite).select(
        "vec_id", *keep, F.transform("x", lambda c: F.floor(c * F.lit(float(scale)))).alias("v")
    )


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of whole numbers; shorter ones are filled with zeros."""
    out = np.zeros((len(column), width), np.int64)
    out[np.arange(width) < column.value_lengths().to_numpy()[:, None]] = column.flatten().to_numpy()
    return out


def _lifted(m: np.ndarray, largest: float) -> np.ndarray:
    """Vectors with the component that gives all the length ``largest``."""
    m = m.astype(np.float64)
    rest = np.sqrt(np.maximum(largest**2 - (m * m).sum(1), 0))
    return np.column_stack([m, rest])


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    square = (a * a).sum(1)[:, None] + (b * b).sum(1)[None, :] - 2 * a @ b.T
    return np.sqrt(np.maximum(square, 0))


def _page(width: int, largest: float):
    """Build one page: entries sorted by node, and each node's router and radius."""

    def build(table: pa.Table) -> pa.Table:
        ids = table["vec_id"].to_numpy()
        order = np.argsort(ids)
        m = matrix(joined(table["v"]), width)[order]
        ids, lifted = ids[order], _lifted(m, largest)
        routers = lifted[:: max(NODE_ROWS, 1)]
        far = _distances(lifted, routers)
        node = far.argmin(1)
        order = np.argsort(node, kind="stable")
        own = far[np.arange(len(ids)), node][order]
        used, heads = np.unique(node[order], return_index=True)
        row = {
            "ids": ids[order].tobytes(),
            "entries": m[order].tobytes(),
            "to_router": own.tobytes(),
            "heads": heads.astype(np.int64).tobytes(),
            "routers": routers[used].tobytes(),
            "radii": np.maximum.reduceat(own, heads).tobytes(),
        }
        return pa.table({"page": pa.array([table["page"][0].as_py()], pa.int64())} | {k: pa.array([v], pa.binary()) for k, v in row.items()})

    return build


def _ceiling(square: np.ndarray, distance: np.ndarray, largest: float) -> np.ndarray:
    """The highest product that a vector at this distance or more can have."""
    top = (square + largest**2 - np.maximum(distance, 0) ** 2) / 2
    return top + 1 + 1e-9 * (square + largest**2)


def _search(width: int, largest: float, k: int):
    """Best-first search of a page for every query of a block.

    In each step every query visits its next best node, unless that node's bound is too
    low; queries that meet in a node are multiplied together.
    """
    # Sums below 2^53 are exact in floats, whose products are much faster.
    exact = np.float64 if largest**2 < 2**53 else np.int64

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                get = lambda name, kind=np.float64: np.frombuffer(row[name], kind)
                ids, heads = get("ids", np.int64), get("heads", np.int64)
                entries, to_router, radii = get("entries", np.int64).reshape(-1, width).astype(exact), get("to_router"), get("radii")
                query_ids, floors = get("query_ids", np.int64), get("floors", np.int64).copy()
                queries = get("queries", np.int64).reshape(-1, width).astype(exact)
                flat = np.column_stack([queries.astype(np.float64), np.zeros(len(queries))])
                squares = (flat * flat).sum(1)
                away = _distances(flat, get("routers").reshape(-1, width + 1))
                tops = _ceiling(squares[:, None], away - radii, largest)
                stops = np.append(heads[1:], len(ids))
                best, best_ids = np.full((len(queries), k), _NONE), np.zeros((len(queries), k), np.int64)
                for nodes in np.argsort(-tops, axis=1, kind="stable").T:
                    active = np.flatnonzero(tops[np.arange(len(queries)), nodes] >= floors)
                    if not len(active):
                        break
                    for node in np.unique(nodes[active]).tolist():
                        q = active[nodes[active] == node]
                        part = np.arange(heads[node], stops[node])
                        near = np.abs(away[q, node][:, None] - to_router[part])
                        part = part[(_ceiling(squares[q][:, None], near, largest) >= floors[q][:, None]).any(0)]
                        scores = (queries[q] @ entries[part].T).astype(np.int64)
                        scores[(query_ids[q][:, None] == ids[part]) | (scores < floors[q][:, None])] = _NONE
                        scores = np.concatenate([best[q], scores], axis=1)
                        owners = np.concatenate([best_ids[q], np.broadcast_to(ids[part], (len(q), len(part)))], axis=1)
                        first = np.lexsort((owners, -scores), axis=-1)[:, :k]
                        best[q], best_ids[q] = np.take_along_axis(scores, first, 1), np.take_along_axis(owners, first, 1)
                        floors[q] = np.maximum(floors[q], best[q, -1])
                query, place = np.nonzero(best > _NONE)
                columns = query_ids[query], best_ids[query, place], best[query, place]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["query_id", "vec_id", "score"])

    return search


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` vectors with the highest inner product for every query, exactly.

    Both inputs have a unique ``vec_id`` and whole-numbered ``v`` (see
    ``scaled_vectors``); products must fit 64 bits. A query never finds its own
    id. Ties go to the smaller ``vec_id``; with fewer than ``k`` vectors all are
    returned, and vectors of unequal length count as filled up with zeros.

    The first ``PIVOTS * 16`` rows by hashed id serve as pivots and give each query
    a score that its results must reach. A query goes only to pages that can hold such
    a score by their distance; all rows are indexed and none is skipped but by a bound.
    The driver and every task hold two numbers for each page of up to ``PAGE_ROWS``
    rows. Returns ``query_id``, ``rank`` from 1, ``vec_id``, ``score``.
    """
    spark = vectors.sparkSession
    vectors = vectors.select("vec_id", "v")
    square = F.aggregate("v", F.lit(0.0), lambda s, c: s + c.cast("double") * c)
    n, width, longest = vectors.agg(F.count("*"), F.max(F.size("v")), F.max(square)).first()
    if not n:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width, largest = max(width, 1), float(np.sqrt(longest))
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(PIVOTS * 16).toArrow()
    sample_ids, sample_rows = sample["vec_id"].to_numpy(), matrix(joined(sample["v"]), width)
    pivots = _lifted(sample_rows[:PIVOTS], largest)

    def nearest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                far = _distances(_lifted(matrix(batch["v"], width), largest), pivots)
                pivot = pa.array(far.argmin(1).astype(np.int64))
                yield batch.append_column("pivot", pivot).append_column("away", pa.array(far.min(1)))

    dealt = materialize(vectors.mapInArrow(nearest, "vec_id long, v array<long>, pivot long, away double"))
    # At most PIVOTS rows: how many pages each pivot's vectors fill.
    pages = {r.pivot: -(-r["count"] // PAGE_ROWS) for r in dealt.groupBy("pivot").count().collect()}
    first = np.cumsum([0, *[pages.get(p, 0) for p in range(PIVOTS)]]).tolist()
    begin = F.element_at(F.array(*map(F.lit, first)), (F.col("pivot") + 1).cast("int"))
    count = F.element_at(F.array(*[F.lit(pages.get(p, 1)) for p in range(PIVOTS)]), (F.col("pivot") + 1).cast("int"))
    page = (begin + F.pmod(F.xxhash64("vec_id"), count)).cast("long")
    dealt = dealt.select(page.alias("page"), "pivot", "away", "vec_id", "v")
    reach = dealt.groupBy("page", "pivot").agg(F.max("away").alias("away")).toArrow()
    page_ids, page_pivots, page_radii = (reach[c].to_numpy() for c in ("page", "pivot", "away"))

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Queries with their least scores, for every page that may hold a higher one."""
        for batch in batches:
            for at in range(0, batch.num_rows, QUERY_BLOCK):
                part = batch.slice(at, QUERY_BLOCK)
                ids, m = part["vec_id"].to_numpy(), matrix(part["v"], width)
                scores = m @ sample_rows.T
                scores[ids[:, None] == sample_ids] = np.iinfo(np.int64).min
                enough = scores.shape[1] > k
                floors = np.sort(scores, axis=1)[:, -k] if enough else np.full(len(ids), _NONE)
                flat = np.column_stack([m.astype(np.float64), np.zeros(len(m))])
                squares, far = (flat * flat).sum(1), _distances(flat, pivots)
                for page, pivot, radius in zip(page_ids.tolist(), page_pivots, page_radii):
                    asks = _ceiling(squares, far[:, pivot] - radius, largest) >= floors
                    if asks.any():
                        row = [pa.array([x[asks].tobytes()], pa.binary()) for x in (ids, m, floors)]
                        yield pa.RecordBatch.from_arrays([pa.array([page]), *row], ["page", "query_ids", "queries", "floors"])

    tree = dealt.select("page", "vec_id", "v").groupBy("page").applyInArrow(
        _page(width, largest),
        "page long, ids binary, entries binary, to_router binary, heads binary, routers binary, radii binary",
    )
    asked = queries.select("vec_id", "v").mapInArrow(blocks, "page long, query_ids binary, queries binary, floors binary")
    found = tree.join(asked, "page").mapInArrow(_search(width, largest, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
