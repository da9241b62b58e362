"""Near-copies by b-bit MinHash, confirmed on the full sets of word shingles.

Documents that agree in all minima of a band are candidates. Instead of pairing
everyone in a band, each member is tied to the band's first document; documents
tied together form a neighbourhood, and every possible link lies within one.
There, packed low bits of the minima give a similarity corrected for chance
agreement, and pairs near the threshold or above are compared in full, unless a
chain of links already joins them. Large neighbourhoods are cut into cells that
meet pairwise, so no task holds one whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.llm.arrays import group_starts, joined, text_chunks, whole_groups, word_runs, words
from cohortml.llm.components import components
from cohortml.session import materialize

BANDS, ROWS = 28, 5
KEPT_BITS = 8
CELL_BYTES = 8 << 20
# Documents that were linked last and are tried before all others.
CENTRES = 16
# Standard errors by which an estimate may fall short before a pair is skipped.
SLACK = 5.0

_FACTORS = np.random.default_rng(7).integers(1, 2**63, (BANDS * ROWS, 1), dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BAND_NUMBERS = np.arange(1, BANDS + 1, dtype=np.uint64)


def shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Row, codes of all words and sorted distinct shingle codes of every text.

    Words are the runs between ASCII white space with A-Z read as a-z. Fewer
    words than ``size`` make one shingle, no words an empty set.
    """
    for row, data, bounds in text_chunks(column):
        codes, _, _, first = words(data, bounds, fold=True)
        runs = word_runs(codes, size)
        for i in range(len(bounds) - 1):
            own = codes[first[i] : first[i + 1]]
            if len(own) >= size:
                yield row + i, own, np.unique(runs[first[i] : first[i + 1] - size + 1])
            else:
                yield row + i, own, word_runs(own, len(own))[:1] ^ np.uint64(len(own)) if len(own) else own


def _minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of the set under every hash function."""
    return np.concatenate([(shingles * _FACTORS[i : i + 35]).min(1) for i in range(0, len(_FACTORS), 35)])


def _signatures(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, packed, bands = [], [], [], []
            for _, codes, shingles in shingle_sets(batch["text"], size):
                counts.append(len(shingles))
                digests.append(blake2b(codes.tobytes(), digest_size=16).digest())
                if not len(shingles):
                    packed.append(None)
                    bands.append(None)
                    continue
                low = _minima(shingles)
                packed.append((low & np.uint64(2**KEPT_BITS - 1)).astype(np.uint8).tobytes())
                keys = low.reshape(BANDS, ROWS)
                mixed = _BAND_NUMBERS.copy()
                for r in range(ROWS):
                    mixed = (mixed ^ keys[:, r]) * np.uint64(0x9E3779B97F4A7C15)
                    mixed ^= mixed >> np.uint64(31)
                bands.append(mixed.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"],
                    pa.array(counts, pa.int64()),
                    pa.array(digests, pa.binary()),
                    pa.array(packed, pa.binary()),
                    pa.array(bands, pa.list_(pa.int64())),
                ],
                ["doc_id", "n_shingles", "digest", "signature", "bands"],
            )

    return run


def _links_in_cells(size: int, percent: int):
    """Confirmed links that join the documents of a cell, at most one fewer than documents."""
    chance = 2.0**-KEPT_BITS
    hashes = BANDS * ROWS
    goal = percent / 100
    floor = goal - SLACK * (goal * (1 - goal) / hashes) ** 0.5
    least_equal = hashes * (floor + (1 - floor) * chance)

    def cell(ids, side, signatures, sets) -> Iterator[tuple[int, int]]:
        root = np.arange(len(ids))
        lengths = np.array([len(s) for s in sets])
        numbers = np.unique(np.concatenate(sets), return_inverse=True)[1]
        members = np.split(numbers, np.cumsum(lengths)[:-1])
        mine = np.zeros(numbers.max() + 1, bool)
        centres: list[int] = []

        def partner(i: int, others: np.ndarray) -> int | None:
            """The first of ``others``, most similar ones first, that is linked with ``i``."""
            small, large = np.minimum(lengths[others], lengths[i]), np.maximum(lengths[others], lengths[i])
            others = others[(100 * small >= percent * large) & ((side[others] != side[i]) | (side[i] < 0))]
            equal = (signatures[others] == signatures[i]).sum(1)
            for k in np.argsort(-equal, kind="stable").tolist():
                if equal[k] < least_equal:
                    return None
                j = int(others[k])
                both = int(mine[members[j]].sum())
                if 100 * both >= percent * (lengths[i] + lengths[j] - both):
                    return j
            return None

        for i in range(1, len(ids)):
            mine[members[i]] = True
            # Most copies are linked with a text that many others are linked with.
            # Once joined, a document only meets those that its group does not hold yet.
            others = np.array(centres, np.int64)
            while True:
                j = partner(i, others[root[others] != root[i]])
                if j is not None:
                    root[root == root[i]] = root[j]
                    centres = [j, *(c for c in centres if c != j)][:CENTRES]
                    yield int(ids[i]), int(ids[j])
                elif len(others) == i:
                    break
                else:
                    others = np.arange(i)
            mine[members[i]] = False

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["cell"], CELL_BYTES):
            ids, side, key = (table[k].to_numpy() for k in ("doc_id", "side", "cell"))
            signatures = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(len(ids), -1)
            sets = [s for _, _, s in shingle_sets(joined(table["text"]), size)]
            found = []
            for a, b in zip(heads := group_starts(key), [*heads[1:], len(ids)]):
                if b - a > 1:
                    found += cell(ids[a:b], side[a:b], signatures[a:b], sets[a:b])
            a = np.array(found, np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([pa.array(a[:, 0].copy()), pa.array(a[:, 1].copy())], ["a", "b"])

    return run


def near_copies(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents connected by links of at least ``percent`` % shared shingles.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. The similarity of two documents is the size of the intersection of
    their shingle sets over that of the union. Documents without words have an
    empty set and no links. Returns a row per document: ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id it is connected with, its
    own included) and ``kept``, true for that smallest one.
    """
    docs = docs.select("doc_id", "text")
    seen = materialize(
        docs.mapInArrow(
            _signatures(shingle_words),
            "doc_id long, n_shingles long, digest binary, signature binary, bands array<long>",
        )
    )
    # Texts with the same words count once, under their first id.
    firsts = seen.where("n_shingles > 0").groupBy("digest").agg(F.min("doc_id").alias("first"))
    distinct = seen.join(firsts.select(F.col("first").alias("doc_id")), "doc_id")
    banded = distinct.select("doc_id", F.explode("bands").alias("band"))
    hubs = banded.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    ties = banded.join(hubs, "band").where("doc_id > hub").select("doc_id", "hub").distinct()
    near = components(ties, "doc_id", "hub").select(F.col("node").alias("doc_id"), F.col("component").alias("area"))
    near = materialize(near.join(distinct.select("doc_id", "signature"), "doc_id").join(docs, "doc_id"))
    sizes = near.groupBy("area").agg((F.sum(F.octet_length("text")) / CELL_BYTES + 1).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts")).cast("int")
    cells = (
        near.join(sizes, "area")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.expr("sequence(0, parts - 1)")))
        .select(
            F.xxhash64("area", F.least("part", "other"), F.greatest("part", "other")).alias("cell"),
            F.when(F.col("part") == F.col("other"), -1).otherwise(F.col("part")).alias("side"),
            "doc_id",
            "signature",
            "text",
        )
    )
    links = (
        cells.repartition("cell")
        .sortWithinPartitions("cell", "doc_id")
        .mapInArrow(_links_in_cells(shingle_words, percent), "a long, b long")
    )
    joined_ids = components(links, "a", "b")
    first = seen.join(firsts, "digest", "left").select("doc_id", "n_shingles", F.coalesce("first", "doc_id").alias("first"))
    out = first.join(joined_ids, first["first"] == joined_ids["node"], "left")
    component = F.coalesce("component", "first")
    return out.select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"))
