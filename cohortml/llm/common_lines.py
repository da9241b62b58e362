"""Lines that many documents share, such as menus and notices, kept in one of them.

Every task marks the line keys it meets in one Bloom filter, and those it meets again
in a second one. Merged over all tasks, the second filter tells which lines may stand in
several documents. Only those are shuffled, as digests, to be counted exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortml.session import materialize

_SPACE = b" \t\n\v\f\r"
_DIGEST_BYTES = 16
# A filter is merged in pieces of so many flags.
PIECE = 1 << 16
MIN_PIECES, MAX_PIECES = 16, 8192
# A key with over one part in this many of all suspected lines is common; there are fewer of them than this.
COMMON_PART = 5000


def line_key(line: bytes, min_chars: int) -> bytes | None:
    """A digest of the stripped line with A-Z as a-z; None if it has too few characters."""
    line = line.strip(_SPACE)
    if len(line) < min_chars or len(line) < 4 * min_chars and not line.isascii() and len(line.decode()) < min_chars:
        return None
    return blake2b(line.lower(), digest_size=_DIGEST_BYTES).digest()


def _keys(text: bytes | None, min_chars: int) -> set[bytes]:
    """The distinct keys of a text's lines."""
    found = {line_key(line, min_chars) for line in (text or b"").split(b"\n")}
    found.discard(None)
    return found


def _flags(keys: np.ndarray, pieces: int) -> tuple[np.ndarray, np.ndarray]:
    """The two flags of every digest."""
    halves = keys.view(np.uint64).reshape(-1, 2)
    return tuple((halves[:, i] % np.uint64(pieces * PIECE)).astype(np.int64) for i in (0, 1))


def _is_set(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 > 0


def _set(bits: np.ndarray, at: np.ndarray) -> None:
    np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))


def _digests(keys: list[bytes]) -> np.ndarray:
    return np.frombuffer(b"".join(keys), f"V{_DIGEST_BYTES}")


def _mark(min_chars: int, pieces: int):
    """Fill both filters over one task's documents; yields the set flags of every piece."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, again = (np.zeros(pieces * PIECE // 8, np.uint8) for _ in range(2))
        for batch in batches:
            held = [k for text in batch["text"] for k in _keys(text.as_py(), min_chars)]
            keys, times = np.unique(_digests(held).view(np.uint64).reshape(-1, 2), axis=0, return_counts=True)
            a, b = _flags(keys.reshape(-1), pieces)
            repeated = (times > 1) | (_is_set(once, a) & _is_set(once, b))
            for at in (a, b):
                _set(once, at)
                _set(again, at[repeated])
        for piece in range(pieces):
            own = slice(piece * PIECE // 8, (piece + 1) * PIECE // 8)
            if once[own].any():
                places = [np.flatnonzero(np.unpackbits(x[own], bitorder="little")).astype(np.uint16).tobytes() for x in (once, again)]
                yield pa.RecordBatch.from_pydict({"piece": [piece], "once": [places[0]], "again": [places[1]]})

    return mark


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the tasks' filters: what two of them hold has been seen again."""
    filters: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for row in batch.to_pylist():
            once, again = filters.setdefault(row["piece"], (np.zeros(PIECE, bool), np.zeros(PIECE, bool)))
            own = np.frombuffer(row["once"], np.uint16)
            again[own] |= once[own]
            again[np.frombuffer(row["again"], np.uint16)] = True
            once[own] = True
    for piece, (_, again) in filters.items():
        yield pa.RecordBatch.from_pydict({"piece": [piece], "again": [np.packbits(again, bitorder="little").tobytes()]})


def _repeated_filter(docs: DataFrame, min_chars: int) -> tuple[np.ndarray, int]:
    """Flags of all line keys that may stand in several documents."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    # Four flags for every line of the least length that the texts could hold.
    pieces = int(np.clip(1 << (4 * size // (min_chars + 1) // PIECE).bit_length(), MIN_PIECES, MAX_PIECES))
    marked = docs.mapInArrow(_mark(min_chars, pieces), "piece long, once binary, again binary")
    bits = np.zeros((pieces, PIECE // 8), np.uint8)
    for row in marked.repartition("piece").mapInArrow(_merge, "piece long, again binary").toLocalIterator():
        bits[row.piece] = np.frombuffer(row.again, np.uint8)
    return bits.reshape(-1), pieces


def _suspects(bits: np.ndarray, pieces: int, min_chars: int):
    """Every document's keys that the filter holds."""

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = [list(_keys(text.as_py(), min_chars)) for text in batch["text"]]
            ids = np.repeat(batch["doc_id"].to_numpy(), [len(k) for k in own])
            keys = _digests([k for ks in own for k in ks])
            a, b = _flags(keys, pieces)
            hit = _is_set(bits, a) & _is_set(bits, b)
            found = pa.array([k.tobytes() for k in keys[hit]], pa.binary())
            yield pa.RecordBatch.from_arrays([found, pa.array(ids[hit], pa.int64())], ["key", "doc_id"])

    return suspects


def _cut(min_chars: int):
    """Leave out the lines with one of the document's dropped keys."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, dropped, kept = [], [], []
            for text, drop in zip(batch["text"], batch["drop"]):
                lines, drop = (text.as_py() or b"").split(b"\n"), set(drop.as_py() or ())
                rest = [line for line in lines if line_key(line, min_chars) not in drop] if drop else lines
                counts.append(len(lines))
                dropped.append(len(lines) - len(rest))
                kept.append(b"\n".join(rest).decode())
            columns = [batch["doc_id"], pa.array(counts, pa.int64()), pa.array(dropped, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_lines", "n_dropped", "kept"])

    return cut


def drop_common_lines(docs: DataFrame, min_chars: int = 40, min_docs: int = 5) -> DataFrame:
    """Drop lines that ``min_docs`` documents or more hold, except in the last of them.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are ignored.
    Lines are compared without ASCII white space at both ends and with A-Z as a-z; those
    with fewer than ``min_chars`` characters then stay. The document with the largest id
    keeps all its copies. A null or empty text is one empty line. Returns ``doc_id``,
    ``n_lines``, ``n_dropped`` and ``kept``, the remaining lines joined by line breaks.

    The filter grows with the texts up to 64 MB. Beyond, more lines that stand only once
    are shuffled, at some 24 bytes each; results do not depend on it.
    """
    docs = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    bits, pieces = _repeated_filter(docs, min_chars)
    suspects = materialize(docs.mapInArrow(_suspects(bits, pieces, min_chars), "key binary, doc_id long"))
    shared = materialize(suspects.groupBy("key").agg(F.count("*").alias("docs"), F.max("doc_id").alias("last")).where(F.col("docs") >= min_docs))
    is_common = F.col("docs") > suspects.count() / COMMON_PART
    # A very common line would fill one join partition, so it is sent to every task.
    common = suspects.join(F.broadcast(shared.where(is_common)), "key")
    rest = suspects.join(shared.where(~is_common), "key")
    drop = common.unionByName(rest).where("doc_id < last").groupBy("doc_id").agg(F.collect_list("key").alias("drop"))
    return docs.join(drop, "doc_id", "left").select("doc_id", "text", "drop").mapInArrow(
        _cut(min_chars), "doc_id long, n_lines long, n_dropped long, kept string"
    )
