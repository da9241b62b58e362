"""Vectorized text handling inside tasks: byte buffers, words and sorted groups.

Everything here works on one Arrow batch or one bounded buffer at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 20
GROUP_BYTES = 32 << 20

_FACTOR = 0x9E3779B97F4A7C15
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PUNCTUATION = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])
_BYTE_CODES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64)
_FOLDED_CODES = _BYTE_CODES.copy()
_FOLDED_CODES[65:91] = _BYTE_CODES[97:123]
_powers: dict[str, np.ndarray] = {}


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(32))
    h *= np.uint64(0xD6E8FEB86659FD93)
    h ^= h >> np.uint64(29)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    return h ^ (h >> np.uint64(32))


def _power_table(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        for name, base in (("up", _FACTOR), ("down", pow(_FACTOR, -1, 2**64))):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[name] = np.multiply.accumulate(table)
    return _powers["up"], _powers["down"]


def joined(column: pa.ChunkedArray) -> pa.Array:
    """A table's column as one array."""
    return pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], column.type)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a text or binary column into runs of whole rows of about ``limit`` bytes.

    Yields the first row's index, the run's bytes and the row bounds in them. A
    null counts as an empty text; a row longer than ``limit`` forms its own run.
    """
    if column.null_count:
        column = column.fill_null("" if pa.types.is_string(column.type) else b"")
    if len(column) == 0:
        return
    kind = np.int64 if pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type) else np.int32
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, kind)[column.offset : column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def _trimmed(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words without ASCII punctuation at both ends; those of nothing else stay."""
    core = np.append(np.flatnonzero(~_PUNCTUATION[data]), len(data))
    first, last = np.searchsorted(core, starts), np.searchsorted(core, ends) - 1
    some = first <= last
    return np.where(some, core[first], starts), np.where(some, core[last] + 1, ends)


def words(data: np.ndarray, bounds: np.ndarray, fold: bool = False, trim: bool = False):
    """Words of every row: 64-bit codes, byte starts, byte ends, first word per row.

    Words are the runs between ASCII white space; ``fold`` reads A-Z as a-z, ``trim``
    leaves out ASCII punctuation at both ends. Equal words have equal codes.
    """
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), none, none, np.zeros(len(bounds), np.int64)
    inside = ~_SPACE[data]
    cut = np.zeros(n + 1, bool)
    cut[bounds] = True
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1] | cut[1:n]
    stops[:-1] &= ~inside[1:] | cut[1:n]
    starts, ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(starts, bounds)
    if trim:
        starts, ends = _trimmed(data, starts, ends)
    up, down = _power_table(n + 1)
    total = np.zeros(n + 1, np.uint64)
    np.cumsum((_FOLDED_CODES if fold else _BYTE_CODES)[data] * up[:n], out=total[1:])
    codes = mix((total[ends] - total[starts]) * down[starts])
    return codes, starts, ends, first


def word_runs(codes: np.ndarray, length: int) -> np.ndarray:
    """One code for every ``length`` consecutive words, by the first word's index."""
    n = max(0, len(codes) - length + 1)
    out = np.zeros(n, np.uint64)
    for i in range(length):
        out = out * np.uint64(0xC2B2AE3D27D4EB4F) + codes[i : i + n]
    return mix(out)


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` consecutive values."""
    if len(values) < width:
        return values[:0]
    done = 1
    while done * 2 <= width:
        values = np.minimum(values[:-done], values[done:])
        done *= 2
    rest = width - done
    return np.minimum(values[:-rest], values[rest:]) if rest else values


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str], limit: int = GROUP_BYTES) -> Iterator[pa.Table]:
    """Regroup key-sorted batches into tables that never split a key's rows.

    Each table holds about ``limit`` bytes, or one key's rows if those are more.
    """
    held: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        if batch.num_rows == 0:
            continue
        if held and size >= limit:
            last = [held[-1].column(k)[-1].as_py() for k in map(held[-1].schema.get_field_index, keys)]
            same = np.ones(batch.num_rows, bool)
            for name, value in zip(keys, last):
                column = batch.column(batch.schema.get_field_index(name))
                same &= column.to_numpy(zero_copy_only=False) == value
            head = batch.num_rows if same.all() else int(np.argmin(same))
            if head:
                held.append(batch.slice(0, head))
            if head < batch.num_rows:
                yield pa.Table.from_batches(held)
                held, size = [batch.slice(head)], batch.nbytes
            continue
        held.append(batch)
        size += batch.nbytes
    if held:
        yield pa.Table.from_batches(held)


def group_starts(*columns: np.ndarray) -> np.ndarray:
    """Indices at which any of the sorted columns changes, the first row included."""
    n = len(columns[0])
    new = np.zeros(n, bool)
    if n:
        new[0] = True
    for c in columns:
        new[1:] |= c[1:] != c[:-1]
    return np.flatnonzero(new)
