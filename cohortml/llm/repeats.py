"""Exact removal of byte strings that already stand in an earlier document.

The strings that start at every byte are put in groups of equal first ``length``
bytes, by a most-significant-digit radix sort that stops at that depth. Most
strings are unique, so each pass keeps only groups that span documents:

1. Of every ``length`` consecutive bytes the smallest-hashing ``ANCHOR`` bytes
   are the first digit. Neighbouring strings mostly share it, so one row per
   distinct anchor and block of documents is shuffled, not one per byte.
2. For anchors found in several blocks, the bytes around them in each block's
   first document are gathered by anchor and sorted eight bytes a pass.
3. Strings that repeat within a block are found by the same passes there.

A passage in a third of all documents costs one row per block. Later copies of a
whole document are known by their digest and take no part in the passes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortml.llm.arrays import joined, mix, sliding_minimum, text_chunks, whole_groups
from cohortml.session import materialize

ANCHOR = 20
BLOCK_BYTES = 8 << 20
# Strings of a block that are sorted at a time, if no anchor has more.
SORTED_STRINGS = 1 << 18


def _eights(data: np.ndarray) -> np.ndarray:
    """The eight bytes from every position as one number; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.lib.stride_tricks.as_strided(padded[:8].view("<u8"), (len(data),), (1,))


def _anchored(data: np.ndarray, bounds: np.ndarray, length: int):
    """Runs of consecutive string starts that share an anchor: (anchor, first, last, row)."""
    n = len(data)
    none = np.zeros(0, np.int64)
    if n < length:
        return none.astype(np.uint64), none, none, none
    eight = _eights(data)
    m = n - ANCHOR + 1
    grams = mix(eight[:m] ^ (eight[8 : 8 + m] * np.uint64(0x9E3779B97F4A7C15)) ^ mix(eight[ANCHOR - 8 : ANCHOR - 8 + m]))
    least = sliding_minimum(grams, length - ANCHOR + 1)
    row = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[: len(least)]
    starts = np.flatnonzero(np.arange(len(least)) + length <= bounds[row + 1])
    if not len(starts):
        return none.astype(np.uint64), none, none, none
    value = least[starts]
    new = np.ones(len(starts), bool)
    new[1:] = (value[1:] != value[:-1]) | (np.diff(starts) != 1) | (row[starts[1:]] != row[starts[:-1]])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(starts)) - 1
    return value[first], starts[first], starts[last], row[starts[first]]


def _repeated(data: np.ndarray, starts: np.ndarray, owner: np.ndarray, group: np.ndarray, length: int) -> np.ndarray:
    """Indices of strings that also start under a smaller owner.

    ``group`` holds the first digit. Every pass splits the groups by the next
    eight bytes and drops those that have a single owner.
    """
    eight = _eights(data)
    index = np.argsort(group, kind="stable")
    group = group[index]
    new = np.ones(len(index), bool)
    new[1:] = group[1:] != group[:-1]
    offsets = [*range(0, length - 7, 8), length - 8] if length % 8 else [*range(0, length, 8)]
    for offset in [None, *offsets]:
        if not len(index):
            return index
        if offset is not None:
            digit = eight[starts[index] + offset]
            # Groups whose strings agree in these bytes are in order already.
            mixed = np.zeros(group[-1] + 1, bool)
            mixed[group[1:][(digit[1:] != digit[:-1]) & ~new[1:]]] = True
            at = np.flatnonzero(mixed[group])
            order = at[np.argsort(digit[at])]
            order = order[np.argsort(group[order], kind="stable")]
            index[at], digit[at] = index[order], digit[order]
            new[1:] |= digit[1:] != digit[:-1]
        heads = np.flatnonzero(new)
        own = owner[index]
        low, high = np.minimum.reduceat(own, heads), np.maximum.reduceat(own, heads)
        sizes = np.diff(np.append(heads, len(index)))
        keep = np.repeat(low < high, sizes)
        group, smallest = np.repeat(np.arange(len(heads)), sizes)[keep], np.repeat(low, sizes)[keep]
        index, new = index[keep], new[keep]
    return index[owner[index] > smallest]


def _spread(first: np.ndarray, last: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All numbers of the closed ranges, and the range each belongs to."""
    sizes = last - first + 1
    part = np.repeat(np.arange(len(first)), sizes)
    return np.arange(len(part)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + first[part], part


def _rows(table: pa.Table) -> tuple[np.ndarray, pa.Array]:
    """A block's documents in the order of their ids."""
    table = table.sort_by("doc_id")
    return table["doc_id"].to_numpy(), joined(table["body"])


def _without(docs: pa.Table, copies: np.ndarray) -> pa.Table:
    return docs.filter(pa.array(~np.isin(docs["doc_id"].to_numpy(), copies)))


def _anchor_keys(length: int):
    def keys(docs: pa.Table, copies: pa.Table) -> pa.Table:
        found = [np.zeros(0, np.uint64)]
        for _, data, bounds in text_chunks(_rows(_without(docs, copies["copy"].to_numpy()))[1]):
            found.append(np.unique(_anchored(data, bounds, length)[0]))
        anchors = np.unique(np.concatenate(found)).view(np.int64)
        block = pa.array(np.full(len(anchors), docs["block"][0].as_py() if docs.num_rows else 0), pa.int32())
        return pa.table({"anchor": anchors, "block": block})

    return keys


def _first_strings(length: int):
    def strings(docs: pa.Table, told: pa.Table) -> pa.Table:
        out = {"anchor": [], "doc_id": [], "starts": [], "piece": []}
        shared = np.sort(told["anchor"].drop_null().to_numpy().view(np.uint64))
        if docs.num_rows and len(shared):
            ids, text = _rows(_without(docs, told["copy"].drop_null().to_numpy()))
            # Each piece goes out once, with all its places in the first document that
            # holds it; the block itself shows its places in later ones.
            seen: dict[bytes, int] = {}
            for row, data, bounds in text_chunks(text):
                anchor, first, last, own = _anchored(data, bounds, length)
                at = np.minimum(np.searchsorted(shared, anchor), len(shared) - 1)
                raw = data.tobytes()
                for i in np.flatnonzero(shared[at] == anchor).tolist():
                    piece = raw[first[i] : last[i] + length]
                    doc, start = int(ids[row + own[i]]), int(first[i] - bounds[own[i]])
                    known = seen.setdefault(piece, len(seen))
                    if known == len(out["piece"]):
                        out["anchor"].append(int(anchor[i].view(np.int64)))
                        out["doc_id"].append(doc)
                        out["starts"].append([start])
                        out["piece"].append(piece)
                    elif out["doc_id"][known] == doc:
                        out["starts"][known].append(start)
        kinds = {"anchor": pa.int64(), "doc_id": pa.int64(), "starts": pa.list_(pa.int64()), "piece": pa.binary()}
        return pa.table({k: pa.array(v, kinds[k]) for k, v in out.items()})

    return strings


def _across_blocks(length: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, ["anchor"], 4 << 20):
            pieces = joined(table["piece"])
            anchor, doc = (table[k].to_numpy() for k in ("anchor", "doc_id"))
            starts = joined(table["starts"])
            ends = np.cumsum(starts.value_lengths().to_numpy())
            _, data, bounds = next(text_chunks(pieces, 1 << 62))
            at, piece = _spread(bounds[:-1], bounds[1:] - length)
            hit = np.sort(_repeated(data, at, doc[piece], anchor[piece], length))
            at, piece = at[hit], piece[hit]
            new = np.ones(len(at), bool)
            new[1:] = (np.diff(at) != 1) | (piece[1:] != piece[:-1])
            head = np.flatnonzero(new)
            sizes = np.diff(np.append(head, len(at)))
            at, piece = at[head], piece[head]
            place, span = _spread(np.append(0, ends)[piece], ends[piece] - 1)
            begin = starts.flatten().to_numpy()[place] + (at - bounds[piece])[span]
            yield pa.RecordBatch.from_pydict({"doc_id": doc[piece[span]], "start": begin, "stop": begin + sizes[span] - 1 + length})

    return compare


def _within_block(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Bytes covered by strings that also start in an earlier document of the same block.

    Returns the starts and ends of covered ranges, which may overlap.
    """
    parts = []
    origin = 0
    rows = len(bounds) - 1
    while origin < rows:
        end = min(max(int(np.searchsorted(bounds, bounds[origin] + (1 << 20), "right")) - 1, origin + 1), rows)
        a, f, l, r = _anchored(data[bounds[origin] : bounds[end]], bounds[origin : end + 1] - bounds[origin], length)
        parts.append((a, f + bounds[origin], l + bounds[origin], r + origin))
        origin = end
    anchor, first, last, row = (np.concatenate(x) for x in zip(*parts))
    order = np.argsort(anchor, kind="stable")
    anchor, first, last, row = anchor[order], first[order], last[order], row[order]
    if not len(anchor):
        return first, first
    head = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    sizes = np.diff(np.append(head, len(anchor)))
    several = np.repeat(np.minimum.reduceat(row, head) < np.maximum.reduceat(row, head), sizes)
    group = np.repeat(np.arange(len(head)), sizes)[several]
    first, last, row = first[several], last[several], row[several]
    # Equal strings share their anchor, so whole groups can be sorted one after the other.
    ends = np.append(np.flatnonzero(np.diff(group)) + 1, len(group))
    strings = np.cumsum(last - first + 1)
    begins, stops, a = [first[:0]], [first[:0]], 0
    while a < len(group):
        until = strings[a] + SORTED_STRINGS
        b = int(ends[min(np.searchsorted(ends, max(np.searchsorted(strings, until), a + 1)), len(ends) - 1)])
        at, run = _spread(first[a:b], last[a:b])
        hit = np.sort(at[_repeated(data, at, row[a:b][run], group[a:b][run], length)])
        gaps = np.flatnonzero(np.diff(hit) != 1)
        begins.append(hit[np.append(0, gaps + 1)] if len(hit) else hit)
        stops.append(hit[np.append(gaps, len(hit) - 1)] + length if len(hit) else hit)
        a = b
    return np.concatenate(begins), np.concatenate(stops)


def _cut(length: int, whole_characters: bool):
    def cut(docs: pa.Table, spans: pa.Table) -> pa.Table:
        out = {"doc_id": [], "n_bytes": [], "spans": [], "kept": []}
        if docs.num_rows:
            ids, text = _rows(docs)
            _, data, bounds = next(text_chunks(text, 1 << 62))
            change = np.zeros(len(data) + 1, np.int32)
            begins, stops = _within_block(data, bounds, length)
            np.add.at(change, begins, 1)
            np.add.at(change, stops, -1)
            if spans.num_rows:
                base = bounds[np.searchsorted(ids, spans["doc_id"].to_numpy())]
                np.add.at(change, base + spans["start"].to_numpy(), 1)
                np.add.at(change, base + spans["stop"].to_numpy(), -1)
            gone = np.cumsum(change[:-1], dtype=np.int32) > 0
            if whole_characters:
                gone = _shrink_to_characters(data, gone)
            for i, doc in enumerate(ids.tolist()):
                own, bytes_ = gone[bounds[i] : bounds[i + 1]], data[bounds[i] : bounds[i + 1]]
                edge = np.flatnonzero(np.diff(np.concatenate([[0], own.view(np.int8), [0]])))
                out["doc_id"].append(doc)
                out["n_bytes"].append(len(own))
                out["spans"].append([{"start": int(a), "stop": int(b)} for a, b in zip(edge[::2], edge[1::2])])
                out["kept"].append(bytes_[~own].tobytes())
        span = pa.struct([("start", pa.int64()), ("stop", pa.int64())])
        kinds = {"doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": pa.list_(span), "kept": pa.binary()}
        return pa.table({k: pa.array(v, kinds[k]) for k, v in out.items()})

    return cut


def _shrink_to_characters(data: np.ndarray, gone: np.ndarray) -> np.ndarray:
    """Keep every character of which at least one byte is kept."""
    lead = np.flatnonzero((data & 0xC0) != 0x80)
    if not len(lead):
        return gone
    whole = np.minimum.reduceat(gone.view(np.int8), lead)
    return np.repeat(whole, np.diff(np.append(lead, len(data)))).astype(bool)


def remove_repeats(docs: DataFrame, length: int = 50, whole_characters: bool = False) -> DataFrame:
    """Cut out every byte covered by a ``length``-byte string of an earlier document.

    ``docs`` needs ``doc_id`` (unique, not null) and ``text``; other columns are
    ignored. A null text counts as empty. Earlier means a smaller ``doc_id``;
    strings are judged on the input, never across documents, and repeats within
    one document stay. Texts shorter than ``length`` stay whole. Returns
    ``doc_id``, ``n_bytes``, the removed ``spans`` and the ``kept`` bytes, a row
    per document. With ``whole_characters`` a character that is only partly
    covered stays, so that ``kept`` is valid UTF-8.
    """
    if length < ANCHOR + 8:
        raise ValueError(f"length must be at least {ANCHOR + 8}")
    body = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    block = F.pmod(F.xxhash64("doc_id"), F.lit(total // BLOCK_BYTES + 1)).cast("int")
    by_block = docs.select(block.alias("block"), "doc_id", body.alias("body")).groupBy("block")
    long = docs.where(F.octet_length("text") >= length).select("doc_id", F.octet_length("text").alias("stop"), F.sha2("text", 256).alias("digest"))
    firsts = long.groupBy("digest").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last")).where("first < last")
    copies = materialize(long.join(firsts, "digest").where("doc_id > first").select(block.alias("block"), "doc_id", "stop"))
    copy = copies.select("block", F.col("doc_id").alias("copy"))
    anchors = by_block.cogroup(copy.groupBy("block")).applyInArrow(_anchor_keys(length), "anchor long, block int")
    shared = (
        anchors.withColumn("blocks", F.count("*").over(Window.partitionBy("anchor"))).where("blocks > 1").drop("blocks")
    )
    told = shared.unionByName(copy, allowMissingColumns=True)
    strings = by_block.cogroup(told.groupBy("block")).applyInArrow(
        _first_strings(length), "anchor long, doc_id long, starts array<long>, piece binary"
    )
    found = (
        strings.repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_across_blocks(length), "doc_id long, start long, stop long")
        .withColumn("block", block)
        .unionByName(copies.select("doc_id", F.lit(0).cast("long").alias("start"), F.col("stop").cast("long"), "block"))
    )
    return by_block.cogroup(found.groupBy("block")).applyInArrow(
        _cut(length, whole_characters),
        "doc_id long, n_bytes long, spans array<struct<start:long,stop:long>>, kept binary",
    )
