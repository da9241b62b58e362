"""Byte-level BPE with a sentencepiece model made from a rank file.

The rank file already is a BPE vocabulary: merging prefers the lowest rank. Every
byte is mapped to one letter, every token becomes a piece scored by its negative
rank, and normalisation is off, so sentencepiece merges exactly as the ranks say.
"""

from __future__ import annotations

import base64
import struct
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 500_000

_LETTERS = {i: 0x100 + i for i in range(256)}
_NORMAL, _UNKNOWN, _BPE = 1, 2, 2


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file on the caller's machine, by rank; ranks must run from 0 without gaps."""
    with open(path, "rb") as lines:
        pairs = [line.split() for line in lines if line.strip()]
    ranks = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranks) != list(range(len(pairs))):
        raise ValueError(f"{path}: ranks must be unique and run from 0")
    return [ranks[i] for i in range(len(ranks))]


def _number(value: int) -> bytes:
    out = b""
    while value > 127:
        out += bytes([value & 127 | 128])
        value >>= 7
    return out + bytes([value])


def _message(field: int, body: bytes) -> bytes:
    return _number(field << 3 | 2) + _number(len(body)) + body


def _value(field: int, value: int) -> bytes:
    return _number(field << 3) + _number(value)


def letters(token: bytes) -> str:
    """A byte string with one letter for each byte."""
    return token.decode("latin-1").translate(_LETTERS)


def sentencepiece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the tokens' ranks."""
    pieces = [(letters(t), -float(rank), _NORMAL) for rank, t in enumerate(tokens)]
    pieces.append(("<unk>", 0.0, _UNKNOWN))
    body = b"".join(
        _message(1, _message(1, piece.encode()) + b"\x15" + struct.pack("<f", score) + _value(3, kind))
        for piece, score, kind in pieces
    )
    trainer = _value(3, _BPE) + _value(4, len(pieces)) + _value(40, len(tokens))
    # No beginning, end or padding piece: -1 as a 64-bit two's complement number.
    trainer += b"".join(_value(field, 2**64 - 1) for field in (41, 42, 43))
    plain = _message(1, b"identity") + _value(3, 0) + _value(4, 0) + _value(5, 0)
    return body + _message(2, trainer) + _message(3, plain)


class Encoder:
    """Encodes texts piece by piece, each different piece once while it is remembered."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self._split = regex.compile(pattern).findall
        self._model = sentencepiece.SentencePieceProcessor(model_proto=sentencepiece_model(tokens))
        self._whole = {t: i for i, t in enumerate(tokens)}
        self._known: dict[str, list[int]] = {}

    def __call__(self, texts: list[str]) -> Iterator[Iterator[int]]:
        split = [self._split(text) for text in texts]
        pieces = set(chain.from_iterable(split))
        if len(self._known) > CACHED_PIECES:
            self._known = {}
        new = [p for p in pieces if p not in self._known]
        raw = [p.encode() for p in new]
        # One thread: Spark already runs a task per core.
        for piece, data, ids in zip(new, raw, self._model.encode([letters(r) for r in raw], num_threads=1)):
            whole = self._whole.get(data)
            self._known[piece] = ids if whole is None else [whole]
        return (chain.from_iterable(map(self._known.__getitem__, x)) for x in split)


def encode(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``tokens``.

    Every match of ``pattern`` is encoded separately; no special tokens. A null
    text counts as empty and has no tokens. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = Encoder(tokens, pattern)
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [np.fromiter(x, np.int32) for x in encoder([t or "" for t in part["text"].to_pylist()])]
                bounds = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                values = np.concatenate(ids) if ids else np.zeros(0, np.int32)
                yield pa.RecordBatch.from_arrays([part["doc_id"], pa.ListArray.from_arrays(bounds, values)], ["doc_id", "tokens"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, tokens array<int>")


def decode(encoded: DataFrame, tokens: list[bytes]) -> DataFrame:
    """Add ``decoded``, the bytes that a row's ``tokens`` stand for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        letters_of = np.frombuffer(b"".join(tokens), np.uint8)
        sizes = np.array([len(t) for t in tokens], np.int64)
        starts = np.cumsum(sizes) - sizes
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = part["tokens"].flatten().to_numpy()
                ends = np.append(0, np.cumsum(sizes[ids]))
                place = np.repeat(starts[ids] - ends[:-1], sizes[ids]) + np.arange(ends[-1])
                rows = np.append(0, np.cumsum(pc.list_value_length(part["tokens"]).to_numpy()))
                buffers = [None, pa.py_buffer(ends[rows].astype(np.int32)), pa.py_buffer(letters_of[place])]
                out = pa.Array.from_buffers(pa.binary(), part.num_rows, buffers)
                yield pa.RecordBatch.from_arrays([*part.columns, out], [*part.schema.names, "decoded"])

    return encoded.select("doc_id", "tokens").mapInArrow(run, "doc_id long, tokens array<int>, decoded binary")
