"""Conversations as prefix trees: turns that several share are written once.

Sorted by their turns, conversations with a common beginning stand next to each
other, and each adds only the turns that its predecessor lacks. That is the
depth-first order of their prefix tree. Every written turn carries its position
within its own conversation and the stretches of earlier text it may attend to.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate, chain, pairwise

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BEGIN, END = "<s>", "</s>"
# Control strings of common chat templates; texts must not be able to forge them.
_CONTROL = re.compile(r"([<\[])(\\*)(/?(?:s>|INST\]))")
_ESCAPED = re.compile(r"([<\[])(\\*)\\(/?(?:s>|INST\]))")

SEQUENCE_SCHEMA = (
    "text string, turns array<struct<start:int,body:int,stop:int,position:long,parent:int,loss:boolean,"
    "sees:array<struct<start:int,stop:int>>>>, conversations array<struct<conv_id:long,last:int>>"
)
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
_STRETCHES = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
_PLACES = [(name, pa.int32()) for name in ("start", "body", "stop")]
_WRITTEN = pa.list_(
    pa.struct([*_PLACES, ("position", pa.int64()), ("parent", pa.int32()), ("loss", pa.bool_()), ("sees", _STRETCHES)])
)
_MEMBERS = pa.list_(pa.struct([("conv_id", pa.int64()), ("last", pa.int32())]))
# Characters of text handed back to Spark at a time.
BATCH_CHARS = 1 << 20


def escape(text: str) -> str:
    """Make control strings harmless by a backslash after their bracket."""
    return _CONTROL.sub(r"\1\2\\\3", text)


def unescape(text: str) -> str:
    """Undo ``escape``."""
    return _ESCAPED.sub(r"\1\2\3", text)


@lru_cache(1024)
def _heading(role: str) -> str:
    return escape(role.replace("\\", "\\\\").replace("\n", "\\n")) + "\n"


@lru_cache(1024)
def _role(heading: str) -> str:
    return re.sub(r"\\(.)", lambda m: "\n" if m[1] == "n" else m[1], unescape(heading))


def _lists(rows: list[list[tuple]], kind: pa.ListType) -> pa.ListArray:
    """Lists of tuples as an Arrow array of lists of structs."""
    fields = [kind.value_type.field(i) for i in range(kind.value_type.num_fields)]
    columns = list(zip(*chain.from_iterable(rows))) or [()] * len(fields)
    arrays = [_lists(c, f.type) if pa.types.is_list(f.type) else pa.array(c, f.type) for c, f in zip(columns, fields)]
    bounds = pa.array(list(accumulate(map(len, rows), initial=0)), pa.int32())
    return pa.ListArray.from_arrays(bounds, pa.StructArray.from_arrays(arrays, fields=fields))


def _tuples(lists: pa.ListArray) -> list[list[tuple]]:
    """The reverse of ``_lists``."""
    inner = lists.flatten()
    fields = [inner.field(i) for i in range(inner.type.num_fields)]
    rows = list(zip(*(_tuples(f) if pa.types.is_list(f.type) else f.to_pylist() for f in fields)))
    ends = list(accumulate(pc.list_value_length(lists).to_pylist(), initial=0))
    return [rows[a:b] for a, b in pairwise(ends)]


class _Sequence:
    """One training sequence under construction, with the path of the last conversation."""

    def __init__(self):
        self.parts, self.length, self.turns, self.conversations, self.path = [], 0, [], [], []

    def shared(self, turns: list[tuple]) -> int:
        n = 0
        while n < min(len(turns), len(self.path)) and self.path[n][0] == turns[n]:
            n += 1
        return n

    def add(self, conv: int, turns: list[tuple]) -> None:
        del self.path[self.shared(turns) :]
        for turn in turns[len(self.path) :]:
            parent, position, sees = -1, 0, []
            if self.path:
                parent = self.path[-1][1]
                start, _, stop, position, _, _, sees = self.turns[parent]
                position += stop - start
                if sees and sees[-1][1] == start:
                    sees = [*sees[:-1], (sees[-1][0], stop)]
                else:
                    sees = [*sees, (start, stop)]
            role, text = turn
            head = BEGIN + _heading(role)
            written = head + escape(text) + END
            end = self.length + len(written)
            self.path.append((turn, len(self.turns)))
            self.turns.append((self.length, self.length + len(head), end, position, parent, role == "assistant", sees))
            self.parts.append(written)
            self.length = end
        self.conversations.append((conv, self.path[-1][1]))


def _written(sequences: list[_Sequence]) -> pa.RecordBatch:
    columns = [
        pa.array(["".join(s.parts) for s in sequences], pa.string()),
        _lists([s.turns for s in sequences], _WRITTEN),
        _lists([s.conversations for s in sequences], _MEMBERS),
    ]
    return pa.RecordBatch.from_arrays(columns, ["text", "turns", "conversations"])


def _build(max_chars: int, max_conversations: int):
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done, chars, now = [], 0, _Sequence()
        for batch in batches:
            for conv, turns in zip(batch["conv_id"].to_pylist(), _tuples(batch["turns"])):
                full = now.length >= max_chars or len(now.conversations) >= max_conversations
                if now.conversations and (full or not now.shared(turns)):
                    done.append(now)
                    chars += now.length
                    now = _Sequence()
                    if chars >= BATCH_CHARS:
                        yield _written(done)
                        done, chars = [], 0
                now.add(conv, turns)
        if now.conversations:
            yield _written([*done, now])

    return build


def format_conversations(rows: DataFrame, max_chars: int = 1 << 18, max_conversations: int = 1024) -> DataFrame:
    """Write conversations as prefix-tree sequences with positions and attention.

    ``rows`` holds ``conv_id`` (not null), ``turn``, ``role`` and ``text``, a row
    per turn; other columns are ignored. Turns are ordered by ``turn``, then role
    and text; repeated rows stay repeated turns; null roles and texts count as
    empty. A sequence ends when the next conversation shares no first turn with
    it or when either limit is reached; the next one then repeats the shared
    turns, as attention cannot leave a sequence. One conversation is never split.

    Returns a row per sequence: its ``text``; its ``turns`` with character offsets
    (``body`` is where the text starts), ``position`` in the conversation,
    ``parent`` turn, whether it counts for the loss, and the stretches it
    ``sees`` besides itself; and the ``conversations``, each with its last turn.
    """

    turn = F.struct("turn", "role", "text")
    said = F.transform(
        F.sort_array(F.collect_list(turn)),
        lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")),
    )
    # Equal beginnings have equal digests, so sorting by them brings them together.
    path = F.transform("turns", lambda t: F.xxhash64(t["role"], t["text"]))
    whole = rows.groupBy("conv_id").agg(said.alias("turns")).select("conv_id", "turns", path.alias("path"))
    ordered = whole.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").select("conv_id", "turns")
    return ordered.mapInArrow(_build(max_chars, max_conversations), SEQUENCE_SCHEMA)


def read_conversations(sequences: DataFrame) -> DataFrame:
    """Read every conversation back from its sequence, as its last turn sees it.

    Returns ``conv_id``, the ``turns`` (role and text, unescaped), ``loss_text``
    (all text that counts for the loss) and ``formatted_chars``.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for text, turns, members in zip(batch["text"].to_pylist(), _tuples(batch["turns"]), _tuples(batch["conversations"])):
                for conv, at in members:
                    start, _, stop, *_, sees = turns[at]
                    formatted = "".join([text[a:b] for a, b in [*sees, (start, stop)]])
                    pieces = [x.split("\n", 1) for x in formatted.replace(END, "").split(BEGIN)[1:]]
                    loss = []
                    while at >= 0:
                        _, body, stop, _, parent, counts, _ = turns[at]
                        if counts:
                            loss.append(unescape(text[body : stop - len(END)]))
                        at = parent
                    said = [(_role(head), unescape(body)) for head, body in pieces]
                    out.append((conv, said, "".join(reversed(loss)), len(formatted)))
            convs, said, loss, chars = zip(*out) if out else [()] * 4
            columns = [pa.array(convs, pa.int64()), _lists(said, _TURNS), pa.array(loss, pa.string()), pa.array(chars, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turns", "loss_text", "formatted_chars"])

    return sequences.mapInArrow(
        read, "conv_id long, turns array<struct<role:string,text:string>>, loss_text string, formatted_chars long"
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back, and reduce each to counts and digests."""
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_conversations(format_conversations(rows)).select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(turns, 256).alias("turns_sha256"),
        F.char_length("loss_text").cast("long").alias("loss_chars"),
        F.sha2("loss_text", 256).alias("loss_sha256"),
        "formatted_chars",
    )
