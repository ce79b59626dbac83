"""Repair the roles of chat turns at the least cost and render the result.

A legal chat is an optional system turn followed by user and assistant turns in
alternation, ending with the assistant. For every turn the repair chooses its role and
whether it starts a message, continues the last one, or needs an empty message before it.
Dynamic programming over the last role finds the cheapest choice for the whole chat.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

ROLES = ("system", "user", "assistant")
RELABEL, MERGE, INSERT = 4, 1, 3
FLUSH_TURNS = 256
_START = 3
_NEXT = {_START: (0, 1), 0: (1,), 1: (2,), 2: (1,)}
HEADER, FOOTER = "<|{}|>\n", "<|end|>\n"


def _step(last: int, role: int) -> tuple[int, tuple[int, ...]] | None:
    """Cost of a turn of ``role`` after ``last``, and the empty messages to insert before it."""
    if role in _NEXT[last]:
        return 0, ()
    if role == last:
        return MERGE, ()
    for between in _NEXT[last]:
        if role in _NEXT[between]:
            return INSERT, (between,)
    return None


_STEPS = {(a, b): s for a in range(4) for b in range(3) if (s := _step(a, b))}


class _Chat:
    """Turns whose roles are not settled yet."""

    def __init__(self):
        self.costs = {_START: 0}
        self.turns: list[dict] = []
        self.back: list[dict[int, int]] = []
        self.last, self.messages = _START, 0

    def add(self, turn: dict) -> None:
        costs, back = {}, {}
        given = (turn["role"] or "").strip().lower()
        for role in range(3):
            options = [(cost + _STEPS[last, role][0], last) for last, cost in self.costs.items()
                       if (last, role) in _STEPS]
            if options:
                cost, back[role] = min(options)
                costs[role] = cost + (0 if ROLES[role] == given else RELABEL)
        self.costs = costs
        self.turns.append(turn)
        self.back.append(back)

    def settled(self, end: bool) -> Iterator[dict]:
        """Turns whose roles no later turn can change; at the end of the chat all of them."""
        if end:
            ways = [min((cost + (0 if role == 2 else INSERT + (role == 0) * INSERT), role)
                        for role, cost in self.costs.items())[1]]
        else:
            ways = list(self.costs)
        at, paths = len(self.turns), {role: role for role in ways}
        if not end:  # the newest turn stays: it closes the chat if no other follows
            at, paths = at - 1, {role: self.back[-1][role] for role in ways}
        while at and len(set(paths.values())) > 1:
            at -= 1
            paths = {way: self.back[at][role] for way, role in paths.items()}
        if not at:
            return
        role, roles = next(iter(paths.values())), []
        for back in reversed(self.back[:at]):
            roles.append(role)
            role = back[role]
        roles.reverse()
        for i, (turn, role) in enumerate(zip(self.turns[:at], roles)):
            yield self._rendered(turn, role, end and i == at - 1)
        del self.turns[:at], self.back[:at]

    def _rendered(self, turn: dict, role: int, closes: bool) -> dict:
        same = self.last == role
        inserted = _STEPS[self.last, role][1]
        text = "" if self.last == _START else "\n" if same else FOOTER
        for empty in inserted:
            text += HEADER.format(ROLES[empty]) + FOOTER
        text += ("" if same else HEADER.format(ROLES[role])) + (turn["text"] or "")
        self.messages += len(inserted) + (not same)
        message = self.messages - 1
        if closes:
            text += FOOTER
            for empty in {0: (1, 2), 1: (2,), 2: ()}[role]:
                text += HEADER.format(ROLES[empty]) + FOOTER
        given = (turn["role"] or "").strip().lower()
        self.last = role
        return turn | {"new_role": ROLES[role], "message": message, "relabelled": ROLES[role] != given,
                       "merged": same, "rendered": text}


def repaired_chats(turns: DataFrame) -> DataFrame:
    """``turns`` (``conv_id``, ``turn``, ``role``, ``text``) with their place in the repaired chat.

    Adds ``new_role``, ``message`` (number of the message the turn belongs to), ``relabelled``,
    ``merged`` (continues the last message) and ``rendered``: the turn's part of the chat's text,
    with any empty messages before it; in order, the parts of a chat give its whole text.
    Roles are read without regard to case and blanks; null and unknown roles are relabelled. Null
    texts are empty. Turns with the same number are ordered by role and text, null numbers come
    first, repeated rows are merged like other turns. Rows with a null ``conv_id`` are one chat.
    Only these four columns are returned besides the new ones.

    Turns stream through in order and leave as soon as every best path agrees on them, so a
    very long chat needs little memory; one whose roles are all unknown is held to its end.
    """
    slim = turns.select("conv_id", "turn", "role", "text")
    schema = StructType([StructField(f.name, f.dataType) for f in slim.schema]).add("new_role", "string").add(
        "message", "long").add("relabelled", "boolean").add("merged", "boolean").add("rendered", "string")
    ordered = slim.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", F.xxhash64("text"))
    return ordered.mapInArrow(_repair, schema)


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chat, now, schema = None, None, None
    for batch in batches:
        if schema is None:
            schema = batch.schema
            for name, kind in (("new_role", pa.string()), ("message", pa.int64()), ("relabelled", pa.bool_()),
                               ("merged", pa.bool_()), ("rendered", pa.string())):
                schema = schema.append(pa.field(name, kind))
        out = []
        for turn in batch.to_pylist():
            if chat is None or turn["conv_id"] != now:
                if chat:
                    out += chat.settled(end=True)
                chat, now = _Chat(), turn["conv_id"]
            chat.add(turn)
            if len(chat.turns) % FLUSH_TURNS == 0:
                out += chat.settled(end=False)
        yield pa.RecordBatch.from_pylist(out, schema=schema)
    if chat:
        yield pa.RecordBatch.from_pylist(list(chat.settled(end=True)), schema=schema)
