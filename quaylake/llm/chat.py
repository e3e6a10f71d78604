"""Conversations as training text, with the parts that a model learns from marked.

A template is data: the marks around each role's turns, the roles whose texts are
learnt, and a finite-state machine that says which role may speak in which state.
The machine runs over a conversation's turns in order.  A turn that it has no move
for is formatted all the same and reported as out of order; the machine goes on
from the state to which that role leads elsewhere.

Each turn becomes segments, text pieces with a loss flag.  Where a text holds a
mark, a backslash after the mark's first character keeps it from being read as
one; backslashes of the text are doubled.  So the output can be read back exactly.

A conversation's turns meet in one task, which holds a batch of them at a time, so
a conversation may have any number of turns.  They come by turn, then role, then
text, nulls first; repeated rows are turns of their own.  A null text is empty, a
null role is the role '' and a null conversation a conversation of its own.  Roles
that the template doesn't name are written out between marks and never learnt.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

START = "start"
#: Turns that are objects in a worker at once.
TURNS_AT_ONCE = 200


@dataclass(frozen=True)
class Template:
    #: Role -> opening and closing mark.
    marks: Mapping[str, tuple[str, str]]
    #: For any other role: before its name, between name and text, and after the text.
    other: tuple[str, str, str]
    #: Roles whose texts count towards the loss.
    learnt: tuple[str, ...]
    #: State -> role -> next state, from START.
    moves: Mapping[str, Mapping[str, str]]

    @cached_property
    def mark_starts(self) -> re.Pattern:
        """The first character of any mark; the rest is only looked at, so marks that overlap are all found."""
        marks = {mark for pair in [*self.marks.values(), self.other] for mark in pair}
        return re.compile("|".join(f"{re.escape(mark[0])}(?={re.escape(mark[1:])})" for mark in sorted(marks)))

    @cached_property
    def turns(self) -> re.Pattern:
        """Any formatted turn, with a group for each role."""
        known = [f"{re.escape(before)} (.*?) {re.escape(after)}\n" for before, after in self.marks.values()]
        before, between, after = map(re.escape, self.other)
        return re.compile("|".join([*known, f"{before} (.*?) {between} (.*?) {after}\n"]), re.DOTALL)

    def escape(self, text: str) -> str:
        return self.mark_starts.sub(r"\g<0>\\", text.replace("\\", "\\\\"))

    def segments(self, role: str, text: str) -> list[tuple[str, bool]]:
        """A turn as (text, loss flag) pieces."""
        if role in self.marks:
            before, after = self.marks[role]
        else:
            name, between, after = self.other
            before = f"{name} {self.escape(role)} {between}"
        return [(f"{before} ", False), (self.escape(text), role in self.learnt), (f" {after}\n", False)]

    def read(self, formatted: str) -> list[tuple[str, str]]:
        """The (role, text) turns of a formatted conversation."""
        found = []
        for turn in self.turns.finditer(formatted):
            *texts, name, other = turn.groups()
            known = [(role, text) for role, text in zip(self.marks, texts) if text is not None]
            role, text = known[0] if known else (unescape(name), other)
            found.append((role, unescape(text)))
        return found

    def move(self, state: str, role: str) -> tuple[str, bool]:
        """The next state, and whether the machine has this move."""
        if role in self.moves.get(state, {}):
            return self.moves[state][role], True
        return next((moves[role] for moves in self.moves.values() if role in moves), state), False


def unescape(text: str) -> str:
    return re.sub(r"\\(.)", r"\1", text, flags=re.DOTALL)


INSTRUCTIONS = Template(
    marks={"system": ("[SYS]", "[/SYS]"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")},
    other=("[ROLE]", "[TEXT]", "[/ROLE]"),
    learnt=("assistant",),
    moves={
        START: {"system": "instructed", "user": "asked"},
        "instructed": {"user": "asked"},
        "asked": {"assistant": "answered"},
        "answered": {"user": "asked"},
    },
)


def format_turns(conversations: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """Per row of ``conversations`` (conv_id, turn, role, text): its segments and whether it is in order.

    A conversation's rows lie in one partition, one after another.
    """

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = object(), START
        for batch in batches:
            for start in range(0, batch.num_rows, TURNS_AT_ONCE):
                part = batch.slice(start, TURNS_AT_ONCE)
                segments, in_order = [], []
                for conversation, role, text in zip(*(part[name].to_pylist() for name in ("conv_id", "role", "text"))):
                    if conversation != current:
                        current, state = conversation, START
                    state, known = template.move(state, role)
                    in_order.append(known)
                    segments.append([{"text": piece, "loss": loss} for piece, loss in template.segments(role, text)])
                pieces = pa.array(segments, pa.list_(pa.struct({"text": pa.string(), "loss": pa.bool_()})))
                columns = [part["conv_id"], part["turn"], pieces, pa.array(in_order, pa.bool_())]
                yield pa.RecordBatch.from_arrays(columns, ["conv_id", "turn", "segments", "in_order"])

    types = {field.name: field.dataType.simpleString() for field in conversations.schema}
    turns = conversations.select(
        "conv_id", "turn", *(F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in ("role", "text"))
    )
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(
        formatted,
        f"conv_id {types['conv_id']}, turn {types['turn']}, segments array<struct<text:string,loss:boolean>>, in_order boolean",
    )


class Digest:
    """What a formatted conversation says, gathered turn by turn."""

    def __init__(self, conversation):
        self.conversation, self.turns, self.loss = conversation, sha256(), sha256()
        self.n_turns = self.loss_chars = self.formatted_chars = 0
        self.in_order = True

    def add(self, template: Template, segments: list[dict], in_order: bool) -> None:
        formatted = "".join(segment["text"] for segment in segments)
        for role, text in template.read(formatted):
            self.turns.update(f"{role}\n{text}\n".encode())
            self.n_turns += 1
        learnt = unescape("".join(segment["text"] for segment in segments if segment["loss"]))
        self.loss.update(learnt.encode())
        self.loss_chars += len(learnt)
        self.formatted_chars += len(formatted)
        self.in_order &= in_order

    def row(self) -> tuple:
        return (self.conversation, self.n_turns, self.turns.hexdigest(), self.loss_chars, self.loss.hexdigest(),
                self.formatted_chars, self.in_order)


def conversation_digests(turns: DataFrame, template: Template = INSTRUCTIONS) -> DataFrame:
    """One row a conversation, read back from what ``format_turns`` returns; its rows must lie as they do there.

    The digests are of role and text of all turns, a newline after each, and of all text under the loss.
    """
    schema = (
        f"conv_id {turns.schema['conv_id'].dataType.simpleString()}, n_turns long, turns_sha256 string, loss_chars long, "
        "loss_sha256 string, formatted_chars long, in_order boolean"
    )

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest, done = None, []
        for batch in batches:
            types = [batch.schema.field("conv_id").type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.bool_()]
            for start in range(0, batch.num_rows, TURNS_AT_ONCE):
                part = batch.slice(start, TURNS_AT_ONCE)
                for conversation, *turn in zip(*(part[name].to_pylist() for name in ("conv_id", "segments", "in_order"))):
                    if digest is None or conversation != digest.conversation:
                        done += [digest.row()] if digest else []
                        digest = Digest(conversation)
                    digest.add(template, *turn)
            if done:
                yield to_batch(done, types)
                done = []
        if digest:
            yield to_batch([digest.row()], types)

    def to_batch(rows: list[tuple], types: list[pa.DataType]) -> pa.RecordBatch:
        names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars", "in_order"]
        return pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(zip(*rows), types)], names)

    return turns.mapInArrow(digests, schema)
