"""Conversations as training text with a loss mask.

A template declares the markers around each role's text and which roles are
trained on.  A finite-state machine over the roles checks the order of turns.
The output is a stream of text segments, each with its loss flag; joined in
order, they are the formatted conversation, from which every turn can be read
back exactly.
"""

from __future__ import annotations

import hashlib
import itertools
import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Template:
    """Markers (before, after) per role; other roles are named between ``named`` and ``text``.

    ``follows`` lists the roles that may follow each role ('' is the start) and
    ``trained`` the roles whose text counts for the loss.
    """
    turns: dict[str, tuple[str, str]] = field(default_factory=lambda: {
        "system": ("<<SYS>>", "<</SYS>>"), "user": ("[INST]", "[/INST]"), "assistant": ("<s>", "</s>")})
    named: str = "[ROLE]"
    text: str = "[TEXT]"
    after: str = "[/ROLE]"
    follows: dict[str, tuple[str, ...]] = field(default_factory=lambda: {
        "": ("system", "user"), "system": ("user",), "user": ("assistant",), "assistant": ("user",)})
    trained: tuple[str, ...] = ("assistant",)

    @property
    def markers(self) -> list[str]:
        return [*itertools.chain.from_iterable(self.turns.values()), self.named, self.text, self.after]


class Formatter:
    """Writes turns as segments and reads turns back from segments."""

    def __init__(self, template: Template):
        marks = template.markers
        if any(n.startswith(m[i:]) for m in marks for n in marks for i in range(1, len(m))):
            raise ValueError("no marker may begin as another ends")
        self.template = template
        longest = sorted(marks, key=len, reverse=True)
        self.find = re.compile("|".join(map(re.escape, longest)))
        # A marker inside a text gets a backslash after its first character; one that has some gets one more.
        self.plain = re.compile("|".join(rf"(?<={re.escape(m[0])})(?=\\*{re.escape(m[1:])})" for m in longest))
        self.escaped = re.compile("|".join(rf"(?<={re.escape(m[0])})\\(?=\\*{re.escape(m[1:])})" for m in longest))
        self.openers = {before: role for role, (before, _) in template.turns.items()}

    def escape(self, text: str) -> str:
        return self.plain.sub(r"\\", text)

    def unescape(self, text: str) -> str:
        return self.escaped.sub("", text)

    def write(self, role: str, text: str) -> list[tuple[str, bool]]:
        """Segments (text, counts for the loss) of one turn."""
        if role in self.template.turns:
            before, after = self.template.turns[role]
        else:
            before, after = self.template.named + self.escape(role) + self.template.text, self.template.after
        if role in self.template.trained:
            return [(before, False), (self.escape(text), True), (after, False)]
        return [(before + self.escape(text) + after, False)]

    def read(self, segments: Iterable[str]) -> Iterator[tuple[str, str]]:
        """Turns (role, text) of a formatted conversation, given in pieces that split no marker."""
        role, kept = "", []
        for segment in segments:
            at = 0
            for mark in self.find.finditer(segment):
                kept.append(segment[at:mark.start()])
                at = mark.end()
                if mark[0] in self.openers:
                    role, kept = self.openers[mark[0]], []
                elif mark[0] == self.template.named:
                    kept = []
                elif mark[0] == self.template.text:
                    role, kept = self.unescape("".join(kept)), []
                else:
                    yield role, self.unescape("".join(kept))
                    kept = []
            kept.append(segment[at:])


SEGMENTS = "conv_id long, text string, loss boolean, in_order boolean"


def format_conversations(conversations: DataFrame, template: Template = Template()) -> DataFrame:
    """Format all turns of all conversations.

    ``conversations`` has conv_id, turn, role and text.  Returns the segments
    of each conversation in order and in one partition: conv_id, text, loss
    and in_order, which is false from the first turn on whose role may not
    stand there.  Such turns are formatted like others.  A NULL text or role
    is empty; a NULL turn comes first; turns with equal numbers follow by role
    and text, and repeated rows are turns of their own.  Conversations are
    streamed, so one of any length needs no more memory than its longest turn.
    Other columns are ignored, and an empty table gives an empty result.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter, current, state, in_order = Formatter(template), (), "", True
        for batch in batches:
            rows: list[tuple[int, str, bool, bool]] = []
            for conv_id, role, text in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if current != (conv_id,):
                    current, state, in_order = (conv_id,), "", True
                in_order = in_order and role in template.follows.get(state, ())
                state = role
                rows += [(conv_id, part, loss, in_order) for part, loss in formatter.write(role, text)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, kind) for c, kind in zip(zip(*rows), (pa.int64(), pa.string(), pa.bool_(), pa.bool_()))],
                ["conv_id", "text", "loss", "in_order"])

    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn",
        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    return (turns.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")
            .select("conv_id", "role", "text").mapInArrow(run, SEGMENTS))


def read_back(segments: DataFrame, template: Template = Template()) -> DataFrame:
    """Summarise formatted conversations from their segments alone.

    Returns per conversation: conv_id, n_turns, turns_sha256 (role, line end,
    text, line end per turn), loss_chars, loss_sha256 (of the unescaped text
    under the loss mask), formatted_chars and in_order.
    """
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        formatter = Formatter(template)
        rows = itertools.chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)
        for conv_id, parts in itertools.groupby(rows, key=lambda row: row[0]):
            seen = {"loss_chars": 0, "formatted_chars": 0, "in_order": True}
            turns, loss, n_turns = hashlib.sha256(), hashlib.sha256(), 0

            def texts() -> Iterator[str]:
                for _, text, counts, in_order in parts:
                    seen["formatted_chars"] += len(text)
                    seen["in_order"] = in_order
                    if counts:
                        plain = formatter.unescape(text)
                        seen["loss_chars"] += len(plain)
                        loss.update(plain.encode())
                    yield text

            for role, text in formatter.read(texts()):
                n_turns += 1
                turns.update(f"{role}\n{text}\n".encode())
            yield pa.RecordBatch.from_pylist([{
                "conv_id": conv_id, "n_turns": n_turns, "turns_sha256": turns.hexdigest(),
                "loss_chars": seen["loss_chars"], "loss_sha256": loss.hexdigest(),
                "formatted_chars": seen["formatted_chars"], "in_order": seen["in_order"]}])

    return segments.mapInArrow(summarise, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                          "loss_sha256 string, formatted_chars long, in_order boolean")
