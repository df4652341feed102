"""Cheapest repair of damaged conversations.

A training conversation reads ``(s?(ua)+)?``: perhaps a system turn, then user
and assistant in turn.  Every turn is one symbol, its role and fault, so a
conversation is a short word, its signature.  All signatures form one acyclic
word graph, built from their ends: turns with the same symbol and the same rest
of the conversation are one node.  What the rest costs, and the first edits of
the best way through it, is worked out once per node and grammar state, however
many conversations pass through the node.
"""

from __future__ import annotations

import hashlib
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import checkpointed

WHITE_SPACE = " \t\n\x0b\f\r"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: A turn that was cut off and stays adds this much.
TRUNCATED_COST = 1
#: Grammar states: nothing yet, after the system turn, after a user, after an assistant.
STATES = range(4)
FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}
COMPLETE = (0, 3)
ROLES = {"u": "user", "a": "assistant"}
LEGAL_PAIRS = ("su", "ua", "au")
#: Symbols of turns that must go, and of roles outside the grammar; capitals are truncated turns.
GONE, OTHER = "x", "o"
#: Nodes that one task keeps; beyond that it starts anew, which only repeats some work.
MAX_NODES = 500_000


def expected(state: int) -> str:
    """The role that a new or changed turn takes in a state."""
    return "a" if state == 2 else "u"


def in_batches(rows: Iterator[dict], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    while part := list(itertools.islice(rows, 1024)):
        yield pa.RecordBatch.from_pylist(part, schema)


def rows_of(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    return itertools.chain.from_iterable(zip(*(c.to_pylist() for c in batch.columns)) for batch in batches)


FAULTS = pa.schema([("conv_id", pa.int64()), *[(name, pa.int64()) for name in ("gaps", "blank", "duplicate", "truncated", "illegal")],
                    ("signature", pa.string())])
DIGESTS = pa.schema([("conv_id", pa.int64()), ("repaired_sha256", pa.string())])


class Way(NamedTuple):
    """The best way from a node and state to the end: what it costs and its first edits.

    ``rank`` orders the whole edit strings of a node's states, so that ties
    further back are settled without spelling them out.
    """
    cost: int
    edits: str
    state: int
    rank: int


class RepairGraph:
    """The word graph of signatures with the best ways to repair them."""

    def __init__(self) -> None:
        self.clear()

    def clear(self) -> None:
        # The end of a conversation: missing turns are inserted.
        self.ways: list[list[Way]] = [[Way(0, "", 0, 0), Way(2 * COST[INSERT], 2 * INSERT, 3, 2), Way(COST[INSERT], INSERT, 3, 1),
                                       Way(0, "", 3, 0)]]
        self.follower = [0]
        self.nodes: dict[tuple[str, int], int] = {}

    def node(self, symbol: str, follower: int) -> int:
        """The node of a turn with this symbol before the given rest."""
        found = self.nodes.get((symbol, follower))
        if found is None:
            found = self.nodes[symbol, follower] = len(self.ways)
            self.ways.append(self._best_ways(symbol, self.ways[follower]))
            self.follower.append(follower)
        return found

    @staticmethod
    def _best_ways(symbol: str, rest: list[Way]) -> list[Way]:
        role, staying = symbol.lower(), TRUNCATED_COST * symbol.isupper()
        through = []  # per state: ways over this turn without an insertion before it
        for state in STATES:
            options = [(COST[DELETE], DELETE, state)]
            if role != GONE:
                options.append((COST[REROLE] + staying, REROLE, FOLLOWS[state, expected(state)]))
                if (state, role) in FOLLOWS:
                    options.append((COST[KEEP] + staying, KEEP, FOLLOWS[state, role]))
            through.append([(cost + rest[to].cost, edit, rest[to].rank, to) for cost, edit, to in options])
        best = []
        for state in STATES:
            options, at = list(through[state]), state
            for inserted in (1, 2):  # more would only go in circles
                at = FOLLOWS[at, expected(at)]
                options += [(cost + inserted * COST[INSERT], inserted * INSERT + edit, rank, to)
                            for cost, edit, rank, to in through[at]]
            best.append(min(options))
        order = sorted({(edits, rank) for _, edits, rank, _ in best})
        return [Way(cost, edits, to, order.index((edits, rank))) for cost, edits, rank, to in best]

    def repair(self, signature: str) -> tuple[int, str]:
        """Least cost of a signature, and its edits."""
        if len(self.ways) > MAX_NODES:
            self.clear()
        node = 0
        for symbol in reversed(signature):
            node = self.node(symbol, node)
        cost, edits, state = self.ways[node][0].cost, [], 0
        while node:
            way = self.ways[node][state]
            edits.append(way.edits)
            node, state = self.follower[node], way.state
        return cost, "".join(edits) + self.ways[0][state].edits


def _in_order(turns: DataFrame) -> DataFrame:
    """All turns of a conversation in one partition, in order; both passes over them must agree."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", "part", "turn", "role", "digest")


def inspect(turns: DataFrame) -> DataFrame:
    """Faults of every conversation: gaps, blank, duplicate, truncated, illegal and signature."""
    def read(rows: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, own in itertools.groupby(rows, key=lambda row: row[0]):
            seen, symbols, numbers, first, turn, before = set(), bytearray(), 0, None, None, None
            faults = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
            for _, number, role, digest, last in own:
                if number is not None and number != turn:
                    first, turn, numbers = number if first is None else first, number, numbers + 1
                initial = role[:1]
                if before is not None and before + initial not in LEGAL_PAIRS:
                    faults["illegal"] += 1
                before = initial
                symbol = initial if initial in ("s", "u", "a") else OTHER
                if not last:
                    faults["blank"], symbol = faults["blank"] + 1, GONE
                elif (role, digest) in seen:
                    faults["duplicate"], symbol = faults["duplicate"] + 1, GONE
                elif last not in ".!?":
                    faults["truncated"], symbol = faults["truncated"] + 1, symbol.upper()
                seen.add((role, digest))
                symbols += symbol.encode()
            yield {"conv_id": conv_id, "gaps": turn - first + 1 - numbers if numbers else 0, **faults, "signature": symbols.decode()}

    return turns.select("conv_id", "turn", "role", "digest", "last").mapInArrow(
        lambda batches: in_batches(read(rows_of(batches)), FAULTS), "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, signature string")


def plan_repairs(signatures: DataFrame) -> DataFrame:
    """Cost and audit of every distinct signature.

    Signatures that end alike are dealt to one task and follow each other, so
    nearly every node is worked out once for all conversations.
    """
    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        graph = RepairGraph()
        for batch in batches:
            words = batch.column(0).to_pylist()
            costs, audits = zip(*map(graph.repair, words)) if words else ((), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(costs, pa.int64()), pa.array(audits, pa.string())],
                                             ["signature", "cost", "audit"])

    end = F.reverse(F.right("signature", F.lit(64)))
    distinct = signatures.select("signature").distinct().select("signature", end.alias("end"), F.xxhash64("signature").alias("tie"))
    return distinct.repartitionByRange("end", "tie").sortWithinPartitions("end", "tie").select("signature").mapInArrow(
        plan, "signature string, cost long, audit string")


def repair_conversations(conversations: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Find faults and repair every conversation at the least cost.

    ``conversations`` has conv_id, turn, role and text.  Each turn counts for
    its first fault: blank, duplicate (role and text came earlier) or truncated
    (its last character ends no sentence).  Blank and duplicate turns must go.

    Returns two tables.  The report has a row per conversation: conv_id, gaps
    (missing turn numbers), blank, duplicate, truncated, illegal (neighbours
    whose roles may not follow each other), cost and audit, the initials of
    the edits: Keep, Rerole, Delete, Insert; of equally cheap ones the first in
    ASCII order.  The turns are conv_id, edit, role and text of what stays, in
    order within one partition.

    A NULL role or text counts as one space, so such a text is blank; a NULL
    turn comes first and is no gap; turns with equal numbers follow by role and
    text.  Other columns are ignored, and empty tables give empty results.
    Conversations are streamed: one of any length takes a few bytes per turn.
    """
    text = F.coalesce("text", F.lit(" "))
    turns = conversations.select(
        F.col("conv_id").cast("long").alias("conv_id"), F.lit(1).alias("part"), F.col("turn").cast("long").alias("turn"),
        F.coalesce("role", F.lit(" ")).alias("role"), F.unhex(F.md5(text)).alias("digest"), text.alias("text"))
    last = F.right(F.rtrim("text", F.lit(WHITE_SPACE)), F.lit(1))
    faults = checkpointed(inspect(_in_order(turns.withColumn("last", last).drop("text"))))
    report = checkpointed(faults.join(plan_repairs(faults), "signature").drop("signature"))

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edits, at, before = "", 0, ""
        for batch in batches:
            out = []

            def put(edit: str, role: str | None, content: str) -> None:
                nonlocal before
                role = role or ROLES["a" if before == "u" else "u"]
                before = role[:1]
                out.append((conv_id, edit, role, content))

            for conv_id, part, role, content in zip(*(c.to_pylist() for c in batch.columns)):
                if part == 0:
                    edits, at, before = content, 0, ""
                else:
                    edit, at = edits[at], at + 1
                    if edit != DELETE:
                        put(edit, role if edit == KEEP else None, content)
                while at < len(edits) and edits[at] == INSERT:
                    put(INSERT, None, "")
                    at += 1
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(
                zip(*out) if out else [()] * 4, (pa.int64(), pa.string(), pa.string(), pa.string()))],
                ["conv_id", "edit", "role", "text"])

    # Each conversation's edits come before its turns.
    plans = report.select("conv_id", F.lit(0).alias("part"), F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.lit(None).cast("binary").alias("digest"), F.col("audit").alias("text"))
    repaired = _in_order(plans.union(turns)).select("conv_id", "part", "role", "text").mapInArrow(
        apply, "conv_id long, edit string, role string, text string")
    return report, repaired


def conversation_digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's turns as ``role:text``, joined by line ends: conv_id, repaired_sha256."""
    def digest(rows: Iterator[tuple]) -> Iterator[dict]:
        for conv_id, own in itertools.groupby(rows, key=lambda row: row[0]):
            total, between = hashlib.sha256(), ""
            for _, role, text in own:
                total.update(f"{between}{role}:{text}".encode())
                between = "\n"
            yield {"conv_id": conv_id, "repaired_sha256": total.hexdigest()}

    return turns.select("conv_id", "role", "text").mapInArrow(
        lambda batches: in_batches(digest(rows_of(batches)), DIGESTS), "conv_id long, repaired_sha256 string")
