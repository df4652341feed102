"""Repairs against all possible edits.  All conversations are made up for the tests."""

import hashlib
import itertools
import random
import re

from storelens.llm import conversation_repair as repair

GRAMMAR, BEGINNING = re.compile(r"(s?(ua)+)?"), re.compile(r"s?(ua)*u?")


def every_way(signature, extra=3):
    """All (cost, audit) by plain enumeration, with few insertions."""
    best = []

    def go(at, left, cost, audit, roles):
        if not BEGINNING.fullmatch(roles):
            return
        if at == len(signature) and GRAMMAR.fullmatch(roles):
            best.append((cost, audit))
        if left:
            for role in "ua":
                go(at, left - 1, cost + 2, audit + "I", roles + role)
        if at < len(signature):
            symbol = signature[at]
            go(at + 1, left, cost + 3, audit + "D", roles)
            if symbol != "x":
                go(at + 1, left, cost + symbol.isupper(), audit + "K", roles + symbol.lower())
                for role in "ua":
                    go(at + 1, left, cost + 2 + symbol.isupper(), audit + "R", roles + role)

    go(0, extra, 0, "", "")
    return min(best)


def test_graph_finds_the_cheapest_repair():
    graph = repair.RepairGraph()
    for size in range(4):
        for symbols in itertools.product("suaoUAx", repeat=size):
            signature = "".join(symbols)
            assert graph.repair(signature) == every_way(signature), signature


def test_long_signatures_share_their_ends(monkeypatch):
    graph = repair.RepairGraph()
    first = graph.repair("s" + "ua" * 500)
    nodes = len(graph.ways)
    assert first == (0, "K" * 1001) and graph.repair("ou" + "ua" * 500)[0] == 4 and len(graph.ways) <= nodes + 2
    monkeypatch.setattr(repair, "MAX_NODES", 5)
    small, rng = repair.RepairGraph(), random.Random(1)
    for _ in range(200):
        signature = "".join(rng.choices("suaoSUAOx", k=rng.randint(0, 30)))
        assert small.repair(signature) == repair.RepairGraph().repair(signature)


def test_repaired_conversations(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"),
        (2, 0, "system", "Be kind. \n"), (2, 1, "user", "Well"), (2, 3, "user", "Well"), (2, 4, "assistant", " \t"), (2, 6, "user", "Go on?"),
        (3, None, None, None), (3, None, "tool", "Done."),
        (4, 5, "assistant", "One."), (4, 5, "assistant", "One.")]
    table = spark.createDataFrame([(*r, 0) for r in rows], "conv_id int, turn int, role string, text string, cost int")
    report, turns = repair.repair_conversations(table)
    got = {r.conv_id: r for r in report.collect()}
    assert {k: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for k, r in got.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (2, 1, 1, 1, 1, 9, "KKDDR"), 3: (0, 1, 0, 0, 1, 6, "DD"), 4: (0, 0, 1, 0, 1, 5, "IKD")}
    kept = {}
    for r in turns.collect():
        kept.setdefault(r.conv_id, []).append(f"{r.role}:{r.text}")
    assert kept == {1: ["user:Hi.", "assistant:Hello!"], 2: ["system:Be kind. \n", "user:Well", "assistant:Go on?"],
                    4: ["user:", "assistant:One."]}
    digests = {r.conv_id: r.repaired_sha256 for r in repair.conversation_digests(turns).collect()}
    assert digests == {k: hashlib.sha256("\n".join(v).encode()).hexdigest() for k, v in kept.items()}
    report, turns = repair.repair_conversations(table.limit(0))
    assert report.isEmpty() and turns.isEmpty()
