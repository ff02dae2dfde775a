"""Repairs are the cheapest of all possible ones. All conversations here are made up for the tests."""

from __future__ import annotations

import random
import re
from hashlib import sha256
from itertools import product

from rowfuse.llm.repair import COST, TRUNCATED_COST, StructureParser, repair_conversations, repair_report

GOOD = re.compile(r"(s?(ua)+)?")


def every_repair(rows):
    """All edit strings with up to two insertions between rows, and their cost, by brute force."""
    gaps = range(3)
    for edits in product("KRD", repeat=len(rows)):
        if any(e != "D" and fault in ("blank", "duplicate") for e, (_, fault) in zip(edits, rows)):
            continue
        for inserted in product(gaps, repeat=len(rows) + 1):
            audit = "I" * inserted[0] + "".join(e + "I" * n for e, n in zip(edits, inserted[1:]))
            cost = sum(COST[e] for e in audit) + sum(
                TRUNCATED_COST for e, (_, fault) in zip(edits, rows) if e != "D" and fault == "truncated")
            yield cost, audit


def roles_after(audit, rows):
    rest, roles = iter(rows), ""
    for edit in audit:
        kept = next(rest)[0] if edit != "I" else None
        if edit != "D":
            roles += (kept[:1] or "?") if edit == "K" else "a" if roles[-1:] == "u" else "u"
    return roles


def parse(rows):
    parser, edits = StructureParser(), []
    for row in rows:
        edits += parser.add(row)
    return edits + parser.finish()


def test_repairs_are_the_cheapest_of_all():
    rng = random.Random(2)
    for _ in range(60):
        rows = [(rng.choice(["system", "user", "assistant", "tool", " ", ""]), rng.choice([None] * 4 + ["truncated", "blank", "duplicate"]))
                for _ in range(rng.randint(0, 4))]
        best = min(c for c in every_repair(rows) if GOOD.fullmatch(roles_after(c[1], rows)))
        edits = parse(rows)
        assert "".join(e for e, *_ in edits) == best[1], rows
        assert "".join(role[:1] for _, role, _ in edits if role) == roles_after(best[1], rows)


def test_long_conversations_are_settled_early():
    rng = random.Random(4)
    roles = ["system"] + [r for _ in range(5000) for r in ("user", "assistant") if rng.random() > 0.1]
    parser, most = StructureParser(), 0
    settled = []
    for role in roles:
        settled += parser.add((role, rng.choice([None] * 9 + ["truncated", "blank"])))
        most = max(most, len(parser.rows))
    settled += parser.finish()
    assert most < 200
    assert GOOD.fullmatch("".join(role[0] for _, role, _ in settled if role))
    assert sum(e != "I" for e, *_ in settled) == len(roles)


def test_rows_in_spark(spark):
    rows = [
        (1, 0, "user", "Hi."), (1, 1, "user", "Really?"), (1, 1, "user", "Really?"), (1, 4, "assistant", "Yes!\n"),
        (2, None, "assistant", "First."), (2, 3, "user", None),
        (None, 0, None, "Who."), (None, 1, "assistant", "Me."),
        (4, 0, "user", "x. " * 30_000), (4, 1, "assistant", "é 漢字."),
    ]
    table = spark.createDataFrame([(*r, "extra", 1) for r in rows], "conv_id long, turn long, role string, text string, edit string, cost int")
    known = spark.createDataFrame([(i,) for i in (1, 2, None, 4, 9, 9)], "conv_id long")
    repaired = repair_conversations(table)
    edits = {}
    for r in repaired.collect():
        edits.setdefault(r.conv_id, []).append((r.edit, r.fault, r.role))
    assert edits[1] == [("D", None, None), ("K", None, "user"), ("D", "duplicate", None), ("K", None, "assistant")]
    assert edits[2] == [("D", None, None), ("D", "blank", None)]
    assert edits[None] == [("R", None, "user"), ("K", None, "assistant")]
    report = {r.conv_id: tuple(r)[1:-1] for r in repair_report(repaired, known).collect()}
    assert report == {1: (2, 0, 1, 0, 2, 4, "DKDK"), 2: (0, 1, 0, 0, 0, 4, "DD"), None: (0, 0, 0, 0, 1, 1, "RK"),
                      4: (0, 0, 0, 0, 0, 0, "KK"), 9: (0, 0, 0, 0, 0, 0, "")}
    digests = {r.conv_id: r.repaired_sha256 for r in repair_report(repaired, known).collect()}
    assert digests[1] == sha256("user:Really?\nassistant:Yes!\n".encode()).hexdigest()
    assert digests[9] == sha256(b"").hexdigest()


def test_an_empty_table(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(repair_conversations(empty), empty).count() == 0
