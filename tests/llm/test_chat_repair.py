"""Conversation repair against a search through all edits, on turns made up here."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

import pytest

from lectern.llm import chat_repair

TURNS = "conv_id long, turn long, role string, text string"
COST = {"K": 0, "R": 2, "D": 3, "I": 2}


def plain_repair(turns: list[tuple[str, str]]) -> tuple[int, str, str, dict]:
    """Try every edit at each turn, with up to two insertions before it; the result must fit the pattern."""
    seen, codes, faults = set(), [], {"blank": 0, "duplicate": 0, "truncated": 0}
    for role, text in turns:
        kept = text.strip(" \t\n\v\f\r")
        fault = "blank" if not kept else "duplicate" if (role, text) in seen else "truncated" if kept[-1] not in ".!?" else None
        seen.add((role, text))
        codes.append(fault)
        if fault:
            faults[fault] += 1
    new = [[], ["u"], ["a"], ["u", "a"], ["a", "u"]]
    options = []
    for (role, text), fault in zip(turns, codes):
        edits = [("D", None)] if fault in ("blank", "duplicate") else [("D", None), ("K", (role, text)), ("R", ("user", text)), ("R", ("assistant", text))]
        options.append([(x, e) for x in new for e in edits])
    names = {"u": "user", "a": "assistant"}
    found = []
    for path in itertools.product(*options, new):
        letters, out, cost = "", [], 0
        for (inserted, (letter, turn)), fault in zip(path[:-1], codes):
            letters += "I" * len(inserted) + letter
            out += [(names[x], "") for x in inserted] + ([turn] if turn else [])
            cost += 2 * len(inserted) + COST[letter] + (fault == "truncated" and letter != "D")
        letters += "I" * len(path[-1])
        out += [(names[x], "") for x in path[-1]]
        if re.fullmatch("(s?(ua)+)?", "".join(role[:1] or "-" for role, _ in out)):
            found.append((cost + 2 * len(path[-1]), letters, "\n".join(f"{r}:{t}" for r, t in out)))
    return *min(found), faults


def test_cheapest_edits(spark):
    """Made-up conversations of up to three turns with all kinds of roles and faults."""
    draw = random.Random(1)
    chats = {i: [(draw.choice(["user", "assistant", "system", "tool", ""]), draw.choice(["Yes.", "No!", "cut", "cut off ", " \n", "", "Why?"]))
                 for _ in range(draw.randint(1, 3))] for i in range(60)}
    rows = [(i, t, role, text) for i, turns in chats.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    got = {r.conv_id: r for r in chat_repair.report_repairs(spark.createDataFrame(rows, TURNS)).collect()}
    for i, turns in chats.items():
        cost, audit, repaired, faults = plain_repair(turns)
        assert (got[i].cost, got[i].audit) == (cost, audit), turns
        assert got[i].repaired_sha256 == hashlib.sha256(repaired.encode()).hexdigest()
        assert {f: got[i][f] for f in faults} == faults


@pytest.mark.parametrize("bits", [1, 2])
def test_sections_change_nothing(spark, monkeypatch, bits):
    """Made-up long conversations, repaired whole and in sections of a few turns."""
    draw = random.Random(bits)
    rows = [(c, t, draw.choice(["user", "assistant", "system"]), f"{draw.randint(0, 50)}{draw.choice('.. ,')}") for c in range(5) for t in range(90)]
    turns = spark.createDataFrame(rows, TURNS)
    whole = sorted(chat_repair.report_repairs(turns).collect())
    monkeypatch.setattr(chat_repair, "SECTION_BITS", bits)
    assert sorted(chat_repair.report_repairs(turns).collect()) == whole
    fixed = chat_repair.repair_conversations(turns).collect()
    for r in whole:
        lines = [f"{t.role}:{t.text}" for t in fixed if t.conv_id == r.conv_id]
        assert hashlib.sha256("\n".join(lines).encode()).hexdigest() == r.repaired_sha256


def test_odd_conversations(spark):
    rows = [(1, None, None, None), (1, 3, "user", "Hi."), (1, 7, "assistant", "Hello."), (1, 7, "assistant", "Hello."), (None, None, "user", "x.")]
    turns = spark.createDataFrame(rows, TURNS)
    got = {r.conv_id: r for r in chat_repair.report_repairs(turns, spark.createDataFrame([(1,), (2,), (None,)], "conv_id long")).collect()}
    assert (got[1].gaps, got[1].blank, got[1].duplicate, got[1].illegal, got[1].cost, got[1].audit) == (3, 1, 1, 2, 6, "DKKD")
    assert (got[2].gaps, got[2].cost, got[2].audit, got[2].repaired_sha256) == (0, 0, "", hashlib.sha256(b"").hexdigest())
    assert (got[None].gaps, got[None].cost, got[None].audit) == (0, 2, "KI")
    assert chat_repair.report_repairs(turns.limit(0)).count() == 0
