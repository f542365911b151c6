"""Conversation repair against an exhaustive search, on made-up turns."""

from __future__ import annotations

import hashlib
import random

import pytest

from infolens.llm import conversation_repair
from infolens.llm.conversation_repair import cheapest_edits, repair_summary

SCHEMA = "conv_id long, turn long, role string, text string, audit string, part int"
EMPTY = hashlib.sha256().hexdigest()


def best_edits(turns: str) -> tuple[int, str]:
    """Least (cost, edits) by relaxing every state until nothing improves."""
    follows = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
    best = {(len(turns), s): (0, "") for s in (0, 3)}
    for i in range(len(turns), -1, -1):
        for _ in range(4):
            for state in range(4):
                missing = "a" if state == 2 else "u"
                options = [best[i, state]] if (i, state) in best else []
                moves = [("I", 3, i, follows[state][missing])]
                if i < len(turns):
                    turn, extra = turns[i].lower(), 3 if turns[i].isupper() else 0
                    moves.append(("D", 4, i + 1, state))
                    if turn != "-":
                        moves.append(("R", 3 + extra, i + 1, follows[state][missing]))
                        if turn in follows[state]:
                            moves.append(("K", extra, i + 1, follows[state][turn]))
                options += [(best[j, s][0] + cost, edit + best[j, s][1])
                            for edit, cost, j, s in moves if (j, s) in best]
                if options:
                    best[i, state] = min(options)
    return best[0, 0]


@pytest.mark.parametrize("block", [1, 3, 10])
def test_edits_equal_exhaustive_search(monkeypatch, block):
    monkeypatch.setattr(conversation_repair, "BLOCK_TURNS", block)
    rng = random.Random(block)
    for _ in range(1500):
        turns = "".join(rng.choices("-suaxSUAX", [1, 1, 4, 4, 1, 1, 1, 1, 1], k=rng.randint(0, 14)))
        assert cheapest_edits(turns) == best_edits(turns), turns
    long = "".join(rng.choices("-uaUA", k=80))
    assert cheapest_edits(long) == best_edits(long)


def report(rows: list[tuple]) -> tuple:
    """The summary of one conversation, written out plainly."""
    rows = sorted(((t, r or " " if r is None else r, x if x is not None else " ") for t, r, x in rows),
                  key=lambda row: (row[0] is not None, row[0] or 0, row[1], row[2]))
    letters, seen, faults = "", set(), []
    for _, role, text in rows:
        shown = text.strip("\t\n\v\f\r ")
        fault = "blank" if not shown else "duplicate" if (role, text) in seen else (
            "truncated" if shown[-1] not in ".!?" else "")
        seen.add((role, text))
        letter = role[:1] if role[:1] in ("s", "u", "a") else "x"
        letters += "-" if fault in ("blank", "duplicate") else letter.upper() if fault else letter
        faults.append(fault)
    cost, audit = best_edits(letters)
    lines, left = [], list(rows)
    for edit in audit:
        role = "user" if len([x for x in lines if not x.startswith("system:")]) % 2 == 0 else "assistant"
        _, old, text = (None, None, "") if edit == "I" else left.pop(0)
        if edit != "D":
            lines.append(f"{old if edit == 'K' else role}:{text}")
    numbers = {t for t, _, _ in rows if t is not None}
    pairs = zip(rows, rows[1:])
    return (max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            *[faults.count(f) for f in ("blank", "duplicate", "truncated")],
            sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in pairs), cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_summary_equals_plain_python(spark):
    """The turns are invented; some are blank, repeated, cut short or have no role on purpose."""
    rng = random.Random(3)
    texts = ["Yes.", "No!", "Why?\n", "I thi", "", " \t", None, "é.", "Ok. "]
    rows = [(c, rng.choice([None, *range(6)]), rng.choice(["user", "assistant", "system", None, "tool", ""]),
             rng.choice(texts), "clash", 7) for c in [None, *range(60)] for _ in range(rng.randint(1, 9))]
    rows += [(99, k, "user" if k % 2 == 0 else "assistant", f"Turn {k}.", None, None) for k in range(700)]
    got = {r[0]: tuple(r)[1:] for r in repair_summary(spark.createDataFrame(rows, SCHEMA)).collect()}
    by_id: dict = {}
    for c, turn, role, text, _, _ in rows:
        by_id.setdefault(c, []).append((turn, role, text))
    assert got == {c: report(some) for c, some in by_id.items()}


def test_no_turns(spark):
    assert repair_summary(spark.createDataFrame([], SCHEMA)).collect() == []


def test_everything_deleted(spark):
    got = repair_summary(spark.createDataFrame([(1, 5, "user", " ", None, 1)], SCHEMA)).collect()
    assert tuple(got[0]) == (1, 0, 1, 0, 0, 0, 4, "D", EMPTY)
