"""Conversation repair against a search over all edits. The chat turns are made up for the test."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from gamepulse.llm import conversations
from gamepulse.llm.conversations import apply_repairs, plan_repairs, repair_report

SPACE = " \t\n\x0b\x0c\r"
GAPS = ["", "u", "a", "ua", "au"]
NAMES = {"u": "user", "a": "assistant"}


def plain_report(rows):
    """The report of one conversation: all edits of its ordered (turn, role, text) rows are tried."""
    faults, seen = [], set()
    for _, role, text in rows:
        if not text.strip(SPACE):
            faults.append("blank")
        elif (role, text) in seen:
            faults.append("duplicate")
        else:
            faults.append("" if text.strip(SPACE)[-1] in ".!?" else "truncated")
        seen.add((role, text))
    best = None
    choices = [[("D", 3, [])] + ([] if f in ("blank", "duplicate") else
               [("K", f == "truncated", [(r, t)])] + [("R", 2 + (f == "truncated"), [(n, t)]) for n in NAMES.values()])
               for (_, r, t), f in zip(rows, faults)]
    for edits in itertools.product(*choices):
        for gaps in itertools.product(GAPS, repeat=len(rows) + 1):
            done, cost, audit = [], 0, ""
            for gap, edit in itertools.zip_longest(gaps, edits):
                done += [(NAMES[i], "") for i in gap] + (edit[2] if edit else [])
                cost += 2 * len(gap) + (edit[1] if edit else 0)
                audit += "I" * len(gap) + (edit[0] if edit else "")
            if re.fullmatch("(s?(ua)+)?", "".join(r[:1] or "-" for r, _ in done)):
                best = min(best or (cost, audit, done), (cost, audit, done))
    turns = {t for t, _, _ in rows if t is not None}
    roles = [r[:1] for _, r, _ in rows]
    return (max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(faults.count(f) for f in (
        "blank", "duplicate", "truncated")), sum(a + b not in ("su", "ua", "au") for a, b in zip(roles, roles[1:])),
        best[0], best[1], hashlib.sha256("\n".join(f"{r}:{t}" for r, t in best[2]).encode()).hexdigest())


def test_report_equals_a_search_over_all_edits(spark):
    rng, talks = random.Random(4), {}
    for conv in [None, *range(60)]:
        turns = sorted(rng.sample(range(8), rng.randint(1, 3)))
        talks[conv] = [(t, rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                        rng.choice(["Yes.", "Is it?", "No end", " \n\t", "Sí! \n", "Yes. "])) for t in turns]
    talks[7] = [(None, "user", "Hi."), (None, "user", "Hi."), (4, "assistant", "Hi.")]
    rows = [(c, t, r or None, x, "x") for c, rs in talks.items() for t, r, x in rs]
    rng.shuffle(rows)
    table = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string, audit string").repartition(4)
    ids = spark.createDataFrame([(c,) for c in [*talks, 99, 99]], "conv_id int")
    got = {r.id: tuple(r)[1:] for r in repair_report(table, ids).collect()}
    want = {c: plain_report(rs) for c, rs in talks.items()}
    assert got == want | {99: (0,) * 6 + ("", hashlib.sha256().hexdigest())}


def test_long_conversation_is_repaired_in_parts(spark, monkeypatch):
    """One conversation over several partitions and parts gives what a single search gives."""
    rng = random.Random(6)
    rows = [(1, i, rng.choice(["user", "assistant", "system"]), rng.choice(["Yes.", "Well", "", f"No {i}."]))
            for i in range(900)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    plan = plan_repairs(table)
    kept, marks = set(), ""
    for _, _, role, text in rows:
        fault = "x" if not text or (role, text) in kept else "k" if text.endswith(".") else "t"
        kept.add((role, text))
        marks += role[0] + fault
    monkeypatch.setattr(conversations, "PART_ROWS", 10**6)
    whole = conversations.repairs(marks)
    row = plan.collect()[0]
    assert (row.cost, row.audit) == min(whole[0, 0], whole[0, 3])
    repaired = apply_repairs(table, plan).orderBy("turn").collect()
    assert [r.turn for r in repaired] == list(range(len(repaired)))
    assert re.fullmatch("(s?(ua)+)?", "".join(r.role[0] for r in repaired))
    assert "".join(r.edit for r in repaired) == row.audit.replace("D", "")


def test_no_conversation(spark):
    empty = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert repair_report(empty).count() == 0
