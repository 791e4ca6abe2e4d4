"""Repair of damaged conversations, at the least cost of edits.

A repaired conversation is empty, or has an optional system turn followed by pairs of
a user's and an assistant's turn. Each edit is a deduction with a weight: it takes the
rows repaired so far, and usually the next row, to a longer repaired part. An agenda
pops the lightest derivation first (Knuth's generalisation of Dijkstra's algorithm).

Texts stay out of the search: it sees two characters per row. Long conversations are
searched in parts, and the parts joined pairwise.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 2, 3, 2, 1       # costs
ROLES = {"u": "user", "a": "assistant"}
# What may follow: state -> initial -> next state. A repaired conversation may end in 0 or 3.
NEXT = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 3: {"u": 2}}
ENDS = (0, 3)
PART_ROWS = 256
SPACE = " \t\n\x0b\x0c\r"

Derivations = dict[tuple[int, int], tuple[int, str]]      # (first state, last state) -> (cost, audit)


def _deductions(marks: str, row: int, state: int) -> Iterator[tuple[int, str, int, int]]:
    """(cost, initial of the edit, next row, next state) of every edit at ``row``."""
    for initial, after in NEXT[state].items():
        if initial in ROLES:
            yield INSERT, "I", row, after
    if 2 * row == len(marks):
        return
    own, fault = marks[2 * row:2 * row + 2]
    yield DELETE, "D", row + 1, state
    if fault == "x":
        return
    extra = TRUNCATED if fault == "t" else 0
    for initial, after in NEXT[state].items():
        if initial == own:
            yield KEEP + extra, "K", row + 1, after
        elif initial in ROLES:
            yield REROLE + extra, "R", row + 1, after


@lru_cache(maxsize=1 << 15)
def lightest_repairs(marks: str, start: int) -> tuple[tuple[int, int, str], ...]:
    """(last state, cost, audit) of the lightest repair of some rows from ``start`` to each state.

    An edit never lowers a cost and only lengthens an audit, so an item is final once
    popped. Of equal costs the least audit wins; two such audits of one item never start
    with one another, so the choice holds whatever follows.
    """
    agenda, final = [(0, "", 0, start)], set()
    goals = []
    while agenda and len(goals) < len(NEXT):
        cost, audit, row, state = heappop(agenda)
        if (row, state) in final:
            continue
        final.add((row, state))
        if 2 * row == len(marks):
            goals.append((state, cost, audit))
        for weight, edit, after_row, after in _deductions(marks, row, state):
            if (after_row, after) not in final:
                heappush(agenda, (cost + weight, audit + edit, after_row, after))
    return tuple(goals)


def join_parts(parts: list[Derivations]) -> Derivations:
    """Repairs of consecutive parts as repairs of the whole, joined pairwise."""
    while len(parts) > 1:
        joined = []
        for first, second in zip(parts[::2], parts[1::2]):
            best: Derivations = {}
            for (start, middle), (cost, audit) in first.items():
                for (here, end), (more, rest) in second.items():
                    if here == middle:
                        found = (cost + more, audit + rest)
                        best[start, end] = min(best.get((start, end), found), found)
            joined.append(best)
        parts = joined + parts[2 * len(joined):]
    return parts[0]


def repairs(marks: str) -> Derivations:
    """The lightest repair of a run of rows between any two states."""
    step = 2 * PART_ROWS
    cut = [marks[i:i + step] for i in range(0, len(marks), step)] or [""]
    return join_parts([{(start, end): (cost, audit) for start in NEXT
                        for end, cost, audit in lightest_repairs(part, start)} for part in cut])


def _illegal(initials: str) -> int:
    return sum(pair not in ("su", "ua", "au") for pair in map("".join, zip(initials, initials[1:])))


def _search_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = [[{"start": s, "end": e, "cost": c, "audit": a} for (s, e), (c, a) in repairs(m).items()]
                 for m in batch.column("marks").to_pylist()]
        illegal = [_illegal(m[::2]) for m in batch.column("marks").to_pylist()]
        ends = [m[0] + m[-2] for m in batch.column("marks").to_pylist()]
        kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("cost", pa.int64()),
                                   ("audit", pa.string())]))
        others = [c for c in batch.schema.names if c != "marks"]
        yield pa.RecordBatch.from_arrays(
            [*(batch.column(c) for c in others), pa.array(found, kind), pa.array(illegal, pa.int64()),
             pa.array(ends)], [*others, "found", "illegal", "ends"])


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One plan per conversation, from its parts in order."""
    for batch in batches:
        rows = []
        for parts in batch.column("parts").to_pylist():
            found = join_parts([{(d["start"], d["end"]): (d["cost"], d["audit"]) for d in p["found"]} for p in parts])
            cost, audit = min(found[0, end] for end in ENDS if (0, end) in found)
            illegal = sum(p["illegal"] for p in parts) + sum(
                _illegal(a["ends"][1] + b["ends"][0]) for a, b in zip(parts, parts[1:]))
            dated = [p for p in parts if p["last"] is not None]
            turns = sum(p["turns"] for p in dated) - sum(a["last"] == b["first"] for a, b in zip(dated, dated[1:]))
            gaps = dated[-1]["last"] - dated[0]["first"] + 1 - turns if dated else 0
            rows.append((gaps, *(sum(p[c] for p in parts) for c in ("blank", "duplicate", "truncated")),
                         illegal, cost, audit))
        columns = list(zip(*rows)) if rows else [[]] * 7
        yield pa.RecordBatch.from_arrays(
            [batch.column("conv"), *(pa.array(c, pa.int64()) for c in columns[:6]), pa.array(columns[6], pa.string())],
            ["conv", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"])


def _read_rows(rows: DataFrame, columns: tuple[str, str, str, str]) -> DataFrame:
    conv, turn, role, text = (F.col(c) for c in columns)
    blank = F.lit("")
    return rows.select(conv.alias("conv"), turn.cast("long").alias("turn"), F.coalesce(role, blank).alias("role"),
                       F.coalesce(text, blank).alias("text")).withColumn("digest", F.unhex(F.md5("text")))


ORDER = ["turn", "role", "digest"]
COLUMNS = ("conv_id", "turn", "role", "text")


def plan_repairs(rows: DataFrame, columns: tuple[str, str, str, str] = COLUMNS) -> DataFrame:
    """(conv, gaps, blank, duplicate, truncated, illegal, cost, audit) per conversation.

    Rows are taken by turn, NULLs first; rows of one turn by role, then by a hash of
    their text. The first fault of each row counts: no visible character (``blank``), role
    and text of an earlier row (``duplicate``), or a last visible character other than
    ``. ! ?`` (``truncated``). ``gaps`` counts missing turn numbers, ``illegal`` the
    neighbours whose roles may not follow each other.

    ``audit`` holds one letter per edit: Keep, Rerole to user or assistant, Delete (a
    must for blank and duplicate rows) or Insert an empty turn. Truncated rows that stay
    add to ``cost``. A NULL role or text counts as empty, and a NULL conversation id as
    an id. The rows of a long conversation are spread over tasks; only its edits, a
    letter each, come together.
    """
    out = run_dir(rows.sparkSession, "conversations")
    seen = F.rtrim("text", F.lit(SPACE))
    fault = F.when(seen == "", "x").when(~F.substring(seen, -1, 1).isin(".", "!", "?"), "t").otherwise("k")
    light = _read_rows(rows, columns).select("conv", *ORDER, fault.alias("fault"))
    # The last key parts equal rows, however many there are.
    keys = ["conv", *ORDER, "copy"]
    light = light.withColumn("copy", F.monotonically_increasing_id())
    light = light.repartitionByRange(*keys).sortWithinPartitions(*keys).drop("copy")
    light = write_table(light.withColumn("at", F.monotonically_increasing_id()), f"{out}/rows")

    first = light.filter("fault <> 'x'").groupBy("conv", "role", "digest").agg(F.min("at").alias("at"))
    light = light.join(first.select("at", F.lit(True).alias("first")), "at", "left")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("-")
    blank, repeated = F.col("fault") == "x", (F.col("fault") != "x") & F.col("first").isNull()
    mark = F.concat(initial, F.when(repeated, "x").otherwise(F.col("fault")))
    # Row numbers of a partition start at its own multiple of 2^33.
    parts = light.groupBy("conv", F.shiftright("at", 33).alias("part")).agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", mark.alias("mark")))),
                                 lambda x: x["mark"]), "").alias("marks"),
        F.min("turn").alias("first"), F.max("turn").alias("last"),
        F.size(F.collect_set("turn")).cast("long").alias("turns"), F.count_if(blank).alias("blank"),
        F.count_if(repeated).alias("duplicate"), F.count_if(~repeated & (F.col("fault") == "t")).alias("truncated"))
    conv = parts.schema["conv"].dataType.simpleString()
    found = parts.mapInArrow(_search_parts, (
        f"conv {conv}, part long, first long, last long, turns long, blank long, duplicate long, truncated long, "
        "found array<struct<start:int,end:int,cost:long,audit:string>>, illegal long, ends string"))
    whole = found.groupBy("conv").agg(F.array_sort(F.collect_list(F.struct(
        "part", *[c for c in found.columns if c not in ("conv", "part")]))).alias("parts"))
    plan = whole.mapInArrow(_choose, f"conv {conv}, gaps long, blank long, duplicate long, truncated long, "
                                     "illegal long, cost long, audit string")
    return write_table(plan, f"{out}/plan")


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply each conversation's edits to its rows as they stream by.

    A conversation starts with a row that holds its audit; ``turn`` numbers the result.
    """
    conv, audit, at, state, place, out = None, "", 0, 0, 0, []

    def add(edit: str, role: str, text: str) -> None:
        nonlocal state, place
        state = NEXT[state][role[0]]
        out.append((conv, place, role, text, edit))
        place += 1

    def expected() -> str:
        return next(ROLES[i] for i in NEXT[state] if i in ROLES)

    def insert() -> None:
        nonlocal at
        while audit[at:at + 1] == "I":
            add("I", expected(), "")
            at += 1

    def packed(kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*out)) if out else [[]] * 5
        kinds = [kind, pa.int64(), pa.string(), pa.string(), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                          ["conv", "turn", "role", "text", "edit"])

    kind = None
    for batch in batches:
        kind = batch.schema.field("conv").type
        for key, plan, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "audit", "role", "text"))):
            if plan is not None:
                insert()
                conv, audit, at, state, place = key, plan, 0, 0, 0
                continue
            insert()
            edit, at = audit[at], at + 1
            if edit != "D":
                add(edit, role if edit == "K" else expected(), text)
        yield packed(kind)
        out = []
    insert()
    if out:
        yield packed(kind)


def apply_repairs(rows: DataFrame, plan: DataFrame, columns: tuple[str, str, str, str] = COLUMNS) -> DataFrame:
    """(conv, turn, role, text, edit): the repaired conversations, with turns from 0.

    ``plan`` comes from ``plan_repairs`` over the same rows. Texts are shuffled once and
    pass through their task as a stream, in order; no conversation is held as a whole.
    """
    texts = _read_rows(rows, columns).withColumn("audit", F.lit(None).cast("string"))
    both = texts.unionByName(plan.select("conv", "audit"), allowMissingColumns=True)
    both = both.repartition("conv").sortWithinPartitions("conv", F.col("audit").isNull(), *ORDER)
    conv = rows.schema[columns[0]].dataType.simpleString()
    return both.select("conv", "audit", "role", "text").mapInArrow(
        _edit, f"conv {conv}, turn long, role string, text string, edit string")


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    conv, kind, digest = None, None, None

    def packed(done: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([c for c, _ in done], kind), pa.array([d.hexdigest() for _, d in done], pa.string())],
            ["conv", "repaired_sha256"])

    for batch in batches:
        kind, done = batch.schema.field("conv").type, []
        for key, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv", "turn", "role", "text"))):
            if turn == 0:
                if digest:
                    done.append((conv, digest))
                conv, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        yield packed(done)
    if digest:
        yield packed([(conv, digest)])


def repair_report(rows: DataFrame, conversations: DataFrame | None = None,
                  columns: tuple[str, str, str, str] = COLUMNS) -> DataFrame:
    """What ``plan_repairs`` finds per conversation, and ``repaired_sha256`` of the result.

    The hash covers the repaired ``role:text`` of all turns, joined by newlines. Ids in
    ``conversations`` that have no row are reported with zeros and an empty audit.
    """
    plan = plan_repairs(rows, columns)
    conv = plan.schema["conv"].dataType.simpleString()
    digests = apply_repairs(rows, plan, columns).mapInArrow(_digest, f"conv {conv}, repaired_sha256 string")
    ids = plan.select("conv") if conversations is None else conversations.select(columns[0]).distinct()
    ids = ids.toDF("id")
    report = ids.join(plan, F.col("id").eqNullSafe(F.col("conv")), "left").drop("conv")
    report = report.join(digests, F.col("id").eqNullSafe(F.col("conv")), "left")
    counts = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
    return report.select(
        "id", *[F.coalesce(c, F.lit(0)).alias(c) for c in counts], F.coalesce("audit", F.lit("")).alias("audit"),
        F.coalesce("repaired_sha256", F.lit(hashlib.sha256().hexdigest())).alias("repaired_sha256"))
