"""Near-duplicate vectors against all pairs, on rows made up for the test."""

from __future__ import annotations

import math
import random

from gamepulse.llm import vector_dups

KIND = "vec_id long, embedding array<double>, label string, id int, node string"


def plain_links(rows, limit=0.98):
    """(id, links, component, kept) per row, from the cosines of all pairs."""
    def usable(v, label):
        return v and label is not None and all(x is not None and math.isfinite(x) for x in v) and any(v)

    def cosine(a, b):
        return sum(x / math.hypot(*a) * (y / math.hypot(*b)) for x, y in zip(a, b))
    near = {i: [j for j, (_, w, m) in enumerate(rows) if i != j and usable(v, k) and usable(w, m) and k == m
                and len(v) == len(w) and cosine(v, w) >= limit] for i, (_, v, k) in enumerate(rows)}
    out = []
    for i, (own, _, _) in enumerate(rows):
        seen, todo = {i}, [i]
        while todo:
            new = set(near[todo.pop()]) - seen
            seen |= new
            todo += new
        low = min(rows[j][0] for j in seen)
        out.append((own, len(near[i]), low, own == low))
    return sorted(out)


def made_up_rows(seed=1):
    rng, rows = random.Random(seed), []
    for group in range(25):
        base = [rng.gauss(0, 1) for _ in range(16)]
        for _ in range(rng.choice([1, 1, 2, 5, 30])):
            spread = rng.choice([0, 0.05, 0.1])
            scale = rng.choice([1, 1, 1e-200, 1e150])
            rows.append([scale * (x + rng.gauss(0, spread)) for x in base])
    rows += [[1.0] * 16] * 60 + [[0.0] * 16, None, [], [math.nan] * 16, [None] * 16, [math.inf] * 16, [1.0, 1.0]]
    rows = [(i, v, rng.choice("ab")) for i, v in enumerate(rows)]
    rng.shuffle(rows)
    return rows + [(1000, rows[0][1], None), rows[3], rows[3], (5, [2.0] * 16, "a")]


def found(spark, rows, **options):
    table = spark.createDataFrame([(*r, 1, "x") for r in rows], KIND).repartition(3)
    return sorted(tuple(r) for r in vector_dups.near_duplicate_vectors(table, **options).collect())


def test_links_equal_all_pairs(spark):
    rows = made_up_rows()
    assert found(spark, rows, miss=1e-6) == plain_links(rows)


def test_groups_in_several_blocks_and_many_tables(spark, monkeypatch):
    monkeypatch.setattr(vector_dups, "BLOCK_ROWS", 10)
    monkeypatch.setattr(vector_dups, "BUCKET_ROWS", 20)
    rows = made_up_rows(2)
    assert found(spark, rows, miss=1e-6) == plain_links(rows)


def test_no_rows_and_no_links(spark):
    assert found(spark, []) == []
    assert found(spark, [(1, [1.0, 0.0], "a"), (2, [0.0, 1.0], "a"), (3, None, "a")]) == [
        (1, 0, 1, True), (2, 0, 2, True), (3, 0, 3, True)]


def test_larger_tables_get_more_tables_and_planes():
    shapes = [vector_dups.table_shape(n, 0.98, 0.001) for n in (0, 4096, 10**6, 10**9)]
    assert shapes == sorted(shapes) and shapes[0] == (3, 1)
