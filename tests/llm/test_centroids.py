"""Clustering against a plain search over all centroids, on rows made up for the test."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np
import pytest

from gamepulse.llm.centroids import build_tree, cluster_vectors, nearest


def plain_clusters(rows, count, rounds, seed, scale):
    """The same clustering with Python integers and a scan over all centroids."""
    points = [(i, [math.floor(scale * x) for x in v]) for i, v in rows]
    first = sorted(points, key=lambda p: (hashlib.sha256(f"{seed}:{p[0]}".encode()).hexdigest(), p[1]))
    centres = [v for _, v in first[:count]]

    def assign():
        return [min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centres)) for _, v in points]
    for _ in range(rounds):
        near = assign()
        for n in range(len(centres)):
            mine = [v for (_, v), (_, m) in zip(points, near) if m == n]
            if mine:
                centres[n] = [sum(c) // len(mine) for c in zip(*mine)]
    near = assign()
    inertia = {n: sum(d for d, m in near if m == n) for _, n in near}
    return sorted((i, n, d, inertia[n], sum(inertia.values()),
                   hashlib.sha256(",".join(map(str, centres[n])).encode()).hexdigest())
                  for (i, _), (d, n) in zip(points, near))


@pytest.mark.parametrize("spread", [1, 3, 200])
def test_tree_finds_the_nearest_with_the_smallest_number(spread):
    rng = np.random.default_rng(spread)
    centroids = rng.integers(-spread, spread + 1, (40, 3))
    vectors = rng.integers(-spread, spread + 1, (3000, 3))
    squares = ((vectors[:, None] - centroids[None]) ** 2).sum(2)
    number, distance = nearest(build_tree(centroids), vectors)
    assert (number == squares.argmin(1)).all() and (distance == squares.min(1)).all()


def test_clusters_equal_a_plain_search(spark):
    rng = random.Random(5)
    good = [(i, [rng.choice([-1, 0, 0.3, 0.3333]) * rng.random() for _ in range(4)]) for i in range(300)]
    good += [(300 + i, [0.5, -0.25, 0.0, 1.0]) for i in range(200)]          # one very common vector
    good += [(17, good[17][1]), (-4, [1e-300, -1e-300, 5.0, -5.0])]
    bad = [(900, None), (901, []), (902, [1.0, 2.0, 3.0]), (903, [None, 1.0, 1.0, 1.0]), (904, [math.nan] * 4),
           (905, [math.inf, 0.0, 0.0, 0.0]), (906, [1e30, 0.0, 0.0, 0.0])]
    rows = [(i, v, "x", 1) for i, v in good + bad]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, id string, cluster int").repartition(5)
    got = cluster_vectors(table, clusters=12, rounds=3, width=4)
    assert sorted(tuple(r) for r in got.collect()) == plain_clusters(good, 12, 3, 2, 256)


def test_no_vector_and_fewer_vectors_than_clusters(spark):
    kind = "vec_id long, embedding array<float>"
    assert cluster_vectors(spark.createDataFrame([(1, None)], kind), width=2).count() == 0
    few = cluster_vectors(spark.createDataFrame([(1, [0.0, 1.0]), (2, [1.0, 0.0]), (3, [1.0, 0.0])], kind), width=2)
    assert {(r.id, r.distance, r.inertia) for r in few.collect()} == {(1, 0, 0), (2, 0, 0), (3, 0, 0)}
