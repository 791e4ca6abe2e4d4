"""K-means over integer vectors, with nearest centroids found in a vantage-point tree.

Every pass builds a tree over the current centroids, sends it to the tasks (it is
bounded by the number of centroids) and lets each vector search it best-first. All
distances that decide are exact integers, so results do not depend on partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table

BATCH_ROWS = 8192
# Largest absolute value of a scaled component: squared distances then fit a long.
LIMIT = 1 << 27


@dataclass(frozen=True)
class VantageTree:
    """One centroid per node; both subtrees keep their range of distances from it."""

    points: np.ndarray          # (nodes, width), in node order; node 0 is the root
    numbers: np.ndarray         # centroid number of each node
    children: np.ndarray        # (nodes, 2): the nearer and the farther half, -1 if empty
    reach: np.ndarray           # (nodes, 2, 2): smallest and largest distance of each half


def build_tree(centroids: np.ndarray) -> VantageTree:
    """A balanced tree: each node splits the rest at the median distance from itself."""
    count = len(centroids)
    numbers, children = np.empty(count, np.int64), np.full((count, 2), -1)
    reach = np.zeros((count, 2, 2))
    waiting, free = [(0, np.arange(count))], 1
    while waiting:
        node, members = waiting.pop()
        numbers[node], rest = members[0], members[1:]
        away = np.sqrt(((centroids[rest] - centroids[members[0]]) ** 2).sum(1).astype(float))
        order = np.argsort(away, kind="stable")
        for side, part in enumerate(np.array_split(order, 2)):
            if len(part):
                children[node, side], reach[node, side] = free, (away[part[0]], away[part[-1]])
                waiting.append((free, rest[part]))
                free += 1
    return VantageTree(centroids[numbers], numbers, children, reach)


def nearest(tree: VantageTree, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(centroid number, squared distance) for each vector; ties go to the smaller number.

    Every vector keeps its own frontier of nodes with lower bounds on the distance.
    In each step all vectors that are still searching open their most promising
    node. A search ends when that bound exceeds the best distance; a bound equal to
    it is still opened, as a smaller number may tie there. The bounds are floating
    point and get a small allowance; the distances compared are exact.
    """
    found = np.full(len(vectors), len(tree.numbers))
    best = np.full(len(vectors), np.iinfo(np.int64).max)
    frontier = np.full((len(vectors), len(tree.numbers)), np.inf)
    frontier[:, 0] = 0
    active = np.arange(len(vectors))
    while len(active):
        node = frontier[active].argmin(1)
        bound = frontier[active, node]
        limit = np.sqrt(best[active].astype(float)) * (1 + 1e-9) + 1e-6
        going = bound <= np.minimum(limit, np.finfo(float).max)
        active, node, bound = active[going], node[going], bound[going]
        frontier[active, node] = np.inf
        square = ((vectors[active] - tree.points[node]) ** 2).sum(1)
        number = tree.numbers[node]
        better = (square < best[active]) | ((square == best[active]) & (number < found[active]))
        best[active[better]], found[active[better]] = square[better], number[better]
        away = np.sqrt(square.astype(float))
        for side in (0, 1):
            child = tree.children[node, side]
            low, high = tree.reach[node, side].T
            least = np.maximum(bound, np.maximum(away - high, low - away))
            has = child >= 0
            frontier[active[has], child[has]] = least[has]
    return found, best


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, width)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(start, BATCH_ROWS)


def scaled_vectors(vectors: DataFrame, id_col: str, vector_col: str, width: int, scale: int) -> DataFrame:
    """(id, v): usable vectors with each component x as the integer floor(scale * x).

    Left out are vectors that are NULL, have another width, or hold a component that
    is NULL, not finite, or so large that squared distances exceed a long.
    """
    whole = F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale))
    usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * scale) < LIMIT))
    usable = (F.size(vector_col) == width) & F.coalesce(usable, F.lit(False))
    return vectors.filter(usable).select(F.col(id_col).alias("id"), whole.cast("array<int>").alias("v"))


def first_centroids(points: DataFrame, count: int, seed: int) -> np.ndarray:
    """The vectors with the smallest SHA-256 of ``seed:id``, in that order."""
    order = F.sha2(F.concat_ws(":", F.lit(str(seed)), F.col("id").cast("string")), 256)
    rows = points.select(order.alias("order"), "v").orderBy("order", "v").limit(count).collect()
    return np.array([row.v for row in rows], np.int64)


def _moved(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Centroids after one round: the floored mean of their vectors, or unchanged if they have none."""
    tree, width = build_tree(centroids), centroids.shape[1]
    sums = [f"s{i}" for i in range(width)]

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((len(tree.numbers), width + 1), np.int64)
        for batch in _parts(batches):
            matrix = _matrix(batch.column("v"), width)
            cluster, _ = nearest(tree, matrix)
            np.add.at(total, cluster, np.c_[np.ones(len(matrix), np.int64), matrix])
        used = np.flatnonzero(total[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(used), *map(pa.array, total[used].T)], ["cluster", "n", *sums])

    partial = points.select("v").mapInArrow(add_up, ", ".join(f"{c} long" for c in ["cluster", "n", *sums]))
    # Sums of many tasks may pass a long; decimals keep them exact.
    exact = [F.sum(F.col(c).cast("decimal(38,0)")).alias(c) for c in ["n", *sums]]
    moved = centroids.copy()
    for row in partial.groupBy("cluster").agg(*exact).collect():
        moved[row.cluster] = [int(row[c]) // int(row.n) for c in sums]
    return moved


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, width: int = 64, scale: int = 256,
                    seed: int = 2, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, cluster, distance, cluster_inertia, inertia, centroid_sha256) for each usable vector.

    Components become integers first (see ``scaled_vectors``, also for the vectors left
    out). ``clusters`` vectors, picked by a hash of their ids, are the first centroids;
    with fewer vectors there are fewer clusters. ``rounds`` times, vectors are assigned
    and centroids moved; a last pass assigns them once more. ``distance`` is squared.
    Rows that repeat an id count and return one by one. Without a usable vector the
    result is empty. Only the centroids ever reach the driver.
    """
    spark = vectors.sparkSession
    out = run_dir(spark, "centroids")
    points = write_table(scaled_vectors(vectors, id_col, vector_col, width, scale), f"{out}/points")
    centroids = first_centroids(points, clusters, seed)
    id_type = points.schema["id"].dataType.simpleString()
    if not len(centroids):
        return spark.createDataFrame([], f"id {id_type}, cluster int, distance long, cluster_inertia long, "
                                         "inertia long, centroid_sha256 string")
    for _ in range(rounds):
        centroids = _moved(points, centroids)
    tree = build_tree(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            cluster, distance = nearest(tree, _matrix(batch.column("v"), width))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                ["id", "cluster", "distance"])

    assigned = points.mapInArrow(assign, f"id {id_type}, cluster int, distance long")
    assigned = write_table(assigned, f"{out}/assigned")
    inertia = {row.cluster: row.total for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    rows = [(number, total, sum(inertia.values()),
             hashlib.sha256(",".join(map(str, centroids[number].tolist())).encode()).hexdigest())
            for number, total in inertia.items()]
    # One row per cluster: small enough to broadcast by construction.
    facts = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(facts), "cluster").select(
        "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
