"""Near-duplicate vectors: random-hyperplane tables propose groups, exact cosines decide.

1. Equal vectors under one label become a single point with a count.
2. Every point enters several hash tables, under its side of a few random hyperplanes
   in each. Tables carry one byte per component; within a bucket, points whose true
   cosine could reach the limit are joined into groups.
3. Each group's full vectors meet once. All cosines within it are computed in double
   precision, counted, and reduced to a spanning forest of links.
4. Connected components of those links give the result.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import runs
from gamepulse.llm.components import components
from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table

BLOCK_ROWS = 16384      # points of one group that a task holds and compares at once
BUCKET_ROWS = 4096      # points per bucket to aim for
STRIPE = 1024           # rows of a block compared in one step


def table_shape(points: int, limit: float, miss: float) -> tuple[int, int]:
    """(tables, hyperplanes per table) for ``points`` points under the largest label.

    More points get more hyperplanes, so buckets keep their size, and as many tables as
    it takes for a pair right at the cosine ``limit`` to miss all with a chance of ``miss``.
    """
    planes = max(1, math.ceil(math.log2(max(points, 1) / BUCKET_ROWS)))
    together = (1 - math.acos(limit) / math.pi) ** planes
    return max(1, math.ceil(math.log(miss) / math.log1p(-together))) if together < 1 else 1, planes


def _unit_rows(column: pa.Array, width: int) -> np.ndarray:
    rows = column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(-1, width)
    rows = rows / np.abs(rows).max(1, keepdims=True)    # keeps squares of tiny and huge values in range
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def _hash_tables(tables: int, planes: int, seed: int) -> Callable:
    """Rows of every table: the bucket, the point, its components in bytes and their error."""
    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            widths = batch.column("width").to_numpy()
            for width in np.unique(widths).tolist():
                part = batch.filter(pa.array(widths == width))
                rows = _unit_rows(part.column("v"), width)
                step = (np.abs(rows).max(1) / 127).astype(np.float32)
                small = np.rint(rows / step[:, None]).astype(np.int8)
                error = np.sqrt(((small * step[:, None].astype(float) - rows) ** 2).sum(1)) + 1e-6
                cells = pa.FixedSizeBinaryArray.from_buffers(
                    pa.binary(width), len(rows), [None, pa.py_buffer(small.tobytes())]).cast(pa.binary())
                normals = np.random.default_rng([seed, width]).standard_normal((tables, planes, width))
                for number, table in enumerate(normals):
                    side = ((rows @ table.T > 0) << np.arange(planes)).sum(1).astype(np.uint64)
                    mixed = (side * np.uint64(tables) + np.uint64(number + 1)) * np.uint64(0x9E3779B97F4A7C15)
                    bucket = part.column("kind").to_numpy().view(np.uint64) ^ mixed
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(bucket.view(np.int64)), part.column("node"), cells, pa.array(step),
                         pa.array(error.astype(np.float32))], ["bucket", "node", "cells", "step", "error"])
    return place


def in_blocks(rows: DataFrame, group: str, path: str) -> DataFrame:
    """``rows`` with ``one`` and ``two``, sorted so that rows to be compared follow each other.

    A group within BLOCK_ROWS is one block. A larger one is cut into several, and each
    pair of its blocks forms a unit of work of its own, so no task holds a whole group.
    """
    large = rows.groupBy(group).agg(F.count("*").alias("rows")).filter(F.col("rows") > BLOCK_ROWS)
    large = write_table(large, path)
    if large.isEmpty():
        rows = rows.withColumns({"own": F.lit(0), "one": F.lit(0), "two": F.lit(0)})
    else:
        count = F.coalesce(F.ceil(F.col("rows") / BLOCK_ROWS), F.lit(1)).cast("int")
        rows = rows.join(large, group, "left").withColumn("count", count)
        rows = rows.withColumn("own", F.pmod(F.hash("node"), "count"))
        rows = rows.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("count") - 1)))
        rows = rows.withColumns({"one": F.least("own", "other"), "two": F.greatest("own", "other")})
        rows = rows.drop("rows", "count", "other")
    return rows.repartition(group, "one", "two").sortWithinPartitions(group, "one", "two")


def _forest(count: int, linked: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links among ``count`` rows, found breadth-first."""
    left, ends = np.arange(count), []
    while len(left):
        front, left = left[:1], left[1:]
        while len(front) and len(left):
            table = linked(front[:STRIPE], left)
            reached = table.any(0)
            ends.append((front[:STRIPE][table[:, reached].argmax(0)], left[reached]))
            front, left = np.concatenate([front[STRIPE:], left[reached]]), left[~reached]
    if not ends:
        return np.empty(0, int), np.empty(0, int)
    return np.concatenate([a for a, _ in ends]), np.concatenate([b for _, b in ends])


def _links_of(nodes: pa.Array, weights: np.ndarray, own: np.ndarray, linked: Callable) -> pa.RecordBatch | None:
    """Rows (a, b, links): the forest's links, and for each linked row the weight of its partners.

    Of two different blocks, only links between them are counted.
    """
    links, everyone, crossed = np.zeros(len(own), np.int64), np.arange(len(own)), own.min() != own.max()
    any_link = np.zeros(len(own), bool)
    for start in range(0, len(own), STRIPE):
        rows = everyone[start:start + STRIPE]
        table = linked(rows, everyone)
        table[np.arange(len(rows)), rows] = False
        any_link[rows] = table.any(1)
        if crossed:
            table &= own[rows][:, None] != own[None]
        links[rows] = table @ weights
    some = np.flatnonzero(any_link)
    if not len(some):
        return None
    a, b = _forest(len(some), lambda x, y: linked(some[x], some[y]))
    first = pa.array(np.concatenate([some[a], some]))
    second = pa.array(np.concatenate([some[b], some]), mask=np.arange(len(a) + len(some)) >= len(a))
    return pa.RecordBatch.from_arrays(
        [nodes.take(first), nodes.take(second), pa.array(np.concatenate([np.zeros(len(a), np.int64), links[some]]))],
        ["a", "b", "links"])


def _column(table: pa.Table, name: str) -> pa.Array:
    column = table.column(name).combine_chunks()
    return column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column


def _possible_links(limit: float) -> Callable:
    """Links whose cosine could reach ``limit``, given the errors of the one-byte components."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["bucket", "one", "two"]):
            if table.num_rows < 2:
                continue
            cells = np.frombuffer(b"".join(_column(table, "cells").to_pylist()), np.int8)
            rows = cells.reshape(table.num_rows, -1) * table.column("step").to_numpy()[:, None]
            error = 1 + table.column("error").to_numpy()
            found = _links_of(_column(table, "node"), np.ones(table.num_rows), table.column("own").to_numpy(),
                              lambda x, y: rows[x] @ rows[y].T + error[x][:, None] * error[y] >= limit + 1 - 1e-5)
            if found:
                yield found
    return compare


def _exact_links(limit: float) -> Callable:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in runs(batches, ["group", "one", "two"]):
            rows = _unit_rows(_column(table, "v"), table.column("width")[0].as_py())
            found = _links_of(_column(table, "node"), table.column("copies").to_numpy(),
                              table.column("own").to_numpy(), lambda x, y: rows[x] @ rows[y].T >= limit)
            if found:
                yield found
    return compare


def _usable(vector: str, label: str) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    filled = F.exists(vector, lambda x: x != 0)
    return F.coalesce(F.col(label).isNotNull() & finite & filled, F.lit(False))


def near_duplicate_vectors(vectors: DataFrame, limit: float = 0.98, miss: float = 0.001, seed: int = 7,
                           id_col: str = "vec_id", vector_col: str = "embedding",
                           label_col: str = "label") -> DataFrame:
    """(id, n_links, component, kept): how many vectors resemble each one, and its group.

    Two vectors are linked when their labels are equal and their cosine is at least
    ``limit``. A pair right at the limit stays unseen with a chance of ``miss`` at most;
    closer pairs, and pairs in a group that others connect, hardly ever do. ``component``
    is the smallest id in reach of links, and ``kept`` marks the row that has it.

    Vectors that are NULL, empty, zero, or hold NULL or non-finite components link with
    nothing, nor do those without a label or of different lengths. Equal rows count one
    by one; rows that repeat an id keep their own links. An empty table gives an empty result.
    """
    spark = vectors.sparkSession
    out = run_dir(spark, "vector_dups")
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).alias("v"), F.col(label_col).alias("label"))
    usable = _usable("v", "label")
    # Equal vectors are told by two 64-bit hashes, so copies never travel as vectors.
    keyed = rows.filter(usable).withColumns(
        {"key": F.xxhash64("label", "v"), "second": F.xxhash64(F.lit(seed), "v", "label")})
    points = keyed.groupBy("key", "second").agg(
        F.min(F.struct("id", "v", "label")).alias("first"), F.count("*").alias("copies"))
    points = points.select(
        F.struct("first.id", "key").alias("node"), "second", "copies", "first.v", F.size("first.v").alias("width"),
        F.xxhash64("first.label", F.size("first.v")).alias("kind"))
    points = write_table(points, f"{out}/points")
    node = points.schema["node"].dataType.simpleString()
    largest = points.groupBy("kind").count().agg(F.max("count")).first()[0] or 0

    found_schema = f"a {node}, b {node}, links long"
    placed = points.select("node", "v", "width", "kind").mapInArrow(
        _hash_tables(*table_shape(largest, limit, miss), seed),
        f"bucket long, node {node}, cells binary, step float, error float")
    possible = in_blocks(placed, "bucket", f"{out}/large_buckets").mapInArrow(_possible_links(limit), found_schema)
    groups = components(possible.filter("b is not null"))
    grouped = points.join(groups.withColumnRenamed("component", "group"), "node")
    exact = in_blocks(grouped.select("group", "node", "v", "width", "copies"), "group", f"{out}/large_groups")
    exact = write_table(exact.mapInArrow(_exact_links(limit), found_schema), f"{out}/links")

    linked = exact.filter("b is null").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    linked = linked.join(components(exact.filter("b is not null")), "node")
    facts = points.select("node", "second", "copies").join(linked, "node", "left").filter(
        "copies > 1 or links is not null").select(
        F.col("node.key").alias("key"), "second", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("component", "node")["id"].alias("component"))
    result = keyed.select("id", "key", "second").join(facts, ["key", "second"], "left").select(
        "id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "id").alias("component"))
    alone = rows.filter(~usable).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component"))
    return result.unionByName(alone).withColumn("kept", F.col("id").eqNullSafe(F.col("component")))
