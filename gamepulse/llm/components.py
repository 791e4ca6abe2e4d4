"""Connected components of a link table, as star contractions on DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table


def components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component): the smallest node that each linked node can reach.

    ``links`` holds undirected links. Each step hangs every node's larger
    neighbours, then its smaller ones, on the smallest of them, until nothing
    changes; that takes a number of steps that grows with the logarithm of the
    longest chain. Steps are stored below the shared folder, so a lost executor
    repeats only the current one. Nodes without a link do not appear; NULL ends
    are ignored, and an empty table gives an empty result.
    """
    out = run_dir(links.sparkSession, "components")
    edges = links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).filter("u <> v")
    edges = write_table(edges.distinct(), f"{out}/links")
    state = None
    for step in range(200):
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        low = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = large.distinct()
        low = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(low, "u")
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).filter("u <> v").unionByName(
            low.select("u", F.col("low").alias("v"))).distinct()
        edges = write_table(small, f"{out}/step-{step}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
