"""Games whose players give them similar tags, by the cosine of their tag votes."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.operators.dedupe import first_per_key

CELL_GAMES = 2000
MOST_CELLS = 4096
PROBES = 8
BLOCK_ROWS = 2048


def tag_vectors(games: DataFrame) -> DataFrame:
    """(appid, tags, votes): positive votes per tag, scaled to length one, in tag order.

    Games without a positive vote are left out. Of several rows of a game the newest counts.
    """
    rows = first_per_key(games.filter("appid is not null and tags is not null").select("appid", "date_added", "tags"),
                         ["appid"], [F.col("date_added").desc_nulls_last(), F.to_json("tags")])
    return rows.selectExpr("appid", "array_sort(filter(map_entries(tags), x -> x.value > 0)) AS v").filter(
        "size(v) > 0").selectExpr(
        "appid", "v.key AS tags", "v.value AS counts",
        "sqrt(aggregate(v, 0D, (s, x) -> s + CAST(x.value AS double) * x.value)) AS length").selectExpr(
        "appid", "tags", "transform(counts, x -> x / length) AS votes")


def _matrix(rows: pd.DataFrame, places: dict[str, int]) -> np.ndarray:
    """Vectors as rows of a dense matrix over the tags in ``places``."""
    out = np.zeros((len(rows), len(places)))
    for at, (tags, votes) in enumerate(zip(rows["tags"], rows["votes"])):
        for tag, vote in zip(tags, votes):
            if tag in places:
                out[at, places[tag]] = vote
    return out


def _with_cells(vectors: DataFrame, cells: int, probes: int) -> DataFrame:
    """Add the games' cells, nearest first: each cell is the surroundings of one chosen game."""
    if cells <= 1:
        return vectors.withColumn("cells", F.array(F.lit(0)))
    pivots = vectors.orderBy(F.xxhash64("appid"), "appid").limit(cells).toPandas()  # MOST_CELLS rows at most
    places = {tag: at for at, tag in enumerate(sorted({t for tags in pivots["tags"] for t in tags}))}
    centres = _matrix(pivots, places)

    def nearest(batches):
        for rows in batches:
            near = np.argsort(-(_matrix(rows, places) @ centres.T), axis=1, kind="stable")[:, :probes]
            yield rows.assign(cells=list(near.astype("int32")))
    return vectors.mapInPandas(nearest, "appid long, tags array<string>, votes array<double>, cells array<int>")


def similar_games(games: DataFrame, listed: int = 10, cell_games: int = CELL_GAMES, probes: int = PROBES) -> DataFrame:
    """(appid, similar_appid, similarity): the games closest to each game by its tags.

    Games are dealt into cells around chosen games; each one is compared with the games of its
    nearest ``probes`` cells. Up to ``probes * cell_games`` games that is every other game, and
    beyond it the work per game stays the same. Crowded cells are cut into blocks over many
    tasks. Of games with equal votes only as many as a list can name are offered to others.
    Similarities are rounded to 12 places, which makes them equal in both directions.
    """
    vectors = tag_vectors(games)
    cells = min(MOST_CELLS, math.ceil(vectors.count() / cell_games))
    dealt = _with_cells(vectors, cells, probes)
    alike = Window.partitionBy(F.xxhash64("tags", F.transform("votes", lambda x: F.round(x, 12)))).orderBy("appid")
    offered = dealt.withColumn("copy", F.row_number().over(alike)).filter(F.col("copy") <= listed + 1).select(
        "appid", "tags", "votes", F.col("cells")[0].alias("cell"))
    asking = dealt.select("appid", "tags", "votes", F.explode("cells").alias("cell"))

    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias(name))
    sizes = parts(offered, "n_offered").join(parts(asking, "n_asking"), "cell")  # one row per cell

    def blocks(rows: DataFrame, own: str, other: str) -> DataFrame:
        """Each row in one part of its own side, next to every part of the other side."""
        placed = rows.join(F.broadcast(sizes), "cell").withColumns({
            own: F.pmod(F.xxhash64("appid"), F.col(f"n_{own}")).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col(f"n_{other}") - 1))})
        names = ["cell", "offered", "asking", "appid", "tags", "votes"]
        return placed.select(*names).toDF(*names)  # both sides stem from one table: tell their columns apart

    def compare(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        places = {tag: at for at, tag in enumerate(sorted({t for tags in right["tags"] for t in tags}))}
        found = []
        if len(left) and len(right):
            theirs, ids = _matrix(right, places), right["appid"].to_numpy()
            for start in range(0, len(left), 256):
                own = left.iloc[start:start + 256]
                near = _matrix(own, places) @ theirs.T
                near[own["appid"].to_numpy()[:, None] == ids] = 0
                best = np.argsort(-near, axis=1, kind="stable")[:, :listed]
                found.append(pd.DataFrame({"appid": np.repeat(own["appid"].to_numpy(), best.shape[1]),
                                           "similar_appid": ids[best].ravel(),
                                           "similarity": np.take_along_axis(near, best, 1).ravel()}))
        out = pd.concat(found) if found else pd.DataFrame({"appid": [], "similar_appid": [], "similarity": []})
        return out[out["similarity"] > 0].round({"similarity": 12})

    keys = ["cell", "offered", "asking"]
    pairs = blocks(asking, "asking", "offered").groupBy(*keys).cogroup(
        blocks(offered, "offered", "asking").groupBy(*keys)).applyInPandas(
        compare, "appid long, similar_appid long, similarity double")
    order = Window.partitionBy("appid").orderBy(F.col("similarity").desc(), "similar_appid")
    return pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= listed).drop("place")
