"""Similar games against the cosine of every pair, on votes made up for the test."""

import random
from datetime import datetime

from gamepulse import runs
from gamepulse.plans import similar


def exact(votes):
    """{appid: {other: cosine}} over all pairs that share a tag."""
    votes = {a: {t: v for t, v in (tags or {}).items() if v and v > 0} for a, tags in votes.items()}
    length = {a: sum(v * v for v in tags.values()) ** 0.5 for a, tags in votes.items()}
    return {a: {b: sum(v * theirs[t] for t, v in own.items() if t in theirs) / length[a] / length[b]
                for b, theirs in votes.items() if a != b and own.keys() & theirs.keys()}
            for a, own in votes.items() if own}


def games(spark, votes):
    return spark.createDataFrame([(a, datetime(2025, 1, 1), t) for a, t in votes.items()],
                                 "appid long, date_added timestamp_ntz, tags map<string,bigint>")


def check(rows, votes, least_share, listed=10):
    pairs = exact(votes)
    assert len({(r.appid, r.similar_appid) for r in rows}) == len(rows)
    for r in rows:
        assert abs(r.similarity - pairs[r.appid][r.similar_appid]) < 1e-9
    best = {a: sorted(p.values(), reverse=True)[:listed] for a, p in pairs.items()}
    found = {}
    for r in rows:
        found[r.appid] = found.get(r.appid, 0) + 1
    assert all(n <= len(best[a]) for a, n in found.items())
    assert sum(r.similarity for r in rows) >= least_share * sum(map(sum, best.values()))
    return found, best


def test_lists_are_exact_when_all_cells_are_searched(spark):
    rng = random.Random(4)
    votes = {a: {t: rng.randint(1, 900) for t in rng.sample("abcdefghijklmnop", rng.randint(1, 6))} for a in range(90)}
    votes |= {1000 + a: {"a": 3 * a, "b": 4 * a} for a in range(1, 40)}  # one direction, many games
    votes |= {500: None, 501: {}, 502: {"a": 0, "b": None}, 503: {"only here": 4}, 504: {"A": 1, "rare": 5},
              505: {"rare": 2}, 506: {"a": -5, "A": 7}}
    for cell_games in (1000, 30):
        found, best = check(similar.similar_games(games(spark, votes), cell_games=cell_games).collect(), votes, 1 - 1e-9)
        assert found == {a: len(b) for a, b in best.items() if b}


def test_blocks_of_a_crowded_cell_cover_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(similar, "BLOCK_ROWS", 16)
    rng = random.Random(5)
    votes = {a: {t: rng.randint(1, 900) for t in rng.sample("abcdefgh", 4)} for a in range(150)}
    check(similar.similar_games(games(spark, votes)).collect(), votes, 1 - 1e-9)
    assert similar.similar_games(games(spark, {})).count() == 0


def test_few_cells_find_nearly_all(spark, sf001):
    table = runs.read_table(spark, sf001, "game_stats")
    votes = {r.appid: r.tags for r in table.collect()}
    check(similar.similar_games(table, cell_games=12).collect(), votes, 0.95)
