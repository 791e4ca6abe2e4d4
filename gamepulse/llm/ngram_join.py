"""Near-duplicate documents: an exact Jaccard join on word n-grams.

Two sets that reach the similarity limit differ in at most H elements. The token
universe is cut into segments by hash, more than H of them, so similar sets must
agree on some whole segments. Each set therefore publishes one signature per
segment, and only sets that share a signature are compared. How many segments
there are follows from the size of the smaller set, in bands.

Three choices of the allocation keep the candidates few:

* *Spare segments.* With ``k`` segments more than needed, similar sets agree on
  ``k + 1``, so each set may leave out its ``k`` most frequent signatures. That
  removes the signatures which unrelated texts share, such as those of an
  almost empty segment or of a common passage.
* *One-deletion neighbourhoods.* A segment that publishes its tokens and every
  variant with one token less also matches a segment that differs in one token,
  and counts for two. :func:`allocate` buys these where they cost less than
  exact segments, which is the case for short texts.
* *Bands.* A set takes part in the band of its own size, and in those of smaller
  sets that could still be similar.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.batches import ASCII_LOWER, pieces, runs, utf8_bytes
from gamepulse.llm.components import components
from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table

BAND_RATIO = 1.4
BAND_BITS = 6
EXACT_BIT = 1 << BAND_BITS
EMPTY_COST = 500
BLOCK_SETS = 512
BLOCK = ["head", "block_a", "block_b"]
ID_SLOTS = 1 << 24
BITMAP_BITS = 8 * 4096  # of one bitmap that Spark's bitmap functions build
WORD_CACHE = 1_000_000

_M1, _M2 = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)
_S32 = np.uint64(32)


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> _S32)) * _M2
    x = (x ^ (x >> _S32)) * _M2
    return x ^ (x >> _S32)


class WordHashes(dict):
    """64-bit hashes of words, remembered up to a fixed number of words."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_CACHE:
            self.clear()
        value = self[word] = xxhash.xxh3_64_intdigest(word)
        return value


def shingle_set(text: bytes, n: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct hashes of the word n-grams; a shorter text is one n-gram."""
    words = text.translate(ASCII_LOWER).split()
    if not words:
        return np.empty(0, dtype=np.uint64)
    ids = np.fromiter(map(hashes.__getitem__, words), dtype=np.uint64, count=len(words))
    width = min(n, len(ids))
    rolled = np.full(len(ids) - width + 1, width, dtype=np.uint64)
    for k in range(width):
        rolled = _mix(rolled * _M1 + ids[k:len(ids) - width + 1 + k])
    return np.unique(rolled)


@dataclass(frozen=True)
class Allocation:
    """Segments of one size band: plain ones, ones with deletions, and spare ones."""

    exact: int
    deletion: int
    spare: int


def excess_empty(count: int, held: float, spare: int) -> float:
    """Expected number of empty segments beyond ``spare``, of ``count`` with ``held`` tokens on average."""
    empty = math.exp(-held)
    mean, deviation = count * empty, math.sqrt(count * empty * (1 - empty))
    if count <= 200:
        return sum((x - spare) * math.comb(count, x) * empty ** x * (1 - empty) ** (count - x)
                   for x in range(spare + 1, count + 1))
    z = (spare - mean) / deviation
    return deviation * (math.exp(-z * z / 2) / math.sqrt(2 * math.pi) - z * math.erfc(z / math.sqrt(2)) / 2)


def allocate(low: int, high: int, percent: int) -> Allocation:
    """The cheapest segments for smaller sets of ``low`` to ``high`` tokens.

    The cost is the number of signatures, plus a high price for those of empty segments:
    every set of the band with such a segment shares them. Spare segments let a set leave
    out that many; a segment with deletions is as good as empty when it holds one token.
    """
    differ = high * (100 - percent) // percent
    if differ == 0:
        return Allocation(0, 0, 0)
    best, best_cost = None, math.inf
    enough = (differ + 2) // 2
    for deletion in sorted({*range(min(8, enough)), enough}):
        rest = max(0, differ + 1 - 2 * deletion)
        for spare in sorted({*range(9), *(differ * part // 16 for part in range(25))}) if rest else [0]:
            exact = rest + spare
            held = low / (exact + deletion)
            few = math.exp(-held) * (1 + held)
            cost = exact + deletion * (1 + held) + EMPTY_COST * (
                excess_empty(exact, held, spare) + deletion * few if exact + deletion > 1 else 0)
            if cost < best_cost:
                best, best_cost = Allocation(exact, deletion, spare), cost
    return best


@cache
def bands(percent: int) -> list[tuple[int, int, Allocation]]:
    """Size bands of the smaller set: first size, last size and allocation."""
    found, low = [], 1
    while len(found) < 1 << BAND_BITS:
        high = max(low, int(low * BAND_RATIO))
        found.append((low, high, allocate(low, high, percent)))
        low = high + 1
    return found


@cache
def _band_of(size: int, percent: int) -> int:
    return next(i for i, (_, high, _) in enumerate(bands(percent)) if size <= high)


def signatures(tokens: np.ndarray, percent: int) -> np.ndarray:
    """Signatures of a set in every band it takes part in.

    The low bits of a signature hold the band, and whether it may be left out.
    """
    size, found = len(tokens), []
    for band in range(_band_of(-(-size * percent // 100), percent), _band_of(size, percent) + 1):
        plan = bands(percent)[band][2]
        count = plan.exact + plan.deletion
        if not count:
            continue
        segment = ((tokens >> _S32) % np.uint64(count)).astype(np.int64)
        sums = np.zeros(count, dtype=np.uint64)
        np.add.at(sums, segment, tokens)
        salt = (np.arange(count, dtype=np.uint64) + np.uint64(1000 * band + 1)) * _M1
        low = np.where(np.arange(count) < plan.exact, band | EXACT_BIT, band).astype(np.uint64)
        values, marks = [_mix(sums + salt)], [low]
        if plan.deletion:
            own = segment >= plan.exact
            at = segment[own]
            values.append(_mix(sums[at] - tokens[own] + salt[at]))
            marks.append(low[at])
        keys = np.concatenate(values) & ~np.uint64(2 * EXACT_BIT - 1) | np.concatenate(marks)
        found.append(keys if not plan.deletion else np.unique(keys))
    return np.concatenate(found).view(np.int64) if found else np.empty(0, dtype=np.int64)


def count_sketch(tokens: np.ndarray) -> bytes:
    """How many tokens fall into each of 256 hash classes, at most 255 each."""
    return np.minimum(np.bincount((tokens >> np.uint64(56)).astype(np.int64), minlength=256), 255).astype(
        np.uint8).tobytes()


def _lists(values: list[np.ndarray], dtype) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, values)], dtype=np.int32)
    flat = np.concatenate(values) if values else np.empty(0, dtype=dtype)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(flat.view(dtype)))


def shingle_prints(docs: DataFrame, id_col: str, text_col: str, n: int, percent: int) -> DataFrame:
    """Per document: its number of n-grams, a key and a sketch of the set, and its signatures."""

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in pieces(batches, "text"):
            sets = [shingle_set(t, n, hashes) for t in utf8_bytes(batch, "text")]
            keys = [xxhash.xxh3_128_digest(s.tobytes()) if len(s) else None for s in sets]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys, pa.binary()), pa.array([count_sketch(s) for s in sets], pa.binary()), _lists([signatures(s, percent) for s in sets], np.int64)],
                ["id", "n_shingles", "set_key", "sketch", "signatures"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        convert, "id long, n_shingles long, set_key binary, sketch binary, signatures array<long>")


def candidate_groups(prints: DataFrame, percent: int, out: str) -> DataFrame:
    """(head, id): sets to compare with each other, each group under one head.

    One document stands for all that have the same set. Each group joins the
    sets that share a signature with its head, so its rows grow with the number
    of shared signatures and never with the pairs among them.
    """
    same = Window.partitionBy("set_key").orderBy("id")
    first = prints.filter("size(signatures) > 0").withColumn("n", F.row_number().over(same)).filter("n = 1")
    rows = first.select("id", F.explode("signatures").alias("signature"))
    shared = write_table(rows.withColumn("held_by", F.count("*").over(Window.partitionBy("signature")))
                         .filter("held_by > 1"), f"{out}/shared")
    spare = F.array(*[F.lit(plan.spare) for _, _, plan in bands(percent)])
    band = F.col("signature").bitwiseAND(F.lit(EXACT_BIT - 1)).cast("int")
    exact = F.col("signature").bitwiseAND(F.lit(EXACT_BIT)) != 0
    frequent = Window.partitionBy("id", "band", "exact").orderBy(F.desc("held_by"), "signature")
    used = (shared.withColumn("band", band).withColumn("exact", exact)
            .withColumn("place", F.row_number().over(frequent))
            .filter(~F.col("exact") | (F.col("place") > F.element_at(spare, F.col("band") + 1))))
    head = F.min("id").over(Window.partitionBy("signature"))
    pairs = used.select("id", head.alias("head")).filter("id <> head").distinct()
    return pairs.unionByName(pairs.select(F.col("head").alias("id"), "head").distinct())


def in_blocks(groups: DataFrame) -> DataFrame:
    """(head, block_a, block_b, id): each group dealt into blocks, and every pair of blocks."""
    size = groups.groupBy("head").agg(F.ceil(F.count("*") / BLOCK_SETS).cast("int").alias("blocks"))
    own = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    return groups.join(size, "head").withColumn("own", own).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "head", F.least("own", "other").alias("block_a"), F.greatest("own", "other").alias("block_b"), "id")


def possible_groups(groups: DataFrame, prints: DataFrame, percent: int) -> DataFrame:
    """The rows of ``groups`` that have a possible partner in their group.

    Two sets differ in at least as many tokens as their sketches do, so a pair
    whose sketches differ too much is ruled out before any set is fetched.
    """
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, BLOCK):
            sizes = run.column("n_shingles").to_numpy()
            counts = np.frombuffer(b"".join(run.column("sketch").to_pylist()), dtype=np.uint8).reshape(-1, 256)
            counts = counts.astype(np.int16)
            kept = [int(((100 + percent) * np.abs(counts - own).sum(axis=1)
                         <= (100 - percent) * (sizes + size)).sum()) > 1 for own, size in zip(counts, sizes)]
            if any(kept):
                found = run.select(["head", "id"]).filter(pa.array(kept)).combine_chunks()
                yield from found.to_batches()

    rows = in_blocks(groups).join(prints.select("id", "n_shingles", "sketch"), "id")
    return rows.repartition(*BLOCK).sortWithinPartitions(*BLOCK).mapInArrow(check, "head long, id long").distinct()


def similar_labels(tokens: list[np.ndarray], percent: int) -> np.ndarray:
    """For each set, the first set it is linked with through similar sets of the list.

    Sets first gather around heads they resemble. Those around the most popular head
    are connected already, so only the others are compared with all sets. A group of
    near copies thus takes few comparisons, and no link is lost.
    """
    count = len(tokens)
    sizes = np.array([len(t) for t in tokens])
    owner = np.repeat(np.arange(count), sizes)
    flat = np.concatenate(tokens)
    order = np.argsort(flat, kind="stable")
    flat, owner = flat[order], owner[order]
    labels = np.arange(count)

    def link(own: int) -> np.ndarray:
        """Join a set with all that resemble it, and return those."""
        start, end = (np.searchsorted(flat, tokens[own], side) for side in ("left", "right"))
        lengths = end - start
        at = np.repeat(end - np.cumsum(lengths), lengths) + np.arange(lengths.sum())
        shared = np.bincount(owner[at], minlength=count)
        near = np.flatnonzero(100 * shared >= percent * (sizes + sizes[own] - shared))
        joined = np.isin(labels, labels[near])
        labels[joined] = labels[joined].min()
        return near

    head = np.full(count, -1)
    for own in range(count):
        if head[own] < 0:
            near = link(own)
            head[near[head[near] < 0]] = own
    popular = np.bincount(head).argmax()
    for own in np.flatnonzero((head != popular) & (head != np.arange(count))):
        link(own)
    return labels


def _slot(id_col: str) -> Column:
    return (F.pmod(F.xxhash64(id_col), F.lit(ID_SLOTS)) + 1).alias("slot")


def marked_slots(ids: DataFrame) -> np.ndarray:
    """One flag per hash slot that holds an id: a filter of fixed size for any number of ids."""
    rows = ids.select(_slot("id")).groupBy(F.expr("bitmap_bucket_number(slot)").alias("part")).agg(
        F.expr("bitmap_construct_agg(bitmap_bit_position(slot))").alias("bits")).collect()
    flags = np.zeros(ID_SLOTS // 8, dtype=np.uint8)
    for row in rows:
        start = (row["part"] - 1) * BITMAP_BITS // 8
        flags[start:start + BITMAP_BITS // 8] = np.frombuffer(row["bits"], dtype=np.uint8)
    return flags


def verified_links(docs: DataFrame, groups: DataFrame, id_col: str, text_col: str, n: int,
                   percent: int) -> DataFrame:
    """(a, b): links that join exactly the similar sets of each group.

    Groups are compared in pairs of blocks of bounded size, so a large group is
    spread over many tasks. A block pair returns a tree of links, not all pairs.
    The sets are made anew from the texts, for marked ids only, so texts are never
    shuffled; the join then drops the few others that share a slot.
    """
    marked = docs.sparkSession.sparkContext.broadcast(marked_slots(groups))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in pieces(batches, "text"):
            slot = batch.column("slot").to_numpy() - 1
            batch = batch.filter(pa.array((marked.value[slot >> 3] >> (slot & 7)) & 1 == 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), _lists([shingle_set(t, n, hashes) for t in utf8_bytes(batch, "text")],
                                            np.int64)], ["id", "tokens"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for run in runs(batches, BLOCK):
            ids = run.column("id").to_numpy()
            lists = run.column("tokens").combine_chunks()
            flat, cuts = lists.values.to_numpy(), lists.offsets.to_numpy()
            tokens = [flat[i:j] for i, j in zip(cuts, cuts[1:])]
            labels = similar_labels(tokens, percent)
            found = labels != np.arange(len(ids))
            if found.any():
                yield pa.RecordBatch.from_arrays([pa.array(ids[labels[found]]), pa.array(ids[found])], ["a", "b"])

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).select("*", _slot("id"))
    tokens = rows.mapInArrow(sets, "id long, tokens array<long>")
    return (in_blocks(groups).join(tokens, "id").repartition(*BLOCK).sortWithinPartitions(*BLOCK, "id")
            .mapInArrow(compare, "a long, b long"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", n: int = 5,
                          percent: int = 80) -> DataFrame:
    """(id, n_shingles, component): groups of texts linked by similar word n-grams.

    Two texts are linked when the Jaccard similarity of their sets of word
    ``n``-grams reaches ``percent``; ASCII letters compare without case. The
    component is the smallest id that links can reach. A text of fewer than
    ``n`` words counts as one n-gram. NULL and empty texts have none and are
    linked with nothing. Rows without an id are left out; of rows that repeat an
    id with different texts, each is reported, and any of them may link the id.
    """
    out = run_dir(docs.sparkSession, "near_duplicates")
    docs = docs.filter(F.col(id_col).isNotNull())
    prints = write_table(shingle_prints(docs, id_col, text_col, n, percent), f"{out}/prints")
    candidates = write_table(candidate_groups(prints, percent, out), f"{out}/candidates")
    groups = write_table(possible_groups(candidates, prints, percent), f"{out}/groups")
    linked = components(verified_links(docs, groups, id_col, text_col, n, percent))
    narrow = prints.select("id", "n_shingles", "set_key")
    first = narrow.filter("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first"))
    named = first.join(linked, F.col("first") == F.col("node"), "left").select(
        "set_key", F.coalesce("component", "first").alias("component"))
    return narrow.join(named, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("component", "id").alias("component"))
