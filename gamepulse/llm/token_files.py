"""Token ids of a corpus as Re-Pair compressed blocks with random-access decoding.

A block holds consecutive documents: the rules that replace frequent pairs of ids
by new symbols, the length that each rule expands to, and the shortened sequence.
Expansion lengths allow decoding any range of a block without the rest.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.llm.batches import pieces, texts

WORD = re.compile(r"[^ \t-\r]+")
BLOCK_IDS = 1 << 20
ROUND_RULES = 4096
LEAST_PAIRS = 8
COUNTERS = 1 << 20
TEXT_BYTES = 1 << 20
WORDS_KEPT = 300_000
WORDS_AT_ONCE = 4096

BLOCK_SCHEMA = ("part int, block int, rows int, doc_ids binary, doc_lengths binary, base int, rules binary, "
                "rule_lengths binary, symbols binary")


def compress(ids: np.ndarray) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """(base, rules, rule_lengths, symbols) of a block of ids.

    Each round finds the most frequent pairs and replaces them from left to right
    by new symbols, numbered from ``base``. Where chosen pairs overlap, the first
    one wins. Rounds end when no pair is frequent.
    """
    symbols = ids.astype(np.int64)
    base = int(symbols.max(initial=0)) + 1
    rules, lengths, top = [np.empty((0, 2), np.int64)], [np.empty(0, np.int64)], base
    known = np.ones(base, dtype=np.int64)
    while len(symbols) > 1:
        keys = symbols[:-1] << 32 | symbols[1:]
        slots = (keys * np.int64(-7046029254386353131)) >> np.int64(44) & (COUNTERS - 1)
        often = np.bincount(slots, minlength=COUNTERS)
        for least in (max(LEAST_PAIRS, int(np.partition(often, -ROUND_RULES)[-ROUND_RULES])), LEAST_PAIRS):
            at = np.flatnonzero(often[slots] >= least)
            pairs, counts = np.unique(keys[at], return_counts=True)
            pairs = pairs[counts >= LEAST_PAIRS]
            if len(pairs):  # else the fullest counters held only rare pairs
                break
        if not len(pairs):
            break
        place = np.minimum(np.searchsorted(pairs, keys[at]), len(pairs) - 1)
        hit = pairs[place] == keys[at]
        at, place = at[hit], place[hit]
        run = np.concatenate(([0], np.cumsum(np.diff(at) != 1)))
        first = np.concatenate(([0], np.flatnonzero(np.diff(run)) + 1))
        odd = (np.arange(len(at)) - first[run]) % 2 == 0
        at, place = at[odd], place[odd]
        symbols[at] = top + place
        kept = np.ones(len(symbols), dtype=bool)
        kept[at + 1] = False
        symbols = symbols[kept]
        found = np.stack([pairs >> 32, pairs & 0xFFFFFFFF], axis=1)
        size = known[found[:, 0]] + known[found[:, 1]]
        known = np.concatenate([known, size])
        rules.append(found)
        lengths.append(size)
        top += len(pairs)
    return base, np.concatenate(rules), np.concatenate(lengths), symbols


def expand(base: int, rules: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The ids that symbols stand for: rules are undone until only ids are left."""
    while len(symbols) and (made := symbols >= base).any():
        size = np.where(made, 2, 1)
        start = np.cumsum(size) - size
        out = np.empty(int(size.sum()), dtype=np.int64)
        out[start[~made]] = symbols[~made]
        pair = rules[symbols[made] - base]
        out[start[made]], out[start[made] + 1] = pair[:, 0], pair[:, 1]
        symbols = out
    return symbols


def expand_range(base: int, rules: np.ndarray, rule_lengths: np.ndarray, symbols: np.ndarray, start: int,
                 end: int) -> np.ndarray:
    """Ids ``start`` to ``end`` of a block; only the symbols that cover them are expanded."""
    size = np.where(symbols >= base, rule_lengths[np.maximum(symbols - base, 0)] if len(rules) else 1, 1)
    ends = np.cumsum(size)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, end, "left")
    skip = start - int(ends[first] - size[first]) if first < len(size) else 0
    return expand(base, rules, symbols[first:last + 1])[skip:skip + end - start]


def _u32(values: np.ndarray) -> bytes:
    return np.ascontiguousarray(values, dtype="<u4").tobytes()


def _read(data: bytes, kind: str = "<u4") -> np.ndarray:
    return np.frombuffer(data, dtype=kind).astype(np.int64)


def write_token_files(docs: DataFrame, tokenizer_json: str, path: str, end_id: int, id_col: str = "doc_id",
                      text_col: str = "text") -> None:
    """Write every document's ids, each closed by ``end_id``, as compressed blocks in id order.

    Documents are dealt into ranges of ids; a range is one part with blocks of about
    a million ids. NULL and empty texts have only the end id. Rows that share an id
    are all written, one after the other; rows without an id have no place in the
    order and are left out.
    """
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer_json)
        held, count, block = [], 0, 0

        def made() -> pa.RecordBatch:
            base, rules, lengths, symbols = compress(np.concatenate([ids for *_, ids in held]))
            row = {"part": held[0][0], "block": block, "rows": len(held),
                   "doc_ids": np.array([d for _, d, _ in held], dtype="<i8").tobytes(),
                   "doc_lengths": _u32(np.array([len(i) for *_, i in held])), "base": base, "rules": _u32(rules),
                   "rule_lengths": _u32(lengths), "symbols": _u32(symbols)}
            schema = pa.schema([(k, pa.int32() if isinstance(v, int) else pa.binary()) for k, v in row.items()])
            return pa.RecordBatch.from_pylist([row], schema=schema)

        for batch in pieces(batches, "text", TEXT_BYTES):
            parts, ids = batch.column("part").to_pylist(), batch.column("id").to_pylist()
            for part, doc, found in zip(parts, ids, words.encode(texts(batch, "text"))):
                held.append((part, doc, np.append(found, np.uint32(end_id))))
                count += len(held[-1][2])
                if count >= BLOCK_IDS:
                    yield made()
                    held, count, block = [], 0, block + 1
        if held:
            yield made()

    rows = docs.filter(F.col(id_col).isNotNull()).select(F.col(id_col).cast("long").alias("id"),
                                                         F.col(text_col).alias("text"))
    dealt = rows.repartitionByRange("id").sortWithinPartitions("id").withColumn("part", F.spark_partition_id())
    dealt.mapInArrow(encode, BLOCK_SCHEMA).write.parquet(path)


class WordIds(dict):
    """Ids of words by the tokenizer, remembered for a bounded number of words.

    The tokenizer drops white space and never joins what it separates, so a text
    encodes as its words do.
    """

    def __init__(self, tokenizer) -> None:
        super().__init__()
        self.tokenizer = tokenizer

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; new words of all texts go to the tokenizer together."""
        words = [WORD.findall(text) for text in texts]
        new = list(set().union(*words).difference(self))
        if len(self) + len(new) > WORDS_KEPT:
            self.clear()
            new = list(set().union(*words))
        for start in range(0, len(new), WORDS_AT_ONCE):
            part = new[start:start + WORDS_AT_ONCE]
            for word, found in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self[word] = np.array(found.ids, dtype="<u4").tobytes()
        return [np.frombuffer(b"".join(map(self.__getitem__, own)), dtype="<u4") for own in words]


@lru_cache(maxsize=1)
def word_ids(tokenizer_json: str) -> WordIds:
    """The words of a tokenizer, shared by all tasks that a worker process runs."""
    # Spark runs one task per core already; more threads would only cost memory.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    return WordIds(tokenizer)


def read_token_files(spark, path: str) -> DataFrame:
    """(id, start, n_tokens, ids, ids_crc32) of every document, decoded from the blocks.

    ``start`` counts the ids of all documents with a smaller id. Only the number of
    ids in each block is summed across blocks.
    """
    blocks = spark.read.parquet(path)

    def sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total = [int(_read(d).sum()) for d in batch.column("doc_lengths").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("part"), batch.column("block"), pa.array(total, pa.int64())],
                                             ["part", "block", "ids_in_block"])

    earlier = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    starts = blocks.select("part", "block", "doc_lengths").mapInArrow(
        sizes, "part int, block int, ids_in_block long").select(
        "part", "block", F.coalesce(F.sum("ids_in_block").over(earlier), F.lit(0)).alias("before"))

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = _u32(expand(row["base"], _read(row["rules"]).reshape(-1, 2), _read(row["symbols"])))
                lengths = _read(row["doc_lengths"])
                ends = np.cumsum(lengths)
                texts_ids = [ids[4 * (e - n):4 * e] for e, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(_read(row["doc_ids"], "<i8")), pa.array(row["before"] + ends - lengths),
                     pa.array(lengths), pa.array(texts_ids, pa.binary()),
                     pa.array([zlib.crc32(i) for i in texts_ids], pa.int64())],
                    ["id", "start", "n_tokens", "ids", "ids_crc32"])

    return blocks.join(starts, ["part", "block"]).mapInArrow(
        decode, "id long, start long, n_tokens long, ids binary, ids_crc32 long")
