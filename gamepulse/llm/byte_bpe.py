"""Byte-level BPE on padded numpy matrices, one row per distinct piece of text."""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import pieces, texts

# Splits a text into the pieces that are encoded on their own.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

NONE = np.int32(2**31 - 1)
CACHED_PIECES = 400_000
LONGEST_ROW = 2048


def parse_ranks(content: bytes) -> dict[bytes, int]:
    """Ranks of a ``.tiktoken`` file: lines of a base64 token and its rank."""
    lines = (line.split() for line in content.splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class PairTable:
    """Open-addressed hash table from a pair of ids to the id of their merged token."""

    def __init__(self, pairs: np.ndarray, merged: np.ndarray) -> None:
        self.bits = int(4 * max(len(pairs), 16)).bit_length()
        self.keys = np.full((1 << self.bits) + 64, -1, dtype=np.int64)
        self.values = np.full(len(self.keys), NONE, dtype=np.int32)
        self.probes, left = 0, np.arange(len(pairs))
        while len(left):
            at = self._slot(pairs[left]) + self.probes
            free = self.keys[at] == -1
            _, first = np.unique(at[free], return_index=True)
            placed = left[free][first]
            where = at[free][first]
            self.keys[where], self.values[where] = pairs[placed], merged[placed]
            left = np.setdiff1d(left, placed, assume_unique=True)
            self.probes += 1

    def _slot(self, keys: np.ndarray) -> np.ndarray:
        mixed = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        return (mixed >> np.uint64(64 - self.bits)).astype(np.int64)

    def find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merged ids, which are also the ranks; NONE where a pair does not merge."""
        keys = left.astype(np.int64) << 32 | right.astype(np.int64)
        at = self._slot(keys)
        found = np.where(self.keys[at] == keys, self.values[at], NONE)
        for probe in range(1, self.probes):
            hit = self.keys[at + probe] == keys
            if hit.any():
                found[hit] = self.values[at + probe][hit]
        return found


class ByteBpe:
    """Encodes and decodes texts by a table of token ranks."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks = ranks
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        found = [(ranks[t[:k]] << 32 | ranks[t[k:]], rank) for t, rank in ranks.items()
                 for k in range(1, len(t)) if t[:k] in ranks and t[k:] in ranks]
        keys, merged = np.array(found, dtype=np.int64).reshape(-1, 2).T
        self.pairs = PairTable(keys, merged.astype(np.int32))
        self.split = regex.compile(SPLIT)
        self.cache: dict[str, bytes] = {}

    def _merge_rows(self, rows: list[bytes]) -> dict[int, np.ndarray]:
        """Ids of rows of similar length: each round merges every row's leftmost lowest pair.

        A row without a pair to merge is done and leaves the matrix; every other
        row gets shorter by one, so the rest stays a matrix.
        """
        sizes = np.array([len(r) for r in rows])
        width = int(sizes.max())
        ids = np.full((len(rows), width), -1, dtype=np.int32)
        ids[np.arange(width) < sizes[:, None]] = self.single[np.frombuffer(b"".join(rows), dtype=np.uint8)]
        rank = np.full((len(rows), width), NONE, dtype=np.int32)
        both = ids[:, 1:] >= 0
        rank[:, :-1][both] = self.pairs.find(ids[:, :-1][both], ids[:, 1:][both])
        number, done = np.arange(len(rows)), {}
        while len(number):
            at = rank.argmin(axis=1)
            row = np.arange(len(number))
            lowest = rank[row, at]
            over = lowest == NONE
            if over.any():
                for k in np.flatnonzero(over):
                    done[int(number[k])] = ids[k][ids[k] >= 0]
                ids, rank, number, at, lowest = (x[~over] for x in (ids, rank, number, at, lowest))
                row = np.arange(len(number))
                if not len(number):
                    break
            ids[row, at] = lowest
            kept = np.ones(ids.shape, dtype=bool)
            kept[row, at + 1] = False
            ids, rank = (x[kept].reshape(len(number), -1) for x in (ids, rank))
            width = ids.shape[1]
            for place, valid in ((at, at + 1 < width), (at - 1, at > 0)):
                r, p = row[valid], place[valid]
                right = ids[r, p + 1]
                rank[r, p] = np.where(right >= 0, self.pairs.find(ids[r, p], np.maximum(right, 0)), NONE)
            last = at + 1 >= width
            rank[row[last], at[last]] = NONE
        return done

    def _merge_long(self, piece: bytes) -> np.ndarray:
        """Ids of one very long piece, merged in the same order through a heap."""
        ids = self.single[np.frombuffer(piece, dtype=np.uint8)]
        first = self.pairs.find(ids[:-1], ids[1:])
        at = np.flatnonzero(first != NONE)
        ids = ids.tolist()
        after, before = [*range(1, len(ids)), -1], [*range(-1, len(ids) - 1)]
        heap = list(zip(first[at].tolist(), at.tolist(), [ids[k] for k in at], [ids[k + 1] for k in at]))
        heapq.heapify(heap)
        while heap:
            merged, k, left, right = heapq.heappop(heap)
            n = after[k]
            if ids[k] != left or n < 0 or ids[n] != right:
                continue
            ids[k], ids[n], after[k] = merged, -1, after[n]
            if after[n] >= 0:
                before[after[n]] = k
            for a, b in ((before[k], k), (k, after[k])):
                if a >= 0 and b >= 0:
                    rank = self.ranks.get(self.tokens[ids[a]] + self.tokens[ids[b]])
                    if rank is not None:
                        heapq.heappush(heap, (rank, a, ids[a], ids[b]))
        return np.array([i for i in ids if i >= 0], dtype=np.int32)

    def learn(self, found: Iterable[str]) -> None:
        """Encode new pieces, in matrices of rows whose lengths differ by less than half."""
        buckets: dict[int, list[tuple[str, bytes]]] = defaultdict(list)
        for piece in found:
            raw = piece.encode()
            if len(raw) > LONGEST_ROW:
                self.cache[piece] = self._merge_long(raw).astype("<u4").tobytes()
            else:
                buckets[(2 * len(raw) * len(raw)).bit_length()].append((piece, raw))
        for bucket in buckets.values():
            step = max(1, (1 << 20) // len(bucket[0][1]))
            for start in range(0, len(bucket), step):
                part = bucket[start:start + step]
                for k, ids in self._merge_rows([raw for _, raw in part]).items():
                    self.cache[part[k][0]] = ids.astype("<u4").tobytes()

    def encode_batch(self, batch: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [self.split.findall(t) for t in batch]
        new = {piece for piece in set().union(*split) if piece not in self.cache}
        if len(self.cache) + len(new) > CACHED_PIECES:
            self.cache.clear()
            new = set().union(*split)
        self.learn(new)
        return [b"".join(map(self.cache.__getitem__, found)) for found in split]

    def decode(self, ids: bytes) -> bytes:
        """The bytes that the ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(ids, dtype="<u4").tolist()))


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], id_col: str = "doc_id", text_col: str = "text",
                     keep_ids: bool = True) -> DataFrame:
    """(id, n_tokens, ids, ids_sha256, decoded_sha256): every text encoded, and decoded again.

    ``ids`` holds little-endian unsigned 32-bit integers; it is left out with
    ``keep_ids=False``. NULL and empty texts have no ids. The tokenizer is a
    file of fixed size, so each task gets a copy of it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = ByteBpe(shared.value)
        for batch in pieces(batches, "text", 2 << 20):
            ids = bpe.encode_batch(texts(batch, "text"))
            cols = {"id": batch.column("id"), "n_tokens": pa.array([len(i) // 4 for i in ids], pa.int64())}
            if keep_ids:
                cols["ids"] = pa.array(ids, pa.binary())
            cols["ids_sha256"] = pa.array([hashlib.sha256(i).hexdigest() for i in ids], pa.string())
            cols["decoded_sha256"] = pa.array([hashlib.sha256(bpe.decode(i)).hexdigest() for i in ids], pa.string())
            yield pa.RecordBatch.from_pydict(cols)

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        encode, "id long, n_tokens long, " + "ids binary, " * keep_ids + "ids_sha256 string, decoded_sha256 string")
