"""Benchmark passages in documents, found with a suffix automaton of the test items."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from gamepulse.llm.batches import pieces, utf8_bytes

# Upper case becomes lower case; every other ASCII character but digits and letters separates words.
NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32
               for b in range(256))
ITEM_WORDS_LIMIT = 2_000_000


@dataclass
class ItemAutomaton:
    """A generalised suffix automaton over the words of all test items.

    ``window`` consecutive item words form a passage; a shorter item is one
    passage as a whole.
    """

    window: int
    words: dict[bytes, int] = field(default_factory=dict)
    next: list[dict[int, int]] = field(default_factory=lambda: [{}])
    link: list[int] = field(default_factory=lambda: [-1])
    length: list[int] = field(default_factory=lambda: [0])
    items: list[set[int]] = field(default_factory=lambda: [set()])
    whole: dict[int, dict[int, set[int]]] = field(default_factory=dict)
    shortest: int = 0

    @classmethod
    def build(cls, items: list[tuple[int, bytes]], window: int) -> ItemAutomaton:
        made = cls(window, shortest=window)
        ends = []
        for item, text in items:
            ids = [made.words.setdefault(w, len(made.words)) for w in text.translate(NORMAL).split()]
            if not ids:
                continue
            made.shortest = min(made.shortest, len(ids))
            at = 0
            for word in ids:
                at = made._extend(at, word)
                made.items[at].add(item)
            if len(ids) < window:
                ends.append((item, ids))
        for state in sorted(range(1, len(made.length)), key=made.length.__getitem__, reverse=True):
            made.items[made.link[state]] |= made.items[state]
        made.items[0] = set()
        for item, ids in ends:
            at = 0
            for word in ids:
                at = made.next[at][word]
            made.whole.setdefault(at, {}).setdefault(len(ids), set()).add(item)
        return made

    def _state(self, length: int, following: dict[int, int], link: int) -> int:
        self.length.append(length)
        self.next.append(following)
        self.link.append(link)
        self.items.append(set())
        return len(self.length) - 1

    def _split(self, at: int, word: int, old: int) -> int:
        clone = self._state(self.length[at] + 1, dict(self.next[old]), self.link[old])
        self.link[old] = clone
        while at >= 0 and self.next[at].get(word) == old:
            self.next[at][word] = clone
            at = self.link[at]
        return clone

    def _extend(self, last: int, word: int) -> int:
        old = self.next[last].get(word)
        if old is not None:
            return old if self.length[old] == self.length[last] + 1 else self._split(last, word, old)
        new, at = self._state(self.length[last] + 1, {}, 0), last
        while at >= 0 and word not in self.next[at]:
            self.next[at][word] = new
            at = self.link[at]
        if at >= 0:
            old = self.next[at][word]
            self.link[new] = old if self.length[old] == self.length[at] + 1 else self._split(at, word, old)
        return new

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[int]]:
        """Word spans (start, end) covered by passages, merged, and the items they come from."""
        ids = np.fromiter((self.words.get(w, -1) for w in words), dtype=np.int64, count=len(words))
        known = np.concatenate(([False], ids >= 0, [False]))
        edges = np.flatnonzero(known[1:] != known[:-1]).reshape(-1, 2)
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        for start, end in edges[edges[:, 1] - edges[:, 0] >= self.shortest].tolist():
            state, matched = 0, 0
            for position in range(start, end):
                word = int(ids[position])
                while state and word not in self.next[state]:
                    state = self.link[state]
                    matched = self.length[state]
                if word in self.next[state]:
                    state, matched = self.next[state][word], matched + 1
                if matched >= self.shortest:
                    self._passages(state, matched, position + 1, spans, found)
        return spans, found

    def _passages(self, state: int, matched: int, end: int, spans: list, found: set[int]) -> None:
        """Record the passages that end here: the window, and whole shorter items."""
        longest = 0
        while state > 0:
            below = self.length[self.link[state]]
            if matched >= self.window and below < self.window <= self.length[state]:
                longest = self.window
                found |= self.items[state]
            for size, items in self.whole.get(state, {}).items():
                if size <= matched:
                    longest = max(longest, size)
                    found |= items
            state = self.link[state]
        if longest:
            start = end - longest
            while spans and spans[-1][1] >= start:
                start = min(start, spans.pop()[0])
            spans.append((start, end))


def word_starts(text: bytes) -> list[tuple[int, int]]:
    """Byte ranges of the words of a text."""
    held = np.frombuffer(text.translate(NORMAL), dtype=np.uint8) != 32
    edges = np.flatnonzero(np.diff(np.concatenate(([False], held, [False])).astype(np.int8)))
    return edges.reshape(-1, 2)


def without_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the given word spans; what stands around them stays."""
    if not spans:
        return text
    at, kept, last = word_starts(text), [], 0
    for start, end in spans:
        kept.append(text[last:at[start][0]])
        last = at[end - 1][1]
    return b"".join([*kept, text[last:]])


def item_automata(benchmark: DataFrame, item_col: str, text_col: str, window: int) -> list[ItemAutomaton]:
    """Automata of all test items, each over at most ``ITEM_WORDS_LIMIT`` words.

    The items are a fixed test set, not part of the corpus. They are read in
    parts, so no automaton that tasks load outgrows the limit.
    """
    parts, words = [[]], 0
    rows = benchmark.filter(F.col(item_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(item_col).cast("long"), F.col(text_col).cast("binary")).orderBy(item_col)
    for item, text in rows.toLocalIterator():
        size = len(text.translate(NORMAL).split())
        if words + size > ITEM_WORDS_LIMIT and parts[-1]:
            parts.append([])
            words = 0
        parts[-1].append((item, bytes(text)))
        words += size
    return [ItemAutomaton.build(part, window) for part in parts]


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = (merged[-1][0], max(end, merged[-1][1]))
        else:
            merged.append((start, end))
    return merged


def scan_documents(docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", window: int = 13, max_share: float = 0.05) -> DataFrame:
    """Add ``benchmark_scan`` to every row of ``docs``: what it shares with the test items.

    The struct holds n_words, n_hit (words inside a passage), n_items,
    items_sha256 (of the item ids, sorted as text and joined by commas),
    contaminated (n_hit reaches ``max_share`` of the words) and cleaned (the text
    without the passages). ASCII letters compare without case, and all other
    ASCII characters but digits separate words. A NULL or empty text has no words
    and is clean; NULL items are ignored; an empty benchmark finds nothing. A column
    of the same name is replaced.
    """
    docs = docs.drop("benchmark_scan")
    context = docs.sparkSession.sparkContext
    shared = [context.broadcast(a) for a in item_automata(benchmark, item_col, item_text_col, window)]
    kind = ("struct<n_words:long,n_hit:long,n_items:long,items_sha256:string,contaminated:boolean,"
            "cleaned:string>")
    every = round(1 / max_share)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [s.value for s in shared]
        for batch in pieces(batches, text_col):
            rows = []
            for text in utf8_bytes(batch, text_col):
                words = text.translate(NORMAL).split()
                found = [a.scan(words) for a in automata]
                spans = _merged([s for part, _ in found for s in part])
                items = set().union(*[i for _, i in found])
                hit = sum(end - start for start, end in spans)
                digest = hashlib.sha256(",".join(sorted(map(str, items))).encode()).hexdigest()
                rows.append((len(words), hit, len(items), digest, hit > 0 and every * hit >= len(words),
                             without_spans(text, spans).decode("utf-8", "replace")))
            cols = list(zip(*rows))
            scanned = pa.StructArray.from_arrays(
                [pa.array(cols[0], pa.int64()), pa.array(cols[1], pa.int64()), pa.array(cols[2], pa.int64()),
                 pa.array(cols[3], pa.string()), pa.array(cols[4], pa.bool_()),
                 pc.if_else(batch.column(text_col).is_valid(), pa.array(cols[5], pa.string()), None)],
                ["n_words", "n_hit", "n_items", "items_sha256", "contaminated", "cleaned"])
            yield pa.RecordBatch.from_arrays([*batch.columns, scanned], [*batch.schema.names, "benchmark_scan"])

    return docs.mapInArrow(scan, StructType([*docs.schema, StructField("benchmark_scan", DataType.fromDDL(kind))]))
