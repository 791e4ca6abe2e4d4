"""Toxicity scores from a factorization machine over hashed terms."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from gamepulse.llm.batches import pieces, utf8_bytes
from gamepulse.llm.decontaminate import NORMAL

BUCKETS = 1 << 18
STEM_BYTES = (4, 5)
CACHED_WORDS = 400_000


class Terms(dict):
    """Hash buckets of a word: one for the word and one for each of its stems."""

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        if len(self) >= CACHED_WORDS:
            self.clear()
        stems = [b"%d:" % n + word[:n] for n in STEM_BYTES if len(word) >= n]
        value = self[word] = tuple(xxhash.xxh3_64_intdigest(t) % BUCKETS for t in (word, *stems))
        return value


def features(text: bytes, terms: Terms) -> np.ndarray:
    """The distinct term buckets of a text."""
    words = set(text.translate(NORMAL).split())
    return np.unique(np.fromiter(chain.from_iterable(map(terms.__getitem__, words)), dtype=np.int32))


def telling_terms(rows: list[np.ndarray], labels: np.ndarray, least_z: float) -> np.ndarray:
    """True for the terms whose share of rows differs between label 1 and label 0."""
    held = [np.bincount(np.concatenate([np.empty(0, dtype=np.int32), *(r for r, y in zip(rows, labels) if y == label)]),
                        minlength=BUCKETS) for label in (0, 1)]
    sizes = [max(1, int((labels == label).sum())) for label in (0, 1)]
    share = (held[0] + held[1]) / sum(sizes)
    error = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1]))
    return np.abs(held[1] / sizes[1] - held[0] / sizes[0]) >= least_z * np.maximum(error, 1e-9)


@dataclass
class FactorizationMachine:
    """Bias, one weight per term, and one factor vector per term for pairs of terms."""

    bias: float
    weight: np.ndarray
    factor: np.ndarray

    def scores(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probabilities of label 1; a text without terms gets that of the bias."""
        sizes = np.array([len(r) for r in rows])
        total = np.full(len(rows), self.bias)
        full = np.flatnonzero(sizes)
        if len(full):
            at = np.concatenate([rows[k] for k in full])
            cuts = np.concatenate(([0], np.cumsum(sizes[full])[:-1]))
            factor = self.factor[at]
            summed = np.add.reduceat(factor, cuts, axis=0)
            pairs = (summed ** 2 - np.add.reduceat(factor ** 2, cuts, axis=0)).sum(axis=1) / 2
            total[full] += np.add.reduceat(self.weight[at], cuts) + pairs
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))

    @classmethod
    def fit(cls, rows: list[np.ndarray], labels: np.ndarray, factors: int = 4, passes: int = 6,
            rate: float = 0.1, shrink: float = 1e-4, least_z: float = 4.0, seed: int = 7) -> FactorizationMachine:
        """AdaGrad on the log loss, over terms whose share differs between the labels.

        A term takes part when the difference is ``least_z`` standard errors or
        more. Thousands of neutral terms in a long text would drown the few that
        count.
        """
        rng = np.random.default_rng(seed)
        often = telling_terms(rows, labels, least_z)
        rows = [r[often[r]] for r in rows]
        share = min(max(labels.mean() if len(labels) else 0.0, 1e-3), 1 - 1e-3)
        made = cls(float(np.log(share / (1 - share))), np.zeros(BUCKETS, dtype=np.float32),
                   np.where(often[:, None], rng.normal(0, 0.01, (BUCKETS, factors)), 0).astype(np.float32))
        seen_w, seen_v = np.full(BUCKETS, 1e-2, np.float32), np.full((BUCKETS, factors), 1e-2, np.float32)
        for _ in range(passes):
            order = rng.permutation(len(rows))
            for start in range(0, len(order), 64):
                part = [k for k in order[start:start + 64] if len(rows[k])]
                if not part:
                    continue
                sizes = np.array([len(rows[k]) for k in part])
                at, owner = np.concatenate([rows[k] for k in part]), np.repeat(np.arange(len(part)), sizes)
                error = (made.scores([rows[k] for k in part]) - labels[part]).astype(np.float32)
                factor = made.factor[at]
                summed = np.add.reduceat(factor, np.concatenate(([0], np.cumsum(sizes)[:-1])), axis=0)
                terms, place = np.unique(at, return_inverse=True)
                slope_w = np.bincount(place, error[owner], len(terms)) + shrink * made.weight[terms]
                pair = error[owner, None] * (summed[owner] - factor)
                slope_v = np.stack([np.bincount(place, pair[:, f], len(terms)) for f in range(factors)], axis=1)
                slope_v += shrink * made.factor[terms]
                seen_w[terms] += slope_w ** 2
                seen_v[terms] += slope_v ** 2
                made.weight[terms] -= rate * slope_w / np.sqrt(seen_w[terms])
                made.factor[terms] -= 0.2 * rate * slope_v / np.sqrt(seen_v[terms])
                made.bias -= 0.01 * float(error.mean())
        return made


def train(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", rows_per_label: int = 4000) -> FactorizationMachine:
    """Fit the model on at most ``rows_per_label`` labelled texts of either label.

    The rows are those with the smallest hashes of their id, so the sample is the
    same in every run and bounded at any table size. Rows without a text, id or
    label are left out; without any labelled row, every text scores near 0.
    """
    known = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    sample = None
    for value in (0, 1):
        part = known.filter((F.col("label") == value) & F.col("id").isNotNull()).orderBy(
            F.xxhash64("id"), "id").limit(rows_per_label)
        sample = part if sample is None else sample.unionByName(part)

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in pieces(batches, "text"):
            found = [features(t, terms).tobytes() for t in utf8_bytes(batch, "text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), pa.array(found, pa.binary())],
                                             ["id", "label", "terms"])

    chosen = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).filter(
        "text is not null").join(F.broadcast(sample), "id").select(F.col("id").cast("long"), "label", "text")
    rows = chosen.mapInArrow(convert, "id long, label int, terms binary").toArrow().sort_by("id")
    return FactorizationMachine.fit([np.frombuffer(t, dtype=np.int32) for t in rows.column("terms").to_pylist()],
                                    rows.column("label").to_numpy().astype(np.float64))


def score_documents(docs: DataFrame, model: FactorizationMachine, text_col: str = "text") -> DataFrame:
    """Add ``toxicity``, from 0 to 1, to every row; a column of that name is replaced.

    Only the text counts. NULL and empty texts get the score of a text without terms.
    """
    docs = docs.drop("toxicity")
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms = Terms()
        for batch in pieces(batches, text_col):
            found = shared.value.scores([features(t, terms) for t in utf8_bytes(batch, text_col)])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.float64())],
                                             [*batch.schema.names, "toxicity"])

    return docs.mapInArrow(score, StructType([*docs.schema, StructField("toxicity", DoubleType())]))
