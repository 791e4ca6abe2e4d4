"""Arrow batches inside tasks: pieces of bounded text size, and runs of equal keys."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 8 << 20

ASCII_LOWER = bytes.maketrans(bytes(range(65, 91)), bytes(range(97, 123)))


def pieces(batches: Iterator[pa.RecordBatch], text_col: str,
           piece_bytes: int = PIECE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of one piece stay near ``piece_bytes``.

    A text longer than that forms a piece of its own; no text is cut.
    """
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(text_col)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // piece_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            if end > start:
                yield batch.slice(start, end - start)


def utf8_bytes(batch: pa.RecordBatch, text_col: str) -> list[bytes]:
    """The texts as UTF-8 bytes; a NULL text is empty."""
    return pc.fill_null(batch.column(text_col).cast(pa.binary()), b"").to_pylist()


def texts(batch: pa.RecordBatch, text_col: str) -> list[str]:
    """The texts as strings; a NULL text is empty."""
    return pc.fill_null(batch.column(text_col), "").to_pylist()


def runs(batches: Iterator[pa.RecordBatch], keys: Sequence[str]) -> Iterator[pa.Table]:
    """Group rows that arrive sorted by ``keys``: one table per run of equal keys.

    Only the rows of the current run are held, so memory follows the largest run.
    """
    held: list[pa.RecordBatch] = []
    last: tuple | None = None
    for batch in batches:
        if not batch.num_rows:
            continue
        cols = [batch.column(k).to_numpy(zero_copy_only=False) for k in keys]
        change = np.zeros(batch.num_rows - 1, dtype=bool)
        for c in cols:
            change |= c[1:] != c[:-1]
        cuts = [0, *(np.flatnonzero(change) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            key = tuple(c[start] for c in cols)
            if held and key != last:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = key
    if held:
        yield pa.Table.from_batches(held)
