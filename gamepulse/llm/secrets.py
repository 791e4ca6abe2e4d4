"""Secrets in texts: known forms, and strings that look random in a sliding window."""

from __future__ import annotations

import hashlib
import math
import re
import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.batches import pieces, texts

Span = tuple[int, int, str]

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "entropy")

CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
WINDOW = 20
# Character classes with the least entropy, in bits per character, of a window that looks random.
CLASSES = (("0123456789", 2.9), ("0123456789abcdef", 3.1), ("0123456789ABCDEF", 3.1),
           (string.ascii_letters, 3.7), (None, 3.7))
# A word is in one case, with or without a capital, or a CamelCase name of words of three letters
# or more and common short ones.
_WORD = r"(?:[A-Z]++|[a-z]*+(?:[A-Z](?:[a-z]{2,}+|(?<=[BM])y|(?<=T)o|(?<=O)[fnr]|(?<=I)[dfns]|(?<=A)[st]))*+)"
# Strings that look random and are not secrets: UUIDs, paths, and words or short numbers joined by signs.
ALLOWED = re.compile(
    r"[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}|/?+(?:[A-Za-z0-9_-]{1,15}+/){2,}+[A-Za-z0-9_-]{0,15}+"
    rf"|(?:{_WORD}[_=/+-])*+{_WORD}|[_=/+-]*+(?:[0-9]{{1,12}}+[_=/+-]++)*+(?:[0-9]{{1,12}}+)?")

_PLOGP = [0.0] + [k * math.log2(k) for k in range(1, WINDOW + 1)]


def known_forms(text: str) -> list[Span]:
    """Spans of credentials in the forms of an assignment, an access key id and a long hex string."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), m.end(), "access") for m in re.finditer(r"AKIA[A-Z0-9]{14,}", text)]
    return found + [(m.start(), m.end(), "hex") for m in re.finditer(r"[0-9a-f]{16,}", text)]


def looks_random(value: str) -> bool:
    """True when some window reaches the entropy limit of its character class.

    The window slides by one character: one count goes down and one up, and the
    entropy follows from the changed counts alone.
    """
    limit = next(low for letters, low in CLASSES if letters is None or set(value) <= set(letters))
    counts: dict[str, int] = {}
    total = 0.0
    for at, char in enumerate(value):
        count = counts.get(char, 0)
        total += _PLOGP[count + 1] - _PLOGP[count] if count < WINDOW else 0
        counts[char] = count + 1
        if at >= WINDOW:
            gone = value[at - WINDOW]
            total += _PLOGP[counts[gone] - 1] - _PLOGP[counts[gone]]
            counts[gone] -= 1
        if at >= WINDOW - 1 and math.log2(WINDOW) - total / WINDOW >= limit:
            return True
    return False


def random_strings(text: str) -> list[Span]:
    """Spans of candidate strings that look random and are not on the allow-list."""
    return [(m.start(), m.end(), "entropy") for m in CANDIDATE.finditer(text)
            if not ALLOWED.fullmatch(m[0]) and looks_random(m[0])]


def joined(spans: list[Span]) -> str:
    """Spans as kind:start:end, by start and then kind, joined by commas."""
    ordered = sorted(spans, key=lambda s: (s[0], KINDS.index(s[2]), s[1]))
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in ordered)


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_assign, n_access, n_hex, n_entropy, base_sha256, spans) of every text.

    Spans count code points and exclude their end. ``base_sha256`` is the checksum
    of the known forms alone. NULL and empty texts have no spans.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches, "text"):
            counts, base, spans = np.zeros((batch.num_rows, len(KINDS)), dtype=np.int64), [], []
            for row, text in enumerate(texts(batch, "text")):
                known = known_forms(text)
                found = known + random_strings(text)
                for *_, kind in found:
                    counts[row, KINDS.index(kind)] += 1
                base.append(hashlib.sha256(joined(known).encode()).hexdigest())
                spans.append(joined(found))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), *[pa.array(c) for c in counts.T], pa.array(base, pa.string()),
                 pa.array(spans, pa.string())], ["id", *[f"n_{k}" for k in KINDS], "base_sha256", "spans"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        scan, "id long, " + ", ".join(f"n_{k} long" for k in KINDS) + ", base_sha256 string, spans string")
