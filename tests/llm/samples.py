"""Small rows made up for the tests: odd texts, repeated rows and near copies."""

from __future__ import annotations

import random

WORDS = [f"w{i}" for i in range(400)] + ["Straße", "élan", "x1", "don't", "a,b"]

ODD_TEXTS = [None, "", " ", "\n\n", "one", "one two three", "ONE two\tthree", "é", "​", "🙂 🙂 🙂",
             "a" * 5000, " " * 3000, "ab" * 1500 + " end"]


def sentence(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(WORDS) for _ in range(n)]


def near_copies(seed: int = 3, groups: int = 12) -> list[str]:
    """Texts of many lengths with copies that differ in few or many words."""
    rng, texts = random.Random(seed), []
    for _ in range(groups):
        base = sentence(rng, rng.choice([3, 5, 8, 12, 20, 45, 120, 300]))
        texts.append(" ".join(base))
        for edits in (0, 1, 1, 2, 3, 6, 12):
            copy = list(base)
            for _ in range(min(edits, len(copy) // 4 + 1)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            texts.append(" ".join(copy))
    return texts


def documents(spark, texts: list[str | None]):
    """Documents with ids in a mixed order, and columns that clash with names operators use."""
    rows = [((i * 7) % 1009, t, "en", None, i) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, id string, signature int")
