"""Quality measures against plain Python, and verdicts against labels."""

import re

from gamepulse.llm import queries
from gamepulse.llm.quality import STOP_WORDS, rate_documents
from tests.llm.samples import ODD_TEXTS, documents, near_copies


def measures(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    runs, repeated = {}, set()
    for i in range(len(words) - 4):
        runs.setdefault(tuple(words[i:i + 5]), []).append(i)
    for places in runs.values():
        if len(places) > 1:
            repeated.update(p + k for p in places for k in range(5))
    lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    failed = len(words) < 10 or 100 * len(repeated) > 20 * len(words)
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)),
            len(repeated), failed)


def test_measures(spark):
    base = near_copies(6, 4)
    texts = ODD_TEXTS + base + [f"{t} {t[:60]}\n{t}\n\n \n{t} | #" for t in base] + ["a b c d e f " * 40]
    rows = rate_documents(documents(spark, texts)).collect()
    expected = {r.doc_id: measures(r.text) for r in documents(spark, texts).collect()}
    assert {r.id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed)
            for r in rows} == expected
    assert not any(r.kept and r.base_failed for r in rows)
    assert rate_documents(documents(spark, [])).count() == 0


def test_verdicts_follow_quality_labels(spark, sf01):
    rows = queries.quality_verdicts(spark, sf01).join(queries.read(spark, sf01, "labels"), "doc_id").collect()
    good, bad = [r.kept for r in rows if r.quality == 1], [r.kept for r in rows if r.quality == 0]
    assert sum(good) / len(good) > 0.95
    assert sum(bad) / len(bad) < 0.25


def verdict(text):
    """The limits of the default table, worked out one by one."""
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    n, chars, symbols, repeated_lines, _, failed = measures(text)
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return not failed and (2 <= chars / n <= 20 and symbols / n <= 0.1 and repeated_lines / len(lines) <= 0.3
                           and sum(w.lower() in STOP_WORDS for w in words) / n >= 0.02
                           and len(re.findall(r"!!|\?\?", text)) / n <= 0.3)


def test_verdicts(spark):
    # Word salads made up for the test, around each limit.
    salad = [f"w{i}x" for i in range(90)]
    texts = ODD_TEXTS + near_copies(6, 4) + [
        " ".join(["the", *salad]), " ".join(["the", "The", *salad]), " ".join([*salad, "of", "and", "in", *["#"] * 9]),
        " ".join([*salad, "of", "and", "to", *["#"] * 12]), " ".join(["the", "of", "in", *["x" * 50 + str(i) for i in range(60)]]),
        "\n".join(["the one line", *salad[:9], *["the one line"] * 4]), " ".join(["of the", *[f"{w}!!" for w in salad[:40]]])]
    docs = documents(spark, texts)
    expected = {r.doc_id: verdict(r.text) for r in docs.collect()}
    assert {r.id: r.kept for r in rate_documents(docs).collect()} == expected
    assert set(expected.values()) == {True, False}
