"""The benchmark scan against a search for every passage."""

import hashlib
import random
import re

from gamepulse.llm.decontaminate import ItemAutomaton, scan_documents
from tests.llm.samples import ODD_TEXTS, documents, sentence


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items, window):
    words, hit, found = words_of(text), set(), set()
    for item, item_text in items:
        own = words_of(item_text)
        size = min(window, len(own))
        passages = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
        for i in range(len(words) - size + 1):
            if size and tuple(words[i:i + size]) in passages:
                hit.update(range(i, i + size))
                found.add(item)
    digest = hashlib.sha256(",".join(sorted(map(str, found))).encode()).hexdigest()
    return len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words)


def cases():
    rng = random.Random(11)
    items = [(k, " ".join(sentence(rng, rng.choice([2, 5, 12, 13, 14, 40])))) for k in range(30)]
    items += [(30, items[3][1]), (31, items[5][1] + " tail"), (32, None), (33, "..."), (34, "w1 w1 w1 w1")]
    texts = list(ODD_TEXTS)
    for k in range(60):
        passage = words_of(items[k % 30][1])
        start = rng.randrange(len(passage))
        part = passage[start:] if k % 3 else passage
        before, after = sentence(rng, rng.randrange(300)), sentence(rng, rng.randrange(60))
        texts.append(" ".join(before) + " - " + "; ".join(part).upper() + ". " + " ".join(after))
    return items, texts + ["w1 " * 30]


def test_equals_search_for_every_passage(spark):
    items, texts = cases()
    docs = documents(spark, texts)
    found = scan_documents(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == [*docs.columns, "benchmark_scan"]
    for r in found.collect():
        s = r.benchmark_scan
        got = (s.n_words, s.n_hit, s.n_items, s.items_sha256, s.contaminated)
        assert got == brute_force(r.text, items, 13), r.text
        assert len(words_of(s.cleaned)) == s.n_words - s.n_hit
        assert s.n_hit or s.cleaned == r.text


def test_spans_are_cut_from_the_text():
    automaton = ItemAutomaton.build([(1, b"alpha beta gamma")], 13)
    assert automaton.scan(b"so alpha beta gamma it".split()) == ([(1, 4)], {1})


def test_empty_benchmark_and_empty_table(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    docs = documents(spark, ["a b c", None])
    assert all(not r.benchmark_scan.contaminated for r in scan_documents(docs, nothing).collect())
    assert scan_documents(documents(spark, []), nothing).count() == 0
