"""The n-gram join against a comparison of all pairs."""

import re

import pytest

from gamepulse.llm.components import components
from gamepulse.llm.ngram_join import allocate, near_duplicate_groups
from tests.llm.samples import ODD_TEXTS, documents, near_copies


def brute_force(rows, n, percent):
    sets = {}
    for key, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[key] = {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()
    label = {k: k for k in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    for _ in sets:
        before = dict(label)
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
        if before == label:
            break
    return {k: (len(s), label[k]) for k, s in sets.items()}


@pytest.mark.parametrize("n, percent", [(4, 85), (5, 80)])
def test_equals_all_pairs(spark, n, percent):
    docs = documents(spark, near_copies() + ODD_TEXTS)
    found = near_duplicate_groups(docs, n=n, percent=percent)
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], n, percent)
    assert {r.id: (r.n_shingles, r.component) for r in found.collect()} == expected
    assert len({c for _, c in expected.values()}) < len(expected)


def test_group_larger_than_a_block(spark):
    base = [f"t{i}" for i in range(60)]
    texts = [" ".join([*base[:k % 50 + 5], f"new{k}", *base[k % 50 + 6:]]) for k in range(400)]
    docs = documents(spark, texts)
    expected = brute_force([(r.doc_id, r.text) for r in docs.collect()], 4, 85)
    found = near_duplicate_groups(docs, n=4, percent=85)
    assert {r.id: (r.n_shingles, r.component) for r in found.collect()} == expected


def test_empty_table_and_missing_ids(spark):
    assert near_duplicate_groups(documents(spark, [])).count() == 0
    docs = spark.createDataFrame([(None, "a b"), (4, "a b"), (4, "a b")], "doc_id long, text string")
    assert [tuple(r) for r in near_duplicate_groups(docs).collect()] == [(4, 1, 4), (4, 1, 4)]


@pytest.mark.parametrize("percent", [80, 85, 90])
def test_allocation_covers_every_difference(percent):
    for low, high in ((1, 4), (6, 8), (9, 12), (50, 70), (1000, 1400)):
        plan, differ = allocate(low, high, percent), high * (100 - percent) // percent
        if differ:
            assert plan.exact + 2 * plan.deletion >= differ + 1 + plan.spare


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (None, 3)]
    found = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(41)}, **{k: 100 for k in range(100, 140)}}
