"""Line removal: its two guarantees, checked against all pairs of lines."""

import random
import re
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gamepulse.llm.line_dedup import (SHUFFLES, line_tokens, line_words, numbered_texts, open_pairs, prefix_rows,
                                      repeated_lines, text_lines, token_sets, without_repeated_lines)
from tests.llm.samples import ODD_TEXTS, documents, near_copies


def tokens(line):
    return {w for w in re.split(r"[ \t-\r]+", line) if w}


def similar(a, b):
    return bool(a and b) and 100 * len(a & b) >= 80 * len(a | b)


def check_removed(docs):
    """Removed lines resemble earlier ones, and no two of the others are similar."""
    sets = {(r.doc_id, n): tokens(line) for r in docs.collect() if r.text is not None
            for n, line in enumerate(r.text.split("\n"))}
    found = repeated_lines(docs).collect()
    removed = {(r.doc, r.line) for r in found}
    assert len(removed) == len(found)
    for r in found:
        first = (r.first_doc, r.first_line)
        assert first < (r.doc, r.line) and similar(sets[first], sets[(r.doc, r.line)])
    left = [s for k, s in sets.items() if k not in removed]
    assert not any(similar(a, b) for i, a in enumerate(left) for b in left[:i])
    return len(removed)


def test_removed_lines_resemble_earlier_ones_and_the_rest_differ(spark):
    rng, lines = random.Random(4), near_copies(9, 15)
    texts = ["\n".join(rng.choice(lines) for _ in range(rng.randrange(1, 8))) for _ in range(60)] + ODD_TEXTS
    assert check_removed(documents(spark, texts)) > 50


def test_large_groups_that_share_words_with_a_different_first_line(spark):
    words = [f"w{i}" for i in range(60)]
    different = [" ".join(words[start:start + 20] + [f"x{start}-{i}" for i in range(20)]) for start in (0, 20, 40)]
    copies = [" ".join(words[:-1] + [f"y{i}"]) for i in range(80)]
    assert check_removed(documents(spark, different + copies)) == 79


def test_texts_keep_their_other_lines(spark):
    long = "one two three four five six seven"
    rows = [(1, f"{long}\nshort line\n"), (2, f"start\n{long}\nend"), (3, long), (4, None), (None, long)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "'x' as n_lines", "1 as line")
    found = {r.doc_id: (r.text, r.n_lines, r.n_removed, r.line) for r in without_repeated_lines(docs).collect()}
    assert found == {1: (f"{long}\nshort line\n", 3, 0, 1), 2: ("start\nend", 3, 1, 1), 3: ("", 1, 1, 1),
                     4: (None, 0, 0, 1), None: (long, 1, 0, 1)}
    assert without_repeated_lines(documents(spark, [])).count() == 0


def test_repeats_of_short_lines_go(spark):
    docs = documents(spark, ["Les.\nAll rights reserved.\n\nfirst", "All rights reserved.\n \nLes.", "All rights."])
    assert [r.text for r in without_repeated_lines(docs).orderBy("doc_id").collect()] == [
        "Les.\nAll rights reserved.\n\nfirst", " ", "All rights."]


def test_a_changed_word_in_a_line_of_usual_length_is_no_difference(spark):
    words = [f"w{i}" for i in range(20)]
    texts = [" ".join(words), " ".join(words[:10] + ["other"] + words[11:])]
    assert check_removed(documents(spark, texts)) == 1


def test_a_removed_line_still_counts_for_later_ones(spark):
    words = [f"w{i}" for i in range(20)]
    chain = [" ".join(words[:n]) for n in (20, 17, 14)]
    others = [" ".join(words[14:] + [f"{x}{i}" for x in "abcdef"]) for i in range(12)]
    assert check_removed(documents(spark, chain + others)) == 2


def test_rows_that_share_an_id_keep_their_own_lines(spark):
    repeat, own = "one two three four five", "a line that no other text has"
    rows = [(1, f"{repeat}\nb", 1), (1, f"zero\n{own}", 2), (2, f"{repeat}\n{own} today", 3), (2, "x y", 4), (2, "x y", 5)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _doc int").selectExpr("*", "'y' as removed", "2 as row")
    found = without_repeated_lines(docs).collect()
    assert {r._doc: r.text for r in found if r._doc < 4} == {1: f"{repeat}\nb", 2: f"zero\n{own}", 3: ""}
    assert sorted(r.text for r in found if r._doc > 3) == ["", "x y"]
    assert {(r.removed, r.row) for r in found} == {("y", 2)}


def test_each_line_is_split_into_words_once(spark):
    texts = numbered_texts(documents(spark, ["a\tb \v\f\r c\n \t\n\nd\u00a0e"]), "doc_id", "text")
    words = line_words(text_lines(texts))
    assert [(r.line, r.words) for r in words.orderBy("line").collect()] == [(0, ["a", "b", "c"]), (3, ["d\u00a0e"])]
    plan = token_sets(line_tokens(words, F.array(F.lit(0))), 80)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("array_remove(split(") == 1, plan


def test_pairs_of_near_copies_are_found_at_few_of_their_common_words(spark):
    words = [f"w{i}" for i in range(60)]
    texts = documents(spark, [" ".join(words[:-1] + [f"y{i}"]) for i in range(40)])
    lines = line_words(text_lines(numbered_texts(texts, "doc_id", "text")))
    sets = token_sets(line_tokens(lines, F.array_repeat(F.lit(0).cast("long"), 1 << 16)), 80)
    sets = sets.withColumn("matched", F.lit(False)).localCheckpoint()
    found = reduce(DataFrame.unionByName, [open_pairs(prefix_rows(sets, part), 80) for part in range(SHUFFLES)])
    assert found.distinct().count() == 40 * 39 // 2
    assert found.count() <= 7 * 40 * 39 // 2  # of the 13 rarest words, nearly all in common
    matched = sets.withColumn("matched", F.col("doc") > 0)
    assert sum(open_pairs(prefix_rows(matched, part), 80).count() for part in range(SHUFFLES)) == 0
