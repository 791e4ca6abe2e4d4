"""Removal of lines that repeat earlier lines, exactly or nearly, with DataFrame operations only.

A line is the set of its words, its tokens. Equal sets are found by a hash. Similar
sets share a token among their rarest ones, so each different set is looked up by
that prefix only. Large groups of near copies stay cheap: for each token, lines are
first compared with the earliest line that holds it and with the one before them. Only
lines without a match so far are then compared with all earlier lines, those to be
removed included.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table

COUNTERS = 1 << 16
HASH_BITS = 57
SHUFFLES = 2  # tokens are matched in so many steps, so that fewer of their rows are on disk at once
SPACES = "\t\v\f\r"  # besides the space; \n ends a line
LINE = ["doc", "line"]
PARITY = ["parity_0", "parity_1"]


def numbered_texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc, first_line, text, row): where the line numbers of each text start, and its other columns.

    They start at 0. Rows that repeat an id follow each other in the order of their
    texts, 2^32 line numbers apart, so that every line of the table has a place of its own.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc"), F.col(text_col).alias("text"),
                       F.struct(*[c for c in docs.columns if c != text_col]).alias("row"))
    repeated = docs.select(F.col(id_col).cast("long").alias("doc")).groupBy("doc").count()
    repeated = repeated.filter("doc is not null and count > 1").select("doc")
    first = F.lit(0).cast("long").alias("first_line")
    if repeated.isEmpty():
        return rows.select("*", first)
    place = F.row_number().over(Window.partitionBy("doc").orderBy("text")) - 1
    return rows.join(repeated, "doc", "left_anti").select("*", first).unionByName(
        rows.join(repeated, "doc", "left_semi").select("*", F.shiftleft(place.cast("long"), 32).alias("first_line")))


def text_lines(texts: DataFrame) -> DataFrame:
    """(doc, line, content): every line with a word, all white space in it as spaces.

    Blank lines go before lines are split into words, so that no line is split twice.
    """
    plain = reduce(lambda text, space: F.replace(text, F.lit(space), F.lit(" ")), SPACES, F.col("text"))
    lines = texts.filter("doc is not null").select(
        "doc", "first_line", F.posexplode(F.split(plain, "\n")).alias("place", "content"))
    return lines.filter(F.trim("content") != "").select(
        "doc", (F.col("first_line") + F.col("place")).alias("line"), "content")


def line_words(lines: DataFrame) -> DataFrame:
    """(doc, line, words) of lines as ``text_lines`` gives them."""
    return lines.select(*LINE, F.array_remove(F.split("content", " "), "").alias("words"))


def _token_hashes(rarity: Column) -> Column:
    """Hashes of a line's distinct words, made so that rare words sort before frequent ones."""
    def token(value: Column) -> Column:
        level = F.get(rarity, F.pmod(value, F.lit(COUNTERS)).cast("int"))
        return F.shiftleft(level, HASH_BITS).bitwiseOR(value.bitwiseAND(F.lit((1 << HASH_BITS) - 1)))

    return F.transform(F.array_distinct(F.transform("words", lambda word: F.xxhash64(word))), token)


def token_rarity(lines: DataFrame) -> Column:
    """An array of word frequency levels (0 to 63), one per hash counter.

    All words are counted, in a fixed number of counters, so what reaches the
    driver does not grow with the corpus. The array is a literal of some size, and
    every text of a plan repeats it: use it in plans of few steps.
    """
    words = lines.select(F.explode("words").alias("word"))
    counts = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(COUNTERS)).alias("counter")).count().collect()
    levels = ["0"] * COUNTERS
    for row in counts:
        levels[row["counter"]] = str(min(63, int(4 * math.log2(1 + row["count"]) / 2)))
    return F.split(F.lit(",".join(levels)), ",").cast("array<bigint>")


def line_tokens(lines: DataFrame, rarity: Column) -> DataFrame:
    """(doc, line, tokens): distinct tokens of each line, rarest first."""
    return lines.select(*LINE, F.sort_array(_token_hashes(rarity)).alias("tokens"))


def token_sets(tokens: DataFrame, percent: int) -> DataFrame:
    """(doc, line, key, size, parity_0, parity_1, prefix) of each line; equal sets have equal values."""
    size = F.size("tokens")
    prefix = F.slice("tokens", F.lit(1), size - F.ceil(size * percent / 100).cast("int") + 1)
    half = F.lit(64)
    bit = lambda bits, token: bits.bitwiseXOR(F.call_function("shiftleft", F.lit(1).cast("bigint"),
                                                              token.bitwiseAND(half - 1).cast("int")))
    parity = [F.aggregate(F.filter("tokens", lambda token: token.bitwiseAND(half) == half * i),
                          F.lit(0).cast("bigint"), bit).alias(name) for i, name in enumerate(PARITY)]
    return tokens.select(*LINE, F.xxhash64("tokens").alias("key"), size.alias("size"), *parity, prefix.alias("prefix"))


def prefix_rows(sets: DataFrame, part: int) -> DataFrame:
    """A row for each token in the prefix of each line, with its place and the line's other values.

    The tokens are dealt into ``SHUFFLES`` parts, of which this is one.
    """
    rows = sets.select(*[c for c in sets.columns if c != "prefix"], F.posexplode("prefix").alias("place", "token"))
    return rows.filter(F.pmod("token", F.lit(SHUFFLES)) == part)


def _possible(a: str, b: str, percent: int) -> Column:
    """Length, positional and parity filters for two lines that share a token.

    Each token flips one of 128 bits, so lines differ in at least as many tokens as
    their bits do.
    """
    sizes = f"({a}size + {b}size)"
    least = F.expr(f"least({a}size, {b}size) * 100 >= greatest({a}size, {b}size) * {percent}")
    reach = F.expr(f"(least({a}place, {b}place) + least({a}size - {a}place, {b}size - {b}place))"
                   f" * {100 + percent} >= {sizes} * {percent}")
    differ = F.expr(f"({' + '.join(f'bit_count({a}{p} ^ {b}{p})' for p in PARITY)}) * {100 + percent}"
                    f" <= {sizes} * {100 - percent}")
    return least & reach & differ


def near_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Possible pairs of each line with two earlier ones that hold the same token: the first and the last."""
    held = Window.partitionBy("token").orderBy(*LINE)
    own = F.struct(*LINE, "size", "place", *PARITY)
    rows = rows.select("*", F.first(own).over(held).alias("head"), F.lag(own).over(held).alias("last"))
    rows = rows.filter(_possible("head.", "", percent) & F.expr("(doc, line) > (head.doc, head.line)")
                       | _possible("last.", "", percent))
    pairs = rows.withColumn("first", F.explode(F.array("head", "last"))).filter(
        F.expr("(doc, line) > (first.doc, first.line)") & _possible("first.", "", percent))
    return pairs.select(*LINE, F.col("first.doc").alias("first_doc"), F.col("first.line").alias("first_line"))


def open_pairs(rows: DataFrame, percent: int) -> DataFrame:
    """Possible pairs of each line without a match so far and all earlier lines that hold the same token.

    The smaller set of a similar pair has fewer tokens that the other one lacks, so a
    shorter prefix is enough for it. A pair counts only where it can still be similar with
    no common token before this one, which is so at its first common token. Other tokens
    thus seldom give the same pair again.
    """
    short = rows.filter(F.expr(f"place <= size - ceil(size * {2 * percent} / {100 + percent})"))
    pairs = short.alias("a").join(rows.alias("b"), F.expr(
        "a.token = b.token and (a.size, a.doc, a.line) < (b.size, b.doc, b.line)"
        " and not if((a.doc, a.line) > (b.doc, b.line), a.matched, b.matched)"
        f" and least(a.size - a.place, b.size - b.place) * {100 + percent} >= (a.size + b.size) * {percent}")
        & _possible("a.", "b.", percent))
    ends = [F.struct(*[F.col(f"{side}.{c}") for c in LINE]) for side in "ab"]
    pairs = pairs.select(F.greatest(*ends).alias("own"), F.least(*ends).alias("first"))
    return pairs.select("own.*", F.col("first.doc").alias("first_doc"), F.col("first.line").alias("first_line"))


def similar_pairs(pairs: DataFrame, texts: DataFrame, percent: int) -> DataFrame:
    """The pairs of lines whose Jaccard similarity reaches ``percent``."""
    ends = pairs.select(*LINE).unionByName(pairs.select(F.col("first_doc").alias("doc"),
                                                        F.col("first_line").alias("line"))).distinct()
    texts = texts.join(ends.select("doc").distinct(), "doc", "left_semi")
    words = F.array_distinct(F.transform("words", lambda word: F.xxhash64(word)))
    tokens = line_words(text_lines(texts).join(ends, LINE, "left_semi")).select(*LINE, words.alias("tokens"))
    other = tokens.select(F.col("doc").alias("first_doc"), F.col("line").alias("first_line"),
                          F.col("tokens").alias("first_tokens"))
    both = pairs.join(tokens, LINE).join(other, ["first_doc", "first_line"])
    common = both.select(*pairs.columns, F.size(F.array_intersect("tokens", "first_tokens")).alias("common"),
                         (F.size("tokens") + F.size("first_tokens")).alias("sizes"))
    return common.filter(F.col("common") * 100 >= (F.col("sizes") - F.col("common")) * percent).select(*pairs.columns)


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 80) -> DataFrame:
    """(doc, line, first_doc, first_line): lines to remove, each with an earlier similar line.

    Lines are ordered by document id and line number; rows that repeat an id are placed
    as ``numbered_texts`` says. A line is returned exactly when some earlier line,
    removed or not, has a Jaccard similarity of ``percent`` or more with it. Lines
    without a word are left alone, and so are NULL texts and rows without an id.
    """
    out = run_dir(docs.sparkSession, "repeated_lines")
    texts = numbered_texts(docs.select(id_col, text_col), id_col, text_col).drop("row")
    lines = line_words(text_lines(texts))
    rarity = token_rarity(lines)

    def similar(sets: DataFrame, possible: Callable[[DataFrame, int], DataFrame], name: str) -> DataFrame:
        parts = [write_table(possible(prefix_rows(sets, part), percent).distinct(), f"{out}/{name}-pairs-{part}")
                 for part in range(SHUFFLES)]
        pairs = write_table(reduce(DataFrame.unionByName, parts).distinct(), f"{out}/{name}-pairs")
        return write_table(similar_pairs(pairs, texts, percent).dropDuplicates(LINE), f"{out}/{name}")

    every = write_table(token_sets(line_tokens(lines, rarity), percent), f"{out}/lines")
    same = ["key", "size", *PARITY]
    groups = every.groupBy(*same).agg(F.min(F.struct(*LINE)).alias("head"), F.first("prefix").alias("prefix"),
                                      F.count("*").alias("lines"))
    groups = write_table(groups, f"{out}/sets")
    copies = every.drop("prefix").join(groups.filter("lines > 1").select(*same, "head"), same)
    copies = copies.filter("(doc, line) > (head.doc, head.line)").select(
        *LINE, F.col("head.doc").alias("first_doc"), F.col("head.line").alias("first_line"))

    sets = groups.select("head.*", "size", *PARITY, "prefix")
    near = similar(sets, near_pairs, "near")
    matched = near.select(*LINE, F.lit(True).alias("matched"))
    sets = sets.join(matched, LINE, "left").withColumn("matched", F.coalesce("matched", F.lit(False)))
    others = similar(sets, open_pairs, "others")
    return write_table(copies.unionByName(near).unionByName(others).dropDuplicates(LINE), f"{out}/all")


def without_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           percent: int = 80) -> DataFrame:
    """``docs`` with repeated lines cut from their texts, and n_lines and n_removed added.

    The kept lines stay as they are, in order. Columns of those names are replaced. Of
    rows that repeat both id and text, one keeps its lines.
    """
    place = F.shiftright("line", 32)
    removed = repeated_lines(docs, id_col, text_col, percent).groupBy(
        "doc", F.shiftleft(place, 32).alias("first_line")).agg(
        F.collect_set(F.col("line").bitwiseAND(F.lit((1 << 32) - 1)).cast("int")).alias("removed"))
    joined = numbered_texts(docs, id_col, text_col).join(removed, ["doc", "first_line"], "left")
    lines = F.split("text", "\n")
    kept = F.array_join(F.filter(lines, lambda x, i: ~F.array_contains("removed", i)), "\n")
    text = F.when(F.col("removed").isNull(), F.col("text")).otherwise(kept)
    return joined.select(*[text.alias(c) if c == text_col else F.col("row")[c].alias(c)
                           for c in docs.columns if c not in ("n_lines", "n_removed")],
                         F.coalesce(F.size(lines), F.lit(0)).alias("n_lines"),
                         F.coalesce(F.size("removed"), F.lit(0)).alias("n_removed"))
