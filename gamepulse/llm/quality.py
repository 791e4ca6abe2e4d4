"""Quality rules on texts, compiled from a table of limits into one projection."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "[ \\t-\\r]+"
RUN_WORDS = 5

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = sorted({
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "as", "be", "by", "this",
    "der", "die", "das", "und", "von", "zu", "den", "mit", "sich", "des", "auf", "für", "ist", "im", "dem", "nicht",
    "ein", "eine", "als", "le", "la", "les", "de", "et", "des", "un", "une", "est", "du", "que", "pour", "dans",
    "qui", "par", "sur", "avec", "el", "los", "las", "y", "en", "del", "se", "por", "con", "para", "al", "su", "no"})


@dataclass(frozen=True)
class Limit:
    """A document passes when ``measure``, divided by ``per``, lies between ``low`` and ``high``."""

    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None


LIMITS = (
    Limit("n_words", low=10),
    Limit("word_chars", "n_words", low=2, high=20),
    Limit("n_symbols", "n_words", high=0.1),
    Limit("n_stop_words", "n_words", low=0.02),
    Limit("n_dup_lines", "n_lines", high=0.3),
    Limit("n_shouted", "n_words", high=0.3),
)


def passes(limits: tuple[Limit, ...] = LIMITS) -> Column:
    """One condition that holds when every limit does; an undefined measure fails."""
    tests = []
    for limit in limits:
        value = F.try_divide(limit.measure, limit.per) if limit.per else F.col(limit.measure)
        tests += [value >= limit.low] if limit.low is not None else []
        tests += [value <= limit.high] if limit.high is not None else []
    return F.coalesce(reduce(Column.__and__, tests), F.lit(False))


def _with_repeated_words(measured: DataFrame) -> DataFrame:
    """Add n_repeat_words: the words inside runs of five that a text holds twice or more.

    Sorted by hash, equal runs stand side by side. Texts without a repeated run,
    the usual case, skip the sort.
    """
    runs = F.when(F.size("words") < RUN_WORDS, F.array().cast("array<bigint>")).otherwise(F.transform(
        F.sequence(F.lit(0), F.size("words") - RUN_WORDS),
        lambda i: F.xxhash64(*[F.get("words", i + k) for k in range(RUN_WORDS)])))
    repeated = F.size(F.array_distinct("runs")) < F.size("runs")
    placed = F.sort_array(F.transform("runs", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))

    def twin(x: Column, i: Column) -> Column:
        before = F.when(i > 0, F.get("placed", i - 1)["hash"])
        return F.coalesce(x["hash"] == before, F.lit(False)) | F.coalesce(
            x["hash"] == F.get("placed", i + 1)["hash"], F.lit(False))

    starts = F.sort_array(F.transform(F.filter("placed", twin), lambda x: x["at"]))
    step = lambda x, i: F.least(F.lit(RUN_WORDS), F.coalesce(F.get("starts", i + 1) - x, F.lit(RUN_WORDS)))
    covered = F.aggregate(F.transform("starts", step), F.lit(0), lambda total, x: total + x)
    return (measured.withColumn("runs", runs)
            .withColumn("placed", F.when(repeated, placed)).drop("runs")
            .withColumn("starts", starts).drop("placed")
            .withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("starts"))


def rate_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                   limits: tuple[Limit, ...] = LIMITS) -> DataFrame:
    """(id, measures, base_failed, kept): which documents read like prose, and why.

    Words are separated by ASCII white space. A text fails the base rule with
    fewer than ten words, or with over a fifth of them in repeated runs; the
    others are kept when they are within all ``limits``. NULL and empty texts have
    no words and fail. Every row is rated on its own, so repeated rows stay.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike("[^ \t-\r]"))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"))
    split = rows.select("*", F.array_remove(F.split("text", SPACE), "").alias("words"), lines.alias("lines"))
    measured = split.select(
        "id", "words", F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(F.split(F.lower("text"), SPACE), lambda w: w.isin(STOP_WORDS))).cast("long")
        .alias("n_stop_words"),
        F.regexp_count("text", F.lit("!!|\\?\\?")).cast("long").alias("n_shouted"))
    rated = _with_repeated_words(measured).drop("words")
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return rated.withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & passes(limits))
