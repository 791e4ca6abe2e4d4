"""From raw documents to token ids: filters, deduplication, decontamination and encoding.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame. Stages are
written as Parquet and read again, so each one starts from stored rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import byte_bpe, decontaminate, line_dedup, ngram_join, queries, toxicity
from gamepulse.session import run_dir
from gamepulse.sinks.tables import write_table


def _packed(docs: DataFrame) -> DataFrame:
    """(doc_id, text, row): the other columns out of the operators' way, whatever their names."""
    others = F.struct(*[c for c in docs.columns if c != "text"])
    return docs.select("doc_id", "text", F.struct(F.length("text").alias("length"), others.alias("columns")).alias("row"))


def _unpacked(rows: DataFrame, docs: DataFrame, text: Column | None = None) -> DataFrame:
    """The columns of ``docs`` again, with a new text if given, and n_chars to match."""
    def column(name: str) -> Column:
        if name == "text":
            return F.col("text") if text is None else text
        value = F.col("row.columns")[name]
        if name == "n_chars" and text is not None:
            value = F.coalesce(F.length(text).cast(docs.schema[name].dataType), value)
        return value
    return rows.select(*[column(name).alias(name) for name in docs.columns])


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the toxicity model scores below one half; NULL texts stay."""
    labels = queries.read(spark, tables_dir, "labels").filter(~queries.held_out())
    packed = _packed(docs)
    scored = toxicity.score_documents(packed, toxicity.train(packed, labels))
    return _unpacked(scored.filter("toxicity < 0.5"), docs)


def cut_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without lines that resemble earlier ones.

    A document that keeps less than a fifth of its text, or no word, was a copy of
    earlier ones: it goes as a whole, so that no scraps of copies stay behind.
    """
    cut = line_dedup.without_repeated_lines(_packed(docs))
    worth = F.col("text").rlike("[^ \\t-\\r]") & (5 * F.length("text") >= F.col("row.length"))
    return _unpacked(cut.filter((F.col("n_removed") == 0) | worth), docs, F.col("text"))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates.

    Empty texts form no group and stay, as do rows without an id. Rows that repeat
    both id and text count as one.
    """
    found = ngram_join.near_duplicate_groups(docs)
    first = found.filter("id = component").groupBy(F.col("id").alias("doc_id")).agg(F.count("*").alias("_rows"))
    kept = docs.join(first.select("doc_id"), "doc_id", "left_semi")
    if not first.filter("_rows > 1").isEmpty():
        kept = kept.dropDuplicates(["doc_id", "text"])
    return kept.select(*docs.columns).unionByName(docs.filter("doc_id is null"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents with less than a twentieth of benchmark passages, and those passages cut out."""
    scanned = decontaminate.scan_documents(_packed(docs), queries.read(spark, tables_dir, "benchmark"))
    kept = scanned.filter("not benchmark_scan.contaminated")
    cleaned = F.when(F.col("benchmark_scan.n_hit") > 0, F.col("benchmark_scan.cleaned")).otherwise(F.col("text"))
    return _unpacked(kept, docs, cleaned)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """(doc_id, n_tokens, ids, checksums): every remaining document as byte-level BPE ids."""
    return byte_bpe.encode_documents(docs, queries.ranks()).withColumnRenamed("id", "doc_id")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", cut_repeated_lines),
    ("n-gram join", keep_one_per_group),
    ("decontamination", drop_contaminated),
    ("byte-level BPE", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the encoded documents."""
    out = run_dir(spark, "corpus")
    docs = queries.read(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = write_table(stage(spark, docs, tables_dir), f"{out}/{number}")
    return docs
