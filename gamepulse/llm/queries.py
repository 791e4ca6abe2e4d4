"""Jobs over a folder of tables: each takes a SparkSession and the folder.

The folder holds ``documents`` (doc_id, text, lang, source, n_chars), ``labels``,
``benchmark`` and ``pages`` as ``<name>.parquet``. Every job reads its whole
tables. Tokenizer files come from the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gamepulse.llm import (byte_bpe, centroids, decontaminate, line_dedup, main_text, ngram_join, quality, secrets,
                           sharding, token_files, toxicity, vector_dups)
from gamepulse.session import run_dir
from gamepulse.sources.tables import table_path

SHARDS = 40


def read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def held_out(id_col: str = "doc_id"):
    """True for the fifth of the documents whose labels are kept for measuring."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5 == 0


def balanced_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's shard, out of 40 contiguous ones of nearly equal bytes."""
    placed = sharding.shard_by_bytes(read(spark, tables_dir, "documents"), SHARDS)
    return placed.select(F.col("id").alias("doc_id"), "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         F.col("slot").cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the lines that resemble a line of an earlier document or place."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.without_repeated_lines(docs)


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's measures, and whether the quality rules keep it."""
    rated = quality.rate_documents(read(spark, tables_dir, "documents"))
    return rated.select(F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                        "n_repeat_words", "base_failed", "kept")


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's secrets: counts of the known forms, and the spans of all finds."""
    found = secrets.find_secrets(read(spark, tables_dir, "documents"))
    return found.withColumnRenamed("id", "doc_id")


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text, with its address and length."""
    pages = read(spark, tables_dir, "pages")
    return main_text.extract_pages(pages, keep=["url"]).select(
        F.col("id").alias("page_id"), "url", "text", F.length("text").cast("long").alias("n_chars"))


def token_file_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's place and ids in compressed token files, as read back from them."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        tokenizer = file.read()
    path = f"{run_dir(spark, 'token_files')}/blocks"
    token_files.write_token_files(read(spark, tables_dir, "documents"), tokenizer, path, end_id=2)
    return token_files.read_token_files(spark, path).select(
        F.col("id").alias("doc_id"), "start", "n_tokens", "ids_crc32")


def ranks(folder: str | None = None) -> dict[bytes, int]:
    """Token ranks of the multilingual byte-level tokenizer."""
    path = os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    with open(path, "rb") as file:
        return byte_bpe.parse_ranks(file.read())


def byte_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document as byte-level BPE ids, and decoded again, as checksums."""
    docs = read(spark, tables_dir, "documents")
    return byte_bpe.encode_documents(docs, ranks(), keep_ids=False).withColumnRenamed("id", "doc_id")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's toxicity, from a model that never saw the held-out labels."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    model = toxicity.train(docs, read(spark, tables_dir, "labels").filter(~held_out()))
    scored = toxicity.score_documents(docs, model)
    return scored.select("doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"),
                         (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark items, and whether that contaminates it."""
    docs = read(spark, tables_dir, "documents").select("doc_id", "text")
    scanned = decontaminate.scan_documents(docs, read(spark, tables_dir, "benchmark"))
    return scanned.select("doc_id", *[f"benchmark_scan.{c}" for c in (
        "n_words", "n_hit", "n_items", "items_sha256", "contaminated")])


def ngram_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates: word 4-grams, Jaccard similarity 0.85 or more."""
    found = ngram_join.near_duplicate_groups(read(spark, tables_dir, "documents"), n=4, percent=85)
    return found.select(F.col("id").alias("doc_id"), "n_shingles", F.col("component").alias("component_id"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's cluster out of 40, after five rounds over vectors of 64 components."""
    return centroids.cluster_vectors(read(spark, tables_dir, "embeddings")).withColumnRenamed("id", "vec_id")


def similar_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links to vectors with the same label and a cosine of 0.98 or more."""
    found = vector_dups.near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", F.col("component").alias("component_id"), "kept")
