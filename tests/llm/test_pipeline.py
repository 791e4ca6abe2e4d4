"""The corpus pipeline on rows made up for the test: odd, empty and repeated ones, and no rows."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.samples import ODD_TEXTS, sentence

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, toxicity string, row int, removed int"


def tables(spark, folder, texts, benchmark):
    rows = [(i, t, "en", None, None if t is None else len(t), "kept", i, 1) for i, t in enumerate(texts)]
    rows += rows[:2] + [(None, "no id here, only words", None, None, 1, "kept", 0, 1)] if rows else []
    spark.createDataFrame(rows, COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, 1, int("nasty" in (t or ""))) for i, t in enumerate(texts)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    return f"{folder}"


def test_every_stage_takes_effect(spark, tmp_path):
    rng = random.Random(8)
    clean = ["\n".join(" ".join(sentence(rng, 25)) for _ in range(4)) for _ in range(60)]
    toxic = [" ".join(sentence(rng, 20) + ["nasty", "awful", "nasty"]) for _ in range(40)]
    item = " ".join(sentence(rng, 20))
    near = clean[3].replace(clean[3].split()[5], "changed", 1)
    texts = clean + toxic + [near, clean[4], f"{clean[5]}\n{item}"[-200:], *ODD_TEXTS]
    folder = tables(spark, str(tmp_path), texts, [(1, item), (2, None)])

    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, docs, folder)
        assert result.schema.simpleString() == docs.schema.simpleString(), name
        result.write.parquet(f"{folder}/{name.replace(' ', '_')}")
        docs = spark.read.parquet(f"{folder}/{name.replace(' ', '_')}")
        ids = {r.doc_id for r in docs.collect()}
        assert set(range(60)) <= ids, name
        assert {(r.toxicity, r.removed) for r in docs.collect()} == {("kept", 1)}
        if name == "toxicity":
            assert len(ids & set(range(60, 100))) < 4
    assert not ids & {100, 101, 102}
    assert {r.doc_id for r in corpus_pipeline.run(spark, folder).collect()} == ids


@pytest.mark.parametrize("benchmark", [[], [(1, "one two three")]])
def test_no_documents(spark, tmp_path, benchmark):
    assert corpus_pipeline.run(spark, tables(spark, str(tmp_path), [], benchmark)).count() == 0
