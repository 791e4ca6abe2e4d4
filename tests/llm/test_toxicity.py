"""The toxicity model on held-out labels and on an invented pair rule."""

import random

import numpy as np
from pyspark.sql import functions as F

from gamepulse.llm import queries
from gamepulse.llm.toxicity import FactorizationMachine, Terms, features, score_documents, train
from tests.llm.samples import ODD_TEXTS, documents, sentence


def test_learns_a_pair_of_terms():
    """Neither made-up term alone decides the label; both together do."""
    rng, terms = random.Random(2), Terms()
    rows, labels = [], []
    for k in range(3000):
        chosen = [w for w, odds in (("insultword", 0.5), ("groupword", 0.5)) if rng.random() < odds]
        rows.append(features(" ".join(sentence(rng, 8) + chosen).encode(), terms))
        labels.append(len(chosen) == 2)
    labels = np.array(labels, dtype=float)
    model = FactorizationMachine.fit(rows[:2400], labels[:2400], passes=12)
    assert ((model.scores(rows[2400:]) >= 0.5) == labels[2400:]).mean() > 0.97


def test_held_out_labels(spark, sf01):
    labels = queries.read(spark, sf01, "labels").select("doc_id", "toxic")
    rows = queries.toxicity_scores(spark, sf01).join(labels, "doc_id").filter("held_out").collect()
    toxic = [r.score for r in rows if r.toxic == 1]
    clean = [r.score for r in rows if r.toxic == 0]
    assert len(toxic) > 20
    assert np.mean([t > c for t in toxic for c in clean]) > 0.95
    assert np.mean([r.predicted == r.toxic for r in rows]) > 0.97


def test_odd_texts_and_no_labels(spark):
    docs = documents(spark, ODD_TEXTS)
    model = train(docs, spark.createDataFrame([(7, None)], "doc_id long, toxic int"))
    scored = score_documents(docs.withColumn("toxicity", F.lit("old")), model)
    assert scored.filter("toxicity between 0 and 0.5").count() == len(ODD_TEXTS)
    assert score_documents(documents(spark, []), model).count() == 0
