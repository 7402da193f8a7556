from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.toxicity import fit_chain, scores, train

CATEGORIES = {"insult": "insult = 1", "severe": "severe = 1"}


def score(docs, chain):
    return docs.withColumn("s", scores(F.col("text"), chain)).select("doc_id", "s.*")


def made_up(rng, n, first):
    """Made-up documents; ``badword`` words make an insult, three of them a severe one."""
    docs, labels = [], []
    for i in range(first, first + n):
        words = [f"word{rng.randrange(300)}" for _ in range(rng.randrange(20, 200))]
        bad = rng.choice([0, 0, 0, 1, 3])
        for k in rng.sample(range(6), bad):
            words.insert(rng.randrange(len(words)), f"BadWord{k}!!")
        docs.append((i, " ".join(words)))
        labels.append((i, int(bad > 0), int(bad > 2)))
    return docs, labels


def test_held_out_accuracy_and_odd_rows(spark):
    rng = random.Random(1)
    docs, labels = made_up(rng, 900, 0)
    table = spark.createDataFrame(docs, "doc_id long, text string")
    judged = spark.createDataFrame(labels + labels[:5] + [(3, None, 1), (None, 1, 1)], "doc_id long, insult int, severe int")
    chain = train(table, judged, CATEGORIES)
    new, truth = made_up(rng, 300, 5000)
    odd = [(1, None), (None, ""), (2, "x " * 500_000 + "badword1 badword2 badword3")]
    got = {r.doc_id: r for r in score(spark.createDataFrame(new + odd, "doc_id long, text string"), chain).collect()}
    assert len(got) == 303
    right = [(got[i].insult >= 0.5) == bool(a) for i, a, _ in truth]
    severe = [(got[i].severe >= 0.5) == bool(b) for i, _, b in truth]
    assert np.mean(right) > 0.97 and np.mean(severe) > 0.9
    assert got[1].insult == got[None].insult < 0.5 < got[2].insult


def test_later_models_use_earlier_categories():
    rng = np.random.default_rng(0)
    x = rng.integers(0, 2, (600, 3)).astype(float)
    first = x[:, 0]
    second = first * x[:, 1]
    chain = fit_chain(("a", "b"), np.arange(3, dtype=np.uint64), x, np.column_stack((first, second)), np.arange(600) % 5)
    assert [len(w) for w in chain.weights] == [4, 5]
    assert chain.weights[1][3] > 0.5
    assert ((chain.probabilities(x)[:, 1] >= 0.5) == (second == 1)).all()


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "text")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, insult int, severe int")
    chain = train(docs, labels, CATEGORIES)
    assert [tuple(r) for r in score(docs, chain).collect()] == [(1, 0.5, 0.5)]
    assert score(docs.limit(0), chain).collect() == []
