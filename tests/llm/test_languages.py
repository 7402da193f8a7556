from __future__ import annotations

import random

import numpy as np
from pyspark.sql import functions as F

from tillroll.llm.languages import Network, predicted, train

SYLLABLES = {"aa": ["ka", "to", "mi", "re"], "bb": ["sch", "ung", "eit", "ver"], "cc": ["é", "oux", "que", "ai"]}


def made_up(rng, language, words):
    return " ".join("".join(rng.choice(SYLLABLES[language]) for _ in range(rng.randrange(1, 5))) for _ in range(words))


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    network = Network.new(["x", "y", "z"], rng)
    network.weights = [w.astype(np.float64) for w in network.weights]
    x, y = rng.integers(97, 105, (4, 5)).astype(np.uint8), rng.integers(0, 3, 5)

    def loss():
        p = network.forward(x)[0]
        return -np.log(p[:, np.arange(5), y]).mean()

    for w, gradient in zip(network.weights, network.gradients(x, y)):
        at = np.unravel_index(np.abs(gradient).argmax(), w.shape)
        before = w[at]
        w[at] = before + 1e-2
        above = loss()
        w[at] = before - 1e-2
        below = loss()
        w[at] = before
        assert abs((above - below) / 2e-2 - gradient[at]) < 0.02 * abs(gradient[at]) + 1e-4


def test_held_out_accuracy_and_odd_rows(spark):
    """Made-up languages with syllables of their own."""
    rng = random.Random(1)
    rows = [(i, made_up(rng, lang := rng.choice("abc") * 2, rng.randrange(3, 60)), lang, "x") for i in range(400)]
    network = train(spark.createDataFrame(rows[:200] + [(900, None, "aa", None), (901, "x", None, None), (None, "x", "dd", None)], "doc_id long, text string, lang string, score string"))
    assert network.languages == ["aa", "bb", "cc"]
    odd = [(901, None, None, None), (902, "12 %%% \U0001f600", None, None), (903, "", None, None), (904, "ungverscheit" * 200_000, "bb", None), (None, "TOMIKA Kato!", "aa", None)]
    docs = spark.createDataFrame(rows[200:] + odd, "doc_id long, text string, lang string, score string")
    got = {r.doc_id: r for r in docs.select("doc_id", "lang", predicted(F.col("text"), network).alias("p")).collect()}
    assert all(got[i].p == ("und", 0.0) for i in (901, 902, 903))
    right = [r.p.lang == r.lang and 0 <= r.p.score <= 1 for i, r in got.items() if i not in (901, 902, 903)]
    assert len(right) == 202 and np.mean(right) > 0.97
    assert docs.limit(0).select(predicted(F.col("text"), train(docs.limit(0)))).collect() == []


def test_training_reads_whole_texts(spark):
    """Made-up texts that begin alike and have words of their language only at the end."""
    rng = random.Random(2)
    rows = [(i, "xyz " * 1100 + made_up(rng, lang, 1500), lang) for i, lang in enumerate(["aa", "bb"] * 20)]
    network = train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    docs = spark.createDataFrame([(made_up(rng, lang, 30), lang) for lang in ["aa", "bb"] * 20], "text string, lang string")
    assert all(r.p.lang == r.lang for r in docs.select("lang", predicted(F.col("text"), network).alias("p")).collect())
