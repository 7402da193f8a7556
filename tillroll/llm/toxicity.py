"""Toxicity scores from a chain of linear classifiers.

The categories are predicted one after another: each logistic regression sees the words
of a document and the probabilities of the categories before it. In training, those
probabilities come from models that did not see the document (out-of-fold predictions),
so later models learn from inputs as uncertain as the ones they meet afterwards.

Models are fitted on a bounded sample of labelled documents; every document is scored
on its whole text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import rows_with, stored
from tillroll.llm.hashing import MULTIPLIERS, mix, plain_words, runs_of

#: Labelled documents used for training at most.
SAMPLE_ROWS = 12_000
#: Words and stems whose presence the models look at, at most, for each category.
WORDS_PER_CATEGORY = 150
#: Lengths of the beginnings of words that count as stems.
STEM_BYTES = (4, 6, 8)
#: Standard deviations by which a word must be more or less frequent in a category; of very
#: many rare words some are so by chance at lower values.
LEAST_SURPLUS = 6
FOLDS = 5
#: Hashes by which versions of one text are told in training.
VERSIONS = 4


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0, steps: int = 12) -> np.ndarray:
    """Weights of a ridge-penalised logistic regression by Newton's method; the last
    one is the constant, which is not penalised."""
    x = np.column_stack((x, np.ones(len(x))))
    ridge = np.full(x.shape[1], penalty)
    ridge[-1] = 1e-3
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = _sigmoid(x @ w)
        hessian = (x * (p * (1 - p))[:, None]).T @ x + np.diag(ridge)
        step = np.linalg.solve(hessian, x.T @ (y - p) - ridge * w)
        w += step
        if np.abs(step).max() < 1e-4:
            break
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return _sigmoid(x @ w[:-1] + w[-1])


@dataclass(frozen=True)
class Chain:
    """``words``: sorted hashes of the words looked at. ``weights``: for each category one
    weight for each word, each earlier category and the constant."""

    categories: tuple[str, ...]
    words: np.ndarray
    weights: tuple[np.ndarray, ...]

    def probabilities(self, x: np.ndarray) -> np.ndarray:
        """One column for each category, from a 0/1 column for each word."""
        for w in self.weights:
            x = np.column_stack((x, predict(x, w)))
        return x[:, len(self.words) :]


def fit_chain(categories: tuple[str, ...], words: np.ndarray, x: np.ndarray, labels: np.ndarray, folds: np.ndarray) -> Chain:
    """``labels``: a 0/1 column for each category. ``folds``: the fold of each row."""
    weights = []
    for y in labels.T:
        weights.append(fit_logistic(x, y))
        unseen = np.zeros(len(x))
        for fold in np.unique(folds):
            out = folds == fold
            unseen[out] = predict(x[out], fit_logistic(x[~out], y[~out])) if (~out).any() else y.mean()
        x = np.column_stack((x, unseen))
    return Chain(categories, words, tuple(weights))


def words_and_stems(text: bytes | None) -> np.ndarray:
    """Distinct hashes of the words of a text and of their beginnings, which many forms of
    a word share."""
    return np.unique(np.concatenate([plain_words(text, first) for first in (None, *STEM_BYTES)]))


def presence(text: bytes | None, words: np.ndarray) -> np.ndarray:
    """Whether each of the sorted ``words`` is among the words and stems of the text."""
    found = np.zeros(len(words) + 1, bool)
    hashes = words_and_stems(text)
    at = np.searchsorted(words, hashes)
    found[at[words[np.minimum(at, len(words) - 1)] == hashes] if len(words) else []] = True
    return found[:-1]


def _distinct_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The words of each document, and its smallest runs of three words under different
    hashes: documents that share one are copies or versions of one text."""
    for batch in batches:
        words, versions = [], []
        for text in batch.column("text"):
            runs = runs_of(plain_words(text.as_py()), 3)
            versions.append([int(mix(runs * m).min()) >> 1 for m in MULTIPLIERS[:VERSIONS]] if len(runs) else [0] * VERSIONS)
            words.append(words_and_stems(text.as_py()).view(np.int64))
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(versions, pa.list_(pa.int64())), pa.array(words, pa.list_(pa.int64()))], ["doc_id", "versions", "words"])


def train(docs: DataFrame, labels: DataFrame, categories: dict[str, str], sample_rows: int = SAMPLE_ROWS) -> Chain:
    """A chain over ``categories``, in this order: each a SQL condition on the columns of
    ``labels`` (doc_id and any others) that is true, false, or null for unknown.

    Labelled documents are taken in the order of a hash of doc_id, ``sample_rows`` at
    most; of several versions of one text only one counts. Rows with an unknown category
    are left out. Without any labelled documents, all probabilities are 0.5."""
    names = tuple(categories)
    judged = labels.select("doc_id", *[F.expr(c).cast("int").alias(n) for n, c in categories.items()]).dropna()
    judged = judged.groupBy("doc_id").agg(*[F.max(n).alias(n) for n in names])
    sample = stored(judged.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample_rows))
    texts = rows_with(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id", sample.select("doc_id"))
    rows = texts.mapInArrow(_distinct_words, "doc_id long, versions array<long>, words array<long>")
    for k in range(VERSIONS):
        rows = rows.withColumn("version", F.get("versions", F.lit(k))).dropDuplicates(["version"])
    rows = stored(rows.drop("version", "versions").join(sample, "doc_id"))

    totals = rows.agg(F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(n), F.lit(0)).alias(n) for n in names]).first()
    counts = rows.select(F.explode("words").alias("word"), *names).groupBy("word").agg(F.count(F.lit(1)).alias("n"), *[F.sum(n).alias(n) for n in names]).where("n >= 3")
    chosen: set[int] = set()
    for name in names:
        rate = totals[name] / max(1, totals["n"])
        surplus = F.abs(F.col(name) - F.col("n") * rate) / F.sqrt(F.col("n") * max(rate * (1 - rate), 1e-9))
        chosen |= {r.word for r in counts.where(surplus > LEAST_SURPLUS).orderBy(surplus.desc(), "word").limit(WORDS_PER_CATEGORY).collect()}
    words = np.sort(np.array(sorted(chosen), np.int64).view(np.uint64))

    listed = F.array(*[F.lit(int(w)) for w in words.view(np.int64)]).cast("array<long>")
    kept = rows.orderBy(F.xxhash64("doc_id")).select(F.array_intersect("words", listed).alias("words"), *names).collect()
    x = np.zeros((len(kept), len(words)))
    for i, row in enumerate(kept):
        x[i, np.searchsorted(words, np.array(row.words, np.int64).view(np.uint64))] = 1
    y = np.array([[row[n] for n in names] for row in kept], float).reshape(len(kept), len(names))
    return fit_chain(names, words, x, y, np.arange(len(kept)) % FOLDS)


def scores(text: Column, chain: Chain) -> Column:
    """The probability of each category as a struct. A text that is null or empty counts as
    one without any of the words."""

    @F.pandas_udf(", ".join(f"`{c}` double" for c in chain.categories))
    def run(texts: pd.Series) -> pd.DataFrame:
        x = np.array([presence(t, chain.words) for t in texts], float).reshape(len(texts), len(chain.words))
        return pd.DataFrame(chain.probabilities(x), columns=list(chain.categories))

    return run(text.cast("binary"))
