"""Language identification by a recurrent network over bytes.

A small bidirectional gated recurrent network (GRU) reads each word byte by byte, in both
directions, and gives every position a probability for each language. The mean over all
positions of a document is its result. As each word is read on its own, a task reads a
word once however often it occurs.

The network is trained in numpy by backpropagation through time, on a bounded number of
documents for each language; every document is judged on its whole text.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import rows_with, stored

UNKNOWN = "und"
#: Documents that training uses for each language, and words of each of them, at most.
DOCUMENTS, WORDS = 250, 200
HIDDEN, STEPS, BATCH, RATE = 16, 1200, 256, 0.01
#: Longer words are read in pieces of this many bytes.
PIECE = 24
#: Words that a task remembers, and bytes of text that it splits at a time.
REMEMBERED, SLICE = 200_000, 2_000_000

_LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or 97 <= c <= 122 else 32 for c in range(256))


def words_of(text: str) -> list[bytes]:
    """Words in pieces of at most ``PIECE`` bytes, with A-Z in lower case, without digits and
    punctuation."""
    words = text.encode("utf-8", "replace").translate(_LETTERS).split()
    if max(map(len, words), default=0) <= PIECE:
        return words
    return [w[k : k + PIECE] for w in words for k in range(0, len(w), PIECE)]


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def _read(x: np.ndarray, table: np.ndarray, inner: np.ndarray) -> tuple[np.ndarray, list]:
    """States after each byte of ``x`` (bytes by words), and what the way back needs. ``table``
    has the inputs of the update gate, the reset gate and the candidate for each byte."""
    n = inner.shape[0]
    h = np.zeros((x.shape[1], n), np.float32)
    states, steps = np.empty((*x.shape, n), np.float32), []
    for t, column in enumerate(x):
        given, own = table[column], h @ inner
        gates = _sigmoid(given[:, : 2 * n] + own[:, : 2 * n])
        update, reset = gates[:, :n], gates[:, n:]
        new = np.tanh(given[:, 2 * n :] + reset * own[:, 2 * n :])
        steps.append((h, update, reset, new, own[:, 2 * n :]))
        h = states[t] = new + update * (h - new)
    return states, steps


def _read_back(x: np.ndarray, inner: np.ndarray, steps: list, slopes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Gradients of ``table`` and ``inner`` from those of the states, last byte first."""
    n = inner.shape[0]
    d_table, d_inner = np.zeros((256, 3 * n), np.float32), np.zeros_like(inner)
    d_h = np.zeros((x.shape[1], n), np.float32)
    for t in range(len(x) - 1, -1, -1):
        h, update, reset, new, own = steps[t]
        d_h = d_h + slopes[t]
        d_new = d_h * (1 - update) * (1 - new * new)
        d_update = d_h * (h - new) * update * (1 - update)
        d_reset = d_new * own * reset * (1 - reset)
        given = np.concatenate((d_update, d_reset, d_new), axis=1)
        inside = np.concatenate((d_update, d_reset, d_new * reset), axis=1)
        np.add.at(d_table, x[t], given)
        d_inner += h.T @ inside
        d_h = d_h * update + inside @ inner.T
    return d_table, d_inner


@dataclass
class Network:
    """``weights``: byte table and inner weights forward, the same backward, output weights
    and constants."""

    languages: list[str]
    weights: list[np.ndarray]

    @classmethod
    def new(cls, languages: list[str], rng: np.random.Generator) -> Network:
        shapes = [(256, 3 * HIDDEN), (HIDDEN, 3 * HIDDEN)] * 2 + [(2 * HIDDEN, len(languages)), (1, len(languages))]
        return cls(languages, [(rng.normal(0, 0.3, s)).astype(np.float32) for s in shapes])

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray, list, list]:
        """The probability of each language at each byte of ``x`` (bytes by words)."""
        ahead, steps = _read(x, *self.weights[:2])
        behind, back_steps = _read(x[::-1], *self.weights[2:4])
        states = np.concatenate((ahead, behind[::-1]), axis=2)
        scores = states @ self.weights[4] + self.weights[5]
        p = np.exp(scores - scores.max(axis=2, keepdims=True))
        return p / p.sum(axis=2, keepdims=True), states, steps, back_steps

    def gradients(self, x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        """Of the mean cross-entropy over all positions, where ``y`` are the words' languages."""
        p, states, steps, back_steps = self.forward(x)
        p[:, np.arange(len(y)), y] -= 1
        p /= x.size
        slopes = p @ self.weights[4].T
        ahead = _read_back(x, self.weights[1], steps, slopes[:, :, :HIDDEN])
        behind = _read_back(x[::-1], self.weights[3], back_steps, slopes[::-1, :, HIDDEN:])
        return [*ahead, *behind, np.einsum("tbh,tbl->hl", states, p), p.sum(axis=(0, 1))[None]]

    def judge(self, words: list[bytes]) -> np.ndarray:
        """The sums of the probabilities over the bytes of each word."""
        out = np.zeros((len(words), len(self.languages)), np.float32)
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):
            same = np.flatnonzero(sizes == size)
            x = np.frombuffer(b"".join(words[k] for k in same), np.uint8).reshape(-1, size)
            for k in range(0, len(x), 4096):
                out[same[k : k + 4096]] = self.forward(np.ascontiguousarray(x[k : k + 4096].T))[0].sum(axis=0)
        return out


def drawn_words(text: str) -> list[bytes]:
    """The words of a text, or ``WORDS`` drawn from all of it if it has more."""
    words = words_of(text)
    if len(words) <= WORDS:
        return words
    rng = np.random.default_rng(zlib.crc32(b" ".join(words)))
    return [words[k] for k in rng.integers(0, len(words), WORDS)]


def fit(texts: list[list[bytes]], languages: list[str], seed: int = 1) -> Network:
    """A network trained on the words of labelled texts with the Adam method."""
    rng = np.random.default_rng(seed)
    names = sorted(set(languages))
    network = Network.new(names, rng)
    by_size: dict[int, list[tuple[bytes, int]]] = {}
    for words, language in zip(texts, languages):
        for word in words:
            by_size.setdefault(len(word), []).append((word, names.index(language)))
    if not by_size:
        return network
    sizes = sorted(by_size)
    chance = np.array([len(by_size[s]) * s for s in sizes], float)
    mean, square = [np.zeros_like(w) for w in network.weights], [np.zeros_like(w) for w in network.weights]
    for step in range(1, STEPS + 1):
        words = by_size[rng.choice(sizes, p=chance / chance.sum())]
        chosen = [words[k] for k in rng.integers(0, len(words), BATCH)]
        x = np.frombuffer(b"".join(w for w, _ in chosen), np.uint8).reshape(BATCH, -1).T
        rate = RATE * (1 - step / (STEPS + 1))
        for w, m, s, g in zip(network.weights, mean, square, network.gradients(x, np.array([y for _, y in chosen]))):
            m += 0.1 * (g - m)
            s += 0.001 * (g * g - s)
            w -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return network


def train(docs: DataFrame) -> Network:
    """A network from ``docs`` (doc_id, text, lang). Rows without text, lang or id are left out;
    of each language the first ``DOCUMENTS`` by a hash of the id are used."""

    @F.pandas_udf("array<binary>")
    def drawn(texts: pd.Series) -> pd.Series:
        return texts.map(drawn_words)

    known = docs.where("text IS NOT NULL AND lang IS NOT NULL AND doc_id IS NOT NULL")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    chosen = stored(known.select("doc_id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= DOCUMENTS).select("doc_id").distinct())
    rows = sorted(rows_with(known, "doc_id", chosen).select("doc_id", "lang", drawn("text").alias("words")).collect())
    return fit([[bytes(w) for w in r.words] for r in rows], [r.lang for r in rows])


@dataclass
class _Reader:
    """Judges texts, and remembers the words that it has met."""

    network: Network
    places: dict[bytes, int] = field(default_factory=dict)
    sums: np.ndarray | None = None

    def __call__(self, texts: list[str]) -> np.ndarray:
        """The mean probability of each language over the positions of each text."""
        split = [words_of(t) for t in texts]
        if len(self.places) > REMEMBERED:
            self.places, self.sums = {}, None
        new = list({w for words in split for w in words if w not in self.places})
        self.places.update(zip(new, range(len(self.places), len(self.places) + len(new))))
        judged = self.network.judge(new)
        self.sums = judged if self.sums is None else np.concatenate((self.sums, judged))
        totals = np.array([self.sums[[self.places[w] for w in words]].sum(axis=0, dtype=float) if words else np.zeros(len(self.network.languages)) for words in split])
        return totals / np.maximum(totals.sum(axis=1, keepdims=True), 1e-9)


def _slices(texts: list[str | None]) -> Iterator[tuple[int, list[str]]]:
    start, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text or "")
        if size > SLICE or k == len(texts) - 1:
            yield start, [t or "" for t in texts[start : k + 1]]
            start, size = k + 1, 0


def predicted(text: Column, network: Network) -> Column:
    """``lang`` and ``score`` (its probability) of a text as a struct; ``und`` and 0 if the text is
    null or has no letter, or if training had no language."""

    @F.pandas_udf("lang string, score double")
    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        reader = _Reader(network)
        for batch in batches:
            texts = list(batch)
            names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
            for start, some in _slices(texts if network.languages else []):
                for k, p in enumerate(reader(some), start):
                    if any(map(str.isalpha, texts[k] or "")):
                        names[k], scores[k] = network.languages[int(p.argmax())], min(1.0, float(p.max()))
            yield pd.DataFrame({"lang": names, "score": scores})

    return run(text)
