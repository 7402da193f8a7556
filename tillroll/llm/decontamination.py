"""Training documents that contain benchmark items, also edited or paraphrased ones.

All runs of three words that a benchmark item has are its seeds, common ones too, since an
edited copy may have kept no others. A document that has one is aligned with the item by
the Smith-Waterman method, word by word: equal words add to the score, replaced, inserted
and left-out words take from it. So a copy with some words changed still scores close to
an exact one. Most documents share only common words with an item; these are left out
before the alignment by an upper bound of its score, which loses no match.

The benchmark is the stated query set: it goes to all tasks in blocks of bounded size,
each of which is matched with all documents.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored
from tillroll.llm.hashing import plain_words, runs_of

SEED_WORDS = 3
#: Alignment score for each word of the item from which on a document contains it.
MIN_SCORE = 0.4
#: Words of an item that a document must have in order. Of a shorter item it must have
#: ``MIN_SHARE``: shorter phrases of plain questions also stand in documents that have nothing
#: to do with them.
MIN_WORDS, MIN_SHARE = 8, 0.75
#: Bytes of benchmark text that tasks hold at a time, about.
BLOCK_BYTES = 4_000_000


def alignment(item: np.ndarray, text: np.ndarray) -> tuple[int, int, int]:
    """The best local alignment of two arrays of words: its score (1 for an equal word, -1
    for a replaced, inserted or missing one), and the first and the end word in ``text``."""
    steps = np.arange(len(text) + 1)
    above, start = np.zeros(len(text) + 1, int), steps.copy()
    best = (0, 0, 0)
    for word in item:
        value, origin = np.zeros(len(text) + 1, int), steps.copy()
        diagonal = above[:-1] + np.where(text == word, 1, -1)
        for candidate, source in ((diagonal, start[:-1]), (above[1:] - 1, start[1:])):
            better = candidate > value[1:]
            value[1:][better], origin[1:][better] = candidate[better], source[better]
        reach = np.maximum.accumulate(value + steps)
        source = np.maximum.accumulate(np.where(value + steps == reach, steps, 0))
        value, origin = reach - steps, origin[source]
        top = int(value.argmax())
        if value[top] > best[0]:
            best = int(value[top]), int(origin[top]), top
        above, start = value, origin
    return best


def common_words(item: np.ndarray, text: np.ndarray) -> int:
    """How many words two arrays have in common, in the same order."""
    counts = np.zeros(len(text) + 1, int)
    for word in item:
        counts[1:] = np.maximum(counts[1:], counts[:-1] + (text == word))
        counts = np.maximum.accumulate(counts)
    return int(counts[-1])


def least_words(length: int) -> int:
    """How many words of an item of ``length`` words a document must have in order."""
    return min(MIN_WORDS, math.ceil(MIN_SHARE * length))


def _windows(at: np.ndarray, length: int, end: int) -> Iterator[tuple[int, int]]:
    """Parts of a text around the seeds at ``at`` that a match of an item of ``length`` words
    can reach; parts that overlap are one."""
    reach = 2 * length
    cuts = np.flatnonzero(np.diff(at) > 2 * reach) + 1
    for group in np.split(at, cuts):
        yield max(0, int(group[0]) - reach), min(end, int(group[-1]) + reach + SEED_WORDS)


def highest_scores(same: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """What an alignment of each part of ``same`` can score at most. The parts begin at
    ``starts`` and tell which words have an equal one on the other side: each word between the
    first and the last aligned one adds 1 if it has, and takes 1 if not."""
    steps, sizes = np.where(same, 1, -1), np.diff(np.append(starts, len(same)))
    # Every part begins so far below the one before that the lowest sum starts anew.
    sums = np.cumsum(steps) - np.repeat(np.arange(len(starts)) * 3 * sizes.max(), sizes)
    return np.maximum.reduceat(sums - np.minimum.accumulate(sums - steps), starts)


def best_match(item: np.ndarray, text: np.ndarray, at: np.ndarray, min_score: float) -> tuple[float, int, int] | None:
    """Score for each word of ``item``, and the words of ``text`` from and to which the best
    alignment around the seeds at ``at`` reaches, if it scores ``min_score`` or more and has
    enough words of the item."""
    best, least = None, least_words(len(item))
    for start, end in _windows(at, len(item), len(text)):
        part = text[start:end]
        sides = (np.isin(item, part), np.isin(part, item))
        most = min(int(highest_scores(side, np.zeros(1, int))[0]) for side in sides) / len(item)
        if most >= min_score and (best is None or most > best[0]):
            score, a, b = alignment(item, part)
            better = score / len(item) >= min_score and (best is None or score / len(item) > best[0])
            # Words beside a replaced one may lie just outside of the alignment, as they add nothing.
            rest = max(0, len(item) - (b - a))
            if better and common_words(item, part[max(0, a - rest) : b + rest]) >= least:
                best = score / len(item), start + a, start + b
    return best


class Items(NamedTuple):
    """Benchmark items: their ids, the words of all, and where those of each start; and all
    their seeds in order, each with the place of an item that has it."""

    ids: list[int]
    words: np.ndarray
    starts: np.ndarray
    seeds: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, ids: list[int], words: list[np.ndarray]) -> Items:
        runs = [np.unique(runs_of(w, SEED_WORDS)) for w in words]
        seeds, owners = np.concatenate(runs), np.repeat(np.arange(len(runs)), [len(r) for r in runs])
        order = np.argsort(seeds, kind="stable")
        return cls(ids, np.concatenate(words), np.cumsum([0, *map(len, words)]), seeds[order], owners[order])


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The numbers from each start on, as many as its size."""
    return np.arange(sizes.sum()) + np.repeat(starts - np.cumsum(sizes) + sizes, sizes)


def matches_of(text: np.ndarray, items: Items, min_score: float) -> Iterator[tuple[int, float, int, int]]:
    """Id, score, first and end word for each item that the words of a text match."""
    runs, places = np.unique(runs_of(text, SEED_WORDS), return_inverse=True)
    first = np.searchsorted(items.seeds, runs)
    shared = np.flatnonzero(items.seeds[np.minimum(first, len(items.seeds) - 1)] == runs)
    if not len(shared):
        return
    sizes = np.searchsorted(items.seeds, runs[shared], "right") - first[shared]
    owners, seeds = items.owners[_ranges(first[shared], sizes)], np.repeat(shared, sizes)
    found = np.unique(owners)
    lengths = items.starts[found + 1] - items.starts[found]
    same = np.isin(items.words[_ranges(items.starts[found], lengths)], text)
    for k in found[highest_scores(same, np.cumsum(lengths) - lengths) / lengths >= min_score]:
        at = np.flatnonzero(np.isin(places, seeds[owners == k]))
        if match := best_match(items.words[items.starts[k] : items.starts[k + 1]], text, at, min_score):
            yield items.ids[k], *match


def _aligned(items: Items, min_score: float):
    """(doc_id, item_id, score, first_word, end_word) from documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                rows += [(doc_id, *match) for match in matches_of(plain_words(text.as_py()), items, min_score)]
            columns = list(zip(*rows)) or [()] * 5
            types = (pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], ["doc_id", "item_id", "score", "first_word", "end_word"])

    return run


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
    """``doc_id``, ``item_id``, ``score`` (1.0: word for word), ``first_word`` and ``end_word``
    (exclusive, in the document) for each document that contains an item of ``benchmark``
    (item_id, text).

    A match has at least ``MIN_WORDS`` words of the item, or three quarters of a shorter one, so
    items of six words or more are also found with a word replaced. Texts that
    are null or have no words match nothing. A benchmark id that is repeated is
    given once, with its best score; rows without an id are left out."""
    spark = docs.sparkSession
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", F.col("text").cast("binary").alias("text"))
    questions = benchmark.where("item_id IS NOT NULL AND text IS NOT NULL").select("item_id", F.col("text").cast("binary").alias("text")).distinct()
    size = questions.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = size // BLOCK_BYTES + 1
    result = spark.createDataFrame([], "doc_id long, item_id long, score double, first_word long, end_word long")
    for block in range(blocks):
        rows = questions.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()
        items = [(r.item_id, w) for r in rows if len(w := plain_words(bytes(r.text)))]
        if items:
            found = texts.mapInArrow(_aligned(Items.of(*map(list, zip(*items))), min_score), result.schema)
            result = result.unionByName(stored(found))
    best = F.max(F.struct("score", "first_word", "end_word")).alias("best")
    return result.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.score", "best.first_word", "best.end_word")
