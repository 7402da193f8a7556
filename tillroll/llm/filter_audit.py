"""What a set of document filters does together: which ones repeat each other's work, what each
removes alone, and how that changes with their order.

Every document gets a mask of the filters that it fails, whatever their order. One of them is
the filter for exact duplicates, which needs the whole corpus:

* texts are dealt to tasks by ranges of their beginnings. Where many texts begin alike, longer
  beginnings set the bounds, so that no range is much larger than the rest;
* each task puts its texts whole into a compressed trie, whose terminals hold the smallest id
  of their text; a document with a greater id is a duplicate;
* copies that meet in one task before that are settled there, so a text that fills a third of
  the corpus reaches its range a few times only.

Documents are then counted by part of the corpus and mask. All orders of the filters follow from
these counts, which are few.
"""

from __future__ import annotations

import itertools
import math
from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored

#: Bytes of text in one range, about, and texts drawn for each range to place its bounds.
RANGE_BYTES, DRAWN = 32 << 20, 8
#: Bytes by which beginnings are compared first, and by how much longer ones follow.
HEAD, LONGER = 64, 8
#: Bytes of text that a task holds to settle copies before the texts are dealt out.
HELD = 16 << 20


def _common(a: bytes, b: bytes) -> int:
    """Number of bytes that ``a`` and ``b`` begin with in common."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        if a[low:middle] == b[low:middle]:
            low = middle
        else:
            high = middle - 1
    return low


class Trie:
    """Byte strings by their common beginnings; ``lowest`` has the smallest id of each."""

    def __init__(self):
        self.edges: list[dict[int, tuple[bytes, int]]] = []
        self.lowest: list[int | None] = []
        self._node()

    def _node(self) -> int:
        self.edges.append({})
        self.lowest.append(None)
        return len(self.edges) - 1

    def add(self, text: bytes, doc_id: int) -> int:
        """The terminal of ``text``."""
        node = at = 0
        while at < len(text):
            label, child = self.edges[node].get(text[at], (b"", 0))
            if not label:
                label, child = text[at:], self._node()
                self.edges[node][text[at]] = label, child
            elif not text.startswith(label, at):
                cut = _common(label, text[at : at + len(label)])
                fork = self._node()
                self.edges[fork][label[cut]] = label[cut:], child
                label, child = label[:cut], fork
                self.edges[node][text[at]] = label, child
            node, at = child, at + len(label)
        known = self.lowest[node]
        self.lowest[node] = doc_id if known is None else min(known, doc_id)
        return node


def range_bounds(texts: DataFrame) -> list[bytes]:
    """Beginnings at which ranges of ``texts`` (text, binary) start, in order. They come from a
    sample of ``DRAWN`` texts for each range; a result never depends on them."""
    rows, size = texts.agg(F.count(F.lit(1)), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    ranges = math.ceil(size / RANGE_BYTES)
    if ranges < 2:
        return []
    rest = stored(texts.where("text IS NOT NULL").sample(min(1.0, DRAWN * ranges / rows), seed=1).distinct())
    heads: list[bytes] = []
    length = HEAD
    while True:
        found = rest.groupBy(F.substring("text", 1, length).alias("head")).agg(F.count(F.lit(1)).alias("n"), F.max(F.octet_length("text")).alias("longest")).collect()
        crowded = {bytes(r.head) for r in found if r.n > DRAWN and r.longest > length}
        heads += [bytes(r.head) for r in found if r.head not in crowded for _ in range(r.n)]
        if not crowded:
            return sorted(set(sorted(heads)[DRAWN::DRAWN]))
        same = texts.sparkSession.createDataFrame([(h,) for h in crowded], "head binary")
        rest = rest.join(F.broadcast(same), F.substring("text", 1, length) == F.col("head"), "left_semi")
        length *= LONGER


def _judged(filters: list[Callable[[bytes], bool]], duplicate: int, bounds: list[bytes]):
    """The mask of each document without the filter for duplicates, or with it if the same task
    has met a copy with a smaller id. Only the others keep their text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, held = Trie(), 0
        for batch in batches:
            ids, texts = batch.column("doc_id").to_pylist(), [t.as_py() or b"" for t in batch.column("text")]
            masks = [sum(fails(text) << bit for bit, fails in enumerate(filters) if fails) for text in texts]
            ranges = [bisect_right(bounds, text) for text in texts]
            for row in sorted((i for i, d in enumerate(ids) if d is not None), key=ids.__getitem__):
                if trie.lowest[trie.add(texts[row], ids[row])] < ids[row]:
                    masks[row] |= duplicate
                    ranges[row], texts[row] = row % (len(bounds) + 1), None
                else:
                    held += len(texts[row])
                if held > HELD:
                    trie, held = Trie(), 0
            texts = [None if d is None else t for d, t in zip(ids, texts)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("part"), pa.array(masks, pa.int32()), pa.array(ranges, pa.int32()), pa.array(texts, pa.binary())], ["doc_id", "part", "mask", "range", "text"])

    return run


def _without_copies(duplicate: int):
    """The masks of all documents of a range, once all its texts are in the trie."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trie, waiting = Trie(), []
        for batch in batches:
            ids = batch.column("doc_id").to_pylist()
            ends = [-1 if t is None else trie.add(t, i) for i, t in zip(ids, batch.column("text").to_pylist())]
            waiting.append((batch.select(["doc_id", "part", "mask"]), np.array(ends, np.int64)))
        for rows, ends in waiting:
            copies = [end >= 0 and trie.lowest[end] < i for i, end in zip(rows.column("doc_id").to_pylist(), ends.tolist())]
            masks = rows.column("mask").to_numpy() | np.array(copies, bool) * np.int32(duplicate)
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), rows.column("part"), pa.array(masks, pa.int32())], ["doc_id", "part", "mask"])

    return run


def failed_filters(docs: DataFrame, filters: dict[str, Callable[[bytes], bool] | None], part: str = "source") -> DataFrame:
    """For each row of ``docs`` (doc_id, text, and the column ``part``, an empty string if null):
    ``mask``, with a bit for each of ``filters`` that it fails, in their order.

    A filter is a function that tells whether a text (UTF-8, empty if null) fails, or None for
    the one that fails every text which a row with a smaller doc_id has too. A row without
    doc_id is no duplicate and makes none."""
    duplicate = sum(1 << bit for bit, fails in enumerate(filters.values()) if fails is None)
    rows = docs.select("doc_id", F.coalesce(F.col(part).cast("string"), F.lit("")).alias("part"), F.col("text").cast("binary").alias("text"))
    bounds = range_bounds(rows.select("text"))
    judged = rows.mapInArrow(_judged(list(filters.values()), duplicate, bounds), "doc_id long, part string, mask int, range int, text binary")
    return judged.repartitionById(len(bounds) + 1, F.col("range")).mapInArrow(_without_copies(duplicate), "doc_id long, part string, mask int")


COUNTS = ("kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def _orders(names: str):
    """Counts of each part for every order of the filters and every step."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        masks = np.arange(1 << len(names))
        steps = [(order, step) for order in itertools.permutations(range(len(names))) for step in range(len(names))]
        own = np.array([1 << order[step] for order, step in steps])
        before = np.array([sum(1 << f for f in order[:step]) for order, step in steps])
        fails, gone = (masks & own[:, None]) > 0, (masks & before[:, None]) > 0
        columns = {"filter_order": ["".join(names[f] for f in order) for order, _ in steps], "step": pa.array([step + 1 for _, step in steps], pa.int32())}
        for batch in batches:
            for part in batch.to_pylist():
                rows, good, toxic = np.zeros((3, len(masks)), np.int64)
                for m in part["masks"]:
                    rows[m["mask"]], good[m["mask"]], toxic[m["mask"]] = m["rows"], m["good"], m["toxic"]
                removed = (fails & ~gone) @ rows
                totals = {f: removed[own == f].sum() for f in set(own.tolist())}
                counts = [~(fails | gone) @ rows, removed, (fails & gone) @ rows, rows[own], (fails & ~gone) @ good, (fails & ~gone) @ toxic, np.array([totals[f] for f in own.tolist()])]
                yield pa.RecordBatch.from_pydict({"part": [part["part"]] * len(steps)} | columns | dict(zip(COUNTS, counts)))

    return run


def audit(masks: DataFrame, labels: DataFrame, names: str) -> DataFrame:
    """For each part, order of the filters (named by one letter each in ``names``, as in the bits
    of ``mask``) and step: documents ``kept`` after it, ``removed`` by it, ``redundant`` (it fails
    them, but an earlier one has removed them), ``unique_fails`` (no other filter fails them),
    ``good_lost`` and ``toxic_lost`` (removed ones that ``labels`` calls good or toxic), and
    ``shapley`` (what the filter removes, summed over all orders). All orders of n filters are n!,
    so this is for a handful. A document with repeated labels is good or toxic if one says so."""
    masks = stored(masks)
    judged = labels.groupBy("doc_id").agg(F.max(F.expr("int(quality <=> 1)")).alias("good"), F.max(F.expr("int(toxic <=> 1)")).alias("toxic"))
    labelled = masks.join(judged, "doc_id").groupBy("part", "mask").agg(F.lit(0).alias("rows"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic"))
    counts = masks.groupBy("part", "mask").agg(F.count(F.lit(1)).alias("rows"), F.lit(0).alias("good"), F.lit(0).alias("toxic")).unionByName(labelled)
    counts = counts.groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in ("rows", "good", "toxic")])
    parts = counts.groupBy("part").agg(F.collect_list(F.struct("mask", "rows", "good", "toxic")).alias("masks"))
    return parts.mapInArrow(_orders(names), "part string, filter_order string, step int, " + ", ".join(f"{c} long" for c in COUNTS))
