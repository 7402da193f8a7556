"""Removal of long passages that occur more than once, in one document or several.

Every string of 200 bytes that starts at two or more places is found exactly, by bucket-
pointer refinement of all suffixes: the first bytes put a suffix in a bucket, and buckets are
refined by the bucket identifiers at later offsets, so that identifiers of 64 bytes come
from those of 32, and so on. Identifiers are hashes of contents, so all tasks agree on them
without sorting all suffixes together.

Most suffixes are settled early. Each 200-byte string is filed under the smallest 64-byte
identifier in it, which equal strings share. One row stands for a run of neighbouring strings
with the same one:

1. an identifier that one run only has is unique, and so are all its strings, since a run
   that holds equal strings (in periodic text) is cut in two;
2. runs with the same contents are repeated as a whole;
3. only where runs with one identifier differ are their strings compared one by one, dealt
   out by identifier, and those of very frequent ones over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import row_key, rows_without, small_side, stored
from tillroll.llm.hashing import MULTIPLIERS, byte_values, mix

LENGTH, GRAM = 200, 64
#: Strings that one row stands for at most: all that hold one identifier at one place. They
#: are fewer than ``LENGTH``, so the first and the last of them cover all their bytes.
RUN = LENGTH - GRAM + 1
#: Long texts are read in parts of this many strings.
PART = 1 << 20
#: Runs of one identifier that one task compares, and strings that it holds, about.
RUNS_PER_TASK, STRINGS_PER_TASK = 5_000, 1_000_000
#: An identifier takes few bytes, so more of them can be broadcast than of other rows.
BROADCAST_GRAMS = 2_000_000


def _joined(ids: np.ndarray, step: int) -> np.ndarray:
    """Identifiers of longer strings from those of their beginning and of their end."""
    return mix(ids[:-step] * MULTIPLIERS[0] + ids[step:])


def identifiers(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """For each start of a string of ``LENGTH`` bytes in ``text``: the smallest identifier of
    ``GRAM`` bytes in it, and its own."""
    ids, size = byte_values(text), 1
    while size < GRAM:
        ids, size = _joined(ids, size), 2 * size
    least, reach, width = ids, 1, LENGTH - GRAM + 1
    while 2 * reach <= width:
        least, reach = np.minimum(least[:-reach], least[reach:]), 2 * reach
    if reach < width:
        least = np.minimum(least[: reach - width], least[width - reach :])
    while 2 * size <= LENGTH:
        ids, size = _joined(ids, size), 2 * size
    return least, _joined(ids, LENGTH - size) if size < LENGTH else ids


def _with_equal_strings(own: np.ndarray, first: np.ndarray, count: np.ndarray) -> np.ndarray:
    """The runs that hold a string more than once."""
    ordered = np.sort(own)
    if not (ordered[1:] == ordered[:-1]).any():
        return np.zeros(0, int)
    order = np.argsort(own, kind="stable")
    row = np.repeat(np.arange(len(first)), count)[order]
    return np.unique(row[1:][(own[order[1:]] == own[order[:-1]]) & (row[1:] == row[:-1])])


def runs(text: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Runs of strings with the same smallest identifier, part by part: that identifier, one of
    the contents, the first string, and the number of strings. A run with equal strings is
    given as two, so that its identifier doesn't pass for unique."""
    for begin in range(0, len(text) - LENGTH + 1, PART):
        grams, own = identifiers(text[begin : begin + PART + LENGTH - 1])
        change = np.flatnonzero(np.concatenate(([True], grams[1:] != grams[:-1])))
        sizes = np.diff(np.append(change, len(grams)))
        pieces = -(-sizes // RUN)
        first = np.repeat(change, pieces) + RUN * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
        count = np.diff(np.append(first, len(grams)))
        cut = _with_equal_strings(own, first, count)
        first = np.insert(first, cut + 1, first[cut] + count[cut] // 2)
        count = np.diff(np.append(first, len(grams)))
        contents = mix(own[first] * MULTIPLIERS[1] + own[first + count - 1] * MULTIPLIERS[2] + count.astype(np.uint64))
        yield grams[first], contents, first + begin, count


def _runs_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    types = (pa.int64(), pa.int64(), pa.int32(), pa.int32())
    for batch in batches:
        for key, text in zip(batch.column("key").to_pylist(), batch.column("text")):
            for part in runs(text.as_py() or b""):
                columns = [pa.array([c.view(np.int64)], pa.list_(t)) for c, t in zip(part, types[:2])] + [pa.array([c.astype(np.int32)], pa.list_(t)) for c, t in zip(part[2:], types[2:])]
                yield pa.RecordBatch.from_arrays([pa.array([key], pa.int64()), *columns], ["key", "gram", "contents", "first", "n"])


def _strings_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The identifiers of all strings of the chosen runs of each text, in shares."""
    for batch in batches:
        for text, chosen in zip(batch.column("text"), batch.column("chosen").to_pylist()):
            text, rows, begin, part = text.as_py(), [], 0, np.zeros(0, np.uint64)
            for run in sorted(chosen, key=lambda r: r["first"]):
                if run["first"] + run["n"] > begin + len(part):
                    begin = run["first"]
                    part = identifiers(text[begin : begin + PART + RUN + LENGTH])[1]
                own = part[run["first"] - begin : run["first"] - begin + run["n"]]
                share = own % np.uint64(run["shares"])
                for s in range(run["shares"]):
                    at = np.flatnonzero(share == s)
                    if len(at):
                        rows.append((run["gram"], run["contents"], s, own[at].tobytes(), at.astype(np.int16).tobytes()))
            if rows:
                types = (pa.int64(), pa.int64(), pa.int32(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], ["gram", "contents", "share", "strings", "places"])


def _repeated_strings(rows: pa.Table) -> pa.Table:
    """The stretches of each run, the strings of which another run has too."""
    strings = np.concatenate([np.frombuffer(s.as_buffer(), np.uint64) for s in rows["strings"]])
    places = np.concatenate([np.frombuffer(p.as_buffer(), np.int16) for p in rows["places"]]).astype(np.int64)
    row = np.repeat(np.arange(len(rows)), [len(s.as_buffer()) // 8 for s in rows["strings"]])
    order = np.argsort(strings, kind="stable")
    equal = strings[order][1:] == strings[order][:-1]
    repeated = np.zeros(len(strings), bool)
    repeated[order[1:][equal]] = repeated[order[:-1][equal]] = True
    row, places = row[repeated], places[repeated]
    starts = np.concatenate(([True], (row[1:] != row[:-1]) | (places[1:] != places[:-1] + 1))) if len(row) else np.zeros(0, bool)
    ends = np.append(starts[1:], True) if len(row) else starts
    kept = pa.array(row[starts])
    return pa.table({"gram": rows["gram"].take(kept), "contents": rows["contents"].take(kept), "start": pa.array(places[starts], pa.int32()), "end": pa.array(places[ends] + 1, pa.int32())})


def _passages_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Maximal runs (start, end) of the bytes that the repeated strings of each text cover."""
    for batch in batches:
        lists = batch.column("strings")
        ends = lists.offsets.to_numpy() - lists.offsets[0].as_py()
        first, after = (lists.flatten().field(name).to_numpy().astype(np.int64) for name in ("start", "end"))
        row = np.repeat(np.arange(len(lists)), np.diff(ends))
        # Texts follow each other in one long line, so that the passages of all are found at once.
        room = after.max(initial=0) + LENGTH
        order = np.argsort(first + row * room, kind="stable")
        row, start = row[order], (first + row * room)[order]
        reach = np.maximum.accumulate((after + LENGTH - 1)[order] + row * room)
        opens = np.flatnonzero(np.concatenate(([True], start[1:] > reach[:-1]))) if len(start) else np.zeros(0, int)
        closes = np.append(opens[1:], len(start))[: len(opens)] - 1
        owner = row[opens]
        spans = pa.StructArray.from_arrays([pa.array(start[opens] - owner * room, pa.int32()), pa.array(reach[closes] - owner * room, pa.int32())], ["start", "end"])
        offsets = np.searchsorted(owner, np.arange(len(lists) + 1))
        yield pa.RecordBatch.from_arrays([batch.column("key"), pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans)], ["key", "passages"])


def repeated_passages(docs: DataFrame) -> DataFrame:
    """``key`` (as ``row_key`` gives it) and ``passages`` for the rows of ``docs`` (doc_id, text)
    that have repeated strings: the maximal runs (start, end) of bytes that these cover. Most strings
    overlap, so there are far fewer passages than stretches of strings."""
    rows = docs.where("text IS NOT NULL").select(row_key().alias("key"), F.col("text").cast("binary").alias("text"))
    rows = rows.where(F.length("text") >= LENGTH)
    texts = stored(rows.select("key", F.length("text").alias("size"), F.xxhash64("text").alias("a"), F.hash("text").alias("b")))
    copies = texts.groupBy("size", "a", "b").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("one")).where("copies > 1")
    copied = stored(texts.join(copies, ["size", "a", "b"]).select("key", "one", "size").distinct())
    distinct = rows_without(rows, "key", stored(copied.where("key != one").select("key")))

    found = stored(distinct.mapInArrow(_runs_of, "key long, gram array<long>, contents array<long>, first array<int>, n array<int>"))
    grams = stored(found.select(F.explode("gram").alias("gram")).groupBy("gram").agg(F.count(F.lit(1)).alias("runs")).where("runs > 1").select("gram"))
    each = found.select("key", F.inline(F.arrays_zip("gram", "contents", "first", "n")))
    hits = stored(each.join(small_side(grams, BROADCAST_GRAMS), "gram"))

    contents = hits.groupBy("gram", "contents").agg(F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "first", "n")).alias("run"))
    kinds = contents.groupBy("gram").agg(F.count(F.lit(1)).alias("kinds"))
    contents = stored(contents.join(kinds, "gram"))
    whole = hits.join(contents.where("times > 1").select("gram", "contents"), ["gram", "contents"]).select("key", F.col("first").alias("start"), (F.col("first") + F.col("n")).alias("end"))

    mixed = contents.where("kinds > 1").select("run.*", "gram", "contents", F.ceil(F.col("kinds") / RUNS_PER_TASK).cast("int").alias("shares"))
    tasks = (mixed.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]) // STRINGS_PER_TASK + 1
    chosen = stored(mixed.groupBy("key").agg(F.collect_list(F.struct("first", "n", "gram", "contents", "shares")).alias("chosen")))
    strings = distinct.join(small_side(chosen, lists="chosen"), "key").select("text", "chosen").mapInArrow(_strings_of, "gram long, contents long, share int, strings binary, places binary")
    dealt = strings.withColumn("task", F.pmod(F.xxhash64("gram", "share"), F.lit(tasks)))
    partly = stored(dealt.groupBy("task").applyInArrow(_repeated_strings, "gram long, contents long, start int, end int"))
    once = hits.join(contents.where("times = 1").select("gram", "contents"), ["gram", "contents"])
    parts = once.join(partly, ["gram", "contents"]).select("key", (F.col("first") + F.col("start")).alias("start"), (F.col("first") + F.col("end")).alias("end"))

    copies = copied.select("key", F.lit(0).alias("start"), (F.col("size") - (LENGTH - 1)).alias("end"))
    spans = copies.unionByName(whole).unionByName(parts)
    strings = spans.groupBy("key").agg(F.collect_list(F.struct("start", "end")).alias("strings"))
    return strings.mapInArrow(_passages_of, "key long, passages array<struct<start:int,end:int>>")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (the bytes that stay) for each
    row of ``docs`` (doc_id, text).

    A byte goes if a string of 200 bytes that covers it also starts anywhere else, in the same
    document included; nothing is judged on what is left after a removal. So all copies of a
    passage go, also the first. A null text counts as empty. Removal can cut a character in
    two, therefore ``kept`` is binary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, spans, kept = [], [], []
            for text, passages in zip(batch.column("text"), batch.column("passages").to_pylist()):
                text, gone = text.as_py(), passages or []
                edges = [0, *(edge for p in gone for edge in (p["start"], p["end"])), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
                removed.append(len(text) - len(kept[-1]))
                spans.append(len(gone))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array([len(k) + r for k, r in zip(kept, removed)], pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    found = small_side(stored(repeated_passages(docs)), lists="passages")
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), row_key().alias("key"))
    return rows.join(found, "key", "left").select("doc_id", "text", "passages").mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
