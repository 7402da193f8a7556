"""Near-duplicate documents by one-permutation MinHash.

A document is its set of distinct word shingles. One pass hashes each set into bins
(one permutation, the smallest hash of each bin), fills empty bins by optimal
densification, and cuts the bins into bands. Documents that agree on a band share a
bucket.

* Documents with equal sets (by a 64-bit digest) are one node from the start, so copies
  cost nothing later.
* A bucket proposes a star: its first document against each other member, never all
  pairs. Links are confirmed on the full sets.
* A failed comparison with one hub must hide no link. A bucket that holds several
  components afterwards is settled in one task if it is small. Larger ones, such as those
  of short documents around one very common line, are dealt out anew by rare shingles: two
  sets at 75% similarity always share one of the rarest quarter (plus one) of each. What is
  still large then gets further hubs, twice as many each time, until it is small enough. So
  no bucket loses a link, whatever its size.

With the default 30 bands of 5 bins, a pair at 75% similarity shares a bucket with a
probability of 0.9997, one at 80% of 0.99999.
"""

from __future__ import annotations

import functools
import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.frames import row_key, rows_with, rows_without, stored, written
from tillroll.llm.hashing import MULTIPLIERS, mix, shingle_set

BANDS, BINS_PER_BAND = 30, 5
#: Members of one hub that one task compares at most, about.
STAR_SLICE = 500
#: A bucket of at most this many members can be settled in one task.
GROUP_ROWS = 2000
#: ... if their sets have at most this many shingles in all (8 bytes each).
GROUP_SHINGLES = 4_000_000
#: Counters by which rare shingles are told from frequent ones. Shingles that share a counter
#: count as more frequent than they are, which costs time only.
COUNTERS = 1 << 20


@functools.cache
def _probes(bins: int) -> np.ndarray:
    """For each bin, the bins to borrow from if it is empty, in random order."""
    return np.random.Generator(np.random.PCG64(7)).integers(0, bins, (bins, 1024))


def signature(hashes: np.ndarray, bins: int) -> np.ndarray:
    """The smallest hash in each of ``bins`` equal ranges of a sorted, non-empty set. An
    empty bin takes the value of the first filled bin of its own random sequence."""
    edges = np.arange(bins, dtype=np.uint64) * np.uint64(2**64 // bins)
    first = np.searchsorted(hashes, edges)
    filled = first < np.append(first[1:], len(hashes))
    out = hashes[np.minimum(first, len(hashes) - 1)]
    empty = np.flatnonzero(~filled)
    probes = _probes(bins)
    for t in range(0, probes.shape[1], 32):
        if not len(empty):
            return out
        donors = probes[empty, t : t + 32]
        usable = filled[donors]
        found = usable.any(axis=1)
        out[empty[found]] = out[donors[found, usable[found].argmax(axis=1)]]
        empty = empty[~found]
    out[empty] = hashes[0]
    return out


def band_keys(hashes: np.ndarray, bands: int, per_band: int) -> np.ndarray:
    cut = signature(hashes, bands * per_band).reshape(bands, per_band)
    return mix((cut * MULTIPLIERS[:per_band]).sum(axis=1, dtype=np.uint64) + np.arange(bands, dtype=np.uint64))


def _digest(hashes: np.ndarray) -> int:
    return int(mix(hashes).sum(dtype=np.uint64).astype(np.int64))


def _sketches(width: int, bands: int, per_band: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, keys, ends = [], [], [], [0]
            for text in batch.column("text"):
                hashes = shingle_set(text.as_py(), width)
                sizes.append(len(hashes))
                digests.append(_digest(hashes))
                if len(hashes):
                    keys.append(band_keys(hashes, bands, per_band).view(np.int64))
                ends.append(ends[-1] + bands * bool(len(hashes)))
            values = np.concatenate(keys) if keys else np.zeros(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("row_key"), pa.array(sizes, pa.int64()), pa.array(digests, pa.int64()), lists], ["doc_id", "row_key", "n_shingles", "digest", "bands"])

    return run


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingle_set(text.as_py(), width) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([pa.array(map(_digest, sets), pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())], ["node", "hashes"])

    return run


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    both = np.sort(np.concatenate((x, y)), kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return 100 * common >= percent * (len(both) - common)


def _confirm(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = zip(batch.column("x"), batch.column("y"))
            near = [_alike(*(np.frombuffer(h.as_buffer(), np.uint64) for h in pair), percent) for pair in sets]
            yield batch.select(["node", "hub"]).filter(pa.array(near, pa.bool_()))

    return run


def _links(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs (node, hub) whose sets are alike. A hub's set is repeated for every slice
    of its members, so that a hub of very many members spans many tasks."""
    slices = pairs.groupBy("hub").agg(F.ceil(F.count(F.lit(1)) / F.lit(STAR_SLICE)).cast("int").alias("slices"))
    sliced = pairs.join(slices, "hub").withColumn("slice", F.pmod(F.xxhash64("node"), F.col("slices")).cast("int"))
    hubs = sets.join(slices, sets.node == slices.hub).select("hub", F.col("hashes").alias("y"), F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"))
    both = sliced.join(sets.withColumnRenamed("hashes", "x"), "node").join(hubs, ["hub", "slice"]).select("node", "hub", "x", "y")
    return both.mapInArrow(_confirm(percent), pairs.select("node", "hub").schema)


def _stars(members: DataFrame, hubs_per_bucket: int) -> tuple[DataFrame, DataFrame]:
    """(band, node, root) as distinct pairs of a node and a hub of another component, and
    the hubs of each bucket."""
    share = F.pmod(F.xxhash64("node"), F.lit(hubs_per_bucket))
    hubs = members.groupBy("band", share.alias("share")).agg(F.min_by("node", "first_id").alias("hub"), F.min_by("root", "first_id").alias("hub_root"))
    pairs = members.join(hubs, "band").where("root != hub_root").select(F.greatest("node", "hub").alias("node"), F.least("node", "hub").alias("hub")).distinct()
    return pairs, hubs


def _shared_rare_shingles(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The same nodes in buckets of those that share a rare shingle, which all pairs at
    ``percent`` similarity do."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for hashes in batch.column("hashes"):
                np.add.at(found, np.frombuffer(hashes.as_buffer(), np.uint64) % np.uint64(COUNTERS), 1)
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(found[used])], ["counter", "n"])

    nodes = stored(members.select("node", "first_id", "size", "root").distinct().join(sets, "node"))
    counted = nodes.select("hashes").mapInArrow(count, "counter long, n long").groupBy("counter").agg(F.sum("n").alias("n")).toPandas()
    frequency = np.zeros(COUNTERS, np.int64)
    frequency[counted["counter"]] = counted["n"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                hashes = np.frombuffer(row.pop("hashes"), np.uint64)
                often = frequency[hashes % np.uint64(COUNTERS)]
                rare = np.lexsort((hashes, often))[: len(hashes) - -(-percent * len(hashes) // 100) + 1]
                keys = hashes[rare[often[rare] > 1]].view(np.int64)
                yield pa.RecordBatch.from_pydict({"band": keys} | {k: np.full(len(keys), v) for k, v in row.items()})

    return nodes.select("node", "first_id", "size", "root", "hashes").mapInArrow(run, "band long, node long, first_id long, size long, root long")


def _still_apart(members: DataFrame, hubs: DataFrame, roots: DataFrame) -> DataFrame:
    """The members that have not been hubs of buckets that hold several components, with
    these (``root``) and the number of ``members``. Of buckets with the same members, one."""
    rest = members.drop("root", "members", "shingles").join(hubs.select("band", F.col("hub").alias("node")), ["band", "node"], "left_anti")
    rest = stored(rest.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    buckets = rest.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high"), F.count(F.lit(1)).alias("members"), F.sum("size").alias("shingles"), F.bit_xor(F.xxhash64("node")).alias("who")).where("low != high")
    buckets = buckets.groupBy("members", "shingles", "who").agg(F.min("band").alias("band"))
    return written(rest.join(buckets.drop("who"), "band"))


def _links_within(members: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between the components of each bucket. Every bucket goes to one task, which
    compares members of different components only, until they are one."""

    def run(bucket: pa.Table) -> pa.Table:
        nodes, roots = bucket["node"].to_pylist(), bucket["root"].to_pylist()
        hashes = [np.frombuffer(h.as_buffer(), np.uint64) for h in bucket["hashes"]]
        component = {r: r for r in roots}
        found = []
        for i, j in itertools.combinations(range(len(nodes)), 2):
            a, b = component[roots[i]], component[roots[j]]
            if a != b and _alike(hashes[i], hashes[j], percent):
                found.append((nodes[i], nodes[j]))
                component = {r: a if c == b else c for r, c in component.items()}
        columns = list(zip(*found)) or [(), ()]
        return pa.table({"node": pa.array(columns[0], pa.int64()), "hub": pa.array(columns[1], pa.int64())})

    return members.join(sets, "node").groupBy("band").applyInArrow(run, "node long, hub long")


def near_duplicates(docs: DataFrame, percent: int = 75, width: int = 5, bands: int = BANDS, per_band: int = BINS_PER_BAND, group_rows: int = GROUP_ROWS) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest doc_id that links lead to, itself included), ``kept`` (whether that is its
    own) and ``row_key`` (tells rows apart that share an id).

    Two documents are linked if their shingle sets have a similarity of ``percent`` or
    more. A text that is null or has no words has an empty set and no links. A row without
    doc_id is in no component and is kept. Rows that share an id are judged one by one."""
    spark = docs.sparkSession
    sketches = stored(docs.select("doc_id", F.col("text").cast("binary").alias("text"), row_key().alias("row_key")).mapInArrow(_sketches(width, bands, per_band), "doc_id long, row_key long, n_shingles long, digest long, bands array<long>"))
    named = sketches.where("n_shingles > 0 AND doc_id IS NOT NULL")
    firsts = named.groupBy(F.col("digest").alias("node")).agg(F.min("doc_id").alias("first_id"), F.any_value("n_shingles").alias("size"), F.any_value("bands").alias("bands"))

    placed = firsts.select("node", "first_id", "size", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("band")
    members = stored(placed.join(shared, "band").withColumn("root", F.col("node")))

    wanted = stored(members.select(F.col("first_id").alias("doc_id")).distinct())
    texts = rows_with(docs.select("doc_id", F.col("text").cast("binary").alias("text")), "doc_id", wanted)
    sets = stored(texts.mapInArrow(_sets(width), "node long, hashes binary").dropDuplicates(["node"]))

    links = spark.createDataFrame([], "node long, hub long")
    step = 0
    while not members.isEmpty():
        pairs, hubs = _stars(members, 2 ** max(0, step - 1))
        links = links.unionByName(stored(_links(stored(pairs), sets, percent)))
        rest = _still_apart(members, hubs, components(links, "node", "hub"))
        small = F.expr(f"members <= {group_rows} AND shingles <= {GROUP_SHINGLES}")
        links = links.unionByName(stored(_links_within(rest.where(small), sets, percent)))
        rest = rest.where(~small)
        members = rest if step else written(_shared_rare_shingles(rest, sets, percent))
        step += 1
    roots = components(links, "node", "hub")

    grouped = firsts.select("node", "first_id").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    lowest = grouped.groupBy("root").agg(F.min("first_id").alias("component_id"))
    ids = grouped.join(lowest, "root").select(F.col("node").alias("digest"), "component_id")
    judged = sketches.drop("bands").join(ids, "digest", "left")
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id"))
    return judged.select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"), "row_key")


def without_duplicates(docs: DataFrame, judged: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judged`` (from ``near_duplicates`` on the same rows) keeps,
    and one only of rows that repeat both id and text."""
    judged = stored(judged.select("row_key", "kept"))
    rest = rows_without(docs, row_key(), stored(judged.where("NOT kept").select("row_key").distinct()))
    repeated = stored(judged.where("kept").groupBy("row_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("row_key"))
    if repeated.isEmpty():
        return rest
    return rows_without(rest, row_key(), repeated).unionByName(rows_with(rest, row_key(), repeated).dropDuplicates(["doc_id", "text"]))
