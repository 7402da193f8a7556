"""Mixing of sources to target weights by systematic sampling.

Each source has a target: the words that it should give to the mix. A document is
expected ``target / source size`` times. The expected copies of a source's documents
are summed in order of their size, one random offset is added, and a document is taken
once for each whole number that the sum crosses at it. So each source's words come near
its target, and no document is taken more often than its expectation rounded up.

The sum runs over range partitions with an offset for each, so a source with a large
share of all documents spans many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import small_side, stored

#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5, 2, 1)
#: How often a source may be repeated at most.
MOST_COPIES = 3
WORD = r"[^\x20\x09-\x0D]+"
#: Expected copies are summed as whole numbers of this fraction, so that sums are exact.
FRACTION_BITS = 24


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES) -> DataFrame:
    """``source``, ``source_size`` and ``target`` from a table of source sizes.

    The targets share the total by weight. None is above ``most_copies`` times its
    source's size: what exceeds it goes to the other sources by weight. That ends at one
    level of words for each unit of weight, which every source gets up to its limit; the
    level is found from the sources in the order in which they reach their limits."""
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights)))
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn + 1).cast("int")).cast("double")).withColumn("most", F.col("source_size").cast("double") * most_copies)
    fill = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, onward = fill.rowsBetween(Window.unboundedPreceding, -1), fill.rowsBetween(0, Window.unboundedFollowing)
    whole = fill.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(whole) - F.coalesce(F.sum("most").over(before), F.lit(0.0))) / F.sum("weight").over(onward)
    levels = weighed.withColumn("level", F.when(level * F.col("weight") <= F.col("most"), level))
    reached = F.coalesce(F.first("level", ignorenulls=True).over(whole), F.lit(0.0))
    return levels.withColumn("reached", reached).select("source", "source_size", F.least("most", F.col("reached") * F.col("weight")).alias("target"))


def _copies(expected: Column, order: list[Column], docs: DataFrame, seed: int) -> DataFrame:
    """``docs`` (with ``source``) with ``copies``: the whole numbers that the running sum of
    ``expected`` within the source crosses at each row."""
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    units = F.round(expected * 2**FRACTION_BITS).cast("long")
    placed = stored(docs.withColumn("units", units).repartitionByRange(parts, "source", *order).withColumn("part", F.spark_partition_id()))
    sums = placed.groupBy("source", "part").agg(F.sum("units").alias("total"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = stored(sums.select(F.col("source").alias("s"), F.col("part").alias("p"), F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("start")))
    until = F.sum("units").over(Window.partitionBy("source", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0))
    offset = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(2**FRACTION_BITS))
    summed = placed.withColumn("until", until).join(small_side(starts), F.col("source").eqNullSafe(F.col("s")) & (F.col("part") == F.col("p"))).withColumn("until", F.col("until") + F.col("start") + offset)
    copies = F.shiftright("until", FRACTION_BITS) - F.shiftright(F.col("until") - F.col("units"), FRACTION_BITS)
    return summed.withColumn("copies", copies.cast("int")).drop("units", "part", "until", "s", "p", "start")


def mix_sources(docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most_copies: int = MOST_COPIES, seed: int = 1) -> DataFrame:
    """For each row of ``docs`` (doc_id, text, source): ``doc_id``, ``digest`` (of the text),
    ``source``, ``size`` in words, ``source_size``, ``target``, ``copies`` and ``taken`` (the
    words that its copies add to the mix).

    A null text has no words; null is a source of its own. A source without words has the
    target 0 and gives no documents. The same table and seed give the same mix."""
    sized = stored(docs.select("doc_id", F.xxhash64("text").alias("digest"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")))
    targets = stored(source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, most_copies))
    named = targets.withColumnRenamed("source", "s")
    rows = sized.join(small_side(named), F.col("source").eqNullSafe(F.col("s"))).drop("s")
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    mixed = _copies(expected, [F.col("size"), F.xxhash64("doc_id", "digest"), F.col("doc_id")], rows, seed)
    return mixed.select("doc_id", "digest", "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def take_copies(docs: DataFrame, mixed: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as ``mixed`` (from ``mix_sources`` on the same rows) takes
    them. Rows that repeat both id and text get the same number of copies."""
    counts = mixed.groupBy("doc_id", "digest").agg(F.max("copies").alias("copies")).where("copies > 0")
    counts = stored(counts.select(F.col("doc_id").alias("id"), "digest", "copies"))
    rows = docs.select(F.struct("*").alias("row"))
    taken = rows.join(small_side(counts), F.col("row.doc_id").eqNullSafe(F.col("id")) & (F.xxhash64("row.text") == F.col("digest")))
    return taken.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select("row.*")
