"""SimHash fingerprints of documents, and search among them.

Every word of a text votes on 64 bits with the bits of its hash, longer words with more
weight; the majority gives the fingerprint. Texts that share most of their words differ in
few bits, others in about half of them.

Fingerprints within a few bits of each other are found through block tables: the 64 bits
are cut into more blocks than may differ, so some of the blocks agree entirely. One table for
each choice of agreeing blocks is searched by equality, so none is missed.

Everything is built from Spark SQL functions.
"""

from __future__ import annotations

import itertools
import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.frames import stored

BITS = 64
_PAIR = (1 << 32) + 1


def _votes() -> list[Column]:
    """Sums of the weights of the words that have a bit set; each sum holds one bit of the
    lower half of the hash and one of the upper half, in 32 bits each."""
    return [F.sum(F.shiftright("hash", i).bitwiseAND(F.lit(_PAIR)) * F.col("weight")).alias(f"v{i}") for i in range(32)] + [F.sum("weight").alias("total")]


def _majority() -> Column:
    bits = F.lit(0).cast("long")
    for i in range(32):
        low, high = F.col(f"v{i}").bitwiseAND(F.lit(2**32 - 1)), F.shiftrightunsigned(f"v{i}", 32)
        for votes, at in ((low, i), (high, i + 32)):
            value = (1 << at) - (1 << 64) * (at == 63)
            bits = bits.bitwiseOR(F.when(votes * 2 > F.col("total"), F.lit(value)).otherwise(F.lit(0)).cast("long"))
    return bits


def fingerprints(texts: DataFrame, keys: list[str]) -> DataFrame:
    """``keys`` and ``fingerprint`` (a long) for each row of ``texts`` (keys, which tell the
    rows apart, and text). A text that is null or has no words has the fingerprint 0."""
    words = texts.select(*keys, F.explode(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+")).alias("word"))
    cast = words.select(*keys, F.xxhash64("word").alias("hash"), F.when(F.length("word") > 0, F.greatest(F.lit(1), F.length("word") - 2)).otherwise(0).cast("long").alias("weight"))
    return cast.groupBy(*keys).agg(*_votes()).select(*keys, _majority().alias("fingerprint"))


def likeness(a: Column, b: Column) -> Column:
    """The share of bits in which two fingerprints agree."""
    return 1 - F.bit_count(a.bitwiseXOR(b)) / F.lit(float(BITS))


def within_radius(queries: DataFrame, prints: DataFrame, radius: int = 3, blocks: int = 6) -> DataFrame:
    """``query`` and ``found``: for each fingerprint in ``queries`` all those in ``prints``, itself
    too, that differ in ``radius`` bits at most. Both tables have a column ``fingerprint``;
    null is left out and repeated ones count once."""
    cuts = [BITS * k // blocks for k in range(blocks + 1)]
    masks = []
    for same in itertools.combinations(range(blocks), blocks - radius):
        mask = sum((1 << cuts[k + 1]) - (1 << cuts[k]) for k in same)
        masks.append(mask - (1 << 64) * (mask >> 63))
    tables = F.posexplode(F.array(*[F.col("fingerprint").bitwiseAND(F.lit(m).cast("long")) for m in masks])).alias("table", "block")
    named = [t.select("fingerprint").dropna().distinct().select(F.col("fingerprint").alias(name), tables) for t, name in ((queries, "query"), (prints, "found"))]
    near = F.bit_count(F.col("query").bitwiseXOR(F.col("found"))) <= radius
    return named[0].join(named[1], ["table", "block"]).where(near).select("query", "found").distinct()


def _below(bounds: list[int], value: Column) -> Column:
    """How many of the sorted ``bounds`` are below ``value``. Every so many bounds one is compared
    first, and then those between two of these."""
    if not bounds:
        return F.lit(0)
    step = math.isqrt(len(bounds)) + 1
    skipped = F.size(F.filter(F.lit(bounds[step - 1 :: step]), lambda b: b < value)) * step if len(bounds) >= step else F.lit(0)
    return skipped + F.size(F.filter(F.slice(F.lit(bounds), skipped + 1, F.lit(step)), lambda b: b < value))


def with_next(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` (doc_id, text) with ``next_text``, the text of the row after it by
    descending doc_id; after the last comes the first. Also ``part`` and ``place``, which number
    the rows, and ``last``: true for an extra copy of the row that follows the part.

    The rows are dealt by ranges of doc_id, and each range gets a copy of the first row of the
    next one, so no task holds more than its range. Rows without doc_id come last."""
    count = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(docs.approxQuantile("doc_id", [k / count for k in range(1, count)], 0.1 / count))) if count > 1 else []
    part = F.lit(len(bounds)) - _below([int(b) for b in bounds], F.col("doc_id"))
    rows = docs.select("doc_id", "text", F.coalesce(F.xxhash64("text"), F.lit(0)).alias("tie"), F.when(F.col("doc_id").isNull(), len(bounds) + 1).otherwise(part).alias("part"))
    heads = sorted((r.part, r.head.doc_id, r.head.tie) for r in rows.groupBy("part").agg(F.max(F.struct("doc_id", "tie")).alias("head")).collect())
    # One row for each part, with the part that it follows.
    named = docs.sparkSession.createDataFrame([(*head, heads[k - 1][0]) for k, head in enumerate(heads)], "head_part int, head_id long, head_tie long, follows int")
    is_head = (F.col("part") == F.col("head_part")) & F.col("doc_id").eqNullSafe(F.col("head_id")) & (F.col("tie") == F.col("head_tie"))
    copies = F.array(F.struct(F.col("part"), F.lit(False).alias("last")))
    both = F.when(F.col("follows").isNotNull(), F.array_append(copies, F.struct(F.col("follows").alias("part"), F.lit(True).alias("last")))).otherwise(copies)
    dealt = rows.join(F.broadcast(named), is_head, "left").select("doc_id", "text", "tie", F.inline(both))
    order = Window.partitionBy("part").orderBy("last", F.col("doc_id").desc_nulls_last(), F.col("tie").desc())
    return dealt.select("doc_id", "text", "part", "last", F.row_number().over(order).alias("place"), F.lead("text").over(order).alias("next_text")).drop("tie")


def compare_with_edits(docs: DataFrame) -> DataFrame:
    """How well fingerprints of ``docs`` (doc_id, text) hold against edits: for each row its
    ``n_chars``, ``fingerprint``, that of the text with its last third replaced by the beginning
    of the next document's (``edited_sha256``, ``edited_fingerprint``), and the likeness to it
    (``near_edited``) and to the next document (``near_next``). A null text counts as empty."""
    text, following = F.coalesce("text", F.lit("")), F.coalesce("next_text", F.lit(""))
    size = F.length(text)
    third = F.floor(size / 3).cast("int")
    edited = F.concat(F.substring(text, F.lit(1), size - third), F.substring(following, F.lit(1), third))
    keys = ["part", "place", "last", "doc_id", "n_chars", "edited_sha256"]
    rows = with_next(docs).select("part", "place", "last", "doc_id", size.cast("long").alias("n_chars"), text.alias("text"), edited.alias("edited"))
    rows = rows.withColumn("edited_sha256", F.sha2("edited", 256)).select(*keys, F.inline(F.array(F.struct(F.lit(False).alias("is_edited"), F.col("text")), F.struct(F.lit(True).alias("is_edited"), F.col("edited").alias("text")))))
    prints = fingerprints(rows, [*keys, "is_edited"]).groupBy(*keys).agg(F.min(F.when(~F.col("is_edited"), F.col("fingerprint"))).alias("fingerprint"), F.min(F.when(F.col("is_edited"), F.col("fingerprint"))).alias("edited_fingerprint"))
    following = F.lead("fingerprint").over(Window.partitionBy("part").orderBy("place"))
    compared = stored(prints.withColumn("next", following).where("NOT last"))
    return compared.select("doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", likeness(F.col("fingerprint"), F.col("edited_fingerprint")).alias("near_edited"), likeness(F.col("fingerprint"), F.col("next")).alias("near_next"))
