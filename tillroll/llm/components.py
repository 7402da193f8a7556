"""Connected components of a table of links, without collecting links anywhere.

Alternating star contraction: first every node points its larger neighbours to its
smallest one, then its smaller neighbours; repeated until nothing moves, each
component is a star around its smallest node. Minima are combined inside tasks before
the shuffle, so a node with very many links costs no task more than its share.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import stored


def _to_lowest(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with the smallest of u and its neighbours as ``low``."""
    low = edges.groupBy("u").agg(F.min("v").alias("low"))
    return edges.join(low.select("u", F.least("u", "low").alias("low")), "u")


def components(links: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``root`` (the smallest node of its component) for every node that has
    a link to another one. Nulls, self-links and repeated links change nothing."""
    edges = stored(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col("u") != F.col("v"))).distinct())
    state = None
    while True:
        seen = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())
        if seen == state or not seen[0]:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("root"))
        state = seen
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _to_lowest(both).where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()
        smaller = _to_lowest(larger)
        moved = smaller.select(F.col("v").alias("u"), F.col("low").alias("v")).where("u != v")
        edges = stored(moved.unionByName(smaller.select("u", F.col("low").alias("v"))).distinct())
