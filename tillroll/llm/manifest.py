"""A Merkle tree over a dataset, with a proof for every row that it belongs to the tree's root.

Rows are hashed into leaves. The leaves of each group (such as a source) form a tree in which
every three neighbours become the hash of their hashes; the roots of the groups form one more.
A row's proof is the list of its siblings on the way to the root. Whoever has the row, its proof
and the root can tell whether the row is unchanged.

Neighbours are dealt out in blocks of 243, and one task hashes five levels of a block at once, so a
tree of billions of rows takes four rounds. A row finds its siblings in its block; the way from
there on is the same for the whole block and found once, in the same manner.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import small_side, stored
from tillroll.operators.ranking import SortKey, asc, global_ranks, grouped_row_numbers

WIDTH = 3
#: Levels of a tree that are hashed at once, and the nodes that become one by that.
LEVELS = 5
BLOCK = WIDTH**LEVELS


def digest(*parts: Column) -> Column:
    """Lower-case hex SHA-256 of the parts one after the other."""
    return F.sha2(F.concat(*parts), 256)


def row_digest(*values: Column | str) -> Column:
    """The hash of a row: each value as its UTF-8 length, a colon and the value, or as a minus
    sign if it is null, so that no two rows are written alike."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return digest(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts])


def _levels(hashes: Column, height: Column) -> Column:
    """Lists of hashes: ``hashes``, and those of each of ``height`` levels above them."""

    def above(levels: Column, _: Column) -> Column:
        below = F.element_at(levels, -1)
        runs = F.sequence(F.lit(1), F.size(below), F.lit(WIDTH))
        return F.concat(levels, F.array(F.transform(runs, lambda first: digest(F.array_join(F.slice(below, first, WIDTH), "")))))

    return F.aggregate(F.sequence(F.lit(1), height), F.array(hashes), above)


def _grow(nodes: DataFrame, longest: int) -> tuple[list[DataFrame], DataFrame]:
    """The blocks of all trees, round by round, and the root of each tree. ``nodes`` has tree, spot
    (from 0), nodes (in the tree's level) and hash; ``longest`` is the greatest number of leaves
    of a tree. A block is a node of the next round."""
    rounds, roots = [], [nodes.where("nodes = 1").select("tree", "hash")]
    while longest > 1:
        run = F.sort_array(F.collect_list(F.struct("spot", "hash"))).alias("run")
        runs = nodes.where("nodes > 1").groupBy("tree", "nodes", F.floor(F.col("spot") / BLOCK).alias("block")).agg(run)
        height = sum((F.col("nodes") > WIDTH**i).cast("int") for i in range(LEVELS))
        blocks = stored(runs.select("tree", F.col("block").alias("spot"), F.ceil(F.col("nodes") / BLOCK).alias("nodes"), _levels(F.col("run.hash"), height).alias("levels")))
        nodes = blocks.select("tree", "spot", "nodes", F.element_at(F.element_at("levels", -1), 1).alias("hash"))
        rounds.append(blocks)
        roots.append(nodes.where("nodes = 1").select("tree", "hash"))
        longest = math.ceil(longest / BLOCK)
    return rounds, stored(reduce(DataFrame.unionByName, roots))


def _siblings(levels: Column, place: Column) -> Column:
    """The hashes beside the way from the leaf at ``place`` (from 0) to the top of its block."""
    sizes = F.array(*[F.lit(WIDTH**i) for i in range(LEVELS)])

    def step(hashes: Column, level: Column) -> Column:
        own = F.floor(place / F.get(sizes, level)).cast("int")
        before = [F.when(own % WIDTH >= k, F.get(hashes, own - k)) for k in range(WIDTH - 1, 0, -1)]
        after = [F.when(own % WIDTH + k < WIDTH, F.get(hashes, own + k)) for k in range(1, WIDTH)]
        return F.struct(F.concat_ws("", *before).alias("left"), F.concat_ws("", *after).alias("right"))

    return F.transform(F.slice(levels, F.lit(1), F.size(levels) - 1), step)


def _with_steps(nodes: DataFrame, rounds: list[DataFrame]) -> DataFrame:
    """``nodes`` (tree, spot and other columns) with ``steps``, the way to the root of their tree.
    They are the nodes that the first of ``rounds`` has in blocks, or roots."""
    none = F.expr("cast(array() AS array<struct<left:string,right:string>>)")
    if not rounds:
        return nodes.withColumn("steps", none)
    blocks = _with_steps(rounds[0].select("tree", "spot", "levels"), rounds[1:])
    blocks = blocks.select("tree", F.col("spot").alias("block"), F.col("levels").alias("inside"), F.col("steps").alias("onward"))
    joined = nodes.withColumn("block", F.floor(F.col("spot") / BLOCK)).join(blocks, ["tree", "block"], "left")
    steps = F.concat(_siblings(F.col("inside"), F.col("spot") % BLOCK), "onward")
    return joined.withColumn("steps", F.coalesce(steps, none)).drop("block", "inside", "onward")


def with_proofs(rows: DataFrame, leaf: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """``row`` (a struct of the columns of ``rows``), ``subroot`` (the root of its group), ``root``
    and ``steps``: the hashes on the ``left`` and on the ``right`` of the row's way to the root,
    level by level, as text.

    The column ``leaf`` holds the hashes of the rows. Groups and the rows of each follow in
    ascending order, null first, and rows that share a value of ``order`` by their hashes. An
    empty table has no root and no rows."""
    table = stored(rows.select(F.struct("*").alias("row"), F.col(group).alias("group"), F.col(order).alias("key"), F.col(leaf).alias("hash")))
    placed = stored(grouped_row_numbers(table, ["group"], [SortKey("key", nulls_first=True), asc("hash")], "place"))
    sizes = placed.groupBy("group").agg(F.max("place").alias("nodes"))
    groups = stored(global_ranks(sizes, [SortKey("group", nulls_first=True)], []).select("group", "nodes", F.col("row_number").alias("tree")))
    n_groups, longest = groups.agg(F.count(F.lit(1)), F.max("nodes")).first()
    known = small_side(groups.withColumnRenamed("group", "of"))
    leaves = placed.join(known, F.col("group").eqNullSafe(F.col("of"))).select("row", "hash", "tree", "nodes", (F.col("place") - 1).alias("spot"))

    rounds, subroots = _grow(leaves.drop("row"), longest or 0)
    tops = subroots.select(F.lit(0).cast("long").alias("tree"), (F.col("tree") - 1).alias("spot"), F.lit(n_groups).cast("long").alias("nodes"), "hash")
    upper, roots = _grow(tops, n_groups)
    root = roots.first()

    ends = _with_steps(tops, upper).select((F.col("spot") + 1).alias("tree"), F.col("hash").alias("subroot"), F.col("steps").alias("last"))
    found = _with_steps(leaves.select("row", "tree", "spot"), rounds).join(small_side(stored(ends)), "tree")
    return found.select("row", "subroot", F.lit(root and root.hash).alias("root"), F.concat("steps", "last").alias("steps"))


def siblings_digest(steps: Column) -> Column:
    """The hash of all siblings of a proof, from the leaf's to those below the root."""
    return digest(F.array_join(F.transform(steps, lambda s: F.concat(s["left"], s["right"])), ""))


def folded(leaf: Column, steps: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(steps, leaf, lambda hashed, s: digest(s["left"], hashed, s["right"]))
