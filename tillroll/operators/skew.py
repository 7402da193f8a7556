"""Joins whose large side has hot keys.

Some joins must stay per row, such as order lines to their products when a report
counts distinct orders per department. One product can be on a tenth of all lines;
a shuffle join on the key alone would send all of its lines to one task.
``salted_join`` spreads such keys over several tasks in one pass over the data:

* hot keys are those holding at least ``share`` of the large side's rows, so there
  are at most ``1 / share`` of them (a list small enough to broadcast);
* each hot key gets a number of salts proportional to its share of the rows, enough
  for each piece to be about one shuffle partition's worth; over all hot keys that is
  at most one extra dimension row per shuffle partition;
* a fact row of a hot key takes a salt from a hash of its own columns (deterministic,
  so a retried task sends every row to the same place again); the dimension row of a
  hot key is repeated once per salt; the join is on (key, salt).

Key counts come from an aggregate over the fact table's key column, so finding the
hot keys costs one small job.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import initial_partitions

# Keys holding at least this share of the rows are treated as hot (at most 1,000 keys).
HOT_SHARE = 0.001


def hot_key_salts(key_counts: DataFrame, key: str, count_col: str = "n", share: float = HOT_SHARE, partitions: int | None = None) -> list[tuple]:
    """(key, salts) for every key holding at least ``share`` of the rows: at most
    ``1 / share`` keys, each split into about ``share of rows * partitions`` pieces."""
    spark = key_counts.sparkSession
    n_parts = partitions or initial_partitions(spark)
    total = key_counts.select(F.sum(count_col)).scalar()
    limit = int(1 / share) + 1
    rows = (
        key_counts.filter(F.col(key).isNotNull() & (F.col(count_col) >= total * F.lit(share)))
        .select(key, count_col, total.alias("_total"))
        .limit(limit)
        .collect()
    )
    return [(r[0], max(2, math.ceil(r[1] * n_parts / r[2]))) for r in rows]


def hot_keys(key_counts: DataFrame, key: str, count_col: str = "n", share: float = HOT_SHARE) -> list:
    """The hot keys alone."""
    return [k for k, _ in hot_key_salts(key_counts, key, count_col, share)]


def salted_join(facts: DataFrame, dim: DataFrame, key: str, salts: list[tuple], how: str = "inner") -> DataFrame:
    """``facts.join(dim, key, how)`` with each hot key spread over its salts. ``dim``
    must hold each key at most once; the result has the columns of the plain join."""
    if not salts:
        return facts.join(dim, key, how)
    spark = facts.sparkSession
    key_type = facts.schema[key].dataType
    hot = spark.createDataFrame(salts, f"{key} {key_type.simpleString()}, _salts int")
    fact_cols = [F.col(c) for c in facts.columns]
    salted_facts = (
        facts.join(F.broadcast(hot), key, "left")
        .withColumn("_salt", F.when(F.col("_salts").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*fact_cols), F.col("_salts"))).cast("int"))
        .drop("_salts")
    )
    salted_dim = (
        dim.join(F.broadcast(hot), key, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .drop("_salts")
    )
    return salted_facts.join(salted_dim, [key, "_salt"], how).drop("_salt")


def join_splitting_hot_keys(facts: DataFrame, dim: DataFrame, key: str, key_counts: DataFrame, how: str = "inner") -> DataFrame:
    """``facts.join(dim, key, how)`` with hot keys (from ``key_counts``: key, n)
    spread over several tasks."""
    return salted_join(facts, dim, key, hot_key_salts(key_counts, key), how)
