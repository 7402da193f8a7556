"""Joins that spread hot keys over several tasks give the same rows as a plain join."""

from __future__ import annotations

from tests.oracle import assert_same_rows, rows_of_spark
from tillroll import session
from tillroll.operators.skew import hot_key_salts, hot_keys, join_splitting_hot_keys


def _facts(spark, n_keys: int):
    # Made-up facts: key 7 holds a third of the rows, some keys are null.
    return spark.range(30_000).selectExpr(f"CASE WHEN id % 3 = 0 THEN 7 WHEN id % 97 = 0 THEN NULL ELSE id % {n_keys} END AS k", "id")


def test_hot_keys_are_bounded_and_found(spark):
    counts = _facts(spark, 100).groupBy("k").count().withColumnRenamed("count", "n")
    assert hot_keys(counts, "k", share=0.05) == [7]
    assert len(hot_keys(counts, "k", share=0.001)) <= 1001
    salts = dict(hot_key_salts(counts, "k", share=0.05, partitions=30))
    assert salts[7] >= 10


def test_hot_keys_are_cut_to_the_size_of_a_partition(spark):
    counts = _facts(spark, 100).groupBy("k").count().withColumnRenamed("count", "n")
    spark.conf.set(session.INITIAL_PARTITIONS, "300")
    try:
        assert dict(hot_key_salts(counts, "k", share=0.05))[7] >= 100
    finally:
        spark.conf.unset(session.INITIAL_PARTITIONS)


def test_salted_join_equals_plain_join(spark):
    facts = _facts(spark, 150)
    dim = spark.range(120).selectExpr("id AS k", "concat('name-', id) AS name")
    counts = facts.groupBy("k").count().withColumnRenamed("count", "n")
    for how in ("inner", "left", "left_semi", "left_anti"):
        salted = join_splitting_hot_keys(facts, dim, "k", counts, how)
        plain = facts.join(dim, "k", how)
        assert sorted(salted.columns) == sorted(plain.columns)
        assert_same_rows(rows_of_spark(salted.select(*sorted(plain.columns))), rows_of_spark(plain.select(*sorted(plain.columns))))
    plan = join_splitting_hot_keys(facts, dim, "k", counts)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Range (") <= 2
