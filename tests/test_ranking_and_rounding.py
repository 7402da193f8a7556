"""Distributed ranking against Spark's single-task window functions, and exact
rounding against Python's decimal arithmetic, on generated inputs with heavy ties."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tillroll.functions.money import above_mean, exact_round_mean, exact_round_ratio
from tillroll.operators.ranking import asc, desc, global_ranks, ntile, percent_rank


def _values(seed: int, n: int):
    """Made-up amounts: a third share one value, some are null, the rest spread out."""
    rnd = random.Random(seed)
    out = []
    for i in range(n):
        kind = rnd.random()
        if kind < 0.35:
            v = Decimal("0.00")  # a value shared by a third of the rows
        elif kind < 0.4:
            v = None
        else:
            v = Decimal(rnd.randint(0, 400)) / 100
        out.append((i, v))
    return out


@pytest.mark.parametrize("seed,n,parts", [(1, 2000, 7), (2, 500, 16), (3, 37, 5), (4, 1, 3)])
def test_global_ranks_equal_window_functions(spark, seed, n, parts):
    df = spark.createDataFrame(_values(seed, n), "id long, v decimal(12,2)")
    ours = global_ranks(df, [desc("v", nulls_first=True)], [asc("id")], partitions=parts)
    order = [F.col("v").desc_nulls_first()]
    w_keys = Window.orderBy(*order)
    w_full = Window.orderBy(*order, F.col("id").asc())
    expected = df.select(
        "id",
        F.row_number().over(w_full).alias("rn"),
        F.rank().over(w_keys).alias("rk"),
        F.dense_rank().over(w_keys).alias("dr"),
        F.percent_rank().over(w_keys).alias("pr"),
        F.ntile(4).over(w_full).alias("nt"),
    )
    got = ours.select("id", "row_number", "rank", "dense_rank", percent_rank("rank", "n_rows").alias("pr"), ntile("row_number", "n_rows", 4).alias("nt"))
    a = {r[0]: (r[1], r[2], r[3], round(r[4], 12), r[5]) for r in got.collect()}
    b = {r[0]: (r[1], r[2], r[3], round(r[4], 12), r[5]) for r in expected.collect()}
    assert a == b


def test_global_ranks_on_empty_input(spark):
    df = spark.createDataFrame([], "id long, v decimal(12,2)")
    assert global_ranks(df, [desc("v")], [asc("id")]).count() == 0


def _exact(n: Decimal, d: Decimal, places: int) -> Decimal:
    # Rational arithmetic: scale, divide exactly as integers, round half away from zero.
    from fractions import Fraction

    q = Fraction(n) / Fraction(d) * (10**places)
    sign = -1 if q < 0 else 1
    q = abs(q)
    whole = int(q)
    if q - whole >= Fraction(1, 2):
        whole += 1
    return (Decimal(sign * whole)).scaleb(-places)


def test_exact_round_ratio_matches_rational_arithmetic(spark):
    rnd = random.Random(7)
    cases = [(Decimal("1.00"), Decimal("8.00")), (Decimal("-5.00"), Decimal("300.00")), (Decimal("0.05"), Decimal("0.10")), (Decimal("2.50"), Decimal("0.00"))]
    for _ in range(300):
        cases.append((Decimal(rnd.randint(-10**9, 10**9)) / 100, Decimal(rnd.choice([1, -1]) * rnd.randint(1, 10**7)) / 100))
    df = spark.createDataFrame(cases, "n decimal(38,2), d decimal(38,2)")
    got = df.select("n", "d", exact_round_ratio("n", "d", 1, factor=100).alias("p"), exact_round_ratio("n", "d", 2).alias("m")).collect()
    for r in got:
        if r["d"] == 0:
            assert r["p"] is None and r["m"] is None
        else:
            assert r["p"] == _exact(r["n"] * 100, r["d"], 1), r
            assert r["m"] == _exact(r["n"], r["d"], 2), r


def test_mean_of_many_small_amounts_rounds_from_exact_value(spark):
    # 10,000 amounts of 0.01 and 10,001 of 0.00: the exact mean is just under 0.005.
    df = spark.createDataFrame([(Decimal("100.00"), 20001)], "s decimal(38,2), n long")
    assert df.select(exact_round_mean("s", "n", 2)).first()[0] == Decimal("0.00")


def test_strict_comparison_with_the_mean_is_exact(spark):
    values = [(Decimal("0.99"),)] + [(Decimal("1.00"),)] * 29_999
    df = spark.createDataFrame(values, "v decimal(12,2)")
    total, n = df.agg(F.sum("v"), F.count("v")).first()
    above = df.filter(above_mean("v", F.lit(total), F.lit(n))).count()
    assert above == 29_999


@pytest.mark.parametrize("parts", [3, 8, 20])
def test_grouped_row_numbers_equal_window(spark, parts):
    from tillroll.operators.ranking import grouped_row_numbers

    rnd = random.Random(parts)
    # Group 1 holds about a third of the rows, so it must span several partitions.
    rows = [(i, 1 if rnd.random() < 0.35 else rnd.randint(2, 40), rnd.randint(0, 30)) for i in range(3000)]
    df = spark.createDataFrame(rows, "id long, g long, d long")
    ours = grouped_row_numbers(df, ["g"], [asc("d"), asc("id")], "rn", partitions=parts)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g").orderBy("d", "id")))
    assert {r["id"]: r["rn"] for r in ours.collect()} == {r["id"]: r["rn"] for r in expected.collect()}


def test_grouped_row_numbers_with_null_groups_and_two_keys(spark):
    from tillroll.operators.ranking import grouped_row_numbers

    rnd = random.Random(17)
    # Made-up rows: a null group holding a third of them, and a two-column group key.
    rows = [(i, None if rnd.random() < 0.33 else rnd.randint(1, 5), rnd.choice(["a", "b"]), rnd.randint(0, 9)) for i in range(2500)]
    df = spark.createDataFrame(rows, "id long, g long, h string, d long")
    ours = grouped_row_numbers(df, ["g", "h"], [desc("d"), asc("id")], "rn", partitions=9)
    expected = df.withColumn("rn", F.row_number().over(Window.partitionBy("g", "h").orderBy(F.col("d").desc(), "id")))
    assert {r["id"]: r["rn"] for r in ours.collect()} == {r["id"]: r["rn"] for r in expected.collect()}


def test_global_ranks_on_two_keys_in_both_directions(spark):
    rnd = random.Random(23)
    # Made-up rows with many ties on both keys and nulls in each.
    rows = [(i, rnd.choice([None, 1, 2, 3]), rnd.choice([None, "x", "y"])) for i in range(1500)]
    df = spark.createDataFrame(rows, "id long, v long, w string")
    keys = [desc("v", nulls_first=True), asc("w", nulls_first=False)]
    ours = global_ranks(df, keys, [asc("id")], partitions=11)
    order = [F.col("v").desc_nulls_first(), F.col("w").asc_nulls_last()]
    expected = df.select("id", F.rank().over(Window.orderBy(*order)).alias("rk"), F.dense_rank().over(Window.orderBy(*order)).alias("dr"), F.row_number().over(Window.orderBy(*order, "id")).alias("rn"))
    assert {r["id"]: (r["rank"], r["dense_rank"], r["row_number"]) for r in ours.collect()} == {r["id"]: (r["rk"], r["dr"], r["rn"]) for r in expected.collect()}
