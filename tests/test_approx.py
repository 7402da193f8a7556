"""Approximate reports against exact counts and ranks."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from tillroll.operators import approx, calendar
from tillroll.sources.tables import load_tables


def test_approx_distinct_counts_within_five_percent(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    exact = {r[0]: r[1] for r in calendar.monthly_active_customers(t).collect()}
    est = {r[0]: r[1] for r in approx.approx_monthly_active_customers(t).collect()}
    assert set(est) == set(exact)
    assert all(abs(est[m] - exact[m]) <= 0.05 * exact[m] for m in exact)
    exact_b = {r[0]: r[1] for r in approx.exact_product_buyers(t).collect()}
    est_b = {r[0]: r[1] for r in approx.approx_product_buyers(t).collect()}
    assert set(est_b) == set(exact_b)
    assert all(abs(est_b[p] - exact_b[p]) <= 0.05 * exact_b[p] for p in exact_b)


def test_approx_quantiles_hit_the_target_rank(spark, data_dir):
    t = load_tables(spark, f"{data_dir}/sf0.01")
    values = calendar.completed_order_values(t)
    totals = {}
    for r in values.select("month", "order_total").collect():
        totals.setdefault(r[0], []).append(r[1])
    for r in approx.approx_order_value_quantiles(t).collect():
        month, n, p50, p90 = r
        ordered = sorted(totals[month])
        assert n == len(ordered)
        for q, v in ((0.5, p50), (0.9, p90)):
            target = math.ceil(q * n)
            lo = ordered.index(v) + 1
            hi = len(ordered) - ordered[::-1].index(v)
            slack = 0.01 * n
            assert lo <= target + slack and hi >= target - slack
    assert values.filter(F.col("order_total").isNull()).count() == 0
