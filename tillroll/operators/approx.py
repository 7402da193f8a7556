"""Approximate counts and quantiles for dashboards over very large order volumes.

HyperLogLog++ distinct counts and Greenwald-Khanna quantile sketches are partial
aggregates: each task builds a fixed-size sketch and only sketches are shuffled, so
cost does not depend on how many rows share a key. The set of groups is exact; only
the figures are estimates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import month_start
from tillroll.operators.calendar import completed_order_values
from tillroll.operators.rollups import completed_orders
from tillroll.sources.tables import RetailTables

# Relative standard deviation of the distinct-count sketches (1%, well inside 5%).
DISTINCT_RSD = 0.01
# Size of the sketches per product: 2^14 slots at most (an error below 1%), but only as many as
# a product with few buyers needs.
SKETCH_BITS = 14
# Quantile sketch accuracy: rank error at most n / 10000 (0.01% of the orders).
QUANTILE_ACCURACY = 10_000


def approx_monthly_active_customers(t: RetailTables) -> DataFrame:
    """Estimated distinct customers with a completed order per month."""
    return (
        completed_orders(t.orders)
        .filter(F.col("customer_id").isNotNull())
        .groupBy(month_start("order_date").alias("month"))
        .agg(F.approx_count_distinct("customer_id", DISTINCT_RSD).cast("double").alias("active_customers"))
    )


def approx_product_buyers(t: RetailTables) -> DataFrame:
    """Estimated distinct buying customers per product over completed orders."""
    done = completed_orders(t.orders).filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return (
        t.order_items.select("order_id", "product_id")
        .join(done, "order_id", "inner")
        .groupBy("product_id")
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("customer_id", SKETCH_BITS)).cast("double").alias("buyers"))
    )


def approx_order_value_quantiles(t: RetailTables) -> DataFrame:
    """Exact count and approximate median and 90th percentile of completed order
    totals per month (orders with at least one line)."""
    values = completed_order_values(t)
    return values.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.percentile_approx("order_total", [0.5, 0.9], QUANTILE_ACCURACY).alias("_q"),
    ).select(
        "month",
        "n_orders",
        F.col("_q")[0].cast("decimal(38,2)").alias("p50_order_total"),
        F.col("_q")[1].cast("decimal(38,2)").alias("p90_order_total"),
    )


def exact_product_buyers(t: RetailTables) -> DataFrame:
    """Exact distinct buyers per product, to measure the estimate's error."""
    done = completed_orders(t.orders).filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    return (
        t.order_items.select("order_id", "product_id")
        .join(done, "order_id", "inner")
        .select("product_id", "customer_id")
        .distinct()
        .groupBy("product_id")
        .agg(F.count(F.lit(1)).alias("buyers"))
    )

