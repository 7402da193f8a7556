"""What sells together, where and when, and what has to be reordered."""

from __future__ import annotations

import datetime as dt
import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_cents, money_from_cents, month_start
from tillroll.operators.ranking import materialize
from tillroll.operators.skew import join_splitting_hot_keys
from tillroll.schema import COMPLETED
from tillroll.session import initial_partitions
from tillroll.sources.tables import RetailTables

#: Products of one basket that one task pairs with all others, about.
BASKET_SLICE = 500
#: Basket rows that one task pairs with the others of their baskets, about: it keeps a count
#: for each different pair.
PAIRING_ROWS = 500_000


def products_bought_together(t: RetailTables, min_orders: int = 2) -> DataFrame:
    """Pairs of products that at least ``min_orders`` completed orders have on their lines, with
    their lift: how many times more often they meet than if they were bought independently.

    Products in fewer baskets than that have no pair and go first. A very large basket is cut
    into slices, each paired with the whole basket by a task of its own. Equal pairs are counted
    inside each task before they are shuffled, so common products need no special care."""
    completed = t.orders.where(F.col("status") == COMPLETED).select("order_id")
    baskets = materialize(t.order_items.select("order_id", "product_id").where("product_id IS NOT NULL").distinct().join(completed, "order_id", "left_semi"))
    counts = materialize(baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")))
    n_baskets = baskets.select(F.count_distinct("order_id")).first()[0]

    frequent = join_splitting_hot_keys(baskets, counts.where(F.col("n") >= min_orders).select("product_id"), "product_id", counts)
    sizes = frequent.groupBy("order_id").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    sliced = frequent.join(sizes, "order_id").withColumn("slices", F.ceil(F.col("size") / BASKET_SLICE).cast("int"))
    left = sliced.select("order_id", F.pmod(F.xxhash64("product_id"), F.col("slices")).cast("int").alias("slice"), F.col("product_id").alias("product_a"))
    right = sliced.select("order_id", F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice"), F.col("product_id").alias("product_b"))
    n_rows = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    tasks = max(initial_partitions(baskets.sparkSession), math.ceil(n_rows / PAIRING_ROWS))
    met = left.repartition(tasks, "order_id", "slice").join(right, ["order_id", "slice"]).where("product_a < product_b")
    pairs = met.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("n_orders")).where(F.col("n_orders") >= min_orders)

    a, b = (counts.select(F.col("product_id").alias(f"product_{s}"), F.col("n").cast("double").alias(f"n_{s}")) for s in "ab")
    lift = F.col("n_orders") * F.lit(float(n_baskets)) / (F.col("n_a") * F.col("n_b"))
    return pairs.join(a, "product_a").join(b, "product_b").select("product_a", "product_b", "n_orders", lift.alias("lift"))


def sales_cube(t: RetailTables) -> DataFrame:
    """Completed sales for every subset of department, city and month: orders, customers and
    revenue per combination of values, null being a value.

    Lines are added up per order and department first. Each order then counts once for each of
    its departments and once for all of them, so no distinct count is needed: orders add up, and
    customers, who live in one city, are rows of a roll-up per customer."""
    known = t.products.select("product_id", "dept_id")
    counts = t.order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    lines = join_splitting_hot_keys(t.order_items, known, "product_id", counts, "left")
    per_department = lines.groupBy("order_id", "dept_id").agg(F.coalesce(F.sum(line_cents()), F.lit(0)).alias("cents"))
    each = F.struct(F.lit(True).alias("by_department"), "dept_id", "cents")
    orders = t.orders.where(F.col("status") == COMPLETED).select("order_id", "customer_id", month_start("order_date").alias("month"))
    baskets = per_department.groupBy("order_id").agg(F.collect_list(each).alias("parts"), F.sum("cents").alias("cents")).join(orders, "order_id")
    whole = F.array(F.struct(F.lit(False).alias("by_department"), F.lit(None).cast("int").alias("dept_id"), F.col("cents").cast(per_department.schema["cents"].dataType).alias("cents")))
    parts = baskets.select("customer_id", "month", F.inline(F.concat("parts", whole)))
    bought = parts.groupBy("by_department", "dept_id", "customer_id", "month").agg(F.count(F.lit(1)).alias("orders"), F.sum("cents").alias("cents"))
    cities = t.customers.select("customer_id", "city")
    monthly = materialize(bought.join(cities, "customer_id", "left"))
    ever = materialize(monthly.groupBy("by_department", "dept_id", "customer_id", "city").agg(F.sum("orders").alias("orders"), F.sum("cents").alias("cents")))

    def totals(rows: DataFrame, by_city: bool, by_month: bool) -> DataFrame:
        keys = ["by_department", "dept_id"] + ["city"] * by_city + ["month"] * by_month
        found = rows.groupBy(*keys).agg(F.sum("orders").alias("n_orders"), F.count("customer_id").alias("n_customers"), money_from_cents(F.sum("cents")).alias("revenue"))
        city, month = (F.col(c) if c in keys else F.lit(None).cast(kind).alias(c) for c, kind in (("city", "string"), ("month", "date")))
        return found.select("by_department", F.lit(by_city).alias("by_city"), F.lit(by_month).alias("by_month"), "dept_id", city, month, "n_orders", "n_customers", "revenue")

    found = reduce(DataFrame.unionByName, [totals(monthly if by_month else ever, by_city, by_month) for by_city in (True, False) for by_month in (True, False)])
    return found


def restock_proposals(t: RetailTables, as_of: dt.date | Column | None = None, days: int = 30) -> DataFrame:
    """Products that sold more units in completed orders of the last ``days`` days up to ``as_of``
    (by default the latest order date) than they have in stock, with the units missing."""
    as_of = t.orders.select(F.max("order_date")).scalar() if as_of is None else F.lit(as_of).cast("date")
    recent = t.orders.where((F.col("status") == COMPLETED) & (F.col("order_date") > F.date_sub(as_of, days)) & (F.col("order_date") <= as_of)).select("order_id")
    sold = t.order_items.join(recent, "order_id", "left_semi").groupBy("product_id").agg(F.sum("quantity").alias("units"))
    units, stock = F.coalesce("units", F.lit(0)), F.coalesce("stock_qty", F.lit(0))
    short = t.products.join(sold, "product_id", "left").where(units > stock)
    return short.select("product_id", "stock_qty", units.alias("units_sold"), (units - stock).cast("long").alias("qty"))


PRODUCTS_BOUGHT_TOGETHER_SQL = """
WITH baskets AS (
  SELECT DISTINCT i.order_id, i.product_id FROM order_items i
  JOIN retail_orders o ON o.order_id = i.order_id AND o.status = 'completed'
), n AS (SELECT product_id, COUNT(*) AS n FROM baskets GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS n_orders,
       COUNT(*)::DOUBLE * (SELECT COUNT(DISTINCT order_id) FROM baskets) / (ANY_VALUE(na.n)::DOUBLE * ANY_VALUE(nb.n)) AS lift
FROM baskets a JOIN baskets b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN n na ON na.product_id = a.product_id JOIN n nb ON nb.product_id = b.product_id
GROUP BY a.product_id, b.product_id HAVING COUNT(*) >= 2
"""

SALES_CUBE_SQL = """
SELECT GROUPING(dept_id) = 0 AS by_department, GROUPING(city) = 0 AS by_city, GROUPING(month) = 0 AS by_month,
       dept_id, city, month, COUNT(DISTINCT order_id) AS n_orders, COUNT(DISTINCT customer_id) AS n_customers,
       COALESCE(SUM(amount), 0)::DECIMAL(38,2) AS revenue
FROM (
  SELECT o.order_id, o.customer_id, p.dept_id, c.city, date_trunc('month', o.order_date)::DATE AS month,
         i.quantity * i.unit_price AS amount
  FROM order_items i JOIN retail_orders o ON o.order_id = i.order_id AND o.status = 'completed'
  LEFT JOIN products p ON p.product_id = i.product_id LEFT JOIN customers c ON c.customer_id = o.customer_id
)
GROUP BY CUBE (dept_id, city, month)
HAVING COUNT(*) > 0
"""

RESTOCK_PROPOSALS_SQL = """
WITH last AS (SELECT MAX(order_date) AS day FROM retail_orders), sold AS (
  SELECT i.product_id, SUM(i.quantity)::BIGINT AS units FROM order_items i
  JOIN retail_orders o ON o.order_id = i.order_id AND o.status = 'completed', last
  WHERE o.order_date > last.day - 30 AND o.order_date <= last.day GROUP BY i.product_id
)
SELECT p.product_id, p.stock_qty, s.units AS units_sold, s.units - COALESCE(p.stock_qty, 0) AS qty
FROM products p JOIN sold s ON s.product_id = p.product_id WHERE s.units > COALESCE(p.stock_qty, 0)
UNION ALL
SELECT p.product_id, p.stock_qty, COALESCE(s.units, 0), COALESCE(s.units, 0) - p.stock_qty
FROM products p LEFT JOIN sold s ON s.product_id = p.product_id WHERE s.units IS NULL AND p.stock_qty < 0
"""
