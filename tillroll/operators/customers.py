"""Customer and city reports over completed orders.

Only status exactly 'completed' counts as a sale here; orders with no lines still
count as orders. Customer figures are rolled up per order and then per customer
before any join with the customers table, so the wholesale customer who places a
large share of all orders is combined inside each task. Cities are compared as
stored: case and blanks matter and null is one group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import above_mean, exact_round_mean, exact_round_ratio, exact_round_sql, line_cents, money_from_cents, month_start, total
from tillroll.operators.ranking import asc, desc, global_ranks, materialize, percent_rank, top_n_per_group
from tillroll.operators.rollups import completed_orders, customer_spend, order_line_totals
from tillroll.sources.tables import RetailTables

# Completed spend per customers row, zeros included, shared by the oracle queries below.


def city_summary(t: RetailTables, min_customers: int = 2) -> DataFrame:
    """Per city: customers, completed orders and the mean *line* amount of those orders
    (a per-line mean despite its name, rounded to 2 places from the exact mean; null
    without amounts). Keeps cities with at least ``min_customers`` customers; most
    completed orders first."""
    per_customer = customer_spend(t)
    per_city = per_customer.groupBy("city").agg(
        F.count("customer_id").alias("num_customers"),
        F.sum("completed_orders").cast("long").alias("completed_orders"),
        total(F.sum("total_spend")).alias("_sum"),
        F.sum("n_amounts").cast("long").alias("_n"),
    )
    return (
        per_city.filter(F.col("num_customers") >= min_customers)
        .select(
            "city",
            "num_customers",
            "completed_orders",
            F.when(F.col("_n") > 0, exact_round_mean("_sum", "_n", 2)).alias("avg_order_value"),
        )
        .orderBy(F.col("completed_orders").desc())
    )


def above_average_spenders(t: RetailTables) -> DataFrame:
    """Customers whose completed spend is strictly above the exact mean spend of all
    customers, zero spenders included in the mean. Highest first. Spend per customer
    is computed once and checkpointed, then read for the total and for the filter."""
    spend = materialize(customer_spend(t).select("full_name", "city", "total_spend"))
    n, grand = spend.agg(F.count(F.lit(1)), total(F.sum("total_spend"))).first()
    return spend.filter(above_mean("total_spend", F.lit(grand).cast("decimal(38,2)"), F.lit(n))).orderBy(F.col("total_spend").desc())


def repeat_buyers(t: RetailTables, min_orders: int = 2) -> DataFrame:
    """Customers with at least ``min_orders`` completed orders (lines not needed)."""
    counts = completed_orders(t.orders).filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("completed_orders"))
    return (
        counts.filter(F.col("completed_orders") >= min_orders)
        .join(t.customers, "customer_id", "inner")
        .orderBy(F.col("completed_orders").desc(), "customer_id")
        .select("full_name", "city", "completed_orders")
    )


REPEAT_BUYERS_SQL = """
SELECT c.full_name, c.city, COUNT(DISTINCT o.order_id)::BIGINT AS completed_orders
FROM customers c JOIN retail_orders o ON c.customer_id = o.customer_id AND o.status = 'completed'
GROUP BY c.customer_id, c.full_name, c.city
HAVING COUNT(DISTINCT o.order_id) >= 2
ORDER BY completed_orders DESC
"""


def customer_order_history(t: RetailTables) -> DataFrame:
    """Every customer with completed order count and spend, zeros included."""
    return customer_spend(t).select("customer_id", "full_name", "city", "completed_orders", "total_spend")


def customer_totals(t: RetailTables) -> DataFrame:
    """Lifetime completed spend of every customer, highest first; the same figure as
    the SQL function get_customer_total."""
    return customer_spend(t).select("full_name", F.col("total_spend").alias("total_spent")).orderBy(
        F.col("total_spent").desc()
    )


def customer_spend_rank(t: RetailTables) -> DataFrame:
    """Every customer ranked by completed spend, highest first: rank, dense rank and
    percent rank, equal spends sharing ranks. Ranked without a single-task window."""
    spend = customer_spend(t).select("customer_id", "full_name", "total_spend")
    ranked = global_ranks(spend, [desc("total_spend")], [asc("customer_id")])
    return ranked.select(
        "customer_id",
        "full_name",
        "total_spend",
        F.col("rank").alias("spend_rank"),
        F.col("dense_rank").alias("spend_dense_rank"),
        percent_rank("rank", "n_rows").alias("spend_percent_rank"),
    )


def top_customers_per_city(t: RetailTables, n: int = 3) -> DataFrame:
    """The n biggest completed spenders in each city, ties by smaller customer_id."""
    spend = customer_spend(t)
    ranked = top_n_per_group(spend, ["city"], [desc("total_spend"), asc("customer_id")], n)
    return ranked.select("city", "rank", "customer_id", "full_name", "total_spend")


def repeat_buyer_rate_by_city(t: RetailTables) -> DataFrame:
    """Share of each city's customers with at least two completed orders."""
    spend = customer_spend(t)
    per_city = spend.groupBy("city").agg(
        F.count(F.lit(1)).alias("num_customers"),
        F.count_if(F.col("completed_orders") >= 2).alias("repeat_buyers"),
    )
    return per_city.select(
        "city",
        "num_customers",
        "repeat_buyers",
        exact_round_ratio(F.col("repeat_buyers").cast("decimal(38,0)"), F.col("num_customers").cast("decimal(38,0)"), 1, factor=100).alias("repeat_rate_pct"),
    )


REPEAT_BUYER_RATE_BY_CITY_SQL = f"""
WITH k AS (
  SELECT c.customer_id, c.city, COUNT(o.order_id) AS n
  FROM customers c LEFT JOIN retail_orders o ON c.customer_id = o.customer_id AND o.status = 'completed'
  GROUP BY c.customer_id, c.city
), x AS (
  SELECT city, COUNT(*)::BIGINT AS num_customers, COUNT(*) FILTER (WHERE n >= 2)::BIGINT AS repeat_buyers FROM k GROUP BY city
)
SELECT city, num_customers, repeat_buyers, {exact_round_sql("repeat_buyers", "num_customers", 1, 100)} AS repeat_rate_pct FROM x
"""


def customer_lifetime_summary(t: RetailTables) -> DataFrame:
    """Per customer: first and last order dates, orders by exact status and completed
    spend; zeros and nulls for a customer without orders."""
    lines = order_line_totals(t.order_items).select("order_id", "order_total")
    per_customer = (
        t.orders.filter(F.col("customer_id").isNotNull())
        .join(lines, "order_id", "left")
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.count(F.lit(1)).alias("n_orders"),
            F.count_if(F.col("status") == "completed").alias("n_completed"),
            F.count_if(F.col("status") == "cancelled").alias("n_cancelled"),
            F.count_if(F.col("status") == "pending").alias("n_pending"),
            total(F.sum(F.when(F.col("status") == "completed", F.col("order_total")))).alias("completed_spend"),
        )
    )
    return t.customers.select("customer_id").join(per_customer, "customer_id", "left").select(
        "customer_id",
        "first_order_date",
        "last_order_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("n_orders", "n_completed", "n_cancelled", "n_pending")],
        F.coalesce("completed_spend", F.lit(0)).cast("decimal(38,2)").alias("completed_spend"),
    )


CUSTOMER_LIFETIME_SUMMARY_SQL = """
WITH ot AS (
  SELECT o.order_id, o.customer_id, o.order_date, o.status, SUM(oi.quantity * oi.unit_price) AS order_total
  FROM retail_orders o LEFT JOIN order_items oi ON o.order_id = oi.order_id
  GROUP BY o.order_id, o.customer_id, o.order_date, o.status
)
SELECT c.customer_id, MIN(ot.order_date) AS first_order_date, MAX(ot.order_date) AS last_order_date,
       COUNT(ot.order_id)::BIGINT AS n_orders,
       COUNT(*) FILTER (WHERE ot.status = 'completed')::BIGINT AS n_completed,
       COUNT(*) FILTER (WHERE ot.status = 'cancelled')::BIGINT AS n_cancelled,
       COUNT(*) FILTER (WHERE ot.status = 'pending')::BIGINT AS n_pending,
       COALESCE(SUM(ot.order_total) FILTER (WHERE ot.status = 'completed'), 0)::DECIMAL(38,2) AS completed_spend
FROM customers c LEFT JOIN ot ON ot.customer_id = c.customer_id
GROUP BY c.customer_id
"""


def city_monthly_revenue(t: RetailTables) -> DataFrame:
    """Completed revenue, buying customers and orders per customer city and month.
    Orders are rolled up per (customer, month) before the customers join, so each
    side has one row per key."""
    lines = order_line_totals(t.order_items).select("order_id", "order_total")
    per_customer_month = (
        completed_orders(t.orders)
        .filter(F.col("customer_id").isNotNull())
        .select("order_id", "customer_id", month_start("order_date").alias("month"))
        .join(lines, "order_id", "left")
        .groupBy("customer_id", "month")
        .agg(F.count(F.lit(1)).alias("n_orders"), total(F.sum("order_total")).alias("revenue"))
    )
    return (
        per_customer_month.join(t.customers.select("customer_id", "city"), "customer_id", "inner")
        .groupBy("city", "month")
        .agg(
            F.count(F.lit(1)).alias("n_customers"),
            F.sum("n_orders").cast("long").alias("n_orders"),
            F.coalesce(total(F.sum("revenue")), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        )
    )


CITY_MONTHLY_REVENUE_SQL = """
SELECT c.city, date_trunc('month', o.order_date)::DATE AS month,
       COUNT(DISTINCT o.customer_id)::BIGINT AS n_customers, COUNT(DISTINCT o.order_id)::BIGINT AS n_orders,
       COALESCE(SUM(oi.quantity * oi.unit_price), 0)::DECIMAL(38,2) AS revenue
FROM retail_orders o JOIN customers c ON o.customer_id = c.customer_id
LEFT JOIN order_items oi ON oi.order_id = o.order_id
WHERE o.status = 'completed'
GROUP BY 1, 2
"""


def customer_retention_cohort(t: RetailTables) -> DataFrame:
    """Customers by month of first completed order, and how many of each cohort buy
    in each later month. Orders are reduced to distinct (customer, month) pairs first;
    a customer has at most one row per calendar month, so the per-customer window is
    small whatever the customer's order volume."""
    active = (
        completed_orders(t.orders)
        .filter(F.col("customer_id").isNotNull())
        .select("customer_id", month_start("order_date").alias("month"))
        .distinct()
        .join(t.customers.select("customer_id"), "customer_id", "left_semi")
    )
    with_cohort = active.withColumn("cohort_month", F.min("month").over(Window.partitionBy("customer_id")))
    sizes = with_cohort.filter(F.col("month") == F.col("cohort_month")).groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    activity = with_cohort.groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_customers"))
    months_since = ((F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")).cast("int")
    return activity.join(sizes, "cohort_month", "inner").select(
        "cohort_month", months_since.alias("months_since"), "cohort_size", "active_customers"
    )


CUSTOMER_RETENTION_COHORT_SQL = """
WITH a AS (
  SELECT DISTINCT o.customer_id, date_trunc('month', o.order_date)::DATE AS month
  FROM retail_orders o
  WHERE o.status = 'completed' AND o.customer_id IN (SELECT customer_id FROM customers)
), c AS (SELECT customer_id, MIN(month) AS cohort_month FROM a GROUP BY customer_id),
s AS (SELECT cohort_month, COUNT(*)::BIGINT AS cohort_size FROM c GROUP BY cohort_month)
SELECT c.cohort_month,
       ((year(a.month) - year(c.cohort_month)) * 12 + month(a.month) - month(c.cohort_month))::INTEGER AS months_since,
       s.cohort_size, COUNT(*)::BIGINT AS active_customers
FROM a JOIN c USING (customer_id) JOIN s USING (cohort_month)
GROUP BY c.cohort_month, a.month, s.cohort_size
"""


def top_n_products_per_city(t: RetailTables, n: int = 3) -> DataFrame:
    """The n products with most completed revenue among each city's customers. Lines
    are summed per (customer, product) before the customers join and per (city,
    product) before the catalogue join; the top n are kept inside each task."""
    done = completed_orders(t.orders).filter(F.col("customer_id").isNotNull()).select("order_id", "customer_id")
    lines = t.order_items.select("order_id", "product_id", line_cents().alias("cents"))
    per_customer = done.join(lines, "order_id", "inner").groupBy("customer_id", "product_id").agg(F.sum("cents").alias("cents"))
    per_city = (
        per_customer.join(t.customers.select("customer_id", "city"), "customer_id", "inner")
        .groupBy("city", "product_id")
        .agg(money_from_cents(F.sum("cents")).alias("revenue"))
        .join(t.products.select("product_id", "product_name"), "product_id", "inner")
    )
    ranked = top_n_per_group(per_city, ["city"], [desc("revenue", nulls_first=True), asc("product_id")], n)
    return ranked.select("city", "rank", "product_id", "product_name", "revenue")


TOP_N_PRODUCTS_PER_CITY_SQL = """
WITH r AS (
  SELECT c.city, p.product_id, p.product_name, SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS revenue
  FROM retail_orders o
  JOIN customers c ON o.customer_id = c.customer_id
  JOIN order_items oi ON oi.order_id = o.order_id
  JOIN products p ON p.product_id = oi.product_id
  WHERE o.status = 'completed'
  GROUP BY c.city, p.product_id, p.product_name
), k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY city ORDER BY revenue DESC NULLS FIRST, product_id) AS rn FROM r)
SELECT city, rn::BIGINT AS rank, product_id, product_name, revenue FROM k WHERE rn <= 3
"""


def stale_orders_by_city(t: RetailTables, as_of, days: int = 7) -> DataFrame:
    """Pending orders older than ``days`` before ``as_of``, and their value, per
    customer city; unknown customers and null cities fall in the null city."""
    from tillroll.operators.maintenance import stale_condition

    lines = order_line_totals(t.order_items).select("order_id", "order_total")
    stale = t.orders.filter(stale_condition(as_of, days)).select("order_id", "customer_id")
    return (
        stale.join(t.customers.select("customer_id", "city"), "customer_id", "left")
        .join(lines, "order_id", "left")
        .groupBy("city")
        .agg(
            F.count(F.lit(1)).alias("stale_orders"),
            F.coalesce(total(F.sum("order_total")), F.lit(0)).cast("decimal(38,2)").alias("stale_value"),
        )
    )


STALE_ORDERS_BY_CITY_SQL = """
WITH s AS (
  SELECT * FROM retail_orders
  WHERE status = 'pending' AND order_date < (SELECT MAX(order_date) FROM retail_orders) + 1 - 7
)
SELECT c.city, COUNT(DISTINCT s.order_id)::BIGINT AS stale_orders,
       COALESCE(SUM(oi.quantity * oi.unit_price), 0)::DECIMAL(38,2) AS stale_value
FROM s LEFT JOIN customers c ON s.customer_id = c.customer_id
LEFT JOIN order_items oi ON oi.order_id = s.order_id
GROUP BY c.city
"""
