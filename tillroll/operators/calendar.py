"""Monthly reports.

A month is the first day of the order_date's month, a date. Month-level windows
(previous month, running totals, the mean over months) run over the aggregated
table, which has one row per calendar month (per department at most), so a window
without PARTITION BY there covers a few dozen rows, never the order lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_round_mean, exact_round_ratio, exact_round_sql, line_cents, money_from_cents, month_label, month_start, total
from tillroll.operators.rollups import (
    completed_department_lines,
    completed_orders,
    monthly_revenue,
    order_line_totals,
    order_totals,
    product_totals,
)
from tillroll.operators.skew import join_splitting_hot_keys
from tillroll.schema import CANCELLED
from tillroll.sources.tables import RetailTables

_MONTHLY_SQL = """
m AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS revenue
  FROM retail_orders o JOIN order_items oi ON o.order_id = oi.order_id
  WHERE o.status = 'completed'
  GROUP BY 1
)"""

_DEPT_MONTHLY_SQL = """
dm AS (
  SELECT d.dept_id, d.dept_name, date_trunc('month', o.order_date)::DATE AS month,
         COUNT(DISTINCT o.order_id)::BIGINT AS n_orders, SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS revenue
  FROM retail_orders o
  JOIN order_items oi ON o.order_id = oi.order_id
  JOIN products p ON oi.product_id = p.product_id
  JOIN departments d ON p.dept_id = d.dept_id
  WHERE o.status = 'completed'
  GROUP BY 1, 2, 3
)"""


def growth_pct(revenue: str, previous: str):
    """100 * (revenue - previous) / previous, one place, exact; null if previous is
    null or 0."""
    return exact_round_ratio(F.col(revenue) - F.col(previous), F.col(previous), 1, factor=100)


def month_over_month_growth(t: RetailTables) -> DataFrame:
    """Completed revenue per month with the previous listed month's revenue and the
    growth in percent; gaps are not filled. In date order, labelled 'Jan 2024'."""
    monthly = monthly_revenue(t)
    with_prev = monthly.withColumn("prev_month_rev", F.lag("revenue").over(Window.orderBy("month")))
    return with_prev.orderBy("month").select(
        month_label("month").alias("month"),
        "revenue",
        "prev_month_rev",
        growth_pct("revenue", "prev_month_rev").alias("growth_pct"),
    )


MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {_MONTHLY_SQL.strip()}, l AS (SELECT month, revenue, LAG(revenue) OVER (ORDER BY month) AS prev FROM m)
SELECT strftime(month, '%b %Y') AS month, revenue, prev AS prev_month_rev,
       {exact_round_sql("revenue - prev", "prev", 1, 100)} AS growth_pct
FROM l ORDER BY l.month
"""


def monthly_revenue_trend(t: RetailTables) -> DataFrame:
    """Completed revenue per month in date order with the exact mean over all listed
    months, rounded to 2 places, on every row."""
    monthly = monthly_revenue(t)
    everything = Window.partitionBy()
    return monthly.select(
        "month",
        month_label("month").alias("month_label"),
        "revenue",
        exact_round_mean(F.sum("revenue").over(everything), F.count("revenue").over(everything), 2).alias("avg_monthly_revenue"),
    ).orderBy("month")


MONTHLY_REVENUE_TREND_SQL = f"""
WITH {_MONTHLY_SQL.strip()}, g AS (SELECT SUM(revenue) AS s, COUNT(revenue) AS n FROM m)
SELECT month, strftime(month, '%b %Y') AS month_label, revenue, {exact_round_sql("g.s", "g.n", 2)} AS avg_monthly_revenue
FROM m, g ORDER BY month
"""


def running_revenue_total(t: RetailTables) -> DataFrame:
    """Cumulative completed revenue by month and its percent of the grand total."""
    monthly = monthly_revenue(t)
    upto = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    everything = Window.partitionBy()
    with_run = monthly.withColumn("running_revenue", total(F.sum("revenue").over(upto))).withColumn("_grand", F.sum("revenue").over(everything))
    return with_run.select(
        "month",
        "revenue",
        "running_revenue",
        exact_round_ratio(F.col("running_revenue"), F.col("_grand"), 1, factor=100).alias("running_pct"),
    ).orderBy("month")


RUNNING_REVENUE_TOTAL_SQL = f"""
WITH {_MONTHLY_SQL.strip()},
r AS (SELECT month, revenue, SUM(revenue) OVER (ORDER BY month)::DECIMAL(38,2) AS running_revenue, SUM(revenue) OVER () AS g FROM m)
SELECT month, revenue, running_revenue, {exact_round_sql("running_revenue", "g", 1, 100)} AS running_pct FROM r ORDER BY month
"""


def cancelled_order_impact(t: RetailTables) -> DataFrame:
    """Cancelled orders and their lost revenue by department name and month; an order
    with lines in two departments counts once in each. By month, then largest loss."""
    cancelled = t.orders.filter(F.col("status") == F.lit(CANCELLED)).select("order_id", month_start("order_date").alias("month"))
    lines = t.order_items.select("order_id", "product_id", line_cents().alias("cents"))
    dims = t.products.select("product_id", "dept_id").join(t.departments, "dept_id", "inner")
    per_order_product = cancelled.join(lines, "order_id", "inner").groupBy("order_id", "month", "product_id").agg(F.sum("cents").alias("cents"))
    per_order_dept = (
        join_splitting_hot_keys(per_order_product, dims, "product_id", product_totals(t).select("product_id", F.col("n_lines").alias("n")))
        .groupBy("dept_name", "month", "order_id")
        .agg(F.sum("cents").alias("cents"))
    )
    return (
        per_order_dept.groupBy("dept_name", "month")
        .agg(F.count(F.lit(1)).alias("cancelled_orders"), money_from_cents(F.sum("cents")).alias("lost_revenue"))
        .orderBy(F.col("month").asc(), F.col("lost_revenue").desc_nulls_last())
    )


def department_monthly_revenue(t: RetailTables) -> DataFrame:
    """Completed revenue and distinct orders per department and month; an order with
    lines in two departments counts in both. Lines are first reduced to one row per
    (order, department) so the distinct count is a plain count."""
    lines = completed_department_lines(t.orders, t.order_items, t.products, t.departments)
    per_order = lines.groupBy("dept_id", "dept_name", "month", "order_id").agg(F.sum("cents").alias("cents"))
    return per_order.groupBy("dept_id", "dept_name", "month").agg(
        F.count(F.lit(1)).alias("n_orders"), money_from_cents(F.sum("cents")).alias("revenue")
    )


DEPARTMENT_MONTHLY_REVENUE_SQL = f"""
WITH {_DEPT_MONTHLY_SQL.strip()}
SELECT dept_id, dept_name, month, n_orders, revenue FROM dm
"""


def department_month_over_month_growth(t: RetailTables) -> DataFrame:
    """Per department and month: completed revenue, the department's previous listed
    month and growth in percent."""
    dm = department_monthly_revenue(t)
    with_prev = dm.withColumn("prev_month_rev", F.lag("revenue").over(Window.partitionBy("dept_id").orderBy("month")))
    return with_prev.select("dept_id", "dept_name", "month", "revenue", "prev_month_rev", growth_pct("revenue", "prev_month_rev").alias("growth_pct"))


DEPARTMENT_MONTH_OVER_MONTH_GROWTH_SQL = f"""
WITH {_DEPT_MONTHLY_SQL.strip()},
l AS (SELECT *, LAG(revenue) OVER (PARTITION BY dept_id ORDER BY month) AS prev FROM dm)
SELECT dept_id, dept_name, month, revenue, prev AS prev_month_rev, {exact_round_sql("revenue - prev", "prev", 1, 100)} AS growth_pct FROM l
"""


def running_revenue_by_department(t: RetailTables) -> DataFrame:
    """Cumulative completed revenue per department over its months, and its percent of
    the department's total."""
    dm = department_monthly_revenue(t)
    upto = Window.partitionBy("dept_id").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("dept_id")
    r = dm.withColumn("running_revenue", total(F.sum("revenue").over(upto))).withColumn("_dept_total", F.sum("revenue").over(whole))
    return r.select(
        "dept_id", "month", "revenue", "running_revenue", exact_round_ratio(F.col("running_revenue"), F.col("_dept_total"), 1, factor=100).alias("running_pct")
    )


RUNNING_REVENUE_BY_DEPARTMENT_SQL = f"""
WITH {_DEPT_MONTHLY_SQL.strip()},
r AS (SELECT dept_id, month, revenue,
             SUM(revenue) OVER (PARTITION BY dept_id ORDER BY month)::DECIMAL(38,2) AS running_revenue,
             SUM(revenue) OVER (PARTITION BY dept_id) AS g FROM dm)
SELECT dept_id, month, revenue, running_revenue, {exact_round_sql("running_revenue", "g", 1, 100)} AS running_pct FROM r
"""


def order_totals_report(t: RetailTables) -> DataFrame:
    """Every order, any status, with line count, units and total (0 without lines)."""
    return order_totals(t.orders, t.order_items).select("order_id", "customer_id", "order_date", "status", "line_count", "units", "order_total")


ORDER_TOTALS_SQL = """
SELECT o.order_id, o.customer_id, o.order_date, o.status,
       COUNT(oi.order_id)::BIGINT AS line_count, COALESCE(SUM(oi.quantity), 0)::BIGINT AS units,
       COALESCE(SUM(oi.quantity * oi.unit_price), 0)::DECIMAL(38,2) AS order_total
FROM retail_orders o LEFT JOIN order_items oi ON o.order_id = oi.order_id
GROUP BY o.order_id, o.customer_id, o.order_date, o.status
"""


def revenue_by_status_month(t: RetailTables) -> DataFrame:
    """Orders, lines and revenue per month and stored status, to reconcile the status
    families (null status is one group)."""
    ot = order_totals(t.orders, t.order_items)
    return ot.groupBy(month_start("order_date").alias("month"), "status").agg(
        F.count(F.lit(1)).alias("n_orders"),
        F.sum("line_count").cast("long").alias("n_lines"),
        total(F.sum("order_total")).alias("revenue"),
    )


REVENUE_BY_STATUS_MONTH_SQL = """
SELECT date_trunc('month', o.order_date)::DATE AS month, o.status,
       COUNT(DISTINCT o.order_id)::BIGINT AS n_orders, COUNT(oi.order_id)::BIGINT AS n_lines,
       COALESCE(SUM(oi.quantity * oi.unit_price), 0)::DECIMAL(38,2) AS revenue
FROM retail_orders o LEFT JOIN order_items oi ON o.order_id = oi.order_id
GROUP BY 1, 2
"""


def orders_without_lines(t: RetailTables) -> DataFrame:
    """Orders that have no order lines, counted by month and stored status."""
    line_orders = t.order_items.select("order_id").distinct()
    return (
        t.orders.join(line_orders, "order_id", "left_anti")
        .groupBy(month_start("order_date").alias("month"), "status")
        .agg(F.count(F.lit(1)).alias("n_orders"))
    )


ORDERS_WITHOUT_LINES_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, status, COUNT(*)::BIGINT AS n_orders
FROM retail_orders o
WHERE NOT EXISTS (SELECT 1 FROM order_items oi WHERE oi.order_id = o.order_id)
GROUP BY 1, 2
"""


def monthly_active_customers(t: RetailTables) -> DataFrame:
    """Exact distinct customers with a completed order per month (unknown ids count)."""
    return (
        completed_orders(t.orders)
        .filter(F.col("customer_id").isNotNull())
        .select(month_start("order_date").alias("month"), "customer_id")
        .distinct()
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )


MONTHLY_ACTIVE_CUSTOMERS_SQL = """
SELECT date_trunc('month', order_date)::DATE AS month, COUNT(DISTINCT customer_id)::BIGINT AS active_customers
FROM retail_orders WHERE status = 'completed' AND customer_id IS NOT NULL
GROUP BY 1
"""


def cancellation_rate_by_month(t: RetailTables) -> DataFrame:
    """Share of each month's orders, any status, that are cancelled."""
    per_month = t.orders.groupBy(month_start("order_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n_orders"), F.count_if(F.col("status") == F.lit(CANCELLED)).alias("n_cancelled")
    )
    return per_month.select(
        "month",
        "n_orders",
        "n_cancelled",
        exact_round_ratio(F.col("n_cancelled").cast("decimal(38,0)"), F.col("n_orders").cast("decimal(38,0)"), 1, factor=100).alias("cancel_rate_pct"),
    )


CANCELLATION_RATE_BY_MONTH_SQL = f"""
WITH x AS (
  SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*)::BIGINT AS n_orders,
         COUNT(*) FILTER (WHERE status = 'cancelled')::BIGINT AS n_cancelled
  FROM retail_orders GROUP BY 1
)
SELECT month, n_orders, n_cancelled, {exact_round_sql("n_cancelled", "n_orders", 1, 100)} AS cancel_rate_pct FROM x
"""


def completed_order_values(t: RetailTables) -> DataFrame:
    """Completed orders that have lines, with month and order total (0 if every amount
    is null)."""
    lines = order_line_totals(t.order_items).select("order_id", "order_total")
    return (
        completed_orders(t.orders)
        .select("order_id", "customer_id", month_start("order_date").alias("month"))
        .join(lines, "order_id", "inner")
        .withColumn("order_total", F.coalesce("order_total", F.lit(0)).cast("decimal(38,2)"))
    )
