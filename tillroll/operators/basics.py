"""Small everyday reports, each built on one relational building block.

The larger reports combine projections, filters, joins, subqueries, aggregates,
windows, sorts and scalar functions; each function here is a short report over the
retail tables that uses one of them on its own, with DuckDB SQL that states the same
result. All of them read whole tables and use built-in expressions only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions.money import exact_round_mean, exact_round_ratio, exact_round_sql, line_amount, line_cents, money_from_cents, month_label, month_start, total
from tillroll.operators.ranking import asc, desc, global_ranks, grouped_row_numbers, materialize, ntile, percent_rank, top_n_per_group
from tillroll.operators.rollups import completed_orders, line_counts_by_product, order_line_totals, product_departments, product_totals
from tillroll.operators.skew import join_splitting_hot_keys
from tillroll.schema import PENDING
from tillroll.sources.tables import RetailTables

# Projections and filters --------------------------------------------------------


def line_amounts(t: RetailTables) -> DataFrame:
    """Every order line with its amount (projection with computed, renamed columns)."""
    return t.order_items.select("order_id", "product_id", F.col("quantity").alias("units"), line_amount().cast("decimal(38,2)").alias("line_amount"))


LINE_AMOUNTS_SQL = "SELECT order_id, product_id, quantity AS units, (quantity * unit_price)::DECIMAL(38,2) AS line_amount FROM order_items"


def products_with_stock_value(t: RetailTables) -> DataFrame:
    """Every catalogue column plus the catalogue value of the stock on hand."""
    return t.products.withColumn("stock_value", (F.col("stock_qty").cast("decimal(10,0)") * F.col("unit_price")).cast("decimal(38,2)"))


PRODUCTS_WITH_STOCK_VALUE_SQL = "SELECT *, (stock_qty * unit_price)::DECIMAL(38,2) AS stock_value FROM products"


def completed_order_headers(t: RetailTables) -> DataFrame:
    """Order headers whose status is exactly 'completed' (equality filter)."""
    return completed_orders(t.orders)


COMPLETED_ORDER_HEADERS_SQL = "SELECT * FROM retail_orders WHERE status = 'completed'"


def wholesale_lines(t: RetailTables, min_quantity: int = 100) -> DataFrame:
    """Order lines of at least ``min_quantity`` units (comparison filter)."""
    return t.order_items.filter(F.col("quantity") >= min_quantity)


WHOLESALE_LINES_SQL = "SELECT * FROM order_items WHERE quantity >= 100"


def old_pending_orders(t: RetailTables, days: int = 30) -> DataFrame:
    """Pending orders dated more than ``days`` before the latest order (conjunction)."""
    latest = t.orders.select(F.max("order_date")).scalar()
    return t.orders.filter((F.col("status") == F.lit(PENDING)) & (F.col("order_date") < F.date_sub(latest, days)))


OLD_PENDING_ORDERS_SQL = "SELECT * FROM retail_orders WHERE status = 'pending' AND order_date < (SELECT MAX(order_date) FROM retail_orders) - 30"


def busy_cities(t: RetailTables, min_customers: int = 50) -> DataFrame:
    """Cities with at least ``min_customers`` customers (filter on a group)."""
    return t.customers.groupBy("city").agg(F.count(F.lit(1)).alias("n_customers")).filter(F.col("n_customers") >= min_customers)


BUSY_CITIES_SQL = "SELECT city, COUNT(*)::BIGINT AS n_customers FROM customers GROUP BY city HAVING COUNT(*) >= 50"


# Joins ----------------------------------------------------------------------------


def order_line_details(t: RetailTables) -> DataFrame:
    """Lines with order date, product and department names (a chain of inner joins).
    Products on a large share of lines are spread over several tasks (see ``skew``)."""
    lines = t.order_items.select("order_id", "product_id", line_amount().cast("decimal(38,2)").alias("line_amount"))
    dated = lines.join(t.orders.select("order_id", "order_date"), "order_id", "inner")
    dims = product_departments(t.products, t.departments).select("product_id", "product_name", "dept_name")
    named = join_splitting_hot_keys(dated, dims, "product_id", line_counts_by_product(t.order_items))
    return named.select("order_id", "order_date", "product_name", "dept_name", "line_amount")


ORDER_LINE_DETAILS_SQL = """
SELECT oi.order_id, o.order_date, p.product_name, d.dept_name, (oi.quantity * oi.unit_price)::DECIMAL(38,2) AS line_amount
FROM order_items oi JOIN retail_orders o ON o.order_id = oi.order_id
JOIN products p ON p.product_id = oi.product_id JOIN departments d ON d.dept_id = p.dept_id
"""


def customer_order_counts(t: RetailTables) -> DataFrame:
    """Every customer with its number of orders of any status (left join, zeros kept)."""
    counts = t.orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_orders"))
    return t.customers.join(counts, "customer_id", "left").select("customer_id", "full_name", F.coalesce("n_orders", F.lit(0)).cast("long").alias("n_orders"))


CUSTOMER_ORDER_COUNTS_SQL = """
SELECT c.customer_id, c.full_name, COUNT(o.order_id)::BIGINT AS n_orders
FROM customers c LEFT JOIN retail_orders o ON o.customer_id = c.customer_id GROUP BY c.customer_id, c.full_name
"""


def customer_cancellations(t: RetailTables) -> DataFrame:
    """Every customer with its cancelled orders: the right side is filtered before the
    left join, so customers without cancellations stay with 0."""
    cancelled = t.orders.filter(F.col("status") == "cancelled").groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_cancelled"))
    return t.customers.join(cancelled, "customer_id", "left").select("customer_id", F.coalesce("n_cancelled", F.lit(0)).cast("long").alias("n_cancelled"))


CUSTOMER_CANCELLATIONS_SQL = """
SELECT c.customer_id, COUNT(o.order_id)::BIGINT AS n_cancelled
FROM customers c LEFT JOIN retail_orders o ON o.customer_id = c.customer_id AND o.status = 'cancelled' GROUP BY c.customer_id
"""


def customers_with_pending_orders(t: RetailTables) -> DataFrame:
    """Customers with at least one pending order and how many (inner join on a key and
    a predicate)."""
    pending = t.orders.filter(F.col("status") == F.lit(PENDING)).groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_pending"))
    return t.customers.join(pending, "customer_id", "inner").select("customer_id", "full_name", "n_pending")


CUSTOMERS_WITH_PENDING_ORDERS_SQL = """
SELECT c.customer_id, c.full_name, COUNT(*)::BIGINT AS n_pending
FROM customers c JOIN retail_orders o ON o.customer_id = c.customer_id AND o.status = 'pending' GROUP BY c.customer_id, c.full_name
"""


def dearest_products_per_department(t: RetailTables) -> DataFrame:
    """Products at their department's highest catalogue price, ties kept (a join back
    to the group maxima)."""
    known = product_departments(t.products, t.departments)
    top = known.groupBy("dept_id").agg(F.max("unit_price").alias("unit_price"))
    return known.join(top, ["dept_id", "unit_price"], "left_semi").select("dept_name", "product_id", "product_name", "unit_price")


DEAREST_PRODUCTS_PER_DEPARTMENT_SQL = """
WITH k AS (SELECT p.*, d.dept_name FROM products p JOIN departments d ON d.dept_id = p.dept_id),
m AS (SELECT dept_id, MAX(unit_price) AS unit_price FROM k GROUP BY dept_id)
SELECT k.dept_name, k.product_id, k.product_name, k.unit_price FROM k JOIN m ON k.dept_id = m.dept_id AND k.unit_price = m.unit_price
"""


# CTEs and subqueries ---------------------------------------------------------------


def busiest_months(t: RetailTables) -> DataFrame:
    """Months whose order count is at least 90% of the busiest month's (one named
    result read twice; the peak is a window over the monthly rows, one per month)."""
    monthly = t.orders.groupBy(month_start("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n_orders"))
    peak = F.max("n_orders").over(Window.partitionBy())
    return monthly.withColumn("_peak", peak).filter(F.col("n_orders") * 10 >= F.col("_peak") * 9).drop("_peak")


BUSIEST_MONTHS_SQL = """
WITH m AS (SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*)::BIGINT AS n_orders FROM retail_orders GROUP BY 1)
SELECT * FROM m WHERE n_orders * 10 >= (SELECT MAX(n_orders) FROM m) * 9
"""


def department_best_months(t: RetailTables) -> DataFrame:
    """Each department's month with the most units sold over all statuses, ties kept
    (results built on one another)."""
    lines = t.order_items.select("order_id", "product_id", "quantity")
    monthly = (
        lines.join(t.orders.select("order_id", month_start("order_date").alias("month")), "order_id", "inner")
        .groupBy("product_id", "month")
        .agg(F.sum("quantity").alias("units"))
        .join(t.products.select("product_id", "dept_id"), "product_id", "inner")
        .groupBy("dept_id", "month")
        .agg(F.sum("units").cast("long").alias("units"))
    )
    best = monthly.groupBy("dept_id").agg(F.max("units").alias("units"))
    return monthly.join(best, ["dept_id", "units"], "left_semi").join(t.departments, "dept_id", "inner").select("dept_name", "month", "units")


DEPARTMENT_BEST_MONTHS_SQL = """
WITH u AS (
  SELECT p.dept_id, date_trunc('month', o.order_date)::DATE AS month, SUM(oi.quantity)::BIGINT AS units
  FROM order_items oi JOIN retail_orders o ON o.order_id = oi.order_id JOIN products p ON p.product_id = oi.product_id
  GROUP BY 1, 2
), b AS (SELECT dept_id, MAX(units) AS units FROM u GROUP BY dept_id)
SELECT d.dept_name, u.month, u.units FROM u JOIN b ON u.dept_id = b.dept_id AND u.units = b.units JOIN departments d ON d.dept_id = u.dept_id
"""


def orders_above_mean_total(t: RetailTables) -> DataFrame:
    """Orders (with lines) whose total is strictly above the exact mean order total
    (a comparison with one global value)."""
    totals = materialize(
        order_line_totals(t.order_items).filter(F.col("order_total").isNotNull()).join(t.orders.select("order_id"), "order_id", "left_semi").select("order_id", "order_total")
    )
    n, grand = totals.agg(F.count(F.lit(1)), total(F.sum("order_total"))).first()
    return totals.filter(F.col("order_total") * F.lit(n).cast("decimal(20,0)") > F.lit(grand).cast("decimal(38,2)"))


ORDERS_ABOVE_MEAN_TOTAL_SQL = """
WITH t AS (
  SELECT oi.order_id, SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS order_total
  FROM order_items oi WHERE oi.order_id IN (SELECT order_id FROM retail_orders) GROUP BY oi.order_id
  HAVING SUM(oi.quantity * oi.unit_price) IS NOT NULL
)
SELECT order_id, order_total FROM t WHERE order_total * (SELECT COUNT(*) FROM t) > (SELECT SUM(order_total) FROM t)
"""


def products_below_category_average(t: RetailTables) -> DataFrame:
    """Products priced strictly below the mean catalogue price of their category (a
    comparison with the row's own group, decorrelated into an aggregate and a join)."""
    stats = t.products.filter(F.col("category").isNotNull()).groupBy("category").agg(F.sum("unit_price").alias("_s"), F.count("unit_price").alias("_n"))
    return (
        t.products.join(stats, "category", "inner")
        .filter(F.col("unit_price") * F.col("_n").cast("decimal(20,0)") < F.col("_s"))
        .select("product_id", "product_name", "category", "unit_price")
    )


PRODUCTS_BELOW_CATEGORY_AVERAGE_SQL = """
SELECT p.product_id, p.product_name, p.category, p.unit_price FROM products p
WHERE p.unit_price * (SELECT COUNT(unit_price) FROM products q WHERE q.category = p.category)
    < (SELECT SUM(unit_price) FROM products q WHERE q.category = p.category)
"""


# Aggregations -------------------------------------------------------------------------


def revenue_by_department_category(t: RetailTables) -> DataFrame:
    """Revenue per (department, category), all statuses (grouping on two columns)."""
    sold = product_totals(t).select("product_id", "revenue")
    return (
        sold.join(product_departments(t.products, t.departments), "product_id", "inner")
        .groupBy("dept_id", "dept_name", "category")
        .agg(total(F.sum("revenue")).alias("revenue"))
        .drop("dept_id")
    )


REVENUE_BY_DEPARTMENT_CATEGORY_SQL = """
SELECT d.dept_name, p.category, SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS revenue
FROM order_items oi JOIN products p ON p.product_id = oi.product_id JOIN departments d ON d.dept_id = p.dept_id
GROUP BY d.dept_id, d.dept_name, p.category
"""


def orders_per_year(t: RetailTables) -> DataFrame:
    """Orders per calendar year (grouping on an expression)."""
    return t.orders.groupBy(F.year("order_date").alias("year")).agg(F.count(F.lit(1)).alias("n_orders"))


ORDERS_PER_YEAR_SQL = "SELECT year(order_date)::INTEGER AS year, COUNT(*)::BIGINT AS n_orders FROM retail_orders GROUP BY 1"


def sales_totals(t: RetailTables) -> DataFrame:
    """One row: orders, lines, units and revenue over everything (a global aggregate,
    one row even on empty input)."""
    lines = t.order_items.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.coalesce(F.sum("quantity"), F.lit(0)).cast("long").alias("units"),
        money_from_cents(F.coalesce(F.sum(line_cents()), F.lit(0))).alias("revenue"),
    )
    n_orders = t.orders.select(F.count(F.lit(1))).scalar()
    return lines.select(n_orders.alias("n_orders"), "n_lines", "units", "revenue")


SALES_TOTALS_SQL = """
SELECT (SELECT COUNT(*) FROM retail_orders)::BIGINT AS n_orders, (SELECT COUNT(*) FROM order_items)::BIGINT AS n_lines,
       (SELECT COALESCE(SUM(quantity), 0) FROM order_items)::BIGINT AS units,
       (SELECT COALESCE(SUM(quantity * unit_price), 0) FROM order_items)::DECIMAL(38,2) AS revenue
"""


def revenue_by_status(t: RetailTables) -> DataFrame:
    """Line revenue per stored order status (a sum per group; null if all null)."""
    lines = order_line_totals(t.order_items).select("order_id", "order_total")
    return t.orders.join(lines, "order_id", "inner").groupBy("status").agg(total(F.sum("order_total")).alias("revenue"))


REVENUE_BY_STATUS_SQL = """
SELECT o.status, SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS revenue
FROM retail_orders o JOIN order_items oi ON oi.order_id = o.order_id GROUP BY o.status
"""


def mean_line_price_by_product(t: RetailTables) -> DataFrame:
    """Mean price charged per line for each product, to 2 places from the exact mean."""
    per = t.order_items.groupBy("product_id").agg(F.sum("unit_price").alias("_s"), F.count("unit_price").alias("_n"))
    return per.select("product_id", F.when(F.col("_n") > 0, exact_round_mean("_s", "_n", 2)).alias("mean_price"))


MEAN_LINE_PRICE_BY_PRODUCT_SQL = f"""
WITH s AS (SELECT product_id, SUM(unit_price) AS s, COUNT(unit_price) AS n FROM order_items GROUP BY product_id)
SELECT product_id, {exact_round_sql("s", "n", 2)} AS mean_price FROM s
"""


def last_order_per_customer(t: RetailTables) -> DataFrame:
    """Latest order date per customer id on orders (a maximum per group)."""
    return t.orders.filter(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(F.max("order_date").alias("last_order_date"))


LAST_ORDER_PER_CUSTOMER_SQL = "SELECT customer_id, MAX(order_date) AS last_order_date FROM retail_orders WHERE customer_id IS NOT NULL GROUP BY customer_id"


def products_sold_per_month(t: RetailTables) -> DataFrame:
    """Exact number of distinct products on the lines of each month's orders."""
    pairs = t.order_items.select("order_id", "product_id").join(t.orders.select("order_id", month_start("order_date").alias("month")), "order_id", "inner")
    return pairs.select("month", "product_id").distinct().groupBy("month").agg(F.count(F.lit(1)).alias("n_products"))


PRODUCTS_SOLD_PER_MONTH_SQL = """
SELECT date_trunc('month', o.order_date)::DATE AS month, COUNT(DISTINCT oi.product_id)::BIGINT AS n_products
FROM order_items oi JOIN retail_orders o ON o.order_id = oi.order_id GROUP BY 1
"""


def city_order_profile(t: RetailTables) -> DataFrame:
    """Per city: distinct ordering customers, distinct orders and line revenue, all
    statuses (several distinct counts in one grouping, computed by rolling up per
    order and per customer first)."""
    lines = order_line_totals(t.order_items).select("order_id", "order_total")
    per_customer = (
        t.orders.filter(F.col("customer_id").isNotNull())
        .join(lines, "order_id", "left")
        .groupBy("customer_id")
        .agg(F.count(F.lit(1)).alias("n_orders"), total(F.sum("order_total")).alias("revenue"))
    )
    return (
        per_customer.join(t.customers.select("customer_id", "city"), "customer_id", "inner")
        .groupBy("city")
        .agg(F.count(F.lit(1)).alias("n_customers"), F.sum("n_orders").cast("long").alias("n_orders"), total(F.sum("revenue")).alias("revenue"))
    )


CITY_ORDER_PROFILE_SQL = """
SELECT c.city, COUNT(DISTINCT o.customer_id)::BIGINT AS n_customers, COUNT(DISTINCT o.order_id)::BIGINT AS n_orders,
       SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS revenue
FROM retail_orders o JOIN customers c ON c.customer_id = o.customer_id LEFT JOIN order_items oi ON oi.order_id = o.order_id
GROUP BY c.city
"""


# Windows ---------------------------------------------------------------------------


def category_revenue_share(t: RetailTables) -> DataFrame:
    """Revenue per category and its percent of all revenue (a grand total on each
    group; the window runs over one row per category)."""
    sold = product_totals(t).select("product_id", "revenue")
    per_cat = sold.join(t.products.select("product_id", "category"), "product_id", "inner").groupBy("category").agg(total(F.sum("revenue")).alias("revenue"))
    return per_cat.select("category", "revenue", exact_round_ratio(F.col("revenue"), F.sum("revenue").over(Window.partitionBy()), 1, factor=100).alias("pct_of_total"))


CATEGORY_REVENUE_SHARE_SQL = f"""
WITH c AS (
  SELECT p.category, SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS revenue
  FROM order_items oi JOIN products p ON p.product_id = oi.product_id GROUP BY p.category
), g AS (SELECT SUM(revenue) AS g FROM c)
SELECT category, revenue, {exact_round_sql("revenue", "g", 1, 100)} AS pct_of_total FROM c, g
"""


def monthly_order_change(t: RetailTables) -> DataFrame:
    """Orders per month with the previous month's count (previous row's value)."""
    monthly = t.orders.groupBy(month_start("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n_orders"))
    return monthly.withColumn("prev_n_orders", F.lag("n_orders").over(Window.orderBy("month")))


MONTHLY_ORDER_CHANGE_SQL = """
WITH m AS (SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*)::BIGINT AS n_orders FROM retail_orders GROUP BY 1)
SELECT month, n_orders, LAG(n_orders) OVER (ORDER BY month) AS prev_n_orders FROM m
"""


def customer_order_sequence(t: RetailTables) -> DataFrame:
    """Each customer's orders numbered 1, 2, ... by date, then order id (row numbers
    within a group). The wholesale customer's many orders are numbered across
    several tasks rather than in one."""
    mine = t.orders.filter(F.col("customer_id").isNotNull()).select("customer_id", "order_id", "order_date")
    return grouped_row_numbers(mine, ["customer_id"], [asc("order_date"), asc("order_id")], "order_number")


CUSTOMER_ORDER_SEQUENCE_SQL = """
SELECT customer_id, order_id, order_date, (ROW_NUMBER() OVER (PARTITION BY customer_id ORDER BY order_date, order_id))::BIGINT AS order_number
FROM retail_orders WHERE customer_id IS NOT NULL
"""


def cumulative_orders(t: RetailTables) -> DataFrame:
    """Orders per month and the running count since the first month (a cumulative sum
    whose default frame includes tied months)."""
    monthly = t.orders.groupBy(month_start("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n_orders"))
    return monthly.withColumn("running_orders", F.sum("n_orders").over(Window.orderBy("month")).cast("long"))


CUMULATIVE_ORDERS_SQL = """
WITH m AS (SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*)::BIGINT AS n_orders FROM retail_orders GROUP BY 1)
SELECT month, n_orders, (SUM(n_orders) OVER (ORDER BY month))::BIGINT AS running_orders FROM m
"""


def _product_units(t: RetailTables) -> DataFrame:
    return product_totals(t).select("product_id", F.col("units").cast("long").alias("units")).join(t.products.select("product_id"), "product_id", "left_semi")


def product_units_rank(t: RetailTables) -> DataFrame:
    """Sold products ranked by units, most first, with gaps after ties (whole-table
    rank, computed without a single-task window)."""
    ranked = global_ranks(_product_units(t), [desc("units")], [asc("product_id")])
    return ranked.select("product_id", "units", F.col("rank").alias("units_rank"))


PRODUCT_UNITS_RANK_SQL = """
WITH u AS (SELECT product_id, SUM(quantity)::BIGINT AS units FROM order_items WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id)
SELECT product_id, units, (RANK() OVER (ORDER BY units DESC NULLS LAST))::BIGINT AS units_rank FROM u
"""


def product_units_dense_rank(t: RetailTables) -> DataFrame:
    """Sold products by units with ranks without gaps."""
    ranked = global_ranks(_product_units(t), [desc("units")], [asc("product_id")])
    return ranked.select("product_id", "units", F.col("dense_rank").alias("units_dense_rank"))


PRODUCT_UNITS_DENSE_RANK_SQL = """
WITH u AS (SELECT product_id, SUM(quantity)::BIGINT AS units FROM order_items WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id)
SELECT product_id, units, (DENSE_RANK() OVER (ORDER BY units DESC NULLS LAST))::BIGINT AS units_dense_rank FROM u
"""


def product_units_percent_rank(t: RetailTables) -> DataFrame:
    """Sold products by units with percent rank (rank - 1) / (n - 1)."""
    ranked = global_ranks(_product_units(t), [desc("units")], [asc("product_id")])
    return ranked.select("product_id", "units", percent_rank("rank", "n_rows").alias("units_percent_rank"))


PRODUCT_UNITS_PERCENT_RANK_SQL = """
WITH u AS (SELECT product_id, SUM(quantity)::BIGINT AS units FROM order_items WHERE product_id IN (SELECT product_id FROM products) GROUP BY product_id)
SELECT product_id, units, (PERCENT_RANK() OVER (ORDER BY units DESC NULLS LAST))::DOUBLE AS units_percent_rank FROM u
"""


def customer_spend_deciles(t: RetailTables) -> DataFrame:
    """Customers in ten near-equal spend bands, 1 the highest (NTILE over the whole
    table without a single-task window)."""
    from tillroll.operators.rollups import customer_spend

    spend = customer_spend(t).select("customer_id", "total_spend")
    ranked = global_ranks(spend, [desc("total_spend")], [asc("customer_id")])
    return ranked.select("customer_id", "total_spend", ntile("row_number", "n_rows", 10).alias("decile"))


CUSTOMER_SPEND_DECILES_SQL = """
WITH s AS (
  SELECT c.customer_id, COALESCE(SUM(oi.quantity * oi.unit_price), 0)::DECIMAL(38,2) AS total_spend
  FROM customers c LEFT JOIN retail_orders o ON o.customer_id = c.customer_id AND o.status = 'completed'
  LEFT JOIN order_items oi ON oi.order_id = o.order_id GROUP BY c.customer_id
)
SELECT customer_id, total_spend, (NTILE(10) OVER (ORDER BY total_spend DESC, customer_id))::INTEGER AS decile FROM s
"""


# Sorts and top-k --------------------------------------------------------------------


def products_by_price(t: RetailTables) -> DataFrame:
    """The catalogue, dearest first, null prices last (a sort on one key)."""
    return t.products.select("product_id", "product_name", "unit_price").orderBy(F.col("unit_price").desc_nulls_last(), F.col("product_id"))


PRODUCTS_BY_PRICE_SQL = "SELECT product_id, product_name, unit_price FROM products ORDER BY unit_price DESC NULLS LAST, product_id"


def orders_by_date(t: RetailTables) -> DataFrame:
    """Order headers by date, newest order id first within a day (two keys, two
    directions)."""
    return t.orders.orderBy(F.col("order_date").asc_nulls_last(), F.col("order_id").desc())


ORDERS_BY_DATE_SQL = "SELECT * FROM retail_orders ORDER BY order_date ASC NULLS LAST, order_id DESC"


def largest_lines_per_month(t: RetailTables, k: int = 5) -> DataFrame:
    """The ``k`` largest lines of each month by amount (ties by order and product id);
    only k rows per month leave each task."""
    lines = t.order_items.select("order_id", "product_id", "quantity", line_amount().cast("decimal(38,2)").alias("line_amount"))
    dated = lines.join(t.orders.select("order_id", month_start("order_date").alias("month")), "order_id", "inner").filter(F.col("line_amount").isNotNull())
    ranked = top_n_per_group(dated, ["month"], [desc("line_amount"), asc("order_id"), asc("product_id"), asc("quantity")], k)
    return ranked.select("month", "rank", "order_id", "product_id", "line_amount")


LARGEST_LINES_PER_MONTH_SQL = """
WITH l AS (
  SELECT date_trunc('month', o.order_date)::DATE AS month, oi.order_id, oi.product_id, oi.quantity, (oi.quantity * oi.unit_price)::DECIMAL(38,2) AS line_amount
  FROM order_items oi JOIN retail_orders o ON o.order_id = oi.order_id WHERE oi.quantity * oi.unit_price IS NOT NULL
), k AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY month ORDER BY line_amount DESC, order_id, product_id, quantity) AS rn FROM l)
SELECT month, rn::BIGINT AS rank, order_id, product_id, line_amount FROM k WHERE rn <= 5
"""


# Scalar functions -------------------------------------------------------------------


def line_price_differences(t: RetailTables) -> DataFrame:
    """Per line, the amount charged above (or below) the catalogue price: quantity
    times (line price minus catalogue price). Products on a large share of lines are
    spread over several tasks (see ``skew``)."""
    catalogue = t.products.select("product_id", F.col("unit_price").alias("catalogue_price"))
    return join_splitting_hot_keys(t.order_items, catalogue, "product_id", line_counts_by_product(t.order_items)).select(
        "order_id", "product_id", (F.col("quantity").cast("decimal(10,0)") * (F.col("unit_price") - F.col("catalogue_price"))).cast("decimal(38,2)").alias("difference")
    )


LINE_PRICE_DIFFERENCES_SQL = """
SELECT oi.order_id, oi.product_id, (oi.quantity * (oi.unit_price - p.unit_price))::DECIMAL(38,2) AS difference
FROM order_items oi JOIN products p ON p.product_id = oi.product_id
"""


def department_mean_prices(t: RetailTables) -> DataFrame:
    """Mean catalogue price per department rounded half away from zero to 2 places."""
    per = t.products.groupBy("dept_id").agg(F.sum("unit_price").alias("_s"), F.count("unit_price").alias("_n"))
    return per.join(t.departments, "dept_id", "inner").select("dept_name", F.when(F.col("_n") > 0, exact_round_mean("_s", "_n", 2)).alias("mean_price"))


DEPARTMENT_MEAN_PRICES_SQL = f"""
WITH s AS (SELECT dept_id, SUM(unit_price) AS s, COUNT(unit_price) AS n FROM products GROUP BY dept_id)
SELECT d.dept_name, {exact_round_sql("s.s", "s.n", 2)} AS mean_price FROM s JOIN departments d ON d.dept_id = s.dept_id
"""


def stock_on_hand(t: RetailTables) -> DataFrame:
    """Every product's stock with an unknown stock counted as 0 (first non-null)."""
    return t.products.select("product_id", F.coalesce("stock_qty", F.lit(0)).alias("stock_qty"))


STOCK_ON_HAND_SQL = "SELECT product_id, COALESCE(stock_qty, 0)::INTEGER AS stock_qty FROM products"


def units_per_line(t: RetailTables) -> DataFrame:
    """Mean units per line for each order, null for an order whose lines have no
    quantities (a divisor guarded against 0)."""
    per = t.order_items.groupBy("order_id").agg(F.sum("quantity").alias("_u"), F.count("quantity").alias("_n"))
    return per.select("order_id", exact_round_ratio(F.col("_u").cast("decimal(38,0)"), F.nullif(F.col("_n"), F.lit(0)).cast("decimal(38,0)"), 2).alias("units_per_line"))


UNITS_PER_LINE_SQL = f"""
WITH s AS (SELECT order_id, SUM(quantity) AS u, COUNT(quantity) AS n FROM order_items GROUP BY order_id)
SELECT order_id, {exact_round_sql("u", "NULLIF(n, 0)", 2)} AS units_per_line FROM s
"""


def order_size_bands(t: RetailTables) -> DataFrame:
    """Orders counted per size band of their total: 'small' under 100, 'medium' under
    1,000, 'large' otherwise, 'empty' without amounts (a value picked by condition)."""
    totals = order_line_totals(t.order_items).select("order_id", "order_total")
    band = (
        F.when(F.col("order_total").isNull(), "empty")
        .when(F.col("order_total") < 100, "small")
        .when(F.col("order_total") < 1000, "medium")
        .otherwise("large")
    )
    return t.orders.select("order_id").join(totals, "order_id", "left").groupBy(band.alias("band")).agg(F.count(F.lit(1)).alias("n_orders"))


ORDER_SIZE_BANDS_SQL = """
WITH t AS (
  SELECT o.order_id, SUM(oi.quantity * oi.unit_price) AS total FROM retail_orders o LEFT JOIN order_items oi ON oi.order_id = o.order_id GROUP BY o.order_id
)
SELECT CASE WHEN total IS NULL THEN 'empty' WHEN total < 100 THEN 'small' WHEN total < 1000 THEN 'medium' ELSE 'large' END AS band, COUNT(*)::BIGINT AS n_orders
FROM t GROUP BY 1
"""


def orders_per_month(t: RetailTables) -> DataFrame:
    """Orders per month, the month as its first day (truncation to the month)."""
    return t.orders.groupBy(month_start("order_date").alias("month")).agg(F.count(F.lit(1)).alias("n_orders"))


ORDERS_PER_MONTH_SQL = "SELECT date_trunc('month', order_date)::DATE AS month, COUNT(*)::BIGINT AS n_orders FROM retail_orders GROUP BY 1"


def price_updates_per_day(t: RetailTables) -> DataFrame:
    """Distinct price updates per UTC calendar day of changed_at (an instant cast to
    its date)."""
    from tillroll.functions.money import utc_date

    return t.price_updates.select("update_id", utc_date("changed_at").alias("day")).distinct().groupBy("day").agg(F.count(F.lit(1)).alias("n_updates"))


PRICE_UPDATES_PER_DAY_SQL = """
SELECT timezone('UTC', changed_at)::DATE AS day, COUNT(DISTINCT update_id)::BIGINT AS n_updates FROM price_updates GROUP BY 1
"""


def month_labels(t: RetailTables) -> DataFrame:
    """The months that have orders with their English labels such as 'Jan 2024'."""
    return t.orders.select(month_start("order_date").alias("month")).distinct().select("month", month_label("month").alias("label"))


MONTH_LABELS_SQL = "SELECT DISTINCT date_trunc('month', order_date)::DATE AS month, strftime(date_trunc('month', order_date), '%b %Y') AS label FROM retail_orders"


def orders_dated_before_today(t: RetailTables) -> DataFrame:
    """One row: orders dated before today and orders dated after it (a comparison with
    the current date, stable for past data)."""
    return t.orders.agg(
        F.count_if(F.col("order_date") < F.current_date()).alias("before_today"),
        F.count_if(F.col("order_date") > F.current_date()).alias("after_today"),
    )


ORDERS_DATED_BEFORE_TODAY_SQL = """
SELECT COUNT(*) FILTER (WHERE order_date < current_date)::BIGINT AS before_today,
       COUNT(*) FILTER (WHERE order_date > current_date)::BIGINT AS after_today FROM retail_orders
"""


def last_week_orders(t: RetailTables, days: int = 7) -> DataFrame:
    """Orders placed in the ``days`` days up to the latest order date (going back a
    number of days)."""
    latest = t.orders.select(F.max("order_date")).scalar()
    return t.orders.filter(F.col("order_date") > F.date_sub(latest, days))


LAST_WEEK_ORDERS_SQL = "SELECT * FROM retail_orders WHERE order_date > (SELECT MAX(order_date) FROM retail_orders) - 7"


# Scans and stored tables -----------------------------------------------------------

TABLE_SCAN_SQL = "SELECT * FROM order_items"

CREATE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, COUNT(*)::BIGINT AS rows_stored FROM {t}" for t in ("departments", "products", "customers", "retail_orders", "order_items")
)

INSERT_ROWS_SQL = "SELECT * FROM restock_requests"
