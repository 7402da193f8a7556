"""Shared roll-ups that the reports build on.

Every report that needs a figure per product, per order or per customer starts from
one of these. Each aggregates *before* it joins: order lines are summed by their key
with map-side partial aggregation, so a product or customer that holds a large share
of all lines is combined inside each task instead of landing in one shuffle partition,
and the following joins see one row per key on each side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import line_cents, money_from_cents, month_start, total
from tillroll.operators.skew import join_splitting_hot_keys
from tillroll.schema import COMPLETED
from tillroll.sources.tables import RetailTables


def lines_with_cents(order_items: DataFrame) -> DataFrame:
    """Order lines with ``cents``, the exact line amount in cents (see money)."""
    return order_items.withColumn("cents", line_cents())


def product_line_totals(order_items: DataFrame) -> DataFrame:
    """One row per product_id found on order lines, whatever the order's status:
    n_lines, units (sum of quantity) and revenue (sum of amounts, null if all null)."""
    return (
        lines_with_cents(order_items)
        .groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("n_lines"),
            F.sum("quantity").alias("units"),
            money_from_cents(F.sum("cents")).alias("revenue"),
        )
    )


def order_line_totals(order_items: DataFrame) -> DataFrame:
    """One row per order_id found on order lines: line_count, units, order_total
    (null if every amount is null) and n_amounts (lines with a non-null amount)."""
    return (
        lines_with_cents(order_items)
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.sum("quantity").alias("units"),
            money_from_cents(F.sum("cents")).alias("order_total"),
            F.count("cents").alias("n_amounts"),
        )
    )


def order_totals(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every order, any status, with its line count, units and total (0 without lines).
    Lines of unknown orders are left out."""
    lines = order_line_totals(order_items)
    return orders.join(lines, "order_id", "left").select(
        "order_id",
        "customer_id",
        "order_date",
        "status",
        F.coalesce("line_count", F.lit(0)).cast("long").alias("line_count"),
        F.coalesce("units", F.lit(0)).cast("long").alias("units"),
        F.coalesce("order_total", F.lit(0)).cast("decimal(38,2)").alias("order_total"),
        F.coalesce("n_amounts", F.lit(0)).cast("long").alias("n_amounts"),
    )


def completed_orders(orders: DataFrame) -> DataFrame:
    """Orders whose status is exactly 'completed'; other spellings are not valid."""
    return orders.filter(F.col("status") == F.lit(COMPLETED))


def customer_completed_spend(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Per customer_id with at least one completed order: n_completed (orders, with or
    without lines), spend (sum of its lines' amounts, null if none) and
    n_amounts (non-null line amounts) for per-line means."""
    done = completed_orders(orders).filter(F.col("customer_id").isNotNull())
    per_order = done.select("order_id", "customer_id").join(order_line_totals(order_items), "order_id", "left")
    return per_order.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_completed"),
        total(F.sum("order_total")).alias("spend"),
        F.coalesce(F.sum("n_amounts"), F.lit(0)).cast("long").alias("n_amounts"),
    )


def customers_with_spend(customers: DataFrame, orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Every customers row with completed_orders and total_spend (zeros included)."""
    spend = customer_completed_spend(orders, order_items)
    return customers.join(spend, "customer_id", "left").select(
        "customer_id",
        "full_name",
        "city",
        F.coalesce("n_completed", F.lit(0)).cast("long").alias("completed_orders"),
        F.coalesce("spend", F.lit(0)).cast("decimal(38,2)").alias("total_spend"),
        F.coalesce("n_amounts", F.lit(0)).cast("long").alias("n_amounts"),
    )


def completed_monthly_revenue(orders: DataFrame, order_items: DataFrame) -> DataFrame:
    """Completed revenue per month of order_date, for months with at least one line of
    a completed order. Revenue is null when every such amount is null."""
    per_order = order_line_totals(order_items).select("order_id", "order_total")
    done = completed_orders(orders).select("order_id", month_start("order_date").alias("month"))
    return done.join(per_order, "order_id", "inner").groupBy("month").agg(total(F.sum("order_total")).alias("revenue"))


def product_departments(products: DataFrame, departments: DataFrame) -> DataFrame:
    """Products that belong to a known department, with the department's name."""
    return products.join(departments, "dept_id", "inner")


def line_counts_by_product(order_items: DataFrame) -> DataFrame:
    """Number of order lines per product_id (``n``), for finding hot products."""
    return order_items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))


def completed_department_lines(orders: DataFrame, order_items: DataFrame, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Lines of completed orders with their month, department and amount in ``cents``
    (inner joins). The
    join to products stays per line, so products on a large share of lines are
    spread over several tasks (see ``skew``)."""
    done = completed_orders(orders).select("order_id", month_start("order_date").alias("month"))
    lines = lines_with_cents(order_items).select("order_id", "product_id", "cents")
    dims = product_departments(products, departments).select("product_id", "dept_id", "dept_name")
    return join_splitting_hot_keys(done.join(lines, "order_id", "inner"), dims, "product_id", line_counts_by_product(order_items))


def product_totals(t: RetailTables) -> DataFrame:
    """``product_line_totals`` of the tables, read back where it is stored."""
    return product_line_totals(t.order_items) if t.product_totals is None else t.product_totals


def customer_spend(t: RetailTables) -> DataFrame:
    """``customers_with_spend`` of the tables, read back where it is stored."""
    return customers_with_spend(t.customers, t.orders, t.order_items) if t.customer_spend is None else t.customer_spend


def monthly_revenue(t: RetailTables) -> DataFrame:
    """``completed_monthly_revenue`` of the tables, read back where it is stored."""
    return completed_monthly_revenue(t.orders, t.order_items) if t.monthly_revenue is None else t.monthly_revenue
