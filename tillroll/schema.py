"""Declared schemas of the retail tables.

Every table is read with one of these schemas; types are never inferred. Money is
``decimal(12,2)`` on the way in and ``decimal(38,2)`` for every total, so sums of
line amounts stay exact at any scale.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
TOTAL = T.DecimalType(38, 2)
PERCENT = T.DecimalType(38, 1)

# The three order states the till writes; any other spelling is invalid.
COMPLETED = "completed"
CANCELLED = "cancelled"
PENDING = "pending"
VALID_STATUSES = (COMPLETED, CANCELLED, PENDING)

DEPARTMENTS = T.StructType(
    [
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("dept_name", T.StringType()),
    ]
)

PRODUCTS = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("product_name", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("dept_id", T.IntegerType()),
        T.StructField("unit_price", MONEY),
        T.StructField("stock_qty", T.IntegerType()),
    ]
)

CUSTOMERS = T.StructType(
    [
        T.StructField("customer_id", T.LongType()),
        T.StructField("full_name", T.StringType()),
        T.StructField("city", T.StringType()),
    ]
)

ORDERS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("customer_id", T.LongType()),
        T.StructField("order_date", T.DateType()),
        T.StructField("status", T.StringType()),
    ]
)

ORDER_ITEMS = T.StructType(
    [
        T.StructField("order_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", MONEY),
    ]
)

RESTOCK_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

PRICE_UPDATES = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("new_price", MONEY),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

STOCK_MOVEMENTS = T.StructType(
    [
        T.StructField("movement_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty_change", T.IntegerType()),
        T.StructField("moved_at", T.TimestampType()),
    ]
)

PRICE_AUDIT = T.StructType(
    [
        T.StructField("update_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("old_price", MONEY),
        T.StructField("new_price", MONEY),
        T.StructField("changed_at", T.TimestampType()),
    ]
)

# Stored table name -> declared schema.
SCHEMAS: dict[str, T.StructType] = {
    "departments": DEPARTMENTS,
    "products": PRODUCTS,
    "customers": CUSTOMERS,
    "retail_orders": ORDERS,
    "order_items": ORDER_ITEMS,
    "restock_requests": RESTOCK_REQUESTS,
    "price_updates": PRICE_UPDATES,
    "stock_movements": STOCK_MOVEMENTS,
}

# The five base tables of the reporting layer, parents before children.
BASE_TABLES = ("departments", "products", "customers", "retail_orders", "order_items")

# Key column of each keyed table.
KEYS = {
    "departments": "dept_id",
    "products": "product_id",
    "customers": "customer_id",
    "retail_orders": "order_id",
    "restock_requests": "request_id",
}

# (child table, child column, parent table, parent column), checked in this order.
REFERENCES = (
    ("products", "dept_id", "departments", "dept_id"),
    ("retail_orders", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "retail_orders", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
)
