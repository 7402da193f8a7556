"""Results kept current from streams of order lines, price updates and restock requests.

* Revenue per product is a running aggregate held in Spark's state store; every
  micro-batch stores the keys it changed.
* Completed revenue per month adds up what each micro-batch stored per order, and takes
  the order headers as they are when it is read. So lines may arrive before their header,
  and an order counts from when it is completed.
* The current-price catalogue keeps, per product, the update with the greatest
  (changed_at, update_id) seen so far, so a late update never overwrites a later one
  and a re-delivered update changes nothing.
* Restocking adds each micro-batch's valid requests, summed per product, and stores
  refused requests with their reason. Sums add up, so the stored additions need no
  state; each micro-batch is stored once under its batch id.

All of them resume from their checkpoint after a stop without losing or re-counting
input, and their final stored result equals the batch job over the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillroll.functions.money import line_cents, money_from_cents, month_start
from tillroll.operators import maintenance
from tillroll.operators.rollups import completed_orders
from tillroll.schema import PRODUCTS
from tillroll.sources import store
from tillroll.streaming.feeds import append_changes, current_values, start_batches

PRODUCT_REVENUE_STATE = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("revenue", T.DecimalType(38, 2))])
ORDER_REVENUE = T.StructType([T.StructField("order_id", T.LongType()), T.StructField("revenue", T.DecimalType(38, 2))])
LATEST_PRICE_STATE = T.StructType(
    [
        T.StructField("product_id", T.LongType()),
        T.StructField("changed_at", T.TimestampType()),
        T.StructField("update_id", T.LongType()),
        T.StructField("new_price", T.DecimalType(12, 2)),
    ]
)
RESTOCK_ADDED = T.StructType([T.StructField("product_id", T.LongType()), T.StructField("added", T.LongType()), T.StructField("n_requests", T.LongType())])
RESTOCK_REJECTED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("product_id", T.LongType()),
        T.StructField("qty", T.IntegerType()),
        T.StructField("reason", T.StringType()),
    ]
)


def start_product_revenue(lines: DataFrame, target: str, available_now: bool = True) -> StreamingQuery:
    """Running revenue per product_id over streamed order lines of any status."""
    running = lines.groupBy("product_id").agg(money_from_cents(F.sum(line_cents())).alias("revenue"))
    return start_batches(running, append_changes(f"{target}/product_revenue"), f"{target}/_checkpoint", "update", available_now)


def product_revenue_result(spark: SparkSession, target: str, products: DataFrame, departments: DataFrame) -> DataFrame:
    """Revenue per product of a known department, 0 when it has no line yet."""
    current = current_values(spark, f"{target}/product_revenue", PRODUCT_REVENUE_STATE, ["product_id"])
    return (
        products.join(departments, "dept_id", "inner")
        .join(current, "product_id", "left")
        .select("product_id", "product_name", "dept_name", F.coalesce("revenue", F.lit(0)).cast("decimal(38,2)").alias("total_revenue"))
    )


def start_monthly_revenue(lines: DataFrame, target: str, available_now: bool = True) -> StreamingQuery:
    """Revenue per order of the streamed lines: each micro-batch's sums are stored once
    under its batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        sums = batch.where("order_id IS NOT NULL").groupBy("order_id").agg(money_from_cents(F.sum(line_cents())).alias("revenue"))
        store.append_batch(sums, f"{target}/order_revenue", batch_id)

    return start_batches(lines, handle, f"{target}/_checkpoint", "append", available_now)


def monthly_revenue_result(spark: SparkSession, target: str, orders: DataFrame) -> DataFrame:
    """Revenue per month of order_date over all streamed lines of the orders that are
    completed now."""
    sums = store.read_batches(spark, f"{target}/order_revenue", ORDER_REVENUE).groupBy("order_id").agg(F.sum("revenue").alias("revenue"))
    done = completed_orders(orders).select("order_id", month_start("order_date").alias("month"))
    return sums.join(done, "order_id").groupBy("month").agg(F.sum("revenue").cast("decimal(38,2)").alias("revenue"))


def start_price_upsert(updates: DataFrame, products: DataFrame, target: str, available_now: bool = True) -> StreamingQuery:
    """Latest price per known product from the streamed feed."""
    known = updates.join(products.select("product_id"), "product_id", "left_semi")
    latest = known.groupBy("product_id").agg(F.max(F.struct("changed_at", "update_id", "new_price")).alias("_m"))
    changes = latest.select("product_id", "_m.changed_at", "_m.update_id", "_m.new_price")
    return start_batches(changes, append_changes(f"{target}/latest_price"), f"{target}/_checkpoint", "update", available_now)


def price_upsert_result(spark: SparkSession, target: str, products: DataFrame) -> DataFrame:
    """The catalogue with every updated product at its latest streamed price."""
    current = current_values(spark, f"{target}/latest_price", LATEST_PRICE_STATE, ["product_id"]).select(
        "product_id", F.col("new_price").alias("_new"), F.lit(True).alias("_updated")
    )
    return (
        products.join(current, "product_id", "left")
        .withColumn("unit_price", F.when(F.col("_updated"), F.col("_new")).otherwise(F.col("unit_price")))
        .select(*PRODUCTS.fieldNames())
    )


def start_restock(requests: DataFrame, products: DataFrame, target: str, available_now: bool = True) -> StreamingQuery:
    """Apply streamed restock requests: per micro-batch, store the valid units per
    product and the refused requests, each once under the batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        added = maintenance.valid_restock_totals(products, batch).select("product_id", F.col("added").cast("long"), F.col("n_requests").cast("long"))
        store.append_batch(added, f"{target}/restock_added", batch_id)
        store.append_batch(maintenance.restock_rejects(products, batch), f"{target}/restock_rejects", batch_id)

    return start_batches(requests, handle, f"{target}/_checkpoint", "append", available_now)


def restock_result(spark: SparkSession, target: str, products: DataFrame) -> DataFrame:
    """The catalogue with every valid streamed request applied once."""
    added = store.read_batches(spark, f"{target}/restock_added", RESTOCK_ADDED).groupBy("product_id").agg(F.sum("added").alias("added"))
    stock = maintenance.checked_stock(F.col("stock_qty").cast("long") + F.coalesce(F.col("added"), F.lit(0)).cast("long"))
    return products.join(added, "product_id", "left").withColumn("stock_qty", stock).select(*PRODUCTS.fieldNames())


def restock_rejects_result(spark: SparkSession, target: str) -> DataFrame:
    return store.read_batches(spark, f"{target}/restock_rejects", RESTOCK_REJECTED)

MONTHLY_REVENUE_STREAM_SQL = """
SELECT date_trunc('month', o.order_date)::DATE AS month, SUM(oi.quantity * oi.unit_price)::DECIMAL(38,2) AS revenue
FROM order_items oi JOIN retail_orders o ON o.order_id = oi.order_id
WHERE o.status = 'completed'
GROUP BY 1
"""
