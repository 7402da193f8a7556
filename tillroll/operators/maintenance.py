"""Table maintenance: restocking, stale-order cancellation and catalogue prices.

Stored Parquet tables are not updated in place. Each job takes a snapshot and
returns the whole new snapshot, which the caller stores in a new folder; the input
is never touched, so a failed run leaves nothing half-written and a retry starts
from the same input.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.operators.skew import join_splitting_hot_keys
from tillroll.schema import CANCELLED, PENDING, PRODUCTS


INVALID_QUANTITY = "invalid_quantity"
UNKNOWN_PRODUCT = "unknown_product"


class RestockRefused(ValueError):
    """A restock call that the procedure refuses: bad quantity or unknown product."""


def restock_product(products: DataFrame, product_id: int, qty: int | None) -> DataFrame:
    """Add ``qty`` units to one product's stock and return the new catalogue.

    The quantity is checked first (null or below 1 is refused), then the product id
    (an unknown id is refused), both before anything is computed or stored. A null
    stock stays null; an overflowing stock fails the job. The caller stores the result
    and logs the restock once it is stored."""
    if qty is None or qty < 1:
        raise RestockRefused(f"cannot book a delivery of {qty} units for product {product_id}: it has to add stock")
    if product_id is None or products.filter(F.col("product_id") == F.lit(product_id).cast("long")).isEmpty():
        raise RestockRefused(f"no catalogue row has the id {product_id}; nothing was booked")
    hit = F.col("product_id") == F.lit(product_id).cast("long")
    raised = checked_stock(F.col("stock_qty").cast("long") + F.lit(qty).cast("long"))
    out = products.withColumn("stock_qty", F.when(hit, raised).otherwise(F.col("stock_qty")))
    return out.select(*PRODUCTS.fieldNames())


INT_MAX = 2**31 - 1


def checked_stock(units: Column) -> Column:
    """A stock level computed as a long, back to int; a value outside the int range
    fails the job whatever the session's overflow setting."""
    return F.when((units > F.lit(INT_MAX)) | (units < F.lit(-INT_MAX - 1)), F.raise_error(F.lit("stock_qty overflows int"))).otherwise(units).cast("int")


def valid_quantity(qty: Column | str = "qty") -> Column:
    q = F.col(qty) if isinstance(qty, str) else qty
    return q.isNotNull() & (q >= 1)


def restock_rejects(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Requests the restock procedure would refuse, with the first failing check:
    'invalid_quantity' (null or below 1), else 'unknown_product'."""
    known = products.select("product_id").withColumn("_known", F.lit(True))
    counts = requests.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
    checked = join_splitting_hot_keys(requests, known, "product_id", counts, "left")
    reason = F.when(~valid_quantity(), F.lit(INVALID_QUANTITY)).when(F.col("_known").isNull(), F.lit(UNKNOWN_PRODUCT))
    return checked.withColumn("reason", reason).filter(F.col("reason").isNotNull()).select("request_id", "product_id", "qty", "reason")


def valid_restock_totals(products: DataFrame, requests: DataFrame) -> DataFrame:
    """Units to add per known product from its valid requests (summed per product
    before the catalogue join, so a much-requested product costs nothing extra)."""
    per_product = requests.filter(valid_quantity()).groupBy("product_id").agg(F.sum("qty").alias("added"), F.count(F.lit(1)).alias("n_requests"))
    return per_product.join(products.select("product_id"), "product_id", "left_semi")


def restock_batch(products: DataFrame, requests: DataFrame) -> DataFrame:
    """The morning restock: every valid request applied at once, the same as calling
    ``restock_product`` once per request and skipping refusals. Repeats add up; order
    does not matter; a null stock stays null; an overflow fails the job."""
    added = valid_restock_totals(products, requests).select("product_id", "added")
    stock = checked_stock(F.col("stock_qty").cast("long") + F.coalesce(F.col("added"), F.lit(0)).cast("long"))
    return products.join(added, "product_id", "left").withColumn("stock_qty", stock).select(*PRODUCTS.fieldNames())


def _as_date(as_of) -> Column:
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, Column):
        return as_of
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of).cast("date")


def stale_condition(as_of=None, days: int = 7) -> Column:
    """Pending (exactly) and dated strictly before ``as_of`` minus ``days``: an order
    exactly ``days`` old stays pending."""
    return (F.col("status") == F.lit(PENDING)) & (F.col("order_date") < F.date_sub(_as_date(as_of), days))


def resolve_as_of(as_of) -> dt.date | Column:
    """Fix ``as_of`` once per run: today when not given."""
    return dt.datetime.now(dt.timezone.utc).date() if as_of is None else as_of


def cancel_stale_orders(orders: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """Every order, with pending orders older than ``days`` before ``as_of`` set to
    'cancelled'. Other spellings and null stay as they are; running it again on its
    output changes nothing."""
    as_of = resolve_as_of(as_of)
    return orders.withColumn("status", F.when(stale_condition(as_of, days), F.lit(CANCELLED)).otherwise(F.col("status")))


def stale_order_count(orders: DataFrame, as_of=None, days: int = 7) -> DataFrame:
    """One row: how many orders ``cancel_stale_orders`` changes (0 is a valid answer)."""
    as_of = resolve_as_of(as_of)
    return orders.agg(F.count_if(stale_condition(as_of, days)).cast("long").alias("cancelled_count"))


def _update_order() -> Column:
    return F.struct(F.col("changed_at"), F.col("update_id"))


def latest_prices(updates: DataFrame, at=None) -> DataFrame:
    """Per product_id: the price of its update with the greatest (changed_at,
    update_id), optionally only among updates not after ``at``. Re-delivered copies
    change nothing, so no de-duplication pass is needed; ``max_by`` aggregates
    partially inside each task, so a product with many updates is not a hot spot."""
    if at is not None:
        updates = updates.filter(F.col("changed_at") <= F.lit(at).cast("timestamp"))
    return updates.groupBy("product_id").agg(
        F.max_by("new_price", _update_order()).alias("new_price"),
        F.max(_update_order()).alias("_latest"),
    )


def price_as_of(products: DataFrame, updates: DataFrame, at) -> DataFrame:
    """Price of every product in force at instant ``at``; the catalogue price when it
    has no update by then. Updates of unknown products are ignored."""
    latest = latest_prices(updates, at).select("product_id", "new_price")
    return products.join(latest, "product_id", "left").select(
        "product_id", F.coalesce(F.col("new_price"), F.col("unit_price")).cast("decimal(12,2)").alias("price")
    )


def apply_price_updates(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The catalogue with each updated product at the price of its latest update;
    nothing is inserted for unknown products and only unit_price changes."""
    latest = latest_prices(updates).select("product_id", F.col("new_price").alias("_new"), F.lit(True).alias("_updated"))
    return (
        products.join(latest, "product_id", "left")
        .withColumn("unit_price", F.when(F.col("_updated"), F.col("_new")).otherwise(F.col("unit_price")))
        .select(*PRODUCTS.fieldNames())
    )


PRICE_MARK = T.StructType([T.StructField("changed_at", T.TimestampType()), T.StructField("update_id", T.LongType())])


def merge_price_feed(products: DataFrame, updates: DataFrame) -> DataFrame:
    """``apply_price_updates`` for one of several feeds that can come late or again: ``price_mark``
    in ``products`` is the last update that a price comes from (null if none), and only later
    updates count. So any order of feeds gives the same catalogue, with its new marks."""
    latest = latest_prices(updates).select("product_id", F.col("new_price").alias("_new"), F.col("_latest").cast(PRICE_MARK).alias("_mark"))
    later = F.col("_mark").isNotNull() & (F.col("price_mark").isNull() | (F.col("_mark") > F.col("price_mark")))
    merged = {"unit_price": F.when(later, F.col("_new")).otherwise(F.col("unit_price")), "price_mark": F.when(later, F.col("_mark")).otherwise(F.col("price_mark"))}
    return products.join(latest, "product_id", "left").withColumns(merged).select(*PRODUCTS.fieldNames(), "price_mark")


def price_change_audit(old_products: DataFrame, new_products: DataFrame, changed_at) -> DataFrame:
    """One row per product in both snapshots whose price differs (null against a value
    differs, two nulls are equal), stamped with ``changed_at``."""
    old = old_products.select("product_id", F.col("unit_price").alias("old_price"))
    new = new_products.select("product_id", F.col("unit_price").alias("new_price"))
    stamp = changed_at if isinstance(changed_at, Column) else F.lit(changed_at)
    return (
        old.join(new, "product_id", "inner")
        .filter(~F.col("old_price").eqNullSafe(F.col("new_price")))
        .select("product_id", "old_price", "new_price", stamp.cast("timestamp").alias("changed_at"))
    )


def restock_summary_by_department(products: DataFrame, departments: DataFrame, requests: DataFrame) -> DataFrame:
    """Valid restock requests and units added per department; requests for products
    without a known department drop out."""
    per_product = valid_restock_totals(products, requests)
    return (
        per_product.join(products.select("product_id", "dept_id"), "product_id", "inner")
        .groupBy("dept_id")
        .agg(F.sum("n_requests").cast("long").alias("n_requests"), F.sum("added").cast("long").alias("units_added"))
        .join(departments, "dept_id", "inner")
        .select("dept_id", "dept_name", "n_requests", "units_added")
    )


RESTOCK_SUMMARY_BY_DEPARTMENT_SQL = """
SELECT d.dept_id, d.dept_name, COUNT(*)::BIGINT AS n_requests, SUM(r.qty)::BIGINT AS units_added
FROM restock_requests r
JOIN products p ON r.product_id = p.product_id
JOIN departments d ON p.dept_id = d.dept_id
WHERE r.qty IS NOT NULL AND r.qty >= 1
GROUP BY d.dept_id, d.dept_name
"""

RESTOCK_REJECTS_SQL = """
SELECT r.request_id, r.product_id, r.qty,
       CASE WHEN r.qty IS NULL OR r.qty < 1 THEN 'invalid_quantity' ELSE 'unknown_product' END AS reason
FROM restock_requests r
WHERE r.qty IS NULL OR r.qty < 1 OR NOT EXISTS (SELECT 1 FROM products p WHERE p.product_id = r.product_id)
"""

RESTOCK_BATCH_SQL = """
WITH a AS (
  SELECT product_id, SUM(qty) AS added FROM restock_requests WHERE qty IS NOT NULL AND qty >= 1 GROUP BY product_id
)
SELECT p.product_id, p.product_name, p.category, p.dept_id, p.unit_price,
       (p.stock_qty + COALESCE(a.added, 0))::INTEGER AS stock_qty
FROM products p LEFT JOIN a ON a.product_id = p.product_id
"""

STALE_ORDER_COUNT_SQL = """
SELECT COUNT(*)::BIGINT AS cancelled_count FROM retail_orders
WHERE status = 'pending' AND order_date < current_date - 7
"""

CANCEL_STALE_ORDERS_SQL = """
SELECT order_id, customer_id, order_date,
       CASE WHEN status = 'pending' AND order_date < current_date - 7
            THEN 'cancelled' ELSE status END AS status
FROM retail_orders
"""

_LATEST_SQL = """
latest AS (
  SELECT product_id, arg_max(new_price, (changed_at, update_id)) AS new_price
  FROM price_updates {where} GROUP BY product_id
)"""

PRICE_AS_OF_SQL = f"""
WITH {_LATEST_SQL.format(where="WHERE changed_at <= TIMESTAMPTZ '2024-01-01 00:00:00+00'").strip()}
SELECT p.product_id, COALESCE(l.new_price, p.unit_price)::DECIMAL(12,2) AS price
FROM products p LEFT JOIN latest l ON l.product_id = p.product_id
"""

APPLY_PRICE_UPDATES_SQL = f"""
WITH {_LATEST_SQL.format(where="").strip()}
SELECT p.product_id, p.product_name, p.category, p.dept_id,
       CASE WHEN l.product_id IS NOT NULL THEN l.new_price ELSE p.unit_price END AS unit_price, p.stock_qty
FROM products p LEFT JOIN latest l ON l.product_id = p.product_id
"""

PRICE_CHANGE_AUDIT_SQL = f"""
WITH {_LATEST_SQL.format(where="").strip()}
SELECT p.product_id, p.unit_price AS old_price, l.new_price, (SELECT MAX(changed_at) FROM price_updates) AS changed_at
FROM products p JOIN latest l ON l.product_id = p.product_id
WHERE p.unit_price IS DISTINCT FROM l.new_price
"""

RESTOCK_PRODUCT_SQL = """
SELECT product_id, product_name, category, dept_id, unit_price,
       CASE WHEN product_id = (SELECT MIN(product_id) FROM products)
            THEN stock_qty + 100 ELSE stock_qty END AS stock_qty
FROM products
"""
