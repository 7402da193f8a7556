"""Catalogue prices and stock over time.

Prices, sales, requests and stock movements of a product meet on one timeline, with the
product's catalogue row as its first entry. Rows that count at the same instant are combined
first. A product that is not in the catalogue has no first entry, and so drops out without a
join; one with very many entries is spread over several tasks (see ``timelines``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.money import money_from_cents, month_start
from tillroll.operators.maintenance import valid_quantity
from tillroll.operators.timelines import along
from tillroll.schema import COMPLETED, MONEY
from tillroll.sources.tables import RetailTables

def _no_time() -> Column:
    return F.lit(None).cast("timestamp")


def _price_entries(products: DataFrame, updates: DataFrame) -> DataFrame:
    """(product_id, at, price, start): the catalogue price without a time, then one price for
    each instant, that of the greatest update_id. A price is a struct, so that an unknown
    catalogue price is an entry too."""
    start = products.select("product_id", _no_time().alias("at"), F.struct(F.col("unit_price").cast(MONEY).alias("value")).alias("price"), F.lit(1).alias("start"))
    changes = updates.where("changed_at IS NOT NULL").groupBy("product_id", F.col("changed_at").alias("at")).agg(F.struct(F.max_by("new_price", "update_id").cast(MONEY).alias("value")).alias("price"))
    return start.unionByName(changes.withColumn("start", F.lit(0)))


def product_price_history(products: DataFrame, updates: DataFrame) -> DataFrame:
    """One row for each product and unbroken period with one catalogue price: in force from
    ``valid_from`` (null for the starting price) up to, but not including, ``valid_to`` (null for
    the last price)."""
    prices = along(_price_entries(products, updates), "product_id", "at", totals=["start"], before=["price"])
    new = (F.col("start") == 1) | ~F.col("price.value").eqNullSafe(F.col("price_before.value"))
    periods = prices.where((F.col("start_so_far") > 0) & new).select("product_id", "at", F.col("price.value").alias("price"), F.col("at").alias("valid"))
    return along(periods, "product_id", "at", after=["valid"]).select("product_id", "price", F.col("at").alias("valid_from"), F.col("valid_after").alias("valid_to"))


def line_price_vs_catalogue(t: RetailTables) -> DataFrame:
    """Per department and month, what completed orders were charged, what the same units cost
    at the catalogue price in force at 00:00 UTC on the order date, and the discounts and
    mark-ups between the two.

    Lines are added up per product, date and line price before they meet the catalogue prices,
    so a product on a third of all lines is a few rows for each date by then."""
    orders = t.orders.where(F.col("status") == COMPLETED).select("order_id", "order_date")
    lines = t.order_items.where("quantity IS NOT NULL AND unit_price IS NOT NULL").join(orders, "order_id")
    sold = lines.groupBy("product_id", "order_date", "unit_price").agg(F.sum(F.col("quantity").cast("decimal(18,0)")).alias("units"))
    cents = (F.col("unit_price") * 100).cast("decimal(12,0)")
    midnight = F.timestamp_seconds(F.datediff("order_date", F.lit("1970-01-01").cast("date")).cast("long") * 86400)

    prices = _price_entries(t.products, t.price_updates)
    asked = sold.select("product_id", midnight.alias("at"), F.lit(0).alias("start"), F.struct(cents.alias("cents"), "units").alias("sold"))
    # A price from midnight on counts for that day, so both become one entry.
    entries = prices.unionByName(asked, allowMissingColumns=True).groupBy("product_id", "at").agg(F.max("price").alias("price"), F.max("start").alias("start"), F.collect_list("sold").alias("sold"))
    priced = along(entries, "product_id", "at", before=["price"]).where(F.size("sold") > 0)
    catalogue = (F.coalesce("price", "price_before")["value"] * 100).cast("decimal(12,0)")
    rows = priced.select("product_id", F.to_date("at").alias("order_date"), catalogue.alias("catalogue"), F.inline("sold")).where("catalogue IS NOT NULL")

    over = F.col("cents") - F.col("catalogue")
    amounts = {"charged_revenue": F.col("cents"), "catalogue_revenue": F.col("catalogue"), "discounts": F.greatest(-over, F.lit(0)), "markups": F.greatest(over, F.lit(0))}
    products = t.products.select("product_id", "dept_id").join(t.departments, "dept_id")
    per_product = rows.groupBy("product_id", month_start("order_date").alias("month")).agg(*[F.sum(F.col("units") * c).alias(name) for name, c in amounts.items()])
    return per_product.join(products, "product_id").groupBy("dept_id", "dept_name", "month").agg(*[money_from_cents(F.sum(name)).alias(name) for name in amounts])


def stockout_periods(products: DataFrame, movements: DataFrame) -> DataFrame:
    """One row for each product and unbroken period with its stock at 0 or below: from
    ``out_from`` (null if it was so before the first movement) to ``out_to`` (null if it still
    is). Products whose stock is unknown have none."""
    start = products.where("stock_qty IS NOT NULL").select("product_id", _no_time().alias("at"), F.col("stock_qty").cast("long").alias("change"), F.lit(1).alias("start"))
    moved = movements.groupBy("product_id", F.col("moved_at").alias("at")).agg(F.coalesce(F.sum("qty_change"), F.lit(0)).alias("change"), F.lit(0).alias("start"))
    stock = along(start.unionByName(moved.where("at IS NOT NULL")), "product_id", "at", totals=["change", "start"]).where("start_so_far > 0")
    out = F.col("change_so_far") <= 0
    was_out = (F.col("start") == 0) & (F.col("change_so_far") - F.col("change") <= 0)
    turns = stock.where(out != was_out).select("product_id", "at", out.alias("out"), F.col("at").alias("turn"))
    return along(turns, "product_id", "at", after=["turn"]).where("out").select("product_id", F.col("at").alias("out_from"), F.col("turn_after").alias("out_to"))


def restock_lead_time(products: DataFrame, requests: DataFrame, movements: DataFrame) -> DataFrame:
    """Per product with valid restock requests: their number, how many wait for a delivery, and
    the mean and longest time in hours from a request to the first later delivery."""
    start = products.select("product_id", _no_time().alias("at"), F.lit(0).alias("n"), _no_time().alias("delivered"), F.lit(1).alias("start"))
    asked = requests.where(valid_quantity()).select("product_id", F.col("requested_at").alias("at"), F.lit(1).alias("n"), _no_time().alias("delivered"))
    came = movements.where("qty_change > 0").select("product_id", F.col("moved_at").alias("at"), F.lit(0).alias("n"), F.col("moved_at").alias("delivered"))
    entries = asked.unionByName(came).groupBy("product_id", "at").agg(F.sum("n").alias("n"), F.max("delivered").alias("delivered"), F.lit(0).alias("start"))
    waits = along(start.unionByName(entries.where("at IS NOT NULL")), "product_id", "at", totals=["start"], after=["delivered"]).where("start_so_far > 0 AND n > 0")
    micros = F.unix_micros("delivered_after") - F.unix_micros("at")
    ended = F.when(F.col("delivered_after").isNotNull(), F.col("n")).otherwise(0)
    hour = F.lit(3_600_000_000.0)
    totals = waits.groupBy("product_id").agg(F.sum("n").alias("n_requests"), F.sum(F.col("n") - ended).alias("n_waiting"), F.sum(micros.cast("decimal(20,0)") * F.col("n")).alias("total"), F.max(micros).alias("longest"))
    mean = F.col("total").cast("double") / F.nullif(F.col("n_requests") - F.col("n_waiting"), F.lit(0)) / hour
    return totals.select("product_id", "n_requests", "n_waiting", mean.alias("avg_lead_hours"), (F.col("longest") / hour).alias("max_lead_hours"))


PRODUCT_PRICE_HISTORY_SQL = """
WITH entries AS (
  SELECT product_id, NULL::TIMESTAMPTZ AS moment, unit_price AS price FROM products
  UNION ALL
  SELECT u.product_id, u.changed_at, arg_max(u.new_price, u.update_id)
  FROM price_updates u JOIN products p ON p.product_id = u.product_id GROUP BY u.product_id, u.changed_at
), marked AS (
  SELECT *, moment IS NULL OR price IS DISTINCT FROM LAG(price) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS new
  FROM entries
)
SELECT product_id, price, moment AS valid_from, LEAD(moment) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS valid_to
FROM marked WHERE new
"""

LINE_PRICE_VS_CATALOGUE_SQL = f"""
WITH history AS ({PRODUCT_PRICE_HISTORY_SQL})
SELECT d.dept_id, d.dept_name, date_trunc('month', o.order_date)::DATE AS month,
       SUM(i.quantity * i.unit_price)::DECIMAL(38,2) AS charged_revenue,
       SUM(i.quantity * h.price)::DECIMAL(38,2) AS catalogue_revenue,
       SUM(i.quantity * GREATEST(h.price - i.unit_price, 0))::DECIMAL(38,2) AS discounts,
       SUM(i.quantity * GREATEST(i.unit_price - h.price, 0))::DECIMAL(38,2) AS markups
FROM order_items i
JOIN retail_orders o ON o.order_id = i.order_id AND o.status = 'completed'
JOIN products p ON p.product_id = i.product_id
JOIN departments d ON d.dept_id = p.dept_id
JOIN history h ON h.product_id = i.product_id
  AND (h.valid_from IS NULL OR h.valid_from <= o.order_date::TIMESTAMPTZ)
  AND (h.valid_to IS NULL OR h.valid_to > o.order_date::TIMESTAMPTZ)
WHERE i.quantity IS NOT NULL AND i.unit_price IS NOT NULL AND h.price IS NOT NULL
GROUP BY ALL
"""

STOCKOUT_PERIODS_SQL = """
WITH moves AS (
  SELECT product_id, NULL::TIMESTAMPTZ AS moment, stock_qty::BIGINT AS change FROM products WHERE stock_qty IS NOT NULL
  UNION ALL
  SELECT m.product_id, m.moved_at, COALESCE(SUM(m.qty_change), 0)
  FROM stock_movements m JOIN products p ON p.product_id = m.product_id AND p.stock_qty IS NOT NULL
  GROUP BY m.product_id, m.moved_at
), levels AS (
  SELECT product_id, moment, SUM(change) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) <= 0 AS out FROM moves
), turns AS (
  SELECT *, out IS DISTINCT FROM COALESCE(LAG(out) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST), FALSE) AS turn
  FROM levels
), paired AS (
  SELECT *, LEAD(moment) OVER (PARTITION BY product_id ORDER BY moment NULLS FIRST) AS out_to FROM turns WHERE turn
)
SELECT product_id, moment AS out_from, out_to FROM paired WHERE out
"""

RESTOCK_LEAD_TIME_SQL = """
WITH valid AS (
  SELECT r.* FROM restock_requests r JOIN products p ON p.product_id = r.product_id WHERE r.qty >= 1
), waits AS (
  SELECT v.product_id, v.request_id, epoch_us(MIN(m.moved_at)) - epoch_us(v.requested_at) AS micros
  FROM valid v LEFT JOIN stock_movements m
    ON m.product_id = v.product_id AND m.qty_change > 0 AND m.moved_at > v.requested_at
  GROUP BY v.product_id, v.request_id, v.requested_at
)
SELECT product_id, COUNT(*) AS n_requests, COUNT(*) - COUNT(micros) AS n_waiting,
       AVG(micros) / 3.6e9 AS avg_lead_hours, MAX(micros) / 3.6e9 AS max_lead_hours
FROM waits GROUP BY product_id
"""
