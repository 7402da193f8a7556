"""Daily operations: restocks, price changes and stale-order cancellations on lasting tables.

A run takes all days since the last one at once. Everything that it stores goes to one new
folder ``run=<id>``, and only its last write, the record of the days done, makes the run count.
A run that stops before that leaves the tables as they were, and the next one starts again from
the last run that counts.

Under ``target``, each run has ``products`` and ``retail_orders`` as they are after its last day,
and what it adds to three growing tables: ``price_audit``, ``restock_rejects`` and ``log``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions.money import utc_date
from tillroll.operators import maintenance
from tillroll.operators.ranking import materialize
from tillroll.operators.timelines import along
from tillroll.schema import CANCELLED, MONEY, ORDERS, PENDING, PRICE_AUDIT, PRODUCTS
from tillroll.sources import store
from tillroll.sources.tables import read_table

COUNTS = ("requests_applied", "requests_refused", "price_changes", "orders_cancelled")
LOG = "day date, " + ", ".join(f"{c} long" for c in COUNTS)
REJECTS = "request_id long, product_id long, qty int, reason string, requested_at timestamp"


def finished_runs(spark: SparkSession, target: str) -> list[str]:
    """Folders of the runs that count, oldest first."""
    runs = [f"{target}/{name}" for name in store.list_children(spark, target) if name.startswith("run=")]
    return [run for run in runs if store.is_committed(spark, f"{run}/done")]


def read_added(spark: SparkSession, target: str, name: str, schema: T.StructType | str) -> DataFrame:
    """What all runs have added to one of the growing tables."""
    folders = [f"{run}/{name}" for run in finished_runs(spark, target)]
    return spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)


def _with_new_rows(stored: DataFrame, given: DataFrame, key: str) -> DataFrame:
    """The stored table, and rows that the given one has got since."""
    return stored.unionByName(given.join(stored.select(key), key, "left_anti").select(*stored.columns))


def price_changes(products: DataFrame, updates: DataFrame) -> DataFrame:
    """The updates that change the price in force, with that price, if they are applied in order
    of time and update_id. Copies of an update count once, unknown products not at all."""
    place = F.struct("changed_at", "update_id")
    start = products.select("product_id", F.lit(None).cast(maintenance.PRICE_MARK).alias("at"), F.struct(F.col("unit_price").cast(MONEY).alias("value")).alias("price"), F.lit(1).alias("start"))
    entries = updates.groupBy("product_id", place.cast(maintenance.PRICE_MARK).alias("at")).agg(F.struct(F.max("new_price").cast(MONEY).alias("value")).alias("price"), F.lit(0).alias("start"))
    prices = along(start.unionByName(entries), "product_id", "at", totals=["start"], before=["price"])
    changed = prices.where((F.col("start") == 0) & (F.col("start_so_far") > 0) & ~F.col("price.value").eqNullSafe(F.col("price_before.value")))
    return changed.select("at.update_id", "product_id", F.col("price_before.value").alias("old_price"), F.col("price.value").alias("new_price"), "at.changed_at")


def _per_day(rows: DataFrame, day, name: str) -> DataFrame:
    counts = {c: F.lit(0).cast("long") for c in COUNTS} | {name: F.count(F.lit(1))}
    return rows.groupBy(day.alias("day")).agg(*[c.alias(n) for n, c in counts.items()])


def run_daily_operations(spark: SparkSession, root: str, target: str | None = None, last_day: str | None = None, days: int = 7) -> DataFrame:
    """Do every day up to ``last_day`` that is not done yet, and return the log of all days on which
    anything happened.

    On each day its restock requests and price updates are applied; that night, orders are
    cancelled that have been pending for more than ``days`` days. ``last_day`` is by default the
    latest date of an order, request or update. Orders and products that are new since the last
    run are taken in; requests and updates that arrive after their day is done are not."""
    target = store.job_dir(spark, "run_daily_operations", target)
    given = {name: read_table(spark, root, name) for name in ("products", "retail_orders", "restock_requests", "price_updates")}
    requested, changed = utc_date("requested_at"), utc_date("changed_at")
    if last_day is None:
        latest = [given[name].agg(F.max(day)).first()[0] for name, day in (("retail_orders", F.col("order_date")), ("restock_requests", requested), ("price_updates", changed))]
        last = max((day for day in latest if day), default=None)
    else:
        last = dt.date.fromisoformat(last_day)

    runs = finished_runs(spark, target)
    done = spark.read.parquet(f"{runs[-1]}/done").first()["last_day"] if runs else None
    if last is None or (done is not None and last <= done):
        return read_added(spark, target, "log", LOG)
    products, orders = given["products"], given["retail_orders"]
    if runs:
        products = _with_new_rows(spark.read.schema(PRODUCTS).parquet(f"{runs[-1]}/products"), products, "product_id")
        orders = _with_new_rows(spark.read.schema(ORDERS).parquet(f"{runs[-1]}/retail_orders"), orders, "order_id")

    def open_days(day):
        return (day <= F.lit(last)) & (F.lit(True) if done is None else day > F.lit(done))

    requests = given["restock_requests"].where(open_days(requested))
    updates = given["price_updates"].where(open_days(changed))
    run = f"{target}/run={store.new_run_id()}"
    rejects = materialize(maintenance.restock_rejects(products, requests).join(requests.select("request_id", "requested_at"), "request_id"))
    audit = materialize(price_changes(products, updates))
    # An order that comes in after its night is cancelled on the first night of this run.
    night = F.date_add("order_date", days + 1)
    night = night if done is None else F.greatest(night, F.date_add(F.lit(done), 1))
    stale = (F.col("status") == PENDING) & (night <= F.lit(last))

    counted = [
        _per_day(requests, requested, "requests_applied"),
        _per_day(rejects, requested, "requests_refused").withColumn("requests_applied", -F.col("requests_refused")),
        _per_day(audit, changed, "price_changes"),
        _per_day(orders.where(stale), night, "orders_cancelled"),
    ]
    log = counted[0]
    for more in counted[1:]:
        log = log.unionByName(more)
    log = log.groupBy("day").agg(*[F.sum(c).alias(c) for c in COUNTS])

    audit.write.parquet(f"{run}/price_audit")
    rejects.write.parquet(f"{run}/restock_rejects")
    log.where("requests_applied + requests_refused + price_changes + orders_cancelled > 0").write.parquet(f"{run}/log")
    maintenance.apply_price_updates(maintenance.restock_batch(products, requests), updates).write.parquet(f"{run}/products")
    orders.withColumn("status", F.when(stale, F.lit(CANCELLED)).otherwise(F.col("status"))).write.parquet(f"{run}/retail_orders")
    spark.createDataFrame([(last,)], "last_day date").write.parquet(f"{run}/done")
    return read_added(spark, target, "log", LOG)


def price_audit(spark: SparkSession, target: str) -> DataFrame:
    """All catalogue price changes of all days done."""
    return read_added(spark, target, "price_audit", PRICE_AUDIT)


RUN_DAILY_OPERATIONS_SQL = """
WITH last AS (
  SELECT greatest((SELECT MAX(order_date) FROM retail_orders), (SELECT MAX(requested_at)::DATE FROM restock_requests),
                  (SELECT MAX(changed_at)::DATE FROM price_updates)) AS day
), refused AS (
  SELECT requested_at::DATE AS day, qty IS NULL OR qty < 1 OR product_id NOT IN (SELECT product_id FROM products) AS refused
  FROM restock_requests
), steps AS (
  SELECT DISTINCT update_id, u.product_id, new_price, changed_at FROM price_updates u JOIN products p ON p.product_id = u.product_id
), priced AS (
  SELECT s.changed_at::DATE AS day, new_price, ROW_NUMBER() OVER w AS n, LAG(new_price) OVER w AS old_price, p.unit_price
  FROM steps s JOIN products p ON p.product_id = s.product_id WINDOW w AS (PARTITION BY s.product_id ORDER BY changed_at, update_id)
), events AS (
  SELECT day, (NOT refused)::INT AS a, refused::INT AS r, 0 AS p, 0 AS c FROM refused
  UNION ALL
  SELECT day, 0, 0, 1, 0 FROM priced WHERE new_price IS DISTINCT FROM CASE WHEN n = 1 THEN unit_price ELSE old_price END
  UNION ALL
  SELECT order_date + 8, 0, 0, 0, 1 FROM retail_orders, last WHERE status = 'pending' AND order_date + 8 <= last.day
)
SELECT day, SUM(a)::BIGINT AS requests_applied, SUM(r)::BIGINT AS requests_refused, SUM(p)::BIGINT AS price_changes,
       SUM(c)::BIGINT AS orders_cancelled
FROM events GROUP BY day
"""
