"""Runnable jobs: each reads the retail tables under ``root`` and returns a DataFrame.

Every job takes ``(spark, root)``, where ``root`` is the folder holding one
``<table>.parquet`` per table. Reports only read; maintenance and loading jobs also
store their output under the shared work folder (``spark.checkpoint.dir``) and
return what they stored, read back. Given a ``target`` folder, they keep their output there, and
a later run with the same folder continues from it. Parameters that the reports take are fixed here
the way a scheduled run would fix them: defaults where the report has one, and
dates taken from the data (the day after the latest order, the time of the latest
price update) where a run needs a reference point.
"""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.functions import sql_functions
from tillroll.operators import approx, assortment, basics, calendar, customers, history, integrity, maintenance, sales, spelling
from tillroll.operators.ranking import materialize
from tillroll.schema import PRICE_UPDATES, PRODUCTS
from tillroll.sources import loading, store
from tillroll.sources.tables import RetailTables, load_tables, read_table

log = logging.getLogger(__name__)

# Instant at which price_as_of reads the catalogue in a scheduled run.
PRICE_AS_OF_INSTANT = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def tables(spark: SparkSession, root: str) -> RetailTables:
    """The tables read with their declared schemas. Reports skip the up-front footer
    check that loading jobs do; a stored column of an incompatible type still fails
    the scan."""
    return load_tables(spark, root, check=False)


def report(build: Callable[[RetailTables], DataFrame]) -> Callable[[SparkSession, str], DataFrame]:
    """The job that opens the tables under a folder and builds one report from them."""

    def job(spark: SparkSession, root: str) -> DataFrame:
        return build(tables(spark, root))

    job.__name__, job.__doc__ = build.__name__, build.__doc__
    return job


def _day_after_last_order(t: RetailTables):
    """The nightly run's date: the day after the latest order date (a scalar)."""
    return F.date_add(t.orders.select(F.max("order_date")).scalar(), 1)


def _busiest_customer(t: RetailTables) -> int | None:
    """The customer id with the most orders (smallest id on ties)."""
    row = (
        t.orders.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .count()
        .orderBy(F.col("count").desc(), F.col("customer_id").asc())
        .select("customer_id")
        .first()
    )
    return None if row is None else row[0]


# Reports -------------------------------------------------------------------


product_revenue = report(sales.product_revenue)
city_summary = report(customers.city_summary)
department_revenue_share = report(sales.department_revenue_share)
above_average_spenders = report(customers.above_average_spenders)
cancelled_order_impact = report(calendar.cancelled_order_impact)
department_product_quantity = report(sales.department_product_quantity)
products_above_department_average = report(sales.products_above_department_average)
top_product_per_department = report(sales.top_product_per_department)
month_over_month_growth = report(calendar.month_over_month_growth)
repeat_buyers = report(customers.repeat_buyers)
top_n_products_per_department = report(sales.top_n_products_per_department)


def _first_product(products: DataFrame) -> int | None:
    return products.agg(F.min("product_id")).first()[0]


def product_stock_lookup(spark: SparkSession, root: str, product_id: int | None = None) -> DataFrame:
    """Stock of one product, by default the one with the smallest id."""
    products = read_table(spark, root, "products")
    return sales.product_stock_lookup(products, _first_product(products) if product_id is None else product_id)


customer_order_history = report(customers.customer_order_history)
monthly_revenue_trend = report(calendar.monthly_revenue_trend)
running_revenue_total = report(calendar.running_revenue_total)
customer_spend_rank = report(customers.customer_spend_rank)
product_sales_quartile = report(sales.product_sales_quartile)
product_stock_quartile = report(sales.product_stock_quartile)
order_totals = report(calendar.order_totals_report)
revenue_by_status_month = report(calendar.revenue_by_status_month)
department_monthly_revenue = report(calendar.department_monthly_revenue)
department_month_over_month_growth = report(calendar.department_month_over_month_growth)
running_revenue_by_department = report(calendar.running_revenue_by_department)
city_monthly_revenue = report(customers.city_monthly_revenue)
top_customers_per_city = report(customers.top_customers_per_city)
repeat_buyer_rate_by_city = report(customers.repeat_buyer_rate_by_city)
monthly_active_customers = report(calendar.monthly_active_customers)
customer_retention_cohort = report(customers.customer_retention_cohort)
top_n_products_per_city = report(customers.top_n_products_per_city)
orders_without_lines = report(calendar.orders_without_lines)
category_revenue = report(sales.category_revenue)
customer_lifetime_summary = report(customers.customer_lifetime_summary)
cancellation_rate_by_month = report(calendar.cancellation_rate_by_month)


def stale_orders_by_city(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return customers.stale_orders_by_city(t, _day_after_last_order(t), 7)


def restock_summary_by_department(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return maintenance.restock_summary_by_department(t.products, t.departments, t.restock_requests)


stock_value_by_department = report(sales.stock_value_by_department)
customer_totals = report(customers.customer_totals)
approx_monthly_active_customers = report(approx.approx_monthly_active_customers)
approx_product_buyers = report(approx.approx_product_buyers)
approx_order_value_quantiles = report(approx.approx_order_value_quantiles)


line_price_vs_catalogue = report(history.line_price_vs_catalogue)
products_bought_together = report(assortment.products_bought_together)
sales_cube = report(assortment.sales_cube)
restock_proposals = report(assortment.restock_proposals)


def product_price_history(spark: SparkSession, root: str) -> DataFrame:
    return history.product_price_history(read_table(spark, root, "products"), read_table(spark, root, "price_updates"))


def stockout_periods(spark: SparkSession, root: str) -> DataFrame:
    return history.stockout_periods(read_table(spark, root, "products"), read_table(spark, root, "stock_movements"))


def restock_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return history.restock_lead_time(*[read_table(spark, root, name) for name in ("products", "restock_requests", "stock_movements")])


# SQL functions ---------------------------------------------------------------


def get_customer_total(spark: SparkSession, root: str) -> DataFrame:
    """Lifetime spend of the busiest customer through the SQL function."""
    t = tables(spark, root)
    return sql_functions.get_customer_total(spark, t, _busiest_customer(t))


def order_summary(spark: SparkSession, root: str) -> DataFrame:
    """Orders of the busiest customer through the SQL table function."""
    t = tables(spark, root)
    return sql_functions.order_summary(spark, t, _busiest_customer(t))


# Checks ---------------------------------------------------------------------


def key_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.key_violations(tables(spark, root).as_dict())


def foreign_key_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.foreign_key_violations(tables(spark, root).as_dict())


def order_status_violations(spark: SparkSession, root: str) -> DataFrame:
    return integrity.order_status_violations(tables(spark, root).orders)


def restock_rejects(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return maintenance.restock_rejects(t.products, t.restock_requests)


def stale_order_count(spark: SparkSession, root: str, as_of: str | None = None, days: int = 7) -> DataFrame:
    """How many orders ``cancel_stale_orders`` changes with the same arguments."""
    return maintenance.stale_order_count(read_table(spark, root, "retail_orders"), as_of, days)


def price_as_of(spark: SparkSession, root: str) -> DataFrame:
    t = tables(spark, root)
    return maintenance.price_as_of(t.products, t.price_updates, PRICE_AS_OF_INSTANT)


# Maintenance jobs that store a new snapshot ---------------------------------


def restock_product(spark: SparkSession, root: str, product_id: int | None = None, qty: int = 100, target: str | None = None) -> DataFrame:
    """Add ``qty`` units to the stock of one product, by default the one with the smallest id,
    and store the new catalogue. Further calls with the same ``target`` add to what is stored."""
    catalogue = store.job_dir(spark, "restock_product", target) + "/products"
    products = _catalogue(spark, root, catalogue)
    product_id = _first_product(products) if product_id is None else product_id
    folder = store.write_snapshot(maintenance.restock_product(products, product_id, qty), catalogue)
    log.info("catalogue %s stored: product_id=%s, units added=%s", folder, product_id, qty)
    return read_table_at(spark, folder, "products")


def restock_batch(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply all restock requests and store the new catalogue and the refused requests. How
    many requests were applied is logged once the catalogue is stored."""
    t = tables(spark, root)
    out = store.job_dir(spark, "restock_batch", target)
    folder = store.write_snapshot(maintenance.restock_batch(t.products, t.restock_requests), out + "/products")
    store.write_snapshot(maintenance.restock_rejects(t.products, t.restock_requests), out + "/restock_rejects")
    applied = maintenance.valid_restock_totals(t.products, t.restock_requests).agg(F.coalesce(F.sum("n_requests"), F.lit(0))).first()[0]
    log.info("catalogue %s stored: requests applied=%s", folder, applied)
    return read_table_at(spark, folder, "products")


def cancel_stale_orders(spark: SparkSession, root: str, as_of: str | None = None, days: int = 7, target: str | None = None) -> DataFrame:
    """Cancel orders that were pending for more than ``days`` days on ``as_of`` (a date such as
    2024-12-31; today by default), store the new orders and log how many changed."""
    orders = read_table(spark, root, "retail_orders")
    as_of = maintenance.resolve_as_of(as_of)
    obs = Observation("cancelled")
    flagged = orders.withColumn("_stale", maintenance.stale_condition(as_of, days))
    marked = maintenance.cancel_stale_orders(flagged, as_of, days).observe(obs, F.count_if("_stale").alias("n")).drop("_stale")
    folder = store.write_snapshot(marked, store.job_dir(spark, "cancel_stale_orders", target) + "/retail_orders", partition_by=["status"])
    log.info("orders %s stored: as_of=%s, days=%s, cancelled=%s", folder, as_of, days, obs.get["n"])
    return loading.read_orders_snapshot(spark, folder)


def _catalogue(spark: SparkSession, root: str, stored: str) -> DataFrame:
    """The newest catalogue stored in the folder ``stored``, else the one under ``root``."""
    folder = store.current_snapshot(spark, stored)
    return read_table(spark, root, "products") if folder is None else read_table_at(spark, folder, "products")


def _feed_stamp(updates: DataFrame) -> tuple[dt.datetime | None, str]:
    """The latest time in a price feed, and an id that depends on its distinct rows only, so that
    the same feed delivered again has the same id."""
    content = F.sum_distinct(F.xxhash64(*updates.columns).cast("decimal(38,0)"))
    latest, total = updates.agg(F.max("changed_at"), content).first()
    return latest, f"feed{total or 0}"


def apply_price_updates(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the price feed into the catalogue, append the net changes to the price audit
    table and store the new catalogue. The next feed into the same ``target`` starts from the
    catalogue stored there, which remembers the update behind each price: an older feed that
    comes late or again changes nothing. The audit holds each feed once, also if a run is repeated."""
    updates = read_table(spark, root, "price_updates")
    out = store.job_dir(spark, "apply_price_updates", target)
    stored = store.current_snapshot(spark, out + "/products")
    if stored is None:
        before = read_table(spark, root, "products").withColumn("price_mark", F.lit(None).cast(maintenance.PRICE_MARK))
    else:
        before = spark.read.schema(T.StructType([*PRODUCTS.fields, T.StructField("price_mark", maintenance.PRICE_MARK)])).parquet(stored)
    after = maintenance.merge_price_feed(before, updates)
    stamp, feed = _feed_stamp(updates)
    store.append_batch(maintenance.price_change_audit(before, after, stamp), out + "/price_audit", feed)
    return read_table_at(spark, store.write_snapshot(after, out + "/products"), "products")


def price_change_audit(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Net catalogue price changes from the whole feed, stamped with the time of the
    latest update, appended once for each feed to the price audit table."""
    products, updates = read_table(spark, root, "products"), read_table(spark, root, "price_updates")
    stamp, feed = _feed_stamp(updates)
    audit = maintenance.price_change_audit(products, maintenance.apply_price_updates(products, updates), stamp)
    audit_dir = store.job_dir(spark, "price_change_audit", target) + "/price_audit"
    store.append_batch(audit, audit_dir, feed)
    return store.read_batches(spark, audit_dir, audit.schema)


def unify_cities_and_statuses(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the customers and orders with unified cities and statuses, and list what changed."""
    clients, orders = read_table(spark, root, "customers"), read_table(spark, root, "retail_orders")
    out = store.job_dir(spark, "unify_cities_and_statuses", target)
    spellings = materialize(spelling.city_spellings(clients))
    store.write_snapshot(spelling.unify_cities(clients, spellings), out + "/customers")
    store.write_snapshot(orders.withColumn("status", spelling.unified_status()), out + "/retail_orders")
    return spelling.corrections(clients, spellings, orders)


def read_table_at(spark: SparkSession, folder: str, name: str) -> DataFrame:
    from tillroll.schema import SCHEMAS

    return spark.read.schema(SCHEMAS[name]).parquet(folder)


# Loading -------------------------------------------------------------------


def load_retail_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    return loading.load_retail_tables(spark, root, store.job_dir(spark, "load_retail_tables", target))


def load_price_feed(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t_products = read_table(spark, root, "products")
    feed = read_table(spark, root, "price_updates")
    target = store.job_dir(spark, "load_price_feed", target)
    loading.load_price_feed(feed, t_products, target)
    return store.read_batches(spark, target + "/price_feed", PRICE_UPDATES).select(*PRICE_UPDATES.fieldNames())


def run_report_suite(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    from tillroll.plans.suite import run_report_suite as run

    return run(spark, tables(spark, root), store.job_dir(spark, "run_report_suite", target))


# Small reports on single building blocks -------------------------------------


line_amounts = report(basics.line_amounts)
products_with_stock_value = report(basics.products_with_stock_value)
completed_order_headers = report(basics.completed_order_headers)
wholesale_lines = report(basics.wholesale_lines)
old_pending_orders = report(basics.old_pending_orders)
busy_cities = report(basics.busy_cities)
order_line_details = report(basics.order_line_details)
customer_order_counts = report(basics.customer_order_counts)
customer_cancellations = report(basics.customer_cancellations)
customers_with_pending_orders = report(basics.customers_with_pending_orders)
dearest_products_per_department = report(basics.dearest_products_per_department)
busiest_months = report(basics.busiest_months)
department_best_months = report(basics.department_best_months)
orders_above_mean_total = report(basics.orders_above_mean_total)
products_below_category_average = report(basics.products_below_category_average)
revenue_by_department_category = report(basics.revenue_by_department_category)
orders_per_year = report(basics.orders_per_year)
sales_totals = report(basics.sales_totals)
revenue_by_status = report(basics.revenue_by_status)
mean_line_price_by_product = report(basics.mean_line_price_by_product)
last_order_per_customer = report(basics.last_order_per_customer)
products_sold_per_month = report(basics.products_sold_per_month)
city_order_profile = report(basics.city_order_profile)
category_revenue_share = report(basics.category_revenue_share)
monthly_order_change = report(basics.monthly_order_change)
customer_order_sequence = report(basics.customer_order_sequence)
cumulative_orders = report(basics.cumulative_orders)
product_units_rank = report(basics.product_units_rank)
product_units_dense_rank = report(basics.product_units_dense_rank)
product_units_percent_rank = report(basics.product_units_percent_rank)
customer_spend_deciles = report(basics.customer_spend_deciles)
products_by_price = report(basics.products_by_price)
orders_by_date = report(basics.orders_by_date)
largest_lines_per_month = report(basics.largest_lines_per_month)
line_price_differences = report(basics.line_price_differences)
department_mean_prices = report(basics.department_mean_prices)
stock_on_hand = report(basics.stock_on_hand)
units_per_line = report(basics.units_per_line)
order_size_bands = report(basics.order_size_bands)
orders_per_month = report(basics.orders_per_month)
price_updates_per_day = report(basics.price_updates_per_day)
month_labels = report(basics.month_labels)
orders_dated_before_today = report(basics.orders_dated_before_today)
last_week_orders = report(basics.last_week_orders)


# Scans and stored tables -----------------------------------------------------


def table_scan(spark: SparkSession, root: str) -> DataFrame:
    """The order lines read with their declared schema (checked against the file)."""
    return read_table(spark, root, "order_items", check=True)


def create_tables(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Store the five base tables as typed Parquet tables (orders partitioned by
    status) and report the rows stored per table."""
    from tillroll.schema import BASE_TABLES

    out = store.job_dir(spark, "create_tables", target)
    counts = []
    for name in BASE_TABLES:
        obs = Observation(f"stored_{name}")
        df = read_table(spark, root, name).observe(obs, F.count(F.lit(1)).alias("n"))
        store.write_snapshot(df, f"{out}/{name}", partition_by=["status"] if name == "retail_orders" else None)
        counts.append((name, obs.get["n"]))
    return spark.createDataFrame(counts, "table_name string, rows_stored long")


def insert_rows(spark: SparkSession, root: str) -> DataFrame:
    """Append the restock requests to an empty stored requests table in two batches,
    as a first load and a later addition: everything requested before the latest
    month or without a time, then the latest month's requests. Returns the stored table."""
    from tillroll.functions.money import utc_month

    requests = read_table(spark, root, "restock_requests")
    latest = requests.select(F.max(utc_month("requested_at"))).scalar()
    tables_dir = store.job_dir(spark, "insert_rows")
    later = F.coalesce(utc_month("requested_at") >= latest, F.lit(False))
    loading.insert_rows(requests.filter(~later), tables_dir, "restock_requests")
    return loading.insert_rows(requests.filter(later), tables_dir, "restock_requests")
