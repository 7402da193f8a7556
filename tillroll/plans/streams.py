"""Streaming jobs: each reads one table under ``root`` as a stream, runs until it has
caught up with every file there (``availableNow``), and returns the stored result.

Scheduled again later with the same ``target`` folder, a job resumes from the checkpoint there
with only the files that arrived since. Without one, each run starts anew in its own folder
under the shared work folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.schema import PRODUCTS
from tillroll.sources import store
from tillroll.sources.tables import load_tables
from tillroll.streaming import maintained, price_audit
from tillroll.streaming.feeds import run_until_caught_up, table_stream


def _run(query) -> None:
    run_until_caught_up(query)


def product_revenue_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = load_tables(spark, root, check=False)
    target = store.job_dir(spark, "product_revenue_stream", target)
    _run(maintained.start_product_revenue(table_stream(spark, root, "order_items"), target))
    return maintained.product_revenue_result(spark, target, t.products, t.departments)


def monthly_revenue_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = load_tables(spark, root, check=False)
    target = store.job_dir(spark, "monthly_revenue_stream", target)
    _run(maintained.start_monthly_revenue(table_stream(spark, root, "order_items"), target))
    return maintained.monthly_revenue_result(spark, target, t.orders)


def price_upsert_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the streamed feed into the catalogue and store the current-price
    catalogue as a snapshot once the stream has caught up."""
    t = load_tables(spark, root, check=False)
    target = store.job_dir(spark, "price_upsert_stream", target)
    _run(maintained.start_price_upsert(table_stream(spark, root, "price_updates"), t.products, target))
    folder = store.write_snapshot(maintained.price_upsert_result(spark, target, t.products), f"{target}/products")
    return spark.read.schema(PRODUCTS).parquet(folder)


def restock_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Apply streamed restock requests and store the current stock table as a
    snapshot once the stream has caught up."""
    t = load_tables(spark, root, check=False)
    target = store.job_dir(spark, "restock_stream", target)
    _run(maintained.start_restock(table_stream(spark, root, "restock_requests"), t.products, target))
    folder = store.write_snapshot(maintained.restock_result(spark, target, t.products), f"{target}/products")
    return spark.read.schema(PRODUCTS).parquet(folder)


def price_change_audit_stream(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    t = load_tables(spark, root, check=False)
    target = store.job_dir(spark, "price_change_audit_stream", target)
    _run(price_audit.start_price_audit(table_stream(spark, root, "price_updates"), t.products, target))
    return price_audit.audit_result(spark, target)


def price_audit_by_department_month(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Price changes per department and month. With the ``target`` of price_change_audit_stream
    it reports on the audit stored there, after adding only what has arrived since."""
    t = load_tables(spark, root, check=False)
    target = store.job_dir(spark, "price_audit_by_department_month", target)
    _run(price_audit.start_price_audit(table_stream(spark, root, "price_updates"), t.products, target))
    return price_audit.audit_by_department_month(price_audit.audit_result(spark, target), t.products, t.departments)
