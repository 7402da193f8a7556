"""The report suite: every reporting problem on one snapshot, each stored in its own
folder.

All reports read the same DataFrames, so they see the same input. What several of them
need (totals per product, spend per customer, revenue per month) is computed once and
stored first, so the order lines are not aggregated anew for every report.

A run writes each report to ``<target>/run=<id>/<report>``, which holds the rows of that run
alone; ``latest_report`` reads a report of the newest finished run. Row counts are observed
while writing, with no second pass over the output.

Reports are independent, so a few are submitted at once from separate threads;
Spark runs their stages side by side, which keeps executors busy while one report
waits on a small final stage.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import calendar, customers, rollups, sales
from tillroll.sources import store
from tillroll.sources.tables import RetailTables

# Report name -> report, in the order they run.
REPORTS: dict[str, Callable[[RetailTables], DataFrame]] = {
    "product_revenue": sales.product_revenue,
    "city_summary": customers.city_summary,
    "department_revenue_share": sales.department_revenue_share,
    "above_average_spenders": customers.above_average_spenders,
    "cancelled_order_impact": calendar.cancelled_order_impact,
    "top_product_per_department": sales.top_product_per_department,
    "products_above_department_average": sales.products_above_department_average,
    "month_over_month_growth": calendar.month_over_month_growth,
    "repeat_buyers": customers.repeat_buyers,
    "top_n_products_per_department": sales.top_n_products_per_department,
    "customer_order_history": customers.customer_order_history,
    "monthly_revenue_trend": calendar.monthly_revenue_trend,
    "running_revenue_total": calendar.running_revenue_total,
    "customer_spend_rank": customers.customer_spend_rank,
    "product_sales_quartile": sales.product_sales_quartile,
    "customer_totals": customers.customer_totals,
}


# Roll-ups that several reports start from, by their field of the tables.
SHARED: dict[str, Callable[[RetailTables], DataFrame]] = {
    "product_totals": rollups.product_totals,
    "customer_spend": rollups.customer_spend,
    "monthly_revenue": rollups.monthly_revenue,
}


def run_report_suite(spark: SparkSession, t: RetailTables, target: str, parallel: int = 4) -> DataFrame:
    """Run and store every report; returns (report_name, row_count)."""
    run = f"{target}/run={store.new_run_id()}"

    def share(name: str) -> DataFrame:
        SHARED[name](t).write.parquet(f"{run}/_shared/{name}")
        return spark.read.parquet(f"{run}/_shared/{name}")

    def store_report(name: str) -> tuple[str, int]:
        obs = Observation(f"rows_{name}")
        REPORTS[name](shared).observe(obs, F.count(F.lit(1)).alias("n")).write.parquet(f"{run}/{name}")
        return name, obs.get["n"]

    with ThreadPoolExecutor(max_workers=max(1, parallel)) as pool:
        shared = replace(t, **dict(zip(SHARED, pool.map(share, SHARED))))
        counts = list(pool.map(store_report, REPORTS))
    summary = spark.createDataFrame(counts, "report_name string, row_count long")
    summary.coalesce(1).write.parquet(f"{run}/summary")
    return summary


def latest_report(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The stored report ``name`` of the newest run that finished."""
    for run in reversed(store.list_children(spark, target)):
        if run.startswith("run=") and store.is_committed(spark, f"{target}/{run}/summary"):
            return spark.read.parquet(f"{target}/{run}/{name}")
    raise FileNotFoundError(f"no finished run under {target}")
