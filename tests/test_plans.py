"""Physical plans: no Python evaluation or pairwise joins, filters and columns pushed
to the scan, top-n limited before the shuffle, and no single-task window over rows
that grow with the data."""

from __future__ import annotations

import re

import pytest

from tests.conftest import bundle, edge_rows, frames_from_rows, write_tables
from tillroll import session
from tillroll.operators import assortment, integrity
from tillroll.plans import jobs

BATCH_JOBS = [
    "product_revenue", "city_summary", "department_revenue_share", "above_average_spenders", "cancelled_order_impact",
    "top_product_per_department", "month_over_month_growth", "repeat_buyers", "top_n_products_per_department",
    "customer_order_history", "customer_spend_rank", "product_sales_quartile", "product_stock_quartile", "top_customers_per_city",
    "top_n_products_per_city", "customer_retention_cohort", "city_monthly_revenue", "department_monthly_revenue", "foreign_key_violations",
    "restock_batch", "price_as_of", "approx_product_buyers", "approx_order_value_quantiles",
]


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_no_python_or_pairwise_join(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{name} uses {bad}"


@pytest.mark.parametrize("name", ["customer_spend_rank", "product_sales_quartile", "product_stock_quartile", "top_customers_per_city", "top_n_products_per_city"])
def test_no_single_partition_exchange(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert "SinglePartition" not in plan


@pytest.mark.parametrize("name", ["top_n_products_per_department", "top_customers_per_city", "top_n_products_per_city", "top_product_per_department"])
def test_top_n_is_limited_inside_tasks(spark, data_dir, name):
    assert "WindowGroupLimit" in plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))


def test_scans_read_only_needed_columns_and_push_filters(spark, data_dir):
    plan = plan_of(jobs.month_over_month_growth(spark, f"{data_dir}/sf0.001"))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,completed)" in plan
    assert "ReadSchema: struct<order_id:bigint,quantity:int,unit_price:decimal(12,2)>" in plan
    revenue = plan_of(jobs.product_revenue(spark, f"{data_dir}/sf0.001"))
    assert "ReadSchema: struct<product_id:bigint,quantity:int,unit_price:decimal(12,2)>" in revenue


@pytest.mark.parametrize(
    "name",
    ["product_revenue", "department_revenue_share", "department_monthly_revenue", "cancelled_order_impact", "city_summary", "customer_order_history", "month_over_month_growth", "running_revenue_total"],
)
def test_order_lines_are_scanned_once(spark, data_dir, name):
    plan = plan_of(getattr(jobs, name)(spark, f"{data_dir}/sf0.001"))
    assert plan.count("order_items.parquet") == 1


@pytest.fixture()
def large_tables(spark, scratch, monkeypatch):
    """A folder of a few rows whose tables count as large."""
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 50)
    broadcast = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(broadcast)
    spark.conf.set(broadcast, "-1")
    yield write_tables(frames_from_rows(spark, edge_rows()), scratch)
    spark.conf.set(broadcast, before)
    spark.conf.unset(session.INITIAL_PARTITIONS)
    spark.conf.unset(session.JOINED_BYTES)


def partitions_by(df, key: str) -> set[int]:
    return {int(n) for n in re.findall(rf"hashpartitioning\({key}#\d+L?, (\d+)\)", plan_of(df))}


@pytest.mark.parametrize("name", ["products_sold_per_month", "order_line_details", "department_best_months", "department_month_over_month_growth"])
def test_lines_of_large_tables_get_more_partitions(spark, large_tables, name):
    found = partitions_by(getattr(jobs, name)(spark, large_tables), "order_id")
    assert found and min(found) > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_a_higher_number_of_partitions_stays(spark, large_tables):
    spark.conf.set(session.INITIAL_PARTITIONS, "5000")
    session.size_shuffles(spark, 1000)
    assert session.initial_partitions(spark) == 5000


def test_small_partitions_are_joined_up_to_a_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(session, "BYTES_PER_PARTITION", 1 << 20)
    spark.conf.unset(session.JOINED_BYTES)
    try:
        session.size_shuffles(spark, 200 << 20)
        rows = spark.range(800_000).selectExpr("id", "sha2(string(id), 256) AS text").repartition("id")
        assert rows._jdf.queryExecution().toRdd().getNumPartitions() > 3 * spark.sparkContext.defaultParallelism
    finally:
        spark.conf.unset(session.INITIAL_PARTITIONS)
        spark.conf.unset(session.JOINED_BYTES)


@pytest.mark.parametrize("name", ["order_line_details", "line_price_differences"])
def test_lines_of_hot_products_are_spread(spark, large_tables, name):
    joined = getattr(jobs, name)(spark, large_tables)
    assert re.search(r"hashpartitioning\(product_id#\d+L, _salt#\d+", plan_of(joined))
    assert joined.count() == len(edge_rows()["order_items"])


def test_baskets_are_paired_in_tasks_of_bounded_size(spark, monkeypatch):
    monkeypatch.setattr(assortment, "PAIRING_ROWS", 1)
    basket = [(101, product, 1, None) for product in range(30)]
    pairs = assortment.products_bought_together(bundle(frames_from_rows(spark, edge_rows() | {"order_items": basket})), min_orders=1)
    assert re.search(r"hashpartitioning\(order_id#\d+L, slice#\d+, 30\)", plan_of(pairs))
    assert pairs.count() == 30 * 29 // 2


def test_rows_are_compared_in_one_shuffle(spark):
    rows = spark.range(10).selectExpr("id", "nullif(id % 3, 0) AS k")
    found = integrity.multiset_difference_count(rows, rows.where("id > 3"))
    assert plan_of(found).count("hashpartitioning") == 1
    assert found.first()[0] == 4
