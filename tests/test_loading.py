"""Typed loading, the price feed loader and month-by-month appends."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import write_tables
from tests.oracle import assert_same_rows, rows_of_spark
from tillroll.schema import ORDER_ITEMS, ORDERS, PRICE_UPDATES
from tillroll.sources import loading, store
from tillroll.sources.tables import SchemaMismatch, read_table


def test_load_retail_tables_counts_add_up(spark, data_dir, scratch):
    root = f"{data_dir}/odd"
    summary = {r[0]: r[1:] for r in loading.load_retail_tables(spark, root, scratch).collect()}
    for name, (read, loaded, rejected) in summary.items():
        assert read == loaded + rejected
        assert read == read_table(spark, root, name).count()
    stored = spark.read.parquet(store.current_snapshot(spark, f"{scratch}/order_items"))
    assert stored.count() == summary["order_items"][1]
    orders = loading.read_orders_snapshot(spark, store.current_snapshot(spark, f"{scratch}/retail_orders"))
    original = read_table(spark, root, "retail_orders")
    odd = {r[0] for r in original.select("status").distinct().collect()}
    assert {r[0] for r in orders.select("status").distinct().collect()} <= odd


def test_load_retail_tables_cascades_rejections(spark, edge, scratch):
    frames = edge.as_dict()
    frames["customers"] = frames["customers"].filter(F.col("customer_id") != 5)
    root = write_tables({k: v for k, v in frames.items()}, f"{scratch}/in")
    summary = {r[0]: r[1:] for r in loading.load_retail_tables(spark, root, f"{scratch}/out").collect()}
    assert summary["retail_orders"] == (8, 6, 2)
    assert summary["order_items"] == (9, 8, 1)


def test_a_column_of_another_type_fails_the_load(spark, edge, scratch):
    frames = edge.as_dict()
    frames["products"] = frames["products"].withColumn("dept_id", F.col("dept_id").cast("string"))
    root = write_tables(frames, f"{scratch}/in")
    with pytest.raises(SchemaMismatch):
        loading.load_retail_tables(spark, root, f"{scratch}/out")


def test_price_feed_is_stored_once(spark, data_dir, scratch):
    feed = read_table(spark, f"{data_dir}/odd", "price_updates")
    products = read_table(spark, f"{data_dir}/odd", "products")
    first = loading.load_price_feed(feed, products, scratch)
    again = loading.load_price_feed(feed.unionByName(feed), products, scratch)
    assert again == {"stored": 0, "quarantined": 0}
    stored = store.read_batches(spark, f"{scratch}/price_feed", PRICE_UPDATES)
    assert stored.count() == first["stored"] == stored.select("update_id").distinct().count()
    expected = feed.dropDuplicates(["update_id"]).join(products.select("product_id"), "product_id", "left_semi").select(*PRICE_UPDATES.fieldNames())
    assert_same_rows(rows_of_spark(stored), rows_of_spark(expected))


def test_order_batches_append_once_and_round_trip(spark, edge, scratch):
    orders, lines = edge.orders, edge.order_items
    jan = orders.filter(F.month("order_date") == 1)
    rest = orders.filter(F.month("order_date") != 1)
    jan_lines = lines.join(jan.select("order_id"), "order_id", "left_semi")
    rest_lines = lines.join(jan.select("order_id"), "order_id", "left_anti")
    assert loading.append_order_batch(jan, jan_lines, scratch, "2024-01")
    assert not loading.append_order_batch(jan, jan_lines, scratch, "2024-01")
    assert loading.append_order_batch(rest, rest_lines, scratch, "2024-02")
    stored = loading.read_appended(spark, scratch)
    assert_same_rows(rows_of_spark(stored["retail_orders"].select(*ORDERS.fieldNames())), rows_of_spark(orders))
    assert_same_rows(rows_of_spark(stored["order_items"].select(*ORDER_ITEMS.fieldNames())), rows_of_spark(lines))


def test_status_spellings_survive_partitioned_storage(spark, scratch):
    # Made-up orders with the odd status spellings a till can write.
    statuses = ["completed", "completed ", " cancelled", "PENDING", "Completed", "", None]
    rows = [(i, 1, None, s) for i, s in enumerate(statuses)]
    orders = spark.createDataFrame(rows, ORDERS)
    folder = store.write_snapshot(orders, f"{scratch}/orders", partition_by=["status"])
    back = loading.read_orders_snapshot(spark, folder)
    assert sorted(rows_of_spark(back), key=str) == sorted(rows_of_spark(orders), key=str)


def test_report_suite_stores_each_report_with_its_rows(spark, edge, scratch):
    from tillroll.plans.suite import REPORTS, latest_report, run_report_suite

    counts = {r[0]: r[1] for r in run_report_suite(spark, edge, scratch).collect()}
    assert set(counts) == set(REPORTS)
    for name, report in REPORTS.items():
        assert counts[name] == report(edge).count()
        assert_same_rows(rows_of_spark(latest_report(spark, scratch, name)), rows_of_spark(report(edge)))
    again = {r[0]: r[1] for r in run_report_suite(spark, edge, scratch).collect()}
    assert again == counts
    assert latest_report(spark, scratch, "product_revenue").count() == counts["product_revenue"]


def test_csv_with_swapped_columns_is_refused(spark, scratch):
    # Made-up file with a valid header in another order.
    os.makedirs(f"{scratch}/swapped")
    with open(f"{scratch}/swapped/part.csv", "w", encoding="utf-8", newline="") as out:
        out.write("product_id,order_id,quantity,unit_price\r\n1,2,3,4.00\r\n")
    with pytest.raises(Exception, match="header"):
        loading.read_csv_table(spark, f"{scratch}/swapped", "order_items").collect()


def test_reports_run_without_the_feeds(spark, edge, scratch):
    from tests.conftest import write_tables
    from tillroll.plans import jobs

    five = {k: v for k, v in edge.as_dict().items() if k not in ("restock_requests", "price_updates")}
    root = write_tables(five, f"{scratch}/five")
    assert jobs.product_revenue(spark, root).count() == 7
    restocked = {r["product_id"]: r["stock_qty"] for r in jobs.restock_product(spark, root, product_id=3, qty=100).collect()}
    assert restocked[3] == 105 and restocked[1] == 50
    assert jobs.cancel_stale_orders(spark, root, as_of="2024-04-30").filter("status = 'pending'").count() == jobs.stale_order_count(spark, root, as_of="2024-01-01").first()[0] + 1


def test_appended_orders_keep_empty_statuses(spark, scratch):
    # Made-up orders, one with an empty status and one without any.
    orders = spark.createDataFrame([(1, 1, None, ""), (2, 1, None, None), (3, 1, None, "pending")], ORDERS)
    lines = spark.createDataFrame([], ORDER_ITEMS)
    assert loading.append_order_batch(orders, lines, scratch, "one")
    assert_same_rows(rows_of_spark(loading.read_appended(spark, scratch)["retail_orders"]), rows_of_spark(orders))


def test_inserted_rows_are_added_once(spark, edge, scratch):
    first = loading.insert_rows(edge.departments, scratch, "departments", "first")
    assert first.count() == edge.departments.count()
    assert loading.insert_rows(edge.departments, scratch, "departments", "first").count() == first.count()
    more = spark.createDataFrame([(77, "Toys")], edge.departments.schema)
    assert_same_rows(rows_of_spark(loading.insert_rows(more, scratch, "departments")), rows_of_spark(edge.departments.unionByName(more)))


def test_requests_without_a_time_are_inserted(spark, edge, scratch):
    from tillroll.plans import jobs

    timeless = edge.restock_requests.withColumn("requested_at", F.lit(None).cast("timestamp"))
    for name, requests in (("some", edge.restock_requests.unionByName(timeless)), ("all", timeless)):
        root = write_tables(edge.as_dict() | {"restock_requests": requests}, f"{scratch}/{name}")
        assert_same_rows(rows_of_spark(jobs.insert_rows(spark, root)), rows_of_spark(requests))


def test_rows_stay_in_place_when_few_keys_are_bad(spark, capsys):
    lines = spark.range(1000).selectExpr("id AS order_id", "id % 7 AS product_id")
    accepted, rejected = loading.split_orphans(lines, "order_id", spark.range(1, 1000).toDF("order_id"))
    accepted.explain()
    rejected.explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert accepted.count() == 999 and [r.order_id for r in rejected.collect()] == [0]


def test_many_bad_keys_are_split_off_by_a_shuffle(spark, monkeypatch):
    monkeypatch.setattr(loading, "BROADCAST_VALUES", 1)
    rows = spark.createDataFrame([(1,), (1,), (2,), (2,), (3,), (None,)], "dept_id int")
    accepted, rejected = loading.split_bad_keys(rows, "dept_id")
    assert [r.dept_id for r in accepted.collect()] == [3]
    assert sorted(str(r.dept_id) for r in rejected.collect()) == ["1", "1", "2", "2", "None"]
