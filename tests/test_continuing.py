"""Jobs run again on the same target folder: they continue from what is stored there, and
lose or count nothing twice."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.conftest import write_tables
from tests.oracle import assert_same_rows, rows_of_spark
from tillroll.plans import jobs, streams
from tillroll.sources import store
from tillroll.sources.tables import read_table


@pytest.fixture()
def root(edge, scratch) -> str:
    return write_tables(edge.as_dict(), f"{scratch}/tables")


def test_product_revenue_stream_takes_only_new_lines(spark, edge, root, scratch):
    target = f"{scratch}/target"
    for _ in range(2):
        got = streams.product_revenue_stream(spark, root, target=target).select("product_name", "dept_name", "total_revenue")
        assert_same_rows(rows_of_spark(got), rows_of_spark(jobs.product_revenue(spark, root)))
        edge.order_items.limit(3).coalesce(1).write.mode("append").parquet(f"{root}/order_items.parquet")


def test_streamed_price_audit_continues_and_feeds_the_report(spark, edge, root, scratch):
    target = f"{scratch}/target"
    first = streams.price_change_audit_stream(spark, root, target=target).count()
    # A made-up later update.
    later = [(50, 5, Decimal("70.00"), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))]
    spark.createDataFrame(later, edge.price_updates.schema).coalesce(1).write.mode("append").parquet(f"{root}/price_updates.parquet")
    report = streams.price_audit_by_department_month(spark, root, target=target)
    assert report.agg({"n_changes": "sum"}).first()[0] == first + 1
    assert streams.price_change_audit_stream(spark, root, target=target).count() == first + 1


def test_each_price_feed_is_audited_once(spark, edge, root, scratch):
    target = f"{scratch}/target"

    def audited() -> list:
        folders = store.committed_batches(spark, f"{target}/price_audit")
        return sorted((r.product_id, r.old_price, r.new_price) for r in spark.read.parquet(*folders).collect())

    for _ in range(2):
        jobs.apply_price_updates(spark, root, target=target)
        assert audited() == [(5, Decimal("100.00"), Decimal("95.00"))]
    # A made-up second feed.
    feed = [(60, 5, Decimal("80.00"), dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc))]
    second = write_tables(edge.as_dict() | {"price_updates": spark.createDataFrame(feed, edge.price_updates.schema)}, f"{scratch}/second")
    prices = {r.product_id: r.unit_price for r in jobs.apply_price_updates(spark, second, target=target).collect()}
    assert prices[5] == Decimal("80.00")
    assert audited() == [(5, Decimal("95.00"), Decimal("80.00")), (5, Decimal("100.00"), Decimal("95.00"))]


def test_restocking_again_adds_to_the_stored_stock(spark, root, scratch):
    before = {r.product_id: r.stock_qty for r in read_table(spark, root, "products").collect()}
    for times in (1, 2):
        stock = {r.product_id: r.stock_qty for r in jobs.restock_product(spark, root, product_id=3, qty=10, target=f"{scratch}/target").collect()}
        assert stock == before | {3: before[3] + 10 * times}
