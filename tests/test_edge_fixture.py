"""Hand-worked expectations on the small edge dataset (see conftest.edge_rows)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from tillroll.functions import sql_functions
from tillroll.operators import calendar, customers, integrity, maintenance
from tillroll.streaming.price_audit import batch_audit

AS_OF = dt.date(2024, 4, 30)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_city_summary(edge):
    assert rows(customers.city_summary(edge)) == [("Northtown", 2, 4, D("36.00")), ("Southport", 2, 0, None)]


def test_above_average_spenders(edge):
    got = rows(customers.above_average_spenders(edge))
    assert got[0] == ("Ada", "Northtown", D("130.00"))
    assert sorted(got) == sorted([("Ada", "Northtown", D("130.00")), ("Ben", "Northtown", D("50.00")), ("Eli", "Westend", D("50.00"))])


def test_cancelled_order_impact(edge):
    feb = dt.date(2024, 2, 1)
    assert rows(calendar.cancelled_order_impact(edge)) == [("Tech", feb, 1, D("100.00")), ("Grocery", feb, 1, D("30.00"))]


def test_month_over_month_growth(edge):
    assert rows(calendar.month_over_month_growth(edge)) == [
        ("Jan 2024", D("90.00"), None, None),
        ("Feb 2024", D("90.00"), D("90.00"), D("0.0")),
        ("Apr 2024", D("50.00"), D("90.00"), D("-44.4")),
    ]


def test_repeat_buyers_counts_orders_without_lines(edge):
    assert sorted(rows(customers.repeat_buyers(edge))) == [("Ada", "Northtown", 2), ("Ben", "Northtown", 2)]


def test_customer_order_history(edge):
    got = sorted(rows(customers.customer_order_history(edge)))
    assert [(r[0], r[3], r[4]) for r in got] == [(1, 2, D("130.00")), (2, 2, D("50.00")), (3, 0, D("0.00")), (4, 0, D("0.00")), (5, 1, D("50.00"))]


def test_monthly_revenue_trend(edge):
    got = rows(calendar.monthly_revenue_trend(edge))
    assert [r[2] for r in got] == [D("90.00"), D("90.00"), D("50.00")]
    assert {r[3] for r in got} == {D("76.67")}
    assert [r[1] for r in got] == ["Jan 2024", "Feb 2024", "Apr 2024"]


def test_running_revenue_total(edge):
    got = rows(calendar.running_revenue_total(edge))
    assert [(r[2], r[3]) for r in got] == [(D("90.00"), D("39.1")), (D("180.00"), D("78.3")), (D("230.00"), D("100.0"))]


def test_customer_spend_rank(edge):
    got = {r[0]: (r[3], r[4], r[5]) for r in rows(customers.customer_spend_rank(edge))}
    assert got == {1: (1, 1, 0.0), 2: (2, 2, 0.25), 5: (2, 2, 0.25), 3: (4, 3, 0.75), 4: (4, 3, 0.75)}


def test_customer_totals_and_sql_function(spark, edge):
    got = rows(customers.customer_totals(edge))
    assert sorted(got, key=lambda r: r[0]) == sorted(
        [("Ada", D("130.00")), ("Ben", D("50.00")), ("Cy", D("0.00")), ("Di", D("0.00")), ("Eli", D("50.00"))], key=lambda r: r[0]
    )
    for cid, expected in [(1, "130.00"), (2, "50.00"), (3, "0.00"), (4, "0.00"), (5, "50.00"), (99, "0.00"), (None, "0.00")]:
        assert rows(sql_functions.get_customer_total(spark, edge, cid)) == [(D(expected),)]
    per_row = spark.sql("SELECT customer_id, get_customer_total(customer_id) AS t FROM customers")
    assert {r[0]: r[1] for r in per_row.collect()} == {1: D("130.00"), 2: D("50.00"), 3: D("0.00"), 4: D("0.00"), 5: D("50.00")}


def test_order_summary_table_function(spark, edge):
    got = sorted(rows(sql_functions.order_summary(spark, edge, 2)))
    assert [(r[0], r[3], r[4]) for r in got] == [(103, 2, D("50.00")), (104, 0, D("0.00"))]
    assert rows(sql_functions.order_summary(spark, edge, None)) == []
    assert sorted(rows(sql_functions.order_summary_frame(edge, 2))) == got


def test_restock_product(edge):
    new = maintenance.restock_product(edge.products, 3, 100)
    assert {r["product_id"]: r["stock_qty"] for r in new.collect()}[3] == 105
    for pid, qty in [(1, 0), (99, 5), (2, None)]:
        with pytest.raises(maintenance.RestockRefused):
            maintenance.restock_product(edge.products, pid, qty)


def test_restock_batch_equals_repeated_calls(edge):
    batch = {r["product_id"]: r["stock_qty"] for r in maintenance.restock_batch(edge.products, edge.restock_requests).collect()}
    assert batch == {1: 50, 2: 40, 3: 106, 4: 0, 5: 7, 6: 90, 7: 3}
    products = edge.products
    for r in edge.restock_requests.orderBy("request_id").collect():
        try:
            products = maintenance.restock_product(products, r["product_id"], r["qty"])
        except maintenance.RestockRefused:
            pass
    assert {r["product_id"]: r["stock_qty"] for r in products.collect()} == batch


def test_restock_rejects(edge):
    got = {r["request_id"]: r["reason"] for r in maintenance.restock_rejects(edge.products, edge.restock_requests).collect()}
    assert got == {3: "invalid_quantity", 5: "invalid_quantity", 6: "invalid_quantity", 4: "unknown_product"}


def test_cancel_stale_orders_boundary_and_idempotence(edge):
    once = maintenance.cancel_stale_orders(edge.orders, AS_OF, 7)
    changed = {r["order_id"] for r in once.join(edge.orders.withColumnRenamed("status", "before"), ["order_id", "customer_id", "order_date"]).filter(F.col("status") != F.col("before")).collect()}
    assert changed == {106}
    assert rows(maintenance.stale_order_count(edge.orders, AS_OF, 7)) == [(1,)]
    assert rows(maintenance.stale_order_count(once, AS_OF, 7)) == [(0,)]
    twice = maintenance.cancel_stale_orders(once, AS_OF, 7)
    assert sorted(rows(twice)) == sorted(rows(once))


def test_price_change_audit_sees_only_net_change(edge):
    new = maintenance.apply_price_updates(edge.products, edge.price_updates)
    stamp = dt.datetime(2024, 5, 2, tzinfo=dt.timezone.utc)
    got = [(r[0], r[1], r[2]) for r in rows(maintenance.price_change_audit(edge.products, new, stamp))]
    assert got == [(5, D("100.00"), D("95.00"))]
    assert new.count() == edge.products.count()


def test_price_audit_stream_semantics_in_batch(edge):
    got = sorted((r[0], r[1], r[2], r[3]) for r in rows(batch_audit(edge.products, edge.price_updates)))
    assert got == [(1, 1, D("10.00"), D("12.00")), (3, 1, D("12.00"), D("10.00")), (4, 5, D("100.00"), D("95.00"))]


def test_price_as_of(edge):
    at = dt.datetime(2024, 5, 1, 10, 30, tzinfo=dt.timezone.utc)
    got = {r[0]: r[1] for r in rows(maintenance.price_as_of(edge.products, edge.price_updates, at))}
    assert got[1] == D("12.00") and got[5] == D("100.00") and len(got) == 7


def test_planted_key_and_reference_violations(spark, edge):
    frames = edge.as_dict()
    assert rows(integrity.key_violations(frames)) == []
    frames["customers"] = frames["customers"].unionByName(spark.createDataFrame([(5, "Eli", "Westend")], frames["customers"].schema))
    assert rows(integrity.key_violations(frames)) == [("customers", "customer_id", 5, 2)]
    frames["order_items"] = frames["order_items"].unionByName(spark.createDataFrame([(999, 1, 1, D("1.00"))], frames["order_items"].schema))
    assert rows(integrity.foreign_key_violations(frames)) == [("order_items", "order_id", 999, 1)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_stock_overflow_fails_the_job(spark, edge, ansi):
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(Exception):
            maintenance.restock_product(edge.products, 5, 2**31 - 5).collect()
        requests = spark.createDataFrame([(1, 6, 2**31 - 50, dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc))], edge.restock_requests.schema)
        with pytest.raises(Exception):
            maintenance.restock_batch(edge.products, requests).collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", "true")
