"""Streaming jobs fed in several deliveries, stopped and restarted, against the
batch result over the whole feed."""

from __future__ import annotations

import datetime as dt
import os
import random
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq

from tests.oracle import assert_same_rows, rows_of_spark
from tillroll.operators import maintenance
from tillroll.streaming import maintained, price_audit
from tillroll.streaming.feeds import folder_stream, run_until_caught_up

PRICE_TYPES = pa.schema([("update_id", pa.int64()), ("product_id", pa.int64()), ("new_price", pa.decimal128(12, 2)), ("changed_at", pa.timestamp("us", tz="UTC"))])
REQUEST_TYPES = pa.schema([("request_id", pa.int64()), ("product_id", pa.int64()), ("qty", pa.int32()), ("requested_at", pa.timestamp("us", tz="UTC"))])
LINE_TYPES = pa.schema([("order_id", pa.int64()), ("product_id", pa.int64()), ("quantity", pa.int32()), ("unit_price", pa.decimal128(12, 2))])


def price_feed(seed: int = 11):
    """A made-up feed: updates for products 1-7 and an unknown product 99, among a few
    price levels, with equal timestamps, re-deliveries and late arrivals."""
    rnd = random.Random(seed)
    start = dt.datetime(2024, 5, 1, tzinfo=dt.timezone.utc)
    updates = []
    for uid in range(1, 301):
        pid = rnd.choice([1, 1, 1, 2, 3, 4, 5, 6, 7, 99])
        price = Decimal(rnd.choice([10, 12, 15, 20, 100])).quantize(Decimal("0.01"))
        at = start + dt.timedelta(minutes=rnd.randint(0, 120))
        updates.append((uid, pid, price, at))
    arrival = sorted(updates, key=lambda u: (u[3], u[0]))
    late = [arrival.pop(rnd.randrange(len(arrival))) for _ in range(20)]
    arrival.extend(late)
    arrival.extend(rnd.sample(arrival, 15))
    return updates, arrival


def write_deliveries(rows, types, folder: str, n_files: int, first: int = 0) -> None:
    os.makedirs(folder, exist_ok=True)
    size = max(1, -(-len(rows) // n_files))
    for i in range(0, len(rows), size):
        chunk = rows[i : i + size]
        table = pa.Table.from_pylist([dict(zip(types.names, r)) for r in chunk], schema=types)
        pq.write_table(table, f"{folder}/delivery-{first + i // size:04d}.parquet")


def test_price_audit_stream_survives_restart_and_late_rows(spark, edge, scratch):
    updates, arrival = price_feed()
    src, target = f"{scratch}/feed", f"{scratch}/audit"
    half = len(arrival) // 2
    write_deliveries(arrival[:half], PRICE_TYPES, src, 6)
    run_until_caught_up(price_audit.start_price_audit(folder_stream(spark, src, "price_updates", 1), edge.products, target))
    write_deliveries(arrival[half:], PRICE_TYPES, src, 6, first=100)
    run_until_caught_up(price_audit.start_price_audit(folder_stream(spark, src, "price_updates", 1), edge.products, target))
    run_until_caught_up(price_audit.start_price_audit(folder_stream(spark, src, "price_updates", 1), edge.products, target))
    feed = spark.createDataFrame(updates, edge.price_updates.schema)
    expected = price_audit.batch_audit(edge.products, feed)
    assert_same_rows(rows_of_spark(price_audit.audit_result(spark, target)), rows_of_spark(expected))


def test_price_upsert_stream_equals_batch_merge(spark, edge, scratch):
    updates, arrival = price_feed(5)
    src, target = f"{scratch}/feed", f"{scratch}/prices"
    write_deliveries(arrival[:150], PRICE_TYPES, src, 4)
    run_until_caught_up(maintained.start_price_upsert(folder_stream(spark, src, "price_updates", 1), edge.products, target))
    write_deliveries(arrival[150:], PRICE_TYPES, src, 4, first=100)
    run_until_caught_up(maintained.start_price_upsert(folder_stream(spark, src, "price_updates", 1), edge.products, target))
    feed = spark.createDataFrame(updates, edge.price_updates.schema)
    assert_same_rows(rows_of_spark(maintained.price_upsert_result(spark, target, edge.products)), rows_of_spark(maintenance.apply_price_updates(edge.products, feed)))


def test_restock_stream_applies_each_request_once(spark, edge, scratch):
    rnd = random.Random(3)
    # Made-up requests, valid and refused, for known products and an unknown one.
    at = dt.datetime(2024, 4, 30, tzinfo=dt.timezone.utc)
    requests = [(i, rnd.choice([1, 2, 3, 3, 3, 99]), rnd.choice([None, -1, 0, 1, 5, 40]), at + dt.timedelta(minutes=i)) for i in range(1, 121)]
    src, target = f"{scratch}/requests", f"{scratch}/stock"
    write_deliveries(requests[:70], REQUEST_TYPES, src, 3)
    run_until_caught_up(maintained.start_restock(folder_stream(spark, src, "restock_requests", 1), edge.products, target))
    run_until_caught_up(maintained.start_restock(folder_stream(spark, src, "restock_requests", 1), edge.products, target))
    write_deliveries(requests[70:], REQUEST_TYPES, src, 3, first=100)
    run_until_caught_up(maintained.start_restock(folder_stream(spark, src, "restock_requests", 1), edge.products, target))
    all_requests = spark.createDataFrame(requests, edge.restock_requests.schema)
    assert_same_rows(rows_of_spark(maintained.restock_result(spark, target, edge.products)), rows_of_spark(maintenance.restock_batch(edge.products, all_requests)))
    assert_same_rows(rows_of_spark(maintained.restock_rejects_result(spark, target)), rows_of_spark(maintenance.restock_rejects(edge.products, all_requests)))


def test_monthly_revenue_counts_lines_that_precede_their_order(spark, edge, scratch):
    """Made-up lines of an order without a header, then with a pending one, then a completed one."""
    src, target = f"{scratch}/lines", f"{scratch}/mr"
    day = dt.date(2024, 3, 9)
    seen = []
    for n, status in enumerate([None, "pending", "completed", "completed"]):
        write_deliveries([(7001, 1, 2, Decimal("5.00"))], LINE_TYPES, src, 1, first=n)
        run_until_caught_up(maintained.start_monthly_revenue(folder_stream(spark, src, "order_items"), target))
        orders = spark.createDataFrame([(7001, 1, day, status)] if status else [], "order_id long, customer_id long, order_date date, status string")
        seen.append([tuple(r) for r in maintained.monthly_revenue_result(spark, target, orders).collect()])
    assert seen == [[], [], [(dt.date(2024, 3, 1), Decimal("30.00"))], [(dt.date(2024, 3, 1), Decimal("40.00"))]]


def test_price_audit_stream_orders_instants_not_wall_clock(spark, edge, scratch):
    # Two made-up updates half an hour apart inside the hour that repeats when New York
    # leaves daylight saving time; the earlier one has the larger id.
    first = dt.datetime(2024, 11, 3, 5, 40, tzinfo=dt.timezone.utc)
    second = dt.datetime(2024, 11, 3, 6, 10, tzinfo=dt.timezone.utc)
    updates = [(2, 5, Decimal("80.00"), first), (1, 5, Decimal("90.00"), second)]
    src, target = f"{scratch}/feed", f"{scratch}/audit"
    write_deliveries(updates, PRICE_TYPES, src, 1)
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        run_until_caught_up(price_audit.start_price_audit(folder_stream(spark, src, "price_updates"), edge.products, target))
        got = sorted((r[0], r[2], r[3]) for r in price_audit.audit_result(spark, target).collect())
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [(1, Decimal("80.00"), Decimal("90.00")), (2, Decimal("100.00"), Decimal("80.00"))]
