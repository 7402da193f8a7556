"""Daily operations: the same tables and log however the days are divided among runs."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.oracle import assert_same_rows, rows_of_spark
from tillroll.functions.money import utc_date
from tillroll.operators import maintenance
from tillroll.plans import jobs, operations
from tillroll.schema import ORDERS, PRICE_AUDIT, PRODUCTS
from tillroll.sources.tables import read_table


def _stored(spark, target: str) -> list[list[tuple]]:
    run = operations.finished_runs(spark, target)[-1]
    tables = [spark.read.schema(PRODUCTS).parquet(f"{run}/products"), spark.read.schema(ORDERS).parquet(f"{run}/retail_orders")]
    added = [operations.read_added(spark, target, name, schema) for name, schema in (("log", operations.LOG), ("price_audit", PRICE_AUDIT), ("restock_rejects", operations.REJECTS))]
    return [sorted(rows_of_spark(df), key=repr) for df in tables + added]


@pytest.fixture(scope="module")
def at_once(spark, data_dir, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("at-once"))
    operations.run_daily_operations(spark, f"{data_dir}/odd", target, "2024-06-30")
    return _stored(spark, target)


def test_tables_equal_those_of_the_single_jobs(spark, data_dir, at_once):
    root, last = f"{data_dir}/odd", dt.date(2024, 6, 30)
    products, orders, requests, updates = (read_table(spark, root, t) for t in ("products", "retail_orders", "restock_requests", "price_updates"))
    restocked = maintenance.restock_batch(products, requests.where(utc_date("requested_at") <= last))
    priced = maintenance.apply_price_updates(restocked, updates.where(utc_date("changed_at") <= last))
    assert_same_rows(at_once[0], rows_of_spark(priced))
    assert_same_rows(at_once[1], rows_of_spark(maintenance.cancel_stale_orders(orders, last, 7)))


def test_divided_stopped_and_repeated_runs_change_nothing(spark, data_dir, scratch, at_once, monkeypatch):
    root = f"{data_dir}/odd"
    operations.run_daily_operations(spark, root, scratch, "2022-12-05")
    # A run that stops once its audit and its log are written, but not the products.
    with monkeypatch.context() as broken:
        broken.setattr(maintenance, "apply_price_updates", None)
        with pytest.raises(TypeError):
            operations.run_daily_operations(spark, root, scratch, "2023-08-01")
    for day in ("2023-08-01", "2023-08-01", "2022-01-01", "2024-06-30"):
        operations.run_daily_operations(spark, root, scratch, day)
    assert len(operations.finished_runs(spark, scratch)) == 3
    assert _stored(spark, scratch) == at_once


def test_feeds_in_any_order_give_the_same_prices(spark, edge, scratch):
    from tests.conftest import write_tables

    def feed(update_id: int, price: str, day: int):
        # Made-up feeds of one update each.
        rows = [(update_id, 5, Decimal(price), dt.datetime(2024, 6, day, tzinfo=dt.timezone.utc))]
        updates = spark.createDataFrame(rows, edge.price_updates.schema)
        return write_tables(edge.as_dict() | {"price_updates": updates}, f"{scratch}/feed{update_id}")

    first, second = feed(1, "5.00", 1), feed(2, "9.00", 2)
    for name, feeds in {"repeated": [first, second, first], "late": [second, first]}.items():
        for root in feeds:
            prices = {r.product_id: r.unit_price for r in jobs.apply_price_updates(spark, root, target=f"{scratch}/{name}").collect()}
        assert prices[5] == Decimal("9.00")
