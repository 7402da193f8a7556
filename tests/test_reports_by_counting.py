"""Sales and customer reports against totals that plain Python adds up line by line."""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import Decimal
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from tillroll.plans import jobs, streams


@pytest.fixture(scope="module", params=("sf0.001", "odd"))
def shop(request, data_dir):
    """Tables as lists of rows, and sums over the order lines: units and money for each
    product, and money for each customer from completed orders."""
    root = f"{data_dir}/{request.param}"
    read = {n: pq.read_table(f"{root}/{n}.parquet").to_pylist() for n in ("departments", "products", "customers", "retail_orders", "order_items")}
    units, money = defaultdict(list), defaultdict(list)
    per_order = defaultdict(list)
    for line in read["order_items"]:
        if line["quantity"] is not None:
            units[line["product_id"]].append(line["quantity"])
            if line["unit_price"] is not None:
                money[line["product_id"]].append(line["quantity"] * line["unit_price"])
                per_order[line["order_id"]].append(line["quantity"] * line["unit_price"])
    spent = defaultdict(Decimal)
    for order in read["retail_orders"]:
        if order["status"] == "completed":
            spent[order["customer_id"]] += sum(per_order[order["order_id"]], Decimal(0))
    return SimpleNamespace(root=root, units=units, money=money, spent=spent, names={d["dept_id"]: d["dept_name"] for d in read["departments"]}, **read)


def test_product_revenue(spark, shop):
    expected = Counter((p["product_name"], shop.names[p["dept_id"]], sum(shop.money[p["product_id"]], Decimal(0))) for p in shop.products if p["dept_id"] in shop.names)
    for job in (jobs.product_revenue, streams.product_revenue_stream):
        assert Counter(tuple(r) for r in job(spark, shop.root).select("product_name", "dept_name", "total_revenue").collect()) == expected


def test_best_sellers_of_each_department(spark, shop):
    sold = [(shop.names[p["dept_id"]], p["product_name"], sum(shop.units[p["product_id"]])) for p in shop.products if p["dept_id"] in shop.names and shop.units.get(p["product_id"])]
    most = {d: max(q for e, _, q in sold if e == d) for d, _, _ in sold}
    got = Counter(tuple(r) for r in jobs.top_product_per_department(spark, shop.root).collect())
    assert got == Counter(r for r in sold if r[2] == most[r[0]])


def test_prices_above_the_department_mean(spark, shop):
    prices = defaultdict(list)
    for p in shop.products:
        if p["unit_price"] is not None:
            prices[p["dept_id"]].append(p["unit_price"])
    above = [p for p in shop.products if p["dept_id"] in shop.names and p["unit_price"] is not None and p["unit_price"] * len(prices[p["dept_id"]]) > sum(prices[p["dept_id"]])]
    got = Counter(tuple(r) for r in jobs.products_above_department_average(spark, shop.root).collect())
    assert got == Counter((p["product_name"], p["category"], p["unit_price"], shop.names[p["dept_id"]]) for p in above)


def test_shares_of_departments_add_up(spark, shop):
    rows = jobs.department_revenue_share(spark, shop.root).collect()
    assert {r["dept_name"]: r["dept_revenue"] for r in rows if r["dept_revenue"]} == {name: total for d, name in shop.names.items() if (total := sum((m for p in shop.products if p["dept_id"] == d for m in shop.money[p["product_id"]]), Decimal(0)))}
    assert abs(sum(r["pct_of_total"] or 0 for r in rows) - 100) < 1


def test_customer_total_function(spark, shop):
    orders = Counter(o["customer_id"] for o in shop.retail_orders if o["customer_id"] is not None)
    busiest = min(orders, key=lambda c: (-orders[c], c))
    assert jobs.get_customer_total(spark, shop.root).first()[0] == shop.spent[busiest]
