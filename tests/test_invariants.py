"""Relations that must hold between reports on the same tables."""

from __future__ import annotations

import pytest

from tillroll.operators import calendar, customers
from tillroll.sources.tables import load_tables


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, spark, data_dir):
    return load_tables(spark, f"{data_dir}/{request.param}")


def test_monthly_revenue_reports_agree(tables):
    growth = [r["revenue"] for r in calendar.month_over_month_growth(tables).collect()]
    trend = [r["revenue"] for r in calendar.monthly_revenue_trend(tables).collect()]
    running = calendar.running_revenue_total(tables).collect()
    assert growth == trend
    assert running[-1]["running_revenue"] == sum(v for v in trend if v is not None)
    assert running[-1]["running_pct"] in (None, 100)


def test_customer_reports_agree(tables):
    history = {r["customer_id"]: (r["completed_orders"], r["total_spend"]) for r in customers.customer_order_history(tables).collect()}
    ranked = {r["customer_id"]: r["total_spend"] for r in customers.customer_spend_rank(tables).collect()}
    assert {k: v[1] for k, v in history.items()} == ranked
    repeat = sorted(r["completed_orders"] for r in customers.repeat_buyers(tables).collect())
    assert repeat == sorted(v[0] for v in history.values() if v[0] >= 2)
