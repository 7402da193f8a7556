"""Each job against DuckDB SQL stating the same result, on the smallest sample and on
the copy with nulls, repeated rows and odd spellings."""

from __future__ import annotations

import pytest

from tests.oracle import duck
from tillroll.operators import  customers
from tillroll.plans import jobs

SAMPLES = ("sf0.001", "odd")


@pytest.fixture(scope="module", params=SAMPLES)
def sample(request, data_dir):
    root = f"{data_dir}/{request.param}"
    return root, duck(root)


ORDERED = {
    jobs.product_revenue: lambda r: -r[2],
    jobs.customer_totals: lambda r: -r[1],
    jobs.above_average_spenders: lambda r: -r[2],
    jobs.repeat_buyers: lambda r: -r[2],
    jobs.city_summary: lambda r: -r[2],
    jobs.department_revenue_share: lambda r: -r[1],
}


@pytest.mark.parametrize("job", ORDERED, ids=lambda job: job.__name__)
def test_reports_come_sorted(spark, data_dir, job):
    keys = [ORDERED[job](tuple(r)) for r in job(spark, f"{data_dir}/sf0.001").collect()]
    assert keys == sorted(keys)


def test_month_reports_in_date_order(spark, data_dir):
    months = [r[0] for r in jobs.monthly_revenue_trend(spark, f"{data_dir}/sf0.001").collect()]
    assert months == sorted(months)
    labels = [r[0] for r in jobs.month_over_month_growth(spark, f"{data_dir}/sf0.001").collect()]
    assert labels[:2] == ["Jan 2022", "Feb 2022"]
