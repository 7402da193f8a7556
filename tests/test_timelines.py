"""Running values over ranges of rows, with one product on most rows and few rows per range."""

from __future__ import annotations

import random

import pytest

from tillroll.operators import history
from tillroll.operators.timelines import along


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_values_equal_those_of_one_pass(spark, seed):
    rng = random.Random(seed)
    rows = []
    for key, size in {None: 3, 1: 5, 2: 400, 3: 1, 4: 60}.items():
        for at in [None, *rng.sample(range(10_000), size)]:
            rows.append((key, at, rng.choice([None, -2, 5]), rng.choice([None] * 30 + ["a", "b"])))
    expected = set()
    for key in {r[0] for r in rows}:
        own = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1] is not None, r[1] or 0))
        for i, row in enumerate(own):
            total = sum(r[2] or 0 for r in own[: i + 1])
            before = next((r[3] for r in reversed(own[:i]) if r[3]), None)
            after = next((r[3] for r in own[i + 1 :] if r[3]), None)
            expected.add((*row, total, before, after))
    df = spark.createDataFrame(rows, "key long, at long, n int, word string")
    assert {tuple(r) for r in along(df, "key", "at", totals=["n"], before=["word"], after=["word"]).collect()} == expected


def test_an_empty_table_stays_empty(spark):
    df = spark.createDataFrame([], "key long, at long, n int")
    assert along(df, "key", "at", totals=["n"], before=["n"]).collect() == []


def test_sales_are_dealt_out_once_with_the_prices(edge, monkeypatch, capsys):
    def explained(entries, *args, **kwargs):
        entries.explain()
        return along(entries, *args, **kwargs)

    monkeypatch.setattr(history, "along", explained)
    assert history.line_price_vs_catalogue(edge).count() > 0
    plan = capsys.readouterr().out
    # Sums per line price, prices of one instant, and both together.
    assert plan.count("Exchange hashpartitioning(product_id") == 3
