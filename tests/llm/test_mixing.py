from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm.mixing import mix_sources, source_targets, take_copies

SCHEMA = "doc_id long, text string, source string, copies string"


def targets_by_hand(sizes: dict) -> dict:
    """Shares the total by weight again and again until no source is above its limit."""
    names = sorted((s for s in sizes if s is not None), key=lambda s: s.encode()) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    total, full, target = sum(sizes.values()), set(), {}
    while True:
        left = total - sum(3 * sizes[s] for s in full)
        open_weight = sum(weight[s] for s in names if s not in full)
        target = {s: 3 * sizes[s] if s in full else left * weight[s] / open_weight for s in names}
        above = {s for s in names if s not in full and target[s] > 3 * sizes[s]}
        if not above:
            return target
        full |= above


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 2000, "c": 500, None: 40, "é": 7, "z": 900}, {"a": 5}, {"a": 0, "b": 9, "c": 1}])
def test_targets(spark, sizes):
    got = source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r.source: r.target for r in got} == pytest.approx(targets_by_hand(sizes))


def made_up_documents():
    """One source holds a third of the rows; some texts are null, empty or repeated."""
    rng = random.Random(3)
    rows = [(i, " ".join(["word"] * rng.choice([0, 1, 5, 40, 90])), rng.choice(["big"] * 5 + list("bcdefgh") + [None]), "x") for i in range(3000)]
    return rows + [(None, "no id", "b", None), (5000, None, "b", None), (5001, "only\xa0one word\x1fhere", "c", None)] + rows[:3]


def test_mix_meets_targets_and_limits(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    rows = mix_sources(docs).collect()
    assert len(rows) == docs.count()
    by_source: dict = {}
    for r in rows:
        assert 0 <= r.copies <= 3 and r.taken == r.copies * r.size
        by_source.setdefault((r.source, r.source_size, r.target), []).append(r)
    for (_, size, target), own in by_source.items():
        assert sum(r.size for r in own) == size
        assert abs(sum(r.taken for r in own) - target) <= 2 * max(r.size for r in own)
    assert {r.doc_id: r.size for r in rows}[5001] == 2
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs.repartition(7)).collect()))


def test_copies_are_taken(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    mixed = mix_sources(docs)
    taken = take_copies(docs, mixed)
    assert taken.columns == docs.columns
    most = mixed.groupBy("doc_id", "digest").agg((F.max("copies") * F.count("*")).alias("n"))
    assert taken.count() == most.agg(F.sum("n")).first()[0]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert take_copies(empty, mix_sources(empty)).collect() == []
