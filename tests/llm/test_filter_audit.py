from __future__ import annotations

import itertools
import random
from collections import defaultdict

import pytest

from tillroll.llm import filter_audit, queries

FILTERS = {"S": lambda text: len(text) < 5, "Q": lambda text: b"?" in text, "E": None}


def _rows(seed: int):
    """Made-up documents: many copies, long common beginnings, nulls and repeated rows."""
    rng = random.Random(seed)
    head = "the same beginning of a page, again and again. " * 4
    texts = [None, "", "a", "ab", "abc?", head, head + "?"] + [head + "x" * i for i in range(9)] + [f"{i} é" for i in range(20)]
    rows = [(rng.choice([None, *range(60)]), rng.choice(["web", "books", None, ""]), rng.choice(texts)) for _ in range(400)]
    return rows + rows[:5]


def _masks(rows):
    lowest = {}
    for doc_id, _, text in rows:
        if doc_id is not None:
            lowest[text or ""] = min(doc_id, lowest.get(text or "", doc_id))
    for doc_id, part, text in rows:
        data = (text or "").encode()
        copy = doc_id is not None and lowest[text or ""] < doc_id
        yield doc_id, part or "", {n for n, fails in FILTERS.items() if (copy if fails is None else fails(data))}


@pytest.mark.parametrize("range_bytes", [1000, 32 << 20])
def test_counts_equal_those_of_running_every_order(spark, monkeypatch, range_bytes):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", range_bytes)
    monkeypatch.setattr(filter_audit, "HEAD", 4)
    rows = _rows(range_bytes)
    labels = [(i, i % 2, i % 3 == 0 and 1 or None) for i in range(0, 60, 2)] + [(1, 1, 0), (1, 0, 1), (None, 1, 1)]
    good, toxic = {i for i, q, _ in labels if q == 1 and i is not None}, {i for i, _, t in labels if t == 1 and i is not None}
    expected = defaultdict(lambda: [0] * 6)
    total = defaultdict(int)
    for order in map("".join, itertools.permutations(FILTERS)):
        for doc_id, part, failed in _masks(rows):
            gone = False
            for step, name in enumerate(order, 1):
                counts = expected[part, order, step]
                out = name in failed and not gone
                total[part, name] += out
                found = [not gone and not out, out, name in failed and gone, failed == {name}, out and doc_id in good, out and doc_id in toxic]
                counts[:] = [a + b for a, b in zip(counts, found)]
                gone = gone or out
    # A column that the operator uses itself must not disturb it.
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, source string, text string, mask int").repartition(5)
    masks = filter_audit.failed_filters(docs, FILTERS)
    got = filter_audit.audit(masks, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"), "".join(FILTERS)).collect()
    assert {(r.part, r.filter_order, r.step): list(r[3:]) for r in got} == {k: [*v, total[k[0], k[1][k[2] - 1]]] for k, v in expected.items()}


def test_ranges_are_cut_where_texts_begin_to_differ(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "RANGE_BYTES", 20_000)
    texts = [(("a common beginning " * 20 + f"{i:05d}" + "z" * 100).encode(),) for i in range(1000)]
    bounds = filter_audit.range_bounds(spark.createDataFrame(texts, "text binary"))
    assert len(bounds) >= 10 and bounds == sorted(set(bounds))
    sizes = [sum(a <= t < b for (t,) in texts) for a, b in zip([b"", *bounds], [*bounds, b"\xff"])]
    assert max(sizes) < 250


def test_trie_holds_the_smallest_id_of_each_text():
    rng = random.Random(4)
    trie, lowest, ends = filter_audit.Trie(), {}, {}
    for _ in range(3000):
        text, doc_id = bytes(rng.choices(b"ab\x00", k=rng.randrange(9))), rng.randrange(1000)
        ends[text] = trie.add(text, doc_id)
        lowest[text] = min(doc_id, lowest.get(text, doc_id))
    assert {text: trie.lowest[end] for text, end in ends.items()} == lowest


def test_an_empty_table_has_no_parts(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.audit(filter_audit.failed_filters(docs, FILTERS), labels, "SQE").count() == 0


def test_production_filters():
    few, repetitive, shouting, signs = [queries.FILTERS[n] for n in "ABCD"]
    assert few(b"w " * 49) and not few(b"w\x0b" * 50) and few(b"")
    assert repetitive(b"a a a b") and not repetitive(b"a b c a") and not repetitive(b"")
    assert shouting("Aé".encode()) and not shouting(b"A" + b"b" * 19) and shouting(b"A" + b"b" * 18)
    assert signs(b"100%") and not signs(b"100 @")
