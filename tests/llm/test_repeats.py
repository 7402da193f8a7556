from __future__ import annotations

import random
from collections import Counter

import pytest

from tillroll.llm import repeats
from tillroll.llm.frames import row_key
from tillroll.llm.repeats import LENGTH, without_repeats


def by_hand(texts):
    """Counts every string of ``LENGTH`` bytes of all texts."""
    data = [(t or "").encode() for t in texts]
    count = Counter(d[i : i + LENGTH] for d in data for i in range(len(d) - LENGTH + 1))
    out = []
    for d in data:
        gone = bytearray(len(d))
        for i in range(len(d) - LENGTH + 1):
            if count[d[i : i + LENGTH]] > 1:
                gone[i : i + LENGTH] = b"\1" * LENGTH
        spans = sum(b and not a for a, b in zip(b"\0" + bytes(gone), gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def made_up():
    rng = random.Random(6)

    def prose(n):
        return "".join(rng.choice("abcdefgh é") for _ in range(n))

    passage, base = prose(400), prose(1500)
    texts = [None, "", "short", "a" * 700, "ab" * 300, prose(199), prose(200), passage[:200], passage[100:299]]
    texts += [prose(rng.randrange(300)) + passage[rng.randrange(60) : 400 - rng.randrange(60)] + prose(rng.randrange(300)) for _ in range(30)]
    for _ in range(25):
        edits = list(base)
        for _ in range(rng.randrange(8)):
            edits[rng.randrange(len(edits))] = rng.choice("xyz")
        texts.append("".join(edits))
    return texts + [base, base, prose(300) + base[:250] + prose(10) + base[:250]]


@pytest.mark.parametrize("limits", [{}, {"RUNS_PER_TASK": 3, "STRINGS_PER_TASK": 500, "PART": 300}])
def test_same_as_counting_all_strings(spark, monkeypatch, limits):
    for name, value in limits.items():
        monkeypatch.setattr(repeats, name, value)
    texts = made_up()
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, kept string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)


def test_periodic_text_in_one_document(spark):
    """Made-up passages of 201 to 336 bytes that repeat a phrase, alone and inside prose."""
    rng = random.Random(8)

    def prose(n):
        return "".join(rng.choice("abcdefgh ") for _ in range(n))

    texts = []
    for size in (201, 202, 230, 250, 270, 300, 335, 336):
        for period in (1, 2, 30, 60, 100, 136):
            texts += [(prose(period) * size)[:size], prose(150) + (prose(period) * size)[:size] + prose(150)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in without_repeats(docs).collect()}
    assert [got[i] for i in range(len(texts))] == by_hand(texts)


def test_null_and_repeated_ids_and_empty_table(spark):
    text = "".join(chr(97 + i * i % 23) + str(i) for i in range(200))
    docs = spark.createDataFrame([(1, text), (1, text), (None, "x" + text[:250]), (None, None)], "doc_id long, text string")
    got = sorted((str(r.doc_id), r.n_removed, bytes(r.kept)) for r in without_repeats(docs).collect())
    assert got == [("1", len(text), b""), ("1", len(text), b""), ("None", 0, b""), ("None", 250, b"x")]
    assert without_repeats(docs.limit(0)).collect() == []


def test_parts_of_a_long_text_cover_all_strings(monkeypatch):
    monkeypatch.setattr(repeats, "PART", 1000)
    text = random.Random(1).randbytes(2500) + b"a" * 1200
    covered = [i for _, _, first, n in repeats.runs(text) for a, k in zip(first, n) for i in range(a, a + k)]
    assert covered == list(range(len(text) - LENGTH + 1))


def test_overlapping_strings_are_one_passage(spark):
    rng = random.Random(2)
    shared = ["".join(rng.choices("abcdefgh ", k=600)) for _ in range(2)]
    # Made-up texts in which two long passages repeat, partly inside one another.
    texts = [shared[0] + "1" * 30 + shared[1], "2" * 30 + shared[0][100:500] + "3" * 30 + shared[1], shared[0] + "4" * 30, "short"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = repeats.repeated_passages(docs).join(docs.withColumn("key", row_key()), "key").collect()
    assert {r.doc_id: [tuple(p) for p in r.passages] for r in found} == {0: [(0, 600), (630, 1230)], 1: [(30, 430), (460, 1060)], 2: [(0, 600)]}
