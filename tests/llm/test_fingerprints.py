from __future__ import annotations

import hashlib
import random

from tillroll.llm.fingerprints import compare_with_edits, fingerprints, within_radius


def made_up(n=600):
    rng = random.Random(8)
    rows = [(i * 3, " ".join(f"some{rng.randrange(4000)}wörd" for _ in range(rng.randrange(0, 120))), "x") for i in range(n)]
    return rows + [(1, None, None), (2, "", "x"), (5000, "ends 𝒳", "x")]


def test_edits_and_likeness(spark):
    rows = made_up()
    got = {r.doc_id: r for r in compare_with_edits(spark.createDataFrame(rows, "doc_id long, text string, part string").repartition(9)).collect()}
    assert len(got) == len(rows)
    order = sorted(rows, key=lambda r: -r[0])
    for (doc_id, text, _), (next_id, following, _) in zip(order, order[1:] + order[:1]):
        text, following = text or "", following or ""
        third = len(text) // 3
        row = got[doc_id]
        assert row.n_chars == len(text)
        assert row.edited_sha256 == hashlib.sha256((text[: len(text) - third] + following[:third]).encode()).hexdigest()
        assert row.near_next == 1 - (row.fingerprint ^ got[next_id].fingerprint & (2**64 - 1)).__and__(2**64 - 1).bit_count() / 64
    long = [r for r in got.values() if r.n_chars > 300]
    assert sum(r.near_edited for r in long) / len(long) > 0.68 > 0.6 > sum(r.near_next for r in long) / len(long)


def test_repeated_and_null_ids_single_row_and_empty_table(spark):
    docs = spark.createDataFrame([(7, "a text"), (7, "a text"), (None, "b text"), (None, None)], "doc_id long, text string")
    got = compare_with_edits(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in got) == [("7", 6), ("7", 6), ("None", 0), ("None", 6)]
    assert len({r.fingerprint for r in got if r.doc_id == 7}) == 1
    alone = compare_with_edits(docs.where("doc_id = 7").limit(1)).first()
    assert alone.near_next == 1.0
    assert compare_with_edits(docs.limit(0)).collect() == []


def test_all_within_the_radius(spark):
    rng = random.Random(9)
    prints = [rng.getrandbits(64) - 2**63 for _ in range(300)]
    for base in prints[:60]:
        value = base
        for bit in rng.sample(range(64), 5):
            value ^= (1 << bit) if bit < 63 else -(1 << 63)
            prints.append(value)
    table = spark.createDataFrame([(p,) for p in prints + prints[:5] + [None]], "fingerprint long")
    expected = {(a, b) for a in prints[:60] for b in prints if ((a ^ b) & (2**64 - 1)).bit_count() <= 3}
    got = [tuple(r) for r in within_radius(table.limit(0).unionByName(spark.createDataFrame([(p,) for p in prints[:60]], "fingerprint long")), table).collect()]
    assert len(got) == len(expected) and set(got) == expected


def test_equal_texts_have_equal_fingerprints(spark):
    rows = [(1, "the same words here"), (2, "the same words here"), (3, None), (4, " \n ")]
    got = {r.k: r.fingerprint for r in fingerprints(spark.createDataFrame(rows, "k long, text string"), ["k"]).collect()}
    assert got[1] == got[2] != 0 and got[3] == got[4] == 0
