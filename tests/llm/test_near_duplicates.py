from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm.hashing import shingle_set, word_hashes
from tillroll.llm.near_duplicates import near_duplicates, without_duplicates


def words_of(text):
    return [w.decode() for w in (text or "").encode().lower().split()]


def brute_force(rows, percent=75, width=5):
    """Smallest linked id and set size for each id, from all pairs."""
    sets = {}
    for i, text in rows:
        w = words_of(text)
        sets[i] = {tuple(w[k : k + width]) for k in range(len(w) - width + 1)} if len(w) >= width else {tuple(w)} - {()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(sets)
    for n, a in enumerate(ids):
        for b in ids[n + 1 :]:
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(sets[i]), find(i)) for i in ids}


def edited(rng, words, edits):
    words = list(words)
    for _ in range(edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**6)}"
    return " ".join(words)


@pytest.mark.parametrize("group_rows", [200, 2])
def test_same_components_as_all_pairs(spark, group_rows):
    """Made-up texts: chains of edits, short texts, copies, a passage in many texts."""
    rng = random.Random(5)
    vocabulary = [f"w{i}" for i in range(400)]
    passage = rng.choices(vocabulary, k=60)
    texts = [None, "", "  \n", "one two", "One  two", "one two three", "a b c", "É x y z u v", "é x y z u v"]
    for _ in range(25):
        base = rng.choices(vocabulary, k=rng.choice([6, 8, 12, 60, 200, 500]))
        texts += [" ".join(base)] * rng.choice([1, 2])
        for _ in range(6):
            base = edited(rng, base, max(1, len(base) // rng.choice([20, 40, 80]))).split()
            texts.append(" ".join(base))
    texts += [" ".join(passage + rng.choices(vocabulary, k=30)) for _ in range(40)]
    rng.shuffle(texts)
    rows = list(enumerate(texts))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), group_rows=group_rows).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == brute_force(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in got)


def test_large_groups_keep_links_just_above_the_limit(spark):
    """Made-up texts around one long passage, most of them too far apart to be linked, so that
    buckets far above ``group_rows`` hold many components."""
    rng = random.Random(1)
    passage = [f"p{i}" for i in range(60)]
    texts = []
    for i in range(120):
        own = [f"t{i}w{k}" for k in range(rng.choice([14, 18, 22, 30]))]
        texts.append(" ".join(passage + own))
        if i % 3 == 0:
            # Between 75% and 80% of the shingles in common.
            words = passage + own
            texts.append(" ".join(words + [f"x{i}w{k}" for k in range(round((len(words) - 4) * rng.uniform(0.26, 0.33)))]))
    rows = list(enumerate(rng.sample(texts, len(texts))))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"), group_rows=60).collect()
    expected = brute_force(rows)
    assert 60 < len({root for _, root in expected.values()}) < 125
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected


def test_null_ids_repeated_rows_and_empty_table(spark):
    text = "these seven words make up a document"
    rows = [(None, text), (3, text), (3, text), (5, text), (5, "another text under the same key")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    got = near_duplicates(docs).collect()
    assert sorted(((r.doc_id, r.component_id, r.kept) for r in got), key=str) == [(3, 3, True), (3, 3, True), (5, 3, False), (5, 5, True), (None, None, True)]
    assert near_duplicates(docs.limit(0)).collect() == []
    kept = without_duplicates(docs, near_duplicates(docs))
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[0], rows[1], rows[4]], key=str)


def test_word_hashes_do_not_depend_on_the_block():
    text = b" ".join(b"word%d" % (i % 300_000) for i in range(400_000))
    hashes = word_hashes(text)
    assert len(hashes) == 400_000 and len(np.unique(hashes)) == 300_000
    assert (hashes[:100_000] == hashes[300_000:]).all()
    assert word_hashes(b"word5")[0] == hashes[5]
    assert len(shingle_set(b"x" * 3_000_000, 5)) == 1
