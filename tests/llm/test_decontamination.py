from __future__ import annotations

import random

import numpy as np
import pytest

from tillroll.llm.decontamination import alignment, benchmark_matches, highest_scores


def align_by_hand(a, b):
    """The score of the best local alignment, cell by cell."""
    h = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, x in enumerate(a, 1):
        for j, y in enumerate(b, 1):
            h[i][j] = max(0, h[i - 1][j - 1] + (1 if x == y else -1), h[i - 1][j] - 1, h[i][j - 1] - 1)
    return max(map(max, h))


def test_alignment():
    rng = random.Random(2)
    for _ in range(200):
        a = [rng.randrange(6) for _ in range(rng.randrange(1, 12))]
        b = [rng.randrange(6) for _ in range(rng.randrange(1, 30))]
        score, start, end = alignment(np.array(a), np.array(b))
        assert score == align_by_hand(a, b)
        assert align_by_hand(a, b[start:end]) == score
        assert score == 0 or (b[start] in a and b[end - 1] in a)


def test_finds_edited_copies_and_leaves_the_rest(spark):
    """Made-up items, copied into documents word for word, edited, or not at all."""
    rng = random.Random(4)

    def prose(n):
        return [rng.choice(["the", "of", "and", "to"]) if rng.random() < 0.4 else f"w{rng.randrange(3000)}" for _ in range(n)]

    items = [(i, prose(35)) for i in range(30)]
    rows, expected = [], set()
    for doc_id in range(400):
        words = prose(rng.randrange(50, 400))
        if doc_id % 4 == 0:
            item_id, passage = rng.choice(items)
            passage = [f"new{rng.randrange(99)}" if rng.random() < 0.12 else w.upper() + "," for w in passage if rng.random() > 0.04]
            at = rng.randrange(len(words))
            words[at:at] = passage
            expected.add((doc_id, item_id))
        rows.append((doc_id, " ".join(words), "x"))
    rows += [(900, None, None), (901, "", None), (None, " ".join(items[0][1]), None), (902, "w " * 300_000 + " ".join(items[1][1]), None)]
    docs = spark.createDataFrame(rows + rows[:9], "doc_id long, text string, item_id string")
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items] * 2 + [(77, None), (78, ""), (None, "a b c")], "item_id long, text string")
    got = benchmark_matches(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in got} == expected | {(902, 1)}
    assert len(got) == len(expected) + 1
    assert benchmark_matches(docs, benchmark.limit(0)).collect() == []
    assert benchmark_matches(docs.limit(0), benchmark).collect() == []


def test_item_in_most_documents_and_item_of_two_words(spark):
    item = "these are nine words that every single document has"
    docs = spark.createDataFrame([(i, f"start{i} a{i} b{i} {item} end{i}") for i in range(50)] + [(60, "Unheard-of!")], "doc_id long, text string")
    got = benchmark_matches(docs, spark.createDataFrame([(1, item), (2, "unheard of")], "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.score) for r in got) == [(i, 1, 1.0) for i in range(50)] + [(60, 2, 1.0)]


@pytest.mark.parametrize("exact_copies", [0, 5])
def test_copy_with_every_fifth_word_replaced(spark, exact_copies):
    """Made-up texts. The edited copy scores 0.6, alone and beside exact copies."""
    item = [f"w{i}" for i in range(30)]
    edited = [f"new{i}" if i % 5 == 2 else w for i, w in enumerate(item)]
    texts = [edited] + [item] * exact_copies + [[f"other{i}" for i in range(40)]]
    docs = spark.createDataFrame([(i, " ".join(["before", *words, "after"])) for i, words in enumerate(texts)], "doc_id long, text string")
    got = benchmark_matches(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string")).collect()
    assert sorted((r.doc_id, round(r.score, 9)) for r in got) == [(0, 0.6)] + [(i, 1.0) for i in range(1, exact_copies + 1)]


@pytest.mark.parametrize("length", range(6, 16))
def test_short_items_with_replaced_words(spark, length):
    """Made-up items of 6 to 15 words, with every word replaced in turn, and any two of the longer ones."""
    item = [f"w{i}" for i in range(length)]
    replaced = [{i} for i in range(length)] + [{i, j} for i in range(length) for j in range(i) if length >= 11]
    texts = [" ".join(["before", *("new" if i in gone else w for i, w in enumerate(item)), "after"]) for gone in replaced]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = benchmark_matches(docs, spark.createDataFrame([(1, " ".join(item))], "item_id long, text string"))
    assert got.count() == len(texts)


def test_no_alignment_scores_above_its_bound():
    rng = random.Random(3)
    pairs = [([rng.randrange(9) for _ in range(rng.randrange(1, 12))], [rng.randrange(9) for _ in range(rng.randrange(1, 9))]) for _ in range(300)]
    starts = np.cumsum([0] + [len(a) for a, _ in pairs])[:-1]
    bounds = highest_scores(np.concatenate([np.isin(a, b) for a, b in pairs]), starts)
    single = [highest_scores(np.isin(a, b), np.zeros(1, int))[0] for a, b in pairs]
    assert bounds.tolist() == single
    assert all(align_by_hand(a, b) <= max(0, most) for (a, b), most in zip(pairs, single))


def test_short_questions_need_more_than_a_common_phrase(spark):
    """Made-up texts: clean ones that share a phrase with a question, and copies of it."""
    items = [(1, "What is the capital of France?"), (2, "Which of the following is the largest planet of all?")]
    clean = ["They asked what is the matter with him", "It is the capital of Spain", "Read which of the following is the best for you"]
    copies = ["Quiz: what is the capital of France? Paris", "Which of the following is the biggest planet of all? Jupiter"]
    docs = spark.createDataFrame(list(enumerate(clean + copies)), "doc_id long, text string")
    got = benchmark_matches(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in got) == [(3, 1), (4, 2)]
