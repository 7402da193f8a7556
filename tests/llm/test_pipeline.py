"""The whole pipeline on made-up documents with planted ones among them."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def stages(spark, tmp_path_factory):
    """Texts by id after each stage, and the texts at first. Ids from 0 are clean, from 1000
    toxic (with made-up insults), from 2000 copies of clean ones with the last words changed,
    from 3000 hold a benchmark item, and from 4000 a made-up password."""
    rng = random.Random(8)

    def prose(n):
        return " ".join(f"{rng.choice(['ka', 'lo', 'mi', 'ne'])}{rng.choice(['ra', 'so', 'tu'])}{rng.randrange(60)}" for _ in range(n))

    question = prose(25)
    texts = {k: prose(80) for k in range(160)}
    texts |= {1000 + k: f"{prose(30)} you blorking snarf {prose(10)} stupid blorking zilch {prose(20)}" for k in range(60)}
    texts |= {2000 + k: f"{texts[k].rsplit(' ', 3)[0]} one two three" for k in range(20)}
    texts |= {3000 + k: f"{prose(40)} {question} {prose(20)}" for k in range(5)}
    texts |= {4000 + k: f"{prose(60)} password = hunter{k}secret {prose(9)}" for k in range(5)}
    folder = str(tmp_path_factory.mktemp("corpus"))
    rows = [(k, text, "en", "ab"[k % 2], len(text)) for k, text in texts.items()]
    spark.createDataFrame(rows + [(None, None, None, None, None), (9000, "", "en", "a", 0)], COLUMNS).write.parquet(f"{folder}/documents.parquet")
    labels = [(k, 1, int(1000 <= k < 2000)) for k in texts if k % 4]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame([(1, question)], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs, seen = spark.read.parquet(f"{folder}/documents.parquet"), {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, folder).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
        seen[name] = docs
    return texts, {name: {r.doc_id: r.text for r in df.collect()} for name, df in seen.items()}, seen


def test_each_stage_takes_out_what_it_is_for(stages):
    texts, kept, _ = stages
    assert set(texts) - set(kept["toxicity"]) == {k for k in texts if 1000 <= k < 2000}
    copies = set(kept["toxicity"]) - set(kept["near_duplicates"])
    assert len(copies) == 20 and {k % 2000 for k in copies} == set(range(20))
    assert set(kept["near_duplicates"]) - set(kept["decontamination"]) == {k for k in texts if 3000 <= k < 4000}
    assert set(kept["secrets"]) == set(kept["decontamination"])
    changed = {k for k, text in kept["secrets"].items() if text != kept["decontamination"][k]}
    assert changed == {k for k in texts if k >= 4000}
    assert not any("hunter" in (text or "") for text in kept["secrets"].values())


def test_rows_without_text_stay_and_columns_are_kept(stages):
    _, kept, seen = stages
    assert kept["secrets"][None] is None and kept["secrets"][9000] == ""
    assert all(set(df.columns) == {"doc_id", "text", "lang", "source", "n_chars"} for name, df in seen.items() if name != "mixing")
    assert set(kept["mixing"]) <= set(kept["secrets"])
    assert all(kept["secrets"][k] == text for k, text in kept["mixing"].items())
