from __future__ import annotations

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from tillroll.llm import manifest


def _hash(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _row_hash(*values) -> str:
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _grown(hashes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and the siblings of each leaf on its left and right, by climbing level by level."""
    ways, under = [[] for _ in hashes], [[i] for i in range(len(hashes))]
    while len(hashes) > 1:
        runs = [range(i, min(i + 3, len(hashes))) for i in range(0, len(hashes), 3)]
        for run in runs:
            for own in run:
                for leaf in under[own]:
                    ways[leaf].append(("".join(hashes[run.start : own]), "".join(hashes[own + 1 : run.stop])))
        hashes, under = [_hash(*hashes[r.start : r.stop]) for r in runs], [[x for i in r for x in under[i]] for r in runs]
    return hashes[0], ways


def _proofs(spark, rows):
    # ``tree`` and ``steps`` are names that the operator uses itself.
    docs = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, source string, text string, tree int").withColumn("steps", F.lit(0))
    leaves = docs.withColumn("leaf", manifest.row_digest("doc_id", "source", "text"))
    found = manifest.with_proofs(leaves).withColumn("folded", manifest.folded(F.col("row.leaf"), F.col("steps"))).withColumn("siblings", manifest.siblings_digest(F.col("steps")))
    return {r.row.tree: r for r in found.collect()}


@pytest.mark.parametrize("sizes", [{"a": 1}, {None: 2}, {"only": 28}, {None: 1, "": 3, "b": 100, "é": 4, "z": 10}, {"a": 243, "b": 244, "c": 1000}])
def test_proofs_equal_those_of_a_plain_tree(spark, sizes):
    rows = [(None if i == 0 else 1000 - i // 2, source, None if i % 5 == 0 else f"text é {i}") for source, n in sizes.items() for i in range(n)]
    found = _proofs(spark, rows)
    groups = {}
    for i, row in enumerate(rows):
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, _row_hash(*row), i))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: _grown([leaf for *_, leaf, _ in sorted(groups[s])]) for s in order}
    root, tops = _grown([trees[s][0] for s in order])
    for source, top in zip(order, tops):
        for (*_, leaf, i), way in zip(sorted(groups[source]), trees[source][1]):
            got = found[i]
            assert (got.row.leaf, got.subroot, got.root, got.folded) == (leaf, trees[source][0], root, root)
            assert [tuple(s) for s in got.steps] == way + top
            assert got.siblings == _hash(*(a + b for a, b in way + top))
    assert len(found) == len(rows)


def test_a_changed_row_misses_the_root(spark):
    rows = spark.createDataFrame([(i, "s", f"line {i}\nend") for i in range(10)], "doc_id long, source string, text string")
    proofs = manifest.with_proofs(rows.withColumn("leaf", manifest.row_digest("doc_id", "source", "text")))
    changed = F.when(F.col("row.doc_id") == 4, F.replace("row.text", F.lit("\n"), F.lit(""))).otherwise(F.col("row.text"))
    checked = proofs.select("row.doc_id", (manifest.folded(manifest.row_digest("row.doc_id", "row.source", changed), F.col("steps")) == F.col("root")).alias("same"))
    assert {r.doc_id for r in checked.collect() if not r.same} == {4}


def test_repeated_rows_each_have_a_proof(spark):
    found = _proofs(spark, [(1, "s", "same")] * 5)
    assert len(found) == 5 and all(r.folded == r.root for r in found.values())


def test_an_empty_table_has_no_proofs(spark):
    assert _proofs(spark, []) == {}


def test_few_small_files_are_stored(spark):
    def held() -> int:
        return sum(len(files) for _, _, files in os.walk(spark.sparkContext.getCheckpointDir().removeprefix("file:")))

    rows = spark.range(2000).selectExpr("id AS doc_id", "'s' AS source", "sha2(string(id), 256) AS leaf")
    settings = {"spark.sql.shuffle.partitions": "50", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before, kept = held(), {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert manifest.with_proofs(rows).count() == 2000
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    # Each partition of a stored table is a file and a checksum.
    assert held() - before < 20 * 2 * 50
