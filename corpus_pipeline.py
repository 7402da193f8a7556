"""A pipeline that prepares a corpus of documents for training.

Toxic documents go, one document of each group of near-duplicates stays, documents that
contain benchmark items go, secrets are replaced by a mark, and the sources are mixed by
weight. Each stage takes (spark, docs, folder), where ``folder`` holds the tables labels and
benchmark, and the documents that the toxicity models learn from; it judges all rows of
``docs``, with null or repeated ids too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm import decontamination, mixing, near_duplicates, queries, secrets
from tillroll.llm.frames import read_table, row_key, rows_without, stored
from tillroll.sources.store import job_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return docs.where(queries.toxicity_scores(spark, folder)["toxicity"] < queries.TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return near_duplicates.without_duplicates(docs, near_duplicates.near_duplicates(docs))


def drop_benchmark_items(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    keyed = docs.select(row_key().alias("doc_id"), "text")
    found = decontamination.benchmark_matches(keyed, read_table(spark, folder, "benchmark"))
    return rows_without(docs, row_key(), stored(found.select("doc_id").distinct()))


def mask_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    spans = secrets.secret_spans(F.col("text"), secrets.train(secrets.training_samples(docs)))
    masked = docs.withColumn("text", secrets.redacted(F.col("text"), spans))
    return masked.withColumn("n_chars", F.coalesce(F.length("text").cast("long"), F.col("n_chars")))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixing.take_copies(docs, mixing.mix_sources(docs))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_items),
    ("secrets", mask_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages on the documents of ``folder``; what each one keeps is stored as Parquet
    before the next one starts."""
    docs = read_table(spark, folder, "documents")
    target = job_dir(spark, "corpus_pipeline")
    for name, stage in STAGES:
        stage(spark, docs, folder).write.parquet(f"{target}/{name}")
        docs = spark.read.parquet(f"{target}/{name}")
    return docs
