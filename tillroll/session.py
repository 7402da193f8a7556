"""Session settings the jobs are designed for.

The jobs rely on adaptive query execution: it sizes shuffle partitions from the
data, turns a join into a broadcast only when a side is measured to be small at run
time, and splits a join partition that one hot key (such as the rice bag on a tenth
of all order lines) has made much larger than the rest. Session time is UTC, so
instants and month boundaries do not depend on where the job runs.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

#: Stored bytes of the largest table for each partition that a shuffle starts with, and shuffled
#: bytes up to which Spark joins small partitions.
BYTES_PER_PARTITION = 8 << 20
INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
JOINED_BYTES = "spark.sql.adaptive.advisoryPartitionSizeInBytes"

RECOMMENDED = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}


def builder(app_name: str = "tillroll", master: str | None = None) -> SparkSession.Builder:
    """A session builder with the recommended settings."""
    b = SparkSession.builder.appName(app_name)
    if master:
        b = b.master(master)
    for key, value in RECOMMENDED.items():
        b = b.config(key, value)
    return b


def initial_partitions(spark: SparkSession) -> int:
    """Partitions that a shuffle starts with, before Spark joins small ones."""
    return int(spark.conf.get(INITIAL_PARTITIONS, None) or spark.conf.get("spark.sql.shuffle.partitions"))


def size_shuffles(spark: SparkSession, largest_table: int) -> None:
    """Let shuffles start with enough partitions for a largest table of so many bytes, so that
    what one task sorts does not grow with the tables. Spark joins partitions that turn out
    small, but not up to its usual 64 MB: rows of order lines take about ten times their shuffled
    size when they are sorted. A higher number and a size that are set already stay."""
    wanted = math.ceil(largest_table / BYTES_PER_PARTITION)
    if wanted > initial_partitions(spark):
        spark.conf.set(INITIAL_PARTITIONS, str(wanted))
    if spark.conf.get(JOINED_BYTES, None) is None:
        spark.conf.set(JOINED_BYTES, str(BYTES_PER_PARTITION))


def apply(spark: SparkSession) -> SparkSession:
    """Apply the recommended runtime settings to an existing session."""
    for key, value in RECOMMENDED.items():
        spark.conf.set(key, value)
    return spark
