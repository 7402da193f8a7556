"""Streaming sources and a changelog sink shared by the streaming jobs.

A table folder (or a single ``<table>.parquet`` file) is read as a file stream with
its declared schema; new files that land there are picked up by later triggers.

Running aggregates are kept by Spark's state store (one row of state per key). Each
micro-batch emits the keys it changed (update mode), and ``append_changes`` stores
them idempotently per batch id, so a restart that re-runs a batch never stores it
twice. The current value of a key is its row from the latest batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillroll.schema import SCHEMAS
from tillroll.sources import store
from tillroll.sources.tables import table_path


#: Files that one micro-batch takes, so that a first run works through a backlog in steps.
FILES_PER_TRIGGER = 1000


def table_stream(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = FILES_PER_TRIGGER) -> DataFrame:
    """Read table ``name`` under ``root`` as a stream with its declared schema."""
    path = table_path(root, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    fs_path_is_dir = _is_dir(spark, path)
    if fs_path_is_dir:
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def folder_stream(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file landing in ``folder`` as a stream of table ``name``."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, jpath = store._fs_and_path(spark, path)
    return bool(fs.exists(jpath) and fs.getFileStatus(jpath).isDirectory())


def run_until_caught_up(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query to finish and surface its error, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def start_batches(stream: DataFrame, handler: Callable[[DataFrame, int], None], checkpoint: str, output_mode: str = "append", available_now: bool = True) -> StreamingQuery:
    """Start ``stream`` with ``handler(batch_df, batch_id)`` called per micro-batch,
    recovering from ``checkpoint`` after a stop."""
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def append_changes(table_dir: str) -> Callable[[DataFrame, int], None]:
    """A batch handler that stores the batch's changed rows with its batch id."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        store.append_batch(batch.withColumn("batch_id", F.lit(batch_id).cast("long")), table_dir, batch_id)

    return handle


def current_values(spark: SparkSession, table_dir: str, schema, key: list[str]) -> DataFrame:
    """Latest stored row of every key of a changelog written by ``append_changes``.
    ``max_by`` combines inside each task, so a key changed in every batch costs one
    row per task, not one row per batch in a single group."""
    from pyspark.sql import types as T

    full = T.StructType(list(schema.fields) + [T.StructField("batch_id", T.LongType())])
    log = store.read_batches(spark, table_dir, full)
    values = [f.name for f in schema.fields if f.name not in key]
    latest = log.groupBy(*key).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*key, *[F.col(f"_v.{v}").alias(v) for v in values])
