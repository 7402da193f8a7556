"""Small DataFrame helpers the text operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.sources.store import job_dir, shared_work_dir

#: A list of keys is broadcast up to this many rows (about 50 MB as a hash table);
#: a longer one is joined by a shuffle.
BROADCAST_ROWS = 500_000


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared checkpoint folder, so that neither a
    later use nor a lost executor computes it again."""
    shared_work_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame) -> DataFrame:
    """``df`` written to a new table in the shared folder and read from there. For tables that a
    loop derives from one another: what Spark infers about their columns is forgotten each
    time, while a checkpoint keeps it and it grows with every round."""
    spark = df.sparkSession
    folder = job_dir(spark, "written")
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def small_side(df: DataFrame, rows: int = BROADCAST_ROWS, lists: str | None = None) -> DataFrame:
    """``df`` (already stored) marked for broadcast if it has at most ``rows`` rows, so that it
    can be sent to every executor, else as it is. Two entries of the column ``lists`` count as
    a row, as a few rows can have very long ones."""
    entries = F.ceil(F.coalesce(F.sum(F.size(lists)), F.lit(0)) / 2) if lists else F.lit(0)
    return F.broadcast(df) if df.agg(F.count(F.lit(1)) + entries).first()[0] <= rows else df


def row_key() -> Column:
    """Tells the rows of a table of documents apart where ids are null or repeated."""
    return F.xxhash64("doc_id", "text")


def _matched(df: DataFrame, key: Column | str, keys: DataFrame, how: str) -> DataFrame:
    named = small_side(keys.toDF("matched_key"))
    return df.select(F.struct("*").alias("row"), (F.col(key) if isinstance(key, str) else key).alias("row_key")).join(named, F.col("row_key") == F.col("matched_key"), how).select("row.*")


def rows_with(df: DataFrame, key: Column | str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is in the only column of the stored table ``keys``."""
    return _matched(df, key, keys, "left_semi")


def rows_without(df: DataFrame, key: Column | str, keys: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``key`` is null or not in ``keys``."""
    return _matched(df, key, keys, "left_anti")
